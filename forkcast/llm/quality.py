"""Text quality by a generalised additive model with pairwise interactions.

Shallow trees of one or two features are boosted in cycles.  A tree only adds
to the table of its feature's bins, so the model is a set of lookup tables
and a score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.words import distinct, row_pieces, shingles, text_bytes, word_hashes

FEATURES = ("log_bytes", "upper_share", "sign_share", "stop_share", "digit_share", "bytes_per_word", "lines_per_word",
            "repeated_words", "distinct_words", "distinct_triples", "bare_signs")
BINS, CYCLES, PAIRS, RATE, RIDGE = 32, 60, 6, 0.2, 5.0
_bytes = np.arange(256)
_UPPER = (_bytes >= 65) & (_bytes <= 90)
_DIGIT = (_bytes >= 48) & (_bytes <= 57)
_STOP = np.isin(_bytes, np.frombuffer(b".,;:?'-()\"", np.uint8))
_SIGN = (_bytes > 32) & (_bytes < 127) & ~_STOP & ~_DIGIT & ~_UPPER & ~((_bytes >= 97) & (_bytes <= 122))
_SPACE = np.isin(_bytes, [32, *range(9, 14)])


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; all zero for NULL and for a text without words."""
    raw, rows = text_bytes(texts)
    words, word_rows = word_hashes(texts)
    size, count = np.diff(rows), np.diff(word_rows)

    def total(marks: np.ndarray, at: np.ndarray = rows) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[at])
    sign = np.take(_SIGN, raw)
    space = np.concatenate([[True], np.take(_SPACE, raw), [True]])
    bare = sign & space[:-2] & space[2:]
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    some, any_words = np.maximum(size, 1), np.maximum(count, 1)
    triples, triple_rows = shingles(words, word_rows, 3, short=True)
    table = np.stack([
        np.log1p(size), total(np.take(_UPPER, raw)) / some, total(sign) / some, total(np.take(_STOP, raw)) / some,
        total(np.take(_DIGIT, raw)) / some, size / any_words, total(raw == 10) / any_words,
        total(again, word_rows) / any_words, np.diff(distinct(words, word_rows)[1]) / any_words,
        np.diff(distinct(triples, triple_rows)[1]) / np.maximum(np.diff(triple_rows), 1), total(bare) / any_words], axis=1)
    return np.where(count[:, None] > 0, table, 0.0)


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``pairs`` holds (feature, feature, table)."""

    start: float
    edges: list[np.ndarray]
    single: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.start)
        for j, table in enumerate(self.single):
            total += table[bins[:, j]]
        for a, b, table in self.pairs:
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + RIDGE)


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    rest_g, rest_h = gradient.sum() - g, weight.sum() - h
    gain = g * _leaf(g, h) + rest_g * _leaf(rest_g, rest_h) - gradient.sum() * _leaf(gradient.sum(), weight.sum())
    best = int(np.argmax(gain))
    return float(gain[best]), best + 1


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values of a tree of at most four leaves over one feature's bins."""
    out = np.zeros(len(gradient))
    _, middle = _split(gradient, weight)
    for a, b in ((0, middle), (middle, len(gradient))):
        cut = a + _split(gradient[a:b], weight[a:b])[1] if b - a > 1 else b
        for low, high in ((a, cut), (cut, b)):
            out[low:high] = _leaf(gradient[low:high].sum(), weight[low:high].sum())
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts the first feature once and then the second on either side."""
    _, middle = _split(gradient.sum(axis=1), weight.sum(axis=1))
    out, gain = np.zeros(gradient.shape), -gradient.sum() * _leaf(gradient.sum(), weight.sum())
    for side in (slice(0, middle), slice(middle, None)):
        g, h = gradient[side].sum(axis=0), weight[side].sum(axis=0)
        _, cut = _split(g, h)
        for part in (slice(0, cut), slice(cut, None)):
            value = _leaf(g[part].sum(), h[part].sum())
            out[side, part] = value
            gain += g[part].sum() * value
    return float(gain), out


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost single features in cycles, then the PAIRS pairs that explain most of what is left.

    Without rows every score is 0.5.
    """
    rate = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0)
             for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, np.zeros((x.shape[1], BINS)), [])
    if not len(x):
        return model
    bins = model.bins(x)
    total = np.full(len(x), model.start)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)
    for _ in range(CYCLES):
        for j in range(x.shape[1]):
            step = RATE * _tree(*sums(bins[:, j], BINS))
            model.single[j] += step
            total += step[bins[:, j]]
    shape = (BINS, BINS)

    def pair(a: int, b: int) -> tuple[float, np.ndarray]:
        gradient, weight = sums(bins[:, a] * BINS + bins[:, b], BINS * BINS)
        return _pair_tree(gradient.reshape(shape), weight.reshape(shape))
    ranked = sorted(((pair(a, b)[0], a, b) for a in range(x.shape[1]) for b in range(x.shape[1]) if a != b), reverse=True)
    model.pairs = [(a, b, np.zeros(shape)) for _, a, b in ranked[:PAIRS]]
    for _ in range(CYCLES // 2):
        for a, b, table in model.pairs:
            step = RATE * pair(a, b)[1]
            table += step
            total += step[bins[:, a], bins[:, b]]
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> AdditiveModel:
    """Fit on the texts of at most ``sample_rows`` labelled documents, chosen by a hash of their doc_id.

    ``labels`` has (doc_id, quality) with quality 0 or 1.  NULLs, other
    values, and documents with contradicting labels are passed over.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other")
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in row_pieces(batch, "text"):
                table = features(piece["text"])
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], piece["quality"], *map(pa.array, table.T)], ["doc_id", "quality", *FEATURES])
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(run, "doc_id long, quality int, " + ", ".join(f"{f} double" for f in FEATURES)).toPandas())
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    return fit(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text is of good quality; NULL and texts without words have the score of such texts."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [model.score(features(piece["text"])) for piece in row_pieces(batch, "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))
    return score(text)
