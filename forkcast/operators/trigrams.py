"""Character trigrams of texts, counted with numpy so that no occurrence is a row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 18  # characters counted at a time, or one longer text


def _count(letters: np.ndarray, size: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """(owner, names, name, n): how often each owner's texts have each trigram; ``letters`` are code points of all texts."""
    ends = np.repeat(np.cumsum(size), size)
    at = np.flatnonzero(np.arange(len(letters)) + 2 < ends)
    codes = letters[at] << 42 | letters[at + 1] << 21 | letters[at + 2]
    distinct, which = np.unique(codes, return_inverse=True)
    found, n = np.unique(np.repeat(owner, size)[at] * max(len(distinct), 1) + which, return_counts=True)
    parts = np.stack([distinct >> 42, distinct >> 21 & 0x1FFFFF, distinct & 0x1FFFFF], axis=1)
    spelled = parts.astype("<u4").tobytes().decode("utf-32-le")
    of, name = np.divmod(found, max(len(distinct), 1))
    return of, [spelled[i:i + 3] for i in range(0, len(spelled), 3)], name, n


def trigram_counts(texts: DataFrame, by: str, text: str = "text") -> DataFrame:
    """(by, token, n): overlapping 3-character sequences of the lower-cased texts, white space runs made one space.

    A value of ``by`` may come in several rows of one token, whose counts add up.
    Every text also gives a row without a token, so that one without trigrams is not lost.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(np.asarray(pc.utf8_length(batch["text"]), np.int64))
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + PIECE, "right")))
                some = batch.slice(low, high - low)
                letters = np.frombuffer("".join(some["text"].to_pylist()).encode("utf-32-le"), "<u4").astype(np.int64)
                keys = some[by].dictionary_encode(null_encoding="encode")
                of, names, name, n = _count(letters, np.diff(sizes[low:high], prepend=sizes[low - 1] if low else 0),
                                            np.asarray(keys.indices, np.int64))
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([keys.dictionary.take(pa.array(of)), keys.dictionary]),
                    pa.concat_arrays([pa.array(names, pa.string()).take(pa.array(name)), pa.nulls(len(keys.dictionary), pa.string())]),
                    pa.array(np.concatenate([n, np.zeros(len(keys.dictionary), np.int64)]))], [by, "token", "n"])
                low = high
    plain = F.coalesce(F.regexp_replace(F.lower(F.col(text)), r"\s+", " "), F.lit(""))
    kind = texts.schema[by].dataType.simpleString()
    return texts.select(by, plain.alias("text")).mapInArrow(run, f"`{by}` {kind}, token string, n long")
