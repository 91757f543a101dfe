"""Passages that repeat across documents, by MinHash banding of paragraphs.

Two kinds of paragraph are compared: the lines of a text, which may differ in
a few words, and stretches of a fixed length that begin where the text's own
words say so, which finds a repeated passage in the middle of other text.
Lines that collide in a band are verified by exact Jaccard similarity, and
paragraphs that belong together form a component.  A changed word breaks a
passage into stretches; those that follow each other in the same way in
another document are joined over the gap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.llm.components import components
from forkcast.llm.jaccard_join import BLOCK, common, least_reachable
from forkcast.llm.tables import stored
from forkcast.llm.words import mix, row_pieces, shingles, text_bytes, word_hashes, word_spans

STRETCH = 18  # words of a stretch
REACH = 13  # one of so many consecutive places begins a stretch, so 30 repeated words always hold a whole one
LINE = 25  # words of the shortest line that is compared, and of the shortest passage; 50 repeated words always reach it
GAP = 2 * REACH  # words between two stretches that a changed word can part
SHIFT = 3  # words that may have been added or left out in such a gap
_PLACE = np.uint64((1 << 28) - 1)
_WEIGHTS = np.random.Generator(np.random.PCG64(31)).integers(0, 1 << 63, STRETCH, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = np.random.Generator(np.random.PCG64(32)).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def tune_bands(similarity: float, recall: float = 0.98, rows: int = 2) -> int:
    """Bands of ``rows`` minimum hashes that catch a pair of the given similarity with the chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def stretch_starts(grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The place of the smallest hash among any REACH consecutive ones of a row."""
    place = np.arange(len(grams), dtype=np.uint64)
    least, width = (grams & ~_PLACE) | place, 1
    while width < REACH:
        step = min(width, REACH - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    whole = np.zeros(len(grams) + 1, np.int64)
    full = np.diff(rows) >= REACH
    np.add.at(whole, rows[:-1][full], 1)
    np.add.at(whole, rows[1:][full] - REACH + 1, -1)
    return np.unique(least[np.cumsum(whole)[:len(least)] > 0] & _PLACE).astype(np.int64)


def paragraphs(texts: pa.Array, n: int, bands: int) -> tuple[np.ndarray, ...]:
    """Row, first word and end word within the row, content hash of each paragraph, and the lines' band keys.

    The lines come first, so only the first len(keys) paragraphs have keys.
    """
    raw, offsets = text_bytes(texts)
    words, rows = word_hashes(texts)
    starts, _ = word_spans(raw, offsets)
    grams, gram_rows = shingles(words, rows, n, short=False)
    edge = np.unique(np.concatenate([rows, np.searchsorted(starts, np.flatnonzero(raw == 10))]))
    long = np.diff(edge) >= max(LINE, n)
    first, end = edge[:-1][long], edge[1:][long]
    row = np.searchsorted(rows, first, "right") - 1
    shift = rows[:-1] - gram_rows[:-1]  # from a word's place to that of the shingle it begins
    span = np.stack([first - shift[row], end - n + 1 - shift[row]], axis=1).ravel()
    padded = np.append(grams, np.uint64(0))
    least = [np.minimum.reduceat(padded * f, span)[::2] if len(span) else np.zeros(0, np.uint64)
             for f in _FACTORS[:2 * bands]]
    keys = np.stack([mix(least[2 * b] + mix(least[2 * b + 1] + np.uint64(b))) for b in range(bands)], axis=1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(padded), dtype=np.uint64)])
    line_print = mix(sums[span[1::2]] - sums[span[::2]])

    begin = stretch_starts(grams, gram_rows)
    owner = np.searchsorted(gram_rows, begin, "right") - 1
    begin = begin + shift[owner]
    inside = begin + STRETCH <= rows[owner + 1]
    begin, owner = begin[inside], owner[inside]
    content = np.zeros(len(begin), np.uint64)
    for i in range(STRETCH):
        content += words[begin + i] * _WEIGHTS[i]
    row = np.concatenate([row, owner])
    base = rows[row]
    return (row, np.concatenate([first, begin]) - base, np.concatenate([end, begin + STRETCH]) - base,
            np.concatenate([line_print, mix(content)]), keys)


def _index(n: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in row_pieces(batch, "text"):
                row, first, end, content, keys = paragraphs(piece["text"], n, bands)
                at = np.minimum(np.arange(len(row) + 1), len(keys)).astype(np.int32) * bands
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"].take(pa.array(row)), pa.array(first, pa.int32()), pa.array(end, pa.int32()),
                     pa.array(content.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(keys.ravel().view(np.int64)))],
                    ["doc_id", "first", "end", "content", "keys"])
    return run


def _line_sets(n: int):
    """The distinct shingles of the lines asked for in ``contents``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in row_pieces(batch, "text"):
                row, first, end, content, keys = paragraphs(piece["text"], n, 1)
                words, rows = word_hashes(piece["text"])
                asked = [set(x) for x in piece["contents"].to_pylist()]
                out = []
                for r, a, b, c in zip(row[:len(keys)], first, end, content.view(np.int64).tolist()):
                    if c in asked[r]:
                        own = words[rows[r] + a:rows[r] + b]
                        out.append((c, np.unique(shingles(own, np.array([0, len(own)]), n, False)[0]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c for c, _ in out], pa.int64()), pa.array([s for _, s in out], pa.list_(pa.int64()))],
                    ["content", "shingles"])
    return run


def _verify(similarity: float):
    """Links each line to the first one that it reaches among similar lines of its bucket."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        first, second = (k.as_py() for k in key[1:])
        table = table.sort_by("key")
        bucket, block, content = (np.asarray(table[c]) for c in ("key", "block", "content"))
        sets = [np.asarray(x.values) for x in table["shingles"]]
        size, root = np.array([len(x) for x in sets]), np.arange(len(sets))
        edge = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1, append=bucket[-1] + 1))
        for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
            left, right = a + np.flatnonzero(block[a:b] == first), a + np.flatnonzero(block[a:b] == second)
            if len(left) and len(right):
                both = common([sets[i] for i in left], [sets[i] for i in right])
                around = np.zeros((b - a, b - a), bool)
                around[np.ix_(left - a, right - a)] = both >= similarity * (size[left][:, None] + size[right] - both)
                root[a:b] = a + least_reachable(around | around.T)
        linked = root != np.arange(len(sets))
        return pa.table({"a": content[root[linked]], "b": content[linked]})
    return run


def similar_lines(docs: DataFrame, index: DataFrame, n: int, similarity: float) -> DataFrame:
    """(a, b): content hashes of lines that collide in a band and are similar.

    All lines of a band's bucket are compared with each other, block against
    block, and enough of the links are returned to connect whatever is connected.
    """
    lines = index.where(F.size("keys") > 0)
    keys = lines.select("content", "keys").distinct().select("content", F.explode("keys").alias("key"))
    buckets = keys.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
                                      F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = stored(keys.join(buckets, "key"))
    places = (lines.join(members.select("content").distinct(), "content", "left_semi")
              .groupBy("content").agg(F.min("doc_id").alias("doc_id"))
              .groupBy("doc_id").agg(F.collect_list("content").alias("contents")))
    sets = stored(docs.join(places.hint("merge"), "doc_id").select("text", "contents")
                  .mapInArrow(_line_sets(n), "content long, shingles array<long>").dropDuplicates(["content"]))
    # Small buckets are bundled, so that a step of a task has about as much to do as with one block of a large one.
    bundles = members.count() // (4 * BLOCK) + 1
    blocks = (members.join(sets, "content")
              .withColumn("bundle", F.when(F.col("blocks") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(bundles))))
              .withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (blocks.select("key", "content", "shingles", "block", "bundle",
                          F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
            .groupBy("bundle", "one", "two").applyInArrow(_verify(similarity), "a long, b long"))


def _passages(marked: DataFrame) -> DataFrame:
    """The repeated paragraphs of each document as passages.

    Paragraphs that overlap are one passage, as are two that also follow each other in the document ``other``
    with at most GAP words between them.
    """
    along = Window.partitionBy("doc_id", "other").orderBy("first", "end")
    order = Window.partitionBy("doc_id").orderBy("first", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    following = F.lead("first").over(along)
    same = (following - F.col("end") <= GAP) & (F.abs(F.lead("shift").over(along) - F.col("shift")) <= SHIFT)
    return (marked.repartition("doc_id").withColumn("until", F.when(same, F.greatest("end", following)).otherwise(F.col("end")))
            .withColumn("new", (F.col("first") > F.coalesce(F.max("until").over(before), F.lit(-1))).cast("int"))
            .withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(
                F.min("first").cast("long").alias("first_word"), F.max("end").cast("long").alias("end_word"),
                F.count(F.lit(1)).alias("n_paragraphs"), F.min("cluster").alias("cluster"),
                F.min("is_first").alias("is_first")).drop("passage")
            .where(F.col("end_word") - F.col("first_word") >= LINE))


def repeated_passages(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, first_word, end_word, n_paragraphs, cluster, is_first) of every passage that other documents share.

    ``docs`` has (doc_id, text).  Every passage of 50 words or more that stands
    in two documents word for word is found, as are lines of at least LINE
    words with a Jaccard similarity of ``similarity`` on ``n``-word shingles.
    Passages inside other text may also differ by a word in about 30: both
    sides of the change are found and joined.  Less than LINE words in common
    are no passage.
    Overlapping paragraphs are reported as one passage, by word positions from
    0.  ``is_first`` marks passages whose every paragraph has its first place
    there; the others can go.  ``cluster`` names one component the passage
    belongs to.  Shorter, empty and NULL texts have no passages, nor have rows
    without doc_id.  Rows that repeat a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    index = stored(docs.mapInArrow(
        _index(n, tune_bands(similarity)), "doc_id long, first int, end int, content long, keys array<long>"))
    groups = components(similar_lines(docs, index, n, similarity))
    places = index.select("doc_id", "first", "end", "content")
    shared = (places.groupBy("content").agg(
        F.min(F.struct("doc_id", "first")).alias("start"), F.max(F.struct("doc_id", "first")).alias("last"))
        .join(groups.withColumnRenamed("node", "content"), "content", "left"))
    several = F.col("start.doc_id") < F.col("last.doc_id")
    alone = shared.where(F.col("component").isNull() & several).select(
        "content", "start", "last", F.col("content").alias("cluster"))
    grouped = shared.where("component is not null")
    wide = (grouped.groupBy("component").agg(F.min("start").alias("start"), F.max("last").alias("last"))
            .where(several).select("component", "start", "last"))
    repeated = alone.unionByName(
        grouped.select("content", "component").join(wide, "component").withColumnRenamed("component", "cluster"))
    other = F.when(F.col("start.doc_id") < F.col("doc_id"), F.col("start")).otherwise(F.col("last"))
    marked = places.join(repeated, "content").select(
        "doc_id", "first", "end", "cluster", other["doc_id"].alias("other"), (other["first"] - F.col("first")).alias("shift"),
        ((F.col("start.doc_id") == F.col("doc_id")) & (F.col("start.first") == F.col("first"))).alias("is_first"))
    return _passages(marked)
