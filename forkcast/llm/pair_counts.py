"""Counts over the whole corpus which tokens of two tokenizers stand for the same bytes.

The documents are encoded once, and a first pass finds the linked pairs of token ids.  Every pair gets a slot of a
minimal perfect hash, and the tasks' counts are summed in a tree as dense
vectors over the slots.  A second pass aligns the documents again and looks
the counts up.  The hash is cut into segments that lie in the shared folder.
Tasks read those they need, so none travels through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm import perfect_hash
from forkcast.llm.alignment import Aligned, Pair, tokenizer_pair
from forkcast.llm.tables import stored
from forkcast.llm.words import row_pieces
from forkcast.session import checkpoint_root, new_attempt

SEGMENT_PAIRS = 1 << 16  # pairs of a segment, on average
SEGMENTS_KEPT = 64  # segments, of about 2 MB each, that a worker remembers
TOKENS = 1 << 18  # tokens that are aligned at a time
HELD = 1 << 21  # pairs that a task counts before it hands them on
BRANCHES = 64  # vectors that one step of the tree adds up
HASH = "sizes array<long>, marks binary, pairs binary"


def _summed(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair with the sum of its counts."""
    order = np.argsort(pairs, kind="stable")
    pairs, docs = pairs[order], docs[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    return pairs[first], np.add.reduceat(docs, first) if len(first) else docs


def _tokens(first: str, second: str):
    """Arrow function: (doc_id, a, b), the ids of every text under both tokenizers, as numbers of each one's ``kind``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(first, second)
        for batch in batches:
            for some in row_pieces(batch, "text", 1 << 20):
                columns = [some["doc_id"]]
                for side, (ids, doc) in zip(tokenizers.sides, tokenizers.encode(some["text"].to_pylist())):
                    ends = side.kind.itemsize * np.searchsorted(doc, np.arange(len(some) + 1)).astype(np.int32)
                    columns.append(pa.Array.from_buffers(
                        pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(side.kind))]))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "a", "b"])
    return run


def _aligned(batches: Iterator[pa.RecordBatch], tokenizers: Pair) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Some rows of tokens at a time, with their alignment."""
    for batch in batches:
        for some in row_pieces(batch, "a", TOKENS * tokenizers.sides[0].kind.itemsize):
            encoded = [(np.frombuffer(b"".join(some[name].to_pylist()), side.kind).astype(np.int64),
                        np.repeat(np.arange(len(some)), np.asarray(pc.binary_length(some[name])) // side.kind.itemsize))
                       for name, side in zip(("a", "b"), tokenizers.sides)]
            yield some, Aligned(encoded, len(some), tokenizers)


def _documents_of_pairs(first: str, second: str):
    """Arrow function: (task, pair, docs), how many of a task's documents link each pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(first, second)
        tokenizers.memory.forget()  # all texts are encoded
        width = tokenizers.sides[1].count
        task = TaskContext.get().partitionId()

        def rows(pairs: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), task)), pa.array(pairs), pa.array(docs)],
                                              ["task", "pair", "docs"])
        pairs, docs = np.zeros((2, 0), np.int64)
        for _, aligned in _aligned(batches, tokenizers):
            linked = [np.unique(pair * aligned.count + doc) for doc, pair, _ in aligned.links(width)]
            found = np.unique(np.concatenate([np.zeros(0, np.int64), *linked])) // aligned.count
            pairs, docs = _summed(np.concatenate([pairs, found]), np.concatenate([docs, np.ones_like(found)]))
            if len(pairs) > HELD:
                yield rows(pairs, docs)
                pairs, docs = np.zeros((2, 0), np.int64)
        yield rows(pairs, docs)
    return run


def _hash_segment(key: tuple, table: pa.Table) -> pa.Table:
    """The perfect hash of a segment's pairs, with the pairs in the order of their slots to check a find by."""
    pairs = np.asarray(table["pair"])
    sizes, marks = perfect_hash.build(pairs)
    ordered = np.empty_like(pairs)
    ordered[perfect_hash.PerfectHash(sizes, marks).slots(pairs)] = pairs
    return pa.table({"segment": [key[0].as_py()], "sizes": [sizes], "marks": [marks.tobytes()], "pairs": [ordered.tobytes()]})


@lru_cache(maxsize=SEGMENTS_KEPT)
def _segment(folder: str, segment: int, counted: bool) -> tuple[perfect_hash.PerfectHash, np.ndarray, np.ndarray | None]:
    """A stored segment: its hash, its pairs and, once they are known, their counts."""
    path = re.sub("^file:/+", "/", folder) + f"/segment={segment}"
    row = pq.read_table(path, columns=["sizes", "marks", "pairs"] + ["counts"] * counted, partitioning=None).to_pylist()[0]
    return (perfect_hash.PerfectHash(row["sizes"], np.frombuffer(row["marks"], np.uint8)),
            np.frombuffer(row["pairs"], np.int64), np.frombuffer(row["counts"], np.int64) if counted else None)


def _slots(keys: perfect_hash.PerfectHash, known: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    slots = keys.slots(pairs)
    if (known[slots] != pairs).any():
        raise ValueError("the documents have changed since their pairs were counted")
    return slots


def _dense(folder: str):
    """Arrow function: the counts of some tasks as one vector over a segment's slots."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        keys, known, _ = _segment(folder, key[0].as_py(), False)
        counts = np.zeros(len(known), np.int64)
        np.add.at(counts, _slots(keys, known, np.asarray(table["pair"])), np.asarray(table["docs"]))
        return pa.table({"segment": [key[0].as_py()], "part": [key[1].as_py()], "counts": [counts.tobytes()]})
    return run


def _add(key: tuple, table: pa.Table) -> pa.Table:
    """The sum of some vectors of one segment."""
    total = sum(np.frombuffer(vector.as_py(), np.int64) for vector in table["counts"])
    return pa.table({"segment": [key[0].as_py()], "part": [key[1].as_py()], "counts": [total.tobytes()]})


def count_pairs(tokens: DataFrame, first: str, second: str) -> tuple[str, int]:
    """Stores how many documents link each pair of ids; returns the folder and its number of segments."""
    spark = tokens.sparkSession
    partial = stored(tokens.mapInArrow(_documents_of_pairs(first, second), "task long, pair long, docs long"))
    found, tasks = partial.agg(F.approx_count_distinct("pair"), F.coalesce(F.max("task") + 1, F.lit(0))).first()
    segments = found // SEGMENT_PAIRS + 1
    segment = (F.col("pair") % segments).alias("segment")
    hashed, counted = (f"{checkpoint_root(spark)}/{name}-{new_attempt()}" for name in ("pairs", "counts"))
    (partial.select("pair").distinct().groupBy(segment).applyInArrow(_hash_segment, f"segment long, {HASH}")
     .write.partitionBy("segment").parquet(hashed))
    vector = "segment long, part long, counts binary"
    part = F.floor(F.col("task") / BRANCHES).alias("part")
    vectors = partial.groupBy(segment, part).applyInArrow(_dense(hashed), vector)
    parts = -(-tasks // BRANCHES)
    while parts > 1:
        vectors = vectors.withColumn("part", F.floor(F.col("part") / BRANCHES)).groupBy("segment", "part").applyInArrow(_add, vector)
        parts = -(-parts // BRANCHES)
    (spark.read.schema(f"{HASH}, segment long").parquet(hashed).join(vectors.drop("part"), "segment")
     .write.partitionBy("segment").parquet(counted))
    return counted, segments


def _highest(width: int):
    """Arrow function: (first, most), the highest count of each first id in some segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch["pairs"], batch["counts"]):
                ids, counts = np.frombuffer(pairs.as_py(), np.int64) // width, np.frombuffer(counts.as_py(), np.int64)
                most = np.zeros(ids.max() + 1, np.int64)
                np.maximum.at(most, ids, counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(most)), pa.array(most[most > 0])], ["first", "most"])
    return run


def aligned_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of every document of ``docs`` (doc_id, text) align under two tokenizers.

    ``first`` is a byte-level BPE file of the ``tokenizers`` library and
    ``second`` a sentencepiece model, both at the same path on every node.
    Groups of tokens lie between bytes where both tokenizers end a token, and
    each first token of a group is linked with each second one.  A pair of ids
    counts once for each document that links it.  Columns: n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose pair has the highest count of its
    first id), count_sum (over all links) and groups, as ``a1,a2|b1;a3|b2``.

    NULL and empty texts, and texts that a tokenizer does not give back byte for
    byte, have no tokens.  Repeated rows are documents of their own.
    """
    tokens = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tokens(first, second), "doc_id long, a binary, b binary"))
    folder, segments = count_pairs(tokens, first, second)
    width = tokenizer_pair(first, second).sides[1].count
    counted = docs.sparkSession.read.schema(f"{HASH}, counts binary, segment long").parquet(folder)
    # No longer than the first vocabulary.
    highest = dict(counted.select("pairs", "counts").mapInArrow(_highest(width), "first long, most long")
                   .groupBy("first").agg(F.max("most")).collect())
    most = np.zeros(max(highest, default=0) + 1, np.int64)
    most[list(highest)] = list(highest.values())

    def count_of(pairs: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(pairs, return_inverse=True)
        counts, segment = np.empty_like(distinct), distinct % segments
        for one in np.unique(segment).tolist():
            keys, known, found = _segment(folder, one, True)
            counts[segment == one] = found[_slots(keys, known, distinct[segment == one])]
        return counts[which]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(first, second)
        ids = max(side.count for side in tokenizers.sides)
        names = pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(ids)])
        for some, aligned in _aligned(batches, tokenizers):
            links, best, total = np.zeros((3, aligned.count), np.int64)
            for doc, pair, times in aligned.links(width):
                count = count_of(pair)
                links += aligned.per_doc(doc, times)
                best += aligned.per_doc(doc, times * (count == most[pair // width]))
                total += aligned.per_doc(doc, times * count)
            yield pa.RecordBatch.from_arrays(
                [some["doc_id"], *map(pa.array, (aligned.per_doc(aligned.doc[0]), aligned.per_doc(aligned.doc[1]),
                                                 aligned.per_doc(aligned.doc_of_group), links, best, total)),
                 aligned.groups(names, ids)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    return tokens.mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
