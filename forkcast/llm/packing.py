"""Packs tokenized documents into sequences of a fixed size by best-fit decreasing.

Pieces of one length are interchangeable, so the plan needs only the number
of pieces of each length, which no corpus can make longer than a sequence.
Every piece then finds its place from its rank among all pieces, longest
first.  The result is that of placing one document after another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from forkcast.llm.bpe import word_encoder
from forkcast.llm.tables import stored
from forkcast.llm.words import row_pieces

END_ID = 0


class OpenSequences:
    """Groups of equally full sequences.  A segment tree over the room they have left finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)  # groups below each node
        self.groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences with numbers from ``first`` on have ``room`` left."""
        if room and count:
            self.groups[room].append((first, count))
            self._count(room, 1)

    def take(self, size: int) -> tuple[int, int, int] | None:
        """Removes and returns a group (room, first, count) with the least room that holds ``size``."""
        node = self.leaves + size
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, *self.groups[room].pop()


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """The plan for ``counts`` pieces of each length, as rows (first rank, length, per sequence, first sequence, offset).

    Ranks number all pieces from 0, longest first.  The pieces from a row's
    first rank on fill one sequence after another, ``per sequence`` at a time.
    """
    plan, rank, sequences = [], 0, 0
    tree = OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            found = tree.take(length)
            if not found:
                new = -(-left // (capacity // length))
                found, sequences = (capacity, sequences, new), sequences + new
            room, first, count = found
            each = room // length
            full = min(count, left // each)
            # Whole sequences first, then the one that takes the last pieces of this length.
            for taken, n in ((full, each), (int(full < count), min(each, left - full * each))):
                if taken and n:
                    plan.append((rank, length, n, first, capacity - room))
                    tree.add(room - n * length, first, taken)
                    rank, left = rank + taken * n, left - taken * n
                    first, count = first + taken, count - taken
            tree.add(room, first, count)
    return np.array(plan, np.int64).reshape(-1, 5)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task and each row's rank among the task's rows of its length."""
    task, seen = TaskContext.get().partitionId(), np.zeros(1, np.int64)
    for batch in batches:
        lengths = np.asarray(batch["length"])
        seen = np.pad(seen, (0, max(0, int(lengths.max(initial=0)) + 1 - len(seen))))
        order = np.argsort(lengths, kind="stable")
        counts = np.bincount(lengths, minlength=len(seen))
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths)) + np.repeat(seen - np.cumsum(counts) + counts, counts)
        seen = seen + counts
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(rank)], [*batch.schema.names, "task", "rank"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Every row of ``pieces`` with its ``sequence_id`` and its ``offset`` in that sequence.

    ``length`` is a piece's size.  Rows whose length is NULL, below 1 or above
    ``capacity`` have no place: both columns are NULL.  Other columns are kept;
    own columns named like the two new ones are replaced.  Repeated rows each
    get a place.
    """
    fits = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(F.struct("*").alias("row"), F.when(fits, F.col("length")).otherwise(0).cast("int").alias("length"))
    numbered = stored(rows.mapInArrow(_number, StructType(
        [*rows.schema.fields, StructField("task", IntegerType()), StructField("rank", LongType())])))
    sizes = numbered.where("length > 0").groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit(counts, capacity)
    longer = {length: sum(n for other, n in counts.items() if other > length) for length in counts}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, fits = np.asarray(batch["length"]), np.asarray(batch["length"]) > 0
            sequence, offset = np.zeros((2, len(length)), np.int64)
            kinds, which = np.unique(length[fits], return_inverse=True)
            rank = np.array([longer[k] for k in kinds.tolist()], np.int64)[which] + np.asarray(batch["before"])[fits]
            row = np.searchsorted(plan[:, 0], rank, "right") - 1
            start, size, each, first, used = plan[row].T
            sequence[fits], offset[fits] = first + (rank - start) // each, used + (rank - start) % each * size
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(sequence, mask=~fits), pa.array(offset, mask=~fits)], ["row", "sequence_id", "offset"])
    schema = StructType([numbered.schema["row"]]).add("sequence_id", LongType()).add("offset", LongType())
    return (numbered.join(starts, ["length", "task"], "left")
            .select("row", "length", (F.coalesce("earlier", F.lit(0)) + F.col("rank")).alias("before"))
            .mapInArrow(place, schema).select("row.*", "sequence_id", "offset"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document: its tokens and the end id 0, cut into pieces.

    Only documents of more than ``capacity`` tokens are cut, into pieces of
    that length and a last one that may be shorter; ``start`` counts the ids
    before a piece.  ``ids`` are little-endian unsigned 32-bit numbers, as flat
    token files hold them.  NULL and empty texts are the end id alone.  Repeated
    rows and rows without doc_id are documents of their own.  ``tokenizer`` is a
    tokenizer file that lies at the same path on every node.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for texts in row_pieces(batch, "text"):
                ids, rows = encoder.encode(texts["text"])
                ids = np.insert(ids, rows[1:], END_ID).astype("<u4")
                sizes = np.diff(rows) + 1
                cuts = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), cuts)
                piece = np.arange(len(doc)) - (np.cumsum(cuts) - cuts)[doc]
                length = np.minimum(sizes[doc] - piece * capacity, capacity)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [texts["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                     pa.array(length), pa.Array.from_buffers(
                         pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)])],
                    ["doc_id", "piece", "start", "length", "ids"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): the ids of each sequence's pieces in order, from packed ``token_pieces``."""
    return (packed.where("sequence_id is not null").groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
            .select("sequence_id", "length", F.aggregate(
                "pieces", F.lit(b""), lambda joined, piece: F.concat(joined, piece["ids"])).alias("ids")))
