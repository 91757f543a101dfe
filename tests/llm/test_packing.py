"""Packed sequences against placing one document after another, and against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkcast.llm import jobs, packing


def one_by_one(lengths, capacity):
    """The number of sequences when each piece, longest first, goes to the fullest sequence that holds it."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


def check_places(rows, capacity):
    """Every sequence is filled from 0 on without gap or overlap; returns the number of sequences."""
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(bins)


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_placing_one_by_one(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 60))
    lengths = np.concatenate([rng.integers(1, capacity + 1, rng.integers(0, 200)), np.full(rng.integers(0, 90), (capacity + 2) // 3)])
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = packing.best_fit(counts, capacity)
    ends = [*plan[1:, 0].tolist(), len(lengths)]
    used = {first + i // each for (start, _, each, first, _), end in zip(plan.tolist(), ends) for i in range(end - start)}
    assert len(used) == one_by_one(lengths.tolist(), capacity)


def test_pack_any_table(spark):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 33, 3000).tolist()
    rows = [(i, n, "own", "task") for i, n in enumerate(lengths)] + [(None, None, "a", "b"), (-1, 0, "a", "b"), (-2, 33, "a", "b")]
    rows += [(0, lengths[0], "own", "task")] * 3
    pieces = spark.createDataFrame(rows, "rank long, length long, offset string, task string").repartition(7)
    got = packing.pack(pieces, 32)
    assert got.columns == ["rank", "length", "task", "sequence_id", "offset"]
    got = got.collect()
    assert sorted((r.rank or 0, r.length or 0) for r in got) == sorted((r[0] or 0, r[1] or 0) for r in rows)
    placed = [r for r in got if r.sequence_id is not None]
    assert len(placed) == len(rows) - 3 and all(r.offset is None for r in got if r.sequence_id is None)
    assert check_places(placed, 32) == one_by_one(lengths + [lengths[0]] * 3, 32)
    assert packing.pack(pieces.limit(0), 32).count() == 0


def test_documents_keep_their_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    texts = [None, "", "a b c", "word " * 700, "x" * 90, "Été 123 ", "one two three four"] * 2
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")],
                                 "doc_id long, text string, piece string")
    library = Tokenizer.from_file(path)
    expected = sorted((i % 9 if i < len(texts) else -1, [*library.encode(t or "", add_special_tokens=False).ids, 0])
                      for i, t in enumerate([*texts, "no id"]))
    packed = packing.pack(packing.token_pieces(docs, path, 64), 64)
    rows = packed.withColumn("crc", F.crc32("ids")).collect()
    flat = sorted((r.doc_id if r.doc_id is not None else -1, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    cut = sorted((i, k, ids[k:k + 64]) for i, ids in expected for k in range(0, len(ids), 64))
    assert flat == cut and all(r.start == 64 * r.piece and len(r.ids) == 4 * r.length for r in rows)
    assert all(r.crc == zlib.crc32(r.ids) for r in rows)
    assert check_places(rows, 64) == one_by_one([r.length for r in rows], 64)
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids) for r in rows)
    assert sum(map(len, whole.values())) == sum(len(r.ids) for r in rows)


def test_packed_documents(spark, odd_dir):
    rows = jobs.packed_documents(spark, odd_dir).collect()
    assert check_places(rows, jobs.SEQUENCE) >= sum(r.length for r in rows) / jobs.SEQUENCE
    assert len([r for r in rows if r.piece == 0]) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
