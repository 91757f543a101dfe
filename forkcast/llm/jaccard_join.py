"""Exact Jaccard self-join of documents on word n-grams, by partitioning the universe of shingle hashes.

Shingle hashes are uniform 64-bit numbers.  For sets of one size band the
hash range is cut into segments.  Two sets that differ in at most ``e``
shingles must agree in one of ``e + 1`` segments, or differ by one shingle in
one of half as many; ``allocate`` picks the cheaper mix.  Sets that share a
segment key form candidate clusters, and every pair of a cluster is verified
on its full shingle sets, block against block.

At lower similarities segments are so short that common passages would join
most documents into one cluster.  There, the keys are a set's rarest shingles:
two similar sets share one of those, and rare ones seldom stem from a passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.components import components
from forkcast.llm.tables import stored
from forkcast.llm.words import distinct, mix, row_pieces, shingles, word_hashes

BLOCK = 256  # distinct sets of a cluster compared with each other in one task step
SHORT = 1  # a segment of so few shingles says little about a document, so it is left out of the index
RAREST = 90  # below this percentage, the rarest shingles are the keys
BUCKET = 8_000_000  # shingles that one task counts


def allocate(size: int, errors: int) -> tuple[int, int]:
    """(exact segments, one-deletion segments) that cover ``errors`` differences at the least cost.

    An exact segment gives one key, a one-deletion segment one for itself and
    one for each shingle left out, but it is twice as long.  The cost adds to
    the keys the accidental matches they bring, which halve with every shingle.
    """
    units = errors + 1
    length = size / units

    def cost(pairs: int) -> float:
        exact, keys = units - 2 * pairs, 2 * length + 1
        return exact * (1 + 100 * 0.5 ** length) + pairs * keys * (1 + 100 * 0.5 ** (2 * length - 1))
    pairs = min((0, units // 2), key=cost)
    return units - 2 * pairs, pairs


@lru_cache(maxsize=None)
def _segments(top: int, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For the band that ends at ``top``: inner cut points of the hash range, budget of each segment, spare ones."""
    errors = 2 * top * (100 - percent) // (100 + percent)
    exact, pairs = allocate(top, errors)
    # Segments beyond those needed make up for short ones.  Lengths follow a Poisson distribution, and the
    # smallest sets of the band have the shortest segments.
    length = top / 1.3 / (errors + 1)
    short = (errors + 1) * (1 + length) * math.exp(-length)
    spare = math.ceil(short + 3 * math.sqrt(short)) if errors >= 4 and not pairs else 0
    budget = np.array([1] * (exact + spare) + [2] * pairs)
    share = np.cumsum(budget)[:-1] / budget.sum()
    return (share * 2.0 ** 64).astype(np.uint64), budget, spare


@lru_cache(maxsize=1 << 16)
def _plans(n: int, percent: int) -> tuple[tuple[int, int], ...]:
    """(band top, segments to index) for each band in which a set of ``n`` shingles may find a partner."""
    largest, top, plans = n * 100 // percent, 9, []
    while top < n:
        top = top * 13 // 10
    while True:
        _, budget, spare = _segments(top, percent)
        need = (n + min(top, largest)) * (100 - percent) // (100 + percent) + 1 + spare
        plans.append((top, int(np.searchsorted(np.cumsum(budget), need)) + 1))
        if largest <= top:
            return tuple(plans)
        top = top * 13 // 10


def segment_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The index keys of one set, given as ascending distinct hashes.

    Two sets whose Jaccard similarity is at least ``percent`` / 100 share a key.
    """
    out, scrambled = [], mix(hashes ^ np.uint64(0x5BD1E995))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled, dtype=np.uint64)])
    for top, count in _plans(len(hashes), percent):
        cuts, budget, spare = _segments(top, percent)
        at = np.concatenate([[0], np.searchsorted(hashes, cuts), [len(hashes)]])[:count + 1]
        size, budget = np.diff(at), budget[:count]
        salt = np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B1) + np.uint64(top << 32)
        keys = sums[at[1:]] - sums[at[:-1]] + salt
        short = (size <= SHORT) & (budget == 1)
        kept = ~short if short.sum() <= spare else np.ones(count, bool)
        out.append(mix(keys + size.astype(np.uint64))[kept])
        for i in np.flatnonzero((budget == 2) & (size > 0)):
            out.append(mix(keys[i] - scrambled[at[i]:at[i + 1]] + np.uint64(size[i] - 1)))
    return np.concatenate(out)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, their row offsets, and a 16-byte fingerprint of each set."""
    values, rows = distinct(*shingles(*word_hashes(texts), n, short=True))
    prints = np.empty((len(rows) - 1, 2), np.uint64)
    for i, salt in enumerate((0x1234567, 0x89ABCDE)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(salt)), dtype=np.uint64)])
        prints[:, i] = sums[rows[1:]] - sums[rows[:-1]]
    return values, rows, prints


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(16), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _index(n: int, percent: int | None):
    """Size and fingerprint of each row's set, and its index keys unless ``percent`` is None."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in row_pieces(batch, "text"):
                values, rows, prints = shingle_sets(piece["text"], n)
                keys = []
                for k, node in enumerate(prints[:, 0].tolist()):
                    new = percent is not None and rows[k + 1] > rows[k] and node not in seen
                    keys.append(segment_keys(values[rows[k]:rows[k + 1]], percent) if new else np.zeros(0, np.uint64))
                    seen.add(node)
                if len(seen) > 1_000_000:
                    seen.clear()
                at = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    piece["doc_id"], pa.array(np.diff(rows)), _binary(prints), pa.array(prints[:, 0].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(keys).view(np.int64)))],
                    ["doc_id", "n_shingles", "print", "node", "keys"])
    return run


def _dealt(n: int, buckets: int):
    """The shingles of each piece of the documents by ranges of their hash, with the document's place in the piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in row_pieces(batch, "text"):
                for at in range(0, len(piece), 1 << 16):
                    values, rows, prints = shingle_sets(piece["text"].slice(at, 1 << 16), n)
                    size, new = np.diff(rows), np.zeros(len(prints), bool)
                    for k, node in enumerate(prints[:, 0].tolist()):
                        new[k] = size[k] > 0 and node not in seen
                        seen.add(node)
                    if len(seen) > 1_000_000:
                        seen.clear()
                    if not new.any():
                        continue
                    values, size, nodes = values[np.repeat(new, size)], size[new], prints[new, 0]
                    bucket = ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
                        np.min_scalar_type(buckets))
                    order = np.argsort(bucket, kind="stable")
                    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                    places = np.repeat(np.arange(len(size), dtype=np.uint16), size)[order]
                    hashes = values.astype(np.uint32)[order]
                    about = np.stack([nodes.view(np.int64), size], axis=1).tobytes()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(buckets, nodes.sum(dtype=np.uint64).view(np.int64))),
                        pa.array(np.arange(buckets, dtype=np.int32)),
                        pa.array([about, *[None] * (buckets - 1)], pa.binary()),
                        pa.array([hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                        pa.array([places[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                        ["piece", "bucket", "about", "hashes", "places"])
    return run


def _shared(table: pa.Table) -> pa.Table:
    """Of the pieces' shingles in one bucket, those that stand in more than one set, and in how many."""
    hashes = [np.frombuffer(x, np.uint32) for x in table["hashes"].to_pylist()]
    _, which, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    often = np.split(np.minimum(counts, 65535).astype(np.uint16)[which], np.cumsum([len(x) for x in hashes])[:-1])
    places = [np.frombuffer(x, np.uint16) for x in table["places"].to_pylist()]
    out = table.select(["piece", "bucket", "about"])
    for name, parts in (("hashes", hashes), ("places", places), ("often", often)):
        out = out.append_column(name, pa.array([x[k > 1].tobytes() for x, k in zip(parts, often)], pa.binary()))
    return out


def _rarest(percent: int):
    """The keys of the sets of one piece.

    A set of ``n`` shingles shares at least ``percent`` / 100 of them with a similar one, so one of its
    ``n`` - that + 1 rarest.  Those that no other set has come first and need no key.
    """
    def run(table: pa.Table) -> pa.Table:
        about = np.frombuffer(next(x for x in table["about"].to_pylist() if x), np.int64).reshape(-1, 2)
        hashes, places, often = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (
            ("hashes", np.uint32), ("places", np.uint16), ("often", np.uint16)))
        sizes = [len(x) // 4 for x in table["hashes"].to_pylist()]
        keys = np.repeat(np.asarray(table["bucket"], np.int64) << 32, sizes) | hashes.astype(np.int64)
        order = np.lexsort((keys, often, places))
        keys, places = keys[order], places[order]
        found = np.bincount(places, minlength=len(about))
        wanted = found + 1 + -percent * about[:, 1] // 100
        kept = np.arange(len(places)) - (np.cumsum(found) - found)[places] < wanted[places]
        return pa.table({"node": about[places[kept], 0], "key": keys[kept]})
    return run


def rarest_keys(docs: DataFrame, total: int, n: int, percent: int) -> DataFrame:
    """(node, key) for each set of ``docs`` that may link; ``total`` is about the number of shingles.

    Shingles are told apart by 32 bits within their bucket, so a chance match may only add a candidate.
    """
    return (docs.mapInArrow(_dealt(n, max(32, total // BUCKET + 1)),
                            "piece long, bucket int, about binary, hashes binary, places binary")
            .groupBy("bucket").applyInArrow(
                _shared, "piece long, bucket int, about binary, hashes binary, places binary, often binary")
            .groupBy("piece").applyInArrow(_rarest(percent), "node long, key long"))


def _candidate_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in row_pieces(batch, "text"):
                values, rows, prints = shingle_sets(piece["text"], n)
                same = pc.equal(_binary(prints), piece["print"])
                sets = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(piece), [None, pa.py_buffer(rows.astype(np.int64) * 8), pa.py_buffer(values)])
                out = piece.drop_columns(["text"]).append_column("shingles", sets.cast(pa.binary()))
                yield out.filter(same)
    return run


def common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    _, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    shared = np.bincount(column) > 1
    column, owner = (np.cumsum(shared) - 1)[column[keep := shared[column]]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total, width = np.zeros((len(left), len(right)), np.float32), min(4096, int(shared.sum()) or 1)
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        marks = np.zeros((len(left) + len(right), width), np.float32)
        marks[owner[a:b], column[a:b] - low] = 1
        total += marks[:len(left)] @ marks[len(left):].T
    return total.astype(np.int64)


def least_reachable(around: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    root, new = np.arange(len(around)), np.ones(len(around), bool)
    for i in range(len(around)):
        reach = np.array([i]) if new[i] else []
        while len(reach):
            root[reach], new[reach] = i, False
            reach = np.flatnonzero(around[reach].any(axis=0) & new)
    return root


def _verify(percent: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        first, second = (k.as_py() for k in key[1:])
        _, at = np.unique(np.array(table["print"].to_pylist(), object), return_index=True)
        table = table.take(pa.array(at))
        block = np.asarray(table["block"])
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        copies = np.asarray(table["copies"])
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        size = np.array([len(x) for x in sets])
        links = np.zeros(len(sets), np.int64)
        root = np.arange(len(sets))
        if len(left) and len(right):
            both = common([sets[i] for i in left], [sets[i] for i in right])
            linked = 100 * both >= percent * (size[left][:, None] + size[right] - both)
            if first == second:
                np.fill_diagonal(linked, False)
            else:
                links[right] = linked.T @ copies[left]
            links[left] += linked @ copies[right]
            around = np.zeros((len(sets), len(sets)), bool)
            around[np.ix_(left, right)] = linked
            root = least_reachable(around | around.T)
        return pa.table({"print": table["print"], "root": table["print"].take(pa.array(root)), "links": links})
    return run


def jaccard_components(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every row of ``docs`` (doc_id, text).

    Two documents link when their sets of distinct ``n``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the
    smallest doc_id reachable by links, and ``n_links`` counts linked rows.  A
    text of fewer than ``n`` words is one shingle.  A text without words, an
    empty one or NULL links with nothing and is its own component.  Repeated
    rows are documents of their own that link with each other.  A NULL doc_id
    is kept and never the smallest; only a component of such rows has NULL.
    """
    docs = docs.select("doc_id", "text")
    index = stored(docs.mapInArrow(_index(n, None if percent < RAREST else percent),
                                   "doc_id long, n_shingles long, print binary, node long, keys array<long>"))
    if percent < RAREST:
        keys = stored(rarest_keys(docs, index.agg(F.sum("n_shingles")).first()[0] or 0, n, percent))
    else:
        keys = index.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    clusters = components(keys.join(shared, "key").select(F.col("first").alias("a"), F.col("node").alias("b")))

    sets = (index.where("n_shingles > 0").groupBy("print", "node")
            .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    members = stored(sets.join(clusters, "node").drop("node"))
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("print"), "blocks").cast("int"))
    # The members grow with the documents, so their texts are fetched by a shuffle at any size.
    candidates = (docs.join(members.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")))
                  .select("text", "print", "copies", "component", "blocks", "block"))
    blocks = (candidates.mapInArrow(_candidate_sets(n), "print binary, copies long, component long, blocks int, "
                                    "block int, shingles binary")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    verified = stored(
        blocks.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
        .groupBy("component", "one", "two").applyInArrow(_verify(percent), "print binary, root binary, links long"))

    joined = components(verified.select(F.col("root").alias("a"), F.col("print").alias("b")))
    counts = verified.groupBy("print").agg(F.sum("links").alias("links"))
    known = (sets.join(counts, "print", "left").join(joined.withColumnRenamed("node", "print"), "print", "left")
             .select("print", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "print").alias("component")))
    least = known.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = known.join(least, "component").select("print", "component_id", "n_links")
    return (index.where("n_shingles > 0").join(classes, "print")
            .select("doc_id", "n_shingles", "component_id", "n_links")
            .unionByName(index.where("n_shingles = 0").select(
                "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))))
