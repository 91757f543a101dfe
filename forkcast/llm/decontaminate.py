"""Finds short benchmark items inside long documents by size-partitioned MinHash containment.

Items are grouped by the size of their shingle sets.  For each group a
document is read in windows of 1.5 times the group's largest size, every half
size, so that a passage always lies in one window and makes up much of it;
then a few minimum hashes find it however long the document is.  Items found
so are verified by exact containment in the whole document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.words import distinct, row_pieces, shingles, word_hashes

ITEMS = 20_000  # benchmark items that one pass over the documents looks for
MISSED = 0.001  # accepted chance that minimum hashes alone miss an item at the threshold


def bands(largest: int, smallest: int, containment: float) -> int:
    """Minimum hashes needed so that an item of the group is missed with a chance of at most MISSED."""
    shared = containment * smallest
    return math.ceil(math.log(MISSED) / math.log(1 - shared / (1.5 * largest + 2 + smallest - shared)))


class ItemIndex:
    """Minimum hashes of benchmark items, one table for each size group."""

    def __init__(self, items: pa.Table, n: int, containment: float):
        self.n, self.containment = n, containment
        self.ids = items["item_id"].combine_chunks()
        self.values, self.rows = distinct(*shingles(*word_hashes(items["text"].combine_chunks()), n, short=False))
        sizes = np.diff(self.rows)
        group = np.ceil(np.log(np.maximum(sizes, 1)) / math.log(1.5)).astype(int)
        self.groups = []
        for g in np.unique(group[sizes > 0]).tolist():
            members = np.flatnonzero((group == g) & (sizes > 0))
            largest, smallest = int(sizes[members].max()), int(sizes[members].min())
            count = bands(largest, smallest, containment)
            factors = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + \
                np.uint64(1)
            tables = []
            for factor in factors:
                least = np.array([(self.values[self.rows[i]:self.rows[i + 1]] * factor).min() for i in members])
                order = np.argsort(least)
                tables.append((factor, least[order], members[order]))
            self.groups.append((max(1, (largest + 1) // 2), tables))

    def _candidates(self, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """(row, item) pairs whose minimum hashes meet in some window."""
        pairs = []
        for step, tables in self.groups:
            blocks = -(-np.diff(rows) // step)
            owner = np.repeat(np.arange(len(blocks)), blocks)
            first = np.concatenate([[0], np.cumsum(blocks)])[:-1]
            starts = rows[:-1][owner] + (np.arange(len(owner)) - first[owner]) * step
            for factor, least, members in tables:
                window = np.minimum.reduceat(values * factor, starts)
                for _ in range(2):
                    window[:-1] = np.where(owner[1:] == owner[:-1], np.minimum(window[:-1], window[1:]), window[:-1])
                a = np.searchsorted(least, window)
                hit = np.flatnonzero(least[np.minimum(a, len(least) - 1)] == window)
                count = np.searchsorted(least, window[hit], "right") - a[hit]
                item = np.arange(count.sum()) + np.repeat(a[hit] - np.cumsum(count) + count, count)
                pairs.append(np.stack([np.repeat(owner[hit], count), members[item]], axis=1))
        return np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int, int]]:
        """(row, item, item's shingles, those found, first word, last word) of every item a text contains."""
        words, word_rows = word_hashes(texts)
        values, rows = shingles(words, word_rows, self.n, short=False)
        found, row, ordered = [], -1, np.zeros(0, np.uint64)
        for r, i in self._candidates(values, rows).tolist() if len(values) else []:
            if r != row:
                row, own = r, values[rows[r]:rows[r + 1]]
                order = np.argsort(own, kind="stable")
                ordered = own[order]
            item = self.values[self.rows[i]:self.rows[i + 1]]
            a, b = np.searchsorted(ordered, item), np.searchsorted(ordered, item, "right")
            inside = b > a
            if inside.sum() >= self.containment * len(item):
                at = order[a[inside]]
                found.append((r, i, len(item), int(inside.sum()), int(at.min()), int(at.max()) + self.n - 1))
        return found


def contaminated(docs: DataFrame, items: DataFrame, n: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_found, containment, first_word, last_word) for each item a document contains.

    ``docs`` has (doc_id, text) and ``items`` (item_id, text).  An item counts
    as contained if at least the share ``containment`` of its distinct
    ``n``-word shingles stands anywhere in the document; the two word
    positions span their first places.  NULL, empty texts and items of fewer than ``n`` words
    match nothing.  Repeated rows on either side are reported each.  Items
    are searched in groups of at most ITEMS, with one pass over the documents for each.
    """
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    schema = ("doc_id long, item_id long, n_shingles long, n_found long, containment double, first_word long, "
              "last_word long")

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in row_pieces(batch, "text"):
                    hits = np.array(index.find(piece["text"]), np.int64).reshape(-1, 6).T
                    yield pa.RecordBatch.from_arrays(
                        [piece["doc_id"].take(pa.array(hits[0])), index.ids.take(pa.array(hits[1])), hits[2], hits[3],
                         hits[3] / hits[2], hits[4], hits[5]], schema.replace(",", "").split(" ")[::2])
        return docs.mapInArrow(run, schema)

    groups = -(-items.count() // ITEMS) or 1
    result = None
    for g in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g).toArrow()
        found = search(ItemIndex(part, n, containment))
        result = found if result is None else result.unionByName(found)
    return result
