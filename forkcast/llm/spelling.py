"""Groups spelling variants: words that differ by one letter, led by the far more frequent one.

One edit leaves the first or the last half of a word as it was, so words meet
in buckets of equal halves.  Within a bucket, a bit-sliced position index
holds, for each place and letter, the set of words with that letter there as
a row of bits.  A word is compared with 64 others by one machine operation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.tables import stored

BLOCK = 4096  # words of one bucket that meet in one task
CHUNK = 16384  # rows of many buckets that one call takes on average
QUERIES = 1024  # words compared with the index at a time
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUCKET = ["band", "tail", "half", "low", "high"]


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in the texts; only A-Z become lower case.

    NULL and empty texts have no words, and repeated rows count again.
    """
    return docs.select("doc_id", F.explode(F.regexp_extract_all(
        F.translate("text", UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def near_pairs(letters: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (a, b) of all words where b is a with one letter replaced or one inserted.

    ``letters`` holds a row of code points for each word of ``length`` or one more letters, 0 after the last.
    """
    codes = np.unique(letters, return_inverse=True)[1].reshape(letters.shape)
    count, places = letters.shape
    slices = np.zeros((places, codes.max(initial=0) + 1, -(-count // 64)), np.uint64)
    word = np.arange(count)
    bit = np.uint64(1) << (word % 64).astype(np.uint64)
    for place in range(places):
        np.bitwise_or.at(slices[place], (codes[:, place], word // 64), bit)
    is_longer = letters[:, length] != 0
    short, long = np.zeros((2, slices.shape[2]), np.uint64)
    np.bitwise_or.at(short, (word // 64)[~is_longer], bit[~is_longer])
    np.bitwise_or.at(long, (word // 64)[is_longer], bit[is_longer])
    found = [np.zeros((2, 0), np.int64)]
    queries = np.flatnonzero(~is_longer)
    for some in (queries[i:i + QUERIES] for i in range(0, len(queries), QUERIES)):
        same = np.full((len(some), len(short)), ~np.uint64(0))  # no error so far
        replaced, inserted = np.zeros_like(same), same  # one error so far
        for place in range(length):
            here, after = slices[place, codes[some, place]], slices[place + 1, codes[some, place]]
            replaced = replaced & here | same & ~here
            same = same & here
            inserted = inserted & after | same
        near = replaced & short | inserted & long
        row, column = np.nonzero(near)
        at, offset = np.nonzero(np.unpackbits(near[row, column].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        found.append(np.stack([some[row[at]], column[at] * 64 + offset]))
    return tuple(np.concatenate(found, axis=1))


def _neighbours(table: pa.Table) -> pa.Table:
    """For every row with near words in its bucket: their number, and the most frequent one."""
    text = table["word"].to_pylist()
    words, n, band, tail, low, high, block = (
        np.array(text), *(np.asarray(table[c]) for c in ("n", "band", "tail", "low", "high", "block")))
    half = np.asarray(table["half"].combine_chunks().dictionary_encode().indices)
    bucket = np.unique(np.stack([tail, half, low, high]), axis=1, return_inverse=True)[1].reshape(-1)
    order = np.lexsort((words, -n))
    rank = np.argsort(order)
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    for length in np.unique(band).tolist():
        rows = np.flatnonzero(band == length)
        letters = words[rows].astype(f"U{length + 1}").view(np.uint32).reshape(len(rows), length + 1)
        a, b = near_pairs(letters, length)
        first = letters[:, :length // 2]
        # Pairs with both halves equal belong to the bucket of their first half, and those within one block to the block itself.
        keep = (bucket[rows[a]] == bucket[rows[b]]) & ~(tail[rows[a]] & (first[a] == first[b]).all(axis=1))
        keep &= (low == high)[rows[a]] | (block[rows[a]] != block[rows[b]])
        a, b = a[keep], b[keep]
        inserted = letters[b, length] != 0
        a, b = rows[np.concatenate([a, b[inserted]])], rows[np.concatenate([b, a[inserted]])]
        near += np.bincount(a, minlength=len(n))
        np.minimum.at(best, a, rank[b])
    found = np.flatnonzero(near)
    form = order[best[found]]
    return pa.table({"word": table["word"].take(pa.array(found)), "n_near": near[found],
                     "form": table["word"].take(pa.array(form)), "form_n": n[form]})


def near_words(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """(word, n_near, form, form_n) for every word of ``vocabulary`` (word, n) that has others one edit away.

    ``form`` is the most frequent of them, in a tie the first in code-point order.
    Words have at least ``shortest`` letters, and no word comes twice.
    """
    size = F.char_length("word")
    halves = [F.struct((size - i).alias("band"), F.lit(tail).alias("tail"),
                       (F.right if tail else F.left)("word", F.floor((size - i) / 2).cast("int")).alias("half"))
              for i in (0, 1) for tail in (False, True)]
    keyed = vocabulary.select("word", "n", F.explode(F.array(*halves)).alias("key")).select(
        "word", "n", "key.*").where(F.col("band") >= shortest)
    large = (keyed.groupBy("band", "tail", "half").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
             .withColumn("blocks", F.ceil(F.col("size") / BLOCK)).drop("size"))
    blocks = F.coalesce("blocks", F.lit(1))
    rows = (keyed.join(large, ["band", "tail", "half"], "left")
            .withColumn("block", F.pmod(F.xxhash64("word"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    chunks = max(1, vocabulary.count() * len(halves) // CHUNK)
    found = (rows.select("word", "n", *BUCKET, "block", F.pmod(F.xxhash64(*BUCKET), F.lit(chunks)).alias("chunk"))
             .groupBy("chunk").applyInArrow(_neighbours, "word string, n_near long, form string, form_n long"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.col1")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from word to word ends; each round doubles the steps."""
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word in ``words`` (one row for each occurrence).

    Words have at least ``shortest`` letters and ``least`` occurrences (``n``).
    Two are near if one letter more, less or other makes them equal; ``n_near``
    counts a word's near ones.  ``form`` is the most frequent near word if it
    has ``ratio`` times the word's occurrences, else NULL, and ``form_n`` is its
    count.  ``root`` is the last word that forms lead to.  NULL words don't count.
    """
    vocabulary = stored(words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= least))
    led = F.col("form_n") >= F.col("n") * ratio
    joined = stored(vocabulary.join(near_words(vocabulary, shortest), "word", "left").select(
        "word", F.when(led, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(led, F.col("form_n")).alias("form_n")))
    return joined.join(_roots(joined.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
