"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

A word's adjacent pairs are the leaves of a minimum tree, so its root names
the lowest rank and, among equals, the leftmost pair.  A merge changes three
leaves and their paths to the root.  Words of similar length share one tree
array, and numpy merges one pair in each of them at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from forkcast.llm.words import row_pieces

KEPT_BYTES = 48 << 20  # what a worker remembers of strings and their ids before it starts afresh
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"  # white space beyond ASCII
NONE = np.int64(1) << 62


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def hashed(strings: Iterable[str]) -> np.ndarray:
    """A 64-bit hash of each string's UTF-8 bytes.  Python's hash of the string itself is the same for "ab" and U+6261."""
    return np.fromiter(map(hash, map(str.encode, strings)), np.int64)


def picked(flat: np.ndarray, starts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``entries`` in their order, and their n + 1 offsets; entry k has those of ``flat`` from starts[k] on."""
    start = starts[entries]
    size = starts[entries + 1] - start
    ends = np.concatenate([[0], np.cumsum(size)])
    return flat[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)], ends


class Memory:
    """Remembers the ids of strings; ``learn`` gives those of new ones: all ids in order, and each one's count.

    Strings are known by a 64-bit hash, in sorted arrays, so that one takes about 40 bytes and
    millions fit.  Two of a million strings share a hash with a chance of about 1 in 37 million.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], first: dict[str, int]):
        self.learn, self.first = learn, first
        self.forget()

    def forget(self) -> None:
        hashes = hashed(self.first)
        self.entries = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.entries]
        self.flat = np.array(list(self.first.values()), np.int32)
        self.starts = np.arange(len(self.first) + 1)

    def ids(self, keys: list[str], places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all keys in order, and the keys' n + 1 offsets into them.

        With ``places``, the ids of keys[places[0]], keys[places[1]] and so on.
        """
        if sum(part.nbytes for part in (self.hashes, self.entries, self.flat, self.starts)) > KEPT_BYTES:
            self.forget()
        hashes, first, which = np.unique(hashed(keys), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = (at < len(self.hashes)) & (np.append(self.hashes, 0)[at] == hashes)
        entries = np.append(self.entries, 0)[at].astype(np.int64)
        if not known.all():
            new = ~known
            ids, sizes = self.learn([keys[k] for k in first[new].tolist()])
            entries[new] = len(self.starts) - 1 + np.arange(len(sizes))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.entries = np.insert(self.entries, at[new], entries[new].astype(np.int32))
            self.flat = np.concatenate([self.flat, ids.astype(np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        entries = entries[which]
        return picked(self.flat, self.starts, entries if places is None else entries[places])


class WordEncoder:
    """Encodes and decodes texts by a tokenizer file of the ``tokenizers`` library.

    It serves byte-level BPE with a word-end suffix, NFC, lower case and a split
    pattern that keeps its matches, as the file describes; other kinds of file are refused.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        kinds = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"] or \
                spec["decoder"] or model["type"] != "BPE" or not model["end_of_word_suffix"] or not spec["added_tokens"]:
            raise ValueError(f"{path}: only lower-casing byte-level BPE with word ends and no decoder is supported")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.split = regex.compile(steps[0]["pattern"]["Regex"] + "| ")
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer[0]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.size, names = size, [""] * size
        for token, i in [*vocab.items(), *self.special.items()]:
            names[i] = token
        self.names = pa.array(names)
        letters = byte_characters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] * size + vocab[b] for a, b in merges])
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.words = Memory(self._encode_words, {})
        self.runs = Memory(self._encode_runs, self.special)

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of each pair as one number; NONE where no merge joins it (or a side is missing, -1)."""
        pair = left * self.size + right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        good = (self.pairs[found] == pair) & (left >= 0) & (right >= 0)
        return np.where(good, self.ranks[found] * width + at, NONE)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of ``symbols`` (padded with -1) until no pair is left; dropped places become -1."""
        count, width = symbols.shape
        places, rows = np.arange(width), np.arange(count)
        tree = np.full((2 * width, count), NONE)
        tree[width:2 * width - 1] = self._keys(symbols[:, :-1], symbols[:, 1:], places[:-1], width).T
        for low in (1 << k for k in reversed(range(width.bit_length() - 1))):
            tree[low:2 * low] = np.minimum(tree[2 * low:4 * low:2], tree[2 * low + 1:4 * low:2])
        symbols = np.concatenate([symbols, np.full((count, 1), -1)], axis=1)  # the last place stands for "no neighbour"
        after = np.tile(np.append(np.minimum(places + 1, width), width), (count, 1))
        before = np.tile(np.append(np.where(places, places - 1, width), width), (count, 1))
        while len(rows := rows[tree[1, rows] < NONE]):
            rank, at = np.divmod(tree[1, rows], width)
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            symbols[rows, at], symbols[rows, gone] = self.merged[rank], -1
            after[rows, at], before[rows, right] = right, at
            before[rows, width] = after[rows, width] = width
            now = symbols[rows, at]
            tree[width + gone, rows] = NONE
            tree[width + at, rows] = self._keys(now, symbols[rows, right], at, width)
            inside = left < width
            tree[width + left[inside], rows[inside]] = self._keys(
                symbols[rows, left], now, left, width)[inside]
            nodes = np.stack([gone, at, np.where(inside, left, at)]) + width
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[nodes, rows] = np.minimum(tree[2 * nodes, rows], tree[2 * nodes + 1, rows])
        return symbols[:, :width]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each word has."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        data, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(size)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        width = np.maximum(2, 1 << np.ceil(np.log2(size)).astype(np.int64))
        for w in np.unique(width).tolist():
            members, step = np.flatnonzero(width == w), max(1, (1 << 20) // w)
            for few in (members[i:i + step] for i in range(0, len(members), step)):
                at = (ends - size)[few][:, None] + np.arange(w)
                inside = at < ends[few][:, None]
                merged = self.merge(np.where(inside, symbols[np.minimum(at, len(symbols) - 1)], -1))
                symbols[at[inside]] = merged[inside]
        kept = np.concatenate([[0], np.cumsum(symbols >= 0)])
        return symbols[symbols >= 0], kept[ends] - kept[ends - size]

    def _split_ascii(self, runs: list[str]) -> tuple[list[str], np.ndarray]:
        """The words, digits and signs of all runs in order, and how many each run has."""
        found = self.split.findall(" ".join([*runs, ""]).lower())  # a space ends each run
        ends = np.flatnonzero(np.fromiter(map(" ".__eq__, found), bool, len(found)))
        return [word for word in found if word != " "], np.diff(ends, prepend=-1) - 1

    def _split_others(self, runs: list[str]) -> tuple[list[str], np.ndarray]:
        """The same by the normalizer and the Unicode version of the library."""
        found = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(" ".join(runs)))
        spans = np.fromiter(chain.from_iterable(span for _, span in found), np.int64, 2 * len(found)).reshape(-1, 2)
        first = np.ones(len(found), bool)
        first[1:] = spans[1:, 0] > spans[:-1, 1]  # only the space between two runs belongs to no word
        return [word for word, _ in found], np.diff(np.flatnonzero(first), append=len(found))

    def _encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all runs of text without white space in order, and how many each has.  Runs hold words, digits and signs."""
        ascii_only = np.fromiter(map(str.isascii, runs), bool, len(runs))
        words, counts = self._split_ascii([run for run in runs if run.isascii()])
        more, others = self._split_others([run for run in runs if not run.isascii()])
        ids, ends = self.words.ids(words + more)
        starts = ends[np.concatenate([[0], np.cumsum(counts), len(words) + np.cumsum(others)])]
        place = np.empty(len(runs), np.int64)
        place[np.argsort(~ascii_only, kind="stable")] = np.arange(len(runs))
        ids, ends = picked(ids, starts, place)
        return ids, np.diff(ends)

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the texts' offsets into them.  NULL is empty.

        No word reaches across white space, so each distinct run between white
        space is looked up once, and only new runs are encoded.
        """
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).fill_null("")
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pa.array([self.marks.sub(r" \1 ", text) for text in texts.to_pylist()], texts.type)
        runs = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, WIDE_SPACE, " "))
        counts = np.asarray(runs.offsets) - runs.offsets[0].as_py()
        distinct = runs.flatten().dictionary_encode()
        ids, ends = self.runs.ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist(), np.asarray(distinct.indices))
        return ids, ends[counts]

    def decode(self, ids: np.ndarray, rows: np.ndarray) -> pa.Array:
        """The text of each row of ids: its tokens joined by spaces, special ones included."""
        tokens = self.names.take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), tokens), " ")


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of one file, built once in each Python worker."""
    return WordEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text), by the tokenizer file at ``tokenizer``.

    Special tokens that stand in a text are recognised, and none is added.
    NULL and texts without words give no ids and an empty text.  Repeated rows
    and rows without doc_id are kept.  The file must lie at the same path on every node.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for piece in row_pieces(batch, "text"):
                ids, rows = encoder.encode(piece["text"])
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(ids)),
                     encoder.decode(ids, rows)], ["doc_id", "ids", "decoded"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
