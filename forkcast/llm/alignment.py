"""Aligns the tokens that two tokenizers make of the same texts, byte for byte."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer

from forkcast.llm.bpe import Memory, byte_characters

LINKS = 1 << 21  # links that are listed at a time
JOINED = 256  # pieces that a tokenizer reads as one text
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # white space of the Unicode standard
MARK = "▁"  # how sentencepiece writes a space


class Side:
    """One tokenizer: its ids for some texts in one row, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], tokens: list[bytes]):
        self.encode, self.count = encode, len(tokens)
        self.kind = np.dtype("<u2" if self.count <= 1 << 16 else "<u4")  # the smallest number that holds every id
        self.size = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def ids(self, texts: list[str], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many end in each stretch of bytes up to ``ends``."""
        ids = np.fromiter(chain.from_iterable(self.encode(texts)), np.int64)
        size = self.size[ids]
        done = np.cumsum(size)
        spelled = self.bytes[np.arange(size.sum()) + np.repeat(self.start[ids] - done + size, size)]
        if spelled.tobytes() != "".join(texts).encode():
            raise ValueError("only tokenizers that keep every byte of a text are supported")
        return ids, np.diff(np.searchsorted(done, ends, "right"), prepend=0)


def byte_side(path: str) -> Side:
    """A byte-level BPE file of the ``tokenizers`` library.  Special tokens in a text are ordinary text."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = spec["pre_tokenizer"]
    if spec["normalizer"] or steps["type"] != "ByteLevel" or not steps["use_regex"] or steps["add_prefix_space"]:
        raise ValueError(f"{path}: only byte-level BPE with its usual split and no normalizer is supported")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    value = {c: i for i, c in enumerate(byte_characters())}
    tokens = [b""] * library.get_vocab_size()
    for token, i in library.get_vocab().items():
        tokens[i] = bytes(value[c] for c in token) if all(c in value for c in token) else b""
    return Side(lambda texts: (e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)), tokens)


def piece_side(path: str) -> Side:
    """A sentencepiece BPE model with byte fallback, whose pieces have white space in front only, but for carriage returns."""
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any(re.search(f".[{SPACES}{MARK}]", name.lstrip(MARK).replace("\r", "")) for name in names):
        raise ValueError(f"{path}: pieces with a space behind a letter are not supported")
    tokens = [bytes([int(name[3:5], 16)]) if library.is_byte(i) else
              b"" if library.is_control(i) or library.is_unknown(i) else name.replace(MARK, " ").encode()
              for i, name in enumerate(names)]
    # Behind a line feed no space is added, and the feed and the space before it are two tokens.
    return Side(lambda texts: (ids[2:] for ids in library.encode(["\n" + text for text in texts], num_threads=1)), tokens)


class Pair:
    """Two tokenizers that read the same texts.  Neither joins a letter and white space behind it, but for carriage returns.

    So texts are cut before white space, and the ids of each piece are remembered:
    those of the first tokenizer, then those of the second, moved behind the first's vocabulary.
    """

    def __init__(self, first: str, second: str):
        self.sides = byte_side(first), piece_side(second)
        self.pieces = re.compile(f"[{SPACES}]*[^{SPACES}]+(?:\\r[{SPACES}]*[^{SPACES}]*)*|[{SPACES}]+")
        self.memory = Memory(self._learn, {})

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and how many each has."""
        # White space at a text's end is encoded at the end of a joined text, too.
        cuts = [0, *(i for i, piece in enumerate(pieces, 1) if i % JOINED == 0 or piece[-1].isspace()), len(pieces)]
        texts = ["".join(pieces[a:b]) for a, b in pairwise(cuts) if a < b]
        ends = np.cumsum(np.fromiter((len(piece.encode()) for piece in pieces), np.int64, len(pieces)))
        (one, ones), (two, twos) = (side.ids(texts, ends) for side in self.sides)
        ids = np.empty(len(one) + len(two), np.int64)
        ids[np.arange(len(one)) + np.repeat(np.cumsum(twos) - twos, ones)] = one
        ids[np.arange(len(two)) + np.repeat(np.cumsum(ones), twos)] = two + self.sides[0].count
        return ids, ones + twos

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, the ids of all texts in order and the number of each id's text.

        Each text is read with a space in front.  NULL and empty texts have no tokens,
        nor have texts with the mark that sentencepiece gives back as a space.
        """
        pieces, counts = [], [0]
        for text in texts:
            if text and MARK not in text:
                pieces += self.pieces.findall(" " + text)
            counts.append(len(pieces))
        ids, ends = self.memory.ids(pieces)
        text = np.repeat(np.arange(len(texts)), np.diff(ends[counts]))
        second = ids >= self.sides[0].count
        return [(ids[~second].astype(np.int64), text[~second]), (ids[second].astype(np.int64) - self.sides[0].count, text[second])]


@lru_cache(maxsize=1)
def tokenizer_pair(first: str, second: str) -> Pair:
    """Both tokenizers, built once in each Python worker.

    Spark runs a worker for each core, so the tokenizers start no threads of their own, each with its own memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Pair(first, second)


class Aligned:
    """The tokens of ``count`` texts under both tokenizers, cut into groups where both end at the same byte."""

    def __init__(self, encoded: list[tuple[np.ndarray, np.ndarray]], count: int, pair: Pair):
        self.count = count
        self.ids, self.doc = ([found[i] for found in encoded] for i in (0, 1))
        ends = [np.cumsum(side.size[ids]) for side, ids in zip(pair.sides, self.ids)]
        total = int(ends[0][-1]) + 1 if len(ends[0]) else 0
        self.last, self.group = [], []
        for own, other in (ends, ends[::-1]):
            met = np.zeros(total, bool)
            met[other] = True
            last = met[own]
            self.last.append(last)
            self.group.append(np.cumsum(last) - last)
        self.tokens = [np.bincount(group, minlength=int(self.last[0].sum())) for group in self.group]
        self.doc_of_group = self.doc[0][self.last[0]]

    def per_doc(self, doc: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """How often each text comes in ``doc``, or the sum of its weights, as whole numbers."""
        sums = np.zeros(self.count, np.int64)
        np.add.at(sums, doc, 1 if weights is None else weights)
        return sums

    def links(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, pair, times) of all links, some at a time: a pair is first id * ``width`` + second id.

        In groups of many links, tokens of one id count as one that comes several times.
        """
        crowded = self.tokens[0] * self.tokens[1] > 16
        kinds = []
        for group, ids in zip(self.group, self.ids):
            many = crowded[group]
            times = np.ones(len(ids), np.int64)
            if many.any():
                (of, some), repeats = np.unique(np.stack([group[many], ids[many]]), axis=1, return_counts=True)
                group, ids, times = (np.concatenate([x[~many], y]) for x, y in ((group, of), (ids, some), (times, repeats)))
                order = np.argsort(group, kind="stable")
                group, ids, times = group[order], ids[order], times[order]
            kinds.append((group, ids, times))
        (group, ids, times), (other_group, other_ids, other_times) = kinds
        partners = np.bincount(other_group, minlength=len(crowded))
        starts = np.cumsum(partners) - partners
        done = np.concatenate([[0], np.cumsum(partners[group])])
        low = 0
        while low < len(group):
            high = max(low + 1, int(np.searchsorted(done, done[low] + LINKS, "right")) - 1)
            row = np.repeat(np.arange(low, high), partners[group[low:high]])
            other = np.arange(done[low], done[high]) - done[row] + starts[group[row]]
            yield self.doc_of_group[group[row]], ids[row] * width + other_ids[other], times[row] * other_times[other]
            low = high

    def groups(self, names: pa.Array, width: int) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: first and second ids in order.

        ``names`` holds the ids up to ``width`` followed by each of ``,``, ``|``, ``;`` and nothing.
        """
        last_group = np.append(self.doc_of_group[1:] != self.doc_of_group[:-1], True) if len(self.doc_of_group) else []
        sign = [np.where(self.last[0], 1, 0), np.where(self.last[1], np.where(np.asarray(last_group, bool)[self.group[1]], 3, 2), 0)]
        before = [np.concatenate([[0], np.cumsum(tokens)]) for tokens in self.tokens]
        place = [np.arange(len(self.ids[0])) + before[1][self.group[0]], np.arange(len(self.ids[1])) + before[0][self.group[1] + 1]]
        codes = np.empty(sum(map(len, self.ids)), np.int64)
        for at, ids, kind in zip(place, self.ids, sign):
            codes[at] = kind * width + ids
        rows = np.concatenate([[0], np.cumsum(self.per_doc(self.doc[0]) + self.per_doc(self.doc[1]))])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), names.take(pa.array(codes))), "")
