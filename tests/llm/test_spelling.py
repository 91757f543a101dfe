"""Spelling variants against comparing every pair of words."""

from collections import Counter

import numpy as np
import pytest

from forkcast.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, shortest, least, ratio):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= shortest and c >= least}
    around = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}
    out = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n[w], len(around[w]), n.get(form.get(w))))
    return out


@pytest.mark.parametrize("block, shortest, ratio", [(4096, 7, 10), (5, 4, 2), (16, 1, 3)])
def test_equals_all_pairs(spark, monkeypatch, block, shortest, ratio):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "CHUNK", 100)
    monkeypatch.setattr(spelling, "QUERIES", 7)
    rng = np.random.default_rng(block)
    # Made-up words: few letters and many typing errors, so that most of them have near ones.
    words = [None, "", "é" * 9, "é" * 9, "é" * 10, "é" * 10, "x" * 300, "x" * 300, "x" * 299, "x" * 299]
    words += ["zzzzzaa"] * 2 + ["zzzzzab"] * 25 + ["zzzzzbb"] * 300  # each leads to the next
    for _ in range(60):
        word = "".join(rng.choice(list("abÿ"), rng.integers(max(1, shortest - 1), shortest + 5)))
        words += [word] * int(rng.integers(1, 60))
        for _ in range(4):
            i = int(rng.integers(len(word) + 1))
            word = word[:i] + str(rng.choice(["", "a", "b", "c"])) + word[i + int(rng.integers(2)):]
            words += [word] * int(rng.integers(1, 12))
    got = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), shortest, 2, ratio).collect()
    assert len(got) > 60 and any(r.root not in (r.word, r.form) for r in got)
    result = expected(words, shortest, 2, ratio)
    assert {tuple(r) for r in got} == result and len(got) == len(result)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Don't STOP, ÉTÉ été_x9y", "w"), (1, "a", "w"), (None, "b b", "w"), (2, None, "w"), (3, "", "w")],
                                 "doc_id long, text string, word string")
    got = sorted((r.doc_id or 0, r.word) for r in spelling.document_words(docs).collect())
    assert got == [(0, "b"), (0, "b"), (1, "a"), (1, "don"), (1, "stop"), (1, "t"), (1, "x"), (1, "y"), (1, "ÉtÉ"), (1, "été")]
    words = spelling.document_words(docs.limit(0))
    assert spelling.spelling_variants(words).count() == 0
