"""Word hashes, shingles and segment keys against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forkcast.llm.jaccard_join import common, segment_keys
from forkcast.llm.words import distinct, shingles, word_hashes

TEXT = st.text(alphabet="aAbB éß\n\t\x0b\x00.", max_size=40)


def plain_words(text: str | None) -> list[str]:
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.one_of(st.none(), TEXT), max_size=8))
def test_words_and_shingles_match_plain_python(texts):
    hashes, rows = word_hashes(pa.array(texts, pa.string()))
    expected = [plain_words(t) for t in texts]
    assert np.diff(rows).tolist() == [len(w) for w in expected]
    seen = {}
    for word, value in zip(sum(expected, []), hashes.tolist()):
        assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)
    for short in (True, False):
        _, sets = distinct(*shingles(hashes, rows, 3, short))
        for words, count in zip(expected, np.diff(sets).tolist()):
            whole = {tuple(words[i:i + 3]) for i in range(len(words) - 2)}
            assert count == (len(whole) or int(short and bool(words)))


def test_similar_sets_share_a_segment_key():
    rng = np.random.default_rng(5)
    for _ in range(600):
        size = int(rng.choice([1, 5, 9, 10, 19, 40, 148, 700]))
        pool = rng.integers(0, 1 << 63, 2 * size, np.uint64) * np.uint64(2)
        percent = int(rng.choice([75, 80, 90]))
        lost, added = rng.integers(0, max(2, size // 6), 2)
        one = np.sort(pool[:size])
        two = np.sort(np.concatenate([pool[lost:size], pool[size:size + added]]))
        both = len(np.intersect1d(one, two))
        if len(two) and 100 * both >= percent * (len(one) + len(two) - both):
            assert len(np.intersect1d(segment_keys(one, percent), segment_keys(two, percent)))


def test_common_counts_every_intersection():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 40)).astype(np.uint64)) for _ in range(12)]
    got = common(sets[:5], sets[5:])
    assert got.tolist() == [[len(np.intersect1d(a, b)) for b in sets[5:]] for a in sets[:5]]
