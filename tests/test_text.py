import math
import re
from collections import Counter

import numpy as np
import pytest

from forkcast.operators import text as tx, trigrams
from forkcast.operators.categories import tree_scores
from forkcast.operators.profiles import share_at_or_below
from forkcast.operators.search import bm25_top_k
from forkcast.plans import text as plans

# Made-up lexicon and texts for the tests.
LEXICON = [("good", "sentiment", "positive", 1.0), ("Good ", "sentiment", "positive", 0.5),
           ("bad", "sentiment", "negative", -1.0), ("not", "negator", "negation", -1.0),
           ("very good", "sentiment", "positive", 1.0), ("cedar hollow", "entity", "City", 1.0),
           ("cedar", "entity", "Person", 1.0), ("hollow", "entity", "Thing", 1.0),
           ("closed", "verb", "v", 1.0), ("the", "stopword", "s", 1.0),
           ("happy", "tone", "emotion_tone/joy", 0.5), ("sad", "tone", "emotion_tone/sadness", 0.5),
           ("good", "tone", "emotion_tone/joy", 0.5), ("careful", "tone", "language_tone/tentative", 0.5)]
TEXTS = [("1", "Good food. Not good service! bad, BAD."), ("2", "Nothing to see here"),
         ("3", "Cedar Hollow closed the Cedar mill. Happy and sad."), ("4", "...")]


def _frames(spark):
    lex = spark.createDataFrame(LEXICON, "term string, kind string, label string, weight double")
    texts = spark.createDataFrame(TEXTS, "text_id string, text string")
    return texts, lex


def _brute_sentiment(text):
    toks = re.findall(r"[^\W\d_]+", text.lower())
    weights = {"good": 0.75, "bad": -1.0}
    scores = [(-1 if i > 0 and toks[i - 1] == "not" else 1) * weights[t] for i, t in enumerate(toks) if t in weights]
    return len(scores), (sum(scores) / len(scores) if scores else 0.0)


def test_document_sentiment_equals_brute_force(spark):
    texts, lex = _frames(spark)
    got = {r.text_id: (r.matches, r.score, r.sentiment) for r in tx.document_sentiment(texts, lex).collect()}
    for tid, t in TEXTS:
        n, s = _brute_sentiment(t)
        assert got[tid][0] == n and math.isclose(got[tid][1], s)
        assert got[tid][2] == ("positive" if s > 0 else "negative" if s < 0 else "neutral")


def test_tone_shares(spark):
    texts, lex = _frames(spark)
    rows = {(r.text_id, r.tone_id): (r.hits, r.score) for r in tx.tone_scores(texts, lex).collect()}
    assert rows[("3", "joy")] == (1, 0.5) and rows[("3", "sadness")] == (1, 0.5)
    assert rows[("1", "joy")] == (2, 1.0) and rows[("1", "tentative")] == (0, 0.0)
    assert len(rows) == 4 * 3


def test_overlapping_mentions_keep_longest(spark):
    texts, lex = _frames(spark)
    got = {(r.text_id, r.entity): r["count"] for r in tx.entities(texts, lex).collect()}
    assert got == {("3", "cedar hollow"): 1, ("3", "cedar"): 1}


def test_chains_of_overlapping_mentions_equal_brute_force(spark):
    # Made-up mentions: (start, length) in texts of 60 tokens, many of which overlap.
    rng = np.random.default_rng(3)
    spans = {t: sorted({(int(s), int(n)) for s, n in zip(rng.integers(0, 60, 25), rng.integers(1, 5, 25))}) for t in range(20)}
    cands = spark.createDataFrame([(t, s, n, f"p{s}-{n}", "Thing") for t, own in spans.items() for s, n in own],
                                  "text_id int, start int, n int, phrase string, type string")
    got = {(r.text_id, r.start, r.n) for r in tx.resolve_overlaps(cands, ["text_id"]).collect()}
    want = set()
    for t, own in spans.items():
        taken = set()
        for s, n in sorted(own, key=lambda x: (-x[1], x[0])):
            if not taken & set(range(s, s + n)):
                taken |= set(range(s, s + n))
                want.add((t, s, n))
    assert got == want


def test_only_tokens_that_begin_a_phrase_are_looked_up(spark, monkeypatch):
    # A made-up text in which two of 2,000 tokens begin a phrase.
    _, lex = _frames(spark)
    words = ["mill"] * 1000 + ["cedar", "hollow"] + ["mill"] * 998
    texts = spark.createDataFrame([("1", words)], "text_id string, tokens array<string>")
    looked_up, join = [], type(texts).join

    def counting(self, other, on=None, how=None):
        if on == ["gram", "n"]:
            looked_up.append(self.count())
        return join(self, other, on, how)

    monkeypatch.setattr(type(texts), "join", counting)
    phr = tx.lx.phrases(lex)
    rows = tx.phrase_candidates(texts, ["text_id"], phr, tx.lx.phrase_lengths(phr)).collect()
    assert {(r.start, r.phrase) for r in rows} == {(1000, "cedar hollow"), (1000, "cedar"), (1001, "hollow")}
    assert looked_up == [4]


def test_annotation_tables_share_their_steps(spark, sf0001, monkeypatch):
    calls = Counter()
    for name in ("tfidf", "lexicon_scores", "targeted_sentiment", "tokenized"):
        def counted(*args, _name=name, _step=getattr(tx, name), **named):
            calls[_name] += 1
            return _step(*args, **named)
        monkeypatch.setattr(tx, name, counted)
    rows = {r.table_name: r.rows for r in plans.annotate_corpus(spark, sf0001).collect()}
    # Sentiment is looked up for whole texts and for sentences; all else once.
    assert calls == {"tfidf": 1, "lexicon_scores": 2, "targeted_sentiment": 1, "tokenized": 1}
    assert len(rows) == 9
    for name, job in (("keywords", plans.keyword_extraction), ("entities", plans.entity_extraction),
                      ("relations", plans.relation_extraction), ("document_tone", plans.tone_scoring)):
        want = job(spark, sf0001)
        keys = [c for c, kind in want.dtypes if kind != "double"]
        got = spark.table(f"annotated_{name}").select(*keys)
        assert got.count() == rows[f"annotated_{name}"] and got.exceptAll(want.select(*keys)).count() == 0


def test_relations(spark):
    texts, lex = _frames(spark)
    rows = tx.relations(texts, lex).collect()
    assert [(r.subject, r.action, r.object, r.city) for r in rows] == [("cedar hollow", "closed", "cedar", "cedar hollow")]


def _tokens(t):
    return re.findall(r"[^\W\d_]+", t.lower())


def test_bm25_equals_brute_force(spark):
    docs = [(1, "the cat sat on the mat"), (2, "the dog sat"), (3, "cats and dogs"), (4, "the the the"), (5, "")]
    queries = [(10, "cat sat"), (11, "the"), (12, "zebra")]
    got = {(r.item_id, r.doc_id): r.score for r in bm25_top_k(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(queries, "item_id long, text string"), k=3).collect()}
    toks = {d: _tokens(t) for d, t in docs}
    n, avgdl = len(docs), sum(len(v) for v in toks.values()) / len(docs)
    want = {}
    for q, qt in queries:
        scores = {}
        for d, dt in toks.items():
            s = 0.0
            for t in set(_tokens(qt)):
                tf = dt.count(t)
                if tf:
                    df = sum(1 for v in toks.values() if t in v)
                    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                    s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(dt) / avgdl))
            if s > 0:
                scores[d] = s
        for d, s in sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:3]:
            want[(q, d)] = s
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)


def _shingles(t):
    toks = _tokens(t)
    if len(toks) < 3:
        return {" ".join(toks)} if toks else set()
    return {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}


def test_equal_documents_tie_in_search(spark):
    text = "pasta soup grill bread wine salad pizza steak"
    docs = spark.createDataFrame([(i, text) for i in range(40)] + [(40 + i, w) for i, w in enumerate(text.split())],
                                 "doc_id long, text string").repartition(7)
    found = bm25_top_k(docs, spark.createDataFrame([(1, text)], "item_id long, text string"), k=10).orderBy("rank").collect()
    assert [r.doc_id for r in found] == list(range(10)) and len({r.score for r in found}) == 1


def test_trigrams_are_counted_without_a_row_each(spark, monkeypatch):
    monkeypatch.setattr(trigrams, "PIECE", 12)
    texts = ["Ab \n\t abab", "ab", "", None, "na\u00efve \U0001f642\U0001f642 x", "aaaa" * 50, "AAAA"]
    want = Counter()
    for i, t in enumerate(texts):
        plain = re.sub(r"\s+", " ", (t or "").lower())
        want.update((i, plain[k:k + 3]) for k in range(len(plain) - 2))
    rows = trigrams.trigram_counts(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1), "doc_id").collect()
    assert {(r.doc_id, r.token): r.n for r in rows if r.token} == want and len(rows) == len(want) + len(texts)


def test_share_at_or_below_is_exact(spark):
    rows = [("c", float(v) / 7) for v in [0, 0, 1, 2, 2, 2, 5, 7]] + [("d", 0.5)]
    out = {(r.category, r.rate): r.percentile for r in share_at_or_below(
        spark.createDataFrame(rows, "category string, rate double"), "category", "rate").collect()}
    vals = [v for c, v in rows if c == "c"]
    for (c, v), p in out.items():
        group = [x for cc, x in rows if cc == c]
        assert math.isclose(p, sum(1 for x in group if x <= v) / len(group))
    assert len(vals) == 8


def test_concepts_of_a_single_text(spark):
    # Every word stands in every text, so no weight is left to compare.
    texts = spark.createDataFrame([("1", "soup and soup")], "text_id string, text string")
    lexicon = spark.createDataFrame([("soup", "concept", "food", 1.0)], "term string, kind string, label string, weight double")
    assert tx.concepts(texts, lexicon).count() == 0


def test_category_tree(spark, sf0001):
    ranked = spark.createDataFrame([("t", [("/a/b", 0.5), ("a/c", 0.2), ("/d", 0.2), ("/a", 0.1)])],
                                   "text_id string, ranked array<struct<class:string,prob:double>>")
    got = {r.path: (r.level, round(r.score, 9), r.best) for r in tree_scores(ranked, ["/a/b", "a/c", "/d", "/a"]).collect()}
    assert got == {"/a": (1, 0.8, True), "/a/b": (2, 0.5, True), "/a/c": (2, 0.2, False), "/d": (1, 0.2, False)}
    rows = plans.category_tree_scores(spark, sf0001).collect()
    first = {}
    for r in rows:
        if r.level == 1:
            first[r.text_id] = first.get(r.text_id, 0) + r.score
        below = sum(x.score for x in rows if x.text_id == r.text_id and x.level == r.level + 1 and x.path.startswith(r.path + "/")) \
            if r.text_id == rows[0].text_id else 0
        assert below <= r.score + 1e-9
    assert all(math.isclose(total, 1, rel_tol=1e-9) for total in first.values())


def test_emotion_towards_phrases(spark):
    # Made-up texts and word list.
    texts = spark.createDataFrame([("1", "Noodle Bar made me happy. happy, sad day at noodle bar! Sad elsewhere."), ("2", "Plain Noodle bar"),
                                   ("3", "happy")], "text_id string, text string")
    words = [("noodle bar", "entity", "Place"), ("happy", "tone", "emotion_tone/joy"), ("sad", "tone", "emotion_tone/sadness"),
             ("happy", "tone", "social_tone/open")]
    lexicon = spark.createDataFrame([(*w, 1.0) for w in words], "term string, kind string, label string, weight double")
    lexicon = lexicon.unionByName(lexicon.where("term = 'noodle bar'"))
    got = {(r.text_id, r.target, r.emotion): (r.hits, round(r.score, 6)) for r in tx.targeted_emotion(texts, lexicon).collect()}
    assert got == {("1", "noodle bar", "joy"): (2, 0.666667), ("1", "noodle bar", "sadness"): (1, 0.333333),
                   ("2", "noodle bar", "joy"): (0, 0.0), ("2", "noodle bar", "sadness"): (0, 0.0)}
