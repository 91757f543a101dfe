"""A search index that grows by batches against scoring every document."""

import math
import random
import re
from forkcast.sources import search_index
from forkcast.sources.search_index import SearchIndex


def best(docs, queries, k):
    """{(query, rank): (key, score)} by BM25 over all documents with tokens."""
    tokens = {key: re.findall(r"[^\W\d_]+", (text or "").lower()) for key, text in docs.items()}
    tokens = {key: found for key, found in tokens.items() if found}
    mean = sum(map(len, tokens.values())) / len(tokens)
    out = {}
    for query in queries:
        scores = []
        for key, found in tokens.items():
            score = 0.0
            for t in set(re.findall(r"[^\W\d_]+", query.lower())):
                df, n = sum(t in other for other in tokens.values()), found.count(t)
                score += math.log(1 + (len(tokens) - df + 0.5) / (df + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(found) / mean))
            if round(score, 6) > 0:
                scores.append((-round(score, 6), key))
        out |= {(query, rank): (key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_batches_equal_scoring_all_documents(spark, tmp_path):
    rnd = random.Random(3)
    words = ["soup", "noodle", "bar", "good", "bad", "service", "Été", "the"]

    def batch(keys, version):
        return [(k, version, rnd.choice([None, "", "...", *[" ".join(rnd.choices(words, k=rnd.randrange(1, 12))) for _ in range(9)]])) for k in keys]
    batches = [batch(range(60), 5), batch(range(40, 90), 7), batch(range(30, 50), 3), batch(range(80, 95), 7)]
    index = SearchIndex(spark, str(tmp_path / "index"), ["id"], "at")
    latest = {}
    for number, rows in enumerate(batches):
        for _ in range(2):  # the second time adds nothing
            index.add(f"b{number}", spark.createDataFrame(rows, "id long, at int, text string"))
        for key, version, text in rows:
            if key not in latest or version > latest[key][0]:
                latest[key] = version, text
    queries = ["good soup", "THE bar, the bar!", "été", "nothing here", ""]
    found = index.search(spark.createDataFrame([(q,) for q in queries * 2], "q string"), "q", k=5)
    got = {(r.q, r["rank"]): (r.id, r.score) for r in found.collect()}
    expected = best({key: text for key, (_, text) in latest.items()}, queries, 5)
    assert got.keys() == expected.keys() and all(math.isclose(got[x][1], expected[x][1], abs_tol=2e-6) for x in got)
    assert sum(got[x][0] != expected[x][0] for x in got) == 0


def test_parts_of_documents_and_queries_give_the_same_ranks(spark, tmp_path, monkeypatch):
    docs = [(i, 1, " ".join(["soup", "bar", "good", "bread"][:i % 4 + 1])) for i in range(50)]
    index = SearchIndex(spark, str(tmp_path / "index"), ["id"], "at")
    index.add("all", spark.createDataFrame(docs, "id long, at int, text string"))
    queries = spark.createDataFrame([("soup",), ("good bar",), ("bread",)], "q string")
    whole = {(r.q, r["rank"], r.id, r.score) for r in index.search(queries, "q", k=4).collect()}
    for name, value in (("PART_DOCUMENTS", 20), ("PART_QUERIES", 1), ("SLICE", 3)):
        monkeypatch.setattr(search_index, name, value)
    assert {(r.q, r["rank"], r.id, r.score) for r in index.search(queries, "q", k=4).collect()} == whole and len(whole) == 12
