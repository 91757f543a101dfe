from pyspark.sql import functions as F

from forkcast.operators.reranking import fit_ranker, rerank


def test_ranker_beats_the_search_order_on_questions_it_has_not_seen(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/answer_candidates.parquet")
    seen, unseen = rows.where("query_id % 2 = 0"), rows.where("query_id % 2 = 1")

    def grade(model):
        best = rerank(unseen, model, 1).join(unseen.select("candidate_id", "relevance"), "candidate_id")
        return best.agg(F.avg("relevance")).first()[0]
    assert grade(fit_ranker(seen)) >= grade(None)


def test_odd_candidates_are_ranked(spark):
    # Made-up answers: one found twice, one empty, one without a score; nothing is graded.
    rows = spark.createDataFrame(
        [(1, 1, "good pie", "good pie", 2.0, None), (2, 1, "good pie", "good pie", 3.0, None), (3, 1, "good pie", "", 1.0, None),
         (4, 1, "good pie", None, None, None), (5, 2, None, "x", 0.0, None)],
        "candidate_id long, query_id long, query_text string, answer_text string, search_score double, relevance int")
    assert fit_ranker(rows) is None
    got = [(r.query_id, r.candidate_id, r["rank"]) for r in rerank(rows, None, 5).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 1), (1, 3, 2), (2, 5, 1)]
