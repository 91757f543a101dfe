"""Answers found for questions, reranked by a model learnt from graded ones."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.text import words

FEATURES = ["search_score", "of_best", "above_mean", "coverage", "density", "log_words"]


def answer_features(candidates: DataFrame) -> DataFrame:
    """One row per question and distinct answer text, with the features of the ranker.

    The same answer found twice keeps its smallest candidate_id and its best
    score and grade.  Scores are compared with those of the question's other
    answers through one small aggregate, so a question with very many answers
    is spread over tasks.
    """
    text = F.coalesce("answer_text", F.lit(""))
    answers = candidates.groupBy("query_id", text.alias("answer_text")).agg(
        F.min("candidate_id").alias("candidate_id"), F.max("query_text").alias("query_text"),
        F.max(F.coalesce("search_score", F.lit(0.0))).alias("search_score"), F.max("relevance").alias("relevance"))
    of_query = answers.groupBy("query_id").agg(F.max("search_score").alias("best"), F.avg("search_score").alias("mean"))
    both = answers.join(of_query, "query_id").withColumn("asked", F.array_distinct(words(F.col("query_text")))) \
        .withColumn("given", words(F.col("answer_text")))
    hits = F.size(F.array_intersect("asked", "given"))
    return both.select(
        "query_id", "candidate_id", "relevance", "search_score",
        F.coalesce(F.try_divide("search_score", "best"), F.lit(0.0)).alias("of_best"),
        (F.col("search_score") - F.col("mean")).alias("above_mean"),
        (hits / F.greatest(F.size("asked"), F.lit(1))).alias("coverage"),
        (hits / F.sqrt(F.greatest(F.size("given"), F.lit(1)))).alias("density"),
        F.log1p(F.size("given")).alias("log_words"))


def _vectors(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)


def fit_ranker(candidates: DataFrame) -> LinearRegressionModel | None:
    """Regression of the grade on an answer's features, over every graded answer; None if nothing is graded."""
    graded = answer_features(candidates).where(F.col("relevance").isNotNull()).withColumn(
        "relevance", F.col("relevance").cast("double"))
    if graded.isEmpty():
        return None
    return LinearRegression(labelCol="relevance", regParam=1e-3, solver="normal").fit(_vectors(graded))


def rerank(candidates: DataFrame, model: LinearRegressionModel | None, k: int) -> DataFrame:
    """(query_id, candidate_id, rank, score, search_score) of the k best answers per question.

    Ties go to the smaller candidate_id.  Without a model the search's own score ranks.
    """
    rows = answer_features(candidates)
    scored = (model.transform(_vectors(rows)).withColumnRenamed("prediction", "score") if model
              else rows.withColumn("score", F.col("search_score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "candidate_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "candidate_id", F.col("rank").cast("int").alias("rank"), "score", "search_score")
