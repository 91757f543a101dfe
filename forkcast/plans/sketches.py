"""Approximate and heavy-hitter summaries of the stored reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.text import MISSING_SENTINELS, strip_space
from forkcast.operators.restaurants import latest_snapshots
from forkcast.operators.reviews import dedup_reviews
from forkcast.sources.tables import read_table

QUARTILES = [0.25, 0.5, 0.75]


def approx_reviewers_per_zip(spark: SparkSession, root: str, rsd: float | None = None) -> DataFrame:
    """Distinct reviewers per restaurant ZIP.

    With ``rsd`` unset the count is exact: distinct (ZIP, reviewer) pairs are
    combined map-side and counted, which meets any per-row error bound.  A
    HyperLogLog++ sketch (``rsd`` = relative error) uses bounded memory per ZIP,
    but at small counts one register collision is already several percent.
    """
    reviewer = strip_space(F.col("user_name"))
    reviews = read_table(spark, root, "stored_reviews").select("source", "restaurant_id", reviewer.alias("reviewer"))
    reviews = reviews.filter(F.col("reviewer").isNotNull() & (F.col("reviewer") != "")
                             & ~F.col("reviewer").isin(*MISSING_SENTINELS))
    zips = latest_snapshots(read_table(spark, root, "restaurant_rows"), ["res_zipcode"]).select(
        "source", "restaurant_id", F.col("res_zipcode").alias("zipcode"))
    joined = reviews.join(zips, ["source", "restaurant_id"])
    if rsd is None:
        pairs = joined.select("zipcode", "reviewer").distinct()
        return pairs.groupBy("zipcode").agg(F.count(F.lit(1)).alias("reviewers"))
    return joined.groupBy("zipcode").agg(F.approx_count_distinct("reviewer", rsd).alias("reviewers"))


def approx_rating_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate rating quartiles per source; rank error at most 1/``accuracy`` of the count."""
    reviews = dedup_reviews(read_table(spark, root, "stored_reviews"), ["rating"]).filter(F.col("rating").isNotNull())
    qs = reviews.groupBy("source").agg(F.percentile_approx("rating", QUARTILES, accuracy).alias("v"))
    cells = F.arrays_zip(F.array(*[F.lit(q) for q in QUARTILES]).alias("q"), F.col("v").alias("value"))
    return qs.select("source", F.explode(cells).alias("c")).select(
        "source", F.col("c.q").alias("q"), F.col("c.value").alias("value"))


def heavy_hitter_restaurants(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    """Restaurants with at least ``phi`` of all stored review rows.

    Per-restaurant counts combine map-side, so a restaurant holding a large
    share of rows never gathers in one task; the counts are exact.
    """
    counts = read_table(spark, root, "stored_reviews").groupBy("source", "restaurant_id").agg(
        F.count(F.lit(1)).alias("est_count")).persist()
    total = counts.agg(F.sum("est_count")).collect()[0][0] or 0
    out = counts.filter(F.col("est_count") >= F.lit(phi * total))
    return out.select("source", "restaurant_id", F.col("est_count").cast("bigint"))


# DuckDB statement of the restaurants holding at least 1% of all stored review rows, with exact counts.
HEAVY_HITTER_RESTAURANTS_SQL = """
SELECT source, restaurant_id, count(*) AS est_count FROM stored_reviews GROUP BY ALL
HAVING count(*) >= 0.01 * (SELECT count(*) FROM stored_reviews)
"""
