"""Stored review rows: cleaning, one row per review, and per-restaurant and per-day rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from forkcast.functions.text import clean_review_text, null_if_sentinel

REVIEW_KEY = ["source", "review_id"]


def clean_reviews(df: DataFrame) -> DataFrame:
    """Sentinel strings to NULL in every text column but the id; review text without breaks or padding."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name == "review_text":
            c = null_if_sentinel(clean_review_text(c))
        elif isinstance(field.dataType, StringType) and field.name != "review_id":
            c = null_if_sentinel(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def latest_copy(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    The greatest struct of order and row combines map-side, so a
    key repeated many times never gathers in one task, unlike a ranking window.
    Rows tied on ``order_col`` must be identical copies for the result to be unique;
    otherwise the greatest whole row wins.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in others])
    agg = df.groupBy(*key).agg(F.max(F.struct(F.col(order_col).alias("order"), packed.alias("row"))).alias("_last"))
    return agg.select(*key, *[F.col("_last.row")[c].alias(c) for c in others]).select(*df.columns)


def dedup_reviews(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (source, review_id): the most recently retrieved copy.

    ``columns`` projects before the dedup, so the scan reads and the shuffle
    carries only what the caller uses; copies of a review are identical, so
    projecting first gives the same rows.
    """
    if columns is not None:
        keep = list(dict.fromkeys(REVIEW_KEY + ["retrieved_time"] + list(columns)))
        df = df.select(*keep)
    return latest_copy(df, REVIEW_KEY, "retrieved_time")


def review_timeline(reviews: DataFrame, start: str, end: str, slice_: str = "1 day") -> DataFrame:
    """Reviews per time slice and source, over [start, end) UTC, with the mean rating."""
    df = reviews.filter((F.col("time_stamp") >= F.lit(start).cast("timestamp"))
                        & (F.col("time_stamp") < F.lit(end).cast("timestamp")))
    win = F.window("time_stamp", slice_)
    return (df.groupBy("source", win.alias("w"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))
            .select("source", F.col("w.start").alias("slice_start"), "reviews", "avg_rating"))


def restaurant_review_summary(reviews: DataFrame, latest_restaurants: DataFrame) -> DataFrame:
    """Review volume, mean rating and time range per restaurant, next to its listed rating."""
    per = reviews.groupBy("source", "restaurant_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.min("time_stamp").alias("first_review"),
        F.max("time_stamp").alias("last_review"),
    )
    listed = latest_restaurants.select("source", "restaurant_id", F.col("aggregate_rating").alias("listed_rating"))
    return per.join(listed, ["source", "restaurant_id"], "left")
