"""Jobs over stored reviews and restaurant snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators.restaurants import latest_snapshots, restaurant_periods
from forkcast.operators.reviews import clean_reviews, dedup_reviews, restaurant_review_summary as summary
from forkcast.operators.reviews import review_timeline as timeline
from forkcast.sources.tables import read_table

CLEAN_COLUMNS = ["source", "review_id", "restaurant_id", "rating", "review_text", "rating_text", "time_stamp",
                 "likes", "user_name", "user_zomatohandle", "user_foodie_level", "user_level_num",
                 "profile_image", "retrieved_time", "run_id"]
DEDUP_COLUMNS = ["source", "review_id", "restaurant_id", "rating", "review_text", "time_stamp", "likes",
                 "comment_count", "user_name", "retrieved_time", "run_id"]
LATEST_COLUMNS = ["source", "restaurant_id", "restaurant_name", "res_city", "res_zipcode", "res_latitude",
                  "res_longitude", "category", "aggregate_rating", "votes", "retrieved_time", "snapshots"]


def stored_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_reviews")


def unique_reviews(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Stored reviews, one row per (source, review_id); all stored columns unless ``columns`` names some."""
    return dedup_reviews(stored_reviews(spark, root), columns)


def current_restaurants(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return latest_snapshots(read_table(spark, root, "restaurant_rows"), columns or LATEST_COLUMNS)


def clean_stored_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every stored review row, typed and cleaned: sentinels to NULL, text without breaks or padding."""
    return clean_reviews(stored_reviews(spark, root)).select(*CLEAN_COLUMNS)


def dedup_stored_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored review: the most recently retrieved copy."""
    return unique_reviews(spark, root, DEDUP_COLUMNS).select(*DEDUP_COLUMNS)


def latest_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """The current snapshot of every restaurant, with how many snapshots it has."""
    return current_restaurants(spark, root).select(*LATEST_COLUMNS)


def restaurant_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which a restaurant's name, ZIP code, open state and rating stayed the same."""
    return restaurant_periods(read_table(spark, root, "restaurant_rows"))


def review_timeline(spark: SparkSession, root: str, start: str = "2017-01-01", end: str = "2018-01-01",
                    slice_: str = "1 day") -> DataFrame:
    """Daily review counts and mean rating per source over a date range."""
    return timeline(unique_reviews(spark, root, ["time_stamp", "rating"]), start, end, slice_)


def restaurant_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant: review count, mean rating, first and last review, and the listed rating."""
    reviews = unique_reviews(spark, root, ["restaurant_id", "rating", "time_stamp"])
    return summary(reviews, current_restaurants(spark, root, ["aggregate_rating"])).select(
        "source", "restaurant_id", "reviews", "avg_rating", "first_review", "last_review", "listed_rating")


# DuckDB statement of the one-row-per-review rule, over a view named stored_reviews.
DEDUP_STORED_REVIEWS_SQL = """
SELECT source, review_id, restaurant_id, rating, review_text, time_stamp, likes, comment_count,
       user_name, retrieved_time, run_id
FROM (SELECT *, row_number() OVER (PARTITION BY source, review_id ORDER BY retrieved_time DESC) AS rn
      FROM stored_reviews) t
WHERE rn = 1
"""

# DuckDB statement of the latest-snapshot rule, over a view named restaurant_rows.
LATEST_RESTAURANTS_SQL = """
SELECT l.source, l.restaurant_id, regexp_replace(l.restaurant_name, '^\\s+|\\s+$', '', 'g') AS restaurant_name,
       l.res_city, nullif(l.res_zipcode, 'unknown') AS res_zipcode, l.res_latitude, l.res_longitude,
       l.category, l.aggregate_rating, l.votes, l.retrieved_time, c.snapshots
FROM (SELECT *, row_number() OVER (PARTITION BY source, restaurant_id ORDER BY retrieved_time DESC) AS rn
      FROM restaurant_rows) l
JOIN (SELECT source, restaurant_id, count(DISTINCT retrieved_time) AS snapshots
      FROM restaurant_rows GROUP BY ALL) c USING (source, restaurant_id)
WHERE rn = 1
"""

# DuckDB statement of the daily timeline over the date range 2017.
REVIEW_TIMELINE_SQL = """
SELECT source, date_trunc('day', time_stamp) AS slice_start, count(*) AS reviews, avg(rating) AS avg_rating
FROM (SELECT *, row_number() OVER (PARTITION BY source, review_id ORDER BY retrieved_time DESC) AS rn
      FROM stored_reviews) t
WHERE rn = 1 AND time_stamp >= TIMESTAMPTZ '2017-01-01 00:00:00+00' AND time_stamp < TIMESTAMPTZ '2018-01-01 00:00:00+00'
GROUP BY ALL
"""

RESTAURANT_REVIEW_SUMMARY_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, review_id ORDER BY retrieved_time DESC) rn
                          FROM stored_reviews) WHERE rn = 1),
     s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, restaurant_id ORDER BY retrieved_time DESC) rn
                          FROM restaurant_rows) WHERE rn = 1)
SELECT r.source, r.restaurant_id, count(*) AS reviews, avg(r.rating) AS avg_rating,
       min(r.time_stamp) AS first_review, max(r.time_stamp) AS last_review, any_value(s.aggregate_rating) AS listed_rating
FROM r LEFT JOIN s ON r.source = s.source AND r.restaurant_id = s.restaurant_id
GROUP BY r.source, r.restaurant_id
"""
