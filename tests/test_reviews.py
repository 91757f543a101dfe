from pyspark.sql import functions as F

from forkcast.plans import ingest_log, reviews
from tests.compare import assert_same


def test_dedup_matches_sql(spark, sf001):
    assert_same(reviews.dedup_stored_reviews(spark, sf001), sf001, reviews.DEDUP_STORED_REVIEWS_SQL)


def test_latest_restaurants_matches_sql(spark, sf001):
    assert_same(reviews.latest_restaurants(spark, sf001), sf001, reviews.LATEST_RESTAURANTS_SQL)


def test_timeline_matches_sql(spark, sf001):
    assert_same(reviews.review_timeline(spark, sf001), sf001, reviews.REVIEW_TIMELINE_SQL)


def test_summary_matches_sql(spark, sf001):
    assert_same(reviews.restaurant_review_summary(spark, sf001), sf001, reviews.RESTAURANT_REVIEW_SUMMARY_SQL)


def test_clean_is_idempotent_and_keeps_rows(spark, sf001):
    from forkcast.operators.reviews import clean_reviews
    once = reviews.clean_stored_reviews(spark, sf001)
    twice = clean_reviews(once)
    assert once.count() == reviews.stored_reviews(spark, sf001).count()
    assert once.exceptAll(twice).count() == 0
    bad = once.filter(F.col("review_text").rlike(r"[\r\n]|^\s|\s$") | F.col("user_name").isin("unknown", "None"))
    assert bad.count() == 0


def test_log_counts_and_watermarks(spark, sf001):
    assert_same(ingest_log.ingest_log_counts(spark, sf001), sf001, ingest_log.INGEST_LOG_COUNTS_SQL)
    assert_same(ingest_log.ingest_watermarks(spark, sf001), sf001, ingest_log.INGEST_WATERMARKS_SQL)


def test_cutoffs_fall_back_to_lookback(spark, sf001):
    rows = {(r.source, r.scope): r for r in ingest_log.resolve_cutoffs(spark, sf001).collect()}
    assert rows[("311", "global")].from_log
    for r in rows.values():
        if not r.from_log:
            assert str(r.cutoff).startswith("2017-11-15 06:00")
