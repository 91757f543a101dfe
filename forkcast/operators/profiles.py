"""Word-category usage per author and exact percentiles among authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.text import MISSING_SENTINELS, letter_tokens, strip_space

# Rates in [0, 1] are bucketed this finely to spread the cumulative count over many tasks.
RATE_BUCKETS = 1024
# Most rows may share the value 0, so its rows are dealt over this many parts.
ZERO_PARTS = 256


def share_at_or_below(df: DataFrame, group: str, value: str, out: str = "percentile") -> DataFrame:
    """Adds the share of rows in the group whose ``value`` is <= this row's, exactly.

    Counts are taken per distinct value, summed per value bucket, and the
    bucket prefix added to a prefix within the bucket, so neither a popular
    value nor a large group is gathered into one task.
    """
    bucket = F.least(F.floor(F.col(value) * RATE_BUCKETS), F.lit(RATE_BUCKETS - 1)).cast("int")
    per_value = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_b", bucket)
    per_bucket = per_value.groupBy(group, "_b").agg(F.sum("_n").alias("_bn"))
    wb = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_bn").over(wb), F.lit(0))).withColumn(
        "_total", F.sum("_bn").over(Window.partitionBy(group)))
    wv = Window.partitionBy(group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    per_value = per_value.withColumn("_within", F.sum("_n").over(wv)).join(per_bucket, [group, "_b"])
    shares = per_value.select(group, value, ((F.col("_before") + F.col("_within")) / F.col("_total")).alias(out))
    shares = shares.withColumn("_part", F.explode(F.sequence(
        F.lit(0), F.when(F.col(value) == 0, F.lit(ZERO_PARTS - 1)).otherwise(F.lit(0)))))
    part = F.when(F.col(value) == 0, F.pmod(F.xxhash64(*df.columns), F.lit(ZERO_PARTS))).otherwise(F.lit(0))
    return df.withColumn("_part", part.cast("int")).join(shares, [group, value, "_part"]).drop("_part")


def author_profiles(reviews: DataFrame, traits: DataFrame, categories: list[str], min_words: int = 100) -> DataFrame:
    """Per qualifying author and every category: words, rate of category tokens, and percentile."""
    author = strip_space(F.col("user_name"))
    df = reviews.select(author.alias("author"), letter_tokens(F.col("review_text")).alias("tokens")).filter(
        F.col("author").isNotNull() & (F.col("author") != "") & ~F.col("author").isin(*MISSING_SENTINELS))
    words = df.groupBy("author").agg(F.sum(F.size("tokens")).alias("words")).filter(F.col("words") >= min_words)
    hits = df.select("author", F.explode("tokens").alias("term")).join(F.broadcast(traits), "term").groupBy(
        "author", "category").agg(F.count(F.lit(1)).alias("hits"))
    grid = words.select("author", "words", F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
    rates = grid.join(hits, ["author", "category"], "left").withColumn(
        "rate", F.coalesce(F.col("hits"), F.lit(0)) / F.col("words"))
    return share_at_or_below(rates, "category", "rate").select(
        "author", "category", F.col("words").cast("bigint"), "rate", "percentile")
