"""Files of older systems: staged reviews without quotes in two layouts, and the score model's training file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.text import null_if_sentinel, sentinel_if_null, strip_space
from forkcast.sources.replies import as_long

# Fields of a staged review line, in file order.
STAGED_LAYOUTS = {
    "zomato": ["restaurant_id", "rating", "review_id", "review_text", "rating_color", "rating_time_friendly",
               "rating_text", "time_stamp", "likes", "comment_count", "user_name", "user_zomatohandle",
               "user_foodie_level", "user_level_num", "foodie_color", "profile_url", "profile_image",
               "retrieved_time"],
    "yelp": ["restaurant_id", "time_stamp", "review_id", "rating", "url", "review_text", "user_name",
             "profile_image", "retrieved_time"],
}
STAGED_TYPES = {
    "restaurant_id": "string", "review_id": "string", "rating": "double", "review_text": "string",
    "rating_text": "string", "time_stamp": "timestamp", "likes": "bigint", "comment_count": "bigint",
    "user_name": "string", "user_foodie_level": "string", "user_level_num": "bigint", "profile_url": "string",
    "profile_image": "string", "retrieved_time": "timestamp",
}
FEATURE_TYPES = {
    "review_id": "string", "review_text": "string", "rating_text": "string", "user_foodie_level": "string",
    "likes": "bigint", "comment_count": "bigint", "user_level_num": "bigint", "class_name": "string",
    "confidence": "double",
}


def read_staged_reviews(spark: SparkSession, folder: str, source: str) -> tuple[DataFrame, DataFrame]:
    """(reviews, rejected lines) of every batch of text files under ``folder``; blank lines are skipped.

    A line is split at every '|'.  One with more or fewer fields than the
    layout of ``source`` is rejected whole, as its values can't be told apart.
    """
    layout = STAGED_LAYOUTS[source]
    lines = spark.read.option("recursiveFileLookup", True).text(folder).where(strip_space(F.col("value")) != "")
    fields = lines.withColumn("fields", F.split("value", r"\|", -1))
    whole = F.size("fields") == len(layout)

    def typed(name: str, kind: str):
        if name not in layout:
            return F.lit(None).cast(kind).alias(name)
        value = F.col("fields")[layout.index(name)]
        value = null_if_sentinel(strip_space(value) if name == "review_text" else value)
        value = F.nullif(value, F.lit(""))
        if kind == "timestamp":
            value = F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss"))
        elif kind == "bigint":
            value = as_long(value)
        return value.try_cast(kind).alias(name)

    reviews = fields.where(whole).select(F.lit(source).alias("source"), *[typed(n, k) for n, k in STAGED_TYPES.items()])
    return reviews, fields.where(~whole).select(F.lit(source).alias("source"), F.col("value").alias("line"))


def write_staged_reviews(reviews: DataFrame, folder: str, encoding: str = "UTF-8", header: bool = False,
                         single_file: bool = False) -> None:
    """Reviews of all sources as lines of the 18-column layout, in files of their own for each source.

    There are no quotes or escapes: CR and LF are deleted from every value, a
    pipe becomes a space, and padding goes.  NULL is written as the source's own
    string for it.  With ``single_file`` one task writes all rows of a source.
    """
    def plain(name: str) -> Column:
        value = F.date_format(name, "yyyy-MM-dd HH:mm:ss") if name in ("time_stamp", "retrieved_time") else F.col(name).cast("string")
        value = F.regexp_replace(F.translate(value, "|\r\n", " "), r"^[ \t]+|[ \t]+$", "")
        return sentinel_if_null(value, F.col("source")).alias(name)
    lines = reviews.select("source", *[plain(name) for name in STAGED_LAYOUTS["zomato"]])
    if single_file:
        lines = lines.repartition("source")
    # A line that starts with the comment sign would be quoted, so that sign is one that no value holds.
    lines.write.partitionBy("source").option("comment", "\n").csv(
        folder, sep="|", quote="", escape="", emptyValue="", encoding=encoding, header=header,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_staged_fields(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """The fields of ``write_staged_reviews`` without a header, as text.  A line with another number of fields is an error."""
    layout = STAGED_LAYOUTS["zomato"]
    # The text reader hands lines on as the bytes they are.
    lines = spark.read.schema("value string, source string").text(folder).withColumn(
        "value", F.decode(F.col("value").cast("binary"), encoding))
    fields = F.split("value", r"\|", -1)
    whole = F.when(F.size(fields) == len(layout), fields).otherwise(F.raise_error(F.concat(F.lit("not 18 fields: "), "value")))
    return lines.select("source", whole.alias("f")).select("source", *[F.col("f")[i].alias(name) for i, name in enumerate(layout)])


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Training rows from pipe-separated ISO-8859-1 text, its columns found by the names in the header.

    Values are taken as they stand, quote characters and padding included; an empty one is NULL.
    """
    rows = spark.read.csv(path, sep="|", header=True, encoding="ISO-8859-1", quote="", escape="",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select(*[F.col(name).try_cast(kind).alias(name) for name, kind in FEATURE_TYPES.items()])
