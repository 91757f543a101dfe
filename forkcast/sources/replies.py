"""Landed service replies: explicit body schemas, failure reasons and usable-reply filters.

Every leaf of a body schema is declared as a string and cast afterwards,
because services send numbers both as JSON numbers and as quoted text, and
``from_json`` nulls a whole record when a quoted number meets a numeric field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TONES = "array<struct<category_id:string,category_name:string,tones:array<struct<tone_id:string,tone_name:string,score:string>>>>"

NLU_BODY_SCHEMAS = {
    "classify": "top_class string, classes array<struct<class_name:string,confidence:string>>",
    "entities": "status string, entities array<struct<text:string,type:string,relevance:string,"
                "sentiment:struct<type:string,score:string>>>",
    "keywords": "status string, keywords array<struct<text:string,relevance:string,"
                "sentiment:struct<type:string,score:string>>>",
    "concepts": "status string, concepts array<struct<text:string,relevance:string>>",
    "relations": "status string, relations array<struct<sentence:string,subject:struct<text:string>,"
                 "action:struct<text:string>,object:struct<text:string>,"
                 "location:struct<sentiment:struct<type:string,score:string>,"
                 "entities:array<struct<type:string,text:string>>>>>",
    "taxonomy": "status string, taxonomy array<struct<label:string,score:string>>",
    "sentiment": "status string, docSentiment struct<type:string,score:string>",
    "tone": f"document_tone struct<tone_categories:{_TONES}>, "
            f"sentences_tone array<struct<sentence_id:string,text:string,tone_categories:{_TONES}>>",
}

SITE_BODY_SCHEMAS = {
    ("search", "zomato"): "restaurants array<struct<restaurant:struct<id:string,name:string,url:string,"
                          "utm_source:string,cuisines:string,location:struct<address:string,locality:string,"
                          "city:string,city_id:string,latitude:string,longitude:string,zipcode:string,"
                          "country_id:string,locality_verbose:string>,user_rating:struct<aggregate_rating:string,"
                          "rating_text:string,rating_color:string,votes:string>>>>",
    ("search", "yelp"): "businesses array<struct<id:string,name:string,url:string,image_url:string,"
                        "is_closed:string,rating:string,review_count:string,categories:array<struct<title:string>>,"
                        "location:struct<address1:string,city:string,state:string,zip_code:string,country:string>,"
                        "coordinates:struct<latitude:string,longitude:string>>>, "
                        "region struct<center:struct<latitude:string,longitude:string>>",
    ("reviews", "zomato"): "user_reviews array<struct<review:struct<id:string,rating:string,review_text:string,"
                           "rating_color:string,review_time_friendly:string,rating_text:string,timestamp:string,"
                           "likes:string,comments_count:string,user:struct<name:string,zomato_handle:string,"
                           "foodie_level:string,foodie_level_num:string,foodie_color:string,profile_url:string,"
                           "profile_image:string>>>>",
    ("reviews", "yelp"): "reviews array<struct<url:string,text:string,rating:string,time_created:string,"
                         "user:struct<name:string,image_url:string>>>",
}


def body_keys(body: Column) -> Column:
    """Top-level keys of a JSON object body; NULL when the body is not a JSON object."""
    return F.json_object_keys(body)


def failure_reason(keys: Column, status: Column, http_status: Column | None = None) -> Column:
    """First failure that applies: unparsable, http, status, error, code; NULL when usable."""
    def has(key: str) -> Column:
        return F.array_contains(keys, F.lit(key))

    reason = F.when(keys.isNull(), F.lit("unparsable"))
    if http_status is not None:
        reason = reason.when(http_status.isNull() | (http_status != 200), F.lit("http"))
    reason = (reason
              .when(has("status") & (F.coalesce(status, F.lit("")) != "OK"), F.lit("status"))
              .when(has("error"), F.lit("error"))
              .when(has("code"), F.lit("code")))
    return reason


def _status_of(body: Column) -> Column:
    return F.get_json_object(body, "$.status")


def with_failure(df: DataFrame, http: bool) -> DataFrame:
    """Adds ``keys`` and ``reason`` columns to a reply table."""
    keys = body_keys(F.col("body"))
    out = df.withColumn("keys", keys)
    return out.withColumn("reason", failure_reason(
        F.col("keys"), _status_of(F.col("body")), F.col("http_status") if http else None))


def distinct_replies(df: DataFrame) -> DataFrame:
    """Re-landed copies share their reply id; keep one of each."""
    return df.dropDuplicates(["reply_id"])


def usable_site_replies(replies: DataFrame, kind: str, source: str | None = None) -> DataFrame:
    """Site replies of one kind with HTTP 200 and no top-level error, code or message key."""
    df = distinct_replies(replies.filter(F.col("kind") == kind))
    if source:
        df = df.filter(F.col("source") == source)
    keys = body_keys(F.col("body"))
    bad = F.exists(keys, lambda k: k.isin("error", "code", "message"))
    return df.filter((F.col("http_status") == 200) & keys.isNotNull() & ~bad)


def usable_nlu_replies(replies: DataFrame, kind: str, source: str | None = "corpus",
                       require_ok: bool = True) -> DataFrame:
    """Annotation replies of one kind whose body is a JSON object, has status OK and no error key."""
    df = replies.filter(F.col("kind") == kind)
    if source:
        df = df.filter(F.col("source") == source)
    df = distinct_replies(df)
    keys = body_keys(F.col("body"))
    ok = keys.isNotNull() & ~F.array_contains(keys, F.lit("error"))
    if require_ok:
        ok = ok & (F.coalesce(_status_of(F.col("body")), F.lit("")) == "OK")
    return df.filter(ok).dropDuplicates(["kind", "source", "request_key", "body"])


def parse_body(df: DataFrame, schema: str, alias: str = "b") -> DataFrame:
    return df.withColumn(alias, F.from_json(F.col("body"), schema))


def as_double(col: Column) -> Column:
    return col.try_cast("double")


def as_long(col: Column) -> Column:
    """Integer from text such as '12' or '12.0'; NULL when unparsable."""
    return F.coalesce(col.try_cast("bigint"), col.try_cast("double").try_cast("bigint"))
