"""Jobs that turn landed service replies into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.operators import annotations as ann
from forkcast.operators.site_replies import SNAPSHOT_COLUMNS, flatten_review_replies as flat_reviews
from forkcast.operators.site_replies import flatten_search_replies as flat_search
from forkcast.sources.catalog import publish
from forkcast.sources.gazetteer import clean_gazetteer
from forkcast.sources.replies import distinct_replies, with_failure
from forkcast.sources.tables import read_table

REVIEW_REPLY_COLUMNS = ["source", "review_id", "restaurant_id", "rating", "review_text", "time_stamp", "likes",
                        "comment_count", "user_name", "user_foodie_level", "user_level_num", "profile_image",
                        "retrieved_time"]


def _nlu(spark, root):
    return read_table(spark, root, "nlu_replies")


def _site(spark, root):
    return read_table(spark, root, "site_replies")


def flatten_entity_replies(spark: SparkSession, root: str) -> DataFrame:
    """The entities table from usable entity replies."""
    return ann.flatten_entities(_nlu(spark, root))


def flatten_keyword_replies(spark: SparkSession, root: str) -> DataFrame:
    """The keywords table from usable keyword replies; a neutral keyword's missing score is 0.0."""
    return ann.flatten_keywords(_nlu(spark, root))


def flatten_concept_replies(spark: SparkSession, root: str) -> DataFrame:
    return ann.flatten_concepts(_nlu(spark, root))


def flatten_relation_replies(spark: SparkSession, root: str) -> DataFrame:
    """Relations with their location sentiment and the last city and state entity named."""
    return ann.flatten_relations(_nlu(spark, root))


def flatten_taxonomy_replies(spark: SparkSession, root: str) -> DataFrame:
    return ann.flatten_taxonomy(_nlu(spark, root))


def dominant_document_tone(spark: SparkSession, root: str) -> DataFrame:
    """Per text and tone category, every tone tied at the top score (none when the top is 0)."""
    return ann.dominant_document_tone(_nlu(spark, root))


def dominant_sentence_tone(spark: SparkSession, root: str) -> DataFrame:
    return ann.dominant_sentence_tone(_nlu(spark, root))


def flatten_search_replies(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant snapshots of both sites from landed search replies."""
    return flat_search(_site(spark, root)).select(*SNAPSHOT_COLUMNS)


def flatten_review_replies(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of both sites from landed review replies, with content ids for yelp reviews."""
    return flat_reviews(_site(spark, root)).select(*REVIEW_REPLY_COLUMNS)


def failed_reply_reasons(spark: SparkSession, root: str) -> DataFrame:
    site = with_failure(distinct_replies(_site(spark, root)), http=True).withColumn("origin", F.lit("site_replies"))
    nlu = with_failure(distinct_replies(_nlu(spark, root)), http=False).withColumn("origin", F.lit("nlu_replies"))
    cols = ["origin", "reply_id", "kind", "request_key", "reason", "body", "retrieved_time"]
    return site.select(*cols).unionByName(nlu.select(*cols))


def split_failed_replies(spark: SparkSession, root: str, quarantine: bool = True) -> DataFrame:
    """Every reply with whether it is usable and, if not, why; failures go to a quarantine table."""
    df = failed_reply_reasons(spark, root)
    if quarantine:
        publish(spark, df.filter(F.col("reason").isNotNull()), "quarantined_replies")
    return df.select("origin", "reply_id", "kind", "request_key", F.col("reason").isNull().alias("ok"), "reason")


def search_review_links(spark: SparkSession, root: str) -> DataFrame:
    """Each searched ZIP linked to the reviews of every restaurant its search found."""
    site = _site(spark, root)
    hits = flat_search(site).select("source", "restaurant_id", "searched_zip",
                                    F.col("res_zipcode").alias("restaurant_zip"))
    revs = flat_reviews(site).select("source", "restaurant_id", "review_id")
    return hits.join(revs, ["source", "restaurant_id"]).select(
        "searched_zip", "source", "review_id", "restaurant_id", "restaurant_zip")


def top_restaurants_per_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first k restaurants of each search by rating ascending, NULL ratings last, ties by id."""
    df = flat_search(_site(spark, root))
    w = Window.partitionBy("source", "searched_zip").orderBy(F.col("aggregate_rating").asc_nulls_last(),
                                                            F.col("restaurant_id"))
    return (df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("source", "searched_zip", "restaurant_id", "aggregate_rating", F.col("rank").cast("int")))


def searched_zips(site_replies: DataFrame) -> DataFrame:
    return site_replies.filter(F.col("kind") == "search").select(F.col("request_key").alias("geoid")).distinct()


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every ZIP the current run searched, from the incoming gazetteer."""
    gaz = one_per_geoid(clean_gazetteer(read_table(spark, root, "zip_areas"), vintage=2017))
    return gaz.join(searched_zips(_site(spark, root)), "geoid", "left_semi").select(
        "geoid", F.col("intptlat").alias("lat"), F.col("intptlong").alias("long"))


def one_per_geoid(gaz: DataFrame) -> DataFrame:
    """A ZIP landed twice with different values keeps its greatest row, so keys stay unique."""
    others = [c for c in gaz.columns if c != "geoid"]
    agg = gaz.groupBy("geoid").agg(F.max(F.struct(*others)).alias("_r"))
    return agg.select("geoid", *[F.col("_r")[c].alias(c) for c in others])


# DuckDB statement of the searched ZIPs' centroids from the cleaned incoming gazetteer.
ZIP_CENTROIDS_SQL = """
WITH g AS (SELECT DISTINCT regexp_replace(geoid, '^\\s+|\\s+$', '', 'g') AS geoid, aland, awater, aland_sqmi,
                  awater_sqmi, intptlat, intptlong, vintage
           FROM zip_areas WHERE vintage = 2017 AND intptlat IS NOT NULL AND intptlong IS NOT NULL),
g1 AS (SELECT * FROM g WHERE geoid <> '' AND lower(geoid) <> 'geoid'),
g2 AS (SELECT geoid, arg_max(intptlat, (aland, awater, aland_sqmi, awater_sqmi, intptlat, intptlong)) AS lat,
              arg_max(intptlong, (aland, awater, aland_sqmi, awater_sqmi, intptlat, intptlong)) AS long
       FROM g1 GROUP BY geoid)
SELECT geoid, lat, long FROM g2 WHERE geoid IN (SELECT request_key FROM site_replies WHERE kind = 'search')
"""


def _flatten_sql(kind: str, field: str, columns: str) -> str:
    """DuckDB statement flattening one list of usable annotation replies, one row per element."""
    return f"""
WITH d AS (SELECT DISTINCT kind, source, request_key, body
           FROM (SELECT * FROM nlu_replies QUALIFY row_number() OVER (PARTITION BY reply_id) = 1)
           WHERE kind = '{kind}' AND source = 'corpus' AND json_valid(body) AND json_type(body) = 'OBJECT'),
ok AS (SELECT * FROM d WHERE coalesce(json_extract_string(body, '$.status'), '') = 'OK'
       AND NOT list_contains(json_keys(body), 'error')),
e AS (SELECT request_key AS text_id, body,
             unnest(range(CAST(coalesce(json_array_length(body, '$.{field}'), 0) AS BIGINT))) AS i FROM ok)
SELECT text_id, CAST(i + 1 AS INTEGER) AS pos, {columns}
FROM e
"""


def _leaf(field: str, path: str) -> str:
    return f"json_extract_string(body, '$.{field}[' || i || '].{path}')"


# DuckDB statements of the four list flatteners of annotation replies.
FLATTEN_ENTITY_REPLIES_SQL = _flatten_sql("entities", "entities", ", ".join([
    f"{_leaf('entities', 'text')} AS text", f"{_leaf('entities', 'type')} AS type",
    f"try_cast({_leaf('entities', 'relevance')} AS DOUBLE) AS relevance",
    f"{_leaf('entities', 'sentiment.type')} AS sentiment"]))
FLATTEN_KEYWORD_REPLIES_SQL = _flatten_sql("keywords", "keywords", ", ".join([
    f"{_leaf('keywords', 'text')} AS text", f"try_cast({_leaf('keywords', 'relevance')} AS DOUBLE) AS relevance",
    f"{_leaf('keywords', 'sentiment.type')} AS sentiment",
    f"coalesce(try_cast({_leaf('keywords', 'sentiment.score')} AS DOUBLE), 0.0) AS score"]))
FLATTEN_CONCEPT_REPLIES_SQL = _flatten_sql("concepts", "concepts", ", ".join([
    f"{_leaf('concepts', 'text')} AS text", f"try_cast({_leaf('concepts', 'relevance')} AS DOUBLE) AS relevance"]))
FLATTEN_TAXONOMY_REPLIES_SQL = _flatten_sql("taxonomy", "taxonomy", ", ".join([
    f"{_leaf('taxonomy', 'label')} AS label", f"try_cast({_leaf('taxonomy', 'score')} AS DOUBLE) AS score"]))


def _last_location(part: str) -> str:
    ents = (f"json_transform(json_extract(body, '$.relations[' || i || '].location.entities'), "
            f"'[{{\"type\": \"VARCHAR\", \"text\": \"VARCHAR\"}}]')")
    return f"list_filter({ents}, lambda x: contains(x.type, '{part}'))[-1].text"


# DuckDB statement of the relations flattener, with the last city and state entity of each location.
FLATTEN_RELATION_REPLIES_SQL = _flatten_sql("relations", "relations", ", ".join([
    f"{_leaf('relations', 'sentence')} AS sentence", f"{_leaf('relations', 'subject.text')} AS subject",
    f"{_leaf('relations', 'action.text')} AS action", f"{_leaf('relations', 'object.text')} AS object",
    f"{_leaf('relations', 'location.sentiment.type')} AS sentiment",
    f"coalesce(try_cast({_leaf('relations', 'location.sentiment.score')} AS DOUBLE), 0.0) AS score",
    f"{_last_location('City')} AS city", f"{_last_location('StateOrCounty')} AS state"]))


# DuckDB statement of each reply's usability and first failure reason, over both reply tables.
SPLIT_FAILED_REPLIES_SQL = """
WITH a AS (SELECT 'site_replies' AS origin, reply_id, kind, request_key, http_status, body FROM site_replies
           UNION ALL
           SELECT 'nlu_replies', reply_id, kind, request_key, NULL, body FROM nlu_replies),
d AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY origin, reply_id) = 1),
k AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys FROM d),
r AS (SELECT origin, reply_id, kind, request_key,
             CASE WHEN keys IS NULL THEN 'unparsable'
                  WHEN origin = 'site_replies' AND (http_status IS NULL OR http_status <> 200) THEN 'http'
                  WHEN list_contains(keys, 'status') AND coalesce(json_extract_string(body, '$.status'), '') <> 'OK'
                       THEN 'status'
                  WHEN list_contains(keys, 'error') THEN 'error'
                  WHEN list_contains(keys, 'code') THEN 'code' END AS reason
      FROM k)
SELECT origin, reply_id, kind, request_key, reason IS NULL AS ok, reason FROM r
"""


def _review_leaf(list_path: str, path: str) -> str:
    return f"json_extract_string(body, '$.{list_path}[' || i || '].{path}')"


def _clean_sql(expr: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '[\\r\\n]', '', 'g'), '^\\s+|\\s+$', '', 'g')"


def _long_sql(expr: str) -> str:
    return f"coalesce(try_cast({expr} AS BIGINT), CAST(trunc(try_cast({expr} AS DOUBLE)) AS BIGINT))"


_Z = "user_reviews"
_YT = ("timezone('America/Los_Angeles', try_strptime(regexp_replace("
       + _review_leaf("reviews", "time_created") + ", '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'))")

# DuckDB statement of the review flattener of both sites, with content ids for yelp reviews.
FLATTEN_REVIEW_REPLIES_SQL = f"""
WITH d AS (SELECT * FROM site_replies QUALIFY row_number() OVER (PARTITION BY reply_id) = 1),
u AS (SELECT * FROM d WHERE kind = 'reviews' AND http_status = 200 AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND NOT list_has_any(json_keys(body), ['error', 'code', 'message'])),
z AS (SELECT request_key, retrieved_time, body,
             unnest(range(CAST(coalesce(json_array_length(body, '$.{_Z}'), 0) AS BIGINT))) AS i
      FROM u WHERE source = 'zomato'),
zr AS (SELECT 'zomato' AS source, {_review_leaf(_Z, 'review.id')} AS review_id, request_key AS restaurant_id,
              try_cast({_review_leaf(_Z, 'review.rating')} AS DOUBLE) AS rating,
              {_clean_sql(_review_leaf(_Z, 'review.review_text'))} AS review_text,
              to_timestamp(try_cast({_review_leaf(_Z, 'review.timestamp')} AS BIGINT)) AS time_stamp,
              {_long_sql(_review_leaf(_Z, 'review.likes'))} AS likes,
              {_long_sql(_review_leaf(_Z, 'review.comments_count'))} AS comment_count,
              {_review_leaf(_Z, 'review.user.name')} AS user_name,
              {_review_leaf(_Z, 'review.user.foodie_level')} AS user_foodie_level,
              {_long_sql(_review_leaf(_Z, 'review.user.foodie_level_num'))} AS user_level_num,
              {_review_leaf(_Z, 'review.user.profile_image')} AS profile_image, retrieved_time
       FROM z),
y AS (SELECT request_key, retrieved_time, body,
             unnest(range(CAST(coalesce(json_array_length(body, '$.reviews'), 0) AS BIGINT))) AS i
      FROM u WHERE source = 'yelp'),
y1 AS (SELECT request_key, retrieved_time, body, i, {_YT} AS utc,
              {_clean_sql(_review_leaf('reviews', 'text'))} AS text FROM y),
y2 AS (SELECT *, strftime(utc, '%Y-%m-%d %H:%M:%S') AS utc_text FROM y1),
yr AS (SELECT 'yelp' AS source,
              sha256(coalesce(request_key, '') || '|' || coalesce({_review_leaf('reviews', 'user.name')}, '') || '|'
                     || coalesce(utc_text, '') || '|' || coalesce(text, '')) || '_' || coalesce(utc_text, '') AS review_id,
              request_key AS restaurant_id, try_cast({_review_leaf('reviews', 'rating')} AS DOUBLE) AS rating,
              text AS review_text, utc AS time_stamp, CAST(NULL AS BIGINT) AS likes,
              CAST(NULL AS BIGINT) AS comment_count, {_review_leaf('reviews', 'user.name')} AS user_name,
              CAST(NULL AS VARCHAR) AS user_foodie_level, CAST(NULL AS BIGINT) AS user_level_num,
              {_review_leaf('reviews', 'user.image_url')} AS profile_image, retrieved_time
       FROM y2),
a AS (SELECT * FROM zr UNION ALL SELECT * FROM yr)
SELECT * FROM a WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, review_id ORDER BY retrieved_time, restaurant_id DESC,
                           rating DESC NULLS LAST, review_text DESC NULLS LAST, time_stamp DESC NULLS LAST,
                           likes DESC NULLS LAST, comment_count DESC NULLS LAST, user_name DESC NULLS LAST,
                           user_foodie_level DESC NULLS LAST, user_level_num DESC NULLS LAST,
                           profile_image DESC NULLS LAST) = 1
"""
