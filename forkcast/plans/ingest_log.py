"""Jobs over the ingest log: counts, watermarks and the current run's cutoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators import ingest_log as ops
from forkcast.sources.tables import read_table

# The landed run's clock: replies belong to the run of 2017-12-15 06:00 UTC.
CURRENT_RUN_TS = "2017-12-15 06:00:00"


def ingest_log_counts(spark: SparkSession, root: str) -> DataFrame:
    """Log rows per source and scope."""
    return ops.log_counts(read_table(spark, root, "fetch_log")).select("source", "scope", "n")


def ingest_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Latest logged retrieval time per source and scope, reading both time layouts."""
    return ops.high_watermarks(read_table(spark, root, "fetch_log")).select("source", "scope", "watermark")


def resolve_cutoffs(spark: SparkSession, root: str, run_ts: str = CURRENT_RUN_TS) -> DataFrame:
    """Per scope of the run: the time after which reviews or cases are taken."""
    scopes = ops.review_scopes(spark, read_table(spark, root, "site_replies"))
    return ops.resolve_cutoffs(scopes, read_table(spark, root, "fetch_log"), run_ts)


_SCOPED_LOG = """
WITH l AS (
  SELECT *, CASE trim(check_value) WHEN '1' THEN 'zomato' WHEN '2' THEN 'yelp' WHEN '3' THEN '311' END AS source
  FROM fetch_log),
s AS (
  SELECT *, CASE source WHEN 'zomato' THEN trim(quered_zipcode)
                        WHEN 'yelp' THEN trim(lat_value) || ',' || trim(long_value)
                        ELSE 'global' END AS scope,
         coalesce(try_strptime(trim(retrieving_time), '%Y-%m-%d %H-%M-%S'),
                  try_strptime(trim(retrieving_time), '%Y-%m-%d %H:%M:%S')) AS logged_time
  FROM l WHERE source IS NOT NULL)
"""

# DuckDB statement of the log row counts per source and scope.
INGEST_LOG_COUNTS_SQL = _SCOPED_LOG + "SELECT source, scope, count(*) AS n FROM s GROUP BY ALL"

# DuckDB statement of the latest logged time per source and scope.
INGEST_WATERMARKS_SQL = _SCOPED_LOG + (
    "SELECT source, scope, max(logged_time) AS watermark FROM s WHERE logged_time IS NOT NULL GROUP BY ALL")

# DuckDB statement of the run's cutoffs: the scope's watermark, else a 30- or 60-day look-back.
RESOLVE_CUTOFFS_SQL = _SCOPED_LOG + """,
w AS (SELECT source, scope, max(logged_time) AS watermark FROM s WHERE logged_time IS NOT NULL GROUP BY ALL),
sc AS (SELECT DISTINCT source, scope FROM site_replies WHERE kind = 'reviews' UNION SELECT '311', 'global')
SELECT sc.source, sc.scope,
       coalesce(w.watermark, TIMESTAMP '2017-12-15 06:00:00'
                - CASE WHEN sc.source = '311' THEN INTERVAL 60 DAY ELSE INTERVAL 30 DAY END) AS cutoff,
       w.watermark IS NOT NULL AS from_log
FROM sc LEFT JOIN w USING (source, scope)
"""
