"""Reading the tables of a data folder: Parquet, or delimited text where a feed lands that way."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Feeds that may land as text without quotes in <name>.txt, a file or a folder: separator and columns in file order.
TEXT_TABLES = {
    "zip_areas": ("\t", "geoid string, aland bigint, awater bigint, aland_sqmi double, awater_sqmi double, "
                        "intptlat double, intptlong double, vintage int"),
    "fetch_log": ("|", "quered_zipcode string, original_zipcode string, lat_value string, long_value string, "
                       "sm_name string, retrieving_time string, restaurant_id string, count_val string, "
                       "check_value string"),
    "service_requests": ("|", ", ".join(f"{c} string" for c in (
        "case_number", "sr_location", "county", "district", "neighborhood", "tax_id", "trash_quad", "recycle_quad",
        "trash_day", "heavytrash_day", "recycle_day", "key_map", "management_district", "department", "division",
        "sr_type", "queue", "sla", "status", "sr_createdate", "due_date", "date_closed", "overdue", "title", "x", "y",
        "latitude", "longitude", "channel_type"))),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``; filters and projections push into the scan.

    Where there is no Parquet, the feeds of TEXT_TABLES are read from text.  A
    missing ingest log counts as empty, as before the first run.
    """
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException as error:
        if name not in TEXT_TABLES or error.getCondition() != "PATH_NOT_FOUND":
            raise
    separator, columns = TEXT_TABLES[name]
    try:
        rows = spark.read.schema(columns).csv(f"{root.rstrip('/')}/{name}.txt", sep=separator, quote="",
                                              emptyValue="", nullValue="\u0000")
    except AnalysisException as error:
        if name != "fetch_log" or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)
    return rows.withColumn("source_file", F.col("_metadata.file_name")) if name == "service_requests" else rows
