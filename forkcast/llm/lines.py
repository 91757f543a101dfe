"""Removes lines that stand on many sites, such as menus, notices and calls to subscribe.

A HyperLogLog sketch of the sites of each line is merged by aggregation.
Lines whose estimate is near the threshold get an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.tables import stored

PRECISION = 8  # 2**8 registers: a standard error of about 6.5 %
NEAR = 0.3  # relative distance from the threshold, over four standard errors, within which sites are counted exactly


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line that is not blank: its hash, place and site."""
    return (docs.select("doc_id", "source", F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .select("doc_id", "source", "place", F.trim("line").alias("line")).where("line <> ''")
            .select("doc_id", "source", "place", F.xxhash64("line").alias("hash")))


def widespread_lines(docs: DataFrame, sites: int = 8) -> DataFrame:
    """(hash, n_sites, first_doc, first_place, n_rows) of every line that stands on at least ``sites`` sources.

    ``n_sites`` is exact near the threshold and an estimate above it.
    """
    lines = _lines(docs)
    spread = stored(
        lines.groupBy("hash").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(PRECISION))).alias("estimate"),
            F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") >= sites) & (F.col("estimate") >= sites * (1 - NEAR))))
    near = spread.where(F.col("estimate") <= sites * (1 + NEAR)).select("hash")
    exact = (lines.join(near, "hash", "left_semi").select("hash", "source").where("source is not null").distinct()
             .groupBy("hash").agg(F.count(F.lit(1)).alias("exact")))
    return (spread.join(exact, "hash", "left").withColumn("n_sites", F.coalesce("exact", "estimate"))
            .where(F.col("n_sites") >= sites)
            .select("hash", "n_sites", F.col("first.doc_id").alias("first_doc"),
                    F.col("first.place").alias("first_place"), "n_rows"))


def repeated_lines(docs: DataFrame, sites: int = 8) -> DataFrame:
    """(doc_id, repeats): place and hash of each document's lines that ``without_repeated_lines`` removes."""
    widespread = widespread_lines(docs, sites)
    return (_lines(docs).join(widespread, "hash")
            .where(~(F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("place") == F.col("first_place"))))
            .groupBy("doc_id").agg(F.collect_set(F.struct("place", "hash")).alias("repeats")))


def without_repeated_lines(docs: DataFrame, sites: int = 8) -> DataFrame:
    """``docs`` with every line removed that stands on at least ``sites`` sources, except at its first place.

    All columns are kept, and ``n_removed`` (int) is added.  Lines are compared
    without the spaces around them; blank lines stay.  The first place is that
    of the smallest doc_id, so one copy of a text that many sites carry stays
    whole.  Rows with NULL or empty text are returned as they are, and a NULL
    source counts as no site.  Rows that share a doc_id, or have none, are
    cleaned each by its own lines.
    """
    found = repeated_lines(docs, sites).select(F.col("doc_id").alias("id"), "repeats")
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # so that no column of docs meets one of ours
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains(
        "repeats", F.struct(i.alias("place"), F.xxhash64(F.trim(line)).alias("hash"))))
    removed = F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("n_removed")
    text = F.coalesce(F.array_join("kept", "\n"), "row.text").alias("text")
    return (rows.join(found.hint("merge"), F.col("row.doc_id").eqNullSafe(F.col("id")), "left")
            .withColumn("kept", F.when(F.col("repeats").isNotNull(), kept))
            .select(*(text if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "n_removed"),
                    removed))
