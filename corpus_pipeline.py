"""Prepares the documents for training: filters, cleans, deduplicates, decontaminates and tokenizes them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm import bpe, decontaminate, jaccard_join, jobs, lines, quality
from forkcast.llm.tables import stored
from forkcast.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the mark; NULL and empty texts are scored like any other."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.GOOD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand on many sources; those with nothing else left go."""
    cleaned = lines.without_repeated_lines(docs)
    return (cleaned.where((F.col("n_removed") == 0) | (F.trim(F.translate("text", "\n", "")) != ""))
            .withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars"))
                        .otherwise(F.length("text").cast("long")))
            .select(docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies.

    Near copies share 80 % of their five-word shingles.
    Rows that repeat both doc_id and text are one document.  Rows without doc_id stay
    only where no other document of their group has one.
    """
    kept = (jaccard_join.jaccard_components(docs, n=5, percent=80)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("id")).distinct())
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["id"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]).select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontaminate.contaminated(docs, read_table(spark, folder, "benchmark")).select(
        F.col("doc_id").alias("id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["id"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and decoded text of every document, by the tokenizer file in the folder TOKENIZER_DIR names."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("boilerplate", drop_boilerplate),
    ("near copies", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after every stage; each stage reads the table that the one before it wrote."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
