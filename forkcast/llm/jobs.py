"""Corpus jobs: each ``job(spark, folder)`` applies one operator to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm import bpe, decontaminate, jaccard_join, licenses, lines, packing, pair_counts, paragraphs, quality, top_k, urls
from forkcast.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
SEQUENCE = 2048  # tokens of a packed training sequence
GOOD = 0.7  # score from which a text counts as good
URL_RULES = [
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
]


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding, by inner product in steps of 1/256."""
    rows = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k.nearest(rows, rows.where("vec_id % 50 = 0"), k=5)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share 90 % of their three-word shingles."""
    return jaccard_join.jaccard_components(read_table(spark, folder, "documents"), n=3, percent=90)


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    ``tokenizer`` is a tokenizer file; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return bpe.encode_texts(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with the words it spans."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that stand on eight or more sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return lines.without_repeated_lines(docs)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that two or more documents share."""
    return paragraphs.repeated_passages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")

    def held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = quality.train(docs, labels.where(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    return urls.filter_urls(read_table(spark, folder, "pages"), URL_RULES, urls.labelled_urls(spark))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document."""
    return licenses.license_labels(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's tokens in as few sequences of 2048 tokens as best fit needs.

    ``tokenizer`` is as for ``tokenized_documents``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer, SEQUENCE)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer align on every document, with a digest of the groups.

    ``tokenizers`` is the folder of both files, by default the one TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = pair_counts.aligned_documents(read_table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_TOKENIZER),
                                            os.path.join(tokenizers, PIECE_TOKENIZER))
    return aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
