"""Caller-supplied word lists, prepared for joins against token tables.

Each list is small next to the texts, so it is broadcast to the token joins;
label vocabularies (tone names, class names) are the only parts read back to
the driver, to lay out one aggregate per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.text import letter_tokens, strip_space


def _kind(lexicon: DataFrame, kind: str) -> DataFrame:
    return lexicon.filter(F.col("kind") == kind).withColumn("term", F.lower(strip_space(F.col("term"))))


def single_words(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("term").contains(" ") & (F.col("term") != ""))


def sentiment_weights(lexicon: DataFrame) -> DataFrame:
    """(term, weight): the mean weight of each one-word sentiment term."""
    return single_words(_kind(lexicon, "sentiment")).groupBy("term").agg(F.avg("weight").alias("weight"))


def negators(lexicon: DataFrame) -> DataFrame:
    return single_words(_kind(lexicon, "negator")).select("term").distinct()


def word_set(lexicon: DataFrame, kind: str) -> DataFrame:
    return _kind(lexicon, kind).select("term").filter(F.col("term") != "").distinct()


def tone_terms(lexicon: DataFrame) -> DataFrame:
    """(term, tone_category, tone_id) from 'category/tone' labels of one-word tone terms."""
    df = single_words(_kind(lexicon, "tone"))
    parts = F.split(F.col("label"), "/", 2)
    return df.select("term", parts[0].alias("tone_category"), parts[1].alias("tone_id")).distinct()


def tone_vocabulary(lexicon: DataFrame) -> list[tuple[str, str]]:
    """Every (category, tone) the lexicon names, multi-word terms included."""
    parts = F.split(F.col("label"), "/", 2)
    rows = lexicon.filter(F.col("kind") == "tone").select(parts[0].alias("c"), parts[1].alias("t")).distinct()
    return sorted((r.c, r.t) for r in rows.collect())


def phrases(lexicon: DataFrame, kind: str = "entity") -> DataFrame:
    """(phrase, type, words, n): dictionary phrases with their token sequence; first type alphabetically."""
    df = _kind(lexicon, kind).filter(F.col("term") != "")
    df = df.groupBy(F.col("term").alias("phrase")).agg(F.min("label").alias("type"))
    df = df.withColumn("words", letter_tokens(F.col("phrase"))).withColumn("n", F.size("words"))
    return df.filter(F.col("n") > 0).withColumn("gram", F.array_join("words", " "))


def phrase_lengths(phr: DataFrame) -> list[int]:
    return sorted(r.n for r in phr.select("n").distinct().collect())


def concept_weights(lexicon: DataFrame) -> DataFrame:
    """(concept, term, weight) with weights summed over repeated rows."""
    return _kind(lexicon, "concept").groupBy(F.col("label").alias("concept"), "term").agg(
        F.sum("weight").alias("weight"))


def trait_terms(lexicon: DataFrame) -> DataFrame:
    return _kind(lexicon, "trait").select("term", F.col("label").alias("category")).distinct()
