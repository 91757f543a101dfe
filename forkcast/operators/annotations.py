"""Annotation replies flattened into the text tables, and the winning tones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.sources.replies import NLU_BODY_SCHEMAS, as_double, parse_body, usable_nlu_replies


def _exploded(replies: DataFrame, kind: str, field: str, require_ok: bool = True) -> DataFrame:
    df = parse_body(usable_nlu_replies(replies, kind, require_ok=require_ok), NLU_BODY_SCHEMAS[kind])
    return df.select(F.col("request_key").alias("text_id"), F.posexplode(F.col(f"b.{field}")).alias("p", "e")) \
        .select("text_id", (F.col("p") + 1).cast("int").alias("pos"), "e")


def flatten_entities(replies: DataFrame) -> DataFrame:
    df = _exploded(replies, "entities", "entities")
    return df.select("text_id", "pos", F.col("e.text").alias("text"), F.col("e.type").alias("type"),
                     as_double(F.col("e.relevance")).alias("relevance"),
                     F.col("e.sentiment.type").alias("sentiment"))


def flatten_keywords(replies: DataFrame) -> DataFrame:
    df = _exploded(replies, "keywords", "keywords")
    return df.select("text_id", "pos", F.col("e.text").alias("text"),
                     as_double(F.col("e.relevance")).alias("relevance"),
                     F.col("e.sentiment.type").alias("sentiment"),
                     F.coalesce(as_double(F.col("e.sentiment.score")), F.lit(0.0)).alias("score"))


def flatten_concepts(replies: DataFrame) -> DataFrame:
    df = _exploded(replies, "concepts", "concepts")
    return df.select("text_id", "pos", F.col("e.text").alias("text"),
                     as_double(F.col("e.relevance")).alias("relevance"))


def _last_entity(entities: Column, type_part: str) -> Column:
    matches = F.filter(entities, lambda e: F.instr(e["type"], type_part) > 0)
    return F.try_element_at(matches, F.lit(-1))["text"]


def flatten_relations(replies: DataFrame) -> DataFrame:
    df = _exploded(replies, "relations", "relations")
    ents = F.col("e.location.entities")
    return df.select("text_id", "pos", F.col("e.sentence").alias("sentence"),
                     F.col("e.subject.text").alias("subject"), F.col("e.action.text").alias("action"),
                     F.col("e.object.text").alias("object"),
                     F.col("e.location.sentiment.type").alias("sentiment"),
                     F.coalesce(as_double(F.col("e.location.sentiment.score")), F.lit(0.0)).alias("score"),
                     _last_entity(ents, "City").alias("city"), _last_entity(ents, "StateOrCounty").alias("state"))


def flatten_taxonomy(replies: DataFrame) -> DataFrame:
    df = _exploded(replies, "taxonomy", "taxonomy")
    return df.select("text_id", "pos", F.col("e.label").alias("label"), as_double(F.col("e.score")).alias("score"))


def flatten_sentiment(replies: DataFrame) -> DataFrame:
    """One row per text with a usable sentiment reply; a missing score is 0.0."""
    df = parse_body(usable_nlu_replies(replies, "sentiment"), NLU_BODY_SCHEMAS["sentiment"])
    out = df.select(F.col("request_key").alias("text_id"), F.col("b.docSentiment.type").alias("sentiment"),
                    F.coalesce(as_double(F.col("b.docSentiment.score")), F.lit(0.0)).alias("score"))
    return out.dropDuplicates(["text_id"])


def _winners(categories: Column) -> Column:
    """Per category, every tone tied at the highest score, when that score is above 0."""
    def per_category(c: Column) -> Column:
        tones = F.transform(F.coalesce(c["tones"], F.array()), lambda t: F.struct(
            t["tone_id"].alias("tone_id"), t["tone_name"].alias("tone_name"),
            as_double(t["score"]).alias("score")))
        best = F.array_max(F.transform(tones, lambda t: t["score"]))
        top = F.filter(tones, lambda t: (t["score"] == best) & (best > 0))
        return F.transform(top, lambda t: F.struct(c["category_id"].alias("tone_category"), t["tone_id"].alias(
            "tone_id"), t["tone_name"].alias("tone_name"), t["score"].alias("score")))
    return F.flatten(F.transform(F.coalesce(categories, F.array()), per_category))


def _tone_replies(replies: DataFrame) -> DataFrame:
    return parse_body(usable_nlu_replies(replies, "tone", require_ok=False), NLU_BODY_SCHEMAS["tone"])


def dominant_document_tone(replies: DataFrame) -> DataFrame:
    df = _tone_replies(replies)
    win = df.select(F.col("request_key").alias("text_id"),
                    F.explode(_winners(F.col("b.document_tone.tone_categories"))).alias("w"))
    return win.select("text_id", "w.tone_category", "w.tone_id", "w.tone_name", "w.score")


def dominant_sentence_tone(replies: DataFrame) -> DataFrame:
    df = _tone_replies(replies)
    sent = df.select(F.col("request_key").alias("text_id"),
                     F.posexplode(F.col("b.sentences_tone")).alias("sentence_pos", "s"))
    win = sent.select("text_id", F.col("sentence_pos").cast("int"), F.col("s.text").alias("sentence"),
                      F.explode(_winners(F.col("s.tone_categories"))).alias("w"))
    return win.select("text_id", "sentence_pos", "sentence", "w.tone_category", "w.tone_id", "w.tone_name",
                      "w.score")
