"""Hand-written cases for cutoffs, the gazetteer refresh, scoring gaps and sentiment replies."""

import json


from forkcast.operators import annotations as ann

GAZ = ("geoid string, aland bigint, awater bigint, aland_sqmi double, awater_sqmi double, intptlat double, "
       "intptlong double, vintage int")


def test_sentiment_reply_without_score_is_zero(spark):
    body = json.dumps({"status": "OK", "docSentiment": {"type": "neutral"}})
    df = spark.createDataFrame([(1, "sentiment", "corpus", "t1", None, body)],
                               "reply_id long, kind string, source string, request_key string, "
                               "retrieved_time timestamp, body string")
    r = ann.flatten_sentiment(df).collect()[0]
    assert (r.text_id, r.sentiment, r.score) == ("t1", "neutral", 0.0)


def test_a_category_without_tones_keeps_the_others(spark):
    from forkcast.operators.annotations import dominant_document_tone
    # A made-up reply: the first category lacks its tones.
    body = ('{"document_tone": {"tone_categories": [{"category_id": "none"}, {"category_id": "mood", '
            '"tones": [{"tone_id": "joy", "tone_name": "Joy", "score": 0.7}]}]}}')
    rows = [(1, "tone", "corpus", "t1", None, body)]
    replies = spark.createDataFrame(rows, "reply_id long, kind string, source string, request_key string, "
                                          "retrieved_time timestamp, body string")
    assert [tuple(r) for r in dominant_document_tone(replies).collect()] == [("t1", "mood", "joy", "Joy", 0.7)]
