import json

from forkcast.operators import annotations as ann
from forkcast.plans import replies
from forkcast.sources.replies import distinct_replies, with_failure


def _nlu(spark, rows):
    data = [(i, kind, src, key, None, json.dumps(body) if not isinstance(body, str) else body)
            for i, (kind, src, key, body) in enumerate(rows)]
    return spark.createDataFrame(data, "reply_id long, kind string, source string, request_key string, "
                                       "retrieved_time timestamp, body string")


def test_relation_city_and_state_are_last_matches(spark):
    body = {"status": "OK", "relations": [{"sentence": "s", "subject": {"text": "a"}, "action": {"text": "b"},
                                           "object": {"text": "c"}, "location": {"entities": [
                                               {"type": "City", "text": "City A"}, {"type": "GeographicCity", "text": "City B"},
                                               {"type": "StateOrCounty", "text": "C"}]}}]}
    r = ann.flatten_relations(_nlu(spark, [("relations", "corpus", "1", body)])).collect()[0]
    assert (r.city, r.state, r.score, r.pos) == ("City B", "C", 0.0, 1)


def test_keyword_without_score_is_zero_and_errors_skipped(spark):
    rows = [("keywords", "corpus", "1", {"status": "OK", "keywords": [{"text": "k", "relevance": "0.5",
                                                                      "sentiment": {"type": "neutral"}}]}),
            ("keywords", "corpus", "2", {"status": "ERROR", "statusInfo": "x"}),
            ("keywords", "corpus", "3", "not json")]
    out = ann.flatten_keywords(_nlu(spark, rows)).collect()
    assert [(r.text_id, r.relevance, r.score) for r in out] == [("1", 0.5, 0.0)]


def test_tone_ties_give_full_rows_and_zero_maximum_gives_none(spark):
    cats = [{"category_id": "e", "tones": [{"tone_id": "a", "tone_name": "A", "score": 0.6},
                                           {"tone_id": "b", "tone_name": "B", "score": "0.6"},
                                           {"tone_id": "c", "tone_name": "C", "score": 0.1}]},
            {"category_id": "z", "tones": [{"tone_id": "y", "tone_name": "Y", "score": 0}]}]
    body = {"document_tone": {"tone_categories": cats}, "sentences_tone": [{"text": "s0", "tone_categories": cats}]}
    df = _nlu(spark, [("tone", "corpus", "9", body), ("tone", "corpus", "8", {"document_tone": {"tone_categories": cats}})])
    doc = sorted((r.text_id, r.tone_id, r.tone_name) for r in ann.dominant_document_tone(df).collect())
    assert doc == [("8", "a", "A"), ("8", "b", "B"), ("9", "a", "A"), ("9", "b", "B")]
    sent = sorted((r.text_id, r.sentence_pos, r.sentence, r.tone_id) for r in ann.dominant_sentence_tone(df).collect())
    assert sent == [("9", 0, "s0", "a"), ("9", 0, "s0", "b")]


def test_failure_reasons_in_order(spark):
    rows = [(1, "reviews", 200, "{}"), (2, "reviews", 500, "{}"), (3, "reviews", 200, '{"code": 403, "status": "", "message": "m"}'),
            (4, "reviews", 200, '{"error": {"code": "E"}}'), (5, "reviews", 200, '{"code": 1}'), (6, "reviews", 200, "[1]"),
            (6, "reviews", 200, "[1]")]
    df = spark.createDataFrame([(i, k, "zomato", "r", "s", None, h, b) for i, k, h, b in rows],
                               "reply_id long, kind string, source string, request_key string, scope string, "
                               "retrieved_time timestamp, http_status int, body string")
    got = {r.reply_id: r.reason for r in with_failure(distinct_replies(df), http=True).collect()}
    assert got == {1: None, 2: "http", 3: "status", 4: "error", 5: "code", 6: "unparsable"}


def test_search_and_review_replies(spark, sf001):
    search = replies.flatten_search_replies(spark, sf001)
    assert search.count() == search.select("source", "searched_zip", "restaurant_id").distinct().count()
    assert search.filter("res_latitude is null and source = 'yelp'").count() == 0
    revs = replies.flatten_review_replies(spark, sf001)
    assert revs.count() == revs.select("source", "review_id").distinct().count()
    assert revs.filter("review_text rlike '[\\r\\n]'").count() == 0
    top = replies.top_restaurants_per_search(spark, sf001)
    assert top.filter("rank > 10").count() == 0
