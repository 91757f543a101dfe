"""Corpus annotation jobs over the raw text corpus and the supplied lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.text import clean_review_text, letter_tokens, null_if_sentinel
from forkcast.operators import annotations as ann
from forkcast.operators import naive_bayes as nb
from forkcast.operators import text as tx
from forkcast.operators.categories import tree_scores
from forkcast.operators.reviews import dedup_reviews
from forkcast.operators.trigrams import trigram_counts
from forkcast.sources.catalog import publish
from forkcast.sources.corpus import parse_corpus_lines as parse_lines
from forkcast.sources.replies import distinct_replies, with_failure
from forkcast.sources.tables import read_table


def corpus_texts(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(read_table(spark, root, "corpus_lines"))


def _lexicon(spark, root):
    return read_table(spark, root, "lexicon")


def parse_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """(text_id, text) of every corpus line, the input of the annotation jobs."""
    return corpus_texts(spark, root)


def document_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Signed lexicon sentiment and its label per corpus text."""
    return tx.document_sentiment(corpus_texts(spark, root), _lexicon(spark, root))


def restaurant_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant: the mean lexicon sentiment of its reviews and how many are positive, negative, neutral."""
    reviews = dedup_reviews(read_table(spark, root, "stored_reviews"), ["restaurant_id", "review_text"]).select(
        "source", "review_id", "restaurant_id",
        null_if_sentinel(clean_review_text(F.col("review_text"))).alias("text")).filter(F.col("text").isNotNull())
    toks = reviews.select("source", "review_id", "restaurant_id", letter_tokens(F.col("text")).alias("tokens"))
    scores = tx.lexicon_scores(toks, ["source", "review_id", "restaurant_id"], _lexicon(spark, root))
    label = tx.label_of(F.col("score"))
    return scores.groupBy("source", "restaurant_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score"),
        F.count(F.when(label == "positive", 1)).alias("positive"),
        F.count(F.when(label == "negative", 1)).alias("negative"),
        F.count(F.when(label == "neutral", 1)).alias("neutral"))


def tone_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Each lexicon tone's share of its category's hits, per corpus text."""
    return tx.tone_scores(corpus_texts(spark, root), _lexicon(spark, root))


def sentence_tone_scoring(spark: SparkSession, root: str) -> DataFrame:
    return tx.sentence_tone_scores(corpus_texts(spark, root), _lexicon(spark, root))


def targeted_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per text and dictionary phrase: the mean sentiment of the sentences mentioning it."""
    return tx.targeted_sentiment(corpus_texts(spark, root), _lexicon(spark, root))


def keyword_extraction(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return tx.keywords(corpus_texts(spark, root), _lexicon(spark, root), k)


def concept_tagging(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    return tx.concepts(corpus_texts(spark, root), _lexicon(spark, root), k)


def entity_extraction(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return tx.entities(corpus_texts(spark, root), _lexicon(spark, root), k)


def targeted_emotion(spark: SparkSession, root: str) -> DataFrame:
    """How the emotion words around each phrase of the lexicon are spread, per corpus text."""
    return tx.targeted_emotion(corpus_texts(spark, root), _lexicon(spark, root))


def relation_extraction(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return tx.relations(corpus_texts(spark, root), _lexicon(spark, root), k)


def _labelled_tokens(spark: SparkSession, root: str, texts: DataFrame) -> DataFrame:
    """(label, tokens) for every label that a landed taxonomy reply gives a corpus text."""
    labels = ann.flatten_taxonomy(read_table(spark, root, "nlu_replies")).select("text_id", "label")
    return labels.filter(F.col("label").isNotNull()).join(
        texts.select("text_id", tx.text_tokens(texts).alias("tokens")), "text_id").select("label", "tokens")


def _ranked_categories(texts: DataFrame, labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """(text_id, ranked) for every text, by a model of the labelled ones, and its labels."""
    model = nb.Model(nb.train(labelled, "label", features=lambda tokens: tokens, text="tokens"))
    tokens = texts.select("text_id", tx.text_tokens(texts).alias("tokens"))
    return nb.classify(tokens, ["text_id"], model, features=lambda tokens: tokens, text="tokens"), model.classes


def _best_categories(ranked: DataFrame, k: int = 3) -> DataFrame:
    out = ranked.select("text_id", F.posexplode(F.slice("ranked", 1, k)).alias("p", "r"))
    return out.select("text_id", F.col("r.class").alias("label"), (F.col("p") + 1).cast("int").alias("rank"),
                      F.col("r.prob").alias("score"))


def taxonomy_classification(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k best category labels per corpus text."""
    texts = corpus_texts(spark, root)
    return _best_categories(_ranked_categories(texts, _labelled_tokens(spark, root, texts))[0], k)


def category_tree_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every corpus text at all levels of the category tree, and the best category of each level."""
    texts = corpus_texts(spark, root)
    return tree_scores(*_ranked_categories(texts, _labelled_tokens(spark, root, texts)))


def language_detection(spark: SparkSession, root: str, holdout_mod: int = 5) -> DataFrame:
    """Language of held-out documents from a character-trigram model trained on the others."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    train = docs.filter((F.col("doc_id") % holdout_mod != 0) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    test = docs.filter(F.col("doc_id") % holdout_mod == 0)
    model = nb.Model(nb.train(train, "lang", counted=trigram_counts(train, "lang")))
    ranked = nb.classify(test, ["doc_id"], model, counted=trigram_counts(test, "doc_id"))
    return ranked.join(test.select("doc_id", F.col("lang").alias("given_lang")), "doc_id").select(
        "doc_id", F.col("ranked")[0]["class"].alias("lang"), F.col("ranked")[0]["prob"].alias("confidence"),
        "given_lang")


def annotation_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine text tables by name, from the corpus and its landed annotation replies."""
    replies = read_table(spark, root, "nlu_replies").filter(F.col("source") == "corpus")
    return {
        "texts": corpus_texts(spark, root),
        "entities": ann.flatten_entities(replies),
        "keywords": ann.flatten_keywords(replies),
        "concepts": ann.flatten_concepts(replies),
        "relations": ann.flatten_relations(replies),
        "taxonomies": ann.flatten_taxonomy(replies),
        "document_tone": ann.dominant_document_tone(replies),
        "sentence_tone": ann.dominant_sentence_tone(replies),
        "sentiments": ann.flatten_sentiment(replies),
    }


def reply_annotation_tables(spark: SparkSession, root: str) -> DataFrame:
    """The nine text tables from landed annotation replies, published by name; returns the sentiments table.

    Failed replies are quarantined with their reason and yield no annotation rows.
    """
    replies = read_table(spark, root, "nlu_replies").filter(F.col("source") == "corpus")
    failed = with_failure(distinct_replies(replies), http=False).filter(F.col("reason").isNotNull())
    publish(spark, failed.drop("keys"), "quarantined_annotation_replies")
    published = {name: publish(spark, df, name) for name, df in annotation_tables(spark, root).items()}
    return published["sentiments"].select("text_id", "sentiment", "score")


def annotate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All annotation tables of the corpus from one persisted tokenization, published by name.

    Scored sentences, token weights and the sentiments towards phrases are also computed once for all
    tables that need them.  Returns one row per table with its row count.
    """
    lex = _lexicon(spark, root)
    counts = []

    def add(name: str, df: DataFrame) -> DataFrame:
        table = publish(spark, df, name)
        counts.append((name, table.count()))
        return table

    texts = tx.tokenized(corpus_texts(spark, root)).persist()
    add("annotated_sentiments", tx.document_sentiment(texts, lex))
    add("annotated_document_tone", tx.tone_scores(texts, lex))
    add("annotated_sentence_tone", tx.sentence_tone_scores(texts, lex))

    weights = tx.tfidf(texts, lex).persist()
    add("annotated_concepts", tx.concepts(texts, lex, weights=weights))
    scored = tx.scored_sentences(texts, lex).persist()
    add("annotated_keywords", tx.keywords(texts, lex, weights=weights, scored=scored))
    weights.unpersist()
    towards = add("annotated_targets", tx.targeted_sentiment(texts, lex, scored=scored))
    add("annotated_entities", tx.entities(texts, lex, towards=towards))
    add("annotated_relations", tx.relations(texts, lex, scored=scored))
    scored.unpersist()

    labelled = _labelled_tokens(spark, root, texts).persist()
    add("annotated_taxonomies", _best_categories(_ranked_categories(texts, labelled)[0]))
    labelled.unpersist()
    texts.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# DuckDB statement of the corpus line split: first '|', literal backslash-n to a space, first line per id.
PARSE_CORPUS_LINES_SQL = """
WITH p AS (SELECT line_no, regexp_replace(substr(line, 1, strpos(line, '|') - 1), '^\\s+|\\s+$', '', 'g') AS text_id,
                  regexp_replace(replace(substr(line, strpos(line, '|') + 1), '\\n', ' '), '^\\s+|\\s+$', '', 'g') AS text
           FROM corpus_lines WHERE strpos(line, '|') > 0)
SELECT text_id, arg_min(text, line_no) AS text FROM p WHERE text_id <> '' AND text <> '' GROUP BY text_id
"""

_TEXT_TOKENS = """
WITH t AS (""" + PARSE_CORPUS_LINES_SQL + """),
tk AS (SELECT text_id, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS token,
              unnest(range(1, len(regexp_extract_all(lower(text), '\\p{L}+')) + 1)) AS pos FROM t),
lx AS (SELECT regexp_replace(lower(term), '^\\s+|\\s+$', '', 'g') AS term, kind, label, weight FROM lexicon)
"""

# DuckDB statement of the lexicon sentiment per corpus text.
DOCUMENT_SENTIMENT_SQL = _TEXT_TOKENS + """,
w AS (SELECT term, avg(weight) AS weight FROM lx WHERE kind = 'sentiment' AND term NOT LIKE '% %' GROUP BY term),
n AS (SELECT DISTINCT term FROM lx WHERE kind = 'negator' AND term NOT LIKE '% %'),
p AS (SELECT text_id, token, lag(token) OVER (PARTITION BY text_id ORDER BY pos) AS prev FROM tk),
s AS (SELECT p.text_id, count(w.weight) AS matches,
             avg(CASE WHEN n.term IS NOT NULL THEN -w.weight ELSE w.weight END) AS score
      FROM p LEFT JOIN w ON p.token = w.term LEFT JOIN n ON p.prev = n.term GROUP BY p.text_id)
SELECT t.text_id, coalesce(s.matches, 0) AS matches, coalesce(s.score, 0.0) AS score,
       CASE WHEN coalesce(s.score, 0.0) > 0 THEN 'positive' WHEN coalesce(s.score, 0.0) < 0 THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM t LEFT JOIN s USING (text_id)
"""

# DuckDB statement of each lexicon tone's share of its category's hits per corpus text.
TONE_SCORING_SQL = _TEXT_TOKENS + """,
v AS (SELECT DISTINCT split_part(label, '/', 1) AS tone_category, split_part(label, '/', 2) AS tone_id
      FROM lexicon WHERE kind = 'tone'),
tt AS (SELECT DISTINCT term, split_part(label, '/', 1) AS tone_category, split_part(label, '/', 2) AS tone_id
       FROM lx WHERE kind = 'tone' AND term NOT LIKE '% %' AND term <> ''),
h AS (SELECT tk.text_id, tt.tone_category, tt.tone_id, count(*) AS hits FROM tk JOIN tt ON tk.token = tt.term
      GROUP BY ALL),
g AS (SELECT t.text_id, v.tone_category, v.tone_id, coalesce(h.hits, 0) AS hits
      FROM t CROSS JOIN v LEFT JOIN h ON h.text_id = t.text_id AND h.tone_category = v.tone_category
                                       AND h.tone_id = v.tone_id)
SELECT text_id, tone_category, tone_id, hits,
       CASE WHEN sum(hits) OVER (PARTITION BY text_id, tone_category) > 0
            THEN hits / sum(hits) OVER (PARTITION BY text_id, tone_category) ELSE 0.0 END AS score
FROM g
"""

_SENTENCES = """,
sp AS (SELECT text_id, list_filter(string_split(regexp_replace(text, '([.!?])\\s+', '\\1' || chr(1), 'g'), chr(1)),
                                   lambda s: length(regexp_replace(s, '^\\s+|\\s+$', '', 'g')) > 0) AS parts FROM t),
se AS (SELECT text_id, unnest(range(CAST(len(parts) AS BIGINT))) AS sentence_pos, parts FROM sp),
ss AS (SELECT text_id, CAST(sentence_pos AS INTEGER) AS sentence_pos, parts[sentence_pos + 1] AS sentence,
              regexp_extract_all(lower(parts[sentence_pos + 1]), '\\p{L}+') AS tokens FROM se),
st AS (SELECT text_id, sentence_pos, unnest(tokens) AS token, unnest(range(CAST(len(tokens) AS BIGINT))) AS pos
       FROM ss)
"""

# DuckDB statement of the tone shares per sentence, for sentences with at least one tone hit.
SENTENCE_TONE_SCORING_SQL = _TEXT_TOKENS + _SENTENCES + """,
v AS (SELECT DISTINCT split_part(label, '/', 1) AS tone_category, split_part(label, '/', 2) AS tone_id
      FROM lexicon WHERE kind = 'tone'),
tt AS (SELECT DISTINCT term, split_part(label, '/', 1) AS tone_category, split_part(label, '/', 2) AS tone_id
       FROM lx WHERE kind = 'tone' AND term NOT LIKE '% %' AND term <> ''),
h AS (SELECT st.text_id, st.sentence_pos, tt.tone_category, tt.tone_id, count(*) AS hits
      FROM st JOIN tt ON st.token = tt.term GROUP BY ALL),
g AS (SELECT ss.text_id, ss.sentence_pos, ss.sentence, v.tone_category, v.tone_id, coalesce(h.hits, 0) AS hits
      FROM ss CROSS JOIN v LEFT JOIN h ON h.text_id = ss.text_id AND h.sentence_pos = ss.sentence_pos
                                        AND h.tone_category = v.tone_category AND h.tone_id = v.tone_id),
k AS (SELECT *, sum(hits) OVER (PARTITION BY text_id, sentence_pos) AS total,
             sum(hits) OVER (PARTITION BY text_id, sentence_pos, tone_category) AS cat_total FROM g)
SELECT text_id, sentence_pos, sentence, tone_category, tone_id, hits,
       CASE WHEN cat_total > 0 THEN hits / cat_total ELSE 0.0 END AS score
FROM k WHERE total > 0
"""

# DuckDB statement of the mean sentence sentiment towards each dictionary phrase a text mentions.
TARGETED_SENTIMENT_SQL = _TEXT_TOKENS + _SENTENCES + """,
w AS (SELECT term, avg(weight) AS weight FROM lx WHERE kind = 'sentiment' AND term NOT LIKE '% %' GROUP BY term),
n AS (SELECT DISTINCT term FROM lx WHERE kind = 'negator' AND term NOT LIKE '% %'),
p AS (SELECT text_id, sentence_pos, token, lag(token) OVER (PARTITION BY text_id, sentence_pos ORDER BY pos) AS prev
      FROM st),
sc AS (SELECT p.text_id, p.sentence_pos,
              avg(CASE WHEN n.term IS NOT NULL THEN -w.weight ELSE w.weight END) AS score
       FROM p LEFT JOIN w ON p.token = w.term LEFT JOIN n ON p.prev = n.term GROUP BY ALL),
tg AS (SELECT DISTINCT term AS target, array_to_string(regexp_extract_all(term, '\\p{L}+'), ' ') AS seq
       FROM lx WHERE kind = 'entity' AND term <> ''),
m AS (SELECT ss.text_id, ss.sentence_pos, tg.target FROM ss CROSS JOIN tg
      WHERE tg.seq <> '' AND (' ' || array_to_string(ss.tokens, ' ') || ' ') LIKE ('% ' || tg.seq || ' %')),
r AS (SELECT m.text_id, m.target, count(*) AS mentions, avg(coalesce(sc.score, 0.0)) AS score
      FROM m LEFT JOIN sc ON sc.text_id = m.text_id AND sc.sentence_pos = m.sentence_pos GROUP BY ALL)
SELECT text_id, target, mentions, score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM r
"""

# DuckDB statement of the top 50 TF-IDF keywords per corpus text, with the sentiment of their sentences.
KEYWORD_EXTRACTION_SQL = _TEXT_TOKENS + _SENTENCES + """,
nt AS (SELECT count(*) AS texts FROM t),
stop AS (SELECT DISTINCT term FROM lx WHERE kind = 'stopword' AND term <> ''),
kt AS (SELECT text_id, token FROM tk WHERE length(token) >= 3 AND token NOT IN (SELECT term FROM stop)),
tf AS (SELECT text_id, token, count(*) AS c FROM kt GROUP BY ALL),
tf2 AS (SELECT *, c / sum(c) OVER (PARTITION BY text_id) AS tf FROM tf),
dfq AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
x AS (SELECT tf2.text_id, tf2.token, tf2.tf * ln((SELECT texts FROM nt) / dfq.df) AS tfidf
      FROM tf2 JOIN dfq USING (token)),
y AS (SELECT *, max(tfidf) OVER (PARTITION BY text_id) AS mx FROM x),
z AS (SELECT text_id, token, tfidf / mx AS relevance,
             row_number() OVER (PARTITION BY text_id ORDER BY tfidf / mx DESC, token) AS rank FROM y WHERE mx > 0),
top AS (SELECT * FROM z WHERE rank <= 50),
w AS (SELECT term, avg(weight) AS weight FROM lx WHERE kind = 'sentiment' AND term NOT LIKE '% %' GROUP BY term),
neg AS (SELECT DISTINCT term FROM lx WHERE kind = 'negator' AND term NOT LIKE '% %'),
p AS (SELECT text_id, sentence_pos, token, lag(token) OVER (PARTITION BY text_id, sentence_pos ORDER BY pos) AS prev
      FROM st),
sc AS (SELECT p.text_id, p.sentence_pos,
              coalesce(avg(CASE WHEN neg.term IS NOT NULL THEN -w.weight ELSE w.weight END), 0.0) AS score
       FROM p LEFT JOIN w ON p.token = w.term LEFT JOIN neg ON p.prev = neg.term GROUP BY ALL),
tsd AS (SELECT DISTINCT text_id, sentence_pos, token FROM st),
ks AS (SELECT tsd.text_id, tsd.token, avg(sc.score) AS score FROM tsd JOIN sc USING (text_id, sentence_pos)
       GROUP BY ALL)
SELECT top.text_id, top.token AS keyword, CAST(top.rank AS INTEGER) AS rank, top.relevance,
       coalesce(ks.score, 0.0) AS score,
       CASE WHEN coalesce(ks.score, 0.0) > 0 THEN 'positive' WHEN coalesce(ks.score, 0.0) < 0 THEN 'negative'
            ELSE 'neutral' END AS sentiment
FROM top LEFT JOIN ks USING (text_id, token)
"""

# DuckDB statement of the per-restaurant lexicon sentiment of cleaned review texts.
RESTAURANT_SENTIMENT_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, review_id ORDER BY retrieved_time DESC) rn
                          FROM stored_reviews) WHERE rn = 1),
c AS (SELECT source, review_id, restaurant_id,
             nullif(regexp_replace(regexp_replace(review_text, '[\\r\\n]', '', 'g'), '^\\s+|\\s+$', '', 'g'), '') AS t
      FROM r),
c1 AS (SELECT * FROM c WHERE t IS NOT NULL AND t NOT IN ('unknown', 'None', 'Nan')),
tk AS (SELECT source, review_id, unnest(regexp_extract_all(lower(t), '\\p{L}+')) AS token,
              unnest(range(CAST(len(regexp_extract_all(lower(t), '\\p{L}+')) AS BIGINT))) AS pos FROM c1),
lx AS (SELECT regexp_replace(lower(term), '^\\s+|\\s+$', '', 'g') AS term, kind, weight FROM lexicon),
w AS (SELECT term, avg(weight) AS weight FROM lx WHERE kind = 'sentiment' AND term NOT LIKE '% %' GROUP BY term),
neg AS (SELECT DISTINCT term FROM lx WHERE kind = 'negator' AND term NOT LIKE '% %'),
p AS (SELECT source, review_id, token, lag(token) OVER (PARTITION BY source, review_id ORDER BY pos) AS prev FROM tk),
s AS (SELECT p.source, p.review_id, avg(CASE WHEN neg.term IS NOT NULL THEN -w.weight ELSE w.weight END) AS score
      FROM p LEFT JOIN w ON p.token = w.term LEFT JOIN neg ON p.prev = neg.term GROUP BY ALL),
v AS (SELECT c1.source, c1.restaurant_id, coalesce(s.score, 0.0) AS score FROM c1 LEFT JOIN s USING (source, review_id))
SELECT source, restaurant_id, count(*) AS reviews, avg(score) AS avg_score,
       count(*) FILTER (WHERE score > 0) AS positive, count(*) FILTER (WHERE score < 0) AS negative,
       count(*) FILTER (WHERE score = 0) AS neutral
FROM v GROUP BY ALL
"""
