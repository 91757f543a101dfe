"""Corpus annotation from raw text: sentiment, tones, targets, keywords, concepts, entities and relations.

All of them start from one token layout: a text's sentences, and per sentence
its letter tokens.  Token rows are produced by ``explode`` next to their text,
joined to broadcast word lists, and aggregated back by the text key, so the
aggregation reuses the text's partitioning and rows never gather elsewhere.

Operators that need scored sentences, token weights or sentiments towards
phrases take them as an argument, so several of them can share one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.text import bind, letter_tokens, sentences
from forkcast.operators import lexicon as lx


def label_of(score: Column) -> Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def tokenized(texts: DataFrame) -> DataFrame:
    """The texts with ``parts``, their non-empty sentences and each one's tokens, which the operators below then reuse."""
    return texts.withColumn("parts", F.transform(sentences(F.col("text")), lambda s: F.struct(
        s.alias("sentence"), letter_tokens(s).alias("tokens"))))


def text_tokens(texts: DataFrame) -> Column:
    """The letter tokens of a whole text; no token spans two sentences."""
    return F.flatten(F.col("parts.tokens")) if "parts" in texts.columns else letter_tokens(F.col("text"))


def sentence_table(texts: DataFrame) -> DataFrame:
    """(text_id, sentence_pos, sentence, tokens): one row per non-empty sentence."""
    if "parts" in texts.columns:
        df = texts.select("text_id", F.posexplode("parts").alias("sentence_pos", "s"))
        return df.select("text_id", F.col("sentence_pos").cast("int"), "s.sentence", "s.tokens")
    df = texts.select("text_id", F.posexplode(sentences(F.col("text"))).alias("sentence_pos", "sentence"))
    return df.select("text_id", F.col("sentence_pos").cast("int"), "sentence",
                     letter_tokens(F.col("sentence")).alias("tokens"))


def token_rows(df: DataFrame, key: list[str], tokens: str = "tokens") -> DataFrame:
    """One row per token with its 0-based position and the token before it; empty texts keep a NULL row."""
    def index(arr: Column) -> Column:
        return F.transform(arr, lambda t, i: F.struct(i.alias("pos"), t.alias("token"),
                                                      F.when(i > 0, arr[i - 1]).alias("prev")))
    indexed = bind(F.col(tokens), index)
    return df.select(*key, F.explode_outer(indexed).alias("t")).select(
        *key, F.col("t.pos").alias("pos"), F.col("t.token").alias("token"), F.col("t.prev").alias("prev"))


def lexicon_scores(df: DataFrame, key: list[str], lexicon: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Per key: ``matches`` sentiment tokens found and ``score``, their mean weight (negated after a negator)."""
    weights = F.broadcast(lx.sentiment_weights(lexicon).withColumnRenamed("term", "token"))
    negs = F.broadcast(lx.negators(lexicon).select(F.col("term").alias("prev"), F.lit(True).alias("negated")))
    rows = token_rows(df, key, tokens).join(weights, "token", "left").join(negs, "prev", "left")
    signed = F.when(F.col("negated"), -F.col("weight")).otherwise(F.col("weight"))
    return rows.groupBy(*key).agg(F.count("weight").alias("matches"),
                                  F.coalesce(F.avg(signed), F.lit(0.0)).alias("score"))


def scored_sentences(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The sentence table with each sentence's ``score``, its mean lexicon sentiment."""
    sents = sentence_table(texts)
    key = ["text_id", "sentence_pos"]
    return sents.join(lexicon_scores(sents, key, lexicon).select(*key, "score"), key)


def document_sentiment(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    df = texts.select("text_id", text_tokens(texts).alias("tokens"))
    out = lexicon_scores(df, ["text_id"], lexicon)
    return out.select("text_id", F.col("matches").cast("bigint"), "score", label_of(F.col("score")).alias("sentiment"))


def tone_hits(df: DataFrame, key: list[str], lexicon: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Per key and every lexicon tone: hits and the tone's share of its category's hits."""
    vocab = lx.tone_vocabulary(lexicon)
    terms = F.broadcast(lx.tone_terms(lexicon).withColumnRenamed("term", "token"))
    rows = token_rows(df, key, tokens).join(terms, "token", "left")
    label = F.concat_ws("/", "tone_category", "tone_id")
    aggs = [F.count(F.when(label == f"{c}/{t}", 1)).alias(f"h{i}") for i, (c, t) in enumerate(vocab)]
    counts = rows.groupBy(*key).agg(*aggs)
    totals = {}
    for i, (c, _) in enumerate(vocab):
        totals[c] = totals.get(c, F.lit(0)) + F.col(f"h{i}")
    cells = [F.struct(F.lit(c).alias("tone_category"), F.lit(t).alias("tone_id"), F.col(f"h{i}").alias("hits"),
                      F.when(totals[c] > 0, F.col(f"h{i}") / totals[c]).otherwise(F.lit(0.0)).alias("score"),
                      (totals[c] > 0).alias("any"))
             for i, (c, t) in enumerate(vocab)]
    return counts.select(*key, F.explode(F.array(*cells)).alias("c")).select(*key, "c.*")


def tone_scores(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    df = texts.select("text_id", text_tokens(texts).alias("tokens"))
    return tone_hits(df, ["text_id"], lexicon).select("text_id", "tone_category", "tone_id",
                                                      F.col("hits").cast("bigint"), "score")


def sentence_tone_scores(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    sents = sentence_table(texts)
    hits = tone_hits(sents.select("text_id", "sentence_pos", "tokens"), ["text_id", "sentence_pos"], lexicon)
    w = Window.partitionBy("text_id", "sentence_pos")
    hits = hits.withColumn("_total", F.sum("hits").over(w)).filter(F.col("_total") > 0)
    return hits.join(sents.select("text_id", "sentence_pos", "sentence"), ["text_id", "sentence_pos"]).select(
        "text_id", "sentence_pos", "sentence", "tone_category", "tone_id", F.col("hits").cast("bigint"), "score")


def phrase_candidates(df: DataFrame, key: list[str], phr: DataFrame, lengths: list[int],
                      tokens: str = "tokens") -> DataFrame:
    """Every occurrence (start, n, phrase, type) of a dictionary phrase in each token sequence.

    Only tokens that begin some phrase are joined with those that follow and looked up.
    """
    longest = max(lengths, default=1)

    def starts(toks: Column) -> Column:
        return F.transform(toks, lambda t, i: F.struct(i.alias("start"), t.alias("first"),
                                                       F.slice(toks, i + 1, longest).alias("ahead")))

    rows = df.select(*key, F.explode(bind(F.col(tokens), starts)).alias("s")).select(*key, "s.start", "s.first", "s.ahead")
    rows = rows.join(F.broadcast(phr.select(F.col("words")[0].alias("first")).distinct()), "first", "left_semi")
    grams = F.array(*[F.struct(F.lit(n).alias("n"), F.array_join(F.slice("ahead", 1, n), " ").alias("gram"))
                      for n in lengths or [longest]])
    exploded = rows.select(*key, "start", F.size("ahead").alias("left"), F.explode(grams).alias("g")).where(
        F.col("g.n") <= F.col("left")).select(*key, "start", "g.n", "g.gram")
    return exploded.join(F.broadcast(phr.select("gram", "n", "phrase", "type")), ["gram", "n"])


def resolve_overlaps(cands: DataFrame, key: list[str]) -> DataFrame:
    """Overlapping mentions keep the longest, then the earliest, greedily; one row per kept mention.

    Mentions are compared within runs of overlapping ones only, so the work follows a text's length.
    """
    in_order = Window.partitionBy(*key).orderBy("start")
    reach = F.max(F.col("start") + F.col("n")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = cands.withColumn("_reach", reach).withColumn("_run", F.max(
        F.when(F.col("_reach").isNull() | (F.col("start") >= F.col("_reach")), F.col("start"))).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = runs.groupBy(*key, "_run").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("n")).alias("order"), "start", "n", "phrase", "type"))).alias("c"))

    def step(acc: Column, m: Column) -> Column:
        clash = F.exists(acc, lambda a: (a["start"] < m["start"] + m["n"]) & (m["start"] < a["start"] + a["n"]))
        return F.when(clash, acc).otherwise(F.concat(acc, F.array(m)))

    empty = F.array().cast("array<struct<order:int,start:int,n:int,phrase:string,type:string>>")
    kept = F.aggregate("c", empty, step)
    return grouped.select(*key, F.explode(kept).alias("m")).select(*key, "m.start", "m.n", "m.phrase", "m.type")


def mentioning_sentences(sents: DataFrame, phr: DataFrame) -> DataFrame:
    """(text_id, sentence_pos, target): each phrase once for every sentence that holds it."""
    cands = phrase_candidates(sents, ["text_id", "sentence_pos"], phr, lx.phrase_lengths(phr))
    return cands.select("text_id", "sentence_pos", F.col("phrase").alias("target")).distinct()


def targeted_sentiment(texts: DataFrame, lexicon: DataFrame, targets: DataFrame | None = None,
                       scored: DataFrame | None = None) -> DataFrame:
    """Per text and target phrase: sentences mentioning it and their mean sentiment.

    ``scored`` has the texts' scored sentences if they are at hand.
    """
    scored = scored_sentences(texts, lexicon) if scored is None else scored
    mentioned = mentioning_sentences(scored, targets if targets is not None else lx.phrases(lexicon))
    scores = scored.select("text_id", "sentence_pos", "score")
    out = mentioned.join(scores, ["text_id", "sentence_pos"]).groupBy("text_id", "target").agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("score").alias("score"))
    return out.select("text_id", "target", "mentions", "score", label_of(F.col("score")).alias("sentiment"))


def targeted_emotion(texts: DataFrame, lexicon: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Per text, target phrase and emotion: emotion words in the sentences that mention it, and their share."""
    sents = sentence_table(texts)
    mentioned = mentioning_sentences(sents, targets if targets is not None else lx.phrases(lexicon))
    emotions = lexicon.where(F.col("label").startswith("emotion_tone/"))
    hits = tone_hits(sents.select("text_id", "sentence_pos", "tokens"), ["text_id", "sentence_pos"], emotions)
    summed = mentioned.join(hits, ["text_id", "sentence_pos"]).groupBy(
        "text_id", "target", F.col("tone_id").alias("emotion")).agg(F.sum("hits").alias("hits"))
    total = F.sum("hits").over(Window.partitionBy("text_id", "target"))
    return summed.withColumn("score", F.coalesce(F.try_divide("hits", total), F.lit(0.0)))


def tfidf(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(text_id, token, tf, idf, tfidf) over kept tokens: stop words and tokens under 3 letters dropped."""
    n_texts = texts.count()
    stop = F.broadcast(lx.word_set(lexicon, "stopword").withColumnRenamed("term", "token"))
    toks = texts.select("text_id", F.explode(text_tokens(texts)).alias("token")).filter(
        F.length("token") >= 3).join(stop, "token", "left_anti")
    tf = toks.groupBy("text_id", "token").agg(F.count(F.lit(1)).alias("count"))
    tf = tf.withColumn("tf", F.col("count") / F.sum("count").over(Window.partitionBy("text_id")))
    df_ = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    out = tf.join(df_, "token").withColumn("idf", F.log(F.lit(float(n_texts)) / F.col("df")))
    return out.withColumn("tfidf", F.col("tf") * F.col("idf"))


def token_sentiment(scored: DataFrame) -> DataFrame:
    """(text_id, token, score): mean score of the sentences whose tokens include the token."""
    toks = scored.select("text_id", "score", F.explode(F.array_distinct("tokens")).alias("token"))
    return toks.groupBy("text_id", "token").agg(F.avg("score").alias("score"))


def keywords(texts: DataFrame, lexicon: DataFrame, k: int = 50, weights: DataFrame | None = None,
             scored: DataFrame | None = None) -> DataFrame:
    """The k tokens of each text with the highest TF-IDF; ``weights`` and ``scored`` as for the operators around."""
    weights = tfidf(texts, lexicon) if weights is None else weights
    top = weights.withColumn("_max", F.max("tfidf").over(Window.partitionBy("text_id"))).filter(F.col("_max") > 0)
    top = top.withColumn("relevance", F.col("tfidf") / F.col("_max"))
    w = Window.partitionBy("text_id").orderBy(F.col("relevance").desc(), F.col("token"))
    top = top.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    sent = token_sentiment(scored_sentences(texts, lexicon) if scored is None else scored)
    out = top.join(sent, ["text_id", "token"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    return out.select("text_id", F.col("token").alias("keyword"), F.col("rank").cast("int"), "relevance", "score",
                      label_of(F.col("score")).alias("sentiment"))


def concepts(texts: DataFrame, lexicon: DataFrame, k: int = 8, weights: DataFrame | None = None) -> DataFrame:
    """The k concepts nearest to each text; ``weights`` has the texts' ``tfidf`` if it is at hand."""
    weights = (tfidf(texts, lexicon) if weights is None else weights).select("text_id", "token", "tfidf")
    cw = lx.concept_weights(lexicon)
    cnorm = cw.groupBy("concept").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("cnorm"))
    tnorm = weights.groupBy("text_id").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("tnorm"))
    dots = weights.join(F.broadcast(cw.withColumnRenamed("term", "token")), "token").groupBy(
        "text_id", "concept").agg(F.sum(F.col("tfidf") * F.col("weight")).alias("dot"))
    rel = dots.join(tnorm, "text_id").join(F.broadcast(cnorm), "concept").select(
        "text_id", "concept", F.try_divide("dot", F.col("tnorm") * F.col("cnorm")).alias("relevance"))
    rel = rel.filter(F.col("relevance") > 0)
    w = Window.partitionBy("text_id").orderBy(F.col("relevance").desc(), F.col("concept"))
    return rel.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def entities(texts: DataFrame, lexicon: DataFrame, k: int = 50, towards: DataFrame | None = None) -> DataFrame:
    """The k phrases each text mentions most; ``towards`` has the ``targeted_sentiment`` of all phrases if it is at hand."""
    phr = lx.phrases(lexicon)
    lengths = lx.phrase_lengths(phr)
    toks = texts.select("text_id", text_tokens(texts).alias("tokens"))
    mentions = resolve_overlaps(phrase_candidates(toks, ["text_id"], phr, lengths), ["text_id"])
    counts = mentions.groupBy("text_id", F.col("phrase").alias("entity"), "type").agg(
        F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("relevance", F.col("count") / F.max("count").over(Window.partitionBy("text_id")))
    w = Window.partitionBy("text_id").orderBy(F.col("relevance").desc(), F.col("entity"))
    counts = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
    towards = targeted_sentiment(texts, lexicon, phr) if towards is None else towards
    target = towards.select("text_id", F.col("target").alias("entity"), "score")
    out = counts.join(target, ["text_id", "entity"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    return out.select("text_id", "entity", "type", F.col("count").cast("bigint"), "relevance", "score",
                      label_of(F.col("score")).alias("sentiment"))


def relations(texts: DataFrame, lexicon: DataFrame, k: int = 50, scored: DataFrame | None = None) -> DataFrame:
    """Subject-verb-object triples: for each verb token, the nearest mention ending before and starting after it.

    ``scored`` has the texts' scored sentences if they are at hand.
    """
    sents = scored_sentences(texts, lexicon) if scored is None else scored
    key = ["text_id", "sentence_pos"]
    phr = lx.phrases(lexicon)
    mentions = resolve_overlaps(phrase_candidates(sents, key, phr, lx.phrase_lengths(phr)), key)
    per_sentence = mentions.groupBy(*key).agg(F.collect_list(F.struct(
        "start", (F.col("start") + F.col("n") - 1).alias("end"), "phrase", "type")).alias("ms"))
    verbs = F.broadcast(lx.word_set(lexicon, "verb").withColumnRenamed("term", "token"))
    verb_rows = token_rows(sents, key).join(verbs, "token").select(*key, F.col("pos").alias("verb_pos"),
                                                                   F.col("token").alias("action"))
    df = verb_rows.join(per_sentence, key)
    before = F.filter("ms", lambda m: m["end"] < F.col("verb_pos"))
    after = F.filter("ms", lambda m: m["start"] > F.col("verb_pos"))
    subj = F.array_max(F.transform(before, lambda m: F.struct(m["end"].alias("e"), m["phrase"].alias("p"))))
    obj = F.array_min(F.transform(after, lambda m: F.struct(m["start"].alias("s"), m["phrase"].alias("p"))))

    def last_of(part: str) -> Column:
        hits = F.filter("ms", lambda m: F.instr(m["type"], part) > 0)
        return F.array_max(F.transform(hits, lambda m: F.struct(m["start"].alias("s"), m["phrase"].alias("p"))))["p"]

    df = df.select(*key, F.col("verb_pos").cast("int"), "action", subj["p"].alias("subject"),
                   obj["p"].alias("object"), last_of("City").alias("city"),
                   last_of("StateOrCounty").alias("state")).filter(
        F.col("subject").isNotNull() & F.col("object").isNotNull())
    w = Window.partitionBy("text_id").orderBy("sentence_pos", "verb_pos")
    df = df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
    df = df.join(sents.select(*key, "sentence", "score"), key)
    return df.select("text_id", "sentence_pos", "verb_pos", "sentence", "subject", "action", "object", "score",
                     label_of(F.col("score")).alias("sentiment"), "city", "state")
