"""BM25 document search over a token index built with grouped counts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.text import letter_tokens

# Query tokens of at most this many rows are broadcast; the queries are the small side.
BROADCAST_QUERY_TOKENS = 1_000_000


def bm25_top_k(docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75,
               doc_key: str = "doc_id", query_key: str = "item_id") -> DataFrame:
    """Best k documents per query by BM25 summed over the query's distinct tokens; ties to the smaller id.

    Documents are tokenized once: each becomes its postings for tokens some
    query uses plus one length row, kept for the collection statistics (two
    scalars), the document frequencies and the scoring.  A document's rows stay
    together, so its scores are summed where they are and only the best k of
    each partition are shuffled.
    """
    qterms = queries.select(query_key, F.explode(F.array_distinct(letter_tokens(F.col("text")))).alias("token"))
    vocab = qterms.select("token").distinct().withColumn("used", F.lit(True))
    small = qterms.count() <= BROADCAST_QUERY_TOKENS
    vocab_side = F.broadcast(vocab) if small else vocab
    toks = docs.select(doc_key, letter_tokens(F.col("text")).alias("tokens"))
    exploded = toks.select(doc_key, F.size("tokens").alias("dl"), F.explode_outer("tokens").alias("token"))
    kept = exploded.join(vocab_side, "token", "left").select(
        doc_key, "dl", F.when(F.col("used"), F.col("token")).alias("token"))
    index = kept.groupBy(doc_key, "dl", "token").agg(F.count(F.lit(1)).alias("tf")).repartition(
        doc_key).persist(StorageLevel.MEMORY_AND_DISK)
    lengths = index.groupBy(doc_key).agg(F.max("dl").alias("dl"))
    stats = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl")).collect()[0]
    n_docs, avgdl = int(stats.n), float(stats.avgdl or 0.0)
    postings = index.filter(F.col("token").isNotNull())
    dfreq = postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weights = dfreq.select("token", idf.alias("idf"))
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("dl") / F.lit(avgdl if avgdl > 0 else 1.0))
    term = F.col("idf") * F.col("tf") * F.lit(k1 + 1) / (F.col("tf") + norm)
    # Decimals add up to the same sum in any order, so equal documents tie.
    q_side = F.broadcast(qterms) if small else qterms
    scored = postings.join(F.broadcast(weights) if small else weights, "token").join(q_side, "token") \
        .groupBy(query_key, doc_key).agg(F.sum(term.cast("decimal(18,12)")).cast("double").alias("score")).filter(F.col("score") > 0)
    w = Window.partitionBy(query_key).orderBy(F.col("score").desc(), F.col(doc_key))
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        query_key, doc_key, F.col("rank").cast("int"), "score")
