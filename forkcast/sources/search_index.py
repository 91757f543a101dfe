"""An inverted index on disk that grows by batches of documents and answers searches without their texts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.functions.ranking import best_per_row
from forkcast.functions.text import letter_tokens
from forkcast.sources.ledger import Ledger

# Documents and queries that one task scores against each other, and documents it scores at a time.
PART_DOCUMENTS = 50_000
PART_QUERIES = 2_000
SLICE = 2_000


class SearchIndex:
    """Postings of documents told apart by ``key`` columns; the one with the greatest ``version`` counts.

    Each batch adds its own postings and leaves earlier ones as they are.  It also
    notes which documents, old or new, have lost their place to a later version,
    and by how many documents and tokens the collection has grown.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], version: str):
        self.spark = spark
        self.ledger = Ledger(spark, root)
        self.key, self.version = key, version

    def add(self, batch: str, docs: DataFrame) -> None:
        """Index documents (key, version, text).  A batch that is in the index already is not added again."""
        if self.ledger.committed_attempt(batch):
            return
        attempt = self.ledger.begin()

        def write(df: DataFrame, table: str) -> DataFrame:
            self.ledger.write(df, table, batch, attempt)
            return self.spark.read.schema(df.schema).parquet(self.ledger.path(table, batch, attempt))

        own = [*self.key, "batch"]
        latest = docs.groupBy(*self.key).agg(F.max(self.version).alias("version"), F.max_by("text", self.version).alias("text"))
        tokens = latest.select(*self.key, F.lit(batch).alias("batch"), "version", letter_tokens(F.coalesce("text", F.lit(""))).alias("tokens"))
        counted = tokens.select(*own, F.size("tokens").alias("length"), F.explode("tokens").alias("token")).groupBy(
            *own, "length", "token").agg(F.count(F.lit(1)).alias("n"))
        # Sorted by token, so that a search skips the parts of files without its tokens.
        write(counted.repartitionByRange("token", *self.key).sortWithinPartitions("token"), "postings")
        new = write(tokens.select(*own, "version", F.size("tokens").alias("length")), "documents")
        lost = new.limit(0).select(*own, "length")
        earlier = self.ledger.read("documents")
        if earlier is not None:
            # Of equal versions the one that came first stays.
            place = Window.partitionBy(*self.key).orderBy(F.col("version").desc(), F.col("is_new"))
            met = (earlier.join(self.ledger.read("replaced").select(*own), own, "left_anti").join(new.select(*self.key), self.key, "left_semi")
                   .withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True))))
            lost = met.withColumn("place", F.row_number().over(place)).where("place > 1").select(*own, "length")
        lost = write(lost, "replaced")
        change = new.select("length", F.lit(1).alias("sign")).unionByName(lost.select("length", F.lit(-1).alias("sign"))).where("length > 0")
        write(change.agg(F.coalesce(F.sum("sign"), F.lit(0)).alias("documents"),
                         F.coalesce(F.sum(F.col("sign") * F.col("length")), F.lit(0)).alias("tokens")), "growth")
        self.ledger.commit(batch, attempt)

    def search(self, queries: DataFrame, query: str, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
        """The k best documents for each distinct text in column ``query``, by BM25 to 6 decimals.

        Ties go to the smaller key.  Documents without tokens don't count.
        """
        size = self.ledger.read("growth").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).first()
        asked = queries.select(query).distinct().select(query, F.explode(F.array_distinct(letter_tokens(F.col(query)))).alias("token"))
        own = [*self.key, "batch"]
        postings = (self.ledger.read("postings").join(asked.select("token").distinct(), "token", "left_semi")
                    .join(self.ledger.read("replaced").select(*own), own, "left_anti"))
        found = postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
        idf = F.log(1 + (F.lit(size.documents) - F.col("df") + 0.5) / (F.col("df") + 0.5))
        relative = F.col("length") * (size.documents / max(size.tokens, 1))
        weight = F.col("idf") * F.col("n") * (k1 + 1) / (F.col("n") + k1 * (1 - b + b * relative))
        # Whole numbers add up to the same sum in any order, so equal documents tie.
        units = (weight.cast("decimal(18,12)") * F.lit(10 ** 12).cast("decimal(13,0)")).cast("long")
        parts = max(1, math.ceil(size.documents / PART_DOCUMENTS)), max(1, math.ceil(queries.select(query).distinct().count() / PART_QUERIES))
        weighted = postings.join(found.select("token", idf.alias("idf")), "token").select(
            F.pmod(F.xxhash64(*self.key), F.lit(parts[0])).cast("int").alias("docs"), F.explode(F.sequence(F.lit(0), F.lit(parts[1] - 1))).alias("asks"),
            *self.key, "token", units.alias("units"))
        asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(parts[0] - 1))).alias("docs"),
                             F.pmod(F.xxhash64(query), F.lit(parts[1])).cast("int").alias("asks"), query, "token")
        kinds = {f.name: f.dataType.simpleString() for f in [*postings.schema, *queries.schema]}
        scores = weighted.groupBy("docs", "asks").cogroup(asked.groupBy("docs", "asks")).applyInPandas(
            _best_documents(self.key, query, k), ", ".join(f"`{c}` {kinds[c]}" for c in (query, *self.key)) + ", score double")
        best = Window.partitionBy(query).orderBy(F.col("score").desc(), *self.key)
        return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _best_documents(key: list[str], query: str, k: int):
    """The k best documents of a part of the collection for each query of a part of the queries."""
    def run(postings: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        postings = postings[postings.token.isin(asked.token)]
        if postings.empty:
            return pd.DataFrame(columns=[query, *key, "score"], dtype=object)
        docs = postings.groupby(key, dropna=False, sort=True)
        place, names = docs.ngroup().to_numpy(), docs.size().index.to_frame(index=False)
        asks, texts = pd.factorize(asked[query])
        by_token = {token: asks[at] for token, at in asked.groupby("token").indices.items()}
        order = np.lexsort((postings.token.to_numpy(), place // SLICE))
        place, token, units = place[order], postings.token.to_numpy()[order], postings.units.to_numpy()[order].astype(float)
        out = []
        for start in range(0, len(names), SLICE):
            low, high = np.searchsorted(place // SLICE, [start // SLICE, start // SLICE + 1])
            # Sums of whole numbers below 2^53 are exact.
            scores = np.zeros((len(texts), min(SLICE, len(names) - start)))
            cuts = [low, *(np.flatnonzero(token[low + 1:high] != token[low:high - 1]) + low + 1), high]
            for a, b in zip(cuts, cuts[1:]):
                scores[np.ix_(by_token[token[a]], place[a:b] - start)] += units[a:b]
            scores = np.floor((scores + 500_000) / 1_000_000)  # in millionths, as they are ranked
            rows, columns = best_per_row(scores, k)
            score = scores[rows, columns] / 1e6
            kept = score > 0
            out.append((rows[kept], columns[kept] + start, score[kept]))
        rows, columns, score = map(np.concatenate, zip(*out))
        found = names.astype(object).iloc[columns].reset_index(drop=True)
        found.insert(0, query, pd.Series(np.asarray(texts, object)[rows], dtype=object))
        return found.assign(score=score)
    return run
