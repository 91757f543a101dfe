"""Classification, scoring and the review mart."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkcast.operators import features as feat
from forkcast.operators import naive_bayes as nb
from forkcast.operators import regression as reg
from forkcast.operators.classes import attach_top_class, top_classes
from forkcast.operators.restaurants import latest_snapshots
from forkcast.operators.reviews import dedup_reviews
from forkcast.session import input_tag, new_attempt, storage_root
from forkcast.sources.catalog import publish
from forkcast.sources.ledger import Ledger
from forkcast.sources.tables import read_table

SCORED_RUN = "r20171201"
CLASSIFIED_COLUMNS = ["source", "review_id", "restaurant_id", "review_text", "time_stamp", "retrieved_time",
                      "class_name", "confidence", "score"]
# The layout of the classified-review table that the reviews of both sites and the 311 cases share.
CLASSIFIED_LAYOUT = {
    "source": "string", "comment_count": "bigint", "foodie_color": "string", "likes": "bigint",
    "profile_image": "string", "profile_url": "string", "rating": "double", "rating_color": "string",
    "rating_text": "string", "rating_time_friendly": "string", "restaurant_id": "string",
    "retrieved_time": "timestamp", "review_id": "string", "review_text": "string", "time_stamp": "timestamp",
    "user_foodie_level": "string", "user_level_num": "bigint", "user_name": "string", "user_zomatohandle": "string",
    "class_name": "string", "confidence": "double", "score": "double",
}


def _training(spark, root):
    return read_table(spark, root, "training_reviews")


def training_features(spark: SparkSession, root: str) -> tuple[DataFrame, dict, list[str]]:
    train = _training(spark, root)
    vocab = feat.fit_vocabulary(train)
    return feat.one_hot(train, vocab), vocab, feat.feature_names(vocab)


def one_hot_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features plus a 0/1 column per training label of the three categorical columns."""
    df, vocab, _ = training_features(spark, root)
    return df.select("review_id", *feat.NUMERIC_FEATURES, *feat.indicator_names(vocab))


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each pair of numeric training columns."""
    return feat.correlation_matrix(_training(spark, root), feat.NUMERIC_FEATURES + ["confidence"])


def _model_path(spark: SparkSession, root: str) -> str:
    return f"{storage_root(spark)}/models/review_score/{input_tag(root)}"


def fitted_model(spark: SparkSession, root: str, refit: bool = False) -> tuple[LinearRegressionModel, dict, list]:
    """The score model: fitted once for the rows of the training table and saved; later runs load it.

    Changed rows have another fingerprint, so the model is fitted anew.
    """
    train, vocab, names = training_features(spark, root)
    base = _model_path(spark, root)
    ledger = Ledger(spark, base)
    rows = read_table(spark, root, "training_reviews")
    hashed = F.xxhash64(*rows.columns)
    low, high, count = rows.agg(F.sum(hashed.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(hashed, 32)),
                                F.count(F.lit(1))).first()
    unit = f"model-{low or 0:x}-{high or 0:x}-{count}"
    attempt = None if refit else ledger.committed_attempt(unit)
    if attempt:
        return LinearRegressionModel.load(f"{base}/model/{attempt}"), vocab, names
    model = reg.fit(train, names)
    attempt = new_attempt()
    model.save(f"{base}/model/{attempt}")
    ledger.commit(unit, attempt)
    return model, vocab, names


def score_model_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fitted values of the score regression on its training rows."""
    model, vocab, names = fitted_model(spark, root)
    train, _, _ = training_features(spark, root)
    rows = train.dropna(subset=feat.NUMERIC_FEATURES)
    return reg.score(rows, model, names).select("review_id", "confidence", "prediction")


def _folded(spark, root):
    train, vocab, names = training_features(spark, root)
    rows = train.dropna(subset=feat.NUMERIC_FEATURES).withColumn(
        "fold", F.pmod(F.col("review_id").try_cast("bigint"), F.lit(10)).cast("int"))
    return rows.persist(), names


def score_model_cv(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """Ten-fold cross-validated R-squared, folds taken from the review id."""
    rows, names = _folded(spark, root)
    results = []
    for f in range(folds):
        model = reg.fit(rows.filter(F.col("fold") != f), names)
        test = rows.filter(F.col("fold") == f)
        m = reg.r2_rmse(reg.score(test, model, names)).collect()[0]
        results.append((f, int(m.n), m.r2))
    rows.unpersist()
    r2s = [r for _, _, r in results if r is not None]
    mean = sum(r2s) / len(r2s) if r2s else None
    std = reg.population_std(r2s) if r2s else None
    return spark.createDataFrame([(f, n, r, mean, std) for f, n, r in results],
                                 "fold int, n_test bigint, r2 double, mean_r2 double, std_r2 double")


def regression_report(spark: SparkSession, root: str) -> DataFrame:
    """Training fit and held-out error, with fold 0 held out."""
    rows, names = _folded(spark, root)
    train, test = rows.filter(F.col("fold") != 0), rows.filter(F.col("fold") == 0)
    model = reg.fit(train, names)
    fit_m = reg.r2_rmse(reg.score(train, model, names)).collect()[0]
    test_m = reg.r2_rmse(reg.score(test, model, names)).collect()[0]
    rows.unpersist()
    return spark.createDataFrame(
        [(int(fit_m.n), int(test_m.n), fit_m.r2, test_m.rmse, float(model.intercept),
          [float(c) for c in model.coefficients])],
        "n_train bigint, n_test bigint, train_r2 double, test_rmse double, intercept double, "
        "coefficients array<double>")


def scored(spark: SparkSession, root: str, classed: DataFrame) -> DataFrame:
    """Adds ``score``: the regression's unclipped prediction for zomato rows, NULL for others."""
    model, vocab, names = fitted_model(spark, root)
    out = reg.score(feat.one_hot(classed, vocab), model, names, out="model_score")
    return out.withColumn("score", F.when(F.col("source") == "zomato", F.col("model_score"))).select(
        *classed.columns, "score")


def classified_schema() -> StructType:
    return StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in CLASSIFIED_LAYOUT.items()))


def classified_table(spark: SparkSession, root: str) -> Ledger:
    return Ledger(spark, f"{storage_root(spark)}/classified_reviews/{input_tag(root)}")


def append_classified(spark: SparkSession, root: str, df: DataFrame, unit: str) -> DataFrame:
    """Append rows to the one classified-review table, by column name; a unit published again replaces its rows.

    Columns of the full layout that ``df`` lacks are NULL; other columns are left out.
    """
    ledger = classified_table(spark, root)
    attempt = ledger.begin()
    rows = df.select(*[(F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)
                       for name, kind in CLASSIFIED_LAYOUT.items()])
    ledger.write(rows, "rows", unit, attempt)
    ledger.commit(unit, attempt)
    return spark.read.parquet(ledger.path("rows", unit, attempt))


def review_scoring_run(spark: SparkSession, root: str, run_id: str = SCORED_RUN) -> DataFrame:
    """Classify the run's reviews from landed replies, score zomato reviews, publish the rows."""
    reviews = dedup_reviews(read_table(spark, root, "stored_reviews").filter(F.col("run_id") == run_id))
    rows = scored(spark, root, attach_top_class(reviews, read_table(spark, root, "nlu_replies")))
    return append_classified(spark, root, rows, f"reviews-{run_id}").select(*CLASSIFIED_COLUMNS)


def review_mart(spark: SparkSession, root: str, run_id: str = SCORED_RUN) -> DataFrame:
    """Classified rows joined to their review and the restaurant's latest snapshot; rebuilt on every call."""
    return publish(spark, _mart(spark, root, review_scoring_run(spark, root, run_id)), "review_mart")


def mart_schema(spark: SparkSession, root: str) -> StructType:
    """Columns of the review mart, without building it."""
    return _mart(spark, root, spark.createDataFrame([], classified_schema())).schema


def _mart(spark: SparkSession, root: str, classified: DataFrame) -> DataFrame:
    snaps = latest_snapshots(read_table(spark, root, "restaurant_rows"))
    listed = snaps.select("source", "restaurant_id", "restaurant_name", "res_city", "res_latitude", "res_longitude",
                          "res_zipcode", "aggregate_rating", "res_rating_text", "rating_color", "votes")
    return classified.select(*CLASSIFIED_COLUMNS).join(listed, ["source", "restaurant_id"]).select(
        "source", "restaurant_id", "review_id", "review_text", "class_name", "confidence", "score",
        F.col("time_stamp").alias("review_time"), F.to_date("retrieved_time").alias("retrieved_time"),
        "restaurant_name", "res_city", "res_latitude", "res_longitude", F.col("res_zipcode").alias("zipcode"),
        "aggregate_rating", "res_rating_text", "rating_color", "votes")


def zip_class_counts(spark: SparkSession, root: str, start: str = "2017-11-17 06:00:00",
                     end: str = "2017-12-01 06:00:00") -> DataFrame:
    """Per ZIP and class over (start, end]: distinct reviews and mean classifier confidence."""
    reviews = dedup_reviews(read_table(spark, root, "stored_reviews"), ["restaurant_id", "time_stamp"]).filter(
        (F.col("time_stamp") > F.lit(start).cast("timestamp")) & (F.col("time_stamp") <= F.lit(end).cast("timestamp")))
    classed = attach_top_class(reviews.select("source", "review_id", "restaurant_id"),
                               read_table(spark, root, "nlu_replies"))
    zips = latest_snapshots(read_table(spark, root, "restaurant_rows"), ["res_zipcode"]).select(
        "source", "restaurant_id", F.col("res_zipcode").alias("zipcode"))
    joined = classed.join(zips, ["source", "restaurant_id"])
    return joined.groupBy("zipcode", "class_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("confidence").alias("avg_confidence"))


def restaurant_class_mix(spark: SparkSession, root: str) -> DataFrame:
    """How each restaurant's classified reviews split over the review classes."""
    reviews = dedup_reviews(read_table(spark, root, "stored_reviews"), ["restaurant_id"]).select(
        "source", "review_id", "restaurant_id")
    classed = reviews.join(top_classes(read_table(spark, root, "nlu_replies")).filter(
        F.col("class_name").isNotNull()), ["source", "review_id"])
    per = classed.groupBy("source", "restaurant_id", "class_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("confidence").alias("avg_confidence"))
    w = Window.partitionBy("source", "restaurant_id")
    return per.select("source", "restaurant_id", "class_name", "reviews",
                      (F.col("reviews") / F.sum("reviews").over(w)).alias("share"), "avg_confidence")


def text_class_model(spark: SparkSession, root: str, save: bool = True) -> DataFrame:
    """The seven-class review text model: class priors and token likelihoods, saved as a table."""
    docs = _training(spark, root).filter(F.col("review_text").isNotNull())
    model = nb.train(docs, "class_name", text="review_text").withColumnRenamed("class", "class_name")
    if save:
        return publish(spark, model, "review_text_model")
    return model


def classify_review_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every stored review's text classified into the review classes, with a confidence."""
    return classify_texts(spark, root, dedup_reviews(read_table(spark, root, "stored_reviews"), ["review_text"]))


def classify_texts(spark: SparkSession, root: str, reviews: DataFrame) -> DataFrame:
    """(source, review_id, class_name, confidence, classes) of each review by the text model."""
    table = text_class_model(spark, root, save=False).withColumnRenamed("class_name", "class")
    ranked = nb.classify(reviews.select("source", "review_id", "review_text"), ["source", "review_id"],
                         nb.Model(table), text="review_text")
    return ranked.select("source", "review_id", F.col("ranked")[0]["class"].alias("class_name"),
                         F.col("ranked")[0]["prob"].alias("confidence"),
                         F.transform("ranked", lambda r: r["class"]).alias("classes"))


def text_class_evaluation(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """Confusion table of the text classifier, each review classified by a model of the other folds."""
    docs = _training(spark, root).filter(F.col("review_text").isNotNull()).withColumn(
        "fold", F.coalesce(F.pmod(F.col("review_id").try_cast("bigint"), F.lit(folds)), F.lit(-1)))
    pairs = nb.cross_classify(docs, "review_id", "class_name", "fold", text="review_text")
    counts = pairs.groupBy("class_name", "predicted").agg(F.count(F.lit(1)).alias("reviews"))
    of_class, everything = Window.partitionBy("class_name"), Window.partitionBy()  # at most one row per class pair
    hits = F.sum(F.when(F.col("class_name") == F.col("predicted"), F.col("reviews")).otherwise(0)).over(everything)
    return counts.select("class_name", "predicted", "reviews",
                         (F.col("reviews") / F.sum("reviews").over(of_class)).alias("share"),
                         (hits / F.sum("reviews").over(everything)).alias("accuracy"))


# DuckDB statement of the per-ZIP class counts over the 14 days before the latest run.
ZIP_CLASS_COUNTS_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, review_id ORDER BY retrieved_time DESC) rn
                          FROM stored_reviews) WHERE rn = 1
           AND time_stamp > TIMESTAMPTZ '2017-11-17 06:00:00+00' AND time_stamp <= TIMESTAMPTZ '2017-12-01 06:00:00+00'),
s AS (SELECT source, restaurant_id, nullif(res_zipcode, 'unknown') AS zipcode
      FROM (SELECT *, row_number() OVER (PARTITION BY source, restaurant_id ORDER BY retrieved_time DESC) rn
            FROM restaurant_rows) WHERE rn = 1),
c AS (SELECT source, request_key AS review_id,
             CASE WHEN json_keys(body) && ['error', 'code'] OR (list_contains(json_keys(body), 'status')
                       AND coalesce(body->>'$.status', '') <> 'OK') THEN NULL
                  ELSE body->>'$.classes[0].class_name' END AS class_name,
             CASE WHEN json_keys(body) && ['error', 'code'] OR (list_contains(json_keys(body), 'status')
                       AND coalesce(body->>'$.status', '') <> 'OK') THEN NULL
                  ELSE try_cast(body->>'$.classes[0].confidence' AS DOUBLE) END AS confidence,
             retrieved_time
      FROM (SELECT DISTINCT * FROM nlu_replies) WHERE kind = 'classify' AND json_valid(body)),
c1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, review_id
                                                   ORDER BY class_name IS NOT NULL DESC, retrieved_time DESC) rn
                      FROM c) WHERE rn = 1)
SELECT s.zipcode, c1.class_name, count(DISTINCT (r.source, r.review_id)) AS reviews, avg(c1.confidence) AS avg_confidence
FROM r JOIN s ON r.source = s.source AND r.restaurant_id = s.restaurant_id
LEFT JOIN c1 ON r.source = c1.source AND r.review_id = c1.review_id
GROUP BY ALL
"""

# DuckDB statement of the pairwise Pearson correlations of the numeric training columns.
FEATURE_CORRELATIONS_SQL = """
WITH p AS (SELECT * FROM (VALUES ('comment_count', 'confidence'), ('comment_count', 'likes'),
                                 ('comment_count', 'user_level_num'), ('confidence', 'likes'),
                                 ('confidence', 'user_level_num'), ('likes', 'user_level_num')) t(col_a, col_b)),
v AS (SELECT 'comment_count' AS c, review_id, CAST(comment_count AS DOUBLE) AS x FROM training_reviews
      UNION ALL SELECT 'confidence', review_id, confidence FROM training_reviews
      UNION ALL SELECT 'likes', review_id, CAST(likes AS DOUBLE) FROM training_reviews
      UNION ALL SELECT 'user_level_num', review_id, CAST(user_level_num AS DOUBLE) FROM training_reviews),
j AS (SELECT p.col_a, p.col_b, a.x AS xa, b.x AS xb FROM p
      JOIN v a ON a.c = p.col_a JOIN v b ON b.c = p.col_b AND b.review_id = a.review_id
      WHERE a.x IS NOT NULL AND b.x IS NOT NULL)
SELECT col_a, col_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(xa) > 0 AND var_pop(xb) > 0
            THEN covar_pop(xa, xb) / sqrt(var_pop(xa) * var_pop(xb)) END AS corr
FROM j GROUP BY ALL
"""

_CLASSIFY_CTE = """
c AS (SELECT source, request_key AS review_id,
             CASE WHEN json_keys(body) && ['error', 'code'] OR (list_contains(json_keys(body), 'status')
                       AND coalesce(body->>'$.status', '') <> 'OK') THEN NULL
                  ELSE body->>'$.classes[0].class_name' END AS class_name,
             CASE WHEN json_keys(body) && ['error', 'code'] OR (list_contains(json_keys(body), 'status')
                       AND coalesce(body->>'$.status', '') <> 'OK') THEN NULL
                  ELSE try_cast(body->>'$.classes[0].confidence' AS DOUBLE) END AS confidence,
             retrieved_time
      FROM (SELECT DISTINCT * FROM nlu_replies) WHERE kind = 'classify' AND json_valid(body)),
c1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, review_id
                                                   ORDER BY class_name IS NOT NULL DESC, retrieved_time DESC) rn
                      FROM c) WHERE rn = 1)
"""

# DuckDB statement of each restaurant's split of classified reviews over the classes.
RESTAURANT_CLASS_MIX_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, review_id ORDER BY retrieved_time DESC) rn
                          FROM stored_reviews) WHERE rn = 1),
""" + _CLASSIFY_CTE + """,
k AS (SELECT r.source, r.restaurant_id, c1.class_name, c1.confidence FROM r
      JOIN c1 ON r.source = c1.source AND r.review_id = c1.review_id WHERE c1.class_name IS NOT NULL)
SELECT source, restaurant_id, class_name, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY source, restaurant_id) AS share, avg(confidence) AS avg_confidence
FROM k GROUP BY source, restaurant_id, class_name
"""
