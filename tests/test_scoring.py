import numpy as np
from forkcast.plans import scoring
from tests.compare import assert_same


def test_one_hot_columns(spark, sf001):
    df = scoring.one_hot_features(spark, sf001)
    assert "rating_text_well" in df.columns and "class_name_not_worthy" in df.columns
    assert df.count() == df.select("review_id").distinct().count()


def test_cv_folds(spark, sf001):
    rows = scoring.score_model_cv(spark, sf001).collect()
    assert sorted(r.fold for r in rows) == list(range(10))
    r2 = [r.r2 for r in rows]
    assert abs(rows[0].mean_r2 - np.mean(r2)) < 1e-9 and abs(rows[0].std_r2 - np.std(r2)) < 1e-9


def test_correlations_match_numpy(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/training_reviews.parquet").toPandas()
    for r in scoring.feature_correlations(spark, sf001).collect():
        both = pdf[[r.col_a, r.col_b]].dropna().astype(float)
        assert r.n == len(both)
        assert abs(r.corr - np.corrcoef(both[r.col_a], both[r.col_b])[0, 1]) < 1e-9


def test_zip_class_counts_match_sql(spark, sf001):
    assert_same(scoring.zip_class_counts(spark, sf001), sf001, scoring.ZIP_CLASS_COUNTS_SQL)


def test_scoring_run_and_mart(spark, sf001):
    rows = scoring.review_scoring_run(spark, sf001)
    pdf = rows.toPandas()
    assert len(pdf) == pdf[["source", "review_id"]].drop_duplicates().shape[0]
    assert pdf.loc[pdf.source == "yelp", "score"].isna().all()
    assert pdf.loc[pdf.source == "zomato", "score"].notna().any()
    again = scoring.review_scoring_run(spark, sf001)
    assert again.count() == len(pdf)
    mart = scoring.review_mart(spark, sf001)
    assert mart.count() == mart.select("source", "review_id").distinct().count()
    assert spark.table("review_mart").count() == mart.count()


def test_classify_review_texts(spark, sf001):
    df = scoring.classify_review_texts(spark, sf001)
    pdf = df.toPandas()
    assert len(pdf) == spark.read.parquet(f"{sf001}/stored_reviews.parquet").select(
        "source", "review_id").distinct().count()
    assert pdf["classes"].map(len).eq(7).all()
    assert (pdf["classes"].map(lambda c: c[0]) == pdf["class_name"]).all()
    model = scoring.text_class_model(spark, sf001, save=False)
    assert model.count() == 7 * model.select("token").distinct().count()
