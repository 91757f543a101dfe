"""The summaries stay within their stated error bounds of the exact answers."""

import math

from forkcast.plans import sketches

SENTINELS = {None, "", "unknown", "None", "Nan"}


def _latest(df, key, order):
    return df.sort_values(order).groupby(key, as_index=False).tail(1)


def test_rating_quartiles_within_one_percent_of_rank(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/stored_reviews.parquet").toPandas()
    uniq = _latest(stored, ["source", "review_id"], "retrieved_time")
    for r in sketches.approx_rating_quantiles(spark, sf001).collect():
        vals = sorted(uniq.loc[(uniq.source == r.source) & uniq.rating.notna(), "rating"])
        n = len(vals)
        target = math.ceil(r.q * n)
        first = vals.index(r.value) + 1
        last = n - vals[::-1].index(r.value)
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_reviewers_per_zip_within_five_percent(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/stored_reviews.parquet").toPandas()
    rows = spark.read.parquet(f"{sf001}/restaurant_rows.parquet").toPandas()
    snap = _latest(rows, ["source", "restaurant_id"], "retrieved_time")
    snap = snap.assign(zipcode=snap.res_zipcode.where(snap.res_zipcode != "unknown"))
    stored = stored.assign(reviewer=stored.user_name.str.strip())
    stored = stored[~stored.reviewer.isin(SENTINELS) & stored.reviewer.notna()]
    joined = stored.merge(snap[["source", "restaurant_id", "zipcode"]], on=["source", "restaurant_id"])
    exact = joined.groupby(joined.zipcode.fillna("<null>")).reviewer.nunique().to_dict()
    got = {(r.zipcode if r.zipcode is not None else "<null>"): r.reviewers
           for r in sketches.approx_reviewers_per_zip(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    bad = {z: (got[z], exact[z]) for z in exact if abs(got[z] - exact[z]) > 0.05 * exact[z]}
    assert not bad, bad


def test_heavy_hitters_meet_the_bounds(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/stored_reviews.parquet").toPandas()
    counts = stored.groupby(["source", "restaurant_id"]).size()
    n = len(stored)
    got = {(r.source, r.restaurant_id): r.est_count for r in sketches.heavy_hitter_restaurants(spark, sf001).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    assert all(abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
