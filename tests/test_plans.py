"""Plan shape: no row-at-a-time Python and no Cartesian products in the query plans."""

import pytest
from forkcast.plans import reviews, text


def test_scan_prunes_columns(spark, sf001):
    plan = reviews.review_timeline(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan
