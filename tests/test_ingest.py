import datetime
import json

import pytest
from pyspark.errors import AnalysisException
from forkcast.sources.ledger import Ledger


def test_a_missing_committed_folder_is_an_error(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    assert ledger.read("rows") is None
    ledger.commit("a", "lost")
    with pytest.raises(AnalysisException):
        ledger.read("rows")


def test_a_unit_committed_again_replaces_its_rows(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for value, unit in ((1, "a"), (2, "b"), (3, "a")):
        attempt = ledger.begin()
        ledger.write(spark.createDataFrame([(value,)], "v int"), "rows", unit, attempt)
        ledger.commit(unit, attempt)
    assert sorted(r.v for r in ledger.read("rows").collect()) == [2, 3]
    assert [r.v for r in ledger.read("rows", before="b").collect()] == [3]
