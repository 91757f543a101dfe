"""Shared fixtures: one local session, the data folders, and a DuckDB comparison helper."""

from __future__ import annotations

import os
import tempfile

import pytest

from forkcast.session import build_session

TABLES = ["zip_areas", "restaurant_rows", "stored_reviews", "site_replies", "fetch_log", "service_requests",
          "nlu_replies", "corpus_lines", "training_reviews", "lexicon", "documents", "benchmark", "pages",
          "embeddings", "labels", "conversations"]


def data_dir(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="forkcast-tests-")
    session = build_session(
        master="local[4]", app="forkcast-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(os.path.dirname(base.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(base, "odd")) else os.path.join(base, "odd")
