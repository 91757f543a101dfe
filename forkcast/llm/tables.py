"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forkcast.session import checkpoint_root, new_attempt


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage.

    Every executor can read the files, so losing one executor costs no recomputation.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{new_attempt()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
