"""Commit ledger for restartable writes on plain Parquet.

A unit of work (a run or a stream batch) writes each of its tables into a
fresh attempt folder, then appends one commit row.  Readers trust only
attempts named by a commit row, so a stop between the data and the commit
leaves nothing visible.  A unit committed again replaces its earlier rows,
and a unit may take the place of others, whose rows it then holds.
Committed files are never deleted or overwritten.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forkcast.session import new_attempt

_COMMITS = "_commits"
_ENTRY = "unit string, attempt string, at long, replaces array<string>, rows long, added long"


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def history(self) -> list[Row]:
        """The last commit of every unit that was ever committed, oldest first; one small row per unit."""
        try:
            rows = self.spark.read.schema(_ENTRY).parquet(f"{self.root}/{_COMMITS}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        last = rows.groupBy("unit").agg(F.max(F.struct("at", "attempt", "replaces", "rows", "added")).alias("last"))
        return sorted(last.select("unit", "last.*").collect(), key=lambda r: (r["at"], r.unit))

    def commits(self) -> list[tuple[str, str]]:
        """(unit, attempt) of every committed unit that no other has replaced, in unit order."""
        history = self.history()
        replaced = {unit for entry in history for unit in entry.replaces or []}
        return sorted((r.unit, r.attempt) for r in history if r.unit not in replaced)

    def committed_attempt(self, unit: str) -> str | None:
        return dict(self.commits()).get(str(unit))

    def begin(self) -> str:
        return new_attempt()

    def path(self, table: str, unit: str, attempt: str) -> str:
        return f"{self.root}/{table}/unit={unit}/attempt={attempt}"

    def write(self, df: DataFrame, table: str, unit: str, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(self.path(table, str(unit), attempt))

    def commit(self, unit: str, attempt: str, replaces: list[str] | None = None, rows: int | None = None,
               added: int | None = None) -> None:
        """Make an attempt visible in one step, in place of the units it ``replaces``.

        ``rows`` and ``added`` note how many rows it holds, and how many of them are new.
        """
        row = self.spark.createDataFrame([(str(unit), attempt, time.time_ns(), replaces or [], rows, added)], _ENTRY)
        row.write.mode("append").parquet(f"{self.root}/{_COMMITS}")

    def read(self, table: str, units: list[str] | None = None, before: str | None = None) -> DataFrame | None:
        """Rows of ``table`` from committed attempts only, as one scan; None if there are none.

        ``units`` names the units to read, ``before`` keeps those that sort
        before it.  A committed folder that is missing is an error.
        """
        paths = [self.path(table, u, a) for u, a in self.commits()
                 if (units is None or u in units) and (before is None or u < before)]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*paths).drop("unit", "attempt")
