"""Options that no other beats, over any number of goals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 256  # cells of a group's grid, at most


def _at_least(a: str, b: str) -> Column:
    return F.forall(F.zip_with(a, b, lambda x, y: x >= y), lambda x: x)


def undominated(options: DataFrame, group: list[str], goals: dict[str, str]) -> DataFrame:
    """The options of each group that no other beats: at least as good on all goals and better on one.

    ``goals`` names number columns as 'high' or 'low'.  Options with a NULL in one
    of them are left out, and options equal on all goals are kept together.

    A grid with equally filled slices for each goal comes first: a cell is empty
    of answers if another one with options lies above it on every goal.  Only
    the options of the cells that are left are compared, each with those of
    the cells that may hold better ones.
    """
    signed = F.array(*[F.col(c).cast("double") * (1 if wish == "high" else -1) + 0.0 for c, wish in goals.items()])
    rows = options.dropna(subset=list(goals)).withColumn("_values", signed)
    slices = max(2, int(CELLS ** (1 / len(goals))))
    points = rows.select(*group, "_values").distinct()
    steps = [i / slices for i in range(1, slices)]
    bounds = points.groupBy(*group).agg(
        F.array(*[F.percentile_approx(F.col("_values")[i], steps) for i in range(len(goals))]).alias("bounds"))
    placed = points.join(bounds, group).select(*group, "_values", F.zip_with(
        "_values", "bounds", lambda v, marks: F.size(F.filter(marks, lambda m: m <= v))).alias("cell"))
    cells = placed.select(*group, "cell").distinct()
    pairs = cells.join(cells.withColumnRenamed("cell", "above"), group).where(_at_least("above", "cell"))
    higher = F.forall(F.zip_with("above", "cell", lambda x, y: x > y), lambda x: x)
    beaten = pairs.where(higher).select(*group, "cell").distinct()
    left = placed.join(beaten, [*group, "cell"], "left_anti")
    rivals = left.select(*group, F.col("cell").alias("above"), F.col("_values").alias("other"))
    compared = left.join(pairs, [*group, "cell"]).join(rivals, [*group, "above"]).where(
        _at_least("other", "_values") & (F.col("other") != F.col("_values")))
    front = left.join(compared.select(*group, "_values").distinct(), [*group, "_values"], "left_anti")
    return rows.join(front.select(*group, "_values"), [*group, "_values"], "left_semi").drop("_values")
