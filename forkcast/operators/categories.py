"""Scores over a tree of categories whose labels are paths such as '/food and drink/restaurants'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_tree(labels: list[str]) -> dict[str, list[str]]:
    """The labels at or below every path that is a label or the beginning of one, paths in alphabetical order."""
    tree: dict[str, list[str]] = {}
    for label in labels:
        path = ""
        for part in filter(None, label.split("/")):
            path += f"/{part}"
            tree.setdefault(path, []).append(label)
    return dict(sorted(tree.items()))


def tree_scores(ranked: DataFrame, labels: list[str]) -> DataFrame:
    """(text_id, path, level, score, best) for every text and path of the tree over ``labels``.

    ``ranked`` holds each text's (class, prob) for all labels.  A path's score is
    the sum of those at or below it.  ``best`` marks the highest score of a level,
    compared at 9 decimals, in a tie the first path.  A text's scores never leave its row.
    """
    tree = category_tree(labels)
    if not tree:
        return ranked.select("text_id", F.lit("").alias("path"), F.lit(0).alias("level"), F.lit(0.0).alias("score"),
                             F.lit(True).alias("best")).limit(0)
    paths = ranked.sparkSession.createDataFrame(
        [(path, path.count("/"), -place, below) for place, (path, below) in enumerate(tree.items())],
        "path string, level int, place int, labels array<string>")
    whole = paths.agg(F.collect_list(F.struct("*")).alias("tree"))
    scored = ranked.crossJoin(F.broadcast(whole)).select("text_id", F.transform("tree", lambda node: F.struct(
        node["path"].alias("path"), node["level"].alias("level"), node["place"].alias("place"),
        F.aggregate("ranked", F.lit(0.0), lambda total, r: total + F.when(
            F.array_contains(node["labels"], r["class"]), r["prob"]).otherwise(0.0)).alias("score"))).alias("nodes"))

    def best_place(level: int) -> Column:
        on_level = F.filter("nodes", lambda node: node["level"] == level)
        keys = F.transform(on_level, lambda node: F.struct(F.round(node["score"], 9).alias("score"), node["place"].alias("place")))
        return F.array_max(keys)["place"]
    best = F.array(*[best_place(level) for level in range(1, 1 + max(path.count("/") for path in tree))])
    return scored.select("text_id", best.alias("best"), F.explode("nodes").alias("n")).select(
        "text_id", "n.path", "n.level", "n.score", F.array_contains("best", F.col("n.place")).alias("best"))
