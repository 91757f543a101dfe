"""The raw text corpus: one '<text id>|<text>' line per text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.text import strip_space


def parse_corpus_lines(lines: DataFrame, sep: str = "|") -> DataFrame:
    """(text_id, text) split at the first separator; literal backslash-n becomes a space.

    Lines without a separator, an id or a text are dropped; a repeated id keeps
    its first line.
    """
    pos = F.instr(F.col("line"), sep)
    parsed = lines.select(
        "line_no",
        strip_space(F.expr(f"substring(line, 1, instr(line, '{sep}') - 1)")).alias("text_id"),
        strip_space(F.replace(F.expr(f"substring(line, instr(line, '{sep}') + {len(sep)})"),
                              F.lit("\\n"), F.lit(" "))).alias("text"),
        pos.alias("pos"),
    ).filter((F.col("pos") > 0) & (F.col("text_id") != "") & (F.col("text") != ""))
    return parsed.groupBy("text_id").agg(F.min_by("text", "line_no").alias("text"))
