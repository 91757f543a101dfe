from datetime import datetime

from pyspark.sql import functions as F

from forkcast.functions.text import ascii_only, clean_review_text, letter_tokens, sentences
from forkcast.functions.times import PACIFIC, local_text_to_utc, parse_log_time
from forkcast.sources.corpus import parse_corpus_lines


def test_pacific_ambiguous_takes_later_instant_and_gap_moves_forward(spark):
    df = spark.createDataFrame([("2017-11-05 01:30:00",), ("2018-03-11 02:30:00",), ("2017-07-01 12:00:00",)], "t string")
    got = [r.u for r in df.select(local_text_to_utc(F.col("t"), PACIFIC).alias("u")).collect()]
    assert got == [datetime(2017, 11, 5, 9, 30), datetime(2018, 3, 11, 10, 30), datetime(2017, 7, 1, 19, 0)]


def test_log_time_reads_both_layouts(spark):
    df = spark.createDataFrame([("2024-01-02 03-04-05",), ("2024-01-03 03:04:05",), ("20240103",)], "t string")
    got = [r.u for r in df.select(parse_log_time(F.col("t")).alias("u")).collect()]
    assert got == [datetime(2024, 1, 2, 3, 4, 5), datetime(2024, 1, 3, 3, 4, 5), None]


def test_text_cleaning(spark):
    df = spark.createDataFrame([("good\r\nfood",), ("  \t ",), ("Café Uno",)], "t string")
    rows = df.select(clean_review_text(F.col("t")).alias("c"), ascii_only(F.col("t")).alias("a")).collect()
    assert rows[0].c == "goodfood" and rows[1].c is None and rows[2].a == "Caf Uno"


def test_tokens_and_sentences(spark):
    df = spark.createDataFrame([("Crème brûlée, 3x GOOD! Next one. last",)], "t string")
    r = df.select(letter_tokens(F.col("t")).alias("k"), sentences(F.col("t")).alias("s")).collect()[0]
    assert r.k == ["crème", "brûlée", "x", "good", "next", "one", "last"]
    assert r.s == ["Crème brûlée, 3x GOOD!", "Next one.", "last"]


def test_corpus_lines(spark):
    # Made-up corpus lines, including malformed ones.
    rows = [(1, " 7 | first\\nline | with pipe "), (2, "no separator"), (3, "|no id"), (4, "8|  "), (5, "7|later copy")]
    out = {r.text_id: r.text for r in parse_corpus_lines(spark.createDataFrame(rows, "line_no long, line string")).collect()}
    assert out == {"7": "first line | with pipe"}
