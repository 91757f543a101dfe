from pyspark.sql import functions as F

from forkcast.functions.text import words


def test_words_are_runs_of_letters_and_digits(spark):
    row = spark.range(1).select(words(F.lit("Caf\u00e9-24 BBQ")).alias("a"), words(F.lit(None).cast("string")).alias("b")).first()
    assert row.a == ["caf\u00e9", "24", "bbq"] and row.b == []
