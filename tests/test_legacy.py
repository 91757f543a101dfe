import pytest
from forkcast.sources.legacy import FEATURE_TYPES, read_feature_file, read_staged_fields, read_staged_reviews, write_staged_reviews
from forkcast.sources.tables import read_table


def test_staged_lines_are_typed_or_rejected_whole(spark, tmp_path):
    # Made-up lines of the nine-field layout: a good one, a blank one, one with a pipe in its text.
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part.txt").write_text(
        "place|2017-01-02 03:04:05|id1|4.5|unknown|  fine  |None||2017-01-03 00:00:00\n\n"
        "place|2017-01-02 03:04:05|id2|4.5|unknown|a|b|Zo|Nan|2017-01-03 00:00:00\n")
    reviews, rejected = read_staged_reviews(spark, str(tmp_path), "yelp")
    row, = reviews.collect()
    assert (row.review_id, row.rating, row.review_text, row.user_name, row.profile_image, row.likes) == (
        "id1", 4.5, "fine", None, None, None)
    assert str(row.time_stamp) == "2017-01-02 03:04:05"
    assert [r.line.split("|")[2] for r in rejected.collect()] == ["id2"]


def test_feature_file_is_read_by_header_and_as_it_stands(spark, tmp_path):
    # Made-up rows with accents, quotes, a tab, padding and empty values, in another column order.
    names = list(reversed(FEATURE_TYPES))
    values = {"review_id": "7", "review_text": ' "Caf\u00e9"\tok ', "rating_text": '"', "user_foodie_level": "", "likes": "3",
              "comment_count": "", "user_level_num": "2", "class_name": "Good Food", "confidence": "0.25"}
    text = "|".join(names) + "\n" + "|".join(values[n] for n in names) + "\n"
    (tmp_path / "train.txt").write_bytes(text.encode("iso-8859-1"))
    row, = read_feature_file(spark, str(tmp_path / "train.txt")).collect()
    assert row.asDict() == values | {"user_foodie_level": None, "likes": 3, "comment_count": None, "user_level_num": 2,
                                     "confidence": 0.25}


def test_feeds_may_land_as_text_and_the_log_may_be_absent(spark, tmp_path):
    # Made-up gazetteer lines.
    (tmp_path / "zip_areas.txt").write_text("GEOID\tALAND\n01001\t5\t6\t0.5\t0.6\t42.1\t-72.6\t2017\n")
    rows = read_table(spark, str(tmp_path), "zip_areas").collect()
    assert rows[0].aland is None and tuple(rows[1]) == ("01001", 5, 6, 0.5, 0.6, 42.1, -72.6, 2017)
    assert read_table(spark, str(tmp_path), "fetch_log").count() == 0


@pytest.mark.parametrize("encoding, single_file", [("UTF-8", False), ("ISO-8859-1", True)])
def test_exported_fields_stay_in_place(spark, sf0001, tmp_path, encoding, single_file):
    # Made-up texts with delimiters, quotes, breaks and padding.
    texts = [' a|b "q" \\ \t', None, "", "x\r\ny \u00e9", '"', "#note", '"start|']
    plain = ['a b "q" \\', None, "", "xy \u00e9", '"', "#note", '"start']
    rows = spark.read.parquet(f"{sf0001}/stored_reviews.parquet").limit(1).drop("review_text", "source", "review_id", "rating", "restaurant_id")
    made = spark.createDataFrame([(f"{i}", t, s, 4.5, t) for i, t in enumerate(texts) for s in ("yelp", "zomato")],
                                 "review_id string, review_text string, source string, rating double, restaurant_id string")
    write_staged_reviews(made.crossJoin(rows), str(tmp_path / "out"), encoding, single_file=single_file)
    got = {(r.source, r.review_id): (r.review_text, r.restaurant_id, r.rating) for r in read_staged_fields(
        spark, str(tmp_path / "out"), encoding).collect()}
    missing = {"yelp": "None", "zomato": "unknown"}
    assert got == {(s, f"{i}"): (missing[s] if t is None else t,) * 2 + ("4.5",) for i, t in enumerate(plain) for s in missing}
    if single_file:
        assert all(len(list((tmp_path / "out" / f"source={s}").glob("part-*"))) == 1 for s in missing)
