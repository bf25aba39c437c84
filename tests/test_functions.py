"""Column functions: title parsing, labels and rating line parsing, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from plover.functions.lines import parse_rating_line
from plover.functions.ratings import count_share_label, epoch_year, is_valid_rating
from plover.functions.titles import bare_name, genre_list, has_year_suffix, release_year


def test_title_parts(spark):
    titles = ["X (1995)", "X (1995-1996)", "X (1995) ", "No year", "(1999)", "Ab", "Über #1; \"q\" (2001)", None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    year = release_year(F.col("title"))
    rows = df.select(year.alias("y"), bare_name("title").alias("b"), has_year_suffix(F.col("title"), year).alias("h")).collect()
    assert [r.y for r in rows] == [1995, 1996, None, None, 1999, None, 2001, None]
    assert [r.b for r in rows] == ["X", "X (199", "X ", "", "", "", "Über #1; \"q\"", ""]
    assert [r.h for r in rows] == [True, False, False, False, False, False, True, False]


def test_genre_list(spark):
    df = spark.createDataFrame([("A|B",), ("(no genres listed)",), (None,), ("A||B",)], "g string")
    assert [r[0] for r in df.select(genre_list("g")).collect()] == [["A", "B"], ["(no genres listed)"], [], ["A", "", "B"]]


def test_label_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1234, 0.05625), (5, 0.00125), (1000000, 0.5)], "n long, s double")
    got = [r[0] for r in df.select(count_share_label(F.col("n"), F.col("s"))).collect()]
    assert got == ["1,234 (5.6%)", "5 (0.1%)", "1,000,000 (50.0%)"]


def test_epoch_year_is_utc(spark):
    df = spark.createDataFrame([(946684799,), (946684800,)], "ts long")
    assert [r[0] for r in df.select(epoch_year(F.col("ts"))).collect()] == [1999, 2000]


def test_valid_rating(spark):
    df = spark.createDataFrame([(0.5,), (5.0,), (0.0,), (5.5,), (3.25,), (None,)], "r double")
    assert [r[0] for r in df.select(is_valid_rating(F.col("r"))).collect()] == [True, True, False, False, False, False]


def test_parse_rating_line(spark):
    # Made-up delivery lines covering each rejection reason.
    lines = [
        "1::2::3.5::100",
        "\ufeff 7 :: 8 ::4:: 9\r",
        "1::2::4,5::100",
        "1::2::4.5::1.1e9",
        "user_id::item_id::rating::timestamp",
        "1;2;3;4",
        "",
        "1::2::3::4::5",
        "1::2::7::100",
        "1::2::-2::100",
        "99999999999999999999::2::3::4",
        "1::2::\"3\"::4",
        "-5::2::.5::4",
    ]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    rows = [tuple(r[0]) for r in df.select(parse_rating_line(F.col("line"))).collect()]
    assert rows == [
        (1, 2, 3.5, 100, None),
        (7, 8, 4.0, 9, None),
        (1, 2, None, 100, "number"),
        (1, 2, 4.5, None, "number"),
        (None, None, None, None, "number"),
        (None, None, None, None, "fields"),
        (None, None, None, None, "fields"),
        (1, 2, 3.0, 4, "fields"),
        (1, 2, 7.0, 100, "range"),
        (1, 2, -2.0, 100, "range"),
        (None, 2, 3.0, 4, "number"),
        (1, 2, None, 4, "number"),
        (-5, 2, 0.5, 4, None),
    ]
