"""Text readers: round trips through files the tests write."""

from __future__ import annotations

import os
import tempfile
import zipfile

from plover.sources.tables import read_films, read_price_bars, read_ratings
from plover.sources.text_files import (
    SERIES_FOLDER,
    read_catalog_records,
    read_price_csv,
    read_price_files,
    read_rating_records,
    series_folder,
)
from plover.sources import zip_members
from plover.sources.zip_members import member_lines, scan_zip_archives


def test_rating_records_round_trip(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="text-", dir="/tmp")
    ratings = read_ratings(spark, sf0001).where("rating is not null and ts is not null and rating in (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)")
    ratings.selectExpr("concat_ws('::', user_id, item_id, rating, ts)").repartition(3).write.text(os.path.join(folder, "ratings"))
    back = read_rating_records(spark, os.path.join(folder, "ratings"))
    assert back.where("reason is not null").count() == 0
    assert sorted(back.select("user_id", "item_id", "rating", "ts").collect()) == sorted(ratings.collect())


def test_catalog_records_keep_quotes_and_separators(spark):
    folder = tempfile.mkdtemp(prefix="text-", dir="/tmp")
    # Made-up catalog lines with quotes, '#', ';' and '::' inside a title.
    with open(os.path.join(folder, "movies.dat"), "w") as f:
        f.write('1::"Quoted" #1; part (1995)::Comedy|Drama\n2::A::B (2001)::(no genres listed)\nbroken line\n')
    rows = [tuple(r) for r in read_catalog_records(spark, os.path.join(folder, "movies.dat")).collect()]
    assert rows == [
        (1, '"Quoted" #1; part (1995)', "Comedy|Drama", None),
        (2, "A::B (2001)", "(no genres listed)", None),
        (None, None, None, "fields"),
    ]


def test_price_csv_round_trip(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="text-", dir="/tmp")
    bars = read_price_bars(spark, sf0001)
    bars.write.option("header", "true").option("sep", ";").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").csv(os.path.join(folder, "bars"))
    back = read_price_csv(spark, os.path.join(folder, "bars"), ["series_id", "time_open", "close", "volume"])
    assert back.columns == ["series_id", "time_open", "close", "volume"]
    assert sorted(back.collect()) == sorted(bars.select("series_id", "time_open", "close", "volume").collect())
    assert read_films(spark, sf0001).count() > 0


def test_price_files_keep_series_and_empty_fields(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="text-", dir="/tmp"), "prices")
    # Made-up series ids that differ only in case, blanks or signs.
    ids = ["a", "A", "a ", " a", "007", "7", "x/y=z;%41", "é", "", "__HIVE_DEFAULT_PARTITION__", "null"]
    rows = [(i, float(k) / 3, None if k % 2 else 0.1) for k, i in enumerate(ids)] + [("a", None, 1e300)] * 2
    bars = spark.createDataFrame(rows, "series_id string, close double, volume double").selectExpr(
        "series_id", *[f"timestamp'2020-01-02 23:59:59' as {c}" for c in ("time_open", "time_close", "time_high", "time_low")],
        "1.5D as open", "2D as high", "1D as low", "close", "volume", "cast(null as double) as market_cap", "timestamp'2020-01-03' as recorded_at",
    )
    bars = bars.withColumn(SERIES_FOLDER, series_folder(bars["series_id"])).drop("series_id")
    bars.write.partitionBy(SERIES_FOLDER).option("header", "true").option("sep", ";").csv(folder)
    got = [(r.series_id, r.price, r.volume) for r in read_price_files(spark, folder).where("day = date'2020-01-02'").collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_archives_split_each_line_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(zip_members, "CHUNK_CHARACTERS", 5)
    folder = tempfile.mkdtemp(prefix="text-", dir="/tmp")
    # Made-up ratings and films, with blanks, an empty line and lines that do not parse.
    lines = ["1::10::4.5::900", " 2 :: 11::3::901\r", "", "3::x::4::902", "4::12::4.2::903", "5::13::5::904"]
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as archive:
        archive.writestr("d/ratings.dat", "\n".join(lines))
        archive.writestr("d/movies.dat", "10::A::B (2001)::Drama\nbroken\n")
        archive.writestr("d/readme.txt", "1::1::1::1\n")
    read = member_lines(spark, folder, "*ratings.dat").select("line_no", "line").collect()
    assert sorted(map(tuple, read)) == list(enumerate(lines, 1))
    found = scan_zip_archives(spark, folder)
    rows = found.select("kind", "line_no", "user_id", "item_id", "rating", "ts", "title", "genres", "reason").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [
        ("catalog", 1, None, 10, None, None, "A::B (2001)", "Drama", None),
        ("catalog", 2, None, None, None, None, None, None, "fields"),
        ("rating", 1, 1, 10, 4.5, 900, None, None, None),
        ("rating", 2, 2, 11, 3.0, 901, None, None, None),
        ("rating", 3, None, None, None, None, None, None, "fields"),
        ("rating", 4, 3, None, 4.0, 902, None, None, "number"),
        ("rating", 5, 4, 12, 4.2, 903, None, None, "range"),
        ("rating", 6, 5, 13, 5.0, 904, None, None, None),
    ]
    found.explain()
    assert capsys.readouterr().out.count("split(") == 1
