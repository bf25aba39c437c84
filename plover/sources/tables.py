"""Readers for the delivered tables.

Each reader takes the folder that holds the tables and returns a DataFrame
with the declared column types.  Scans are plain parquet scans, so the
optimizer prunes columns and pushes filters down into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plover.session import prepare

FILMS = "films"
RATINGS = "ratings"
RATING_LINES = "rating_lines"
PRICE_BARS = "price_bars"

# Declared column types of each delivered table, in table order.
SCHEMAS = {
    FILMS: "item_id bigint, title string, genres string",
    RATINGS: "user_id bigint, item_id bigint, rating double, ts bigint",
    RATING_LINES: "batch_id bigint, line_no bigint, line string",
    PRICE_BARS: (
        "series_id string, time_open timestamp, time_close timestamp, time_high timestamp, "
        "time_low timestamp, open double, high double, low double, close double, "
        "volume double, market_cap double, recorded_at timestamp"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def table_stamp(spark: SparkSession, folder: str, *names: str) -> tuple:
    """Names, sizes and times of the files behind these tables (all where none are named).

    Results kept for a later call carry it in their key, so changed tables give new results.
    """
    files = []
    for name in names or SCHEMAS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if store.exists(path):
            files += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in store.listStatus(path)]
    return tuple(sorted(files))


def read_films(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILMS)


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATINGS)


def read_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATING_LINES)


def read_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRICE_BARS)
