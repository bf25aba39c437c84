"""Readers for delivered text files: ``::`` records and ``;``-separated price files.

Both are plain Spark scans split across tasks by file block:

- rating and catalog records ``a::b::c`` have no header and no quoting, and
  quotes, ``#`` and ``;`` inside titles are data, so the text source reads
  whole lines and column expressions split them (a CSV reader cannot take
  a two-character separator without treating quotes specially);
- price files have a header and ``;`` separators; the declared schema types
  the columns and only the columns asked for are kept, so the reader
  prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.lines import PARSED_FIELDS, parse_rating_line
from plover.session import prepare
from plover.sources.tables import PRICE_BARS, SCHEMAS
from plover.sources.zip_members import catalog_rows


def read_rating_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, line, user_id, item_id, rating, ts, reason) per line of ``user::item::rating::ts`` files."""
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))
    p = parse_rating_line(F.col("line"))
    return lines.select("file", "line", *[p[c].alias(c) for c in [*PARSED_FIELDS, "reason"]])


def read_catalog_records(spark: SparkSession, path: str) -> DataFrame:
    """(item_id, title, genres, reason) per line of ``item_id::title::genres`` files."""
    lines = spark.read.text(path).select(
        F.input_file_name().alias("archive"), F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"),
    )
    return catalog_rows(lines).select("item_id", "title", "genres", "reason")


def read_price_csv(spark: SparkSession, path: str, columns: list[str] | None = None, schema: str = SCHEMAS[PRICE_BARS]) -> DataFrame:
    """Price bars from ``;``-separated files with a header, typed by the declared schema.

    Rows that do not fit the schema fail the read rather than becoming nulls.
    """
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", ";")
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]")
        .csv(path)
    )
    return df.select(*columns) if columns else df


SERIES_FOLDER = "series"


def series_folder(series_id: Column) -> Column:
    """The value that names the folder of a series: hex digits after an x, as folder names hold no empty or reserved values."""
    return F.concat(F.lit("x"), F.hex(F.encode(series_id, "UTF-8")))


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """(series_id, day, price, volume) per line of price files in one folder ``series=<series_folder(id)>`` per series.

    Repeats, revisions and rows with empty fields stay, and any series id comes back exactly.
    """
    bars = read_price_csv(prepare(spark), path, schema=SCHEMAS[PRICE_BARS].replace("series_id", SERIES_FOLDER))
    series = F.decode(F.unhex(F.substring(SERIES_FOLDER, 2, 1 << 30)), "UTF-8").alias("series_id")
    return bars.select(series, F.to_date("time_open").alias("day"), F.col("close").alias("price"), "volume")
