"""Validation and merging of delivered catalog and rating data.

Merging rating records is a reduction per (user_id, item_id) that keeps the
record with the largest merge key ``(ts, source, batch_id, line_no,
rating)``: the latest timestamp wins, on a tie a delivered line beats a row
of the existing table, then the later batch, then the later line.  The
reduction is associative and commutative, so the merged table can be
folded batch by batch, replayed, or rebuilt at once with the same result;
it runs as a ``max`` aggregate that Spark combines map-side before the
shuffle, so a heavily re-rated pair never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.lines import PARSED_FIELDS, parse_rating_line
from plover.functions.ratings import is_valid_rating
from plover.functions.titles import bare_name, genre_list, has_year_suffix, release_year

SOURCE_TABLE = 0
SOURCE_LINE = 1

# Columns of a merged rating table; the last three keep the merge key whole.
MERGED_COLUMNS = ["user_id", "item_id", "rating", "ts", "source", "batch_id", "line_no"]
RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """(batch_id, line_no, user_id, item_id, rating, ts, reason) per delivered line."""
    parsed = lines.select("batch_id", "line_no", parse_rating_line(F.col("line")).alias("p"))
    return parsed.select("batch_id", "line_no", *[F.col(f"p.{c}").alias(c) for c in PARSED_FIELDS], F.col("p.reason").alias("reason"))


def table_row_reason(ratings: DataFrame) -> DataFrame:
    """Existing rating rows with ``reason``: null when usable, else why not."""
    reason = (
        F.when(F.col("user_id").isNull() | F.col("item_id").isNull(), F.lit("key"))
        .when(F.col("ts").isNull(), F.lit("ts"))
        .when(~is_valid_rating(F.col("rating")), F.lit("rating"))
    )
    return ratings.withColumn("reason", reason)


def as_merge_rows(df: DataFrame, source: int) -> DataFrame:
    """Rating rows with the merge-key columns; table rows sort before every line."""
    if source == SOURCE_TABLE:
        df = df.withColumn("batch_id", F.lit(-1).cast("bigint")).withColumn("line_no", F.lit(-1).cast("bigint"))
    return df.select(*RATING_COLUMNS, F.lit(source).alias("source"), "batch_id", "line_no")


def merge_latest(rows: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the largest merge key."""
    best = rows.groupBy("user_id", "item_id").agg(
        F.max(F.struct("ts", "source", "batch_id", "line_no", "rating")).alias("m")
    )
    return best.select("user_id", "item_id", "m.rating", "m.ts", "m.source", "m.batch_id", "m.line_no")


def curated_catalog(films: DataFrame) -> DataFrame:
    """Catalog rows with release year, bare name, genre list and a validity flag; text is kept as given."""
    year = release_year(F.col("title"))
    return films.select(
        "item_id",
        "title",
        "genres",
        year.alias("release_year"),
        bare_name("title").alias("name"),
        genre_list("genres").alias("genre_list"),
        (year.isNotNull() & F.col("genres").isNotNull()).alias("is_valid"),
    )


def catalog_checks(catalog: DataFrame) -> DataFrame:
    """(check, n_rows) over a curated catalog: rows, null year, null genres, invalid rows."""
    wide = catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("release_year").isNull(), 1)).alias("null_year"),
        F.count(F.when(F.col("genres").isNull(), 1)).alias("null_genres"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("invalid"),
    )
    return wide.selectExpr("stack(4, 'rows', rows, 'null_year', null_year, 'null_genres', null_genres, 'invalid', invalid) as (check, n_rows)")


def title_parts(films: DataFrame) -> DataFrame:
    """(item_id, bare, year, has_year) per catalog row."""
    year = release_year(F.col("title"))
    return films.select(
        "item_id",
        bare_name("title").alias("bare"),
        year.alias("year"),
        has_year_suffix(F.col("title"), year).alias("has_year"),
    )


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """(table_name, n_rows, n_columns, column_types) of one table as read."""
    types = ",".join(f"{c}:{t.lower()}" for c, t in df.dtypes)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"),
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(types).alias("column_types"),
    )


def rating_defects(ratings: DataFrame, films: DataFrame, base_count: DataFrame) -> DataFrame:
    """(check, n_rows) for each kind of defect among delivered ratings.

    base_count is a one-row DataFrame with column n (the clean base table size).
    The catalog side of the item checks is one row per film, so the join is
    planned by AQE (broadcast while the catalog is small).
    """
    catalog = films.select("item_id", F.col("genres").isNull().alias("_no_genres"), F.lit(True).alias("_known"))
    tagged = ratings.join(catalog, "item_id", "left")
    per_row = tagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("null_rating"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
        F.count(F.when(F.col("rating").isNotNull() & ~is_valid_rating(F.col("rating")), 1)).alias("bad_rating"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_item"),
        F.count(F.when(F.col("_no_genres"), 1)).alias("item_no_genres"),
    )
    # Identical rows: group by all columns (nulls group together), count copies beyond the first.
    copies = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("c"))
    exact = copies.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("exact_repeat"))
    pairs = copies.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("v"))
    repeated = pairs.agg(F.coalesce(F.sum(F.col("v") - 1), F.lit(0)).alias("repeated_pair"))
    names = ["rows", "null_rating", "null_ts", "bad_rating", "unknown_item", "item_no_genres"]
    stack = ", ".join(f"'{n}', {n}" for n in names)
    counted = per_row.selectExpr(f"stack({len(names)}, {stack}) as (check, n_rows)")
    extra = [
        exact.select(F.lit("exact_repeat").alias("check"), F.col("exact_repeat").cast("bigint").alias("n_rows")),
        repeated.select(F.lit("repeated_pair").alias("check"), F.col("repeated_pair").cast("bigint").alias("n_rows")),
        base_count.select(F.lit("base_rows").alias("check"), F.col("n").cast("bigint").alias("n_rows")),
    ]
    for e in extra:
        counted = counted.unionByName(e)
    return counted
