"""A rating table kept up to date by merging delivery batches.

The store is a versioned state (see ``plover.sources.state``) of these tables:

- ``merged``: the current rating rows with their merge keys;
- ``batches``: what was merged so far, as batch id, line count and a hash of
  the lines, so that a batch is skipped only if it holds nothing new;
- ``seed``: row count and hash of the rating table that was merged last;
- ``quarantine_lines``: every rejected line with the reason;
- ``quarantine_rows``: rejected rows of the rating table with the reason.

Merging is an upsert that gives the same result when repeated.  Rows that
disappear from the rating table or from a batch stay merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.lines import parse_rating_line
from plover.operators.ingest import (
    MERGED_COLUMNS,
    RATING_COLUMNS,
    SOURCE_LINE,
    SOURCE_TABLE,
    as_merge_rows,
    merge_latest,
    parse_lines,
    table_row_reason,
)
from plover.sources.state import VersionedState

MERGED = "merged"
BATCHES = "batches"
SEED = "seed"
QUARANTINE_LINES = "quarantine_lines"
QUARANTINE_ROWS = "quarantine_rows"

EMPTY = {
    MERGED: "user_id bigint, item_id bigint, rating double, ts bigint, source int, batch_id bigint, line_no bigint",
    BATCHES: "batch_id bigint, n_lines bigint, content bigint",
    SEED: "n_rows bigint, content bigint",
    QUARANTINE_LINES: "batch_id bigint, line_no bigint, line string, reason string",
    QUARANTINE_ROWS: "user_id bigint, item_id bigint, rating double, ts bigint, reason string",
}


def content_sum(*columns: str) -> Column:
    """Aggregate that tells tables apart whatever the order of their rows; repeated rows count each time."""
    return (F.sum(F.xxhash64(*columns).cast("decimal(20,0)")) % (1 << 62)).cast("long")


class RatingStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = VersionedState(spark, root)

    def table(self, name: str) -> DataFrame:
        """One table of the store, empty before the first merge."""
        found = self.state.table(name)
        return self.spark.createDataFrame([], EMPTY[name]) if found is None else found

    def ratings(self) -> DataFrame:
        """The current rating table: (user_id, item_id, rating, ts)."""
        return self.table(MERGED).select(*RATING_COLUMNS)

    def merge_table(self, ratings: DataFrame) -> bool:
        """Merge an existing rating table; False when it is the one merged last."""
        ratings = ratings.select(*RATING_COLUMNS)
        seed = ratings.agg(F.count(F.lit(1)).alias("n_rows"), content_sum(*RATING_COLUMNS).alias("content"))
        seed = self.spark.createDataFrame(seed.collect(), EMPTY[SEED])  # one row
        if self.table(SEED).collect() == seed.collect():
            return False
        checked = table_row_reason(ratings)
        self._commit(
            as_merge_rows(checked.where(F.col("reason").isNull()), SOURCE_TABLE),
            {SEED: seed, QUARANTINE_ROWS: checked.where(F.col("reason").isNotNull())},
        )
        return True

    def merge_lines(self, lines: DataFrame) -> bool:
        """Merge the batches that hold lines not merged before; False when there are none."""
        merged = self.table(BATCHES)
        found = lines.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n_lines"), content_sum("line_no", "line").alias("content")
        )
        known = found.join(merged, found.columns, "left_semi").select("batch_id")
        fresh = lines.join(known, "batch_id", "left_anti")
        if fresh.isEmpty():
            return False
        parsed = fresh.select("batch_id", "line_no", "line", parse_rating_line(F.col("line"))["reason"].alias("reason"))
        bad = parsed.where(F.col("reason").isNotNull())
        self._commit(
            as_merge_rows(parse_lines(fresh).where(F.col("reason").isNull()), SOURCE_LINE),
            {
                BATCHES: merged.unionByName(found).distinct().coalesce(1),
                QUARANTINE_LINES: self.table(QUARANTINE_LINES).unionByName(bad).distinct(),
            },
        )
        return True

    def _commit(self, good: DataFrame, changed: dict[str, DataFrame]) -> None:
        """Fold good rows into the merged table and write it with the changed and the unchanged tables."""
        merged = merge_latest(self.table(MERGED).select(*MERGED_COLUMNS).unionByName(good))
        self.state.commit({name: self.table(name) for name in EMPTY} | {MERGED: merged} | changed)
