"""Streaming jobs: rating batches, item statistics and price features kept up to date.

Each job reads a folder of files as a stream (oldest files first), hands
every micro-batch to ``foreachBatch`` and folds it into versioned state
tables (``plover.sources.state``).  Every fold is a reduction that does not
depend on arrival order, on repeats or on how rows are cut into micro-batches:

- ratings and rating lines keep, per (user_id, item_id), the record with
  the largest merge key, a ``max`` aggregate;
- price bars keep, per (series_id, day), the latest recording with a close.

Derived tables (per-item statistics, price features) are recomputed only
for the items or series that a micro-batch touched and spliced into the
previous version, so a late or revised row updates exactly the rows it can
change: a revised price day changes that day and every later indicator of
its series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.base_table import clean_ratings, complete_films, latest_per_pair
from plover.operators.prices import price_features
from plover.sources.rating_store import RatingStore
from plover.sources.state import VersionedState
from plover.sources.tables import PRICE_BARS, RATING_LINES, RATINGS, SCHEMAS


def run_available(stream: DataFrame, fold, checkpoint: str, name: str) -> None:
    """Process every file available now through fold(batch, epoch_id), then stop."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def file_stream(spark: SparkSession, source: tuple[str, str], schema: str, max_files: int | None = None) -> DataFrame:
    """Stream of the parquet files in folder source[0] whose names match the glob source[1].

    Where source[1] names a table kept as a folder of part files, all of these are read.
    """
    folder, pattern = source
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, pattern)
    store = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(table) and store.getFileStatus(table).isDirectory():
        return reader.parquet(f"{folder.rstrip('/')}/{pattern}")
    return reader.option("pathGlobFilter", pattern).parquet(folder)


# Ratings -> per-item count and mean over base rows.


def item_stats_fold(state: VersionedState, films: DataFrame):
    catalog = complete_films(films).select("item_id")

    def fold(batch: DataFrame, epoch: int) -> None:
        fresh = latest_per_pair(clean_ratings(batch).join(catalog, "item_id", "inner"))
        old_pairs = state.table("pairs")
        rows = fresh if old_pairs is None else old_pairs.unionByName(fresh)
        pairs = latest_per_pair(rows)
        touched = fresh.select("item_id").distinct()
        stats = (
            pairs.join(touched, "item_id", "left_semi")
            .groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
        )
        old_stats = state.table("item_stats")
        if old_stats is not None:
            stats = old_stats.join(touched, "item_id", "left_anti").unionByName(stats)
        state.commit({"pairs": pairs, "item_stats": stats})

    return fold


def stream_item_stats(
    spark: SparkSession, ratings_source: tuple[str, str], films: DataFrame, state_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Per-item rating count and mean over base rows, kept by a stream over rating files."""
    state = VersionedState(spark, state_root)
    run_available(file_stream(spark, ratings_source, SCHEMAS[RATINGS], max_files), item_stats_fold(state, films), checkpoint, "item_stats")
    return state.table("item_stats")


# Rating lines -> merged rating table.


def stream_rating_batches(
    spark: SparkSession, ratings: DataFrame, lines_source: tuple[str, str], state_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """The rating table with every delivered line file merged, kept by a stream over line files."""
    store = RatingStore(spark, state_root)
    store.merge_table(ratings)
    stream = file_stream(spark, lines_source, SCHEMAS[RATING_LINES], max_files)
    run_available(stream, lambda batch, epoch: store.merge_lines(batch), checkpoint, "rating_batches")
    return store.ratings()


# Price bars -> price feature table.


def _latest_bars(bars: DataFrame) -> DataFrame:
    """(series_id, day, recorded_at, close, volume): latest recording with a close per series and day."""
    latest = (
        bars.where(F.col("close").isNotNull())
        .groupBy("series_id", F.to_date("time_open").alias("day"))
        .agg(F.max(F.struct("recorded_at", "close", "volume")).alias("m"))
    )
    return latest.select("series_id", "day", "m.recorded_at", "m.close", "m.volume")


def price_features_fold(state: VersionedState):
    def fold(batch: DataFrame, epoch: int) -> None:
        fresh = _latest_bars(batch)
        old = state.table("daily")
        if old is not None:
            both = old.unionByName(fresh)
            fresh_days = both.groupBy("series_id", "day").agg(F.max(F.struct("recorded_at", "close", "volume")).alias("m"))
            daily = fresh_days.select("series_id", "day", "m.recorded_at", "m.close", "m.volume")
        else:
            daily = fresh
        touched = fresh.select("series_id").distinct()
        series_rows = daily.join(touched, "series_id", "left_semi").select(
            "series_id", "day", F.col("close").alias("price"), "volume"
        )
        features = price_features(series_rows)
        old_features = state.table("features")
        if old_features is not None:
            features = old_features.join(touched, "series_id", "left_anti").unionByName(features)
        state.commit({"daily": daily, "features": features})

    return fold


def stream_price_features(
    spark: SparkSession, bars_source: tuple[str, str], state_root: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """The price feature table, kept by a stream over price bar files."""
    state = VersionedState(spark, state_root)
    run_available(file_stream(spark, bars_source, SCHEMAS[PRICE_BARS], max_files), price_features_fold(state), checkpoint, "price_features")
    return state.table("features")
