"""Streaming jobs over the delivered tables, each run until every available file is consumed.

State tables live in the warehouse and stream checkpoints in the shared
checkpoint folder, each in a folder of its own per input folder, so a
second run resumes where the first stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plover.plans.ingest import folder_tag, store_root
from plover.session import checkpoint_root
from plover.sources.tables import PRICE_BARS, RATING_LINES, RATINGS, read_films, read_ratings
from plover.streaming import jobs


def _checkpoint(spark: SparkSession, folder: str, name: str) -> str:
    """Stream checkpoint folder of one job and input folder, in the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/streams/{name}-{folder_tag(folder)}"


def stream_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-item rating count and mean over base rows, kept by a stream over the ratings files."""
    return jobs.stream_item_stats(
        spark,
        (folder, f"{RATINGS}.parquet"),
        read_films(spark, folder),
        store_root(spark, folder, "stream_item_stats"),
        _checkpoint(spark, folder, "stream_item_stats"),
    )


def stream_rating_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The rating table kept up to date by a stream over delivered rating line files."""
    return jobs.stream_rating_batches(
        spark,
        read_ratings(spark, folder),
        (folder, f"{RATING_LINES}.parquet"),
        store_root(spark, folder, "stream_rating_batches"),
        _checkpoint(spark, folder, "stream_rating_batches"),
    )


def stream_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """The price feature table kept up to date by a stream over price bar files."""
    return jobs.stream_price_features(
        spark,
        (folder, f"{PRICE_BARS}.parquet"),
        store_root(spark, folder, "stream_price_features"),
        _checkpoint(spark, folder, "stream_price_features"),
    )
