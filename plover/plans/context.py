"""Shared inputs of the rating and price jobs.

The holdout split feeds almost every rating job, so it is computed once per
session and input folder and kept as parquet tables in the shared
checkpoint folder.  Written tables cut the lineage, survive the loss of
the executors that computed them, and, unlike an RDD checkpoint, let later
scans prune columns and push filters into the reader.  The base rows are written
once: a split reads those that were not drawn from there, and only the drawn ones,
whose flag takes joins to find, are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import uuid

from plover.operators.base_table import build_base_rows
from plover.operators.splits import stratified_draw, warm_start_repair
from plover.session import checkpoint_root
from plover.sources.tables import read_films, read_ratings, table_stamp

SPLIT_SEED = 1
SPLIT_P = 0.1

_memo: dict[tuple, DataFrame] = {}


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and return it as read back."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _remember(spark: SparkSession, key: tuple, build, store=None) -> DataFrame:
    """The stored table of key = (name, input folder, ...); built anew when the input files change."""
    full_key = (spark.sparkContext.applicationId, *key, table_stamp(spark, key[1]))
    df = _memo.get(full_key)
    if df is None:
        df = _memo[full_key] = (store or stage)(build(), key[0])
    return df


def base_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rating rows joined to the catalog (one per user and item)."""
    return build_base_rows(read_ratings(spark, folder), read_films(spark, folder))


def _store_part(df: DataFrame) -> DataFrame:
    return stage(df, "rating-split")


def drawn_rows(spark: SparkSession, folder: str, seed: int = SPLIT_SEED, p: float = SPLIT_P) -> DataFrame:
    """Base rows with ``stratum`` and ``is_drawn`` (the stratified sample before repair)."""
    return stratified_draw(base_rows(spark, folder), "rating", ["user_id", "item_id"], seed=seed, p=p, store=_store_part)


def holdout(spark: SparkSession, folder: str, seed: int = SPLIT_SEED, p: float = SPLIT_P) -> DataFrame:
    """Base rows with stratum, is_drawn, is_test and moved; all its parts are written once per session."""

    def build() -> DataFrame:
        return warm_start_repair(drawn_rows(spark, folder, seed, p), store=_store_part)

    return _remember(spark, ("holdout", folder, seed, p), build, store=lambda df, _: df)


_means: dict[tuple, float] = {}


def train_mean(spark: SparkSession, folder: str) -> float:
    """mu: the mean training rating, computed once per session and folder."""
    key = (spark.sparkContext.applicationId, folder, table_stamp(spark, folder))
    if key not in _means:
        value = train_rows(spark, folder).agg(F.avg("rating")).first()[0]
        _means[key] = float(value) if value is not None else 0.0
    return _means[key]


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout rows used for fitting (is_test false)."""
    return holdout(spark, folder).where(~F.col("is_test"))


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout rows used for scoring (is_test true)."""
    return holdout(spark, folder).where(F.col("is_test"))
