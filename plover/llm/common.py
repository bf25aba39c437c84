"""Helpers that the corpus operators share: table access, staged results and exact ranks."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.session import checkpoint_root

ROWS_PER_BUCKET = 20_000
HOT_KEYS = 1_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared checkpoint folder and return it as read back.

    This cuts the lineage, survives lost executors, and gives the planner the
    real size of the table for its choice of join.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus-stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_rank(df: DataFrame, group: str, kind: Column, n_rows: int, name: str, unit: str = "doc_id") -> DataFrame:
    """Add each row's gapless rank within its group, counted from 0.

    Rows of a lower ``kind`` (0, 1, ...) rank before the others, and rows of one
    kind and ``unit`` follow each other.  Ranks are counted in small hash buckets
    and shifted by the sizes of the buckets before, so no group is ever sorted
    in one task.
    """
    buckets = max(8, -(-n_rows // ROWS_PER_BUCKET))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(unit), F.lit(buckets)) + kind * buckets)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_n"))
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(unit, "doc_id")
    return (
        df.withColumn("_row", F.row_number().over(within))
        .join(offsets, [group, "_bucket"])
        .withColumn(name, F.col("_before") + F.col("_row") - 1)
        .drop("_bucket", "_before", "_row")
    )


def join_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner join of rows to the single row that ``facts`` has for each key, whatever the key's share of all rows.

    A key with more than a thousandth of the rows is hot.  There are fewer than
    a thousand of these, so their facts are broadcast and their rows stay where
    they are; only the others are shuffled.  ``rows`` is read more than once.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col(key).isNotNull())
    hot = F.broadcast(staged(sizes.where(F.col("_n") > rows.count() // HOT_KEYS).select(key), "hot-keys"))
    common = F.broadcast(facts.join(hot, key, "left_semi"))
    return rows.join(common, key).unionByName(rows.join(hot, key, "left_anti").join(facts, key))


def running(
    df: DataFrame, group: str, block: str, order: list[Column], fold: Callable, join: Callable, **values: Column
) -> DataFrame:
    """Add running totals of ``values`` over each group's rows in the given order.

    Each block of a group is totalled by itself and then shifted by the totals of
    the blocks before, so that a group of any length is spread over many tasks.
    Blocks must follow the order.  ``fold`` is the aggregate and ``join`` adds two of its results.
    """
    within = Window.partitionBy(group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, block).agg(*[fold(v).alias(f"_{n}") for n, v in values.items()])
    totals = totals.select(group, block, *[fold(f"_{n}").over(before).alias(f"_{n}") for n in values])
    later = totals.where(F.col(f"_{next(iter(values))}").isNotNull())
    df = df.withColumns({n: fold(v).over(within) for n, v in values.items()}).join(later, [group, block], "left")
    shifted = {n: F.coalesce(join(F.col(n), F.col(f"_{n}")), n) for n in values}
    return df.withColumns(shifted).drop(*[f"_{n}" for n in values])
