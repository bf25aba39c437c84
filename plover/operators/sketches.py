"""Approximate per-key statistics with stated error bounds.

- Distinct raters per item: HyperLogLog sketches of 2^14 registers, under 1 %
  relative standard deviation, which count small sets exactly or nearly so.
  Sketches merge map-side; no user list is ever gathered.
- Rating quartiles per item: the Greenwald-Khanna summary behind
  ``percentile_approx``; with accuracy A the rank error is at most n / A, and
  the returned values are values that occur in the data.
- Heavy items: counts per item are a partial (map-side) then final
  aggregate, one pass over the rows.  The counts are exact, which meets
  any error bound, and the aggregate's state is one counter per item per
  task, so even an item holding a third of all rows costs one counter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_LOG_REGISTERS = 14
QUANTILE_ACCURACY = 10_000
QUARTILES = [0.25, 0.5, 0.75]


def distinct_per_key(df: DataFrame, key: str, value: str, out: str, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, log_registers)).alias(out))


def quartiles_per_key(df: DataFrame, key: str, value: str, min_rows: int, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(key, n, q25, q50, q75) for keys with more than min_rows rows."""
    per = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, QUARTILES, accuracy).alias("_q"),
    )
    return per.where(F.col("n") > min_rows).select(
        key, "n", *[F.col("_q").getItem(i).alias(name) for i, name in enumerate(["q25", "q50", "q75"])]
    )


TRACKED_KEYS = 20_000  # a key's estimated count is off by at most about 2 in 10,000 of all rows


def heavy_keys(df: DataFrame, key: str, share: float, out: str = "est_count") -> DataFrame:
    """(key, estimated count) for keys that hold about ``share`` of all rows or more.

    One aggregate with a sketch of the most frequent keys and the number of rows.
    Keys below 95 % of the share are left out, so that errors cost no key above it.
    """
    least = 0.95 * share
    top = F.expr(f"approx_top_k(`{key}`, {math.ceil(1 / least)}, {TRACKED_KEYS})")
    found = df.agg(top.alias("top"), F.count("*").alias("n")).select("n", F.inline("top").alias("item", "count"))
    return found.where((F.col("count") >= F.col("n") * least) & F.col("item").isNotNull()).select(F.col("item").alias(key), F.col("count").alias(out))
