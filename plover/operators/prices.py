"""Daily price series and their technical indicators.

Bars are reduced to one row per (series, day): the latest recording that
has a close.  The reduction is an aggregate (``max`` of a struct led by the
recording time), so repeated and revised bars combine map-side.

Indicators run per series in day order.  A series holds at most one row
per calendar day, so a per-series group is bounded by the length of its
history (a few thousand rows), whatever the size of the table; the table
is spread over tasks by series.  All indicators are window functions.  The
recursions behind exponential averages and RSI are solved in blocks of rows:
a running sum gives the value within a block, and the last values of the few
blocks before are folded into what is carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = (7, 14, 21)
BLOCK = 256  # rows; the weights within a block must stay far below the largest double
WARMUP = max(PERIODS)
INDICATORS = [f"{k}_{n}" for k in ("sma", "ema", "rsi") for n in PERIODS]


def daily_prices(bars: DataFrame) -> DataFrame:
    """(series_id, day, price, volume): latest recording with a close per series and UTC day."""
    latest = (
        bars.where(F.col("close").isNotNull())
        .groupBy("series_id", F.to_date("time_open").alias("day"))
        .agg(F.max(F.struct("recorded_at", "close", "volume")).alias("last"))
    )
    return latest.select("series_id", "day", F.col("last.close").alias("price"), F.col("last.volume").alias("volume"))


def series_window(order: str = "day") -> Window:
    return Window.partitionBy("series_id").orderBy(order)


def with_row_number(daily: DataFrame) -> DataFrame:
    """Add t = 1, 2, ... per series in day order."""
    return daily.withColumn("t", F.row_number().over(series_window()))


def with_sma(df: DataFrame, periods=PERIODS) -> DataFrame:
    """sma_n: mean of the last n rows, null until n rows exist (needs t)."""
    for n in periods:
        frame = series_window().rowsBetween(1 - n, 0)
        df = df.withColumn(f"sma_{n}", F.when(F.col("t") >= n, F.avg("price").over(frame)))
    return df


def with_smoothed(df: DataFrame, inputs: dict[str, tuple[Column, float]]) -> DataFrame:
    """Add columns e with e(t) = d * e(t - 1) + z(t), from (z, d) for each name (needs t; a null z counts as 0)."""
    place = (F.col("t") - 1) % BLOCK
    within = Window.partitionBy("series_id", "_block").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    before = series_window("t").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_block", F.floor((F.col("t") - 1) / BLOCK))
    weighted = {n: F.sum(F.coalesce(z, F.lit(0.0)) * F.pow(F.lit(d), -place)).over(within) for n, (z, d) in inputs.items()}
    df = df.withColumns({n: F.pow(F.lit(d), place) * weighted[n] for n, (_, d) in inputs.items()})
    df = df.withColumn("_ends", F.collect_list(F.when(F.col("t") % BLOCK == 0, F.struct(*inputs))).over(before))

    def carried(name: str, d: float) -> Column:
        return F.aggregate("_ends", F.lit(0.0), lambda total, end: total * d**BLOCK + end[name])

    return df.withColumns({n: F.col(n) + F.pow(F.lit(d), place + 1) * carried(n, d) for n, (_, d) in inputs.items()}).drop("_block", "_ends")


def _seeded(value: str, n: int, first: int, a: float) -> tuple[Column, float]:
    """The mean of n values at row ``first``, and a * value after it."""
    mean = F.avg(value).over(series_window().rowsBetween(1 - n, 0))
    return F.when(F.col("t") == first, mean).when(F.col("t") > first, F.col(value) * a), 1 - a


def with_ema(df: DataFrame, periods=PERIODS) -> DataFrame:
    """ema_n: exponential mean that starts at row n with the mean of the first n rows (needs t)."""
    df = with_smoothed(df, {f"ema_{n}": _seeded("price", n, n, 2 / (n + 1)) for n in periods})
    return df.withColumns({f"ema_{n}": F.when(F.col("t") >= n, F.col(f"ema_{n}")) for n in periods})


def with_rsi(df: DataFrame, periods=PERIODS) -> DataFrame:
    """rsi_n: smoothed gains as a share of smoothed moves, in [0, 100]; null up to row n and without any move (needs t)."""
    move = F.col("price") - F.lag("price").over(series_window())
    df = df.withColumn("_up", F.greatest(move, F.lit(0.0))).withColumn("_down", F.greatest(-move, F.lit(0.0)))
    df = df.withColumns({c: F.when(F.col("t") > 1, F.col(c)) for c in ("_up", "_down")})
    df = with_smoothed(df, {f"{c}_{n}": _seeded(c, n, n + 1, 1 / n) for c in ("_up", "_down") for n in periods})
    for n in periods:
        total = F.col(f"_up_{n}") + F.col(f"_down_{n}")
        df = df.withColumn(f"rsi_{n}", F.when((F.col("t") > n) & (total > 0), F.least(100 * F.col(f"_up_{n}") / total, F.lit(100.0))))
    return df.drop("_up", "_down", *[f"{c}_{n}" for c in ("_up", "_down") for n in periods])


def indicator_table(daily: DataFrame) -> DataFrame:
    """Every daily row with t, price, volume and the nine indicators (nulls during warm-up)."""
    return with_rsi(with_ema(with_sma(with_row_number(daily))))


def with_day_index(df: DataFrame) -> DataFrame:
    """day_index: days since the series' first row of df."""
    first = F.min("day").over(Window.partitionBy("series_id"))
    return df.withColumn("day_index", F.datediff("day", first).cast("int"))


FEATURE_COLUMNS = ["series_id", "day", "price", "volume", *INDICATORS, "day_index"]
PREDICTORS = ["volume", *INDICATORS, "day_index"]


def price_features(daily: DataFrame) -> DataFrame:
    """Rows past the warm-up with every indicator present, and their day index."""
    table = indicator_table(daily).where(F.col("t") > WARMUP).dropna()
    return with_day_index(table).select(*FEATURE_COLUMNS)


def lagged_features(daily: DataFrame) -> DataFrame:
    """Predictors known at the previous row's close, labelled with the current price."""
    table = indicator_table(daily)
    w = series_window()
    lagged = table.select(
        "series_id",
        "day",
        "t",
        "price",
        F.lag("volume").over(w).alias("prev_volume"),
        *[F.lag(c).over(w).alias(c) for c in INDICATORS],
    )
    kept = lagged.where(F.col("t") > WARMUP + 1).dropna()
    return with_day_index(kept).select("series_id", "day", "price", "prev_volume", *INDICATORS, "day_index")


def day_gaps(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Per series: covered span, distinct days, missing calendar days, longest gap, revisions, null closes."""
    gaps = daily.select("series_id", "day", F.datediff("day", F.lag("day").over(series_window())).alias("gap"))
    span = gaps.groupBy("series_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )
    per_day = bars.groupBy("series_id", F.to_date("time_open").alias("day")).agg(
        F.count_distinct("recorded_at").alias("n_recorded"), F.count(F.when(F.col("close").isNull(), 1)).alias("n_null")
    )
    raw = per_day.groupBy("series_id").agg(
        F.count(F.when(F.col("n_recorded") > 1, 1)).alias("n_revised"), F.sum("n_null").alias("n_null_close")
    )
    out = span.join(raw, "series_id", "left")
    return out.select(
        "series_id",
        "first_day",
        "last_day",
        "n_days",
        (F.datediff("last_day", "first_day") + 1 - F.col("n_days")).cast("long").alias("n_missing"),
        "longest_gap",
        F.coalesce("n_revised", F.lit(0)).cast("long").alias("n_revised"),
        F.coalesce("n_null_close", F.lit(0)).cast("long").alias("n_null_close"),
    )
