"""Price jobs: daily series, indicators, feature tables, feed checks and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.backtest import yearly_backtest
from plover.operators.prices import (
    INDICATORS,
    PERIODS,
    daily_prices,
    day_gaps,
    lagged_features,
    price_features as feature_rows,
    series_window,
    with_day_index,
    with_ema,
    with_row_number,
    with_rsi,
    with_sma,
)
from plover.operators.splits import stratified_draw
from plover.plans.context import _remember
from plover.session import warehouse_root
from plover.sources.sinks import replace_table
from plover.sources.tables import read_price_bars

SPLIT_SEED = 1
SPLIT_P = 0.1


def daily(spark: SparkSession, folder: str) -> DataFrame:
    """One row per series and day: the latest recording with a close."""
    return daily_prices(read_price_bars(spark, folder))


def features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table, checkpointed once per session: every model job reads it."""
    return _remember(spark, ("price_features", folder), lambda: feature_rows(daily(spark, folder)))


def load_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price and volume per series, revisions and repeats resolved."""
    return daily(spark, folder)


def price_features(spark: SparkSession, folder: str) -> DataFrame:
    """SMA, EMA and RSI at 7, 14 and 21 rows with the day index; writes the feature table."""
    rows = features(spark, folder)
    replace_table(rows, warehouse_root(spark), "price_features")
    return rows


def price_sma(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 7, 14 and 21 row means of price for every daily row."""
    t = with_sma(with_row_number(daily(spark, folder)))
    return t.select("series_id", "day", "price", *[f"sma_{n}" for n in PERIODS])


def price_ema(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential means of price over 7, 14 and 21 rows for every daily row."""
    t = with_ema(with_row_number(daily(spark, folder)))
    return t.select("series_id", "day", "price", *[f"ema_{n}" for n in PERIODS])


def price_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Relative strength index over 7, 14 and 21 rows for every daily row."""
    t = with_rsi(with_row_number(daily(spark, folder)))
    return t.select("series_id", "day", "price", *[f"rsi_{n}" for n in PERIODS])


def price_day_index(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each series' first daily row."""
    return with_day_index(daily(spark, folder)).select("series_id", "day", "day_index")


def lagged_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows whose predictors are known at the previous row's close."""
    return lagged_features(daily(spark, folder))


def price_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error of each year's price forecasts, fitted on earlier years only, beside that of repeating the last price."""
    prices = _remember(spark, ("daily_prices", folder), lambda: daily(spark, folder))
    last = prices.select("series_id", "day", F.lag("price").over(series_window()).alias("last_price"))
    return yearly_backtest(lagged_features(prices).join(last, ["series_id", "day"]), ["prev_volume", *INDICATORS, "day_index"])


def price_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: span, missing days, longest gap, revised days and null closes."""
    bars = read_price_bars(spark, folder)
    return day_gaps(bars, daily_prices(bars))


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with stratum and is_test, checkpointed once per session."""

    def build():
        drawn = stratified_draw(
            features(spark, folder),
            "day_index",
            ["day"],
            seed=SPLIT_SEED,
            p=SPLIT_P,
            group_cols=["series_id"],
            hash_parts=[F.col("series_id"), F.date_format("day", "yyyy-MM-dd")],
            hex_digits=0,
        )
        return drawn.withColumnRenamed("is_drawn", "is_test")

    return _remember(spark, ("price_split", folder), build)


def price_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable stratified 90/10 train and test flags of the feature rows, by day index quartile."""
    return split_rows(spark, folder).select("series_id", "day", "stratum", "is_test")
