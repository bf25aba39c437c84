"""Yearly price forecasts, each from a fit on the years before.

A series has one row a day, so one task can hold it whole.  What the years so far say
about a fit is kept as one small triangular matrix, to which each year's rows are added.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import ship_by_value

MIN_TRAIN_ROWS = 100


def root_mean_square(errors: np.ndarray) -> float:
    return float(np.sqrt(np.mean(errors * errors)))


def forecast_by_year(rows: pd.DataFrame, predictors: list[str]) -> pd.DataFrame:
    """For each year of one series with enough rows before it, the errors of its forecasts."""
    rows = rows.sort_values("day")
    x, y = rows[predictors].to_numpy(float), rows["price"].to_numpy(float)
    # distances from the series' first row lose fewer digits than large prices do; the fit is the same
    table = np.column_stack([np.ones(len(x)), x - x[0], y - y[0]])
    years, naive = rows["year"].to_numpy(), rows["last_price"].to_numpy(float)
    so_far, n_train, found = np.empty((0, table.shape[1])), 0, []
    for year in np.unique(years):
        mine = years == year
        if n_train >= MIN_TRAIN_ROWS:
            scale = np.linalg.norm(so_far[:, :-1], axis=0)
            scale[scale == 0] = 1
            weights = np.linalg.lstsq(so_far[:, :-1] / scale, so_far[:, -1], rcond=None)[0] / scale
            rmse = root_mean_square(table[mine, :-1] @ weights - table[mine, -1])
            found.append((rows["series_id"].iloc[0], year, n_train, mine.sum(), rmse, root_mean_square(naive[mine] - y[mine])))
        so_far = np.linalg.qr(np.vstack([so_far, table[mine]]), mode="r")
        n_train += int(mine.sum())
    return pd.DataFrame(found, columns=["series_id", "year", "n_train", "n_test", "rmse", "naive_rmse"])


def yearly_backtest(rows: DataFrame, predictors: list[str]) -> DataFrame:
    """One row per series and year: n_train, n_test, rmse, naive_rmse and beats_naive.

    ``rows`` holds series_id, day, price, last_price (the naive forecast) and the
    predictors.  Years with fewer than MIN_TRAIN_ROWS rows before them are left out.
    """
    ship_by_value(sys.modules[__name__])
    rows = rows.select("series_id", "day", F.year("day").alias("year"), "price", "last_price", *predictors)
    schema = "series_id string, year int, n_train long, n_test long, rmse double, naive_rmse double"
    tested = rows.groupBy("series_id").applyInPandas(lambda series: forecast_by_year(series, predictors), schema)
    return tested.withColumn("beats_naive", F.col("rmse") < F.col("naive_rmse"))
