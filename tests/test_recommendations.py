"""Similar films, hit rates of recommendations and the yearly price backtest, against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from plover.plans import price_features
from plover.plans.context import test_rows as held_out


def test_yearly_forecasts(spark, sf0001):
    rows = price_features.lagged_price_features(spark, sf0001).toPandas().sort_values(["series_id", "day"])
    daily = price_features.load_daily_prices(spark, sf0001).toPandas().sort_values(["series_id", "day"])
    daily["last"] = daily.groupby("series_id")["price"].shift()
    rows = rows.merge(daily[["series_id", "day", "last"]], on=["series_id", "day"])
    rows["year"] = [d.year for d in rows["day"]]
    predictors = [c for c in rows.columns if c not in ("series_id", "day", "price", "last", "year")]
    expected = {}
    for (series, year), test in rows.groupby(["series_id", "year"]):
        before = rows[(rows["series_id"] == series) & (rows["year"] < year)]
        if len(before) >= 100:
            mean, deviation = before[predictors].mean(), before[predictors].std().replace(0, 1)
            x, z = (np.column_stack([np.ones(len(t)), (t[predictors] - mean) / deviation]) for t in (before, test))
            error = z @ np.linalg.lstsq(x, before["price"], rcond=None)[0] - test["price"]
            expected[series, year] = len(before), len(test), np.sqrt((error**2).mean()), np.sqrt(((test["last"] - test["price"]) ** 2).mean())
    found = {(r.series_id, r.year): r for r in price_features.price_forecast_backtest(spark, sf0001).collect()}
    assert expected and found.keys() == expected.keys()
    for key, row in found.items():
        assert tuple(row)[2:6] == pytest.approx(expected[key], rel=1e-5)
        assert row.beats_naive == (row.rmse < row.naive_rmse)
