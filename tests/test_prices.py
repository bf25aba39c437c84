"""Indicators against plain loops, on series built here (flat stretches, gaps, revisions, null closes)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from plover.operators import prices
from plover.operators.prices import daily_prices, indicator_table, price_features

BARS = "series_id string, time_open timestamp, close double, volume double, recorded_at timestamp"


def _bars():
    rng = np.random.default_rng(7)
    start = dt.datetime(2020, 1, 1)
    rows = []
    for s, n in (("AAA-1", 60), ("BBB-2", 30), ("FLAT-3", 40)):
        price = 100.0
        for d in range(n):
            if d % 11 == 5:
                continue  # a missing calendar day
            price = 1.0 if s == "FLAT-3" else max(0.5, price + rng.normal())
            day = start + dt.timedelta(days=d)
            rows.append((s, day, price, 10.0 + d, day + dt.timedelta(hours=1)))
            if d % 13 == 3:
                # a later correction of the same day, which must win
                rows.append((s, day, price + 5, 1.0, day + dt.timedelta(days=3)))
                price += 5
            if d % 17 == 2:
                rows.append((s, day, None, 1.0, day + dt.timedelta(days=5)))  # a recording without a close
    return rows


def _ema(x, n, a):
    out = [None] * len(x)
    if len(x) >= n:
        e = sum(x[:n]) / n
        out[n - 1] = e
        for t in range(n, len(x)):
            e = a * x[t] + (1 - a) * e
            out[t] = e
    return out


def _rsi(x, n):
    out = [None] * len(x)
    up = [max(x[t] - x[t - 1], 0) for t in range(1, len(x))]
    dn = [max(x[t - 1] - x[t], 0) for t in range(1, len(x))]
    if len(x) > n:
        u, d = sum(up[:n]) / n, sum(dn[:n]) / n
        for t in range(n, len(x)):
            if t > n:
                u = up[t - 1] / n + (1 - 1 / n) * u
                d = dn[t - 1] / n + (1 - 1 / n) * d
            out[t] = 100 * u / (u + d) if u + d != 0 else None
    return out


@pytest.mark.parametrize("block", [256, 8])
def test_indicators_match_loops(spark, monkeypatch, block):
    """With each series in one block of rows, and in several."""
    monkeypatch.setattr(prices, "BLOCK", block)
    bars = spark.createDataFrame(_bars(), BARS)
    table = {(r.series_id, r.day): r for r in indicator_table(daily_prices(bars)).collect()}
    daily = {}
    for r in daily_prices(bars).collect():
        daily.setdefault(r.series_id, []).append((r.day, r.price))
    for s, pts in daily.items():
        pts.sort()
        x = [p for _, p in pts]
        for n in (7, 14, 21):
            ema, rsi = _ema(x, n, 2 / (n + 1)), _rsi(x, n)
            for t, (day, _) in enumerate(pts):
                row = table[(s, day)]
                sma = sum(x[t - n + 1 : t + 1]) / n if t + 1 >= n else None
                for got, want in ((row[f"sma_{n}"], sma), (row[f"ema_{n}"], ema[t]), (row[f"rsi_{n}"], rsi[t])):
                    assert (got is None) == (want is None), (s, day, n)
                    if want is not None:
                        assert abs(got - want) <= 1e-9 * max(1.0, abs(want))
                if row[f"rsi_{n}"] is not None:
                    assert 0.0 <= row[f"rsi_{n}"] <= 100.0


def test_flat_series_has_no_rsi_and_ema_equals_price(spark):
    bars = spark.createDataFrame([r for r in _bars() if r[0] == "FLAT-3" and r[2] is not None and r[3] != 1.0], BARS)
    rows = indicator_table(daily_prices(bars)).collect()
    assert all(r.rsi_7 is None for r in rows)
    assert all(abs(r.ema_7 - 1.0) < 1e-12 for r in rows if r.ema_7 is not None)
    assert price_features(daily_prices(bars)).count() == 0


def test_revisions_and_null_closes(spark):
    bars = spark.createDataFrame(_bars(), BARS)
    daily = {(r.series_id, r.day): r for r in daily_prices(bars).collect()}
    for s, day, close, vol, rec in _bars():
        if close is None:
            assert daily[(s, day.date())].price is not None
    assert len(daily) == len({(s, d.date()) for s, d, *_ in _bars()})
