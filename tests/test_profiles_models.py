"""Approximate statistics, genre columns, published tables, price models and factorization."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from plover.plans.context import stage
from plover.operators.genres import with_genre_indicators
from plover.plans import  rating_profile
from plover.plans.context import base_rows
from plover.sources.tables import read_ratings


def test_approx_distinct_raters_within_five_percent(spark, sf001):
    got = {r.item_id: r.n_raters for r in rating_profile.approx_distinct_raters(spark, sf001).collect()}
    rows = read_ratings(spark, sf001).where("rating is not null")
    exact = {r.item_id: r.n for r in rows.groupBy("item_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_quartiles_within_rank_error(spark, sf001):
    got = rating_profile.approx_rating_quantiles(spark, sf001).collect()
    per_item = {}
    for r in base_rows(spark, sf001).select("item_id", "rating").collect():
        per_item.setdefault(r.item_id, []).append(r.rating)
    assert len(got) == sum(1 for v in per_item.values() if len(v) > 30)
    for row in got:
        values = sorted(per_item[row.item_id])
        n = len(values)
        assert row.n == n
        for q, est in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert est in values
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_top_items_bounds(spark, sf001):
    got = {r.item_id: r.est_count for r in rating_profile.approx_top_items(spark, sf001).collect()}
    rows = read_ratings(spark, sf001)
    n = rows.count()
    exact = {r.item_id: r["count"] for r in rows.groupBy("item_id").count().collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_genre_indicator_columns(spark):
    df = spark.createDataFrame([(1, "Sci-Fi|Drama"), (2, "(no genres listed)"), (3, None), (4, "Drama")], "id long, genres string")
    out = with_genre_indicators(df)
    assert out.columns == ["id", "genres", "genre_no_genres_listed", "genre_drama", "genre_sci_fi"]
    assert [tuple(r)[2:] for r in out.orderBy("id").collect()] == [(0, 1, 1), (1, 0, 0), (0, 0, 0), (0, 1, 0)]


def test_published_profile_tables_read_back(spark, sf0001):
    listing = {r.table_name: r.n_rows for r in rating_profile.publish_profile_tables(spark, sf0001).collect()}
    assert set(listing) == set(rating_profile.PROFILE_TABLES)
    for name, job in rating_profile.PROFILE_TABLES.items():
        assert listing[name] == job(spark, sf0001).count()
