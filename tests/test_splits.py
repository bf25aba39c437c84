"""Splits and folds: exact quotas, independence of partitioning, repair rules, dense indices."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from plover.operators.base_table import latest_per_pair
from plover.operators.splits import assign_folds, stratified_draw, warm_start_repair
from plover.plans import context


def _rows(n_users=40, n_items=25):
    out = []
    for u in range(1, n_users + 1):
        for i in range(1, n_items + 1):
            if (u * 7 + i * 3) % 4 == 0 or i == 1:
                out.append((u, i, [0.5, 3.0, 4.0, 5.0, 3.5][(u + i) % 5]))
    return out


def _brute_draw(rows, seed=1, p=0.1):
    import numpy as np

    ratings = np.array([r[2] for r in rows])
    q = np.quantile(ratings, [0, 0.25, 0.5, 0.75])

    def stratum(v):
        if v > q[3] and q[3] > q[0]:
            return 3
        if v > q[2] and q[2] > q[0]:
            return 2
        if v > q[1] and q[1] > q[0]:
            return 1
        return 0

    groups = {}
    for u, i, r in rows:
        groups.setdefault(stratum(r), []).append((hashlib.md5(f"{seed}:{u}:{i}".encode()).hexdigest(), u, i))
    drawn = set()
    for g in groups.values():
        g.sort()
        drawn |= {(u, i) for _, u, i in g[: math.ceil(p * len(g))]}
    return drawn


def test_stratified_draw_matches_brute_force_and_ignores_partitioning(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    expected = _brute_draw(rows)
    for parts in (1, 7):
        got = stratified_draw(df.repartition(parts), "rating", ["user_id", "item_id"], seed=1, p=0.1)
        drawn = {(r.user_id, r.item_id) for r in got.where("is_drawn").collect()}
        assert drawn == expected
        assert got.count() == len(rows)


def test_draw_ranks_only_the_rows_where_a_quota_ends(spark):
    rows = [(u, i, [0.5, 3.0, 4.0, 5.0][(u + i) % 4]) for u in range(60) for i in range(60)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    got = stratified_draw(df, "rating", ["user_id", "item_id"], hex_digits=1)
    assert {(r.user_id, r.item_id) for r in got.where("is_drawn").collect()} == _brute_draw(rows)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    ranked = plan[plan.index("Window [row_number") :]
    assert "(_bucket#" in ranked and "= _end#" in ranked


def test_latest_rating_of_a_pair(spark):
    rows = [(1, 1, 4.5, 10), (1, 1, 0.5, 11), (1, 2, 3.0, 7), (1, 2, 5.0, 7), (1, 2, 5.0, 7), (2, 1, 1.0, -5), (2, 1, 5.0, -6), (-3, 1, 2.5, 0)]
    df = latest_per_pair(spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan
    assert sorted(df.collect()) == [(-3, 1, 2.5, 0), (1, 1, 0.5, 11), (1, 2, 5.0, 7), (2, 1, 1.0, -5)]


def test_warm_start_repair_keeps_every_row(spark):
    rows = [(1, 1, True), (1, 2, False), (2, 1, False), (3, 1, True), (2, 3, True), (4, 4, True), (4, 5, False)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, is_drawn boolean")
    got = {(r.user_id, r.item_id): (r.is_test, r.moved) for r in warm_start_repair(df).collect()}
    assert got == {
        (1, 1): (True, False),  # user 1 and item 1 both occur undrawn
        (1, 2): (False, False),
        (2, 1): (False, False),
        (3, 1): (False, True),  # user 3 only occurs drawn
        (2, 3): (False, True),  # item 3 only occurs drawn
        (4, 4): (False, True),  # item 4 only occurs drawn
        (4, 5): (False, False),
    }


def test_holdout_writes_undrawn_rows_once(spark, tmp_path, monkeypatch):
    rows = _rows()
    ratings = spark.createDataFrame([(u, i, r, 1_000_000_000 + u) for u, i, r in rows], "user_id long, item_id long, rating double, ts long")
    ratings.write.parquet(str(tmp_path / "ratings.parquet"))
    films = spark.createDataFrame([(i, f"Film {i} (1990)", "Drama") for i in range(1, 26)], "item_id long, title string, genres string")
    films.write.parquet(str(tmp_path / "films.parquet"))
    written, write = [], context.stage

    def counted(df, name):
        written.append(write(df, name))
        return written[-1]

    monkeypatch.setattr(context, "stage", counted)
    split = context.holdout(spark, str(tmp_path))
    got = split.collect()
    assert sorted((r.user_id, r.item_id, r.rating) for r in got) == sorted(rows)
    assert {(r.user_id, r.item_id) for r in got if r.is_drawn} == _brute_draw(rows)
    assert sum(df.count() for df in written) < 1.5 * len(rows)


def test_folds_are_balanced_and_repeatable(spark):
    df = spark.createDataFrame([(u, i) for u in range(50) for i in range(7)], "user_id long, item_id long")
    a = assign_folds(df.repartition(3), ["user_id", "item_id"], k=10)
    b = assign_folds(df.repartition(5), ["user_id", "item_id"], k=10)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = [r[1] for r in a.groupBy("fold").count().collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1
    order = sorted((hashlib.md5(f"fold:1:{u}:{i}".encode()).hexdigest(), u, i) for u in range(50) for i in range(7))
    expected = {(u, i): pos % 10 for pos, (_, u, i) in enumerate(order)}
    assert {(r.user_id, r.item_id): r.fold for r in a.collect()} == expected
