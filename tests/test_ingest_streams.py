"""Batch merge and streaming jobs: resuming, replaying and restarting give the one-shot result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from plover.sources.rating_store import  RatingStore
from plover.streaming import jobs

RATINGS = "user_id long, item_id long, rating double, ts long"
LINES = "batch_id long, line_no long, line string"

# Made-up ratings and delivery lines with re-ratings, ties, bad rows and a replayed batch.
TABLE = [(1, 1, 3.0, 100), (1, 1, 3.0, 100), (1, 2, 4.0, 200), (2, 1, None, 50), (2, 2, 2.5, None), (3, 1, 9.0, 10), (4, 4, 1.0, 500)]
BATCH_0 = [(0, 1, "1::1::4.5::100"), (0, 2, "1::2::1.0::150"), (0, 3, "junk"), (0, 4, "5::5::2.0::10")]
BATCH_1 = [(1, 1, "1::1::2.0::100"), (1, 2, " 4 :: 4 ::5::500\r"), (1, 3, "6::6::7::10")]
BATCH_2 = [(2, 1, "1::1::2.0::100"), (2, 2, " 4 :: 4 ::5::500\r"), (2, 3, "6::6::7::10")]  # batch 1 again

EXPECTED = {
    (1, 1): (2.0, 100),  # ties on ts: a line beats the table, then the later batch
    (1, 2): (4.0, 200),
    (4, 4): (5.0, 500),
    (5, 5): (2.0, 10),
}


def _as_dict(df):
    return {(r.user_id, r.item_id): (r.rating, r.ts) for r in df.collect()}


def _write_files(spark, folder, name, chunks, schema, start=0):
    """Drop each chunk into folder as one parquet file named <name>-<k>.parquet, written elsewhere first."""
    staging = tempfile.mkdtemp(prefix="staging-", dir="/tmp")
    for k, rows in enumerate(chunks, start):
        src = os.path.join(staging, f"part{k}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
        data = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, data), os.path.join(folder, f"{name}-{k:03d}.parquet"))


def test_rating_stream_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    ratings = spark.createDataFrame(TABLE, RATINGS)
    state, ckpt = os.path.join(base, "state"), os.path.join(base, "ckpt")
    _write_files(spark, inbox, "lines", [BATCH_0], LINES)
    jobs.stream_rating_batches(spark, ratings, (inbox, "lines-*.parquet"), state, ckpt, max_files=1)
    _write_files(spark, inbox, "lines", [[], BATCH_1, BATCH_2], LINES, start=1)
    # A second run of the same job resumes from its checkpoint and state.
    got = jobs.stream_rating_batches(spark, ratings, (inbox, "lines-*.parquet"), state, ckpt, max_files=1)
    assert _as_dict(got) == EXPECTED
    # A new checkpoint over the kept state reads every file again and takes the new one.
    _write_files(spark, inbox, "lines", [[(3, 1, "9::9::4::10")]], LINES, start=4)
    got = jobs.stream_rating_batches(spark, ratings, (inbox, "lines-*.parquet"), state, os.path.join(base, "ckpt-new"), max_files=1)
    assert _as_dict(got) == EXPECTED | {(9, 9): (4.0, 10)}
    assert len([d for d in os.listdir(state) if d.startswith("merged.")]) <= 6  # two of each run


def test_item_stats_stream_counts_re_ratings_once(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    films = spark.createDataFrame([(1, "A (1990)", "Drama"), (2, "B (1991)", None), (3, "C (1992)", "Comedy")], "item_id long, title string, genres string")
    chunks = [
        [(1, 1, 4.0, 10), (2, 1, 2.0, 10), (1, 3, 5.0, 10)],
        [(1, 1, 1.0, 20), (1, 1, 1.0, 20), (3, 2, 4.0, 10)],  # a re-rating, an exact repeat, an item without genres
        [(2, 1, 3.0, 5), (4, 3, None, 9), (5, 9, 3.0, 1)],  # an older rating, a null rating, an unknown item
    ]
    _write_files(spark, inbox, "ratings", chunks, RATINGS)
    state, ckpt = os.path.join(base, "state"), os.path.join(base, "ckpt")
    got = jobs.stream_item_stats(spark, (inbox, "ratings-*.parquet"), films, state, ckpt, max_files=1)
    assert {r.item_id: (r.n_ratings, r.mean_rating) for r in got.collect()} == {1: (2, 1.5), 3: (1, 5.0)}
    again = jobs.stream_item_stats(spark, (inbox, "ratings-*.parquet"), films, state, ckpt, max_files=1)
    assert again.count() == 2
    _write_files(spark, inbox, "ratings", [[(7, 3, 2.0, 10)]], RATINGS, start=3)
    anew = jobs.stream_item_stats(spark, (inbox, "ratings-*.parquet"), films, state, os.path.join(base, "ckpt-new"), max_files=1)
    assert {r.item_id: (r.n_ratings, r.mean_rating) for r in anew.collect()} == {1: (2, 1.5), 3: (2, 3.5)}


def test_price_stream_applies_late_revisions(spark, sf0001):
    from plover.operators.prices import daily_prices, price_features
    from plover.sources.tables import read_price_bars

    bars = read_price_bars(spark, sf0001)
    rows = bars.collect()
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    third = len(rows) // 3
    # Late rows first: the last third of the delivery arrives before the first.
    _write_files(spark, inbox, "bars", [rows[2 * third :], rows[:third], rows[third : 2 * third]], bars.schema)
    got = jobs.stream_price_features(spark, (inbox, "bars-*.parquet"), os.path.join(base, "state"), os.path.join(base, "ckpt"), max_files=1)
    want = price_features(daily_prices(bars))
    cols = want.columns
    assert sorted(got.select(*cols).collect()) == sorted(want.collect())


def test_repeated_rows_that_change_are_merged_again(spark, tmp_path):
    store = RatingStore(spark, f"{tmp_path}/store")
    for film, new in ((10, True), (10, False), (11, True)):
        rows = [(1, film, 4.0, 1_000_000_000)] * 2 + [(2, 12, 3.0, 1_000_000_000)]
        assert store.merge_table(spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")) == new
    assert {r.item_id for r in store.ratings().collect()} == {10, 11, 12}
