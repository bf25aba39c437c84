"""Tables kept as folders of part files, and distinct counts of many small groups."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from plover.operators.sketches import distinct_per_key
from plover.streaming.jobs import stream_item_stats


def test_stream_reads_every_part_of_a_folder_table(spark, tmp_path):
    rows = [(u, i, 4.0, 1_000_000_000) for u in range(30) for i in range(1, 4)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    ratings.repartition(4).write.parquet(os.path.join(tmp_path, "ratings.parquet"))
    films = spark.createDataFrame([(i, f"Film {i} (1990)", "Drama") for i in range(1, 4)], "item_id long, title string, genres string")
    source = (str(tmp_path), "ratings.parquet")
    stats = stream_item_stats(spark, source, films, str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    assert sorted(map(tuple, stats.select("item_id", "n_ratings").collect())) == [(1, 30), (2, 30), (3, 30)]


def test_distinct_counts_of_small_groups(spark):
    rows = spark.range(20_000 * 19).select((F.col("id") % 20_000).alias("item"), F.col("id").alias("user"))
    found = distinct_per_key(rows, "item", "user", "n")
    assert found.where("abs(n - 19) > 0.05 * 19").count() == 0
