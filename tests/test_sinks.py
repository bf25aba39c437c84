"""Published tables."""

from __future__ import annotations

from plover.sources.sinks import latest_version, publish, read_latest, replace_table, version_of, version_path


def test_second_run_leaves_whole_tables(spark, tmp_path):
    root = str(tmp_path)
    assert latest_version(spark, root, "counts") is None
    publish(spark.range(3), root, "counts")
    publish(spark.range(9), root, "counts_by_year")
    path = publish(spark.range(5), root, "counts")
    assert latest_version(spark, root, "counts") == path == version_path(root, "counts", version_of(path))
    assert spark.read.parquet(path).columns == ["id"]
    assert read_latest(spark, root, "counts").count() == 5


def test_a_plain_read_gives_the_last_run(spark, tmp_path):
    root = f"{tmp_path}/results"
    for n in (3, 5):
        path = replace_table(spark.range(n), root, "counts")
        assert path.endswith("/results/counts") and spark.read.parquet(path).count() == n
    # a table may be computed from the one it replaces
    replace_table(spark.read.parquet(path).where("id > 0"), root, "counts")
    assert spark.read.parquet(f"{root}/counts").count() == 4
    assert [p.name for p in (tmp_path / "results").iterdir() if not p.name.startswith("_")] == ["counts"]
