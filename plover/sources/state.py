"""State tables that are kept up to date by folding new rows in.

A fold reads the newest committed version of its tables, adds the new rows
and writes every table as a new version under one version name, then a
marker under the same name.  Only versions with a marker are read, so a job
killed at any point leaves the last committed version in place.

Folds must give the same result when they see a row again.  Then a repeated
micro-batch, or a new stream checkpoint over kept state, changes nothing.

A run removes the versions that it wrote itself and has replaced since,
except for the latest two, so that readers have time to move on.  Versions
of other runs are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plover.sources.sinks import latest_version, new_version, publish, remove_published, version_of, version_path

COMMITS = "commits"
KEPT_VERSIONS = 2


class VersionedState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[list[str]] = []

    def version(self) -> str | None:
        path = latest_version(self.spark, self.root, COMMITS)
        return version_of(path) if path else None

    def table(self, name: str) -> DataFrame | None:
        v = self.version()
        return self.spark.read.parquet(version_path(self.root, name, v)) if v else None

    def commit(self, tables: dict[str, DataFrame]) -> None:
        """Write all tables of the state as its new version."""
        v = new_version()
        paths = [publish(df, self.root, name, version=v) for name, df in tables.items()]
        paths.append(publish(self.spark.range(1), self.root, COMMITS, version=v))
        self._written.append(paths)
        while len(self._written) > KEPT_VERSIONS:
            # the marker goes first, so that no half-removed version is ever read
            for path in reversed(self._written.pop(0)):
                remove_published(self.spark, path)
