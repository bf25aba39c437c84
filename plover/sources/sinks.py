"""Publishing tables.

A result table stands under a fixed name: ``<root>/<name>`` always holds the last
run.  It is written elsewhere first and then put in place by renaming, so readers
never find a part of it.  The table it replaces is moved to ``<root>/_replaced``,
which readers of the root pass over; nothing there is removed.

State that several steps build upon is written as versions ``<root>/<name>.<version>``
instead, of which readers take the newest.  Version names sort by time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version() -> str:
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}{rest:09d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet", version: str | None = None) -> str:
    """Write df as a new version of table ``name`` under root; return the version path.

    Tables written together (a table and its manifest) may share one version name.
    """
    path = version_path(root, name, version or new_version())
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def remove_published(spark: SparkSession, path: str) -> None:
    """Remove a version; for versions that the calling run has published itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _child_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete version of a table, or None."""
    base = root.rstrip("/")
    versions = sorted(d for d in _child_dirs(spark, base) if d.rpartition(".")[0] == name)
    jvm = spark.sparkContext._jvm
    for v in reversed(versions):
        done = jvm.org.apache.hadoop.fs.Path(f"{base}/{v}/_SUCCESS")
        if done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
            return f"{base}/{v}"
    return None


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    path = latest_version(spark, root, name)
    return spark.read.format(fmt).load(path) if path else None


def version_of(path: str) -> str:
    """The version name of a path returned by publish or latest_version."""
    return path.rstrip("/").rsplit("/", 1)[-1].rpartition(".")[2]


def version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}.{version}"


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Make df the table ``name`` under root, in place of what an earlier run left there; return its path."""
    root, version = root.rstrip("/"), new_version()
    jvm = df.sparkSession.sparkContext._jvm
    path, written, replaced = (jvm.org.apache.hadoop.fs.Path(f"{root}/{p}{name}") for p in ("", f"_new/{version}/", f"_replaced/{version}/"))
    df.write.parquet(written.toString())
    fs = path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    earlier = fs.exists(path)
    if earlier:
        fs.mkdirs(replaced.getParent())
        if not fs.rename(path, replaced):
            raise OSError(f"{path.toString()} cannot be replaced")
    if not fs.rename(written, path):
        if earlier:
            fs.rename(replaced, path)
        raise OSError(f"{written.toString()} cannot be moved to {path.toString()}")
    return path.toString()


def replace_and_read(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the table and return it as read back; it can be read until the next run replaces it."""
    return df.sparkSession.read.parquet(replace_table(df, root, name))
