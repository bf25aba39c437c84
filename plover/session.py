"""Session settings and shared storage locations.

Every job reads epoch seconds and timestamps as UTC calendar dates and years,
so the session time zone is pinned to UTC before any date arithmetic.

Durable intermediate results (checkpoints, published tables, stream state)
go under the folder the cluster names in ``spark.checkpoint.dir``.  That
setting is read from the session; only a local session with no setting gets
a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "plover.warehouse.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be set (``spark.checkpoint.dir``); a local session
    without one gets a fresh private folder so that tests can run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="plover-checkpoint-")
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """Folder for published tables: ``plover.warehouse.dir`` or a subfolder of the checkpoint root."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return checkpoint_root(spark).rstrip("/") + "/plover-tables"


def ship_by_value(module) -> None:
    """Send a module's functions to Python workers by value.

    Functions given to ``applyInPandas`` or ``mapInPandas`` are pickled by
    reference when their module is importable on the driver; executors that
    do not have this package installed could not load them.  Registering the
    module makes the small helpers travel with the task instead.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
