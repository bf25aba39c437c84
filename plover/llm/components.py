"""Connected components of a link table, by alternating star contraction.

Every round hangs the neighbours of each node below its smallest neighbour.
Minima are combined before the shuffle, and links go to and from the minima by
joins that split skewed keys, so a hub with millions of links is no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.common import staged


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    below = links.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.union(low.toDF("a", "b")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) between values of an ordered type -> rows (node, root) for all nodes but the roots.

    The root is the smallest node reachable.  Links of a node to itself and
    null ends are ignored; an empty table gives an empty table.
    """
    a, b = links.columns
    state = links.where(f"{a} != {b}").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        state = staged(state, "links")
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before or not now[0]:
            return state.toDF("node", "root")
        before = now
        state = _small_star(_large_star(state))
