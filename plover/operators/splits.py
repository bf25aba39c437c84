"""Repeatable stratified splits and cross-validation folds.

Rows are ordered by the md5 of a seeded key, so a split depends only on the
data and the seed, never on partitioning or on the order rows arrive in.

Exact positions in hash order are found without a global sort or a
single-task window: the first hex digits of the hash cut each group into
up to 65,536 buckets; a small table of per-bucket counts (bounded by groups
x buckets, so safe to broadcast) gives each bucket's offset, and rows are
ranked only inside their own bucket.  Since md5 spreads keys evenly, a bucket
holds about 1/65,536 of its group however large the group.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILE_LEVELS = [0.0, 0.25, 0.5, 0.75]

Store = Callable[[DataFrame], DataFrame]


def unstored(df: DataFrame) -> DataFrame:
    return df


def quota(size: Column, p: float) -> Column:
    """ceil(p * size) in exact integer arithmetic."""
    frac = Fraction(str(p))
    top = size.cast("long") * frac.numerator + (frac.denominator - 1)
    return ((top - top % frac.denominator) / frac.denominator).cast("long")


def stratum_of(value: Column, q: Column) -> Column:
    """Quartile stratum 0..3 from the quartile array q = [q0, q1, q2, q3].

    Strata are right-closed; a cut that equals the minimum opens no stratum.
    """
    q0, q1, q2, q3 = (q.getItem(i) for i in range(4))
    return (
        F.when((value > q3) & (q3 > q0), 3)
        .when((value > q2) & (q2 > q0), 2)
        .when((value > q1) & (q1 > q0), 1)
        .otherwise(0)
        .cast("int")
    )


def with_quartile_strata(df: DataFrame, value_col: str, group_cols: list[str] | None = None) -> DataFrame:
    """Add ``stratum``: the quartile stratum of value_col, over the whole table or per group.

    Quartiles use linear interpolation between order statistics.  Spark's
    exact ``percentile`` keeps a value-to-count map, so it stays small for
    low-cardinality values such as star ratings or day numbers.
    """
    group_cols = group_cols or []
    q = F.percentile(F.col(value_col), QUARTILE_LEVELS)
    if not group_cols:
        cuts = df.agg(q.alias("q")).first()["q"]
        if cuts is None:
            return df.withColumn("stratum", F.lit(0))
        qcol = F.array(*[F.lit(float(c)) for c in cuts])
        return df.withColumn("stratum", stratum_of(F.col(value_col), qcol))
    cuts = df.groupBy(*group_cols).agg(q.alias("_q"))
    return df.join(cuts, group_cols, "inner").withColumn("stratum", stratum_of(F.col(value_col), F.col("_q"))).drop("_q")


def _bucket(hashed: Column, hex_digits: int) -> Column:
    """The first hex digits of a hash as a number: buckets are in hash order."""
    return F.conv(F.substring(hashed, 1, hex_digits), 16, 10).cast("int")


def _bucket_counts(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows per group and ``_bucket``: ``_n`` here, ``_offset`` in earlier buckets, ``group_size`` in all."""
    counts = df.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        *group_cols,
        "_bucket",
        "_n",
        (F.sum("_n").over(running) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*group_cols)).alias("group_size"),
    )


def with_hash_positions(df: DataFrame, hashed: Column, tie_cols: list[str], hex_digits: int = 4) -> DataFrame:
    """Add ``position`` (from 0): rank in (hash, tie columns) order.

    Rows are dealt by bucket before their hash is written out, so that only
    their own columns are shuffled.
    """
    bucketed = df.withColumn("_bucket", _bucket(hashed, hex_digits))
    offsets = _bucket_counts(bucketed, []).select("_bucket", "_offset")
    in_bucket = Window.partitionBy("_bucket").orderBy("_hash", *tie_cols)
    ranked = bucketed.repartition("_bucket").withColumn("_hash", F.unhex(hashed)).withColumn("_rn", F.row_number().over(in_bucket))
    # offsets has at most 16**hex_digits rows.
    return (
        ranked.join(F.broadcast(offsets), "_bucket", "inner")
        .withColumn("position", F.col("_offset") + F.col("_rn") - 1)
        .drop("_bucket", "_hash", "_rn", "_offset")
    )


def stratified_draw(
    df: DataFrame,
    value_col: str,
    key_cols: list[str],
    seed: int = 1,
    p: float = 0.1,
    group_cols: list[str] | None = None,
    hash_parts: list[Column] | None = None,
    hex_digits: int = 4,
    store: Store = unstored,
) -> DataFrame:
    """Add ``stratum`` and ``is_drawn``: the first ceil(p * size) rows of each stratum in hash order.

    The hash is md5 of 'seed:key1:key2...' unless hash_parts gives the parts.
    key_cols must identify a row; they also break hash ties.

    Counts per bucket tell in which bucket a stratum's quota ends.  All rows of
    earlier buckets are drawn and none of later ones, so only the rows of that
    one bucket are ranked and no others are shuffled.  ``store`` may write down
    the rows with their buckets, the ends of the quotas and the ranked rows; the
    result then only compares stored buckets and is cheap to read again.  With
    hex_digits = 0 all rows are ranked by a plain window per stratum, which suits
    groups of bounded size such as one price series.
    """
    strata = [*(group_cols or []), "stratum"]
    parts = hash_parts if hash_parts is not None else [F.col(c).cast("string") for c in key_cols]
    hashed = F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))
    in_order = Window.partitionBy(*strata).orderBy("_hash", *key_cols)
    if hex_digits == 0:
        ranked = with_quartile_strata(df, value_col, group_cols).withColumn("_hash", hashed).withColumn("_rn", F.row_number().over(in_order))
        size = F.count(F.lit(1)).over(Window.partitionBy(*strata))
        return ranked.withColumn("is_drawn", F.col("_rn") <= quota(size, p)).drop("_hash", "_rn")
    bucketed = with_quartile_strata(store(df.withColumn("_bucket", _bucket(hashed, hex_digits))), value_col, group_cols)
    left = quota(F.col("group_size"), p) - F.col("_offset")
    ends = _bucket_counts(bucketed, strata).where((left > 0) & (left <= F.col("_n"))).select(*strata, F.col("_bucket").alias("_end"), left.alias("_left"))
    # ends has one row per stratum.
    placed = bucketed.join(F.broadcast(store(ends)), strata, "inner")
    clear = placed.where(F.col("_bucket") != F.col("_end")).withColumn("is_drawn", F.col("_bucket") < F.col("_end"))
    ranked = placed.where(F.col("_bucket") == F.col("_end")).withColumn("_hash", hashed).withColumn("_rn", F.row_number().over(in_order))
    ranked = store(ranked.withColumn("is_drawn", F.col("_rn") <= F.col("_left")).drop("_hash", "_rn"))
    return clear.unionByName(ranked).drop("_bucket", "_end", "_left")


def warm_start_repair(drawn: DataFrame, user_col: str = "user_id", item_col: str = "item_id", store: Store = unstored) -> DataFrame:
    """Final test flag: a drawn row stays in test only if its user and item both occur among undrawn rows.

    Adds ``is_test`` and ``moved``.  Membership is judged against the undrawn
    rows as they were before any row moves, in one pass; no row is lost.
    ``store`` may write down the drawn rows once they are judged; the others
    stay as they are given.
    """
    kept = drawn.where(~F.col("is_drawn"))
    users = kept.select(user_col).distinct().withColumn("_user_known", F.lit(True))
    items = kept.select(item_col).distinct().withColumn("_item_known", F.lit(True))
    candidates = (
        drawn.where(F.col("is_drawn"))
        .join(users, user_col, "left")
        .join(items, item_col, "left")
        .withColumn("is_test", F.coalesce(F.col("_user_known") & F.col("_item_known"), F.lit(False)))
        .withColumn("moved", ~F.col("is_test"))
        .drop("_user_known", "_item_known")
    )
    stay = kept.withColumn("is_test", F.lit(False)).withColumn("moved", F.lit(False))
    return stay.unionByName(store(candidates))


def assign_folds(df: DataFrame, key_cols: list[str], k: int = 10, salt: str = "fold:1", hash_parts: list[Column] | None = None) -> DataFrame:
    """Add ``fold``: position in md5('salt:keys') order, then key order, modulo k.

    Fold sizes differ by at most one and do not depend on partitioning.
    """
    parts = hash_parts if hash_parts is not None else [F.col(c).cast("string") for c in key_cols]
    ranked = with_hash_positions(df, F.md5(F.concat_ws(":", F.lit(salt), *parts)), key_cols)
    return ranked.withColumn("fold", (F.col("position") % k).cast("int")).drop("position")
