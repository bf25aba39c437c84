"""Sharding by balanced label propagation.

Documents with equal texts are linked.  Large groups are placed first, whole
where a shard has room for them.  Every other document starts in a shard by its
hash, in proportion to the room left; then linked documents move to the shard
that most of their group is in.  As all of a group are neighbours, one round
brings each group together.  What exceeds a shard's quota moves on, documents
without links first and then whole groups, so that in the end the shards' row
counts are at most one apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.common import ROWS_PER_BUCKET, staged, with_rank

SHARDS = 8
# Order in which rows keep their place in a shard.
PLACED, GROUPED, FREE = 0, 1, 2


def place_large(sizes: dict[bytes, int], room: list[int]) -> list[tuple[bytes, int, int, int]]:
    """Ranges (text_key, start, end, shard) of the large groups' rows; takes what they fill from ``room``."""
    ranges = []
    for key, n in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        start = 0
        while start < n and max(room) > 0:
            fitting = [s for s, free in enumerate(room) if free >= n - start]
            shard = min(fitting, key=lambda s: room[s]) if fitting else room.index(max(room))
            end = min(n, start + room[shard])
            ranges.append((key, start, end, shard))
            room[shard] -= end - start
            start = end
    return ranges


def _by_hash(room: list[int]) -> Column:
    """A shard for each document by its hash, in proportion to the room."""
    room = room if any(room) else [1] * len(room)
    draw, shard, below = F.pmod(F.xxhash64("doc_id"), F.lit(sum(room))), F.lit(None), 0
    for s, free in enumerate(room):
        below += free
        shard = F.coalesce(shard, F.when(draw < below, F.lit(s)))
    return shard.cast("int")


def _level(nodes: DataFrame, n_rows: int, shards: int) -> DataFrame:
    """Move the fewest rows that make the shards' counts at most one apart, free rows first and groups together."""
    counts = {r["shard"]: r["count"] for r in nodes.groupBy("shard").count().collect()}
    largest = sorted(range(shards), key=lambda s: (-counts.get(s, 0), s))
    quota = {s: n_rows // shards + (i < n_rows % shards) for i, s in enumerate(largest)}
    unit = F.when(F.col("kind") == GROUPED, F.xxhash64("text_key")).otherwise(F.xxhash64("doc_id"))
    nodes = nodes.withColumn("unit", unit)
    ranked = staged(with_rank(nodes, "shard", F.col("kind"), n_rows, "place", "unit"), "shard-places")
    limit = F.create_map(*[F.lit(x) for s, n in quota.items() for x in (s, n)])[F.col("shard")]
    stay = ranked.where(F.col("place") < limit).drop("place")
    over = ranked.where(F.col("place") >= limit).withColumn("_all", F.lit(0)).drop("place")
    over = with_rank(over, "_all", F.col("kind"), n_rows, "turn", "unit")
    to, start = F.lit(None).cast("int"), 0
    for s in range(shards):
        gap = max(0, quota[s] - counts.get(s, 0))
        to = F.coalesce(to, F.when((F.col("turn") >= start) & (F.col("turn") < start + gap), F.lit(s)))
        start += gap
    return stay.unionByName(over.withColumn("shard", to).drop("turn", "_all"))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus one, and ``slot`` counts a shard's
    rows from 0 without gaps.  Row counts of shards are at most one apart.  Null
    texts count as empty and, like all equal texts, are linked to each other.
    Groups stay whole but for a few, at most two for each shard, that equal
    counts may cut; one larger than a shard fills as few shards as it can.
    Repeated rows are placed one by one, those without a doc_id too.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    nodes = docs.select(docs["doc_id"].alias("doc_id"), text.alias("text")).select(
        "doc_id",
        (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("text_key"),
    )
    nodes = staged(nodes, "shard-nodes")
    n_rows = nodes.count()
    groups = staged(nodes.groupBy("text_key").count().where("count > 1"), "shard-groups")
    is_large = F.col("count") > min(n_rows // shards // 8, ROWS_PER_BUCKET)
    room = [n_rows // shards] * shards
    ranges = place_large({bytes(r["text_key"]): r["count"] for r in groups.where(is_large).collect()}, room)
    ranges = F.broadcast(docs.sparkSession.createDataFrame(ranges, "text_key binary, start long, end long, shard int"))

    nodes = nodes.withColumn("shard", _by_hash(room))
    votes = nodes.groupBy("text_key", "shard").agg(F.count("*").alias("votes"))
    # equal votes are decided by hash, so that no shard draws more groups than others
    ballot = F.struct("votes", F.xxhash64("text_key", "shard").alias("lot"), "shard")
    homes = votes.groupBy("text_key").agg(F.max(ballot)["shard"].alias("home"), F.sum("votes").alias("count")).where("count > 1")
    linked = staged(nodes.join(homes.withColumn("large", is_large).drop("count"), "text_key", "left"), "linked-nodes")

    kind = F.when(F.col("home").isNull(), FREE).otherwise(GROUPED)
    small = linked.where("large is null or not large").withColumns({"shard": F.coalesce("home", "shard"), "kind": kind})
    large = with_rank(linked.where("large"), "text_key", F.lit(0), n_rows, "turn").withColumnRenamed("shard", "by_hash")
    large = large.join(ranges.withColumnRenamed("text_key", "key"), F.expr("text_key = key and turn >= start and turn < end"), "left")
    large = large.withColumns({"kind": F.when(F.col("shard").isNull(), FREE).otherwise(PLACED), "shard": F.coalesce("shard", "by_hash")})
    columns = ["doc_id", "size", "text_crc32", "text_key", "shard", "kind"]
    placed = staged(small.select(columns).unionByName(large.select(columns)), "moved-nodes")
    level = staged(_level(placed, n_rows, shards), "level-nodes")
    return with_rank(level, "shard", F.lit(0), n_rows, "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
