"""Exact duplicates by skew-safe combining.

Equal texts are merged in three steps, each of which groups by the text's
digest *and* its full content:

1. every input partition merges its own copies before anything is shuffled;
2. digest groups are merged per salt, so a text that fills a third of the
   corpus is spread over many tasks;
3. the salt winners, at most one row per text and salt, are merged globally.

The group's facts then go back to the documents by digest alone.  Should two
different texts ever share a digest, those few groups are matched by content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.common import staged

SALTS = 32


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def merge_copies(keyed: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct (digest, text): the largest doc_id and the number of rows."""
    per_salt = (
        keyed.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("salt", "digest", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return per_salt.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def find_exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest.

    Texts are equal when identical; a null text counts as empty, and all empty
    texts form one group.  The largest doc_id of a group stays.  Repeated rows
    of one document count as copies; each is returned.  Rows without a doc_id
    count towards the size but are kept only if no row of the group has one.
    Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    keyed = docs.select(docs["doc_id"].alias("doc_id"), text.alias("text")).withColumn("digest", digest(F.col("text")))
    groups = staged(merge_copies(keyed).drop("text"), "text-groups")
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():
        found = keyed.drop("text").join(groups, "digest")
    else:
        alone = keyed.join(shared, "digest", "left_anti").drop("text").join(groups, "digest")
        clashing = keyed.join(shared, "digest", "left_semi")
        found = alone.unionByName(clashing.join(merge_copies(clashing), ["digest", "text"]).drop("text"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
