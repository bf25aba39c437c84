"""Benchmark decontamination by size-partitioned MinHash containment search.

A test item is short and a document may be long, so their resemblance is close
to nothing even where the document quotes the whole item.  What counts is
containment: the share of the item's word shingles that the document has.

Items are partitioned by size.  Each partition has its own sketch length: the
smallest hashes of an item, one more than the shingles a match may lack.  A
document that contains enough of the item therefore has one of the sketched
shingles at least, so the search misses nothing.  Documents found this way are
verified by exact containment of the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.common import staged

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; punctuation and white space separate."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, k: int, join) -> Column:
    """``join`` of every k consecutive words; an empty array for fewer."""
    last = F.size(words) - k
    found = F.transform(F.sequence(F.lit(0), last), lambda i: join([F.get(words, i + j) for j in range(k)]))
    return F.when(last >= 0, found).otherwise(F.array().cast(f"array<{'bigint' if join is _hash else 'string'}>"))


def _hash(words: list[Column]) -> Column:
    return F.xxhash64(*words)


def _string(words: list[Column]) -> Column:
    return F.concat_ws(" ", *words)


def item_sketches(items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(item, hash): the smallest shingle hashes of each item, as many as its size class asks for."""
    size = F.size("hashes")
    class_top = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    length = F.floor(class_top * (1 - min_containment) + 1e-9).cast("int") + 1
    return items.where(size > 0).select(
        "item", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), F.least(length, size))).alias("hash")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document and test item that it contains: doc_id, item_id, n_shingles, n_found, containment.

    ``n_shingles`` counts the item's distinct shingles, ``n_found`` those in the
    document.  Items with fewer words than a shingle, null and empty texts never
    match.  Equal benchmark rows count once; an item_id with several texts has a
    row for each that matches.  Rows without a doc_id are never reported.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = benchmark.select("item_id", "text").distinct().withColumn("words", words_of(F.col("text")))
    items = items.select(
        F.sha2(F.to_json(F.struct("item_id", "text")), 256).alias("item"),
        "item_id",
        F.array_distinct(_shingles(F.col("words"), shingle_words, _string)).alias("shingles"),
        F.array_distinct(_shingles(F.col("words"), shingle_words, _hash)).alias("hashes"),
    )
    items = staged(items, "test-items")

    sketches = item_sketches(items, min_containment)
    if sketches.count() <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    hashes = docs.withColumn("words", words_of(F.col("text"))).select(
        "doc_id", F.explode(_shingles(F.col("words"), shingle_words, _hash)).alias("hash")
    )
    pairs = staged(hashes.join(sketches, "hash").select("doc_id", "item").distinct(), "suspects")

    suspects = docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    suspects = suspects.withColumn("words", words_of(F.col("text"))).select(
        "doc_id", _shingles(F.col("words"), shingle_words, _string).alias("there")
    )
    checked = (
        pairs.join(items.drop("hashes"), "item")
        .join(suspects.dropDuplicates(["doc_id"]), "doc_id")
        .select(
            "doc_id",
            "item_id",
            F.size("shingles").alias("n_shingles"),
            F.size(F.array_intersect("shingles", "there")).alias("n_found"),
        )
    )
    share = F.col("n_found") / F.col("n_shingles")
    return checked.withColumn("containment", share).where(F.col("containment") >= min_containment - 1e-9)
