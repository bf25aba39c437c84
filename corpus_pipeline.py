"""Corpus pipeline: from raw documents to deduplicated, decontaminated token sequences.

Each stage reads all documents that the one before kept, written as Parquet in
between, so that a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.common import read_table, staged
from plover.llm.decontaminate import find_contamination
from plover.llm.exact_dedup import find_exact_duplicates
from plover.llm.language_id import UNDETERMINED, identify_language, train_profiles
from plover.llm.queries import TOKENIZER_MODEL
from plover.llm.simhash import find_near_duplicates
from plover.llm.tokenizer import encode_documents, load_vocabulary

ROW_MARK = "corpus_row"


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key for each row, since a doc_id may be missing or repeated, and the key's name.

    The key is known by a mark in the table's schema, which Parquet keeps, and takes
    a name that no other column has.
    """
    for field in docs.schema:
        if field.metadata.get(ROW_MARK):
            return docs, field.name
    name, taken = "row_key", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    key = F.monotonically_increasing_id().alias(name, metadata={ROW_MARK: True})
    return staged(docs.select("*", key), "keyed-documents"), name


def _by_row(docs: DataFrame, key: str) -> DataFrame:
    """The texts with their row's key as doc_id."""
    return docs.select(F.col(key).alias("doc_id"), "text")


def _only(docs: DataFrame, key: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose row is (``left_semi``) or is not (``left_anti``) in the first column of keys."""
    keys = keys.toDF("_listed_key")
    return docs.join(keys, docs[key] == keys["_listed_key"], how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and those without a letter.

    Others stay though their language is undetermined, as all are where none is labelled.
    """
    docs, key = keyed(docs)
    found = identify_language(_by_row(docs, key), train_profiles(docs))
    undetermined = found.where(found["lang_pred"] == UNDETERMINED).select("doc_id")
    silent = docs.where(~F.coalesce(docs["text"].rlike(r"\p{L}"), F.lit(False)))
    rejected = staged(_only(silent.select(key), key, undetermined), "rejected-languages")
    return _only(docs, key, rejected, "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    docs, key = keyed(docs)
    rows = docs.select(F.struct("doc_id", F.col(key).alias("row")).alias("doc_id"), "text")
    dropped = find_exact_duplicates(rows).where("not kept").select("doc_id.row")
    return _only(docs, key, staged(dropped, "exact-copies"), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    The rows to drop are listed, since they are far fewer than those to keep: a
    short list is sent to the texts, while for a long one all texts are shuffled.
    """
    docs, key = keyed(docs)
    groups = find_near_duplicates(_by_row(docs, key)).select(F.col("doc_id").alias("row"), "component_id")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row").alias("rank")
    members = staged(groups.join(docs.select(F.col(key).alias("row"), "doc_id"), "row").select("component_id", rank), "near-copies")
    first = members.groupBy("component_id").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = members.join(first, "component_id").where("rank.row != first.row").select("rank.row")
    return _only(docs, key, staged(dropped, "dropped-near-copies"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs, key = keyed(docs)
    leaks = find_contamination(_by_row(docs, key), read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return _only(docs, key, staged(leaks, "benchmark-leaks"), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every remaining document."""
    return encode_documents(docs, load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL)))


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir`` and return the token sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
