"""Jobs over the corpus tables: each takes a session and the folder that holds the tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.common import read_table
from plover.llm.decontaminate import find_contamination
from plover.llm.exact_dedup import find_exact_duplicates
from plover.llm.html_text import extract_main_text
from plover.llm.language_id import identify_language, train_profiles
from plover.llm.quality import score_quality, train_quality_model
from plover.llm.sharding import assign_shards
from plover.llm.simhash import find_near_duplicates
from plover.llm.substring_dedup import remove_repeated_passages
from plover.llm.suffix_dedup import remove_repeated_bytes
from plover.llm.token_alignment import TokenizerPair, link_tokenizers
from plover.llm.tokenizer import encode_documents, load_vocabulary
from plover.llm.warc import read_archives, resolve_revisits, write_archives
from plover.session import checkpoint_root

QUALITY_THRESHOLD = 0.3
TOKENIZER_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def _fold(folds: int) -> Column:
    """Fixed fold of a document, by CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; fold 0 of 5 is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id").where(_fold(5) != 0)
    scores = score_quality(docs, train_quality_model(labelled))
    return scores.select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they contain."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for the text of every document."""
    found = find_exact_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("digest", F.lower(F.hex("digest"))).withColumnRenamed("digest", "text_sha256")


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode every document with merge-dropout; ``model`` defaults to the BPE model in $TOKENIZER_DIR."""
    vocabulary = load_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL))
    return encode_documents(read_table(spark, folder, "documents"), vocabulary)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without byte strings that occur elsewhere too."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; fold 1 of 3 is held out from training."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(docs, train_profiles(docs.where(_fold(3) != 1)))
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("factors", "kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards hold equal numbers of rows and keep equal texts together."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to archives that hold each payload once, and list the records read back."""
    path = f"{checkpoint_root(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_archives(read_table(spark, folder, "pages"), path)
    return resolve_revisits(read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original_page_id").alias("refers_to")
    )


def tokenizer_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align the byte-level and the SentencePiece tokens of every document; both files lie in ``tokenizers`` or $TOKENIZER_DIR."""
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_TOKENIZER, TOKENIZER_MODEL)]
    return link_tokenizers(read_table(spark, folder, "documents"), TokenizerPair.load(*files))
