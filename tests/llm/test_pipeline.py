"""The stages of the corpus pipeline on tables with missing labels and ids."""

from __future__ import annotations

import random

from corpus import SCHEMA
from pyspark.sql import functions as F

import corpus_pipeline


def test_unlabelled_documents_pass_the_language_stage(spark):
    texts = [None, "", "12 .,!? 34", "one", "Ünï 5", "漢字"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts[3:])


def test_one_row_of_each_text_stays_whatever_its_id(spark, tmp_path):
    """Repeated rows, copies without an id, and one id with two texts."""
    rng = random.Random(4)
    a, b, c, d, leak = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(5))
    near = b.rsplit(" ", 1)[0] + " other"
    rows = [(1, a), (1, a), (None, a), (2, a), (2, b), (None, near), (None, c), (None, c), (3, d), (3, leak), (None, leak + " x")]
    spark.createDataFrame([(9, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r["text"], r["doc_id"]) for r in docs.collect()) == sorted([(a, 2), (b, 2), (c, None), (d, 3)])


def test_run_keeps_rows_whatever_columns_documents_has(spark, tmp_path):
    """A documents table with a row_key of its own, in which all rows agree; and tables without rows."""
    words = ["".join(random.Random(i).choices("abcdefgh", k=6)) for i in range(900)]
    texts = [" ".join(words[40 * i : 40 * i + 40]) for i in range(19)]
    rows = [(i, t, "en", None, None) for i, t in enumerate([*texts, texts[0]])]
    for folder, kept in (("some", rows), ("none", [])):
        docs = spark.createDataFrame(kept, SCHEMA).withColumn("row_key", F.lit(7))
        docs.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert sorted(r["doc_id"] for r in tokens) == list(range(1, 20))
    assert all(r["lossless"] and r["n_tokens"] > 40 for r in tokens)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_texts_are_not_shuffled_to_drop_a_few_near_copies(spark, monkeypatch):
    """The list of dropped rows is short enough to be sent out, though that of the others is not."""
    texts = [" ".join("".join(random.Random(i * 50 + j).choices("abcdefgh", k=6)) for j in range(30)) for i in range(3000)]
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t in enumerate([*texts, texts[7]])], SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    try:
        kept = corpus_pipeline.drop_near_copies(spark, docs, "")
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(3000))
        assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
