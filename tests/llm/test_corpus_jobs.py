"""What the corpus jobs decide by themselves: held-out folds, the quality threshold, and held-out accuracy."""

from __future__ import annotations

import zlib

from plover.llm import queries
from plover.llm.common import read_table


def is_held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_quality_scores(spark, sf001):
    labels = {r.doc_id: r.quality for r in read_table(spark, sf001, "labels").collect()}
    found = queries.quality_scores(spark, sf001).collect()
    assert len(found) == read_table(spark, sf001, "documents").count()
    assert all(r.held_out == is_held_out(r.doc_id, 5, 0) and r.predicted == (r.score >= 0.3) for r in found)
    right = [r.predicted == labels[r.doc_id] for r in found if r.held_out and labels.get(r.doc_id) is not None]
    assert len(right) > 20 and sum(right) > 0.9 * len(right)


def test_document_languages(spark, sf001):
    languages = {r.doc_id: r.lang for r in read_table(spark, sf001, "documents").select("doc_id", "lang").collect()}
    found = queries.document_languages(spark, sf001).collect()
    assert len(found) == len(languages)
    assert all(r.held_out == is_held_out(r.doc_id, 3, 1) for r in found)
    right = [r.lang_pred == languages[r.doc_id] for r in found if r.held_out and languages[r.doc_id] and r.lang_pred != "und"]
    assert len(right) > 20 and sum(right) > 0.95 * len(right)


def test_document_shards(spark, sf001):
    found = queries.document_shards(spark, sf001).collect()
    shards = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert sum(map(len, shards.values())) == len(found) == read_table(spark, sf001, "documents").count()
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)}
