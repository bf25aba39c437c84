"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams by rank.  A text
is profiled the same way and compared with each language by the out-of-place
distance: the sum, over the text's n-grams, of how far their ranks lie apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
MAX_TRAINING_DOCS = 30_000
UNDETERMINED = "und"
LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters with their counts; each gap between letters is one blank."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(LETTERS[points], points, 32).astype(np.uint64)
    points = np.r_[np.uint64(32), points, np.uint64(32)]
    points = points[np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]]
    if len(points) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    two = points[:-1] | (points[1:] << np.uint64(21))
    three = two[:-1] | (points[2:] << np.uint64(42))
    grams = np.sort(np.concatenate([points[points != 32], two, three]).view(np.int64))
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[first], np.diff(np.r_[first, len(grams)])


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by code."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def train_profiles(
    labelled: DataFrame, size: int = PROFILE_SIZE, max_docs: int = MAX_TRAINING_DOCS
) -> dict[str, list[int]]:
    """Profiles by language, from about ``max_docs`` labelled documents drawn by hash of doc_id.

    ``labelled`` has doc_id, text and lang; rows without a language are ignored.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    n_docs = max(1, labelled.select("doc_id").count())
    share = min(1.0, max_docs / n_docs)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("profile")), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found.setdefault(lang, []).append(ngrams(text.as_py()))
            for lang, parts in found.items():
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                n = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= size).collect()
    profiles: dict[str, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    ``score`` is 1 for a text whose n-grams rank as in the profile and 0 for one
    that shares none.  Ties go to the language first in the alphabet.  Texts that
    are null or have no letter get ``und`` and score 0, as do all if there are no
    profiles.  Every row is returned, repeated ones and those without a doc_id too.
    """
    langs = sorted(profiles)
    known = [(np.sort(np.array(profiles[x], np.int64)), np.argsort(np.array(profiles[x], np.int64))) for x in langs]

    def predict(text: str | None) -> tuple[str, float]:
        top = ranked(*ngrams(text), size)
        if not len(top) or not langs:
            return UNDETERMINED, 0.0
        place, far = np.arange(len(top)), []
        for grams, ranks in known:
            at = np.minimum(np.searchsorted(grams, top), len(grams) - 1)
            far.append(np.where(grams[at] == top, np.minimum(abs(ranks[at] - place), size), size).sum())
        best = int(np.argmin(far))
        return langs[best], 1 - float(far[best]) / (size * len(top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict(t.as_py()) for t in batch.column(1)]
            lang, score = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), lang, score], ["doc_id", "lang_pred", "score"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
