"""Repeated byte strings, found by bucket-pointer refinement.

Suffixes that start with the same q bytes share a bucket.  A bucket is refined
by looking up the bucket of each member at a later offset: two suffixes that
agree in q bytes, and whose suffixes q bytes on agree in q bytes, agree in 2q.
Each refinement works on the result of the one before, so a few steps lead from
8 bytes to the length asked for.  Buckets that hold a single suffix are done.

Buckets are identified by 64-bit values that depend on content alone, so the
refinement runs inside tasks and Spark only has to bring equal buckets together.
Whole runs of suffixes are compared first (see ``windows``); single suffixes
only where a bucket holds runs that differ, that is at the ends of repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.common import staged
from plover.llm.windows import RUNS_SCHEMA, SINGLE_SCHEMA, Windows, covered, single_windows, window_runs

MIN_BYTES = 400


def to_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def first_buckets(text: np.ndarray) -> np.ndarray:
    """The eight bytes at each position, as one number."""
    ids = text.astype(np.uint64)
    for have in (1, 2, 4):
        ids = ids[: max(0, len(ids) - have)] | (ids[have:] << np.uint64(8 * have))
    return ids


def byte_windows(size: int) -> Windows:
    if size < 16:
        raise ValueError("repeats shorter than 16 bytes are not supported")
    return Windows(size, 2 * size // 3, to_bytes, first_buckets, 8)


def repeated_spans(docs: DataFrame, size: int = MIN_BYTES) -> DataFrame:
    """(doc_id, at, n): each of the n strings of ``size`` bytes from byte ``at`` on also starts elsewhere."""
    windows = byte_windows(size)
    runs = staged(docs.select("doc_id", "text").mapInArrow(window_runs(windows), RUNS_SCHEMA), "suffix-runs")
    shared = staged(runs.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    runs = staged(runs.join(shared, "bucket", "left_semi"), "shared-runs")

    kinds = staged(
        runs.groupBy("bucket", "run").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at", "n")).alias("one")),
        "run-kinds",
    )
    copies = runs.join(kinds.where("copies > 1").select("bucket", "run"), ["bucket", "run"], "left_semi")

    # a run that is alone in a bucket of several may still share some of its strings with the others
    mixed = kinds.groupBy("bucket").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    mixed = mixed.where("kinds > 1 and fewest = 1").select("bucket")
    edges = (
        kinds.join(mixed, "bucket", "left_semi")
        .select("one.doc_id", F.struct("one.at", "one.n", "bucket", (F.col("copies") > 1).alias("known")).alias("r"))
        .groupBy("doc_id")
        .agg(F.collect_list("r").alias("runs"))
    )
    single = docs.select("doc_id", "text").join(staged(edges, "suffix-edges"), "doc_id")
    single = staged(single.mapInArrow(single_windows(windows), SINGLE_SCHEMA), "single-suffixes")
    again = single.groupBy("bucket", "window").count().where("count > 1").select("bucket", "window")
    found = single.where("not known").join(again, ["bucket", "window"], "left_semi")
    return copies.select("doc_id", "at", "n").union(found.select("doc_id", "at", F.lit(1)))


def remove_repeated_bytes(docs: DataFrame, size: int = MIN_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes), kept_sha256.

    A byte goes when a string of ``size`` bytes that covers it also starts
    anywhere else in the corpus, in the same document too; so every copy of a
    repeat goes.  Strings are judged on the texts as given and never cross
    documents.  Null texts count as empty.  The rest need not be valid UTF-8.
    Rows without a doc_id are returned whole.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    spans = repeated_spans(docs.where("doc_id is not null"), size)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = to_bytes(text.as_py())
                gone = np.zeros(len(data), bool)
                if spans.is_valid:
                    at, n = (c.to_numpy() for c in spans.values.flatten())
                    gone = covered(len(data), at, n, size)
                kept = data[~gone].tobytes()
                n_spans = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if len(gone) else 0
                rows.append((len(data), int(gone.sum()), n_spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), CUT_TYPES, strict=True)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], CUT_NAMES)

    return docs.join(staged(spans, "suffix-spans"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )


CUT_NAMES = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
CUT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
