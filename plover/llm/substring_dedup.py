"""Repeated passages, removed by relative Lempel-Ziv parsing.

The corpus is read in order of (doc_id, word).  What it says first is the
reference: blocks of overlapping word windows, indexed by content with the place
where each block comes first.  Every document is then parsed against all blocks:
from left to right, blocks known from earlier are joined into the longest factor
that copies one stretch of an earlier text.  A factor spans a whole window at
least and so is a repeated passage.

Blocks do not end where a copied passage ends.  At these factor boundaries the
windows of a block are looked up one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.common import staged
from plover.llm.windows import RUNS_SCHEMA, SINGLE_SCHEMA, Windows, covered, single_windows, window_runs

MIN_WORDS = 20


def split_words(text: str | None) -> list[bytes]:
    """Words are what ASCII white space separates."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_ids(text: str | None) -> np.ndarray:
    words = split_words(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def copied_blocks(docs: DataFrame, size: int = MIN_WORDS) -> DataFrame:
    """(doc_id, at, n, from_doc, from_at): the n windows from word ``at`` on repeat those at an earlier place."""
    windows = Windows(size, max(1, size // 4), word_ids)
    blocks = staged(docs.select("doc_id", "text").mapInArrow(window_runs(windows), RUNS_SCHEMA), "blocks")
    shared = staged(blocks.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-blocks")
    blocks = staged(blocks.join(shared, "bucket", "left_semi"), "candidate-blocks")

    reference = staged(
        blocks.groupBy("bucket", "run").agg(F.min(F.struct("doc_id", "at", "n")).alias("first")), "reference-blocks"
    )
    later = F.struct("doc_id", "at") > F.struct("first.doc_id", "first.at")
    copies = blocks.join(reference, ["bucket", "run"]).where(later)

    # factor boundaries: different blocks around one minimizer may share some of their windows
    mixed = reference.groupBy("bucket").count().where("count > 1").select("bucket")
    edges = (
        reference.join(mixed, "bucket", "left_semi")
        .select("first.doc_id", F.struct("first.at", "first.n", "bucket", F.lit(False).alias("known")).alias("r"))
        .groupBy("doc_id")
        .agg(F.collect_list("r").alias("runs"))
    )
    single = docs.select("doc_id", "text").join(staged(edges, "boundary-blocks"), "doc_id")
    single = staged(single.mapInArrow(single_windows(windows), SINGLE_SCHEMA), "boundary-windows")
    firsts = single.groupBy("bucket", "window").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first"))
    found = single.join(firsts.where("n > 1").drop("n"), ["bucket", "window"]).where(later)
    place = ["doc_id", "at", "n", F.col("first.doc_id").alias("from_doc"), F.col("first.at").alias("from_at")]
    return copies.select(*place).union(found.withColumn("n", F.lit(1)).select(*place))


def parse_factors(at: np.ndarray, n: np.ndarray, from_doc: np.ndarray, from_at: np.ndarray, size: int) -> list[dict]:
    """Join blocks that go on in the same earlier text into factors, from left to right."""
    order = np.lexsort((-n, at))
    at, n, from_doc, from_at = (x[order] for x in (at, n, from_doc, from_at))
    shift = at.astype(np.int64) - from_at
    new = np.r_[True, (from_doc[1:] != from_doc[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] > at[:-1] + n[:-1])]
    first = np.flatnonzero(new)
    end = np.maximum.reduceat(at + n, first)
    return [
        {"at": int(a), "n_words": int(e - a + size - 1), "from_doc": int(d), "from_at": int(f)}
        for a, e, d, f in zip(at[first], end, from_doc[first], from_at[first], strict=True)
    ]


FACTOR = pa.struct([("at", pa.int32()), ("n_words", pa.int32()), ("from_doc", pa.int64()), ("from_at", pa.int32())])
OUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("factors", pa.list_(FACTOR)),
        ("kept", pa.string()),
        ("kept_sha256", pa.string()),
    ]
)


def remove_repeated_passages(docs: DataFrame, size: int = MIN_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, factors, kept (the remaining words), kept_sha256.

    A word goes when a window of ``size`` words that covers it also starts
    earlier: in a document with a smaller doc_id, or further up in the same one.
    So the first copy of a passage stays.  Windows are judged on the texts as
    given.  Null texts have no words.  Rows without a doc_id are returned whole;
    rows that repeat a doc_id count as the same place.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    blocks = copied_blocks(docs.where("doc_id is not null"), size)
    blocks = blocks.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "from_doc", "from_at")).alias("blocks"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, blocks in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                words, factors, kept = split_words(text.as_py()), [], None
                if blocks.is_valid:
                    factors = parse_factors(*(c.to_numpy() for c in blocks.values.flatten()), size)
                    n = np.array([f["n_words"] for f in factors]) - size + 1
                    gone = covered(len(words), np.array([f["at"] for f in factors]), n, size)
                    kept = [words[i] for i in np.flatnonzero(~gone)]
                rest = b" ".join(words if kept is None else kept)
                gone = 0 if kept is None else len(words) - len(kept)
                rows.append((doc_id, len(words), gone, factors, rest.decode("utf-8", "replace"), hashlib.sha256(rest).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), OUT.types, strict=True)], schema=OUT
                )

    return docs.join(staged(blocks, "factor-blocks"), "doc_id", "left").mapInArrow(
        parse,
        "doc_id long, n_words long, n_removed long, "
        "factors array<struct<at: int, n_words: int, from_doc: long, from_at: int>>, kept string, kept_sha256 string",
    )
