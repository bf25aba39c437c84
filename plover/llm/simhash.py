"""Near-duplicates by SimHash, found with a binary trie self-join.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it set.  Two documents are linked when their fingerprints differ in
few bits.  The distinct fingerprints form a binary trie that is joined with
itself: pairs of nodes are followed downwards together, the bits in which they
differ add up, and a pair is dropped once it has more than the allowed number.

The top of the trie is shared out with Spark.  The bits are cut into two blocks
more than may differ, so linked fingerprints agree in two blocks at least.  For
each choice of two blocks these bits go first, and every node that they lead to
is a shuffle key below which the self-join goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.common import staged
from plover.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
NODE_ROWS = 50_000
FLUSH_ROWS = 400_000
PAIRS_AT_ONCE = 1 << 20
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    k = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts, ends[k - 1 :].tolist(), strict=True)])
    values = np.frombuffer(hashes, np.uint8).reshape(-1, 8)[:, ::-1]  # digests are big-endian
    seen = np.bincount((values + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ BYTE_BITS).ravel()
    return int(np.packbits(ones * 2 > len(values), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every document; fp holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fp long"
    )


def _block_orders(max_bits: int) -> list[tuple[list[tuple[int, int]], int]]:
    """For each two of the blocks: (shift, width) of all blocks with these two in front, and their joint width."""
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    orders = []
    for pair in combinations(range(len(blocks)), 2):
        order = [blocks[i] for i in pair] + [b for i, b in enumerate(blocks) if i not in pair]
        orders.append((order, order[0][1] + order[1][1]))
    return orders


def _reordered(fp: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros(len(fp), np.uint64)
    for shift, width in order:
        out = (out << np.uint64(width)) | ((fp >> np.uint64(shift)) & np.uint64((1 << width) - 1))
    return out


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes reaches over the links a-b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def trie_links(bits: np.ndarray, node: np.ndarray, depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Self-join the subtrees below the given nodes; links (i, j) that span every group of linked values.

    ``bits`` holds distinct values, sorted within each node, that agree in their first ``depth`` bits.
    """
    edge = np.flatnonzero(np.r_[True, node[1:] != node[:-1], True])
    lo, hi = edge[:-1], edge[1:]
    many = hi - lo > 1
    first = np.stack([lo[many], hi[many], lo[many], hi[many], np.zeros(many.sum(), np.int64)])
    label = np.arange(len(bits))
    work = [(depth, first)]
    while work:
        depth, pairs = work.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            work += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        # pairs of single values are settled by counting their differing bits
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        i, j = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
        i, j = i[near], j[near]
        pairs = pairs[:, ~single]
        if len(i):
            reach = _labels(len(bits), label[i.astype(np.int64)], label[j.astype(np.int64)])
            label = reach[label]
        if not pairs.shape[1]:
            continue
        ones = np.r_[0, np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64)]
        a0, a1, b0, b1, off = pairs
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        below = np.concatenate(
            [
                np.stack([a0, am, b0, bm, off]),
                np.stack([am, a1, bm, b1, off]),
                np.stack([a0, am, bm, b1, off + 1]),
                np.stack([am, a1, b0, bm, off + 1])[:, ~same],
            ],
            axis=1,
        )
        a, b = below[1] - below[0], below[3] - below[2]
        keep = (a > 0) & (b > 0) & (below[4] <= max_bits) & ~((below[0] == below[2]) & (a == 1))
        if keep.any():
            work.append((depth + 1, below[:, keep]))
    moved = np.flatnonzero(label != np.arange(len(bits)))
    return moved, label[moved]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` within max_bits of each other.

    A node with more than ``node_rows`` fingerprints is cut into parts, and each
    two parts become a task of their own.
    """
    orders = _block_orders(max_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for number, (order, width) in enumerate(orders):
                turned = _reordered(fp, order)
                node = (turned >> np.uint64(64 - width)).astype(np.int64) * len(orders) + number
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(turned.view(np.int64))], ["node", "bits"])

    rows = staged(distinct.select("fp").mapInArrow(spread, "node long, bits long"), "trie-nodes")
    large = rows.groupBy("node").count().where(F.col("count") > node_rows)
    large = staged(large.select("node", F.ceil(F.col("count") / node_rows).cast("int").alias("parts")), "large-nodes")
    if large.isEmpty():
        rows = rows.withColumn("part", F.lit(0))
    else:
        part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
        others = F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.least(o, part) * F.col("parts") + F.greatest(o, part)
        )
        rows = rows.join(large, "node", "left").select(
            "node", "bits", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(others)).alias("part")
        )

    def links_of(node: np.ndarray, part: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        for number, (order, width) in enumerate(orders):
            mine = node % len(orders) == number
            if not mine.any():
                continue
            values, unit = bits[mine].view(np.uint64), np.stack([node[mine], part[mine]])
            unit = np.cumsum(np.r_[0, (unit[:, 1:] != unit[:, :-1]).any(axis=0)])
            rank = np.lexsort((values, unit))
            values, unit = values[rank], unit[rank]
            i, j = trie_links(values, unit, width, max_bits)
            back, shift = [], 64
            for at, size in order:
                shift -= size
                back.append((shift, size, at))
            plain = np.zeros(len(values), np.uint64)
            for shift, size, at in back:
                plain |= ((values >> np.uint64(shift)) & np.uint64((1 << size) - 1)) << np.uint64(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(plain[i].view(np.int64)), pa.array(plain[j].view(np.int64))], ["a", "b"]
            )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            size += batch.num_rows
            if size >= FLUSH_ROWS:
                rows = np.concatenate(held, axis=1)
                last = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
                cut = last[-1] + 1 if len(last) else 0  # the last node may go on in the next batch
                if cut:
                    yield from links_of(*rows[:, :cut])
                held, size = [rows[:, cut:]], rows.shape[1] - cut
        if size:
            yield from links_of(*np.concatenate(held, axis=1))

    units = rows.select("node", F.col("part").cast("long").alias("part"), "bits")
    units = units.repartition("node", "part").sortWithinPartitions("node", "part")
    return units.mapInArrow(join, "a long, b long")


def find_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id that the document reaches over
    links, its own included.  Null, empty and blank texts have fingerprint zero
    and are linked like any other.  Repeated rows are returned as often as they
    come; rows without a doc_id take part but never name a component.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = staged(rooted.join(names, "root").select("fp", "component_id"), "component-names")
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
