"""Alignment of two tokenizers over a corpus.

Two tokenizations of one text are compared by the byte offsets at which their
tokens end.  The shorter end list is searched for in the longer one by galloping:
from its expected place, each end doubles its steps until it is bracketed and is
then found by halving the bracket; all ends of a text move together.  Ends that
both lists hold cut the tokens into groups, and the difference between the ranks
of neighbouring ends gives the range of tokens that a token overlaps.

How many documents link two ids can't be told from one document, and links are far
more than documents.  So each task sums its links in chunks, and only a chunk's
distinct pairs are shuffled: once to be counted over the corpus, and once to bring
the counts back to the chunk's documents.
"""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.common import staged
from plover.session import ship_by_value

BLANK = "▁"
CHUNK_BYTES = 8_000_000
BATCH_ROWS = 1_000
# How byte-level vocabularies are split into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{5000}")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class TokenizerPair:
    """Contents of a byte-level BPE file (JSON) and of a SentencePiece model; small enough to travel with each task."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def load(cls, byte_level_path: str, pieces_path: str) -> TokenizerPair:
        with open(byte_level_path, "rb") as a, open(pieces_path, "rb") as b:
            return cls(a.read(), b.read())


class Encoders:
    """Both tokenizers, ready to encode, with the bytes of each of their tokens."""

    def __init__(self, pair: TokenizerPair):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.source = pair.byte_level.decode()
        stated = json.loads(self.source)
        special = {t["content"] for t in stated["added_tokens"]}
        to_byte = printable_bytes()
        ids = {bytes(to_byte[c] for c in t): i for t, i in stated["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.slow = None
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes_a[i] = token

        self.model = model = SentencePieceProcessor(model_proto=pair.pieces)
        self.bytes_b = [
            bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(BLANK, " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.length_a, self.length_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))

    def encode_a(self, text: str) -> list[int]:
        if len(text) >= 5000 and LONG_SPACE.search(text):
            # the fast library can't split very long white space
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_str(self.source)
                self.slow.encode_special_tokens = True
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Token ids of each text by both; none where a text is empty or either can't restore it."""
        for text, b in zip(texts, self.model.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            a, plain = self.encode_a(spaced) if text else [], spaced.encode()
            whole = b"".join(map(self.bytes_a.__getitem__, a)) == plain == b"".join(map(self.bytes_b.__getitem__, b))
            yield (a, b) if whole else ([], [])


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of an ascending list, how many values of a longer ascending list are smaller."""
    n = len(long)
    low = np.arange(len(short)) * n // max(len(short), 1)
    high = low.copy()
    step, left = 1, np.flatnonzero(low)
    while len(left := left[long[low[left] - 1] >= short[left]]):
        high[left] = low[left] - 1
        low[left] = np.maximum(low[left] - step, 0)
        left, step = left[low[left] > 0], 2 * step
    step, right = 1, np.flatnonzero(high == low)
    while len(right := right[long[high[right]] < short[right]]):
        low[right] = high[right] + 1
        high[right] = np.minimum(high[right] + step, n)
        right, step = right[high[right] < n], 2 * step
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) >> 1
        less = long[middle] < short[open_]
        low[open_] = np.where(less, middle + 1, low[open_])
        high[open_] = np.where(less, high[open_], middle)
    return low


@dataclass
class Alignment:
    """Groups as the numbers of tokens up to each common end, and links as positions of overlapping tokens."""

    groups_a: np.ndarray
    groups_b: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two tokenizations of one text by the byte offsets at which their tokens end."""
    swapped = len(ends_a) > len(ends_b)
    short, long = (ends_b, ends_a) if swapped else (ends_a, ends_b)
    rank = gallop(short, long)
    common = long[np.minimum(rank, len(long) - 1)] == short if len(long) else np.zeros(0, bool)
    groups = np.flatnonzero(common) + 1, rank[common] + 1
    first = np.zeros_like(rank)
    first[1:] = (rank + common)[:-1]
    overlaps = rank - first + 1
    number = np.repeat(np.arange(len(short)), overlaps)
    links = number, np.arange(len(number)) + np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps)
    return Alignment(*(groups[::-1] if swapped else groups), *(links[::-1] if swapped else links))


class GroupText:
    """Writes groups of ids as text: ids by commas, the two sides by a bar, groups by semicolons."""

    def __init__(self, size_a: int, size_b: int):
        self.size_a, self.size_b = size_a, size_b
        self.parts = [b"%d%s" % (i, end) for size, ends in ((size_a, b",|"), (size_b, b",;")) for end in (ends[:1], ends[1:]) for i in range(size)]

    def write(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> bytes:
        a_code, b_code = a.copy(), b + 2 * self.size_a
        a_code[found.groups_a - 1] += self.size_a
        b_code[found.groups_b - 1] += self.size_b
        group = np.zeros(len(a) + len(b), np.int64)
        # sorting by group, side and place is a merge of two sorted runs
        group[: len(a)] = 2 * np.searchsorted(found.groups_a, np.arange(len(a)), "right")
        group[len(a) :] = 2 * np.searchsorted(found.groups_b, np.arange(len(b)), "right") + 1
        codes = np.concatenate([a_code, b_code])[group.argsort(kind="stable")]
        return b"".join(map(self.parts.__getitem__, codes.tolist()))[:-1]


CHUNK_SCHEMA = pa.schema(
    [("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64())]
    + [("groups_sha256", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())]
    + [("place", pa.int32()), ("pair", pa.int64()), ("n_docs", pa.int64())]
)


def _rows(**columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in CHUNK_SCHEMA]
    return pa.RecordBatch.from_arrays(arrays, schema=CHUNK_SCHEMA)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of about ``CHUNK_BYTES`` each; a longer text is a chunk of its own."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _align_chunks(pair: TokenizerPair):
    from hashlib import sha256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, writer = None, None
        for doc_ids, texts in _chunks(batches):
            if both is None:
                both = Encoders(pair)
                writer = GroupText(len(both.bytes_a), len(both.bytes_b))
            chunk = uuid.uuid4().int >> 65
            counts, digests, pairs, times = [], [], [], []
            for at in range(0, len(texts), BATCH_ROWS):
                for a, b in both.encode(texts[at : at + BATCH_ROWS]):
                    a, b = np.array(a, np.int64), np.array(b, np.int64)
                    found = align(both.length_a[a].cumsum(), both.length_b[b].cumsum())
                    counts.append((len(a), len(b), len(found.groups_a), len(found.links_a)))
                    digests.append(sha256(writer.write(a, b, found)).hexdigest() if len(a) else "")
                    linked, n = np.unique(a[found.links_a] << 32 | b[found.links_b], return_counts=True)
                    pairs.append(linked)
                    times.append(n.astype(np.int32))
            known, place, n_docs = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            places = np.split(place.astype(np.int32), np.cumsum([len(p) for p in pairs])[:-1])
            for at in range(0, len(known), 1_000_000):
                part = slice(at, at + 1_000_000)
                yield _rows(chunk=np.full(len(known[part]), chunk), place=np.arange(len(known), dtype=np.int32)[part], pair=known[part], n_docs=n_docs[part])
            n_a, n_b, n_groups, n_links = zip(*counts)
            # ascending places are kept as differences, which compress well
            pairs = [np.diff(p, prepend=np.int32(0)).tobytes() for p in places]
            yield _rows(
                chunk=[chunk] * len(doc_ids), doc_id=doc_ids, n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=n_links,
                groups_sha256=digests, pairs=pairs, times=[t.tobytes() for t in times],
            )

    return run


def _score_links(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Look the pairs of a chunk's documents up in the counts of its distinct pairs."""
    count = np.zeros(known.num_rows, np.int64)
    best = np.zeros(known.num_rows, bool)
    place = known["place"].to_numpy()
    count[place], best[place] = known["n_docs"].to_numpy(), known["best"].to_numpy()
    n_best, count_sum = [], []
    for pairs, times in zip(docs["pairs"], docs["times"], strict=True):
        at, n = np.frombuffer(pairs.as_py(), np.int32).cumsum(), np.frombuffer(times.as_py(), np.int32).astype(np.int64)
        n_best.append(int(n[best[at]].sum()))
        count_sum.append(int((n * count[at]).sum()))
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    kept = kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
    return kept.append_column("groups_sha256", docs["groups_sha256"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))


def link_tokenizers(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """How well the tokens of two tokenizers match, for each document (doc_id, text).

    Tokens are linked where they share bytes of a text.  Returns doc_id, n_a, n_b
    (tokens), n_groups (stretches between common ends), n_links, n_best (links to the
    partner that most documents link with the first tokenizer's id, ties included),
    count_sum (documents that hold a link's pair of ids, summed over links) and
    groups_sha256, a digest of the groups as text.

    The first tokenizer reads the text after a blank, as the second one does by
    itself.  Texts that are null or empty, or that either can't restore byte for byte,
    have no tokens: zeros and an empty digest.  Each row counts as a document, repeated
    ones too.  Other columns are ignored.
    """
    ship_by_value(sys.modules[__name__])
    schema = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
    chunks = staged(_texts(docs).mapInArrow(_align_chunks(pair), schema + ", place int, pair long, n_docs long"), "token-links")
    pairs = chunks.where("pair is not null")
    counts = staged(pairs.groupBy("pair").agg(F.sum("n_docs").alias("n_docs")), "pair-counts")
    first = F.shiftright("pair", 32).cast("int").alias("id_a")
    # one row for each id of the first tokenizer at most
    highest = counts.groupBy(first).agg(F.max("n_docs").alias("most"))
    scored = counts.withColumn("id_a", first).join(F.broadcast(highest), "id_a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))
    known = pairs.select(F.col("chunk").alias("of_chunk"), "place", "pair").join(scored, "pair").select("of_chunk", "place", "n_docs", "best")
    found = chunks.where("pair is null").select(*[c.split()[0] for c in schema.split(", ")])
    out = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return found.groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(_score_links, out)


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Tokens of both tokenizers and their groups, for each document.

    Returns doc_id, tokens_a, tokens_b and, for each group, the number of tokens up to
    its end on either side (groups_a, groups_b).  Texts without tokens (see
    ``link_tokenizers``) have empty lists.
    """
    ship_by_value(sys.modules[__name__])
    names = ["tokens_a", "tokens_b", "groups_a", "groups_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Encoders(pair)
        for doc_ids, texts in _chunks(batches):
            rows = []
            for a, b in both.encode(texts):
                found = align(both.length_a[np.array(a, np.int64)].cumsum(), both.length_b[np.array(b, np.int64)].cumsum())
                rows.append((a, b, found.groups_a, found.groups_b))
            lists = [pa.array(column, pa.list_(pa.int32())) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *lists], ["doc_id", *names])

    return _texts(docs).mapInArrow(run, "doc_id long, " + ", ".join(f"{n} array<int>" for n in names))
