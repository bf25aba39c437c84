"""SentencePiece encoding and decoding with seeded merge-dropout.

A text is encoded by merging neighbouring symbols, best-ranked merge first, from
an agenda of candidates.  With dropout each candidate is skipped with some
probability, which gives other segmentations of the same text for training.
What is skipped depends on the seed, the document and the candidate's place in
it and on nothing else, so a word varies wherever it occurs, and a repeated or
retried task gives the same tokens.  Decoding restores every text exactly.

A candidate is skipped where a hash of its number, keyed by seed, document and text,
falls below the dropout.  The hashes of many numbers are computed together; most words
lie between two skipped candidates, and a word's tokens are cached by their places.
"""

from __future__ import annotations

import math
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import ship_by_value

BLANK = "▁"
DROPOUT = 0.1
# Each cached word takes about 300 bytes in every Python worker.
CACHED_WORDS = 100_000
CACHED_VARIANTS = 100_000  # words with skipped candidates
CACHED_LENGTH = 48
SHORT_WORD = 64
ROWS_AT_ONCE = 1_000  # rows of tokens that a worker holds before it hands them on
DONE = float("inf")  # rank of a pair that is no piece or was skipped
# Superscripts, subscripts and fractions are no letters, though \w holds them.
SIGNS = "\u00b2\u00b3\u00b9\u00bc-\u00be\u2070-\u209f\u2150-\u218f"
# A word is letters, or other characters, after the blanks before it.
WORDS = re.compile(f"{BLANK}*(?:[^\\W\\d_{SIGNS}]+|(?:(?!{BLANK})[\\W\\d_{SIGNS}])+)|{BLANK}+")
# Used instead where the vocabulary joins letters with other characters.
SPACED = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


def skipped_candidates(key: int, dropout: float, expected: int) -> Iterator[int]:
    """For each skipped candidate in turn, how many lie between it and the one before; ``expected`` candidates are hashed at a time."""
    limit, start, last = np.uint64(int(dropout * 2**64) - 1), 0, -1
    while True:
        x = np.arange(start, start + expected, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
        for place in np.flatnonzero((x ^ x >> np.uint64(31)) <= limit).tolist():
            yield start + place - last - 1
            last = start + place
        start += expected


@dataclass
class Vocabulary:
    """Pieces of a BPE model: id and merge rank of each, and the ids of single bytes."""

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: list[int]
    output: list[bytes] = field(repr=False)

    @property
    def words(self) -> re.Pattern:
        mixed = (p for p in self.ranks if len(p) > 1 and len(WORDS.findall(p)) > 1)
        return SPACED if next(mixed, None) else WORDS


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece BPE model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids, ranks, byte_ids, output = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[1:-1], 16)
            byte_ids[value] = i
            output.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            output.append(b"")
        else:
            ids[piece], ranks[piece] = i, -model.get_score(i)
            output.append(piece.replace(BLANK, " ").encode())
    if not any(byte_ids):
        raise ValueError("the model has no byte pieces, so not every text could be restored")
    return Vocabulary(ids, ranks, byte_ids, output)


class Encoder:
    """Encodes texts; words seen before come from a cache of bounded size."""

    def __init__(self, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = 0):
        self.vocabulary, self.seed = vocabulary, seed
        self.dropout = dropout
        self.words = vocabulary.words
        self.whole: dict[str, tuple[array, int]] = {}
        self.varied: dict[tuple[str, int], tuple[array, int]] = {}

    def merge(self, word: str, skips: int = 0) -> tuple[array, int]:
        """Token ids of one word and the number of its candidates; bit i of ``skips`` tells whether the i-th is skipped."""
        parts, n = self.merge_short(word, skips) if len(word) <= SHORT_WORD else self.merge_long(word, skips)
        ids, found = self.vocabulary.ids, array("i")
        for part in parts:
            if (i := ids.get(part)) is not None:
                found.append(i)
            else:
                found.extend(self.vocabulary.byte_ids[b] for b in part.encode("utf-8", "surrogatepass"))
        return found, n

    def merge_short(self, word: str, skips: int) -> tuple[list[str], int]:
        """The pieces of a word and the number of candidates; the agenda is a plain list, which is fastest for few candidates."""
        rank, n = self.vocabulary.ranks.get, 0
        parts = list(word)
        agenda = [rank(left + right, DONE) for left, right in zip(parts, parts[1:])]
        while agenda and (best := min(agenda)) != DONE:
            i = agenda.index(best)
            n += 1
            if skips >> n - 1 & 1:
                agenda[i] = DONE
                continue
            parts[i] = joined = parts[i] + parts[i + 1]
            del parts[i + 1], agenda[i]
            if i < len(agenda):
                agenda[i] = rank(joined + parts[i + 1], DONE)
            if i:
                agenda[i - 1] = rank(parts[i - 1] + joined, DONE)
        return parts, n

    def merge_long(self, word: str, skips: int) -> tuple[list[str], int]:
        """The same as ``merge_short`` gives, with a heap as agenda, for words of any length."""
        ranks, candidates = self.vocabulary.ranks, 0
        skipped = bin(skips)[:1:-1]
        parts = list(word)
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(ranks[pair], i, i + 1, pair) for i in range(n - 1) if (pair := word[i : i + 2]) in ranks]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if not parts[right] or parts[left] + parts[right] != pair:
                continue  # one side has been merged meanwhile
            candidates += 1
            if skipped[candidates - 1 : candidates] == "1":
                continue
            parts[left] = pair
            parts[right] = ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if (rank := ranks.get(joined := pair + parts[following])) is not None:
                    heappush(agenda, (rank, left, following, joined))
            if (previous := before[left]) >= 0 and (rank := ranks.get(joined := parts[previous] + pair)) is not None:
                heappush(agenda, (rank, previous, left, joined))
        return [part for part in parts if part], candidates

    def cached(self, word: str, skips: int) -> tuple[array, int]:
        cache, key, size = (self.varied, (word, skips), CACHED_VARIANTS) if skips else (self.whole, word, CACHED_WORDS)
        found = cache.get(key)
        if found is None:
            if len(cache) >= size:
                cache.clear()
            found = cache[key] = self.merge(word, skips)
        return found

    def vary(self, word: str, ahead: float, gap: Callable[[], float]) -> tuple[array, float]:
        """Token ids of a word whose next skipped candidate is ``ahead`` places on, and how far on the one after the word is."""
        if len(word) <= CACHED_LENGTH:
            skips = 0
            ids, n = self.cached(word, 0)
            while ahead < n:
                skips |= 1 << ahead
                ahead += 1 + gap()
                ids, n = self.cached(word, skips)
            return ids, ahead - n
        # every merge brings up two new candidates at most
        if ahead == math.inf:
            return self.merge(word)[0], ahead
        places, bits = [ahead], bytearray(3 * len(word) // 8 + 1)
        while places[-1] < 3 * len(word):
            bits[places[-1] >> 3] |= 1 << (places[-1] & 7)
            places.append(places[-1] + 1 + gap())
        ids, n = self.merge(word, int.from_bytes(bits, "little"))
        return ids, next(p for p in places if p >= n) - n

    def encode(self, text: str, doc_id: int | None = None) -> array:
        out = array("i")
        if not text:
            return out
        ahead, gap = math.inf, None
        if self.dropout:
            key = xxhash.xxh64_intdigest(f"{self.seed} {doc_id}")
            key = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), key)
            gap = skipped_candidates(key, self.dropout, min(len(text) + 64, 1 << 16)).__next__
            ahead = gap()
        known = self.whole.get
        # the blank sign itself may occur in a text: it is written as bytes, to tell it from a blank
        for number, plain in enumerate(text.split(BLANK)):
            if number:
                out.extend(self.vocabulary.byte_ids[b] for b in BLANK.encode())
            plain = plain.replace(" ", BLANK)
            for word in self.words.findall(plain if number else BLANK + plain):
                found = known(word)
                if found and found[1] <= ahead:
                    out += found[0]
                    ahead -= found[1]
                else:
                    ids, ahead = self.vary(word, ahead, gap)
                    out += ids
        return out


def decode(vocabulary: Vocabulary, tokens: list[int] | array) -> str:
    output = vocabulary.output
    return b"".join([output[t] for t in tokens])[1:].decode("utf-8", "surrogatepass")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, tokens, n_tokens, lossless.

    ``lossless`` says whether the decoded tokens equal the text.  Dropout is drawn
    anew for each occurrence of a word, by doc_id, text and place; another seed
    gives other segmentations.  Without dropout the tokens are those of the model's own
    library.  Empty and null texts have no tokens.  Every row is returned.
    """

    ship_by_value(sys.modules[__name__])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, dropout, seed)
        for batch in (b.slice(start, ROWS_AT_ONCE) for b in batches for start in range(0, b.num_rows, ROWS_AT_ONCE)):
            flat, ends, same = array("i"), array("i", [0]), []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                tokens = encoder.encode(text, doc_id)
                same.append(decode(vocabulary, tokens) == text)
                flat += tokens
                ends.append(len(flat))
            offsets = pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)])
            values = pa.Array.from_buffers(pa.int32(), len(flat), [None, pa.py_buffer(flat)])
            tokens = pa.ListArray.from_arrays(offsets, values)
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens, pa.array(same, pa.bool_())], ["doc_id", "tokens", "lossless"])

    tokens = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    tokens = tokens.mapInArrow(run, "doc_id long, tokens array<int>, lossless boolean")
    return tokens.select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), "lossless")


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rows (doc_id, tokens) -> (doc_id, text).  Null tokens give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(vocabulary, t or []) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, text string")
