"""Identifiers of token windows, computed for whole batches of documents at once.

A window is a fixed number of consecutive tokens of one document.  The corpus
holds as many windows as tokens, far too many to shuffle, so they travel in
runs: neighbouring windows that share their minimizer, the short token sequence
inside them with the smallest identifier.  Equal windows have equal minimizers,
so they can only be found under the same one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_TOKENS = 1 << 18
POSITION_BITS = 20
MAX_PIECE = (1 << POSITION_BITS) - CHUNK_TOKENS

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
SHIFT = np.uint64(31)


@dataclass(frozen=True)
class Windows:
    """What a window is: tokens per window, tokens per minimizer, and how texts become tokens.

    ``start`` turns a token array into identifiers of ``start_size`` tokens each.
    """

    size: int
    minimizer: int
    tokens: Callable[[str | None], np.ndarray]
    start: Callable[[np.ndarray], np.ndarray] = lambda x: x
    start_size: int = 1


def pair_ids(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifier of a sequence from the identifiers of two parts that cover it."""
    out = a * FACTORS[:1]
    out ^= out >> SHIFT
    out += b
    out *= FACTORS[1:]
    out ^= out >> SHIFT
    return out


def refine(ids: np.ndarray, have: int, want: int) -> np.ndarray:
    """Identifiers of ``want`` tokens at every position from those of ``have`` tokens.

    Each step pairs the identifier at a position with the one at a later offset,
    and the next step uses the result.
    """
    while have < want:
        step = min(have, want - have)
        ids = pair_ids(ids[: max(0, len(ids) - step)], ids[step:])
        have += step
    return ids


def refine_at(ids: np.ndarray, have: int, want: int, at: np.ndarray) -> np.ndarray:
    """As ``refine``, for some positions only."""
    if have == want:
        return ids[at]
    part = have
    while 2 * part < want:
        part *= 2
    return pair_ids(refine_at(ids, have, part, at), refine_at(ids, have, part, at + (want - part)))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def _pieces(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[list[tuple[int | None, int, np.ndarray]]]:
    """Lists of (doc_id, offset, tokens) of bounded size; long documents come in overlapping pieces."""
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            tokens = windows.tokens(text.as_py())
            step = MAX_PIECE - windows.size + 1
            for at in range(0, max(0, len(tokens) - windows.size + 1), step):
                held.append((doc_id, at, tokens[at : at + MAX_PIECE]))
                size += len(held[-1][2])
                if size >= CHUNK_TOKENS:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _starts_valid(lengths: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    step = np.zeros(int(lengths.sum()) + 1, np.int64)
    step[firsts] += 1
    np.add.at(step, firsts + lengths - size + 1, -1)
    return np.cumsum(step)[: len(step) - size] > 0


def window_runs(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, text) -> runs of windows: bucket (their minimizer), run (their joint content), doc_id, at, n."""
    names = ["bucket", "run", "doc_id", "at", "n"]
    low = np.uint64((1 << POSITION_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _pieces(batches, windows):
            lengths = np.array([len(p[2]) for p in pieces])
            firsts = np.cumsum(lengths) - lengths
            ids = refine(windows.start(np.concatenate([p[2] for p in pieces])), windows.start_size, windows.minimizer)
            order = (ids & ~low) | np.arange(len(ids), dtype=np.uint64)
            least = (sliding_min(order, windows.size - windows.minimizer + 1) & low).astype(np.int64)
            valid = _starts_valid(lengths, firsts, windows.size)
            turn = least[1:] != least[:-1]
            first = np.flatnonzero(valid & np.r_[True, turn | ~valid[:-1]])
            last = np.flatnonzero(valid & np.r_[turn | ~valid[1:], True])
            whole = pair_ids(*(refine_at(ids, windows.minimizer, windows.size, at) for at in (first, last)))
            whole = pair_ids(whole, (last - first).astype(np.uint64))
            piece = np.searchsorted(firsts, first, "right") - 1
            offset = np.array([p[1] for p in pieces])
            doc_ids = pa.array([p[0] for p in pieces], pa.int64()).take(pa.array(piece))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[least[first]].view(np.int64)),
                    pa.array(whole.view(np.int64)),
                    doc_ids,
                    pa.array((first - firsts[piece] + offset[piece]).astype(np.int32)),
                    pa.array((last - first + 1).astype(np.int32)),
                ],
                names,
            )

    return run


RUNS_SCHEMA = "bucket long, run long, doc_id long, at int, n int"


def single_windows(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, text, runs) -> every window of the runs: bucket, window, doc_id, at, known.

    ``runs`` lists structs (at, n, bucket, known).
    """
    names = ["bucket", "window", "doc_id", "at", "known"]

    def expand(doc_id: int, tokens: np.ndarray, runs: list[dict]) -> list[np.ndarray]:
        at, n, bucket, known = (np.array([r[k] for r in runs]) for k in ("at", "n", "bucket", "known"))
        ids = windows.start(np.concatenate([tokens[a : a + c + windows.size - 1] for a, c in zip(at, n, strict=True)]))
        ids = refine(ids, windows.start_size, windows.size)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        there = np.repeat(np.cumsum(n + windows.size - 1) - n - windows.size + 1, n) + inside
        at = (np.repeat(at, n) + inside).astype(np.int32)
        return [np.repeat(bucket, n), ids[there].view(np.int64), np.full(len(at), doc_id), at, np.repeat(known, n)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                held.append(expand(doc_id, windows.tokens(text.as_py()), runs.as_py()))
                size += len(held[-1][0])
                if size >= CHUNK_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], names)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], names)

    return run


SINGLE_SCHEMA = "bucket long, window long, doc_id long, at int, known boolean"


def covered(n_tokens: int, at: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """Marks the tokens covered by runs of windows."""
    step = np.zeros(n_tokens + 1, np.int64)
    np.add.at(step, at, 1)
    np.add.at(step, at + n + size - 1, -1)
    return np.cumsum(step[:-1]) > 0
