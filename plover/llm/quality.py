"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table from value bins to log-odds.  The
tables are learned by cyclic boosting: feature after feature, again and again, a
tree of few leaves is fitted to what is still unexplained and added to that
feature's table at a low rate.  Then the pairs of features that explain most of
the rest get tables of two dimensions in the same way.  A text's score is the
sum of its table entries, so every score can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_DOCS = 40_000
BINS = 32
ROUNDS = 150
PAIR_ROUNDS = 40
PAIRS = 6
RATE = 0.15
MIN_WEIGHT = 1.0

FEATURES = [
    "log_words",
    "word_length",
    "distinct_words",
    "repeated_neighbours",
    "upper_share",
    "digit_share",
    "stop_share",
    "exclaim_share",
    "symbol_share",
    "table_share",
    "line_length",
    "upper_words",
]
# Byte classes: 0 other, 1 A-Z, 2 digit, 3 sentence mark, 4 ! or ?, 5 symbol, 6 bar or tab, 7 line end.
CLASSES = np.zeros(256, np.uint8)
for _number, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#$%&*+<=>@[\\]^_`{}~/", b"|\t", b"\n"), 1):
    CLASSES[list(_members)] = _number


def features(text: str | None) -> list[float]:
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    words = text.split()
    n, size = max(1, len(words)), max(1, len(data))
    of = np.bincount(CLASSES[data], minlength=8) / size
    distinct = set(words)
    return [
        float(np.log1p(len(words))),
        size / n,
        len(distinct) / n**0.9,
        sum(map(eq, words, words[1:])) / n,
        of[1],
        of[2],
        of[3],
        of[4],
        of[5],
        of[6],
        float(np.log1p(size / (1 + of[7] * size))),
        sum(map(str.isupper, words)) / n,
    ]


@dataclass
class AdditiveModel:
    """Bin edges and tables: one per feature, and one per pair of features."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T, strict=True)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Edges at even shares of the distinct values' counts, so that a frequent value like 0 has a bin of its own."""
    values = np.unique(column)
    if len(values) > bins:
        rest = column[column > values[0]]
        values = np.unique(np.r_[values[0], np.quantile(rest, np.linspace(0, 1, bins - 1))])
    return (values[1:] + values[:-1]) / 2


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return np.where(h >= MIN_WEIGHT, g * g / (h + 1), -np.inf)


def _tree(g: np.ndarray, h: np.ndarray, splits: int = 2) -> np.ndarray:
    """Leaf value per bin of the best tree with up to ``splits`` splits, from sums of gradient and weight."""
    cuts = [0, len(g)]
    for _ in range(splits):
        best = (1e-6, None)
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            if hi - lo > 1:
                left_g, left_h = np.cumsum(g[lo:hi])[:-1], np.cumsum(h[lo:hi])[:-1]
                all_g, all_h = g[lo:hi].sum(), h[lo:hi].sum()
                gain = _gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h) - all_g**2 / (all_h + 1)
                if gain.max() > best[0]:
                    best = (gain.max(), lo + 1 + int(gain.argmax()))
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(g))
    for lo, hi in zip(cuts, cuts[1:], strict=False):
        out[lo:hi] = g[lo:hi].sum() / (h[lo:hi].sum() + 1)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a two-way table into four quadrants."""
    sums = [np.cumsum(np.cumsum(x, 0), 1) for x in (g, h)]
    parts = []
    for c in sums:
        a = c[:-1, :-1]
        parts.append([a, c[:-1, -1:] - a, c[-1:, :-1] - a, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + a])
    gain = sum(np.where(q >= MIN_WEIGHT, p * p / (q + 1), 0) for p, q in zip(*parts, strict=True))
    if not gain.size:
        return 0.0, np.zeros_like(g)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    out = np.zeros_like(g)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for columns in (slice(0, j + 1), slice(j + 1, None)):
            if h[rows, columns].sum() >= MIN_WEIGHT:
                out[rows, columns] = g[rows, columns].sum() / (h[rows, columns].sum() + 1)
    return float(gain[i, j]), out


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from rows of features and labels 0 or 1; without rows every score is 0.5."""
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [_edges(c, BINS) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], [], [])
    if not len(y):
        return model
    bins = model.bins(x)
    total = np.full(len(y), model.base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j, table in enumerate(model.tables):
            g, h = (np.bincount(bins[:, j], v, len(table)) for v in unexplained())
            step = RATE * _tree(g, h)
            table += step
            total += step[bins[:, j]]

    def sums(i: int, j: int) -> list[np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell = bins[:, i] * shape[1] + bins[:, j]
        return [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in unexplained()]

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -_pair_tree(*sums(*p))[0])
    model.pairs = ranked[:PAIRS]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            step = RATE * _pair_tree(*sums(i, j))[1]
            table += step
            total += step[bins[:, i], bins[:, j]]
    return model


def text_features(docs: DataFrame, *also: str) -> DataFrame:
    """(doc_id, also..., x): the features of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([features(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], x], [*batch.schema.names[1:], "x"])

    rows = docs.select("text", "doc_id", *also)
    kinds = ", ".join(f"{c} {t}" for c, t in rows.dtypes[1:])
    return rows.mapInArrow(run, f"{kinds}, x array<double>")


def train_quality_model(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> AdditiveModel:
    """Fit the model on (doc_id, text, quality).

    At most about ``max_docs`` rows, drawn by hash of doc_id, are used; their
    features, a hundred bytes a row, are fitted on the driver.  Rows without a
    label are ignored.
    """
    labelled = labelled.where("quality is not null")
    share = min(1.0, max_docs / max(1, labelled.select("doc_id").count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = text_features(labelled.where(drawn), "quality").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    x = np.array([r["x"] for r in rows]).reshape(-1, len(FEATURES))
    return fit(x, np.array([float(r["quality"]) for r in rows]))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is better).

    Null texts score as empty ones.  Every row is returned, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch.column(1)]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double"
    )
