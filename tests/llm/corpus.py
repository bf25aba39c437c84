"""Small invented corpora for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = ["fp", "node", "shard", "bucket", "run", "digest", "hash", "item", "words", "at", "n", "spans", "score", "root"]


def invented_texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Texts with exact copies, near copies and shared passages, a long one, and empty and null ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(150)]

    def words(k: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(k)]

    shared = " ".join(words(45))
    texts: list[str | None] = [None, "", "   \n", "one", "one two three", shared, "12 34 !?", "aa " * 300, "To\tTo\n" * 80]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.2:
            texts.append(rng.choice(texts))
        elif kind < 0.45:
            near = (rng.choice(texts) or "x").split(" ")
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near))
        elif kind < 0.7:
            texts.append(" ".join(words(rng.randint(0, 60))) + "\n" + shared + "  " + " ".join(words(rng.randint(0, 60))))
        else:
            texts.append(" ".join(words(rng.randint(1, 200))).upper() if kind > 0.95 else " ".join(words(rng.randint(1, 200))))
    texts.append(" ".join(words(20_000)) + " " + shared)
    return texts


def documents(spark, texts: list[str | None], first_id: int = 0):
    """A documents table with some columns that clash with names inside the operators."""
    from pyspark.sql import functions as F

    rows = [(first_id + i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return docs.withColumns({c: F.lit("x") for c in CLASHING})
