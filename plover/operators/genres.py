"""One 0/1 predictor column per genre.

The vocabulary is read from the distinct genre strings of the input, a
table bounded by the number of genre combinations rather than by the
number of rows; only its distinct tokens reach the driver, where they
become column expressions.  The widening itself is one narrow projection.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.titles import genre_tokens


def genre_vocabulary(df: DataFrame, genres_col: str = "genres") -> list[str]:
    """Distinct genre tokens in sorted order."""
    strings = df.select(genres_col).where(F.col(genres_col).isNotNull()).distinct()
    tokens = strings.select(F.explode(genre_tokens(genres_col)).alias("g")).distinct()
    return sorted(r["g"] for r in tokens.collect())


def indicator_name(genre: str, taken: set[str]) -> str:
    """``genre_<token>``: lower case, runs of other characters become one '_'; repeats get a number."""
    stem = re.sub(r"[^0-9a-z]+", "_", genre.lower()).strip("_") or "blank"
    name, k = f"genre_{stem}", 2
    while name in taken:
        name, k = f"genre_{stem}_{k}", k + 1
    taken.add(name)
    return name


def with_genre_indicators(df: DataFrame, genres_col: str = "genres", vocabulary: list[str] | None = None) -> DataFrame:
    """df with one int column per genre: 1 when the row's genres contain it, else 0."""
    vocab = genre_vocabulary(df, genres_col) if vocabulary is None else vocabulary
    tokens = genre_tokens(genres_col)
    taken: set[str] = set(df.columns)
    cols = [
        F.coalesce(F.array_contains(tokens, F.lit(g)), F.lit(False)).cast("int").alias(indicator_name(g, taken))
        for g in vocab
    ]
    return df.select("*", *cols)
