"""The rating base table: delivered ratings joined to the catalog and cleaned.

Rules:
- a rating row must have user, item and timestamp and one of the allowed star
  values; its film must be in the catalog with a title and a genre string;
- exact repeats count once, and for a (user, item) pair the latest timestamp
  wins, the higher rating on a tie.

The pair reduction is an aggregate.  Since
nearly all pairs are rated once, combining them before the shuffle would only
sort and spill them, so the plain rows are shuffled, once.  They are dealt by
item and a slice of the users: an item's rows lie together, which keeps stored
tables small, and a hot item is still spread over many tasks.  The reduction
runs before the catalog join, which is equivalent because every film attribute
is fixed per item, and shrinks the join input.  The join itself is left to
the optimizer: a small catalog is broadcast by AQE at run time, a large one
is sort-merged with skew splitting for hot items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.ratings import epoch_year, is_valid_rating
from plover.functions.titles import release_year

BASE_COLUMNS = ["user_id", "item_id", "rating", "ts", "title", "genres", "release_year", "rating_year"]


# Slices of users that the rows of one item are dealt by.
USER_SLICES = 16


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows that pass the row checks (no nulls, allowed star value)."""
    return ratings.where(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("ts").isNotNull()
        & is_valid_rating(F.col("rating"))
    )


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id) of clean ratings: latest ts, higher rating on a tie.

    Time and half stars are compared as one number, time first, which a hash
    aggregate can hold; a struct of both would have all rows sorted.  Any time
    that has a calendar date leaves the four bits for the half stars free.
    """
    dealt = ratings.withColumn("_slice", F.pmod("user_id", F.lit(USER_SLICES))).repartition("item_id", "_slice")
    packed = F.shiftleft("ts", 4) + (F.col("rating") * 2).cast("long")
    last = dealt.groupBy("item_id", "_slice", "user_id").agg(F.max(packed).alias("last"))
    rating = F.col("last").bitwiseAND(F.lit(15)) / 2
    return last.select("user_id", "item_id", rating.alias("rating"), F.shiftright("last", 4).alias("ts"))


def complete_films(films: DataFrame) -> DataFrame:
    """Catalog entries usable as rating attributes: title and genres present."""
    return films.where(F.col("title").isNotNull() & F.col("genres").isNotNull()).select("item_id", "title", "genres")


def build_base_rows(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """One clean row per (user_id, item_id) with title, genres, release and rating year."""
    pairs = latest_per_pair(clean_ratings(ratings))
    # the year is read from each title once, not for every rating
    catalog = complete_films(films).withColumn("release_year", release_year(F.col("title")))
    joined = pairs.join(catalog, "item_id", "inner")
    return joined.select(
        "user_id",
        "item_id",
        "rating",
        "ts",
        "title",
        "genres",
        "release_year",
        epoch_year(F.col("ts")).alias("rating_year"),
    )
