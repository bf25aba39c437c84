"""Rating profile jobs: counts, ranges, distributions and top-k listings.

These describe the training ratings (or the base rows) the way the
analysis charts and tables do.  Every one is an aggregate that Spark
combines map-side; the few steps that look at a whole result (ranks over
rating values, a quantile of per-item counts) run on tables bounded by the
number of distinct rating values or distinct counts, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.ratings import count_share_label, epoch_date
from plover.functions.titles import bare_name, genre_tokens
from plover.operators.genres import with_genre_indicators
from plover.operators.indexing import dense_index
from plover.operators.sketches import distinct_per_key, heavy_keys, quartiles_per_key
from plover.plans.context import base_rows, holdout, train_rows
from plover.session import warehouse_root
from plover.sources.sinks import replace_and_read
from plover.sources.tables import read_ratings

MIN_SUPPORT = 30
TOP_K = 10


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return train_rows(spark, folder)


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest user id, item id and rating among training rows."""
    t = _train(spark, folder)
    cols = ["user_id", "item_id", "rating"]
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    wide = t.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__min`, `{c}__max`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, min_value, max_value)")


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users, items, titles, names, genre strings and single genres.

    All measures are tagged into one (measure, value) stream and de-duplicated
    in a single aggregate; single genres are read from the distinct genre
    strings so that no rating row is exploded.
    """
    t = _train(spark, folder)
    tagged = t.select(
        F.explode(
            F.array(
                F.struct(F.lit("users").alias("measure"), F.col("user_id").cast("string").alias("value")),
                F.struct(F.lit("items").alias("measure"), F.col("item_id").cast("string").alias("value")),
                F.struct(F.lit("titles").alias("measure"), F.col("title").alias("value")),
                F.struct(F.lit("names").alias("measure"), bare_name("title").alias("value")),
                F.struct(F.lit("genre_strings").alias("measure"), F.col("genres").alias("value")),
            )
        ).alias("m")
    ).select("m.measure", "m.value")
    distinct = tagged.distinct()
    genres = (
        distinct.where(F.col("measure") == "genre_strings")
        .select(F.lit("genres").alias("measure"), F.explode(genre_tokens("value")).alias("value"))
        .distinct()
    )
    both = distinct.unionByName(genres)
    return both.groupBy("measure").agg(F.count(F.lit(1)).alias("n_distinct"))


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and mean rating of all, training and test rows."""
    h = holdout(spark, folder)
    test = F.col("is_test")
    wide = h.agg(
        F.count(F.lit(1)).alias("base_n"),
        F.avg("rating").alias("base_m"),
        F.count(F.when(~test, 1)).alias("train_n"),
        F.avg(F.when(~test, F.col("rating"))).alias("train_m"),
        F.count(F.when(test, 1)).alias("test_n"),
        F.avg(F.when(test, F.col("rating"))).alias("test_m"),
    )
    return wide.selectExpr(
        "stack(3, 'base', base_n, base_m, 'train', train_n, train_m, 'test', test_n, test_m) as (scope, n_rows, mean_rating)"
    )


def ratings_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per item and per user, plain and rounded half to even."""
    t = _train(spark, folder)
    per = []
    for key in ["item_id", "user_id"]:
        per.append(
            t.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count(F.lit(1)).alias("n_keys"), F.sum("n").alias("n_rows"))
            .select(F.lit(key).alias("key_name"), "n_keys", "n_rows")
        )
    both = per[0].unionByName(per[1])
    per_key = F.col("n_rows") / F.col("n_keys")
    return both.select("key_name", "n_keys", "n_rows", per_key.alias("per_key"), F.bround(per_key, 0).cast("long").alias("per_key_rounded"))


def _item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """(item_id, title, n_ratings, mean_rating) over training rows."""
    return (
        _train(spark, folder)
        .groupBy("item_id")
        .agg(F.first("title").alias("title"), F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )


def item_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of training ratings per item, with its title."""
    return _item_stats(spark, folder).select("item_id", "title", "n_ratings", "mean_rating")


def user_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of training ratings per user."""
    return _train(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def first_item_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per film name: its smallest item id, that item's genres, and how many items share the name."""
    items = _train(spark, folder).select("item_id", "title", "genres").distinct()
    per_name = items.groupBy(bare_name("title").alias("name")).agg(
        F.min(F.struct("item_id", "genres")).alias("first"), F.count(F.lit(1)).alias("n_items")
    )
    return per_name.select("name", "first.item_id", "first.genres", "n_items")


def _rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(rating, n, share) per occurring rating value; at most ten rows."""
    counts = _train(spark, folder).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def most_frequent_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent training rating value or values, with their share."""
    c = _rating_counts(spark, folder)
    top = c.withColumn("_top", F.max("n").over(Window.partitionBy()))
    return top.where(F.col("n") == F.col("_top")).select("rating", "n", "share")


def least_frequent_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The least frequent occurring training rating value or values, with their share."""
    c = _rating_counts(spark, folder)
    low = c.withColumn("_low", F.min("n").over(Window.partitionBy()))
    return low.where(F.col("n") == F.col("_low")).select("rating", "n", "share")


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count, share and printed label of each training rating value."""
    c = _rating_counts(spark, folder)
    return c.select("rating", "n", "share", count_share_label(F.col("n"), F.col("share")).alias("label"))


def _item_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _train(spark, folder).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def rating_count_range(spark: SparkSession, folder: str) -> DataFrame:
    """Largest and smallest ratings per item, items with ratings, and items rated once."""
    return _item_counts(spark, folder).agg(
        F.max("n").alias("max_ratings"),
        F.min("n").alias("min_ratings"),
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(F.col("n") == 1, 1)).alias("rated_once"),
    )


def items_rated_once(spark: SparkSession, folder: str) -> DataFrame:
    """Items with exactly one training rating, with that rating."""
    per_item = _train(spark, folder).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("title", "user_id", "rating")).alias("row")
    )
    return per_item.where(F.col("n") == 1).select("item_id", "row.title", "row.user_id", "row.rating")


def frequency_of_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Items per rating count; the table has one row per distinct count, so the mean is a small window."""
    freq = _item_counts(spark, folder).groupBy(F.col("n").alias("n_ratings")).agg(F.count(F.lit(1)).alias("n_items"))
    everything = Window.partitionBy()
    mean = F.sum(F.col("n_ratings") * F.col("n_items")).over(everything) / F.sum("n_items").over(everything)
    return freq.select("n_ratings", "n_items", mean.alias("mean_ratings"))


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct single genres and genre strings; tokens are read from the few distinct strings."""
    strings = _train(spark, folder).select("genres").distinct()
    expanded = strings.select("genres", F.explode(genre_tokens("genres")).alias("genre"))
    return expanded.agg(
        F.count_distinct("genre").alias("n_genres"), F.count_distinct("genres").alias("n_genre_strings")
    )


def genre_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct film names per genre, each name taking the genres of its smallest item id."""
    names = first_item_per_title(spark, folder)
    pairs = names.select(F.explode(genre_tokens("genres")).alias("genre"))
    counts = pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("n_titles"))
    share = F.col("n_titles") / F.sum("n_titles").over(Window.partitionBy())
    ranked = counts.withColumn("share", share).withColumn(
        "rank", F.row_number().over(Window.orderBy("n_titles", "genre")).cast("int")
    )
    return ranked.select("genre", "n_titles", "share", "rank", count_share_label(F.col("n_titles"), F.col("share")).alias("label"))


def least_rated_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """The lower quartile of ratings per item and the number of items at or below it."""
    counts = _item_counts(spark, folder)
    cutoff = counts.agg(F.percentile("n", 0.25)).first()[0]
    return counts.agg(
        F.lit(cutoff).cast("double").alias("cutoff"), F.count(F.when(F.col("n") <= F.lit(cutoff), 1)).alias("n_items")
    )


def _top_items(spark: SparkSession, folder: str, order: list, min_support: int | None = None) -> DataFrame:
    stats = _item_stats(spark, folder)
    if min_support is not None:
        stats = stats.where(F.col("n_ratings") > min_support)
    top = stats.orderBy(*order).limit(TOP_K)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "item_id", "title", "n_ratings", "mean_rating"
    )


def most_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items with the most training ratings."""
    return _top_items(spark, folder, [F.desc("n_ratings"), F.asc("item_id")])


def least_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items with the fewest training ratings."""
    return _top_items(spark, folder, [F.asc("n_ratings"), F.desc("item_id")])


def best_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items with the highest mean training rating."""
    return _top_items(spark, folder, [F.desc("mean_rating"), F.asc("item_id")])


def best_rated_supported(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best mean ratings among items with more than 30 ratings."""
    return _top_items(spark, folder, [F.desc("mean_rating"), F.asc("item_id")], MIN_SUPPORT)


def worst_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items with the lowest mean training rating."""
    return _top_items(spark, folder, [F.asc("mean_rating"), F.desc("item_id")])


def worst_rated_supported(spark: SparkSession, folder: str) -> DataFrame:
    """The ten worst mean ratings among items with more than 30 ratings."""
    return _top_items(spark, folder, [F.asc("mean_rating"), F.desc("item_id")], MIN_SUPPORT)


def rating_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of the first and last base rating and the days between them."""
    span = base_rows(spark, folder).agg(epoch_date(F.min("ts")).alias("first_date"), epoch_date(F.max("ts")).alias("last_date"))
    return span.select("first_date", "last_date", F.datediff("last_date", "first_date").cast("int").alias("n_days"))


def ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of base ratings per rating year and per release year."""
    base = base_rows(spark, folder)
    tagged = base.select(
        "rating",
        F.explode(
            F.array(
                F.struct(F.lit("rating").alias("year_kind"), F.col("rating_year").alias("year")),
                F.struct(F.lit("release").alias("year_kind"), F.col("release_year").alias("year")),
            )
        ).alias("y"),
    )
    return tagged.groupBy("y.year_kind", "y.year").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def interaction_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Training ratings with dense 32-bit user and item indices for factorization."""
    t = _train(spark, folder).select("user_id", "item_id", "rating")
    users = dense_index(t, "user_id", "user_index")
    items = dense_index(t, "item_id", "item_index")
    return t.join(users, "user_id").join(items, "item_id").select("user_id", "item_id", "user_index", "item_index", "rating")


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per item over delivered ratings that have a rating, repeats included."""
    rows = read_ratings(spark, folder).where(F.col("rating").isNotNull())
    return distinct_per_key(rows, "item_id", "user_id", "n_raters")


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated rating quartiles of each item with more than 30 base rows."""
    return quartiles_per_key(base_rows(spark, folder), "item_id", "rating", MIN_SUPPORT)


HEAVY_SHARE = 0.01


def approx_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items holding at least 1 % of all delivered rating rows, with their row counts."""
    return heavy_keys(read_ratings(spark, folder), "item_id", HEAVY_SHARE)


def genre_indicator_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Base rows widened with one 0/1 column per genre found in the base rows."""
    return with_genre_indicators(base_rows(spark, folder))


# The listing and chart tables written by publish_profile_tables, by query name.
PROFILE_TABLES = {
    "item_rating_profile": item_rating_profile,
    "user_rating_profile": user_rating_profile,
    "rating_histogram": rating_histogram,
    "frequency_of_frequencies": frequency_of_frequencies,
    "genre_distribution": genre_distribution,
    "most_rated_items": most_rated_items,
    "least_rated_items": least_rated_items,
    "best_rated_supported": best_rated_supported,
    "worst_rated_supported": worst_rated_supported,
}


def publish_profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write each profile listing or chart table under its name; list what was written.

    Each table takes the place of the last run's and is counted as read back, so
    the listing reports what a reader of the folder sees.
    """
    root = warehouse_root(spark).rstrip("/") + "/profile"
    written = []
    for name, job in PROFILE_TABLES.items():
        stored = replace_and_read(job(spark, folder), root, name)
        written.append(stored.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")))
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out
