"""Additive effect models of ratings.

An effect model predicts ``mu + sum_k b_k(row[k])`` where ``mu`` is the mean
training rating and, for each chosen key k,

    b_k(v) = sum(rating - mu over training rows with k = v) / (count + lambda)

Every effect is measured against ``mu`` alone (not against other effects),
a value unseen in training contributes 0, and predictions are not clipped.

The per-key (residual sum, count) pairs are the sufficient statistics of all
of these models: one aggregate per key, combined map-side, so a hot item or
a very active user never gathers its rows in one task.  Scoring joins the
small-per-key effect tables to the test rows; join strategy is left to AQE.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.titles import genre_tokens


def mean_rating(train: DataFrame, rating_col: str = "rating") -> float:
    """The global training mean (one scalar reaches the driver)."""
    value = train.agg(F.avg(rating_col)).first()[0]
    return float(value) if value is not None else 0.0


def residual_stats(train: DataFrame, key: str, mu: float, rating_col: str = "rating") -> DataFrame:
    """(key, residual_sum, n): sum of rating - mu and row count per key value."""
    return train.groupBy(key).agg(
        F.sum(F.col(rating_col) - F.lit(mu)).alias("residual_sum"),
        F.count(F.lit(1)).alias("n"),
    )


def effect_table(train: DataFrame, key: str, mu: float, shrinkage: float = 0.0, name: str | None = None) -> DataFrame:
    """(key, b): the shrunken mean residual per key value."""
    name = name or f"b_{key}"
    stats = residual_stats(train, key, mu)
    return stats.select(key, (F.col("residual_sum") / (F.col("n") + F.lit(float(shrinkage)))).alias(name))


# Keys that may be null in a rating row; the ids of users and items never are.
NULLABLE_KEYS = {"genres", "genre", "release_year", "rating_year"}


def attach(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Left-join the one row that ``facts`` has for each key; a null key matches a null key.

    Ids join on plain equality, so that rows which are already partitioned by the
    id need no further shuffle.
    """
    if key not in NULLABLE_KEYS:
        return rows.join(facts, key, "left")
    facts = facts.withColumnRenamed(key, "_fact_key")
    return rows.join(facts, rows[key].eqNullSafe(facts["_fact_key"]), "left").drop("_fact_key")


def attach_effect(rows: DataFrame, effects: DataFrame, key: str, name: str) -> DataFrame:
    """Attach one effect column; unseen values give 0."""
    return attach(rows, effects, key).withColumn(name, F.coalesce(F.col(name), F.lit(0.0)))


def predict_additive(
    train: DataFrame,
    test: DataFrame,
    keys: list[str],
    mu: float | None = None,
    shrinkage: float | dict[str, float] = 0.0,
    out_cols: list[str] | None = None,
) -> DataFrame:
    """Test rows with ``prediction = mu + sum of b_k`` over the given keys."""
    mu = mean_rating(train) if mu is None else mu
    rows = test
    names = []
    for key in keys:
        lam = shrinkage.get(key, 0.0) if isinstance(shrinkage, dict) else shrinkage
        name = f"b_{key}"
        rows = attach_effect(rows, effect_table(train, key, mu, lam, name), key, name)
        names.append(name)
    pred = reduce(lambda acc, n: acc + F.col(n), names, F.lit(mu))
    out = rows.withColumn("prediction", pred)
    cols = out_cols or ["user_id", "item_id", "rating"]
    return out.select(*cols, "prediction")


MODEL_KEYS = {
    "global_mean": [],
    "user": ["user_id"],
    "item": ["item_id"],
    "genres": ["genres"],
    "release_year": ["release_year"],
    "rating_year": ["rating_year"],
    "all_effects": ["item_id", "user_id", "genres", "release_year", "rating_year"],
    "item_user_genres": ["item_id", "user_id", "genres"],
    "item_user": ["item_id", "user_id"],
}
SHRUNKEN = "item_user_regularized"
SINGLE_GENRE = "single_genre"


def predict_side_by_side(
    train: DataFrame, test: DataFrame, mu: float, models: list[str], shrinkage: float = 0.0, kept: tuple[str, ...] = ("user_id", "item_id", "rating")
) -> DataFrame:
    """The ``kept`` columns of the test rows and one prediction column for each of ``models`` (``MODEL_KEYS`` or ``SHRUNKEN``).

    Each key's statistics are joined once and serve all models that use the key.
    """
    used = {m: MODEL_KEYS["item_user"] if m == SHRUNKEN else MODEL_KEYS[m] for m in models}
    rows = test
    for key in sorted({k for keys in used.values() for k in keys}):
        stats = residual_stats(train, key, mu).withColumnsRenamed({"residual_sum": f"s_{key}", "n": f"n_{key}"})
        rows = attach(rows, stats, key)

    def prediction(model: str) -> Column:
        lam = F.lit(float(shrinkage if model == SHRUNKEN else 0.0))
        effects = [F.coalesce(F.col(f"s_{k}") / (F.col(f"n_{k}") + lam), F.lit(0.0)) for k in used[model]]
        return reduce(lambda total, effect: total + effect, effects, F.lit(mu))

    return rows.select(*kept, *[prediction(m).alias(m) for m in models])


def genre_effects(train: DataFrame, mu: float) -> DataFrame:
    """(genre, b_genre): mean residual over training rows expanded by genre.

    Residuals are first summed per whole genre string, of which there are few, so
    the training ratings are never expanded.
    """
    per_string = residual_stats(train, "genres", mu)
    expanded = per_string.select(F.explode(genre_tokens(F.col("genres"))).alias("genre"), "residual_sum", "n")
    return expanded.groupBy("genre").agg((F.sum("residual_sum") / F.sum("n")).alias("b_genre"))


def score_side_by_side(train: DataFrame, test: DataFrame, mu: float, shrinkage: float) -> DataFrame:
    """(model, rmse, n_scored) of every effect model, in one pass over the test rows.

    A rating counts once for each genre of its film under ``SINGLE_GENRE``.  The
    squared errors of a genre string follow from the number, sum and sum of squares
    of its genres' effects, so the test rows are not expanded either.
    """
    models = [*MODEL_KEYS, SHRUNKEN]
    strings = test.select("genres").distinct()
    tokens = attach_effect(strings.select("genres", F.explode(genre_tokens(F.col("genres"))).alias("genre")), genre_effects(train, mu), "genre", "b_genre")
    b = F.col("b_genre")
    sums = tokens.groupBy("genres").agg(F.count("*").alias("_n"), F.sum(b).alias("_b"), F.sum(b * b).alias("_bb"))
    rows = predict_side_by_side(train, attach(test, sums, "genres"), mu, models, shrinkage, ("rating", "_n", "_b", "_bb"))
    apart = F.lit(mu) - F.col("rating")
    errors = {m: (F.sum((F.col(m) - F.col("rating")) ** 2), F.count(m)) for m in models}
    errors[SINGLE_GENRE] = F.sum(F.col("_n") * apart * apart + 2 * apart * F.col("_b") + F.col("_bb")), F.coalesce(F.sum("_n"), F.lit(0))
    scores = [F.struct(F.lit(m).alias("model"), F.sqrt(F.try_divide(e, n)).alias("rmse"), n.alias("n_scored")) for m, (e, n) in errors.items()]
    return rows.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def predict_single_tag(train: DataFrame, test: DataFrame, mu: float | None = None) -> DataFrame:
    """One prediction per (test rating, genre token): mu + b_genre."""
    mu = mean_rating(train) if mu is None else mu
    expanded = test.select("user_id", "item_id", "rating", F.explode(genre_tokens(F.col("genres"))).alias("genre"))
    scored = attach_effect(expanded, genre_effects(train, mu), "genre", "b_genre")
    return scored.select("user_id", "item_id", "genre", "rating", (F.lit(mu) + F.col("b_genre")).alias("prediction"))


def pair_statistics(train: DataFrame, test: DataFrame, mu: float) -> DataFrame:
    """Sufficient statistics of the item + user shrinkage objective.

    For a test row with item stats (s_i, n_i), user stats (s_u, n_u) and
    c = mu - rating, the squared error at shrinkage (li, lu) expands into
    c^2 + 2c s_i/(n_i+li) + 2c s_u/(n_u+lu) + s_i^2/(n_i+li)^2 + s_u^2/(n_u+lu)^2
    + 2 s_i s_u/((n_i+li)(n_u+lu)).  Summing these coefficients per
    (n_i, n_u) leaves a table far smaller than the test set that answers
    every shrinkage value exactly.
    """
    items = residual_stats(train, "item_id", mu).withColumnsRenamed({"residual_sum": "s_i", "n": "n_i"})
    users = residual_stats(train, "user_id", mu).withColumnsRenamed({"residual_sum": "s_u", "n": "n_u"})
    rows = (
        test.select("user_id", "item_id", (F.lit(mu) - F.col("rating")).alias("c"))
        .join(items, "item_id", "left")
        .join(users, "user_id", "left")
        .select(
            "c",
            F.coalesce("s_i", F.lit(0.0)).alias("s_i"),
            F.coalesce("n_i", F.lit(0)).alias("n_i"),
            F.coalesce("s_u", F.lit(0.0)).alias("s_u"),
            F.coalesce("n_u", F.lit(0)).alias("n_u"),
        )
    )
    return rows.groupBy("n_i", "n_u").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("c") * F.col("c")).alias("cc"),
        F.sum(F.col("c") * F.col("s_i")).alias("cs_i"),
        F.sum(F.col("c") * F.col("s_u")).alias("cs_u"),
        F.sum(F.col("s_i") * F.col("s_i")).alias("ss_i"),
        F.sum(F.col("s_u") * F.col("s_u")).alias("ss_u"),
        F.sum(F.col("s_i") * F.col("s_u")).alias("ss_iu"),
    )


def _inverse(n: Column, lam: Column) -> Column:
    """1 / (n + lambda), or 0 for a value unseen in training (its residual sum is 0)."""
    return F.when(n > 0, F.lit(1.0) / (n + lam)).otherwise(F.lit(0.0))


def shrinkage_rmse(stats: DataFrame, item_values: list[float], user_values: list[float] | None = None) -> DataFrame:
    """(lambda_item, lambda_user, rmse) over a shrinkage grid, from pair_statistics.

    With user_values None both sides share one lambda; otherwise every
    (item, user) pair of values is scored.  Grid positions are generated
    with ``sequence`` inside the aggregation stage, so only one partial sum
    per grid point and task is shuffled.
    """
    iv = F.array(*[F.lit(float(v)) for v in item_values])
    g = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(item_values)))).alias("_i"))
    g = g.withColumn("li", F.element_at(iv, F.col("_i")))
    if user_values is None:
        g = g.withColumn("lu", F.col("li"))
    else:
        uv = F.array(*[F.lit(float(v)) for v in user_values])
        g = g.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(user_values)))).alias("_u"))
        g = g.withColumn("lu", F.element_at(uv, F.col("_u")))
    fi = _inverse(F.col("n_i"), F.col("li"))
    fu = _inverse(F.col("n_u"), F.col("lu"))
    sse = (
        F.col("cc")
        + 2 * F.col("cs_i") * fi
        + 2 * F.col("cs_u") * fu
        + F.col("ss_i") * fi * fi
        + F.col("ss_u") * fu * fu
        + 2 * F.col("ss_iu") * fi * fu
    )
    out = g.groupBy(F.col("li").alias("lambda_item"), F.col("lu").alias("lambda_user")).agg(
        F.sum(sse).alias("sse"), F.sum("rows").alias("rows")
    )
    return out.select(
        "lambda_item", "lambda_user", F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / F.col("rows")).alias("rmse")
    )


def mark_lowest(df: DataFrame, score: str, tie_cols: list[str], flag: str = "is_best", partition: list[str] | None = None) -> DataFrame:
    """Flag the row with the lowest score; ties go to the smallest tie columns.

    Meant for small result tables (grids, model lists).
    """
    w = Window.partitionBy(*(partition or []))
    best = F.min(F.struct(F.col(score), *[F.col(c) for c in tie_cols])).over(w)
    me = F.struct(F.col(score), *[F.col(c) for c in tie_cols])
    return df.withColumn(flag, F.coalesce(me == best, F.lit(False)))
