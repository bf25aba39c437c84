"""Rating jobs: base table, holdout split, additive effect models and their scores.

Each public function takes a session and the folder that holds the
delivered tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.effects import (
    mark_lowest,
    pair_statistics,
    predict_additive,
    predict_side_by_side,
    predict_single_tag,
    residual_stats as residual_stats_by_key,
    score_side_by_side,
    shrinkage_rmse,
)
from plover.operators.splits import assign_folds
from plover.plans.context import base_rows, holdout, test_rows, train_mean, train_rows
from plover.session import warehouse_root
from plover.sources.sinks import replace_and_read, replace_table

RMSE_GOAL = 0.8649

# Shared shrinkage grid 0.0, 0.1, ..., 100.0 and per-side grid 0, 0.5, ..., 30.
SHARED_GRID = [k / 10 for k in range(0, 1001)]
SIDE_GRID = [k / 2 for k in range(0, 61)]

SCORED = ["user_id", "item_id", "rating"]


def build_rating_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rating base table and return it as stored."""
    return replace_and_read(base_rows(spark, folder), warehouse_root(spark), "rating_base")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded 10 % stratified sample of base rows, before repair."""
    return holdout(spark, folder).select("user_id", "item_id", "rating", "stratum", "is_drawn")


def warm_start_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Final test flag per base row, and whether a drawn row moved back to train."""
    return holdout(spark, folder).select("user_id", "item_id", "is_test", "moved")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test rows with stratum; writes both tables and returns the flagged rows."""
    rows = holdout(spark, folder).select("user_id", "item_id", "rating", "stratum", "is_test")
    root = warehouse_root(spark)
    replace_table(rows.where(~F.col("is_test")).drop("is_test"), root, "rating_train")
    replace_table(rows.where(F.col("is_test")).drop("is_test"), root, "rating_test")
    return rows


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Ten repeatable cross-validation folds over training rows."""
    return assign_folds(train_rows(spark, folder).select("user_id", "item_id"), ["user_id", "item_id"], k=10)


def residual_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Residual sum and count per item and per user: the statistics behind every effect model."""
    train = train_rows(spark, folder)
    mu = train_mean(spark, folder)
    items = residual_stats_by_key(train, "item_id", mu).select(
        F.lit("item").alias("key_type"), F.col("item_id").alias("key_value"), "residual_sum", "n"
    )
    users = residual_stats_by_key(train, "user_id", mu).select(
        F.lit("user").alias("key_type"), F.col("user_id").alias("key_value"), "residual_sum", "n"
    )
    return items.unionByName(users)


def _predict(spark: SparkSession, folder: str, keys: list[str], shrinkage=0.0) -> DataFrame:
    train = train_rows(spark, folder)
    return predict_additive(train, test_rows(spark, folder), keys, train_mean(spark, folder), shrinkage)


def predict_global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows predicted by the training mean."""
    train = train_rows(spark, folder)
    mu = train_mean(spark, folder)
    return test_rows(spark, folder).select(*SCORED, F.lit(mu).alias("prediction"))


def effect_user(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows predicted by the training mean plus the user effect."""
    return _predict(spark, folder, ["user_id"])


def effect_item(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows predicted by the training mean plus the item effect."""
    return _predict(spark, folder, ["item_id"])


def effect_tag_set(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows predicted by the training mean plus the effect of the whole genre string."""
    return _predict(spark, folder, ["genres"])


def effect_single_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows expanded per genre, each predicted by the mean plus that genre's effect."""
    train = train_rows(spark, folder)
    return predict_single_tag(train, test_rows(spark, folder), train_mean(spark, folder))


def effect_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows predicted by the training mean plus the release-year effect."""
    return _predict(spark, folder, ["release_year"])


def effect_rating_year(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows predicted by the training mean plus the rating-year effect."""
    return _predict(spark, folder, ["rating_year"])


def effects_all(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows predicted by the mean plus item, user, genre-string and both year effects."""
    return _predict(spark, folder, ["item_id", "user_id", "genres", "release_year", "rating_year"])


def effects_item_user_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows predicted by the mean plus item, user and genre-string effects."""
    return _predict(spark, folder, ["item_id", "user_id", "genres"])


def effects_item_user(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows predicted by the mean plus item and user effects."""
    return _predict(spark, folder, ["item_id", "user_id"])


def _shrinkage_grid(spark: SparkSession, folder: str, item_values: list[float], user_values: list[float] | None) -> DataFrame:
    train = train_rows(spark, folder)
    mu = train_mean(spark, folder)
    stats = pair_statistics(train, test_rows(spark, folder), mu)
    return shrinkage_rmse(stats, item_values, user_values)


def tune_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of shrunken item + user effects for each shared lambda in 0..100 by 0.1."""
    scores = _shrinkage_grid(spark, folder, SHARED_GRID, None).select(
        F.col("lambda_item").alias("lambda"), "rmse"
    )
    return mark_lowest(scores, "rmse", ["lambda"])


def best_shrinkage(spark: SparkSession, folder: str) -> float:
    """The shared lambda marked best by tune_shrinkage."""
    best = tune_shrinkage(spark, folder).where("is_best").select("lambda").first()
    return float(best[0]) if best else 0.0


def tune_shrinkage_per_side(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE for every (item lambda, user lambda) pair on 0..30 by 0.5."""
    scores = _shrinkage_grid(spark, folder, SIDE_GRID, SIDE_GRID)
    return mark_lowest(scores, "rmse", ["lambda_item", "lambda_user"])


def effects_regularized(spark: SparkSession, folder: str, shrinkage: float | None = None) -> DataFrame:
    """Shrunken item + user effects; lambda defaults to the best shared value."""
    lam = best_shrinkage(spark, folder) if shrinkage is None else shrinkage
    return _predict(spark, folder, ["item_id", "user_id"], lam)


def rating_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of every effect model on the holdout against the goal; writes the table."""
    mu, lam = train_mean(spark, folder), best_shrinkage(spark, folder)
    board = score_side_by_side(train_rows(spark, folder), test_rows(spark, folder), mu, lam)
    board = board.withColumn("meets_goal", F.col("rmse") < F.lit(RMSE_GOAL))
    return replace_and_read(board.coalesce(1), warehouse_root(spark), "rating_leaderboard")


def rmse_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of several prediction columns side by side on the same test rows.

    A null prediction is an error, not skipped.
    """
    preds = ["global_mean", "user", "item", "item_user"]
    wide = predict_side_by_side(train_rows(spark, folder), test_rows(spark, folder), train_mean(spark, folder), preds)
    aggs = []
    for name in preds:
        err = F.col(name) - F.col("rating")
        aggs += [
            F.sqrt(F.avg(err * err)).alias(f"{name}__rmse"),
            F.count(F.col(name)).alias(f"{name}__filled"),
        ]
    totals = wide.agg(F.count(F.lit(1)).alias("n"), *aggs)
    stack = ", ".join(f"'{m}', `{m}__rmse`, `{m}__filled`" for m in preds)
    long = totals.selectExpr("n", f"stack({len(preds)}, {stack}) as (model, rmse, filled)")
    return long.select(
        "model",
        F.when(F.col("filled") == F.col("n"), F.col("rmse"))
        .otherwise(F.raise_error(F.concat(F.lit("null predictions of model "), "model")).cast("double"))
        .alias("rmse"),
        "n",
        F.col("rmse") < F.lit(RMSE_GOAL),
    ).toDF("model", "rmse", "n", "meets_goal")
