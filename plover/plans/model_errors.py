"""Where the item and user effects fail: by how active a user is, and on newly delivered ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.lines import parse_rating_line
from plover.operators.effects import attach, mean_rating, predict_side_by_side, residual_stats
from plover.operators.indexing import place_in_order
from plover.plans.context import base_rows, stage, test_rows, train_mean, train_rows
from plover.sources.tables import read_rating_lines


def _root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def activity_deciles(users: DataFrame) -> DataFrame:
    """Add decile 1 to 10 to rows (user_id, activity), which are ordered by activity and then user_id."""
    decile = F.floor(10 * F.col("place") / F.lit(users.count())) + 1
    return place_in_order(users, "activity", "user_id").select("user_id", "activity", decile.cast("int").alias("decile"))


def per_user_effect_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of the item and user effects for each tenth of the users, from the least to the most active."""
    train, model = train_rows(spark, folder), "item_user"
    users = activity_deciles(stage(train.groupBy("user_id").agg(F.count("*").alias("activity")), "user-activity"))
    scored = predict_side_by_side(train, test_rows(spark, folder), train_mean(spark, folder), [model])
    error = F.col(model) - F.col("rating")
    errors = scored.groupBy("user_id").agg(F.count("*").alias("n"), F.sum(error * error).alias("error"))
    return users.join(errors, "user_id", "left").groupBy("decile").agg(
        F.count("*").alias("n_users"),
        F.min("activity").alias("min_ratings"),
        F.max("activity").alias("max_ratings"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_scored"),
        F.sqrt(F.try_divide(F.sum("error"), F.sum("n"))).alias("rmse"),
    )


def delivery_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the effects fitted so far on each delivered batch, with the users and items that are new in it."""
    known = stage(base_rows(spark, folder).select("user_id", "item_id", "rating"), "known-ratings")
    mu = mean_rating(known)
    parsed = parse_rating_line(F.col("line"))
    rows = read_rating_lines(spark, folder).select("batch_id", *[parsed[c].alias(c) for c in ("user_id", "item_id", "rating", "reason")])
    for key in ("user_id", "item_id"):
        rows = attach(rows, residual_stats(known, key, mu).withColumnsRenamed({"residual_sum": f"s_{key}", "n": f"n_{key}"}), key)
    good = F.col("reason").isNull()
    effects = [F.coalesce(F.col(f"s_{k}") / F.col(f"n_{k}"), F.lit(0.0)) for k in ("item_id", "user_id")]
    new = {k: F.count_distinct(F.when(good & F.col(f"n_{k}").isNull(), F.col(k))) for k in ("user_id", "item_id")}
    return rows.groupBy("batch_id").agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(good, 1)).alias("n_scored"),
        new["user_id"].alias("n_new_users"),
        new["item_id"].alias("n_new_items"),
        _root_mean_square(F.when(good, F.lit(mu) + effects[0] + effects[1] - F.col("rating"))).alias("rmse"),
    )
