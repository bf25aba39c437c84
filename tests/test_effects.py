"""Effect models: formulas on rows built here, and the shrinkage grid against a direct computation."""

from __future__ import annotations

import math

import numpy as np

from plover.operators.effects import pair_statistics, predict_additive, shrinkage_rmse
from plover.plans import rating_models

TRAIN = [(1, 10, 4.0), (1, 11, 3.0), (2, 10, 5.0), (2, 12, 2.0), (3, 11, 1.0), (3, 12, 4.5)]
TEST = [(1, 12, 3.5), (2, 11, 4.0), (9, 10, 3.0), (3, 99, 2.0)]
SCHEMA = "user_id long, item_id long, rating double"


def _direct(lam_i, lam_u):
    mu = sum(r for _, _, r in TRAIN) / len(TRAIN)

    def eff(idx, key, lam):
        rows = [r for row in TRAIN for r in [row[2]] if row[idx] == key]
        return sum(r - mu for r in rows) / (len(rows) + lam) if rows else 0.0

    preds = [(mu + eff(1, i, lam_i) + eff(0, u, lam_u), r) for u, i, r in TEST]
    return preds, math.sqrt(sum((p - r) ** 2 for p, r in preds) / len(preds))


def test_item_user_effects_with_unseen_keys(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    got = {(r.user_id, r.item_id): r.prediction for r in predict_additive(train, test, ["item_id", "user_id"]).collect()}
    preds, _ = _direct(0.0, 0.0)
    for (u, i, _), (p, _) in zip(TEST, preds):
        assert abs(got[(u, i)] - p) < 1e-12


def test_shrinkage_grid_matches_direct(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    mu = sum(r for _, _, r in TRAIN) / len(TRAIN)
    stats = pair_statistics(train, test, mu)
    grid = [0.0, 0.5, 3.0, 100.0]
    shared = {r.lambda_item: r.rmse for r in shrinkage_rmse(stats, grid).collect()}
    for lam in grid:
        assert abs(shared[lam] - _direct(lam, lam)[1]) < 1e-9
    pairs = {(r.lambda_item, r.lambda_user): r.rmse for r in shrinkage_rmse(stats, grid, grid).collect()}
    for li in grid:
        for lu in grid:
            assert abs(pairs[(li, lu)] - _direct(li, lu)[1]) < 1e-9


def test_shrinkage_tends_to_global_mean(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    mu = sum(r for _, _, r in TRAIN) / len(TRAIN)
    big = predict_additive(train, test, ["item_id", "user_id"], shrinkage=1e9).collect()
    assert all(abs(r.prediction - mu) < 1e-6 for r in big)


def test_leaderboard_scores_each_models_own_predictions(spark, sf0001):
    """The one-pass scores against the prediction tables, and the best lambda against its neighbours."""
    jobs = {
        "global_mean": rating_models.predict_global_mean, "user": rating_models.effect_user, "item": rating_models.effect_item,
        "genres": rating_models.effect_tag_set, "single_genre": rating_models.effect_single_tag,
        "release_year": rating_models.effect_release_year, "rating_year": rating_models.effect_rating_year,
        "all_effects": rating_models.effects_all, "item_user_genres": rating_models.effects_item_user_tags,
        "item_user": rating_models.effects_item_user, "item_user_regularized": rating_models.effects_regularized,
    }
    board = {r.model: r for r in rating_models.rating_leaderboard(spark, sf0001).collect()}
    assert board.keys() == jobs.keys()
    for name, job in jobs.items():
        errors = np.array([r.prediction - r.rating for r in job(spark, sf0001).collect()])
        assert board[name].n_scored == len(errors)
        assert abs(board[name].rmse - np.sqrt(np.mean(errors**2))) < 1e-9
        assert board[name].meets_goal == (board[name].rmse < 0.8649)
    lam = rating_models.best_shrinkage(spark, sf0001)
    for other in (lam + 0.1, max(lam - 0.1, 0.0)):
        errors = [r.prediction - r.rating for r in rating_models.effects_regularized(spark, sf0001, other).collect()]
        assert board["item_user_regularized"].rmse <= np.sqrt(np.mean(np.square(errors))) + 1e-12
