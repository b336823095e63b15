"""Model jobs: training, held-out scoring, importance, serving, bundles and grading."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import datasets, features, game, metrics, models, sequential, submissions
from matchday.operators.boosting import STORED_TREES
from matchday.operators.features import MATCH_FEATURES, SEASON_FEATURES
from matchday.plans.modeling import valid_match_requests, valid_season_requests
from matchday.session import materialize, model_store, scratch_dir
from matchday.sources.publish import lost_rows, publish, repeated_keys
from matchday.sources.tables import Catalog

# Bundles already loaded by this process, by application and path.
_LOADED: dict[tuple[str, str], models.Bundle] = {}


def match_training_rows(c: Catalog) -> DataFrame:
    """Match features, result and the seeded stratified hold-out flag, computed once for all steps of a training."""
    out = datasets.match_outcomes(c.matches, c.teams, c.seasons, c.team_seasons)
    feats = materialize(features.match_features(out))
    split = metrics.split_train_test(feats, "match_id", 0.2, 42, stratum="result")
    return materialize(feats.join(split.select("match_id", "is_test"), "match_id"))


def season_training_rows(c: Catalog) -> DataFrame:
    """Season features with both targets present, and the seeded plain hold-out flag, computed once as well."""
    perf = datasets.team_season_performance(c.team_seasons, c.teams, c.seasons, c.leagues)
    feats = materialize(features.season_features(perf).where(
        F.col("points").isNotNull() & F.col("position").isNotNull()))
    split = metrics.split_train_test(feats, "team_season_id", 0.2, 42)
    return materialize(feats.join(split, "team_season_id"))


def _trained(rows: DataFrame, kind: str, fit: Callable[[DataFrame], models.Bundle]) -> models.Bundle:
    """The stored bundle that was trained on exactly these rows; without one, train and store it first.

    Scores always come from the bundle as reloaded. Its name is a fingerprint of the rows, settings and format,
    so changed data trains a new model, and every job over the same data shares one.
    """
    spark = rows.sparkSession
    h = F.xxhash64(F.lit(repr(models.BOOSTING) + STORED_TREES), *sorted(rows.columns))
    mark = rows.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.pmod(h, F.lit(1 << 31)))).first()
    store = os.path.join(model_store(spark), f"{kind}-" + "-".join(f"{m or 0:x}" for m in mark))
    key = (spark.sparkContext.applicationId, store)
    if key not in _LOADED:
        path = models.stored_bundle(spark, store)
        if path is None:
            path = os.path.join(store, uuid.uuid4().hex)
            models.save_bundle(fit(rows.where(~F.col("is_test"))), path)
        _LOADED[key] = models.load_bundle(spark, path)
    return _LOADED[key]


def match_model(rows: DataFrame) -> models.Bundle:
    """The match model of these training rows."""
    return _trained(rows, "match", lambda train: models.train_match_model(train, MATCH_FEATURES))


def match_bundle(c: Catalog) -> models.Bundle:
    """The match model of the stored matches."""
    return match_model(match_training_rows(c))


def season_models(rows: DataFrame) -> models.Bundle:
    """The points and position models of these training rows."""
    return _trained(rows, "season", lambda train: models.train_season_models(train, SEASON_FEATURES))


def season_bundle(c: Catalog) -> models.Bundle:
    """The points and position models of the stored standings."""
    return season_models(season_training_rows(c))


def train_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three-class match model and score the held-out fifth."""
    rows = match_training_rows(Catalog(spark, data_dir))
    test = rows.where(F.col("is_test"))
    probs = models.predict_match_probs(match_model(rows), test, "match_id")
    out = test.select("match_id", "result").join(probs, "match_id")
    return out.select("match_id", "result", "p_home", "p_draw", "p_away",
                      models.argmax_label(F.col("p_home"), F.col("p_draw"), F.col("p_away"))
                      .alias("predicted"))


def match_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification metrics of the match model on the held-out rows."""
    return metrics.classification_metrics(train_match_model(spark, data_dir), "result",
                                          "predicted")


def train_season_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the points and position models and score the held-out fifth."""
    rows = season_training_rows(Catalog(spark, data_dir))
    test = rows.where(F.col("is_test"))
    pred = models.predict_season_values(season_models(rows), test, "team_season_id")
    return test.select("team_season_id", "points", "position").join(pred, "team_season_id")


def season_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R² of the season models on the held-out rows."""
    return metrics.regression_metrics(train_season_models(spark, data_dir), {
        "points": ("points", "predicted_points"), "position": ("position", "predicted_position")})


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top fifteen match-model features and top ten of each season model."""
    m = models.feature_importance(match_bundle(Catalog(spark, data_dir)), spark, 15, "match")
    s = models.feature_importance(season_bundle(Catalog(spark, data_dir)), spark, 10)
    return m.unionByName(s)


def predict_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, draw and away probabilities of every valid match prediction request."""
    feats = features.request_match_features(valid_match_requests(Catalog(spark, data_dir)))
    return models.predict_match_probs(match_bundle(Catalog(spark, data_dir)), feats, "request_id")


def predict_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted points and position of every valid season prediction request."""
    feats = features.request_season_features(valid_season_requests(Catalog(spark, data_dir)))
    return models.predict_season_values(season_bundle(Catalog(spark, data_dir)), feats, "request_id")


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the match model in memory next to those of its saved and reloaded bundle."""
    bundle = match_bundle(Catalog(spark, data_dir))
    path = scratch_dir(spark, "match-model")
    models.save_bundle(bundle, path)
    loaded = models.load_bundle(spark, path)
    feats = features.request_match_features(valid_match_requests(Catalog(spark, data_dir)))
    a = models.predict_match_probs(bundle, feats, "request_id")
    b = models.predict_match_probs(loaded, feats, "request_id").select(
        "request_id", *[F.col(c).alias(f"{c}_loaded") for c in ("p_home", "p_draw", "p_away")])
    return a.join(b, "request_id").select("request_id", "p_home", "p_home_loaded", "p_draw",
                                          "p_draw_loaded", "p_away", "p_away_loaded")


# ---------------------------------------------------------------- grading


def accepted_attempts(c: Catalog) -> DataFrame:
    """Prediction requests that are valid, name known teams and pass the cooldown, of both kinds."""
    attempts = submissions.prediction_attempts(c.requests(), c.teams, c.players, c.matches)
    decided = submissions.apply_cooldown(attempts, c.user_predictions)
    return materialize(attempts.join(decided.where(F.col("accepted")).select("request_id"), "request_id", "left_semi"))


def graded_match_submissions(c: Catalog, accepted: DataFrame) -> DataFrame:
    """Accepted match predictions with the model's outcome, and what they earned."""
    acc = accepted.where(F.col("kind") == "match_prediction")
    flat = features.match_request_frame(acc)
    feats = flat.select("request_id", *features.match_feature_columns("both"))
    probs = models.predict_match_probs(match_bundle(c), feats, "request_id")
    decided = metrics.override_mismatch(flat.join(probs, "request_id"))
    years = game.assign_season(acc, c.seasons).select("request_id", "year")
    correct = F.col("predicted_outcome") == F.col("outcome")
    return decided.join(years, "request_id").select(
        "request_id", "user_id", F.col("year").alias("season_year"),
        F.col("outcome").alias("model_outcome"), correct.alias("is_correct"),
        correct.cast("int").alias("points_earned"), "home_team_id", "received_at")


def grade_match_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted match submissions graded against the model's (overridden) outcome."""
    c = Catalog(spark, data_dir)
    return graded_match_submissions(c, accepted_attempts(c)).select(
        "request_id", "user_id", "season_year", "model_outcome", "is_correct", "points_earned")


def graded_season_submissions(c: Catalog, accepted: DataFrame) -> DataFrame:
    """Accepted season predictions with the models' points and position, and what they earned."""
    acc = accepted.where(F.col("kind") == "season_prediction")
    flat = features.season_request_frame(acc)
    feats = flat.select("request_id", *features.season_feature_columns())
    pred = models.predict_season_values(season_bundle(c), feats, "request_id").select(
        "request_id", F.col("predicted_points").alias("model_points"),
        F.col("predicted_position").alias("model_position"))
    correct = metrics.season_guess_is_right(*map(F.col, ("predicted_points", "predicted_position",
                                                         "model_points", "model_position")))
    years = game.assign_season(acc, c.seasons).select("request_id", "year")
    return flat.join(pred, "request_id").join(years, "request_id").select(
        "request_id", "user_id", F.col("year").alias("season_year"),
        "model_points", "model_position", correct.alias("is_correct"),
        correct.cast("int").alias("points_earned"), F.col("team_id"),
        F.col("predicted_points").alias("guess_points"), "received_at")


def grade_season_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted season submissions graded against the models' points and position."""
    c = Catalog(spark, data_dir)
    return graded_season_submissions(c, accepted_attempts(c)).select(
        "request_id", "user_id", "season_year", "model_points", "model_position", "is_correct",
        "points_earned")


def stored_prediction_rows(matches: DataFrame, season_guesses: DataFrame, seasons: DataFrame,
                           predictions: DataFrame) -> DataFrame:
    """user_predictions rows for graded submissions of both kinds, numbered together by time."""
    none = F.lit(None)
    shared = ["request_id", "user_id", "season_year", "received_at", "is_correct", "points_earned"]
    rows = matches.select(
        *shared, F.lit("match_outcome").alias("prediction_type"),
        F.col("home_team_id").alias("predicted_team_id"), none.cast("int").alias("predicted_value"))
    rows = rows.unionByName(season_guesses.select(
        *shared, F.lit("season_performance").alias("prediction_type"),
        F.col("team_id").alias("predicted_team_id"), F.col("guess_points").cast("int").alias("predicted_value")))
    by_label = seasons.groupBy(F.col("year").alias("season_year")).agg(F.min("season_id").alias("season_id"))
    top = predictions.agg(F.max("prediction_id")).first()[0] or 0
    numbered = sequential.number_in_order(rows, ["received_at", "request_id"], top, "prediction_id")
    return numbered.join(by_label, "season_year").withColumn("created_at", F.col("received_at")).withColumn(
        "predicted_player_id", none.cast("bigint")).select(predictions.columns)


def snapshot_faults(before: DataFrame, new: int) -> Callable[[dict[str, DataFrame]], Iterator[str]]:
    """Checks of the stored predictions against those before, and of the leaderboard against them."""
    def faults(tables: dict[str, DataFrame]) -> Iterator[str]:
        after, board = tables["user_predictions"], tables["user_leaderboard"]
        if lost := lost_rows(before, after):
            yield f"{lost} stored predictions are lost or changed"
        if (grown := after.count() - before.count()) != new:
            yield f"{grown} predictions were added instead of {new}"
        if repeated := repeated_keys(after, "prediction_id"):
            yield f"{repeated} prediction ids are repeated"
        if wrong := lost_rows(game.user_stats(board, after), board):
            yield f"{wrong} leaderboard rows disagree with the predictions"
    return faults


def store_grades(c: Catalog, out_dir: str) -> dict[str, DataFrame]:
    """Publish the predictions with all newly accepted ones graded, the seasons they need and the leaderboard.

    What is accepted depends on the stored predictions, so a second run over its own result and the
    same log adds nothing.
    """
    accepted = accepted_attempts(c)
    missing = game.missing_calendar_seasons(game.assign_season(accepted, c.seasons), c.seasons, c.leagues)
    seasons = materialize(c.seasons.unionByName(missing))
    new = materialize(stored_prediction_rows(graded_match_submissions(c, accepted), graded_season_submissions(c, accepted),
                                             seasons, c.user_predictions))
    after = c.user_predictions.unionByName(new)
    board = game.board_snapshot(c.users, after)
    return publish(c.spark, out_dir, {"user_predictions": after, "seasons": seasons, "user_leaderboard": board},
                   snapshot_faults(c.user_predictions, accepted.count()))


def grade_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next user_predictions: all stored ones, and every accepted submission graded."""
    return store_grades(Catalog(spark, data_dir), scratch_dir(spark, "graded-predictions"))["user_predictions"]
