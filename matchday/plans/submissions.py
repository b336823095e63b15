"""Prediction-game write jobs: cooldown, follows, sign-ups, admin creates, fan activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import clean, extract, feed, game, ingest, submissions
from matchday.session import materialize
from matchday.sources.tables import Catalog


def _attempts(c: Catalog) -> DataFrame:
    return submissions.prediction_attempts(c.requests(), c.teams, c.players, c.matches)


def apply_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid prediction attempt, accepted when 24 hours or more after the user's
    last accepted one of that type (stored predictions start the clock)."""
    c = Catalog(spark, data_dir)
    return submissions.apply_cooldown(_attempts(c), c.user_predictions)


def rejected_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each refused prediction was refused, and when a refusal for the cooldown ends."""
    c = Catalog(spark, data_dir)
    decided = submissions.apply_cooldown(_attempts(c), c.user_predictions)
    return submissions.rejected_attempts(c.requests(), c.user_predictions, c.teams, decided)


def apply_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The followed teams and players after replaying follow and unfollow requests."""
    c = Catalog(spark, data_dir)
    return submissions.apply_follow_events(c.requests(), c.teams, c.players)


def rejected_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow and unfollow requests that were rejected, with the reason."""
    c = Catalog(spark, data_dir)
    return submissions.rejected_follow_events(c.requests(), c.teams, c.players)


def fan_updates_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results and goals of the teams and players each fan follows, since they followed them."""
    c = Catalog(spark, data_dir)
    resolved, _ = ingest.resolve_team_names(clean.clean_fixtures(extract.extract_fixtures(c.web_pages)), c.teams)
    return feed.fan_updates_feed(
        submissions.apply_follow_events(c.requests(), c.teams, c.players), materialize(feed.played_matches(resolved, c.web_pages)),
        extract.extract_goals(c.web_pages), c.players)


def followed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The teams and players each user follows, with names."""
    c = Catalog(spark, data_dir)
    state = submissions.apply_follow_events(c.requests(), c.teams, c.players)
    return submissions.followed_entities(state, c.teams, c.players)


def is_following(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user follows each team named in their season predictions."""
    c = Catalog(spark, data_dir)
    reqs = c.requests()
    state = submissions.apply_follow_events(reqs, c.teams, c.players)
    return submissions.is_following(reqs, state)


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups accepted in order as new active users with new ids."""
    c = Catalog(spark, data_dir)
    new, _ = submissions.register_users(c.requests(), c.users)
    return new


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams and players created by admin requests, with their new ids."""
    c = Catalog(spark, data_dir)
    created, _ = submissions.append_rows(c.requests(), c.teams, c.players, c.matches)
    return created.select("request_id", "entity", "new_id", "name", "team_id")


def fan_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fan: requests by kind, accepted predictions, current follows, stored points."""
    c = Catalog(spark, data_dir)
    reqs = c.requests()
    counts = (reqs.where(F.col("user_id") != 0).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("kind") == "match_prediction").alias("match_attempts"),
        F.count_if(F.col("kind") == "season_prediction").alias("season_attempts")))
    accepted = (submissions.apply_cooldown(_attempts(c), c.user_predictions)
                .where(F.col("accepted")).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("accepted")))
    follows = (submissions.apply_follow_events(reqs, c.teams, c.players)
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("follows_now")))
    points = game.user_stats(c.users, c.user_predictions).select(
        "user_id", F.col("total_points").alias("stored_points"))
    out = (counts.join(accepted, "user_id", "left").join(follows, "user_id", "left")
           .join(points, "user_id", "left"))
    return out.select("user_id", "requests", "match_attempts", "season_attempts",
                      F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
                      F.coalesce("follows_now", F.lit(0)).cast("bigint").alias("follows_now"),
                      F.coalesce("stored_points", F.lit(0)).cast("int").alias("stored_points"))
