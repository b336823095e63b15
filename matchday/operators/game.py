"""The prediction game's read side: user statistics, leaderboard, history, eligibility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.exprs import accuracy_pct
from matchday.functions.ordering import global_row_number, rank_by_value
from matchday.sources.schemas import GRADED_TYPES



def cooldown():
    """The wait between two accepted predictions of one type: 24 hours."""
    return F.expr("INTERVAL 24 HOURS")

STAT_COLUMNS = ["total_predictions", "correct_predictions", "total_points", "accuracy_percentage"]


def prediction_totals(predictions: DataFrame) -> DataFrame:
    """Per user: predictions, correct ones (NULL counts in total only) and points."""
    return predictions.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("total_predictions"),
        F.count_if(F.col("is_correct")).cast("int").alias("correct_predictions"),
        F.coalesce(F.sum("points_earned"), F.lit(0)).cast("int").alias("total_points"))


def user_stats(users: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every user's counts, points and accuracy; users without predictions get zeros."""
    totals = prediction_totals(predictions)
    out = users.select("user_id").join(totals, "user_id", "left")
    zero = F.lit(0).cast("int")
    out = out.select(
        "user_id",
        F.coalesce("total_predictions", zero).alias("total_predictions"),
        F.coalesce("correct_predictions", zero).alias("correct_predictions"),
        F.coalesce("total_points", zero).alias("total_points"))
    return out.withColumn("accuracy_percentage",
                          accuracy_pct(F.col("correct_predictions"), F.col("total_predictions")))


def leaderboard(users: DataFrame, predictions: DataFrame) -> DataFrame:
    """Users with at least one prediction, with their statistics."""
    totals = prediction_totals(predictions).join(users.select("user_id"), "user_id", "left_semi")
    return totals.withColumn("accuracy_percentage",
                             accuracy_pct(F.col("correct_predictions"),
                                          F.col("total_predictions")))


def rank_leaderboard(board: DataFrame) -> DataFrame:
    """Add row_rank (points desc, user_id asc) and tie_rank (1 + users with more points)."""
    numbered = global_row_number(board, [("total_points", False), ("user_id", True)], "row_rank")
    ranked = rank_by_value(numbered, "total_points", "row_rank", "tie_rank")
    return (ranked.withColumn("row_rank", F.col("row_rank").cast("int"))
            .withColumn("tie_rank", F.col("tie_rank").cast("int")))


def board_snapshot(users: DataFrame, predictions: DataFrame) -> DataFrame:
    """The stored form of the leaderboard: every user's statistics, with a rank for those who have predicted."""
    ranks = leaderboard_rank(users, predictions).select("user_id", F.col("row_rank").alias("rank"))
    return (user_stats(users, predictions).join(users.select("user_id", "username"), "user_id").join(ranks, "user_id", "left")
            .select("user_id", "username", *STAT_COLUMNS, "rank", F.now().cast("timestamp_ntz").alias("updated_at")))


def refreshed_leaderboard(users: DataFrame, opened: DataFrame, predictions: DataFrame, board: DataFrame) -> DataFrame:
    """The next leaderboard, with each user's ``previous_rank`` and the points gained since it was stored.

    It has the users with a stored row or prediction, and those just ``opened``. Statistics are counted
    anew from the predictions. All rows are ranked by points, then by user_id.
    """
    old = board.select("user_id", F.col("username").alias("shown"), F.col("rank").alias("previous_rank"),
                       F.col("total_points").alias("old_points"), F.lit(True).alias("listed"))
    everyone = users.select("user_id", "username", F.lit(False).alias("new")).unionByName(
        opened.select("user_id", "username", F.lit(True).alias("new")))
    rows = user_stats(everyone, predictions).join(everyone, "user_id").join(old, "user_id", "left").where(
        F.col("new") | F.col("listed") | (F.col("total_predictions") > 0))
    ranked = global_row_number(rows, [("total_points", False), ("user_id", True)], "rank")
    return ranked.select("user_id", F.coalesce("shown", "username").alias("username"), *STAT_COLUMNS, F.col("rank").cast("int").alias("rank"),
                         "previous_rank", (F.col("total_points") - F.coalesce("old_points", F.lit(0))).alias("points_gained"))


def leaderboard_rank(users: DataFrame, predictions: DataFrame) -> DataFrame:
    ranked = rank_leaderboard(leaderboard(users, predictions))
    return ranked.select("user_id", "total_points", "row_rank", "tie_rank")


def leaderboard_page(users: DataFrame, predictions: DataFrame, skip: int = 0,
                     limit: int = 10) -> DataFrame:
    """One page of the leaderboard by row_rank, with usernames.

    Each task hands on only its best ``skip + limit`` users, so the rest of the board is never ranked.
    """
    if skip < 0 or limit < 1:
        raise ValueError("skip must be >= 0 and limit >= 1")
    best = [F.col("total_points").desc(), F.col("user_id")]
    page = leaderboard(users, predictions).orderBy(*best).offset(skip).limit(limit)
    page = page.withColumn("row_rank", (F.row_number().over(Window.orderBy(*best)) + skip).cast("int"))
    page = page.join(users.select("user_id", "username"), "user_id")
    return page.select("row_rank", "user_id", "username", "total_points", "total_predictions",
                       "correct_predictions", "accuracy_percentage")


def backfill_rank(board: DataFrame) -> DataFrame:
    """Every row of a stored leaderboard, with missing ranks filled in.

    A missing rank becomes the row's position among all rows by points (NULL as
    0) descending, then user_id. Stored ranks stay, so a filled one may equal another.
    """
    numbered = global_row_number(
        board.withColumn("by_points", F.coalesce("total_points", F.lit(0))),
        [("by_points", False), ("user_id", True)], "position")
    return numbered.select(
        "user_id", "username", "total_points", "total_predictions", "correct_predictions",
        F.coalesce("accuracy_percentage", F.lit(0).cast("decimal(5,2)")).alias("accuracy_percentage"),
        F.coalesce("rank", F.col("position").cast("int")).alias("rank"))


def user_profiles(users: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every user's profile with counts, accuracy and leaderboard rank (NULL if unranked)."""
    stats = user_stats(users, predictions)
    ranks = leaderboard_rank(users, predictions).select("user_id", F.col("row_rank").alias("rank"))
    out = (users.select("user_id", "username", "email", "full_name", "is_active")
           .join(stats, "user_id", "left").join(ranks, "user_id", "left"))
    return out.select("user_id", "username", "email", "full_name", "is_active", *STAT_COLUMNS,
                      "rank")


def latest_submission(predictions: DataFrame) -> DataFrame:
    """Each user's newest stored prediction of each type (NULL time ranks lowest)."""
    newest = predictions.groupBy("user_id", "prediction_type").agg(F.max(F.struct(
        F.col("created_at").isNotNull().alias("has_time"), "created_at",
        "prediction_id")).alias("n"))
    return newest.select("user_id", "prediction_type", "n.prediction_id", "n.created_at")


def prediction_history(predictions: DataFrame, skip: int = 0, limit: int = 50) -> DataFrame:
    """Each user's predictions newest first, rows skip+1 .. skip+limit.

    The filter on the row number lets Spark cut each user's rows to
    skip+limit inside every map task before the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc_nulls_last(),
                                              F.col("prediction_id").desc())
    ranked = predictions.withColumn("position", F.row_number().over(w).cast("int"))
    page = ranked.where((F.col("position") > skip) & (F.col("position") <= skip + limit))
    return page.select("user_id", "position", "prediction_id", "prediction_type", "created_at",
                       "is_correct", "points_earned")


def eligibility(users: DataFrame, predictions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per user and graded type: may a new prediction be made at as_of, and when next."""
    last = (predictions.where(F.col("prediction_type").isin(*GRADED_TYPES))
            .groupBy("user_id", "prediction_type").agg(F.max("created_at").alias("last_at")))
    pairs = users.select("user_id", F.explode(F.array(*[F.lit(t) for t in GRADED_TYPES]))
                         .alias("prediction_type"))
    now = F.lit(as_of).cast("timestamp_ntz")
    out = pairs.join(last, ["user_id", "prediction_type"], "left")
    can = F.col("last_at").isNull() | (now >= F.col("last_at") + cooldown())
    return out.select("user_id", "prediction_type", "last_at", can.alias("can_predict"),
                      F.when(~can, F.col("last_at") + cooldown()).alias("next_available"))


def assign_season(requests: DataFrame, seasons: DataFrame) -> DataFrame:
    """The calendar-year season of each prediction request, or that one must be created."""
    preds = requests.where(F.col("kind").isin("match_prediction", "season_prediction"))
    years = preds.select("request_id", F.date_format("received_at", "yyyy").alias("year"))
    by_label = seasons.groupBy("year").agg(F.min("season_id").alias("season_id"))
    out = years.join(by_label, "year", "left")
    return out.select("request_id", "year", "season_id",
                      F.col("season_id").isNull().alias("needs_new"))


def missing_calendar_seasons(assigned: DataFrame, seasons: DataFrame,
                             leagues: DataFrame) -> DataFrame:
    """New seasons rows for years no season is labelled with: 1 Jan to 31 Dec.

    They go to the league with the smallest id (league 1 when there is none)
    and get ids above the current maximum, in year order.
    """
    years = assigned.where(F.col("needs_new")).select("year").distinct()
    # Two scalars reach the driver: the first league and the largest season id.
    first_league = leagues.agg(F.min("league_id")).first()[0]
    max_id = seasons.agg(F.max("season_id")).first()[0] or 0
    w = Window.orderBy("year")
    return years.select(
        (F.lit(max_id) + F.row_number().over(w)).cast("bigint").alias("season_id"),
        "year",
        F.make_date(F.col("year").cast("int"), F.lit(1), F.lit(1)).alias("start_date"),
        F.make_date(F.col("year").cast("int"), F.lit(12), F.lit(31)).alias("end_date"),
        F.lit(first_league if first_league is not None else 1).cast("bigint").alias("league_id"))
