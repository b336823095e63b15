"""Picks for a whole season: its champion, top scorer and best provider, judged once it has ended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.maintenance import dedupe_goal_events

# The events that each kind of player pick counts.
COUNTED = {"top_scorer": "Goal", "golden_boot": "Goal", "top_assists": "Assist"}
CHAMPION = "season_winner"


def season_champions(seasons: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Per season label and team: whether it won a league, and whether a position is still missing."""
    return (team_seasons.join(seasons.select("season_id", F.col("year").alias("season_label")), "season_id")
            .groupBy("season_label", F.col("team_id").alias("predicted_team_id"))
            .agg(F.bool_or(F.col("position").eqNullSafe(1)).alias("champion"),
                 F.bool_or(F.col("position").isNull()).alias("unplaced")))


def season_leaders(seasons: DataFrame, matches: DataFrame, events: DataFrame) -> DataFrame:
    """Players with the most goals, or assists, of a season; all of them if several are level."""
    counts = (dedupe_goal_events(events.where(F.col("event_type").isin("Goal", "Assist") & F.col("player_id").isNotNull()))
              .join(matches.select("match_id", "season_id"), "match_id")
              .groupBy("season_id", "event_type", "player_id").agg(F.count("*").alias("n")))
    most = counts.groupBy("season_id", "event_type").agg(F.max("n").alias("n"))
    return (counts.join(most, ["season_id", "event_type", "n"])
            .join(seasons.select("season_id", F.col("year").alias("season_label")), "season_id")
            .select("season_label", F.col("event_type").alias("counted"), F.col("player_id").alias("predicted_player_id"),
                    F.lit(True).alias("leader")).distinct())


def judge_season_picks(predictions: DataFrame, seasons: DataFrame, team_seasons: DataFrame, matches: DataFrame,
                       events: DataFrame, as_of: dt.date) -> DataFrame:
    """All predictions with the ``season_label`` they are about and ``verdict``.

    A pick made from June to May is about the season of these months. The verdict is NULL for what is
    no open season pick, and for picks that can't be judged by ``as_of``: the season hasn't ended or isn't stored, or the
    picked team's position is missing. A pick of nobody is wrong.
    """
    kind = F.col("prediction_type")
    is_open = kind.isin(CHAMPION, *COUNTED) & F.col("is_correct").isNull()
    first = F.year(F.add_months("created_at", -5))
    label = F.concat(first.cast("string"), F.lit("-"), F.lpad(((first + 1) % 100).cast("string"), 2, "0"))
    ended = F.make_date(first + 1, F.lit(5), F.lit(31)) <= F.lit(as_of)
    counted = F.create_map(*[F.lit(x) for pair in COUNTED.items() for x in pair])[kind]
    known = seasons.select(F.col("year").alias("season_label"), F.lit(True).alias("known")).distinct()
    rows = (predictions.withColumn("season_label", F.when(is_open & ended, label)).withColumn("counted", counted)
            .join(known, "season_label", "left")
            .join(season_champions(seasons, team_seasons), ["season_label", "predicted_team_id"], "left")
            .join(season_leaders(seasons, matches, events), ["season_label", "counted", "predicted_player_id"], "left"))
    right = F.coalesce(F.when(kind == CHAMPION, F.col("champion")).otherwise(F.col("leader")), F.lit(False))
    waits = (kind == CHAMPION) & ~right & F.coalesce("unplaced", F.lit(False))
    return rows.select(*predictions.columns, "season_label", F.when(F.col("known") & ~waits, right).alias("verdict"))


def with_verdicts(judged: DataFrame, columns: list[str]) -> DataFrame:
    """The next predictions table: judged picks carry their verdict and point, all others stay."""
    new = {"is_correct": F.coalesce("verdict", "is_correct"),
           "points_earned": F.coalesce(F.col("verdict").cast("int"), "points_earned")}
    return judged.select(*[new[c].alias(c) if c in new else c for c in columns])
