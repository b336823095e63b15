"""The updates feed: what happened since to the teams and players that each fan follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The followers of one team or player are dealt over so many tasks; the few matches are copied to each.
SHARES = 32


def played_matches(resolved: DataFrame, pages: DataFrame) -> DataFrame:
    """Dated results by match key, each from its newest fetch. ``resolved`` has the fixtures with both team ids."""
    rows = resolved.where(F.col("match_date").isNotNull() & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    rows = rows.join(pages.select("page_id", "fetched_at"), "page_id")
    match = F.struct("match_date", "home_score", "away_score", "home_team_id", "away_team_id")
    return rows.groupBy("match_key").agg(
        F.max_by(match, F.struct("fetched_at", "page_id", "row_index")).alias("m")).select("match_key", "m.*")


def fan_updates_feed(follows: DataFrame, matches: DataFrame, goals: DataFrame, players: DataFrame) -> DataFrame:
    """Results of followed teams and goals of followed players, from matches after the follow began.

    ``follows`` has user_id, target_type, target_id and followed_at; ``goals`` has match_source_id,
    player_source_id and minute. A goal read from two fetches counts once.
    """
    shared = ["match_key", "match_date", "home_score", "away_score"]
    none = F.lit(None)
    results = matches.select(
        F.lit("match_result").alias("activity_type"), F.lit("team").alias("target_type"),
        F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("target_id"), *shared, none.cast("int").alias("minute"))
    known = players.where(F.col("source_id").isNotNull()).select(F.col("source_id").alias("player_source_id"), "player_id")
    scored = (goals.select(F.col("match_source_id").alias("match_key"), "player_source_id", "minute").join(known, "player_source_id")
              .select("match_key", "player_id", "minute").distinct().join(matches, "match_key"))
    scored = scored.select(F.lit("goal").alias("activity_type"), F.lit("player").alias("target_type"),
                           F.col("player_id").alias("target_id"), *shared, "minute")
    events = results.unionByName(scored).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    fans = follows.withColumn("share", F.pmod(F.xxhash64("user_id"), F.lit(SHARES)).cast("int"))
    feed = fans.join(events, ["target_type", "target_id", "share"]).where(F.col("match_date") > F.col("followed_at"))
    is_team = F.col("target_type") == "team"
    return feed.select("user_id", "activity_type", "match_key", F.when(is_team, F.col("target_id")).alias("team_id"),
                       F.when(~is_team, F.col("target_id")).alias("player_id"), "minute", "match_date", "home_score", "away_score")
