"""Training sets and statistics as headed CSV folders, read back with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MATCH_OUTCOMES_CSV = (
    "match_id bigint, match_date date, home_team string, away_team string, "
    "home_score_final int, away_score_final int, result string, home_xg double, away_xg double, "
    "venue string, attendance int, season string, home_points int, home_wins int, "
    "home_draws int, home_losses int, home_gf int, home_ga int, home_gd int, away_points int, "
    "away_wins int, away_draws int, away_losses int, away_gf int, away_ga int, away_gd int")

TEAM_SEASON_PERFORMANCE_CSV = (
    "team_season_id bigint, team_id bigint, season_id bigint, team string, season string, "
    "points int, wins int, draws int, losses int, goals_for int, goals_against int, "
    "goal_diff int, position int, league string, country string")

PLAYER_GOAL_STATS_CSV = (
    "player_id bigint, full_name string, position string, nationality string, shirt_number int, "
    "team string, matches_played bigint, goals_scored bigint, avg_minutes double, starts bigint")

MATCH_EVENTS_CSV = (
    "event_id bigint, match_id bigint, match_date date, home_team string, away_team string, minute int, "
    "event_type string, xg double, player_name string, position string, player_team string")

MATCH_LINEUPS_CSV = (
    "lineup_id bigint, match_id bigint, match_date date, home_team string, away_team string, "
    "player_name string, position string, player_team string, is_starter boolean, minutes_played int")

CSV_SCHEMAS = {"match_outcomes": MATCH_OUTCOMES_CSV,
               "team_season_performance": TEAM_SEASON_PERFORMANCE_CSV,
               "player_goal_stats": PLAYER_GOAL_STATS_CSV, "match_events": MATCH_EVENTS_CSV,
               "match_lineups": MATCH_LINEUPS_CSV}


def write_training_csv(df: DataFrame, path: str) -> None:
    """Headed CSV folder; NULL is an empty field, an empty string is quoted ("")."""
    (df.write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_training_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a training CSV folder with its declared column types, never inferred."""
    return (spark.read.schema(CSV_SCHEMAS[kind]).option("header", True)
            .option("mode", "FAILFAST").option("multiLine", True)
            # An unquoted empty field is NULL and a quoted one ("") the empty
            # string: a NUL sentinel keeps Spark from folding both into NULL.
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def round_trip_report(spark: SparkSession, written: dict[str, DataFrame],
                      root: str) -> DataFrame:
    """Write each dataset, read it back, and report counts and multiset equality."""
    parts = []
    for name, df in written.items():
        path = f"{root}/{name}"
        write_training_csv(df, path)
        back = read_training_csv(spark, path, name)
        src = df
        n_w = src.count()
        n_r = back.count()
        diff = src.exceptAll(back).limit(1).count() + back.exceptAll(src).limit(1).count()
        parts.append((name, n_w, n_r, n_w == n_r and diff == 0))
    return spark.createDataFrame(parts, "dataset string, rows_written bigint, rows_read bigint, "
                                        "same boolean")
