"""Table maintenance jobs: deduplication, deletes, patches and the request log."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import maintenance, requests
from matchday.plans.modeling import REQUESTS_ONCE_SQL
from matchday.session import materialize, scratch_dir
from matchday.sources.publish import publish, repeated_keys
from matchday.sources.tables import Catalog

CASCADE_TABLES = ["teams", "players", "team_seasons", "matches", "match_lineups", "match_event",
                  "user_predictions"]


def dedupe_goal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events without repeats of the same match, player, minute and type."""
    return maintenance.dedupe_goal_events(Catalog(spark, data_dir).match_event)


DEDUPE_GOAL_EVENTS_SQL = """
SELECT match_id, event_id, minute, event_type, xg, xa, player_id, team_id FROM match_event
QUALIFY row_number() OVER (PARTITION BY match_id, player_id, minute, event_type
                           ORDER BY event_id) = 1
"""


def _cascade(c: Catalog):
    tables = {n: c.table(n) for n in CASCADE_TABLES}
    targets = maintenance.delete_targets(c.requests(), c.teams, c.players, c.matches)
    return tables, maintenance.cascade_actions(targets, tables)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows deleted or cleared by admin deletes, following cascade and set-null rules."""
    _, actions = _cascade(Catalog(spark, data_dir))
    return actions


def publish_cascade(c: Catalog, out_dir: str) -> dict[str, DataFrame]:
    """Publish all tables after the admin deletes, unless a row still refers to a deleted one."""
    tables, actions = _cascade(c)
    actions = materialize(actions)
    return publish(c.spark, out_dir, maintenance.apply_cascade(tables, actions),
                   lambda stored: maintenance.dangling(stored, actions))


# The column of each table that tells its row's team, player and match.
REFERENCES = {
    "players": {"team_id": "team_id"}, "team_seasons": {"team_id": "team_id"},
    "matches": {"team_id": "home_team_id", "away_team_id": "away_team_id"},
    "match_lineups": {"team_id": "team_id", "player_id": "player_id", "match_id": "match_id"},
    "match_event": {"team_id": "team_id", "player_id": "player_id", "match_id": "match_id"},
    "user_predictions": {"team_id": "predicted_team_id", "player_id": "predicted_player_id"},
}


def cascade_delete_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row left in the tables after the admin deletes, with what it refers to."""
    stored = publish_cascade(Catalog(spark, data_dir), scratch_dir(spark, "after-deletes"))
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.col(maintenance.FIRST_COLUMN[name]).alias("row_key"),
                  *[F.col(REFERENCES[name][c]).alias(c) if c in REFERENCES.get(name, {}) else F.lit(None).cast("bigint").alias(c)
                    for c in ("team_id", "away_team_id", "player_id", "match_id")])
        for name, df in stored.items()])


def publish_admin_log(c: Catalog, out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish all tables after the whole admin log; also returns the rejected requests with reasons."""
    nxt, actions, rejected = maintenance.apply_admin_log(c.requests(), {n: c.table(n) for n in CASCADE_TABLES})

    def faults(stored: dict[str, DataFrame]) -> Iterator[str]:
        yield from maintenance.dangling(stored, actions)
        for name in ("teams", "players", "matches"):
            if repeated := repeated_keys(stored[name], maintenance.FIRST_COLUMN[name]):
                yield f"{repeated} ids of {name} are repeated"

    return publish(c.spark, out_dir, nxt, faults), rejected


def apply_admin_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams, players and matches after all admin creates, patches and deletes in order."""
    stored, _ = publish_admin_log(Catalog(spark, data_dir), scratch_dir(spark, "after-admin-log"))
    return maintenance.admin_view(stored)


CASCADE_DELETE_SQL = f"""
WITH r AS ({REQUESTS_ONCE_SQL}),
t AS (SELECT DISTINCT admin.entity AS target, admin.entity_id AS id FROM r
      WHERE kind = 'admin_delete' AND admin.entity_id IS NOT NULL),
td AS (SELECT id AS team_id FROM t WHERE target = 'team' AND id IN (SELECT team_id FROM teams)),
pd AS (SELECT id AS player_id FROM t WHERE target = 'player'
       AND id IN (SELECT player_id FROM players)),
md AS (SELECT id AS match_id FROM t WHERE target = 'match' AND id IN (SELECT match_id FROM matches)
       UNION SELECT match_id FROM matches WHERE home_team_id IN (SELECT team_id FROM td)
                                            OR away_team_id IN (SELECT team_id FROM td)),
ld AS (SELECT lineup_id FROM match_lineups WHERE match_id IN (SELECT match_id FROM md)
       OR team_id IN (SELECT team_id FROM td) OR player_id IN (SELECT player_id FROM pd)),
ed AS (SELECT event_id FROM match_event WHERE match_id IN (SELECT match_id FROM md)
       OR team_id IN (SELECT team_id FROM td))
SELECT DISTINCT * FROM (
  SELECT 'teams' AS table_name, team_id AS row_key, 'delete' AS action FROM td
  UNION ALL SELECT 'players', player_id, 'delete' FROM pd
  UNION ALL SELECT 'team_seasons', team_season_id, 'delete' FROM team_seasons
    WHERE team_id IN (SELECT team_id FROM td)
  UNION ALL SELECT 'matches', match_id, 'delete' FROM md
  UNION ALL SELECT 'match_lineups', lineup_id, 'delete' FROM ld
  UNION ALL SELECT 'match_event', event_id, 'delete' FROM ed
  UNION ALL SELECT 'players', player_id, 'set_null:team_id' FROM players
    WHERE team_id IN (SELECT team_id FROM td) AND player_id NOT IN (SELECT player_id FROM pd)
  UNION ALL SELECT 'match_event', event_id, 'set_null:player_id' FROM match_event
    WHERE player_id IN (SELECT player_id FROM pd) AND event_id NOT IN (SELECT event_id FROM ed)
  UNION ALL SELECT 'user_predictions', prediction_id, 'set_null:predicted_team_id'
    FROM user_predictions WHERE predicted_team_id IN (SELECT team_id FROM td)
  UNION ALL SELECT 'user_predictions', prediction_id, 'set_null:predicted_player_id'
    FROM user_predictions WHERE predicted_player_id IN (SELECT player_id FROM pd))
"""


def patch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final values of every field that admin patches touched, applied in order."""
    c = Catalog(spark, data_dir)
    final, _ = maintenance.patch_rows(c.requests(), c.teams, c.players, c.matches)
    return final.select("entity", "entity_id", "field", "value")


def request_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request log into a dated table (valid and quarantined), then count per
    received date and kind: distinct requests, valid and invalid."""
    from matchday.streaming.game_streams import ingest_request_log

    loaded = ingest_request_log(spark, data_dir, scratch_dir(spark, "request-log"))
    return (loaded.groupBy("received_date", "kind")
            .agg(F.count_distinct("request_id").alias("requests"),
                 F.count_distinct(F.when(F.col("status") == "valid", F.col("request_id")))
                 .alias("valid"),
                 F.count_distinct(F.when(F.col("status") == "quarantine", F.col("request_id")))
                 .alias("invalid")))


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored teams, players, matches and users that break an entity rule."""
    c = Catalog(spark, data_dir)
    return requests.validate_rows(c.teams, c.players, c.matches, c.users)


VALIDATE_ROWS_SQL = """
WITH t AS (
  SELECT 'teams' AS table_name, team_id AS row_key, [
    CASE WHEN name IS NULL THEN 'name_required' END,
    CASE WHEN length(name) > 100 THEN 'name_too_long' END,
    CASE WHEN length(stadium_name) > 100 THEN 'stadium_too_long' END,
    CASE WHEN length(city) > 100 THEN 'city_too_long' END] AS r FROM teams
  UNION ALL
  SELECT 'players', player_id, [
    CASE WHEN full_name IS NULL THEN 'full_name_required' END,
    CASE WHEN length(full_name) > 150 THEN 'full_name_too_long' END,
    CASE WHEN length(nationality) > 50 THEN 'nationality_too_long' END,
    CASE WHEN height_cm NOT BETWEEN 1 AND 249 THEN 'height_out_of_range' END,
    CASE WHEN weight_kg NOT BETWEEN 1 AND 199 THEN 'weight_out_of_range' END,
    CASE WHEN shirt_number NOT BETWEEN 1 AND 99 THEN 'shirt_out_of_range' END,
    CASE WHEN position IS NOT NULL AND position NOT IN ('Goalkeeper', 'Defender', 'Midfielder',
      'Forward') THEN 'position_invalid' END] FROM players
  UNION ALL
  SELECT 'matches', match_id, [
    CASE WHEN match_date IS NULL THEN 'match_date_required' END,
    CASE WHEN season_id IS NULL THEN 'season_required' END,
    CASE WHEN home_team_id IS NULL THEN 'home_team_required' END,
    CASE WHEN away_team_id IS NULL THEN 'away_team_required' END,
    CASE WHEN home_score_final < 0 OR away_score_final < 0 THEN 'negative_score' END,
    CASE WHEN attendance < 0 THEN 'negative_attendance' END,
    CASE WHEN length(venue) > 100 THEN 'venue_too_long' END] FROM matches
  UNION ALL
  SELECT 'users', user_id, [
    CASE WHEN username IS NULL OR length(username) NOT BETWEEN 3 AND 50 THEN 'username_length' END,
    CASE WHEN email IS NULL OR NOT regexp_full_match(email, '[^@]+@[^@]+\\.[^@]+')
           OR length(email) > 100 THEN 'email_invalid' END,
    CASE WHEN length(full_name) > 150 THEN 'full_name_too_long' END] FROM users)
SELECT table_name, row_key, list_sort(list_distinct(list_filter(r, lambda x: x IS NOT NULL)))
  AS reasons
FROM t WHERE len(list_filter(r, lambda x: x IS NOT NULL)) > 0
"""
