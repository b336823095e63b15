"""Declared schemas of the stored tables and raw inputs.

Tables are read with these schemas, never inferred. Timestamps are wall-clock
UTC without a zone (``timestamp_ntz``); ids are 64-bit.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType

LEAGUES = (
    "league_id bigint, name string, country string, tier int, logo_url string, source_id string")

SEASONS = (
    "season_id bigint, year string, start_date date, end_date date, league_id bigint")

TEAMS = (
    "team_id bigint, name string, founded_year int, stadium_name string, city string, "
    "logo_url string, source_id string")

PLAYERS = (
    "player_id bigint, full_name string, dob date, nationality string, position string, "
    "height_cm int, weight_kg int, team_id bigint, source_id string, shirt_number int")

TEAM_SEASONS = (
    "team_season_id bigint, team_id bigint, season_id bigint, points int, wins int, draws int, "
    "losses int, goals_for int, goals_against int, goal_diff int, position int")

MATCHES = (
    "match_id bigint, match_date timestamp_ntz, venue string, home_score_final int, "
    "away_score_final int, home_xg decimal(4,2), away_xg decimal(4,2), attendance int, "
    "referee string, season_id bigint, home_team_id bigint, away_team_id bigint, source_id string")

MATCH_LINEUPS = (
    "lineup_id bigint, is_starter boolean, position_in_match string, minutes_played int, "
    "match_id bigint, player_id bigint, team_id bigint")

MATCH_EVENT = (
    "match_id bigint, event_id bigint, minute int, event_type string, xg decimal(4,3), "
    "xa decimal(4,3), player_id bigint, team_id bigint")

WEB_PAGES = (
    "page_id bigint, url string, fetched_at timestamp_ntz, html string")

USERS = (
    "user_id bigint, username string, email string, full_name string, is_admin boolean, "
    "profile_picture_url string, created_at timestamp_ntz, last_login timestamp_ntz, "
    "is_active boolean")

USER_PREDICTIONS = (
    "prediction_id bigint, user_id bigint, season_id bigint, prediction_type string, "
    "predicted_team_id bigint, predicted_player_id bigint, predicted_value int, "
    "created_at timestamp_ntz, is_correct boolean, points_earned int")

USER_LEADERBOARD = (
    "user_id bigint, username string, total_predictions int, correct_predictions int, "
    "total_points int, accuracy_percentage decimal(5,2), rank int, updated_at timestamp_ntz")

MATCH_REQUEST = (
    "struct<match_id:bigint, home_team_id:bigint, away_team_id:bigint, home_points:int, "
    "home_wins:int, home_draws:int, home_losses:int, home_gf:int, home_ga:int, home_gd:int, "
    "away_points:int, away_wins:int, away_draws:int, away_losses:int, away_gf:int, away_ga:int, "
    "away_gd:int, home_xg:double, away_xg:double, predicted_outcome:string>")

SEASON_REQUEST = (
    "struct<team_id:bigint, wins:int, draws:int, losses:int, goals_for:int, goals_against:int, "
    "goal_diff:int, points:int, predicted_points:int, predicted_position:int>")

ADMIN_VALUES = (
    "struct<name:string, founded_year:int, stadium_name:string, city:string, full_name:string, "
    "position:string, shirt_number:int, height_cm:int, team_id:bigint, home_score_final:int, "
    "away_score_final:int, venue:string, attendance:int>")

API_REQUESTS = (
    "request_id bigint, user_id bigint, kind string, created_at timestamp_ntz, "
    "received_at timestamp_ntz, client string, "
    f"match {MATCH_REQUEST}, season {SEASON_REQUEST}, "
    "follow struct<target_type:string, target_id:bigint>, "
    "signup struct<username:string, email:string, full_name:string>, "
    "admin struct<entity:string, entity_id:bigint, set_fields:array<string>, "
    f"`values`:{ADMIN_VALUES}>")

# The prediction part of a request, as carried through the streaming cooldown.
API_REQUESTS_PAYLOAD = f"kind string, match {MATCH_REQUEST}, season {SEASON_REQUEST}"

TABLE_DDL: dict[str, str] = {
    "leagues": LEAGUES,
    "seasons": SEASONS,
    "teams": TEAMS,
    "players": PLAYERS,
    "team_seasons": TEAM_SEASONS,
    "matches": MATCHES,
    "match_lineups": MATCH_LINEUPS,
    "match_event": MATCH_EVENT,
    "web_pages": WEB_PAGES,
    "users": USERS,
    "user_predictions": USER_PREDICTIONS,
    "api_requests": API_REQUESTS,
    "user_leaderboard": USER_LEADERBOARD,
}



@lru_cache(maxsize=None)
def table_schema(name: str) -> StructType:
    """The declared StructType of a stored table (parsed once per process)."""
    return StructType.fromDDL(TABLE_DDL[name])


# Stored tables and raw inputs. The leaderboard is worked out from them, so it isn't among them.
TABLES = tuple(name for name in TABLE_DDL if name != "user_leaderboard")

# Tables that a season ingest stores by season.
SEASON_FACTS = ("team_seasons", "matches", "match_lineups", "match_event")

# Statistics a match prediction request must carry (xG and match_id may be NULL).
MATCH_STAT_FIELDS = [
    f"{side}_{stat}" for side in ("home", "away")
    for stat in ("points", "wins", "draws", "losses", "gf", "ga", "gd")]

SEASON_REQUEST_FIELDS = [
    "team_id", "wins", "draws", "losses", "goals_for", "goals_against", "goal_diff", "points",
    "predicted_points", "predicted_position"]

PLAYER_POSITIONS = ["Goalkeeper", "Defender", "Midfielder", "Forward"]
PREDICTION_TYPES = ["match_outcome", "season_performance", "season_winner", "top_scorer",
                    "top_assists", "golden_boot"]
GRADED_TYPES = ["match_outcome", "season_performance"]
