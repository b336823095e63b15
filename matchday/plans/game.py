"""Prediction-game read jobs and request checks, with DuckDB SQL stating the same results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import game, requests, standings, submissions
from matchday.plans.modeling import REQUESTS_ONCE_SQL
from matchday.session import materialize, scratch_dir
from matchday.sources.publish import lost_rows, publish, repeated_keys
from matchday.sources.tables import Catalog

# ---------------------------------------------------------------- user statistics


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's prediction count, correct count, points and accuracy."""
    c = Catalog(spark, data_dir)
    return game.user_stats(c.users, c.user_predictions)


USER_TOTALS_SQL = """
SELECT user_id, CAST(COUNT(*) AS INTEGER) AS total_predictions,
       CAST(COUNT(*) FILTER (WHERE is_correct) AS INTEGER) AS correct_predictions,
       CAST(COALESCE(SUM(points_earned), 0) AS INTEGER) AS total_points
FROM user_predictions GROUP BY user_id
"""

ACCURACY_SQL = """CAST(CASE WHEN total_predictions > 0
  THEN ROUND(CAST(correct_predictions AS DECIMAL(18,6)) * 100 / total_predictions, 2)
  ELSE 0 END AS DECIMAL(5,2))"""

USER_STATS_SQL = f"""
SELECT u.user_id, COALESCE(t.total_predictions, 0) AS total_predictions,
       COALESCE(t.correct_predictions, 0) AS correct_predictions,
       COALESCE(t.total_points, 0) AS total_points,
       {ACCURACY_SQL.replace('total_predictions', 'COALESCE(t.total_predictions, 0)')
                    .replace('correct_predictions', 'COALESCE(t.correct_predictions, 0)')}
         AS accuracy_percentage
FROM users u LEFT JOIN ({USER_TOTALS_SQL}) t ON t.user_id = u.user_id
"""

LEADERBOARD_SQL = f"""
SELECT t.*, {ACCURACY_SQL} AS accuracy_percentage,
       CAST(row_number() OVER (ORDER BY total_points DESC, t.user_id) AS INTEGER) AS row_rank,
       CAST(rank() OVER (ORDER BY total_points DESC) AS INTEGER) AS tie_rank
FROM ({USER_TOTALS_SQL}) t WHERE t.user_id IN (SELECT user_id FROM users)
"""


def leaderboard_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by points: row rank (ties by user id) and standard tied rank."""
    c = Catalog(spark, data_dir)
    return game.leaderboard_rank(c.users, c.user_predictions)


LEADERBOARD_RANK_SQL = f"""
SELECT user_id, total_points, row_rank, tie_rank FROM ({LEADERBOARD_SQL})
"""


def leaderboard_page(spark: SparkSession, data_dir: str, skip: int = 0,
                     limit: int = 10) -> DataFrame:
    """The top ten of the leaderboard with counts and accuracy."""
    c = Catalog(spark, data_dir)
    return game.leaderboard_page(c.users, c.user_predictions, skip, limit)


LEADERBOARD_PAGE_SQL = f"""
SELECT l.row_rank, l.user_id, u.username, l.total_points, l.total_predictions,
       l.correct_predictions, l.accuracy_percentage
FROM ({LEADERBOARD_SQL}) l JOIN users u ON u.user_id = l.user_id
WHERE l.row_rank > 0 AND l.row_rank <= 10
"""


def backfill_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored leaderboard with its ranks; rows without one get their overall position."""
    return game.backfill_rank(Catalog(spark, data_dir).user_leaderboard)


BACKFILL_RANK_SQL = """
SELECT user_id, username, total_points, total_predictions, correct_predictions,
       COALESCE(accuracy_percentage, CAST(0 AS DECIMAL(5,2))) AS accuracy_percentage,
       COALESCE(rank, CAST(row_number() OVER (ORDER BY COALESCE(total_points, 0) DESC, user_id)
                           AS INTEGER)) AS rank
FROM user_leaderboard
"""


def publish_leaderboard(c: Catalog, out_dir: str) -> dict[str, DataFrame]:
    """Publish the users with all accepted sign-ups, and the leaderboard brought up to date."""
    new, _ = submissions.register_users(c.requests(), c.users)
    opened, _ = submissions.new_user_rows(new)
    opened = materialize(opened)

    def faults(stored: dict[str, DataFrame]) -> Iterator[str]:
        if lost := lost_rows(c.users, stored["users"]):
            yield f"{lost} users are lost or changed"
        if repeated := repeated_keys(stored["users"], "user_id"):
            yield f"{repeated} user ids are repeated"
        ranks = stored["user_leaderboard"].agg(F.count("*"), F.count_distinct("rank"), F.max("rank")).first()
        if len({ranks[0], ranks[1], ranks[2] or 0}) > 1:
            yield "leaderboard ranks have gaps or repeats"

    return publish(c.spark, out_dir, {
        "users": c.users.unionByName(opened),
        "user_leaderboard": game.refreshed_leaderboard(c.users, opened, c.user_predictions, c.user_leaderboard)}, faults)


def refresh_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard with new sign-ups and current points, and how far each user moved."""
    return publish_leaderboard(Catalog(spark, data_dir), scratch_dir(spark, "leaderboard"))["user_leaderboard"]


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's profile with counts, accuracy and leaderboard rank."""
    c = Catalog(spark, data_dir)
    return game.user_profiles(c.users, c.user_predictions)


USER_PROFILES_SQL = f"""
SELECT u.user_id, u.username, u.email, u.full_name, u.is_active, s.total_predictions,
       s.correct_predictions, s.total_points, s.accuracy_percentage, l.row_rank AS rank
FROM users u JOIN ({USER_STATS_SQL}) s ON s.user_id = u.user_id
LEFT JOIN ({LEADERBOARD_SQL}) l ON l.user_id = u.user_id
"""


def latest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's newest stored prediction of each type."""
    return game.latest_submission(Catalog(spark, data_dir).user_predictions)


LATEST_SUBMISSION_SQL = """
SELECT user_id, prediction_type, prediction_id, created_at FROM user_predictions
QUALIFY row_number() OVER (PARTITION BY user_id, prediction_type
                           ORDER BY created_at DESC NULLS LAST, prediction_id DESC) = 1
"""


def prediction_history(spark: SparkSession, data_dir: str, skip: int = 0,
                       limit: int = 50) -> DataFrame:
    """Each user's fifty newest stored predictions, newest first."""
    return game.prediction_history(Catalog(spark, data_dir).user_predictions, skip, limit)


PREDICTION_HISTORY_SQL = """
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
           ORDER BY created_at DESC NULLS LAST, prediction_id DESC) AS INTEGER) AS position,
         prediction_id, prediction_type, created_at, is_correct, points_earned
  FROM user_predictions)
WHERE position > 0 AND position <= 50
"""

ELIGIBILITY_AS_OF = dt.datetime(2026, 8, 1, 0, 0, 0)


def eligibility(spark: SparkSession, data_dir: str,
                as_of: dt.datetime = ELIGIBILITY_AS_OF) -> DataFrame:
    """Whether each user may predict each graded type at as_of, and when next."""
    c = Catalog(spark, data_dir)
    return game.eligibility(c.users, c.user_predictions, as_of)


ELIGIBILITY_SQL = """
WITH last AS (
  SELECT user_id, prediction_type, MAX(created_at) AS last_at FROM user_predictions
  GROUP BY ALL)
SELECT u.user_id, t.prediction_type, l.last_at,
       l.last_at IS NULL OR TIMESTAMP '2026-08-01 00:00:00' >= l.last_at + INTERVAL 24 HOURS
         AS can_predict,
       CASE WHEN NOT (l.last_at IS NULL
                      OR TIMESTAMP '2026-08-01 00:00:00' >= l.last_at + INTERVAL 24 HOURS)
            THEN l.last_at + INTERVAL 24 HOURS END AS next_available
FROM users u CROSS JOIN (VALUES ('match_outcome'), ('season_performance')) t(prediction_type)
LEFT JOIN last l ON l.user_id = u.user_id AND l.prediction_type = t.prediction_type
"""


def assign_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar-year season of each prediction request, or that it needs one."""
    c = Catalog(spark, data_dir)
    return game.assign_season(c.requests(), c.seasons)


ASSIGN_SEASON_SQL = f"""
SELECT r.request_id, strftime(r.received_at, '%Y') AS year, s.season_id,
       s.season_id IS NULL AS needs_new
FROM ({REQUESTS_ONCE_SQL}) r
LEFT JOIN (SELECT year, MIN(season_id) AS season_id FROM seasons GROUP BY year) s
  ON s.year = strftime(r.received_at, '%Y')
WHERE r.kind IN ('match_prediction', 'season_prediction')
"""


def missing_calendar_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons rows to create for request years that no season is labelled with."""
    c = Catalog(spark, data_dir)
    return game.missing_calendar_seasons(game.assign_season(c.requests(), c.seasons),
                                         c.seasons, c.leagues)


# ---------------------------------------------------------------- request checks


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid request with its reasons."""
    return requests.validate_requests(Catalog(spark, data_dir).requests())


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming a team, player or match that does not exist."""
    c = Catalog(spark, data_dir)
    return requests.check_references(c.requests(), c.teams, c.players, c.matches)


CHECK_REFERENCES_SQL = f"""
WITH r AS ({REQUESTS_ONCE_SQL}), refs AS (
  SELECT request_id, 'team' AS target, match.home_team_id AS id FROM r
    WHERE kind = 'match_prediction'
  UNION ALL SELECT request_id, 'team', match.away_team_id FROM r WHERE kind = 'match_prediction'
  UNION ALL SELECT request_id, 'team', season.team_id FROM r WHERE kind = 'season_prediction'
  UNION ALL SELECT request_id, 'team', admin."values".team_id FROM r WHERE kind LIKE 'admin_%'
  UNION ALL SELECT request_id, follow.target_type, follow.target_id FROM r
    WHERE kind IN ('follow', 'unfollow') AND follow.target_type IN ('team', 'player')
  UNION ALL SELECT request_id, admin.entity, admin.entity_id FROM r
    WHERE kind IN ('admin_patch', 'admin_delete') AND admin.entity IN ('team', 'player', 'match')
), keys AS (
  SELECT 'team' AS target, team_id AS id FROM teams
  UNION ALL SELECT 'player', player_id FROM players
  UNION ALL SELECT 'match', match_id FROM matches)
SELECT request_id, list_sort(list_distinct(list('unknown_' || target))) AS reasons
FROM refs WHERE id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM keys k WHERE k.target = refs.target AND k.id = refs.id)
GROUP BY request_id
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups whose username or email is taken or repeats an earlier sign-up."""
    c = Catalog(spark, data_dir)
    return requests.check_unique(c.requests(), c.users)


CHECK_UNIQUE_SQL = f"""
WITH s AS (
  SELECT request_id, received_at, signup.username AS username, signup.email AS email
  FROM ({REQUESTS_ONCE_SQL}) WHERE kind = 'signup'
), flags AS (
  SELECT request_id, list_sort(list_filter([
    CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.username = s.username)
         THEN 'username_taken' END,
    CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.email = s.email) THEN 'email_taken' END,
    CASE WHEN EXISTS (SELECT 1 FROM s e WHERE (e.received_at, e.request_id)
                        < (s.received_at, s.request_id)
                        AND (e.username = s.username OR e.email = s.email))
         THEN 'duplicate_in_batch' END], lambda x: x IS NOT NULL)) AS reasons
  FROM s)
SELECT request_id, reasons FROM flags WHERE len(reasons) > 0
"""


# ---------------------------------------------------------------- standings


def standings_from_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's league table derived from stored match results."""
    c = Catalog(spark, data_dir)
    return standings.standings_from_matches(c.matches, c.teams)


SIDES_SQL = """
WITH played AS (
  SELECT * FROM matches WHERE home_score_final IS NOT NULL AND away_score_final IS NOT NULL)
SELECT season_id, home_team_id AS team_id, home_score_final AS gf, away_score_final AS ga
FROM played
UNION ALL
SELECT season_id, away_team_id, away_score_final, home_score_final FROM played
"""

LEAGUE_TABLE_SQL = f"""
WITH t AS (
  SELECT season_id, team_id, CAST(COUNT(*) AS INTEGER) AS played,
         CAST(COUNT(*) FILTER (WHERE gf > ga) AS INTEGER) AS wins,
         CAST(COUNT(*) FILTER (WHERE gf = ga) AS INTEGER) AS draws,
         CAST(COUNT(*) FILTER (WHERE gf < ga) AS INTEGER) AS losses,
         CAST(SUM(gf) AS INTEGER) AS goals_for, CAST(SUM(ga) AS INTEGER) AS goals_against
  FROM ({SIDES_SQL}) GROUP BY ALL)
SELECT *, goals_for - goals_against AS goal_diff, 3 * wins + draws AS points,
       CAST(row_number() OVER (PARTITION BY season_id ORDER BY 3 * wins + draws DESC,
            goals_for - goals_against DESC, goals_for DESC, team_id) AS INTEGER) AS position
FROM t
"""

STANDINGS_FROM_MATCHES_SQL = f"""
SELECT l.season_id, l.team_id, tm.name AS team_name, l.position, l.played, l.wins, l.draws,
       l.losses, l.goals_for, l.goals_against, l.goal_diff, l.points
FROM ({LEAGUE_TABLE_SQL}) l LEFT JOIN teams tm ON tm.team_id = l.team_id
"""


def reconcile_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored team-seasons that disagree with the tables derived from matches."""
    c = Catalog(spark, data_dir)
    return standings.reconcile_standings(c.team_seasons, c.matches)


RECONCILE_STANDINGS_SQL = f"""
WITH d AS ({LEAGUE_TABLE_SQL})
SELECT COALESCE(s.team_id, d.team_id) AS team_id, COALESCE(s.season_id, d.season_id) AS season_id,
       CASE WHEN d.team_id IS NULL THEN 'missing_derived'
            WHEN s.team_id IS NULL THEN 'missing_stored' ELSE 'mismatch' END AS status,
       s.points AS stored_points, d.points AS derived_points,
       s.wins + s.draws + s.losses AS stored_played, d.played AS derived_played,
       s.goals_for AS stored_goals_for, d.goals_for AS derived_goals_for,
       s.goals_against AS stored_goals_against, d.goals_against AS derived_goals_against
FROM team_seasons s FULL OUTER JOIN d ON s.team_id = d.team_id AND s.season_id = d.season_id
WHERE s.team_id IS NULL OR d.team_id IS NULL
   OR s.points IS DISTINCT FROM d.points OR s.wins IS DISTINCT FROM d.wins
   OR s.draws IS DISTINCT FROM d.draws OR s.losses IS DISTINCT FROM d.losses
   OR s.goals_for IS DISTINCT FROM d.goals_for OR s.goals_against IS DISTINCT FROM d.goals_against
"""


def init_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeroed 2026-27 standings rows for every team of each league's latest season."""
    c = Catalog(spark, data_dir)
    return standings.init_team_seasons(c.leagues, c.seasons, c.team_seasons)


INIT_TEAM_SEASONS_SQL = """
WITH labelled AS (
  SELECT * FROM seasons WHERE regexp_full_match(year, '[0-9]{4}-[0-9]{2}')
    AND league_id IS NOT NULL AND league_id IN (SELECT league_id FROM leagues)),
latest AS (
  SELECT l.league_id, l.season_id FROM labelled l
  WHERE l.year = (SELECT MAX(year) FROM labelled x WHERE x.league_id = l.league_id)),
teams AS (
  SELECT DISTINCT la.league_id, ts.team_id FROM team_seasons ts
  JOIN latest la ON la.season_id = ts.season_id)
SELECT league_id, '2026-27' AS year, team_id, 0 AS points, 0 AS wins, 0 AS draws, 0 AS losses,
       0 AS goals_for, 0 AS goals_against, 0 AS goal_diff,
       CAST(row_number() OVER (PARTITION BY league_id ORDER BY team_id) AS INTEGER) AS position
FROM teams
"""


def team_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's season: position, points, xG for and against, goals, top scorer, cards."""
    c = Catalog(spark, data_dir)
    return standings.team_season_report(c.matches, c.match_event)


TEAM_SEASON_REPORT_SQL = f"""
WITH lt AS ({LEAGUE_TABLE_SQL}),
xg AS (
  SELECT season_id, team_id, AVG(xf) AS avg_xg_for, AVG(xa) AS avg_xg_against FROM (
    SELECT season_id, home_team_id AS team_id, CAST(home_xg AS DOUBLE) AS xf,
           CAST(away_xg AS DOUBLE) AS xa FROM matches
    WHERE home_score_final IS NOT NULL AND away_score_final IS NOT NULL
      AND home_xg IS NOT NULL AND away_xg IS NOT NULL
    UNION ALL
    SELECT season_id, away_team_id, CAST(away_xg AS DOUBLE), CAST(home_xg AS DOUBLE) FROM matches
    WHERE home_score_final IS NOT NULL AND away_score_final IS NOT NULL
      AND home_xg IS NOT NULL AND away_xg IS NOT NULL)
  GROUP BY ALL),
ev AS (SELECT e.*, m.season_id FROM match_event e JOIN matches m ON m.match_id = e.match_id),
goals AS (SELECT DISTINCT season_id, team_id, match_id, player_id, minute FROM ev
          WHERE event_type = 'Goal'),
eg AS (SELECT season_id, team_id, COUNT(*) AS event_goals FROM goals GROUP BY ALL),
pp AS (SELECT season_id, team_id, player_id, COUNT(*) AS g FROM goals
       WHERE player_id IS NOT NULL GROUP BY ALL),
top AS (SELECT season_id, team_id, player_id AS top_scorer_id, g AS top_scorer_goals FROM pp
        QUALIFY row_number() OVER (PARTITION BY season_id, team_id ORDER BY g DESC, player_id) = 1),
cards AS (SELECT season_id, team_id, COUNT(*) AS cards FROM ev
          WHERE event_type IN ('Yellow Card', 'Red Card') GROUP BY ALL)
SELECT lt.season_id, lt.team_id, lt.position, lt.played, lt.points, xg.avg_xg_for,
       xg.avg_xg_against, COALESCE(eg.event_goals, 0) AS event_goals, top.top_scorer_id,
       COALESCE(top.top_scorer_goals, 0) AS top_scorer_goals, COALESCE(cards.cards, 0) AS cards
FROM lt
LEFT JOIN xg ON xg.season_id = lt.season_id AND xg.team_id = lt.team_id
LEFT JOIN eg ON eg.season_id = lt.season_id AND eg.team_id = lt.team_id
LEFT JOIN top ON top.season_id = lt.season_id AND top.team_id = lt.team_id
LEFT JOIN cards ON cards.season_id = lt.season_id AND cards.team_id = lt.team_id
"""


def team_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's season points, and its last five results as letters, newest first."""
    c = Catalog(spark, data_dir)
    return standings.team_form_table(c.matches, c.teams)


TEAM_FORM_TABLE_SQL = """
WITH sides AS (
  SELECT season_id, home_team_id AS team_id, match_date, match_id, 0 AS side,
         home_score_final - away_score_final AS margin FROM matches
  UNION ALL
  SELECT season_id, away_team_id, match_date, match_id, 1, away_score_final - home_score_final
  FROM matches),
results AS (
  SELECT *, CASE WHEN margin > 0 THEN 'W' WHEN margin = 0 THEN 'D' ELSE 'L' END AS letter,
         row_number() OVER (PARTITION BY season_id, team_id
                            ORDER BY match_date DESC, match_id DESC, side) AS nth
  FROM sides WHERE margin IS NOT NULL)
SELECT r.season_id, r.team_id, ANY_VALUE(t.name) AS team_name, CAST(COUNT(*) AS INTEGER) AS played,
       CAST(3 * COUNT(*) FILTER (WHERE letter = 'W') + COUNT(*) FILTER (WHERE letter = 'D')
            AS INTEGER) AS points,
       STRING_AGG(letter, '' ORDER BY nth) FILTER (WHERE nth <= 5) AS form
FROM results r LEFT JOIN teams t ON t.team_id = r.team_id GROUP BY r.season_id, r.team_id
"""
