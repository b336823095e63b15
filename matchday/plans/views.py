"""Read-path jobs over a snapshot folder, with DuckDB SQL stating the same result beside each.

Each job takes (spark, data_dir) and returns a lazy DataFrame. The SQL
constants state the same result over the tables registered as views under
their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.operators import views
from matchday.sources.tables import Catalog


def recent_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each team's ten most recent matches with both team names, newest first."""
    c = Catalog(spark, data_dir)
    return views.recent_matches(c.teams, c.matches, k)


RECENT_MATCHES_SQL = """
WITH sides AS (
  SELECT t.team_id, m.match_id, m.match_date, m.home_team_id, m.away_team_id,
         m.home_score_final, m.away_score_final
  FROM matches m JOIN teams t ON t.team_id = m.home_team_id
  UNION
  SELECT t.team_id, m.match_id, m.match_date, m.home_team_id, m.away_team_id,
         m.home_score_final, m.away_score_final
  FROM matches m JOIN teams t ON t.team_id = m.away_team_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_id
                               ORDER BY match_date DESC, match_id DESC) AS recency
  FROM sides
)
SELECT r.team_id, CAST(r.recency AS INTEGER) AS recency, r.match_id, r.match_date,
       r.home_team_id, h.name AS home_name, r.away_team_id, a.name AS away_name,
       r.home_score_final, r.away_score_final
FROM ranked r
LEFT JOIN teams h ON h.team_id = r.home_team_id
LEFT JOIN teams a ON a.team_id = r.away_team_id
WHERE r.recency <= 10
"""


def team_players(spark: SparkSession, data_dir: str, team_id: int | None = None) -> DataFrame:
    """The squad of one team, or every player when no team is given."""
    return views.team_players(Catalog(spark, data_dir).players, team_id)


TEAM_PLAYERS_SQL = "SELECT * FROM players"


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every team, the matches it played at home or away."""
    c = Catalog(spark, data_dir)
    return views.team_matches(c.teams, c.matches)


TEAM_MATCHES_SQL = """
SELECT t.team_id, m.match_id, t.team_id = m.home_team_id AS is_home,
       CASE WHEN t.team_id = m.home_team_id THEN m.away_team_id ELSE m.home_team_id END
         AS opponent_id,
       m.match_date, m.home_score_final, m.away_score_final
FROM teams t JOIN matches m ON t.team_id = m.home_team_id OR t.team_id = m.away_team_id
"""


def matches_with_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with both teams attached as nested records."""
    c = Catalog(spark, data_dir)
    return views.matches_with_teams(c.matches, c.teams)


MATCHES_WITH_TEAMS_SQL = """
SELECT m.match_id, m.match_date, m.season_id, m.venue, m.home_score_final,
       m.away_score_final, m.home_xg, m.away_xg,
       {'team_id': h.team_id, 'name': h.name, 'founded_year': h.founded_year,
        'stadium_name': h.stadium_name, 'city': h.city, 'logo_url': h.logo_url,
        'source_id': h.source_id} AS home,
       {'team_id': a.team_id, 'name': a.name, 'founded_year': a.founded_year,
        'stadium_name': a.stadium_name, 'city': a.city, 'logo_url': a.logo_url,
        'source_id': a.source_id} AS away
FROM matches m JOIN teams h ON h.team_id = m.home_team_id
JOIN teams a ON a.team_id = m.away_team_id
"""


def paginate_matches(spark: SparkSession, data_dir: str, skip: int = 100,
                     limit: int = 100) -> DataFrame:
    """One page of matches, newest first (default: the second page of 100)."""
    return views.paginate_matches(Catalog(spark, data_dir).matches, skip, limit)


PAGINATE_MATCHES_SQL = """
SELECT * EXCLUDE (referee) FROM (
  SELECT row_number() OVER (ORDER BY match_date DESC, match_id DESC) AS position, *
  FROM matches)
WHERE position > 100 AND position <= 200
"""


def public_match_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches projected to their public columns (no referee)."""
    return views.public_match_view(Catalog(spark, data_dir).matches)


PUBLIC_MATCH_VIEW_SQL = "SELECT * EXCLUDE (referee) FROM matches"


def players_with_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player with an optional nested team record."""
    c = Catalog(spark, data_dir)
    return views.players_with_team(c.players, c.teams)


PLAYERS_WITH_TEAM_SQL = """
SELECT p.*, CASE WHEN t.team_id IS NULL THEN NULL ELSE
       {'team_id': t.team_id, 'name': t.name, 'founded_year': t.founded_year,
        'stadium_name': t.stadium_name, 'city': t.city, 'logo_url': t.logo_url,
        'source_id': t.source_id} END AS team
FROM players p LEFT JOIN teams t ON t.team_id = p.team_id
"""


def lookup_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team id that prediction requests name, flagged when unknown."""
    c = Catalog(spark, data_dir)
    return views.lookup_teams(c.api_requests, c.teams)


LOOKUP_TEAMS_SQL = """
WITH ids AS (
  SELECT DISTINCT id AS team_id FROM (
    SELECT match.home_team_id AS id FROM api_requests
      WHERE kind IN ('match_prediction', 'season_prediction')
    UNION ALL SELECT match.away_team_id FROM api_requests
      WHERE kind IN ('match_prediction', 'season_prediction')
    UNION ALL SELECT season.team_id FROM api_requests
      WHERE kind IN ('match_prediction', 'season_prediction'))
  WHERE id IS NOT NULL)
SELECT i.team_id, t.team_id IS NOT NULL AS found, t.name
FROM ids i LEFT JOIN teams t ON t.team_id = i.team_id
"""
