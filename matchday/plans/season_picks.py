"""Settling fans' picks for a whole season once it has ended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import game, season_picks
from matchday.plans.maintenance import DEDUPE_GOAL_EVENTS_SQL
from matchday.plans.training import snapshot_faults
from matchday.session import materialize, scratch_dir
from matchday.sources.publish import publish
from matchday.sources.tables import Catalog


def settle_picks(c: Catalog, out_dir: str, as_of: dt.date) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish the predictions with ended seasons' picks settled and the leaderboard; also returns the settled picks."""
    judged = materialize(season_picks.judge_season_picks(
        c.user_predictions, c.seasons, c.team_seasons, c.matches, c.match_event, as_of))
    after = season_picks.with_verdicts(judged, c.user_predictions.columns)
    settled = judged.where(F.col("verdict").isNotNull())
    others = judged.where(F.col("verdict").isNull()).select(c.user_predictions.columns)
    stored = publish(c.spark, out_dir, {"user_predictions": after, "user_leaderboard": game.board_snapshot(c.users, after)},
                     snapshot_faults(others, settled.count()))
    return stored, settled


def settle_season_predictions(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2027, 1, 10)) -> DataFrame:
    """Picks for champions, top scorers and most assists, settled for the seasons that ended by ``as_of``."""
    _, settled = settle_picks(Catalog(spark, data_dir), scratch_dir(spark, "settled-predictions"), as_of)
    return settled.select("prediction_id", "user_id", "prediction_type", "season_label", F.col("verdict").alias("is_correct"),
                          F.col("verdict").cast("int").alias("points_earned"))


SETTLE_SEASON_PREDICTIONS_SQL = f"""
WITH p AS (
  SELECT *, year(created_at - INTERVAL 5 MONTH) AS y FROM user_predictions WHERE is_correct IS NULL
    AND prediction_type IN ('season_winner', 'top_scorer', 'top_assists', 'golden_boot')),
o AS (SELECT *, y || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season_label FROM p
      WHERE make_date(y + 1, 5, 31) <= DATE '2027-01-10'),
n AS (SELECT m.season_id, e.event_type, e.player_id, count(*) AS n
      FROM ({DEDUPE_GOAL_EVENTS_SQL}) e JOIN matches m ON m.match_id = e.match_id
      WHERE e.player_id IS NOT NULL GROUP BY ALL),
j AS (
  SELECT o.*, CASE WHEN prediction_type = 'season_winner' THEN EXISTS (
      SELECT 1 FROM team_seasons t JOIN seasons s ON s.season_id = t.season_id
      WHERE s.year = o.season_label AND t.team_id = o.predicted_team_id AND t.position = 1)
    ELSE EXISTS (
      SELECT 1 FROM n JOIN seasons s ON s.season_id = n.season_id
      JOIN (SELECT season_id, event_type, max(n) AS most FROM n GROUP BY ALL) b
        ON b.season_id = n.season_id AND b.event_type = n.event_type AND b.most = n.n
      WHERE s.year = o.season_label AND n.player_id = o.predicted_player_id
        AND n.event_type = CASE WHEN o.prediction_type = 'top_assists' THEN 'Assist' ELSE 'Goal' END) END AS ok,
    EXISTS (SELECT 1 FROM team_seasons t JOIN seasons s ON s.season_id = t.season_id
            WHERE s.year = o.season_label AND t.team_id = o.predicted_team_id AND t.position IS NULL) AS unplaced
  FROM o WHERE season_label IN (SELECT year FROM seasons))
SELECT prediction_id, user_id, prediction_type, season_label, ok AS is_correct, CAST(ok AS INTEGER) AS points_earned
FROM j WHERE ok OR prediction_type <> 'season_winner' OR NOT unplaced
"""
