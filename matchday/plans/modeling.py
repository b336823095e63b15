"""Feature, split, scaling and metric jobs, with DuckDB SQL stating the same results.

The metric jobs score formula-made stand-in predictions (stated in each
docstring) so that their results can be checked exactly; the trained models
are scored by the same operators in ``matchday.plans.training``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.functions.exprs import nz
from matchday.operators import datasets, features, metrics, requests
from matchday.operators.features import MATCH_FEATURES, SEASON_FEATURES
from matchday.plans.datasets import MATCH_OUTCOMES_SQL, TEAM_SEASON_PERFORMANCE_SQL
from matchday.sources.schemas import MATCH_STAT_FIELDS, SEASON_REQUEST_FIELDS
from matchday.sources.tables import Catalog

# ---------------------------------------------------------------- shared inputs


def _outcomes(c: Catalog) -> DataFrame:
    return datasets.match_outcomes(c.matches, c.teams, c.seasons, c.team_seasons)


def _performance(c: Catalog) -> DataFrame:
    return datasets.team_season_performance(c.team_seasons, c.teams, c.seasons, c.leagues)


def valid_match_requests(c: Catalog) -> DataFrame:
    return requests.valid_requests(c.requests(), ("match_prediction",))


def valid_season_requests(c: Catalog) -> DataFrame:
    return requests.valid_requests(c.requests(), ("season_prediction",))


REQUESTS_ONCE_SQL = """
SELECT * FROM api_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
"""

VALID_MATCH_REQUESTS_SQL = f"""
SELECT request_id, user_id, received_at, match.*
FROM ({REQUESTS_ONCE_SQL})
WHERE kind = 'match_prediction'
  AND {' AND '.join(f'match.{c} IS NOT NULL'
                    for c in ['home_team_id', 'away_team_id', *MATCH_STAT_FIELDS])}
  AND match.predicted_outcome IN ('H', 'D', 'A')
"""

VALID_SEASON_REQUESTS_SQL = f"""
SELECT request_id, user_id, received_at, season.*
FROM ({REQUESTS_ONCE_SQL})
WHERE kind = 'season_prediction'
  AND {' AND '.join(f'season.{c} IS NOT NULL' for c in SEASON_REQUEST_FIELDS)}
"""


def _div_sql(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def match_feature_sql(xg_rule: str) -> str:
    """SELECT list of the 23 features over home_/away_ statistic columns."""
    f = {"home_advantage": "1.0"}
    for s in ("home", "away"):
        d = f"({s}_wins + {s}_draws + {s}_losses + 1)"
        f[f"{s}_form"] = _div_sql(f"{s}_points", d)
        f[f"{s}_attack"] = _div_sql(f"{s}_gf", d)
        f[f"{s}_defense"] = _div_sql(f"{s}_ga", d)
        f[f"{s}_gd_per_game"] = _div_sql(f"{s}_gd", d)
        f[f"{s}_win_rate"] = _div_sql(f"{s}_wins", d)
    f["points_diff"] = "CAST(home_points AS DOUBLE) - away_points"
    f["gd_diff"] = "CAST(home_gd AS DOUBLE) - away_gd"
    for n in ("form", "attack", "defense"):
        f[f"{n}_diff"] = f"({f[f'home_{n}']} - {f[f'away_{n}']})"
    for c in ("home_points", "away_points", "home_gd", "away_gd"):
        f[c] = f"CAST({c} AS DOUBLE)"
    if xg_rule == "each":
        f["xg_diff"] = "COALESCE(home_xg, 0) - COALESCE(away_xg, 0)"
        f["home_xg_per_match"] = "home_xg"
        f["away_xg_per_match"] = "away_xg"
    else:
        both = "home_xg IS NOT NULL AND away_xg IS NOT NULL"
        f["xg_diff"] = f"CASE WHEN {both} THEN home_xg - away_xg END"
        f["home_xg_per_match"] = f"CASE WHEN {both} THEN home_xg END"
        f["away_xg_per_match"] = f"CASE WHEN {both} THEN away_xg END"
    return ", ".join(f"CAST(COALESCE({f[n]}, 0.0) AS DOUBLE) AS {n}" for n in MATCH_FEATURES)


def season_feature_sql() -> str:
    d = "(wins + draws + losses + 1)"
    f = {
        "win_rate": _div_sql("wins", d), "draw_rate": _div_sql("draws", d),
        "loss_rate": _div_sql("losses", d), "goals_per_match": _div_sql("goals_for", d),
        "goals_conceded_per_match": _div_sql("goals_against", d),
        "goal_diff_per_match": _div_sql("goal_diff", d), "points_per_match": _div_sql("points", d),
        "win_to_goal_ratio": _div_sql("wins", "(goals_for + 1)"),
        "attack_defense_ratio": _div_sql("goals_for", "(goals_against + 1)"),
        "total_matches": "CAST(wins + draws + losses AS DOUBLE)"}
    for c in ("wins", "draws", "losses", "goals_for", "goals_against", "goal_diff"):
        f[c] = f"CAST({c} AS DOUBLE)"
    return ", ".join(f"CAST(COALESCE({f[n]}, 0.0) AS DOUBLE) AS {n}" for n in SEASON_FEATURES)


# ---------------------------------------------------------------- features


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 match-model features of every match training row."""
    return features.match_features(_outcomes(Catalog(spark, data_dir)))


MATCH_FEATURES_SQL = f"""
SELECT match_id, result, {match_feature_sql('each')} FROM ({MATCH_OUTCOMES_SQL})
"""


def request_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 match-model features of every valid match prediction request."""
    return features.request_match_features(valid_match_requests(Catalog(spark, data_dir)))


REQUEST_MATCH_FEATURES_SQL = f"""
SELECT request_id, {match_feature_sql('both')} FROM ({VALID_MATCH_REQUESTS_SQL})
"""


def season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-model features, extras and targets of every stored standings row."""
    return features.season_features(_performance(Catalog(spark, data_dir)))


SEASON_FEATURES_SQL = f"""
SELECT team_season_id, points, position, {season_feature_sql()},
       CAST(COALESCE(0.4 * wins, 0.0) AS DOUBLE) AS clean_sheets_estimate,
       CASE WHEN position <= 6 THEN 1 ELSE 0 END AS is_top_6,
       CASE WHEN position >= 18 THEN 1 ELSE 0 END AS is_relegation_zone
FROM ({TEAM_SEASON_PERFORMANCE_SQL})
"""


def request_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-model features of every valid season prediction request."""
    return features.request_season_features(valid_season_requests(Catalog(spark, data_dir)))


REQUEST_SEASON_FEATURES_SQL = f"""
SELECT request_id, {season_feature_sql()} FROM ({VALID_SEASON_REQUESTS_SQL})
"""

# ---------------------------------------------------------------- split and scale


def split_train_test(spark: SparkSession, data_dir: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Stratified, seeded one-fifth hold-out of the match training set."""
    out = _outcomes(Catalog(spark, data_dir))
    split = metrics.split_train_test(out, "match_id", test_share, seed, stratum="result")
    return split.select("match_id", F.col("stratum").alias("result"), "is_test")


TRAINING_SEASONS_BEFORE = "2025-26"


def encode_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class numbers and z-scored features; statistics from seasons before 2025-26."""
    c = Catalog(spark, data_dir)
    out = _outcomes(c)
    feats = features.match_features(out).join(out.select("match_id", "season"), "match_id")
    return metrics.encode_and_scale(feats, F.col("season") < TRAINING_SEASONS_BEFORE)


# ---------------------------------------------------------------- outcome rules


def _standin_probs(valid: DataFrame) -> DataFrame:
    flat = features.match_request_frame(valid)
    h = nz("home_wins").cast("double")
    d = (nz("home_draws") + nz("away_draws")).cast("double")
    a = nz("away_wins").cast("double")
    s = h + d + a
    return flat.select("request_id",
                       F.when(s != 0, h / s).otherwise(0.0).alias("p_home"),
                       F.when(s != 0, d / s).otherwise(0.0).alias("p_draw"),
                       F.when(s != 0, a / s).otherwise(0.0).alias("p_away"))


def pick_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome picked from stand-in probabilities: home wins, both sides' draws, away wins,
    normalised by their sum."""
    probs = _standin_probs(valid_match_requests(Catalog(spark, data_dir)))
    return metrics.pick_outcome(probs)


PICK_OUTCOME_SQL = f"""
WITH raw AS (
  SELECT request_id, CAST(COALESCE(home_wins, 0) AS DOUBLE) AS h,
         CAST(COALESCE(home_draws, 0) + COALESCE(away_draws, 0) AS DOUBLE) AS d,
         CAST(COALESCE(away_wins, 0) AS DOUBLE) AS a
  FROM ({VALID_MATCH_REQUESTS_SQL})
), p AS (
  SELECT request_id,
         CASE WHEN h + d + a <> 0 THEN h / (h + d + a) ELSE 0.0 END AS p_home,
         CASE WHEN h + d + a <> 0 THEN d / (h + d + a) ELSE 0.0 END AS p_draw,
         CASE WHEN h + d + a <> 0 THEN a / (h + d + a) ELSE 0.0 END AS p_away
  FROM raw)
SELECT request_id, p_home, p_draw, p_away,
       CASE WHEN p_home >= p_draw AND p_home >= p_away THEN 'H'
            WHEN p_away >= p_draw THEN 'A' ELSE 'D' END AS outcome
FROM p
"""


def override_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model outcome for match submissions with the ten-point override, on stand-in
    probabilities (points + 1 over points of both + 3; draw 1 over the same)."""
    flat = features.match_request_frame(valid_match_requests(Catalog(spark, data_dir)))
    hp, ap = F.col("home_points").cast("double"), F.col("away_points").cast("double")
    s = hp + ap + 3
    scored = flat.select("request_id", "home_points", "away_points",
                         F.try_divide(hp + 1, F.nullif(s, F.lit(0.0))).alias("p_home"),
                         F.try_divide(F.lit(1.0), F.nullif(s, F.lit(0.0))).alias("p_draw"),
                         F.try_divide(ap + 1, F.nullif(s, F.lit(0.0))).alias("p_away"))
    out = metrics.override_mismatch(scored)
    return out.select("request_id", "outcome", F.col("o_home").alias("p_home"),
                      F.col("o_draw").alias("p_draw"), F.col("o_away").alias("p_away"),
                      "overridden")


OVERRIDE_MISMATCH_SQL = f"""
WITH s AS (
  SELECT request_id, home_points AS hp, away_points AS ap,
         (home_points + 1) / NULLIF(CAST(home_points + away_points + 3 AS DOUBLE), 0) AS ph,
         1 / NULLIF(CAST(home_points + away_points + 3 AS DOUBLE), 0) AS pd,
         (away_points + 1) / NULLIF(CAST(home_points + away_points + 3 AS DOUBLE), 0) AS pa
  FROM ({VALID_MATCH_REQUESTS_SQL}))
SELECT request_id,
       CASE WHEN hp > ap + 10 THEN 'H' WHEN ap > hp + 10 THEN 'A'
            WHEN COALESCE(ph, 0) >= COALESCE(pd, 0) AND COALESCE(ph, 0) >= COALESCE(pa, 0) THEN 'H'
            WHEN COALESCE(pa, 0) >= COALESCE(pd, 0) THEN 'A' ELSE 'D' END AS outcome,
       CASE WHEN hp > ap + 10 THEN 0.85 WHEN ap > hp + 10 THEN 0.05 ELSE ph END AS p_home,
       CASE WHEN hp > ap + 10 OR ap > hp + 10 THEN 0.10 ELSE pd END AS p_draw,
       CASE WHEN hp > ap + 10 THEN 0.05 WHEN ap > hp + 10 THEN 0.85 ELSE pa END AS p_away,
       (hp > ap + 10 OR ap > hp + 10) AS overridden
FROM s
"""

# ---------------------------------------------------------------- metrics


def _points_pick(out: DataFrame) -> DataFrame:
    hp, ap = nz("home_points"), nz("away_points")
    return out.select("match_id", F.col("result").alias("actual"),
                      F.when(hp > ap, "H").when(hp < ap, "A").otherwise("D").alias("predicted"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class metrics of a stand-in pick (the side with more stored points wins)."""
    return metrics.classification_metrics(_points_pick(_outcomes(Catalog(spark, data_dir))))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts of the same stand-in pick."""
    return metrics.confusion_matrix(_points_pick(_outcomes(Catalog(spark, data_dir))))


CLASSIFICATION_METRICS_SQL = f"""
WITH s AS (
  SELECT result AS actual,
         CASE WHEN COALESCE(home_points, 0) > COALESCE(away_points, 0) THEN 'H'
              WHEN COALESCE(home_points, 0) < COALESCE(away_points, 0) THEN 'A' ELSE 'D' END
           AS predicted
  FROM ({MATCH_OUTCOMES_SQL})
), per AS (
  SELECT l.label,
         COUNT(*) FILTER (WHERE s.actual = l.label AND s.predicted = l.label) AS tp,
         COUNT(*) FILTER (WHERE s.predicted = l.label) AS pp,
         COUNT(*) FILTER (WHERE s.actual = l.label) AS sup
  FROM (VALUES ('A'), ('D'), ('H')) l(label) LEFT JOIN s ON TRUE GROUP BY l.label
), m AS (
  SELECT label, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
         CASE WHEN sup > 0 THEN tp / sup ELSE 0.0 END AS recall, sup FROM per
), f AS (
  SELECT label, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
              ELSE 0.0 END AS f1, sup FROM m
), n AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE actual = predicted) AS r FROM s)
SELECT label, precision, recall, f1, sup AS support FROM f
UNION ALL SELECT 'accuracy', CASE WHEN n > 0 THEN r / n ELSE 0.0 END,
       CASE WHEN n > 0 THEN r / n ELSE 0.0 END, CASE WHEN n > 0 THEN r / n ELSE 0.0 END, n FROM n
UNION ALL SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), (SELECT n FROM n) FROM f
UNION ALL SELECT 'weighted avg',
       CASE WHEN (SELECT n FROM n) > 0 THEN SUM(precision * sup) / (SELECT n FROM n) ELSE 0.0 END,
       CASE WHEN (SELECT n FROM n) > 0 THEN SUM(recall * sup) / (SELECT n FROM n) ELSE 0.0 END,
       CASE WHEN (SELECT n FROM n) > 0 THEN SUM(f1 * sup) / (SELECT n FROM n) ELSE 0.0 END,
       (SELECT n FROM n) FROM f
"""


def _season_standins(perf: DataFrame) -> DataFrame:
    """Stand-in season predictions: points 2 x (wins + draws); position 1 + the number
    of the season's rows with more wins."""
    rows = perf.where(F.col("points").isNotNull() & F.col("position").isNotNull())
    w = Window.partitionBy("season_id").orderBy(nz("wins").desc())
    return rows.select("*", (2 * (nz("wins") + nz("draws"))).cast("double")
                       .alias("predicted_points"),
                       F.rank().over(w).cast("double").alias("predicted_position"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R² of stand-in season predictions for points and position."""
    scored = _season_standins(_performance(Catalog(spark, data_dir)))
    return metrics.regression_metrics(scored, {
        "points": ("points", "predicted_points"), "position": ("position", "predicted_position")})


SEASON_STANDINS_SQL = f"""
SELECT *, CAST(2 * (COALESCE(wins, 0) + COALESCE(draws, 0)) AS DOUBLE) AS predicted_points,
       CAST(rank() OVER (PARTITION BY season_id ORDER BY COALESCE(wins, 0) DESC) AS DOUBLE)
         AS predicted_position
FROM ({TEAM_SEASON_PERFORMANCE_SQL}) WHERE points IS NOT NULL AND position IS NOT NULL
"""

REGRESSION_METRICS_SQL = f"""
WITH s AS ({SEASON_STANDINS_SQL})
SELECT 'points' AS target, AVG(ABS(points - predicted_points)) AS mae,
       SQRT(AVG((points - predicted_points) ^ 2)) AS rmse,
       CASE WHEN SUM((points - (SELECT AVG(points) FROM s)) ^ 2) > 0
            THEN 1 - SUM((points - predicted_points) ^ 2)
                     / SUM((points - (SELECT AVG(points) FROM s)) ^ 2) END AS r2,
       COUNT(*) AS rows FROM s
UNION ALL
SELECT 'position', AVG(ABS(position - predicted_position)),
       SQRT(AVG((position - predicted_position) ^ 2)),
       CASE WHEN SUM((position - (SELECT AVG(position) FROM s)) ^ 2) > 0
            THEN 1 - SUM((position - predicted_position) ^ 2)
                     / SUM((position - (SELECT AVG(position) FROM s)) ^ 2) END,
       COUNT(*) FROM s
"""


def prediction_errors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five best and five worst stand-in season predictions by position error."""
    scored = _season_standins(_performance(Catalog(spark, data_dir)))
    scored = scored.select(
        "team_season_id", "team", "season", F.col("points").alias("actual_points"),
        F.bround("predicted_points", 1).alias("predicted_points"),
        F.abs(F.col("points") - F.col("predicted_points")).alias("points_error"),
        F.col("position").alias("actual_position"),
        F.bround("predicted_position", 1).alias("predicted_position"),
        F.abs(F.col("position") - F.col("predicted_position")).alias("position_error"))
    return metrics.best_and_worst(scored, "position_error", "team_season_id", k)


PREDICTION_ERRORS_SQL = f"""
WITH s AS (
  SELECT team_season_id, team, season, points AS actual_points,
         ROUND_EVEN(predicted_points, 1) AS predicted_points,
         CAST(ABS(points - predicted_points) AS DOUBLE) AS points_error,
         position AS actual_position, ROUND_EVEN(predicted_position, 1) AS predicted_position,
         CAST(ABS(position - predicted_position) AS DOUBLE) AS position_error
  FROM ({SEASON_STANDINS_SQL}))
SELECT * FROM (
  SELECT 'best' AS which, CAST(row_number() OVER (ORDER BY position_error, team_season_id)
         AS INTEGER) AS rank, * FROM s)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'worst' AS which, CAST(row_number() OVER (ORDER BY position_error DESC,
         team_season_id) AS INTEGER) AS rank, * FROM s)
WHERE rank <= 5
"""


def predicted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted league tables from stand-in points (points per game x 38)."""
    ts = Catalog(spark, data_dir).team_seasons
    d = nz("wins") + nz("draws") + nz("losses") + 1
    scored = ts.select("season_id", "team_id",
                       F.coalesce(F.try_divide(nz("points").cast("double"),
                                               F.nullif(d.cast("double"), F.lit(0.0))),
                                  F.lit(0.0)) * 38)
    scored = scored.toDF("season_id", "team_id", "predicted_points")
    return metrics.predicted_table(scored)


PREDICTED_TABLE_SQL = """
WITH s AS (
  SELECT season_id, team_id,
         COALESCE(CAST(COALESCE(points, 0) AS DOUBLE)
                  / NULLIF(COALESCE(wins, 0) + COALESCE(draws, 0) + COALESCE(losses, 0) + 1, 0),
                  0.0) * 38 AS predicted_points
  FROM team_seasons)
SELECT season_id, team_id, predicted_points,
       CAST(row_number() OVER (PARTITION BY season_id ORDER BY predicted_points DESC, team_id)
            AS INTEGER) AS predicted_position
FROM s
"""
