"""Model features for matches and team seasons, as single projections.

All arithmetic runs with NULLs propagating, and a NULL (or a division by
zero) becomes 0 only at the end, so one missing count zeroes every feature
built on it, as the models were trained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.sources.schemas import MATCH_STAT_FIELDS, SEASON_REQUEST_FIELDS

MATCH_FEATURES = [
    "home_advantage", "home_form", "away_form", "home_attack", "away_attack", "home_defense",
    "away_defense", "home_gd_per_game", "away_gd_per_game", "home_win_rate", "away_win_rate",
    "points_diff", "gd_diff", "form_diff", "attack_diff", "defense_diff", "home_points",
    "away_points", "home_gd", "away_gd", "xg_diff", "home_xg_per_match", "away_xg_per_match"]

SEASON_FEATURES = [
    "win_rate", "draw_rate", "loss_rate", "goals_per_match", "goals_conceded_per_match",
    "goal_diff_per_match", "points_per_match", "win_to_goal_ratio", "attack_defense_ratio",
    "wins", "draws", "losses", "goals_for", "goals_against", "goal_diff", "total_matches"]

SEASON_EXTRAS = ["clean_sheets_estimate", "is_top_6", "is_relegation_zone"]


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _div(num: Column, den: Column) -> Column:
    """Division with NULL for a zero denominator (made 0 at the end)."""
    return F.try_divide(num, F.nullif(den, F.lit(0.0)))


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _match_raw(xg_rule: str) -> dict[str, Column]:
    """Feature expressions over columns home_/away_ points, wins, draws, losses, gf, ga, gd
    and home_xg/away_xg, before NULLs are zeroed."""
    f: dict[str, Column] = {"home_advantage": F.lit(1.0)}
    for side in ("home", "away"):
        d = _d(f"{side}_wins") + _d(f"{side}_draws") + _d(f"{side}_losses") + F.lit(1.0)
        f[f"{side}_form"] = _div(_d(f"{side}_points"), d)
        f[f"{side}_attack"] = _div(_d(f"{side}_gf"), d)
        f[f"{side}_defense"] = _div(_d(f"{side}_ga"), d)
        f[f"{side}_gd_per_game"] = _div(_d(f"{side}_gd"), d)
        f[f"{side}_win_rate"] = _div(_d(f"{side}_wins"), d)
    f["points_diff"] = _d("home_points") - _d("away_points")
    f["gd_diff"] = _d("home_gd") - _d("away_gd")
    for name in ("form", "attack", "defense"):
        f[f"{name}_diff"] = f[f"home_{name}"] - f[f"away_{name}"]
    for c in ("home_points", "away_points", "home_gd", "away_gd"):
        f[c] = _d(c)
    hx, ax = _d("home_xg"), _d("away_xg")
    if xg_rule == "each":
        f["xg_diff"] = _zero(hx) - _zero(ax)
        f["home_xg_per_match"] = hx
        f["away_xg_per_match"] = ax
    elif xg_rule == "both":
        both = hx.isNotNull() & ax.isNotNull()
        f["xg_diff"] = F.when(both, hx - ax)
        f["home_xg_per_match"] = F.when(both, hx)
        f["away_xg_per_match"] = F.when(both, ax)
    else:
        raise ValueError("xg_rule must be 'each' (training) or 'both' (serving)")
    return f


def match_feature_columns(xg_rule: str = "each") -> list[Column]:
    """The 23 match features, in training order, as named double columns."""
    raw = _match_raw(xg_rule)
    return [_zero(raw[name]).alias(name) for name in MATCH_FEATURES]


def match_features(outcomes: DataFrame) -> DataFrame:
    """Match features of the training rows (training xG rule: a missing side is 0)."""
    return outcomes.select("match_id", "result", *match_feature_columns("each"))


def match_request_frame(requests: DataFrame) -> DataFrame:
    """Flatten match prediction requests into the training column names."""
    return requests.select(
        "request_id", "user_id", "received_at", "created_at",
        *[F.col(f"match.{c}").alias(c) for c in
          ["match_id", "home_team_id", "away_team_id", *MATCH_STAT_FIELDS, "home_xg", "away_xg",
           "predicted_outcome"]])


def request_match_features(valid_match_requests: DataFrame) -> DataFrame:
    """Match features of prediction requests (serving xG rule: both or none)."""
    flat = match_request_frame(valid_match_requests)
    return flat.select("request_id", *match_feature_columns("both"))


def _season_raw() -> dict[str, Column]:
    w, d, l = _d("wins"), _d("draws"), _d("losses")
    gf, ga, gd, pts = _d("goals_for"), _d("goals_against"), _d("goal_diff"), _d("points")
    total = w + d + l
    den = total + F.lit(1.0)
    return {
        "win_rate": _div(w, den), "draw_rate": _div(d, den), "loss_rate": _div(l, den),
        "goals_per_match": _div(gf, den), "goals_conceded_per_match": _div(ga, den),
        "goal_diff_per_match": _div(gd, den), "points_per_match": _div(pts, den),
        "win_to_goal_ratio": _div(w, gf + F.lit(1.0)),
        "attack_defense_ratio": _div(gf, ga + F.lit(1.0)),
        "wins": w, "draws": d, "losses": l, "goals_for": gf, "goals_against": ga,
        "goal_diff": gd, "total_matches": total,
    }


def season_feature_columns() -> list[Column]:
    raw = _season_raw()
    return [_zero(raw[name]).alias(name) for name in SEASON_FEATURES]


def season_features(performance: DataFrame) -> DataFrame:
    """Season-model features, the three unused extras, and the two targets."""
    pos = F.col("position")
    return performance.select(
        "team_season_id", "points", "position", *season_feature_columns(),
        _zero(F.lit(0.4) * _d("wins")).alias("clean_sheets_estimate"),
        F.coalesce((pos <= 6).cast("int"), F.lit(0)).alias("is_top_6"),
        F.coalesce((pos >= 18).cast("int"), F.lit(0)).alias("is_relegation_zone"))


def season_request_frame(requests: DataFrame) -> DataFrame:
    """Flatten season prediction requests into the standings column names."""
    return requests.select("request_id", "user_id", "received_at", "created_at",
                           *[F.col(f"season.{c}").alias(c) for c in SEASON_REQUEST_FIELDS])


def request_season_features(valid_season_requests: DataFrame) -> DataFrame:
    """Season-model features of prediction requests, in training order."""
    flat = season_request_frame(valid_season_requests)
    return flat.select("request_id", *season_feature_columns())
