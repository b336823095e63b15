"""Worked cases of the feature, outcome, grading, ranking and split rules."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from matchday.functions.exprs import accuracy_pct
from matchday.operators import features, game, metrics


def test_match_features_worked_case(spark):
    row = {"match_id": 1, "result": "H", "home_points": 45, "home_wins": 13, "home_draws": 6,
           "home_losses": 5, "home_gf": 38, "home_ga": 22, "home_gd": 16, "away_points": 38,
           "away_wins": 11, "away_draws": 5, "away_losses": 8, "away_gf": 32, "away_ga": 28,
           "away_gd": 4, "home_xg": 1.8, "away_xg": 1.5}
    df = spark.createDataFrame([row])
    f = features.match_features(df).first().asDict()
    expect = {"home_form": 1.8, "away_form": 1.52, "home_attack": 1.52, "away_attack": 1.28,
              "home_defense": 0.88, "away_defense": 1.12, "home_gd_per_game": 0.64,
              "away_gd_per_game": 0.16, "home_win_rate": 0.52, "away_win_rate": 0.44,
              "points_diff": 7, "gd_diff": 12, "form_diff": 0.28, "attack_diff": 0.24,
              "defense_diff": -0.24, "xg_diff": 0.3, "home_advantage": 1.0}
    for k, v in expect.items():
        assert math.isclose(f[k], v, abs_tol=1e-9), k


def test_match_features_null_and_xg_rules(spark):
    row = {"match_id": 2, "result": "D", "home_points": None, "home_wins": 1, "home_draws": 1,
           "home_losses": 1, "home_gf": 3, "home_ga": 3, "home_gd": 0, "away_points": 4,
           "away_wins": 1, "away_draws": 1, "away_losses": 1, "away_gf": 2, "away_ga": 2,
           "away_gd": 0, "home_xg": None, "away_xg": 1.5}
    df = spark.createDataFrame([row], "match_id long, result string, home_points int, "
                                      "home_wins int, home_draws int, home_losses int, home_gf int,"
                                      " home_ga int, home_gd int, away_points int, away_wins int, "
                                      "away_draws int, away_losses int, away_gf int, away_ga int, "
                                      "away_gd int, home_xg double, away_xg double")
    train = df.select(*features.match_feature_columns("each")).first()
    serve = df.select(*features.match_feature_columns("both")).first()
    assert train.home_form == 0.0 and train.form_diff == 0.0 and train.points_diff == 0.0
    assert train.away_form == 1.0
    assert train.xg_diff == -1.5 and train.away_xg_per_match == 1.5
    assert serve.xg_diff == 0.0 and serve.away_xg_per_match == 0.0


def test_season_features_worked_case(spark):
    df = spark.createDataFrame([(1, 45, 13, 6, 5, 38, 22, 16, 3)],
                               "team_season_id long, points int, wins int, draws int, losses int,"
                               " goals_for int, goals_against int, goal_diff int, position int")
    f = features.season_features(df).first()
    assert (f.win_rate, f.draw_rate, f.loss_rate) == (0.52, 0.24, 0.2)
    assert (f.goals_per_match, f.goals_conceded_per_match, f.goal_diff_per_match,
            f.points_per_match) == (1.52, 0.88, 0.64, 1.8)
    assert math.isclose(f.win_to_goal_ratio, 13 / 39) and math.isclose(
        f.attack_defense_ratio, 38 / 23)
    assert (f.is_top_6, f.is_relegation_zone) == (1, 0)


def test_pick_outcome_ties(spark):
    df = spark.createDataFrame([(1, .4, .2, .4), (2, .2, .4, .4), (3, .3, .4, .3),
                                (4, None, .1, None)],
                               "id int, p_home double, p_draw double, p_away double")
    got = {r.id: r.outcome for r in metrics.pick_outcome(df).collect()}
    assert got == {1: "H", 2: "A", 3: "D", 4: "D"}


def test_override_margin(spark):
    df = spark.createDataFrame([(1, 30, 20, .2, .3, .5), (2, 31, 20, .2, .3, .5),
                                (3, 20, 31, .6, .3, .1)],
                               "id int, home_points int, away_points int, p_home double, "
                               "p_draw double, p_away double")
    got = {r.id: (r.outcome, r.o_home, r.overridden) for r in
           metrics.override_mismatch(df).collect()}
    assert got == {1: ("A", .2, False), 2: ("H", .85, True), 3: ("A", .05, True)}


def test_accuracy_and_ranks(spark):
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id long")
    preds = spark.createDataFrame(
        [(1, True, 1), (1, False, 0), (1, None, 0), (2, True, 5), (3, True, 5), (4, True, 3)],
        "user_id long, is_correct boolean, points_earned int")
    stats = {r.user_id: r for r in game.user_stats(users, preds).collect()}
    assert (stats[1].total_predictions, stats[1].correct_predictions,
            float(stats[1].accuracy_percentage)) == (3, 1, 33.33)
    ranks = {r.user_id: (r.row_rank, r.tie_rank)
             for r in game.leaderboard_rank(users, preds).collect()}
    assert ranks == {2: (1, 1), 3: (2, 1), 4: (3, 3), 1: (4, 4)}
    assert float(spark.range(1).select(accuracy_pct(F.lit(0), F.lit(0))).first()[0]) == 0.0


def test_lookup_paginate_and_views(spark):
    from matchday.operators import views
    teams = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "team_id long, name string")
    asked = spark.createDataFrame([(2,), (9,), (None,)], "id long")
    found, missing = views.lookup(teams, "team_id", asked)
    assert [r.team_id for r in found.collect()] == [2]
    assert [r.team_id for r in missing.collect()] == [9]
    page = views.paginate(teams, ["team_id"], skip=1, limit=1).collect()
    assert [r.team_id for r in page] == [2]
    with pytest.raises(ValueError):
        views.paginate(teams, ["team_id"], limit=101)
