"""Settled season picks and linked teams, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from compare import data_root
from matchday.operators import season_picks
from matchday.plans import ingest as ingest_plan
from matchday.plans.season_picks import settle_picks
from matchday.sources.publish import published
from matchday.sources.schemas import table_schema
from matchday.sources.tables import Catalog


def rows(spark, name, values):
    schema = table_schema(name)
    return spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in values], schema)


def test_season_picks_are_judged_after_their_season(spark):
    may, june = dt.datetime(2026, 5, 31, 23), dt.datetime(2026, 6, 1)
    picks = [("season_winner", 1, None, may), ("season_winner", 2, None, may), ("season_winner", 3, None, may),
             ("season_winner", 1, None, june), ("top_scorer", None, 7, may), ("golden_boot", None, 8, may),
             ("top_assists", None, 8, may), ("top_scorer", None, 9, may), ("top_scorer", None, None, may),
             ("top_scorer", None, 7, None), ("top_scorer", None, 7, dt.datetime(2020, 1, 1)), ("match_outcome", 1, None, may)]
    predictions = rows(spark, "user_predictions", [
        dict(prediction_id=i, user_id=1, season_id=1, prediction_type=k, predicted_team_id=t, predicted_player_id=p, created_at=at)
        for i, (k, t, p, at) in enumerate(picks)])
    seasons = rows(spark, "seasons", [dict(season_id=1, year="2025-26"), dict(season_id=2, year="2026-27")])
    table = rows(spark, "team_seasons", [dict(team_season_id=i, team_id=t, season_id=1, position=p)
                                         for i, (t, p) in enumerate([(1, 1), (2, 2), (3, None)])])
    matches = rows(spark, "matches", [dict(match_id=1, season_id=1)])
    # Players 7 and 8 are level with two goals each; the goal of player 9 is stored three times.
    events = rows(spark, "match_event", [dict(event_id=i, match_id=1, player_id=p, minute=m, event_type=k) for i, (p, m, k) in enumerate(
        [(7, 1, "Goal"), (7, 2, "Goal"), (8, 3, "Goal"), (8, 4, "Goal"), *[(9, 5, "Goal")] * 3, (7, 9, "Assist"), (None, 6, "Assist"), (None, 7, "Assist")])])
    judge = lambda day: {r.prediction_id: (r.season_label, r.verdict) for r in season_picks.judge_season_picks(
        predictions, seasons, table, matches, events, day).collect() if r.verdict is not None}
    assert judge(dt.date(2026, 5, 30)) == {}
    assert judge(dt.date(2026, 5, 31)) == {i: ("2025-26", ok) for i, ok in [
        (0, True), (1, False), (4, True), (5, True), (6, False), (7, False), (8, False)]}


def test_settled_picks_are_published_once(spark, scratch_dir):
    c, folder = Catalog(spark, os.path.join(data_root(), "sf0.001")), os.path.join(scratch_dir, uuid.uuid4().hex)
    stored, settled = settle_picks(c, folder, dt.date(2027, 1, 10))
    changed = stored["user_predictions"].exceptAll(c.user_predictions)
    assert changed.count() == settled.count() > 0
    assert changed.where("is_correct is null or points_earned <> cast(is_correct as int)").count() == 0
    assert stored["user_leaderboard"].agg({"total_points": "sum"}).first()[0] == stored["user_predictions"].join(
        c.users, "user_id", "left_semi").agg({"points_earned": "sum"}).first()[0]
    _, again = settle_picks(Catalog(spark, c.root, {"user_predictions": published(spark, folder)["user_predictions"]}),
                            folder, dt.date(2027, 1, 10))
    assert again.count() == 0


def test_links_are_published_once(spark, scratch_dir):
    c, folder = Catalog(spark, os.path.join(data_root(), "sf0.01")), os.path.join(scratch_dir, uuid.uuid4().hex)
    stored, links = ingest_plan.publish_team_links(c, folder)
    linked = links.where("status = 'linked'").count()
    assert stored["teams"].exceptAll(c.teams).count() == linked
    _, again = ingest_plan.publish_team_links(Catalog(spark, c.root, stored), folder)
    assert again.where("status = 'linked'").count() == 0 and again.count() == links.count() - linked
