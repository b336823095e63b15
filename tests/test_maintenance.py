"""Laws of the table changes: idempotence, no orphans, exact global numbering."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_root
from matchday.functions.ordering import global_row_number, rank_by_value
from matchday.operators import maintenance
from matchday.plans import maintenance as MP
from matchday.sources.tables import Catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_is_idempotent(spark, folder):
    once = MP.dedupe_goal_events(spark, os.path.join(data_root(), folder))
    twice = maintenance.dedupe_goal_events(once)
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cascade_leaves_no_orphans(spark, folder, scratch_dir):
    root = os.path.join(data_root(), folder)
    out = os.path.join(scratch_dir, f"cascade-{folder}")
    c = Catalog(spark, root)
    nxt = MP.publish_cascade(c, out)
    targets = maintenance.delete_targets(c.requests(), c.teams, c.players, c.matches).collect()
    assert targets, "the log holds admin deletes"
    teams, players, matches = (nxt["teams"].select("team_id"), nxt["players"].select("player_id"),
                               nxt["matches"].select("match_id"))
    gone_teams = c.teams.select("team_id").subtract(teams)
    gone_players = c.players.select("player_id").subtract(players)
    gone_matches = c.matches.select("match_id").subtract(matches)
    assert nxt["matches"].join(gone_teams.withColumnRenamed("team_id", "home_team_id"),
                               "home_team_id").count() == 0
    assert nxt["matches"].join(gone_teams.withColumnRenamed("team_id", "away_team_id"),
                               "away_team_id").count() == 0
    for child in ("match_lineups", "match_event"):
        assert nxt[child].join(gone_matches, "match_id").count() == 0
        assert nxt[child].join(gone_teams, "team_id").count() == 0
    assert nxt["match_lineups"].join(gone_players, "player_id").count() == 0
    assert nxt["match_event"].join(gone_players, "player_id").count() == 0
    assert nxt["players"].join(gone_teams, "team_id").count() == 0
    assert nxt["team_seasons"].join(gone_teams, "team_id").count() == 0


def test_global_row_number_matches_window(spark):
    df = spark.range(0, 5000).select(
        F.col("id"), (F.col("id") * 7919 % 13).alias("points"))
    numbered = global_row_number(df, [("points", False), ("id", True)], "n")
    w = Window.orderBy(F.col("points").desc(), F.col("id").asc())
    want = {r.id: r.n for r in df.select("id", F.row_number().over(w).alias("n")).collect()}
    assert {r.id: r.n for r in numbered.collect()} == want
    ranked = rank_by_value(numbered, "points", "n", "r")
    wr = Window.orderBy(F.col("points").desc())
    want_r = {r.id: r.r for r in df.select("id", F.rank().over(wr).alias("r")).collect()}
    assert {r.id: r.r for r in ranked.collect()} == want_r


def test_generic_upsert(spark):
    target = spark.createDataFrame([(1, "a", "Old A", 10), (2, "b", "Old B", 20),
                                    (3, None, "No key", 30)],
                                   "id long, source_id string, name string, score int")
    changes = spark.createDataFrame([("a", "New A", None, 2), ("a", "Newer A", 11, 3),
                                     ("c", "C", 5, 1), ("c", "C2", 6, 2), (None, "x", 1, 1)],
                                    "source_id string, name string, score int, o int")
    nxt = maintenance.upsert(target, changes, ["source_id"], ["name"], "o", "id", 3)
    got = sorted(tuple(r) for r in nxt.collect())
    assert got == [(1, "a", "Newer A", 10), (2, "b", "Old B", 20), (3, None, "No key", 30),
                   (4, "c", "C2", 5)]
    again = maintenance.upsert(nxt, changes, ["source_id"], ["name"], "o", "id", 4)
    assert sorted(tuple(r) for r in again.collect()) == got
