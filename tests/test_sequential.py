"""Order-dependent jobs equal a plain sequential replay of the same requests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import data_root
from matchday.operators import cooldown, requests, sequential, submissions
from matchday.plans import submissions as plan
from matchday.sources.tables import Catalog

H = dt.timedelta(hours=1)
T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def _replay_cooldown(attempts, seeds):
    clock = dict(seeds)
    out = {}
    for rid, key, at in sorted(attempts, key=lambda a: (a[2], a[0])):
        last = clock.get(key)
        ok = last is None or at >= last + dt.timedelta(hours=24)
        if ok:
            clock[key] = at
        out[rid] = ok
    return out


def test_cooldown_worked_case(spark):
    # Attempts at 0, 20, 25, 48 and 49 hours: the first, third and fifth pass.
    rows = [(i + 1, 7, "match_outcome", T0 + h * H) for i, h in enumerate([0, 20, 25, 48, 49])]
    att = spark.createDataFrame(rows, "request_id long, user_id long, prediction_type string, "
                                      "at timestamp_ntz")
    seeds = spark.createDataFrame([], "user_id long, prediction_type string, clock timestamp_ntz")
    got = {r.request_id: r.accepted for r in cooldown.cooldown_chain(
        att, seeds, ["user_id", "prediction_type"]).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_cooldown_seed_and_exact_boundary(spark):
    rows = [(1, 1, "t", T0), (2, 1, "t", T0 + 24 * H), (3, 2, "t", T0 + 5 * H),
            (4, 2, "t", T0 + 30 * H), (5, 2, "t", T0 + 30 * H)]
    att = spark.createDataFrame(rows, "request_id long, user_id long, prediction_type string, "
                                      "at timestamp_ntz")
    seeds = spark.createDataFrame([(2, "t", T0 - 1 * H)],
                                  "user_id long, prediction_type string, clock timestamp_ntz")
    got = {r.request_id: r.accepted for r in cooldown.cooldown_chain(
        att, seeds, ["user_id", "prediction_type"]).collect()}
    # Exactly 24 hours is allowed; the seed blocks user 2 until T0+23h; ties go by id.
    assert got == {1: True, 2: True, 3: False, 4: True, 5: False}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_cooldown_equals_replay(spark, folder):
    root = os.path.join(data_root(), folder)
    c = Catalog(spark, root)
    attempts = submissions.prediction_attempts(c.requests(), c.teams, c.players, c.matches)
    rows = attempts.select("request_id", "user_id", "prediction_type", "received_at").collect()
    seeds = {(r.user_id, r.prediction_type): r.clock
             for r in submissions.cooldown_seeds(c.user_predictions).collect()}
    want = _replay_cooldown([(r.request_id, (r.user_id, r.prediction_type), r.received_at)
                             for r in rows], seeds)
    got = {r.request_id: r.accepted for r in plan.apply_cooldown(spark, root).collect()}
    assert got == want
    assert any(not v for v in want.values()) and any(want.values())
    # The same decisions from the operator alone, on its own columns.
    chain_in = attempts.select("user_id", "prediction_type", "request_id",
                               attempts["received_at"].alias("at"))
    direct = cooldown.cooldown_chain(chain_in, submissions.cooldown_seeds(c.user_predictions),
                                        ["user_id", "prediction_type"])
    assert {r.request_id: r.accepted for r in direct.collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_prediction_is_accepted_or_refused_for_a_reason(spark, folder):
    root = os.path.join(data_root(), folder)
    c = Catalog(spark, root)
    broken = {r.request_id: r.reasons for r in requests.validate_requests(c.requests()).collect()}
    teams = {r.team_id for r in c.teams.collect()}
    clock = {(r.user_id, r.prediction_type): r.clock
             for r in submissions.cooldown_seeds(c.user_predictions).collect()}
    want, day = {}, dt.timedelta(hours=24)
    asked = c.requests().where("kind in ('match_prediction', 'season_prediction')").collect()
    for r in sorted(asked, key=lambda r: (r.received_at, r.request_id)):
        match = r.kind == "match_prediction"
        key = (r.user_id, "match_outcome" if match else "season_performance")
        if r.request_id in broken:
            want[r.request_id] = ("invalid", broken[r.request_id], None)
        elif key in clock and r.received_at < clock[key] + day:
            want[r.request_id] = ("cooldown", None, clock[key] + day)
        elif not ({r.match.home_team_id, r.match.away_team_id} if match else {r.season.team_id}) <= teams:
            want[r.request_id] = ("unknown_team", None, None)
        else:
            clock[key] = r.received_at
    rows = plan.rejected_attempts(spark, root).collect()
    assert {r.request_id: (r.reason, r.details, r.next_allowed) for r in rows} == want
    assert len(rows) == len(want) and {w[0] for w in want.values()} == {"invalid", "cooldown", "unknown_team"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follow_state_equals_replay(spark, folder):
    root = os.path.join(data_root(), folder)
    c = Catalog(spark, root)
    events = submissions.follow_events(c.requests(), c.teams, c.players).collect()
    state, since, decisions = {}, {}, {}
    for e in sorted(events, key=lambda e: (e.at, e.request_id)):
        pair = (e.user_id, e.target_type, e.target_id)
        on = state.get(pair, False)
        if e.action == "follow" and not on:
            state[pair], since[pair] = True, e.at
            decisions[e.request_id] = True
        elif e.action == "unfollow" and on:
            state[pair] = False
            decisions[e.request_id] = True
        else:
            decisions[e.request_id] = False
    want = {p: since[p] for p, on in state.items() if on}
    got = {(r.user_id, r.target_type, r.target_id): r.followed_at
           for r in plan.apply_follow_events(spark, root).collect()}
    assert got == want
    replay = sequential.follow_replay(submissions.follow_events(c.requests(), c.teams, c.players))
    assert {r.request_id: r.accepted for r in replay.collect()} == decisions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_users_equals_replay(spark, folder):
    root = os.path.join(data_root(), folder)
    c = Catalog(spark, root)
    from matchday.operators import requests as rq
    signups = rq.valid_requests(c.requests(), ("signup",)).collect()
    users = c.users.collect()
    names = {u.username for u in users}
    emails = {u.email for u in users}
    next_id = max(u.user_id for u in users)
    want = {}
    for s in sorted(signups, key=lambda s: (s.received_at, s.request_id)):
        u, e = s.signup.username, s.signup.email
        if u in names or e in emails:
            continue
        names.add(u)
        emails.add(e)
        next_id += 1
        want[s.request_id] = (next_id, u, e)
    got = {r.request_id: (r.user_id, r.username, r.email)
           for r in plan.register_users(spark, root).collect()}
    assert got == want


def test_register_users_two_keys(spark):
    # Made-up sign-ups: b/x is rejected (x taken by a/x), so b/y is accepted after it.
    rows = [(1, T0, "a", "x"), (2, T0 + H, "b", "x"), (3, T0 + 2 * H, "b", "y"),
            (4, T0 + 3 * H, "a", "z")]
    cands = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, "
                                        "username string, email string")
    got = {r.request_id: r.accepted
           for r in sequential.unique_in_order(cands, ["username", "email"],
                                               ["received_at"]).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_append_rows_names_unique(spark, folder):
    root = os.path.join(data_root(), folder)
    rows = plan.append_rows(spark, root).collect()
    c = Catalog(spark, root)
    stored = {r.name for r in c.teams.collect()}
    team_names = [r.name for r in rows if r.entity == "team"]
    assert len(team_names) == len(set(team_names))
    assert not set(team_names) & stored
    for entity, table, key in (("team", c.teams, "team_id"), ("player", c.players, "player_id")):
        ids = sorted(r.new_id for r in rows if r.entity == entity)
        top = table.agg({key: "max"}).first()[0]
        assert ids == list(range(top + 1, top + 1 + len(ids)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patch_rows_equals_replay(spark, folder):
    from matchday.operators import maintenance
    from matchday.operators import requests as rq
    root = os.path.join(data_root(), folder)
    c = Catalog(spark, root)
    valid = rq.valid_requests(c.requests(), ("admin_patch",))
    patches = rq.referenced_ok(valid, c.teams, c.players, c.matches).collect()
    names = {r.team_id: r.name for r in c.teams.collect()}
    final = {}
    for p in sorted(patches, key=lambda p: (p.received_at, p.request_id)):
        a = p.admin
        if a.entity not in ("team", "player", "match"):
            continue
        if a.entity == "team" and "name" in a.set_fields:
            new = a["values"]["name"]
            if any(n == new and t != a.entity_id for t, n in names.items()):
                continue
            names[a.entity_id] = new
        for f in a.set_fields:
            if f in maintenance.VALUE_FIELDS:
                v = a["values"][f]
                final[(a.entity, a.entity_id, f)] = None if v is None else str(v)
    got = {(r.entity, r.entity_id, r.field): r.value
           for r in __import__("matchday.plans.maintenance", fromlist=["x"])
           .patch_rows(spark, root).collect()}
    assert got == final


def test_patch_name_conflicts_follow_order(spark):
    from matchday.operators import maintenance
    # Made-up admin patches: team 2 takes team 1's old name only after team 1 renames.
    teams = spark.createDataFrame([(1, "Alpha"), (2, "Beta")], "team_id long, name string")
    teams = teams.selectExpr("team_id", "name", "CAST(NULL AS INT) AS founded_year",
                             "CAST(NULL AS STRING) AS stadium_name", "CAST(NULL AS STRING) AS city",
                             "CAST(NULL AS STRING) AS logo_url", "CAST(NULL AS STRING) AS source_id")
    empty_players = spark.createDataFrame([], "player_id long")
    empty_matches = spark.createDataFrame([], "match_id long")

    def req(rid, hour, team, name):
        return (rid, 9, "admin_patch", T0 + hour * H, T0 + hour * H, None, None, None, None, None,
                ("team", team, ["name"], (name,) + (None,) * 12))

    from matchday.sources.schemas import table_schema
    rows = [req(1, 0, 2, "Alpha"), req(2, 1, 1, "Gamma"), req(3, 2, 2, "Alpha"),
            req(4, 3, 1, "Alpha")]
    reqs = spark.createDataFrame(rows, table_schema("api_requests"))
    final, rejected = maintenance.patch_rows(reqs, teams, empty_players, empty_matches)
    assert {r.request_id for r in rejected.collect()} == {1, 4}
    got = {(r.entity_id, r.field): r.value for r in final.collect()}
    assert got == {(1, "name"): "Gamma", (2, "name"): "Alpha"}
