"""The admin log, decided all at once, equals a replay one request at a time."""

from __future__ import annotations

import os
import random

import pytest

from compare import data_root
from matchday.operators import maintenance, requests
from matchday.plans import maintenance as plan
from matchday.sources.publish import published
from matchday.sources.schemas import ADMIN_VALUES, table_schema
from matchday.sources.tables import Catalog

FIELDS = maintenance.PATCH_FIELDS


def replay(log, stored: dict[str, dict[int, dict]]) -> tuple[dict, set]:
    """Rows left by entity and id, and the rejected requests."""
    rows = {e: {k: dict(v) for k, v in stored[e].items()} for e in stored}
    top = {e: max(rows[e], default=0) for e in rows}
    rejected = set()
    for r in sorted(log, key=lambda r: (r.received_at, r.request_id)):
        a, e = r.admin, r.admin.entity
        given = {f: a["values"][f] for f in a.set_fields or [] if f in FIELDS.get(e, [])}
        label = "name" if e == "team" else "full_name"
        refused = (e not in rows or (r.kind != "admin_create" and a.entity_id not in rows[e])
                   or (a["values"].team_id is not None and a["values"].team_id not in rows["team"])
                   or (r.kind == "admin_create" and e == "match")
                   or (r.kind == "admin_patch" and label in given and given[label] is None)
                   or (r.kind != "admin_delete" and e == "team" and "name" in given
                       and any(t["name"] == given["name"] for k, t in rows["team"].items() if k != a.entity_id)))
        if refused:
            rejected.add(r.request_id)
        elif r.kind == "admin_create":
            top[e] += 1
            rows[e][top[e]] = {f: given.get(f) for f in FIELDS[e]}
        elif r.kind == "admin_patch":
            rows[e][a.entity_id].update(given)
        else:
            del rows[e][a.entity_id]
            if e == "team":
                for p in rows["player"].values():
                    p["team_id"] = None if p["team_id"] == a.entity_id else p["team_id"]
                rows["match"] = {k: m for k, m in rows["match"].items() if a.entity_id not in m["sides"]}
    return rows, rejected


def stored_rows(c: Catalog) -> dict[str, dict[int, dict]]:
    keep = lambda e, r: {f: r[f] for f in FIELDS[e]}
    return {"team": {r.team_id: keep("team", r) for r in c.teams.collect()},
            "player": {r.player_id: keep("player", r) for r in c.players.collect()},
            "match": {r.match_id: {**keep("match", r), "sides": (r.home_team_id, r.away_team_id)} for r in c.matches.collect()}}


def check(c: Catalog, out_dir: str) -> None:
    log = requests.valid_requests(c.requests(), requests.ADMIN_KINDS).collect()
    rows, refused = replay(log, stored_rows(c))
    stored, rejected = plan.publish_admin_log(c, out_dir)
    assert {r.request_id for r in rejected.collect()} == refused
    got = {e: {} for e in rows}
    for r in maintenance.admin_view(stored).collect():
        got[r.entity][r.entity_id] = {f: r["name" if f == "full_name" else f] for f in FIELDS[r.entity]}
    for e in rows:
        assert got[e] == {k: {f: v[f] for f in FIELDS[e]} for k, v in rows[e].items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_log_equals_replay(spark, scratch_dir, folder):
    check(Catalog(spark, os.path.join(data_root(), folder)), os.path.join(scratch_dir, f"admin-{folder}"))


@pytest.mark.parametrize("seed", range(2))
def test_made_up_log_equals_replay(spark, scratch_dir, seed):
    """A made-up log on few teams and names, so that most requests depend on earlier ones."""
    rng = random.Random(seed)
    names = [f.split()[0].strip("`").split(":")[0].strip("`") for f in ADMIN_VALUES[7:-1].split(", ")]
    log = []
    for k in range(60):
        entity = rng.choice(["team", "team", "player", "match", "league"])
        kind = rng.choice(["admin_create", "admin_patch", "admin_patch", "admin_delete"])
        values = dict.fromkeys(names)
        values |= {"name": rng.choice(["A", "B", "C", "D"]) if entity == "team" else None,
                   "full_name": rng.choice(["P", "Q"]) if entity == "player" else None,
                   "team_id": rng.choice([None, 1, 2, 3, 4, 5]) if entity == "player" else None, "attendance": k if entity == "match" else None}
        given = [f for f in FIELDS.get(entity, []) if values[f] is not None or rng.random() < .1]
        target = None if kind == "admin_create" else rng.randint(1, 6)
        log.append((k, kind, k // 2, (entity, target, given, tuple(values[f] for f in names))))
    stamp = "timestamp_ntz'2026-09-01 00:00:00' + make_interval(0, 0, 0, 0, 0, at)"
    frame = spark.createDataFrame(log, f"request_id long, kind string, at int, admin struct<entity:string, entity_id:bigint, "
                                       f"set_fields:array<string>, `values`:{ADMIN_VALUES}>").selectExpr("*", f"{stamp} received_at")
    schema = table_schema("api_requests")
    missing = [f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in schema if f.name not in frame.columns]
    empty = {t: spark.createDataFrame([], table_schema(t)) for t in plan.CASCADE_TABLES}
    row = lambda t, **v: spark.createDataFrame([tuple(v.get(f.name) for f in table_schema(t))], table_schema(t))
    teams = row("teams", team_id=1, name="A").union(row("teams", team_id=2, name="B")).union(row("teams", team_id=3, name="E"))
    players = row("players", player_id=1, full_name="P", team_id=1).union(row("players", player_id=2, full_name="Q", team_id=9))
    matches = row("matches", match_id=1, home_team_id=1, away_team_id=2).union(row("matches", match_id=2, home_team_id=3, away_team_id=2))
    c = Catalog(spark, "", {**empty, "teams": teams, "players": players, "matches": matches,
                            "api_requests": frame.selectExpr("*", *missing).select(schema.names)})
    check(c, os.path.join(scratch_dir, f"admin-{seed}"))


def test_deletes_are_published_whole(spark, scratch_dir):
    c = Catalog(spark, os.path.join(data_root(), "sf0.01"))
    out = os.path.join(scratch_dir, "after-deletes")
    plan.publish_cascade(c, out)
    stored = published(spark, out)
    _, actions = plan._cascade(c)
    gone = {(r.table_name, r.row_key) for r in actions.where("action = 'delete'").collect()}
    assert set(stored) == set(plan.CASCADE_TABLES) and gone
    for name, key in maintenance.FIRST_COLUMN.items():
        before = {r[0] for r in c.table(name).select(key).collect()}
        assert {r[0] for r in stored[name].select(key).collect()} == {k for k in before if (name, k) not in gone}
