"""Season ingest from made-up pages into made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from matchday.operators import extract
from matchday.plans.ingest import FOOTBALL_TABLES, ingest_seasons_to
from matchday.sources.schemas import table_schema
from matchday.sources.tables import check_schema, read_table, table_path
from test_pages import report_page
from test_publishing import page, standings_page

DAY = dt.datetime(2026, 9, 1)
ALPHA, BETA = ("0a1b2c3d", "Alpha Town"), ("0a1b2c3e", "Beta Rovers")


def fixture_row(report: str, home: tuple[str, str], away: tuple[str, str]) -> str:
    links = [f"<a href='/en/squads/{site_id}/'>{name}</a>" for site_id, name in (home, away)]
    return (f"<tr><td>2026-08-22</td><td>{links[0]}</td><td>2–0</td><td>{links[1]}</td>"
            f"<td><a href='/en/matches/{report}/'>Match Report</a></td></tr>")


@pytest.fixture
def folder(spark, scratch_dir):
    """A stored older season, and pages of the next one; the older season's own page is cut short."""
    root = os.path.join(scratch_dir, uuid.uuid4().hex)
    teams = [dict(team_id=i, name=name, source_id=site_id) for i, (site_id, name) in enumerate((ALPHA, BETA), 1)]
    players = [dict(player_id=100 * t + i, full_name=f"Player {side}{i}", team_id=t, source_id=f"{side}{i:07d}")
               for t, side, n in ((1, "c", 13), (2, "d", 12)) for i in range(n) if (side, i) != ("d", 5)]
    players[2]["team_id"] = 77  # c0000002 has left, so that player's goal counts for neither club
    stored = {
        "leagues": [dict(league_id=1, name="Made-up League", source_id="9")],
        "seasons": [dict(season_id=4, year="2025-26", league_id=1)], "teams": teams, "players": players,
        "team_seasons": [dict(team_season_id=8, team_id=1, season_id=4, points=50)],
        "matches": [dict(match_id=30, match_date=dt.datetime(2025, 9, 1), season_id=4, home_team_id=1, away_team_id=2, source_id="old")],
        "match_lineups": [dict(lineup_id=5, match_id=30, player_id=101, team_id=1, is_starter=True)],
        "match_event": [dict(event_id=6, match_id=30, player_id=101, team_id=1, minute=9, event_type="Goal")],
    }
    head = "".join(f"<th>{c}</th>" for c in ("Date", "Home", "Score", "Away", "Match Report"))
    rows = fixture_row("eeeeeee1", ALPHA, BETA) + fixture_row("eeeeeee2", ALPHA, ("ffffffff", "Nobody"))
    table = [("1", "1", *ALPHA, 1, 3), ("2", "2", *BETA, 0, 0)]
    stored["web_pages"] = [dict(zip(table_schema("web_pages").names, r)) for r in (
        standings_page(1, "2026-2027", table), standings_page(2, "2025-2026", table, end=""),
        page(3, "/en/comps/9/2026-2027/schedule/Fixtures", f"<table id='sched'><thead><tr>{head}</tr></thead><tbody>{rows}</tbody></table>"),
        page(4, "/en/matches/eeeeeee1/A-B", report_page()), page(5, "/en/comps/9/2024-2025/x", "Too Many Requests"))]
    for name, values in stored.items():
        schema = table_schema(name)
        spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in values], schema).write.parquet(table_path(root, name))
    return root


def test_seasons_are_replaced_by_their_pages(spark, folder):
    out = os.path.join(folder, "next")
    counts = {(r.table_name, r.year): r.row_count for r in ingest_seasons_to(spark, folder, folder, out).collect()}
    assert counts == {(table, "2026-27"): n for table, n in (
        ("teams", 2), ("team_seasons", 2), ("matches", 1), ("players", 24), ("match_lineups", 24), ("match_event", 2))}
    for name in FOOTBALL_TABLES:
        check_schema(spark, out, name)
    # The cut-short page replaces nothing, and stored rows keep their ids.
    for name, key in (("team_seasons", 8), ("matches", 30), ("match_lineups", 5), ("match_event", 6)):
        before, after = read_table(spark, folder, name), read_table(spark, out, name)
        assert before.exceptAll(after).count() == 0 and after.agg({after.columns[0]: "min"}).count() == 1
        assert "season_id=4" in os.listdir(table_path(out, name)) and "season_id=5" in os.listdir(table_path(out, name))
        assert key in {r[0] for r in after.select("event_id" if name == "match_event" else after.columns[0]).collect()}
    skipped = spark.read.parquet(os.path.join(out, "_skipped_pages")).collect()
    assert {(r.page_id, r.skip_reason) for r in skipped} == {(2, "cut_short"), (5, "rate_limited")}
    rejected = spark.read.parquet(os.path.join(out, "_rejected_rows")).collect()
    assert {(r.kind, r.row_key, r.reason) for r in rejected} == {
        ("fixtures", "eeeeeee2", "unknown_away_team"), ("lineups", "eeeeeee1/d0000005", "unknown_player"),
        ("goals", "eeeeeee1/d0000005", "unknown_player"), ("goals", "eeeeeee1/c0000002", "club_not_in_match")}


def test_a_second_ingest_changes_nothing(spark, folder):
    first, second = os.path.join(folder, "first"), os.path.join(folder, "second")
    ingest_seasons_to(spark, folder, folder, first)
    ingest_seasons_to(spark, folder, first, second)
    for name in FOOTBALL_TABLES:
        one, two = read_table(spark, first, name), read_table(spark, second, name)
        assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0, name


def test_jobs_read_parsed_pages_without_parsing_again(spark, folder):
    pages = read_table(spark, folder, "web_pages")
    path = os.path.join(folder, "parsed")
    extract.parsed_pages(pages).write.parquet(path)
    parsed = spark.read.parquet(path)
    for job in (extract.standings_rows, extract.extract_squads, extract.extract_fixtures, extract.extract_lineups, extract.extract_goals):
        found = job(parsed)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, job(pages).collect())), job.__name__
        assert "MapInPandas" not in found._jdf.queryExecution().optimizedPlan().toString()
