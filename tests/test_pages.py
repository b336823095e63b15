"""Page extraction and cleaning on pages the tests render themselves.

All pages here are made up for the tests: small stats-site pages with the
irregularities the extractors must handle (repeated header rows, spacer rows,
two header levels, en-dash scores, shoot-outs, flag codes, ages with days).
"""

from __future__ import annotations

import datetime as dt

import pytest

from matchday.operators import extract

T = dt.datetime(2027, 1, 10, 6, 0)
SITE = "https://stats.example.org"


def pages(spark, *docs):
    rows = [(i + 1, url, T, html) for i, (url, html) in enumerate(docs)]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, "
                                       "html string")


def standings_page(rows):
    body = "".join(
        f"<tr><th>{rk}</th><td><a href=\"/en/squads/{sid}/X-Stats\">{name}</a></td>"
        f"<td>{w}</td><td>{d}</td><td>{lo}</td><td>{gf}</td><td>{ga}</td><td>{gd}</td>"
        f"<td>{pts}</td></tr>" for rk, sid, name, w, d, lo, gf, ga, gd, pts in rows)
    head = ("<tr><th>Rk</th><th>Squad</th><th>W</th><th>D</th><th>L</th><th>GF</th><th>GA</th>"
            "<th>GD</th><th>Pts</th></tr>")
    return (f"<html><body><table id=\"results2026_9_overall\"><tr><td>x</td></tr></table>"
            f"<table class=\"stats\" id=\"Standings_9\"><thead>{head}</thead><tbody>{body}"
            f"{head}</tbody></table>"
            "</body></html>")


def squad_page():
    head = ("<tr><th colspan=\"5\"></th><th colspan=\"2\">Playing Time</th></tr>"
            "<tr><th>Player</th><th>Nation</th><th>Pos</th><th>Age</th><th>#</th><th>MP</th>"
            "<th>Min</th></tr>")
    body = (
        "<tr><th><a href=\"/en/players/aaaaaaa1/A\">Ann Able</a></th>"
        "<td><a><span>eng</span> ENG</a></td><td>FW,MF</td><td>25-123</td><td>9</td>"
        "<td>3</td><td>270</td></tr>"
        "<tr><th><a href=\"/en/players/aaaaaaa2/B\">Bo Berg</a></th><td>no NOR</td>"
        "<td>x</td><td>31</td><td>0</td><td>1</td><td>90</td></tr>"
        "<tr><th><a href=\"/en/players/AAAAAAA3/C\">Cy Upper</a></th><td>fr FRA</td>"
        "<td>DF</td><td>20-001</td><td>4</td><td>1</td><td>90</td></tr>"
        "<tr><th>Di Nolink</th><td>it ITA</td><td>GK</td><td>22-010</td><td>1</td><td>1</td>"
        "<td>90</td></tr>"
        "<tr><th>Player</th><td>Nation</td><td>Pos</td><td>Age</td><td>#</td><td>MP</td>"
        "<td>Min</td></tr>"
        "<tr><th><a href=\"/en/players/aaaaaaa5/E\">Ed Edge </a></th><td></td><td></td>"
        "<td>bad</td><td>7.9</td><td>1</td><td>90</td></tr>")
    foot = "<tr><th>Squad Total</th><td></td><td></td><td>27.1</td><td></td><td>5</td></tr>"
    return (f"<html><body><table id=\"stats_standard_9\"><thead>{head}</thead>"
            f"<tbody>{body}</tbody><tfoot>{foot}</tfoot></table></body></html>")


def fixtures_page():
    head = ("<tr><th>Date</th><th>Home</th><th>xG</th><th>Score</th><th>xG</th><th>Away</th>"
            "<th>Venue</th><th>Match Report</th></tr>")

    def row(date, home, hx, score, ax, away, link):
        rep = f"<a href=\"{link}\">Match Report</a>" if link else ""
        return (f"<tr><td>{date}</td><td><a href=\"/en/squads/0a1b2c3d/\">{home}</a></td>"
                f"<td>{hx}</td><td>{score}</td><td>{ax}</td><td>{away}</td><td>Park</td>"
                f"<td>{rep}</td></tr>")
    body = "".join([
        row("2026-08-09", "Alpha", "1.6", "2–1", "0.8", "Beta", "/en/matches/bbbbbbb1/A-B"),
        row("2026-08-10", "Gamma", "", "2-1", "", "Delta", "/en/matches/bbbbbbb2/G-D"),
        row("2026-08-11", "Eps", "0.1", "abc", "0.2", "Zeta", "/en/matches/bbbbbbb3/E-Z"),
        row("2026-08-12", "Eta", "1.0", "(4) 1–1 (3)", "1.1", "Theta",
            "/en/matches/bbbbbbb4/E-T"),
        row("2026-09-01", "Iota", "", "", "", "Kappa", ""),
        head,
        row("2026-08-13", "Lam", "0.5", "0–0", "0.4", "Mu", "/en/matches/ZZZ/L-M"),
    ])
    return (f"<html><body><table id=\"sched_2026_9_1\"><thead>{head}</thead>"
            f"<tbody>{body}</tbody></table></body></html>")


def report_page():
    def lineup(team, ids, with_body=True):
        rows = "".join(f"<tr><td>{i}</td><td><a href=\"/en/players/{pid}/P\">P{pid}</a></td></tr>"
                       for i, pid in enumerate(ids[:11]))
        bench = "<tr><th colspan=\"2\">Bench</th></tr>"
        rows += bench + "".join(
            f"<tr><td>{i}</td><td><a href=\"/en/players/{pid}/P\">P{pid}</a></td></tr>"
            for i, pid in enumerate(ids[11:]))
        inner = f"<tbody>{rows}</tbody>" if with_body else rows
        return (f"<div class=\"lineup\"><table><tr><th colspan=\"2\">{team} (4-4-2)</th></tr>"
                f"{inner}</table></div>")
    home_ids = [f"c{i:07d}" for i in range(13)]
    away_ids = [f"d{i:07d}" for i in range(12)]
    score = ("<div class=\"scorebox\"><div><strong><a href=\"/en/squads/0a1b2c3d/A\">Alpha Town"
             "</a></strong><div class=\"scores\"><div class=\"score\">2</div></div>"
             "<div class=\"event scorers\"><div><a href=\"/en/players/c0000001/P\">One</a> 37'"
             "</div><div>&#9917; <a href=\"/en/players/c0000002/P\">Two</a> 45'+2</div>"
             "<div><a href=\"/en/players/c0000003/P\">Three</a> 45+2&#8242;</div></div></div>"
             "<div><strong><a href=\"/en/squads/0a1b2c3e/B\">Beta Rovers</a></strong>"
             "<div class=\"event scorers\"><div><a href=\"/en/players/d0000005/P\">Five</a>"
             " 12&#8242;</div><div><a href=\"/en/players/d0000004/P\">Four</a>"
             " 3', <small>Four 80'</small></div></div></div></div>")
    return ("<html><body>" + score + lineup("Alpha Town", home_ids)
            + lineup("Beta Rovers", away_ids[:4], with_body=True)
            + lineup("BETA ROVERS", away_ids) + "</body></html>")


def test_lineups_and_goals(spark):
    p = pages(spark, (f"{SITE}/en/matches/eeeeeee1/A-B", report_page()))
    lu = extract.extract_lineups(p).orderBy("side", "row_index").collect()
    home = [r for r in lu if r.side == "home"]
    away = [r for r in lu if r.side == "away"]
    assert [r.row_index for r in home] == list(range(11)) + [12, 13]
    assert all(r.is_starter and r.minutes_played == 90 for r in home[:11])
    assert not home[11].is_starter and home[11].minutes_played == 0
    assert len(away) == 12 and away[0].player_source_id == "d0000000"
    assert {r.match_source_id for r in lu} == {"eeeeeee1"}
    goals = sorted((r.player_source_id, r.minute) for r in extract.extract_goals(p).collect())
    # Only innermost elements are read: the outer div holding a <small> is skipped,
    # and the <small> borrows its parent's scorer.
    assert goals == [("c0000001", 37), ("c0000002", 45), ("d0000004", 80), ("d0000005", 12)]


def test_entity_links(spark):
    html = ("<html><body><a href=\"/en/squads/0a1b2c3d/A\">Alpha</a>"
            "<a href=\"https://other.example/en/squads/0A1B2C3D/B\">Beta</a>"
            "<a href=\"/en/players/aaaaaaa1/X\"> Xa </a><a href=\"/en/players/nohex/Y\">Y</a>"
            "<a href=\"/en/squads/0a1b2c3d/A\">Alpha</a></body></html>")
    p = pages(spark, (f"{SITE}/en/comps/9/2026-2027/x", html))
    teams = extract.extract_entity_links(p, "team").orderBy("link_index").collect()
    assert [(r.link_index, r.source_id) for r in teams] == [
        (0, "0a1b2c3d"), (1, "https://other.example/en/squads/0A1B2C3D/B"), (2, "0a1b2c3d")]
    players = extract.extract_entity_links(p, "player").collect()
    assert [(r.link_index, r.name, r.source_id) for r in players] == [(0, "Xa", "aaaaaaa1")]


@pytest.mark.parametrize("fallback,expected", [(True, 1), (False, 0)])
def test_table_rows_fallback(spark, fallback, expected):
    html = ("<html><body><table id=\"other\"><tr><th>A</th><th>A</th></tr>"
            "<tr><td colspan=\"2\">x</td><td>surplus</td></tr></table></body></html>")
    p = pages(spark, (f"{SITE}/x", html))
    rows = extract.extract_table_rows(p, "sched", fallback).collect()
    assert len(rows) == expected
    if rows:
        assert rows[0].cells == {"A": "x", "A.1": "x"}
