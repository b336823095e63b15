"""Jobs that publish tables, the updates feed and forecasts, on small made-up rows and pages."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import data_root
from matchday.operators import feed, forecasts, game, models, submissions
from matchday.plans import game as game_plan
from matchday.plans import forecasts as forecast_plan
from matchday.plans import training
from matchday.sources.publish import CheckFailed, publish, published
from matchday.sources.schemas import table_schema
from matchday.sources.tables import Catalog, check_schema
from matchday.streaming import game_streams

DAY = dt.datetime(2026, 9, 1)


@pytest.fixture
def folder(scratch_dir):
    return os.path.join(scratch_dir, uuid.uuid4().hex)


@pytest.fixture
def quick_models(monkeypatch):
    """Two boosting rounds are enough where the scores don't matter."""
    monkeypatch.setitem(models.BOOSTING, "maxIter", 2)


def page(page_id, url, body, fetched=DAY, end="</html>"):
    return (page_id, f"https://stats.example.org{url}", fetched, f"<html><body>{body}</body>{end}")


def test_a_failed_check_publishes_no_table(spark, folder):
    one, two = spark.range(3), spark.range(5)
    assert published(spark, folder) == {}
    publish(spark, folder, {"a": one, "b": one}, lambda stored: [])
    with pytest.raises(CheckFailed, match="too many"):
        publish(spark, folder, {"a": two, "b": two}, lambda stored: ["too many"] if stored["a"].count() > 3 else [])
    assert {n: df.count() for n, df in published(spark, folder).items()} == {"a": 3, "b": 3}
    publish(spark, folder, {"a": two}, lambda stored: [])
    assert {n: df.count() for n, df in published(spark, folder).items()} == {"a": 5}


def test_grades_are_stored_once(spark, folder, quick_models):
    c = Catalog(spark, os.path.join(data_root(), "sf0.001"))
    stored = training.store_grades(c, folder)
    after = stored["user_predictions"].collect()
    accepted = {r.request_id: r for r in training.accepted_attempts(c).collect()}
    before = {r.prediction_id: r for r in c.user_predictions.collect()}
    new = sorted(r for r in after if r.prediction_id not in before)
    assert len(after) == len(before) + len(accepted) and all(r in after for r in before.values())
    order = sorted(accepted.values(), key=lambda r: (r.received_at, r.request_id))
    assert [(r.prediction_id, r.user_id, r.created_at, r.prediction_type) for r in new] == [
        (max(before) + k, a.user_id, a.received_at, a.prediction_type) for k, a in enumerate(order, 1)]
    for row, a in zip(new, order):
        match = a.kind == "match_prediction"
        assert row.predicted_team_id == (a.match.home_team_id if match else a.season.team_id)
        assert row.predicted_value == (None if match else a.season.predicted_points)
        assert row.points_earned == int(row.is_correct) and row.season_id is not None
        lead = a.match.home_points - a.match.away_points if match else 0
        if abs(lead) > 10:
            assert row.is_correct == (a.match.predicted_outcome == ("H" if lead > 0 else "A"))
    again = training.store_grades(Catalog(spark, c.root, published(spark, folder)), folder)
    assert again["user_predictions"].count() == len(after)


def test_streamed_grades_equal_the_batch(spark, folder, quick_models):
    c = Catalog(spark, os.path.join(data_root(), "sf0.001"))
    graded = game_streams.stream_grade_submissions(spark, c.root, folder, training.match_bundle(c), training.season_bundle(c))
    batch = training.grade_match_predictions(spark, c.root).unionByName(
        training.grade_season_predictions(spark, c.root), allowMissingColumns=True)
    rows = lambda df: sorted(tuple(r) for r in df.select("request_id", "user_id", "points_earned").collect())
    assert rows(graded) == rows(batch)


def test_changed_data_trains_another_model(spark, quick_models):
    c = Catalog(spark, os.path.join(data_root(), "sf0.001"))
    first = training.season_bundle(c)
    assert training.season_bundle(Catalog(spark, c.root)) is first
    fewer = c.team_seasons.where(F.col("team_id") % 2 == 0)
    assert training.season_bundle(Catalog(spark, c.root, {"team_seasons": fewer})) is not first


def test_refreshed_leaderboard(spark):
    users = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "user_id long, username string")
    opened = spark.createDataFrame([(5, "new")], "user_id long, username string")
    predictions = spark.createDataFrame([(1, True, 1), (1, None, None), (3, True, 2), (9, True, 5)],
                                        "user_id long, is_correct boolean, points_earned int")
    board = spark.createDataFrame([(1, "old name", 4, 7), (2, "b", None, None), (8, "gone", 1, 9)],
                                  "user_id long, username string, rank int, total_points int")
    rows = game.refreshed_leaderboard(users, opened, predictions, board).orderBy("rank").collect()
    assert [(r.user_id, r.username, r.total_points, r["rank"], r.previous_rank, r.points_gained) for r in rows] == [
        (3, "c", 2, 1, None, 2), (1, "old name", 1, 2, 4, -6), (2, "b", 0, 3, None, 0), (5, "new", 0, 4, None, 0)]


def test_leaderboard_is_published_with_its_users(spark, folder):
    c = Catalog(spark, os.path.join(data_root(), "sf0.001"))
    stored = game_plan.publish_leaderboard(c, folder)
    new, _ = submissions.register_users(c.requests(), c.users)
    assert stored["users"].count() == c.users.count() + new.count()
    assert stored["user_leaderboard"].join(stored["users"], "user_id", "left_anti").count() == 0


def test_feed_starts_with_the_follow(spark):
    follows = spark.createDataFrame([(1, "team", 10, DAY), (1, "team", 20, DAY), (2, "team", 10, DAY + dt.timedelta(5)), (3, "player", 7, DAY)],
                                    "user_id long, target_type string, target_id long, followed_at timestamp_ntz")
    resolved = spark.createDataFrame(
        [(1, 0, "m", DAY + dt.timedelta(2), 0, 0, 10, 20), (2, 0, "m", DAY + dt.timedelta(2), 3, 1, 10, 20), (2, 1, "early", DAY, 1, 1, 10, 20),
         (2, 2, "open", DAY + dt.timedelta(9), None, None, 10, 20)],
        "page_id long, row_index int, match_key string, match_date timestamp_ntz, home_score int, away_score int, home_team_id long, away_team_id long")
    pages = spark.createDataFrame([(1, DAY), (2, DAY + dt.timedelta(1))], "page_id long, fetched_at timestamp_ntz")
    goals = spark.createDataFrame([("m", "p7", 12), ("m", "p7", 12), ("m", "p7", 80), ("early", "p7", 1), ("m", "other", 5)],
                                  "match_source_id string, player_source_id string, minute int")
    players = spark.createDataFrame([(7, "p7"), (8, None)], "player_id long, source_id string")
    rows = feed.fan_updates_feed(follows, feed.played_matches(resolved, pages), goals, players).collect()
    assert sorted((r.user_id, r.activity_type, r.match_key, r.team_id or 0, r.player_id or 0, r.minute or 0, r.home_score) for r in rows) == [
        (1, "match_result", "m", 10, 0, 0, 3), (1, "match_result", "m", 20, 0, 0, 3),
        (3, "goal", "m", 0, 7, 12, 3), (3, "goal", "m", 0, 7, 80, 3)]


def standings_page(page_id, label, rows, **more):
    head = "<table id='standings'><thead><tr><th>Rk</th><th>Pos</th><th>Squad</th><th>W</th><th>Pts</th></tr></thead><tbody>"
    body = "".join(f"<tr><td>{rk}</td><td>{pos}</td><td><a href='/en/squads/{sid}/'>{name}</a></td><td>{w}</td><td>{pts}</td></tr>"
                   for rk, pos, sid, name, w, pts in rows)
    return page(page_id, f"/en/comps/9/{label}/League-Stats", f"{head}{body}</tbody></table>", **more)


@pytest.fixture
def season_pages(spark):
    """Made-up pages: an older season, two fetches of the current one, a newer one cut short, and a schedule."""
    teams = [("x", "1", "aaaaaaaa", "Ayton", 3, 9), ("2", "7", "bbbbbbbb", "Beeford", 1, 3)]
    fixture = lambda score, *sides: "<tr><td>{}</td><td>{}</td><td>{}</td><td>{}</td></tr>".format("2026-10-0x" if score is None else "2026-10-03", *[
        f"<a href='/en/squads/{s}/'>{n}</a>" for s, n in sides[:1]], score or "", *[f"<a href='/en/squads/{s}/'>{n}</a>" for s, n in sides[1:]])
    a, b, z = ("aaaaaaaa", "Ayton"), ("bbbbbbbb", "Beeford"), ("cccccccc", "Ceeham")
    schedule = ("<table id='sched'><thead><tr><th>Date</th><th>Home</th><th>Score</th><th>Away</th></tr></thead><tbody>"
                + fixture("1–0", a, b) + fixture("", b, a) + fixture(None, a, z) + "<tr><td></td></tr></tbody></table>")
    rows = [standings_page(1, "2025-2026", teams), standings_page(2, "2026-2027", teams[:1]),
            standings_page(3, "2026-2027", teams, fetched=DAY + dt.timedelta(1)),
            standings_page(4, "2026-2027", teams[1:], fetched=DAY + dt.timedelta(2), end=""),
            page(5, "/en/comps/9/2026-2027/schedule/League-Fixtures", schedule)]
    return spark.createDataFrame(rows, table_schema("web_pages"))


def test_open_fixtures_meet_current_standings(season_pages):
    standings = forecasts.newest_standings(season_pages)
    assert {(r.page_id, r.team_key) for r in forecasts.latest_season(standings).collect()} == {(3, "aaaaaaaa"), (3, "bbbbbbbb")}
    found, rejected = forecasts.with_both_standings(forecasts.open_fixtures(season_pages), standings)
    assert [(r.row_index, r.match_date, r.home_team, r.home_points, r.away_points) for r in found.collect()] == [
        (1, dt.date(2026, 10, 3), "Beeford", 3, 9)]
    assert [(r.row_index, r.reason) for r in rejected.collect()] == [(2, "no_standings:away")]


def test_forecasts_are_chances_and_places(spark, season_pages, quick_models):
    stored = Catalog(spark, os.path.join(data_root(), "sf0.01"))
    found, _ = forecast_plan.forecasted_fixtures(Catalog(spark, stored.root, {"web_pages": season_pages}))
    row = found.first()
    assert abs(row.p_home + row.p_draw + row.p_away - 1) < 1e-6 and row.outcome in "HDA"
    table = forecast_plan.forecast_season_table(spark, stored.root).collect()
    order = sorted(table, key=lambda r: (-r.predicted_points, r.team_key))
    assert [r.predicted_position for r in order] == list(range(1, len(table) + 1)) and table


def test_follows_by_name_and_by_team(spark):
    state = spark.createDataFrame([(1, "team", 2), (1, "player", 5)], "user_id long, target_type string, target_id long")
    teams = spark.createDataFrame([(2, "Beeford")], "team_id long, name string")
    players = spark.createDataFrame([(5, "Pat Made-Up")], "player_id long, full_name string")
    assert {r.name for r in submissions.followed_entities(state, teams, players).collect()} == {"Beeford", "Pat Made-Up"}
    asked = spark.createDataFrame([("season_prediction", 1, (2,)), ("season_prediction", 1, (3,)), ("follow", 1, None)],
                                  "kind string, user_id long, season struct<team_id:long>")
    assert {tuple(r) for r in submissions.is_following(asked, state).collect()} == {(1, 2, True), (1, 3, False)}


def test_tables_of_another_schema_are_errors(spark, folder):
    spark.sql("select 1 league_id, 'x' name, 2 extra").write.parquet(os.path.join(folder, "leagues.parquet"))
    with pytest.raises(ValueError, match="missing column country.*unexpected column extra.*league_id: stored int, declared bigint"):
        check_schema(spark, folder, "leagues")
