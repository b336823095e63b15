"""Page ingestion jobs: extraction, cleaning, resolution, merges and the full refresh."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.functions.ordering import global_row_number
from matchday.operators import clean, extract, ingest
from matchday.session import materialize, scratch_dir
from matchday.sources.publish import lost_rows, publish, repeated_keys
from matchday.sources.schemas import SEASON_FACTS
from matchday.sources.tables import Catalog, read_table, table_path, write_by_season

# ---------------------------------------------------------------- extraction


def extract_table_rows(spark: SparkSession, data_dir: str, pattern: str = "sched",
                       fallback: bool = True) -> DataFrame:
    """Rows of each stored page's chosen table as maps of column name to cell text."""
    return extract.extract_table_rows(Catalog(spark, data_dir).web_pages, pattern, fallback)


def extract_entity_links(spark: SparkSession, data_dir: str, kind: str = "team") -> DataFrame:
    """Team (or player, match) links of every stored page with absolute URL and site id."""
    return extract.extract_entity_links(Catalog(spark, data_dir).web_pages, kind)


def extract_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """League-table rows of stored standings pages, as raw text."""
    return extract.extract_standings(Catalog(spark, data_dir).web_pages)


def clean_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed standings rows with position and a team key."""
    return clean.clean_standings(extract.standings_rows(Catalog(spark, data_dir).web_pages))


def extract_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player rows of stored squad pages, as raw text."""
    return extract.extract_squads(Catalog(spark, data_dir).web_pages)


def clean_players(spark: SparkSession, data_dir: str, as_of_year: int = 2027) -> DataFrame:
    """Typed squad rows: position, birth date, nationality, shirt number."""
    return clean.clean_players(extract_squads(spark, data_dir), as_of_year)


def extract_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played fixtures of stored schedule pages, as raw text."""
    return extract.extract_fixtures(Catalog(spark, data_dir).web_pages)


def clean_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fixtures: scores, date, xG and a match key."""
    return clean.clean_fixtures(extract_fixtures(spark, data_dir))


def extract_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' lineup players on stored match reports."""
    return extract.extract_lineups(Catalog(spark, data_dir).web_pages)


def extract_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals with minute and scorer from stored match reports."""
    return extract.extract_goals(Catalog(spark, data_dir).web_pages)


# ---------------------------------------------------------------- resolution and merges


def resolve_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned fixtures with both team ids by exact name; unknown names rejected."""
    ok, _ = ingest.resolve_team_names(clean_fixtures(spark, data_dir),
                                      Catalog(spark, data_dir).teams)
    return ok.select("page_id", "row_index", "match_key", "home_team_id", "away_team_id")


def publish_team_links(c: Catalog, out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish the teams with newly found site ids; also returns what came of each team without one."""
    links = materialize(ingest.link_teams(c.teams, extract.extract_standings(c.web_pages)))
    found = links.where(F.col("status") == "linked").select("team_id", F.col("source_id").alias("found"))
    after = c.teams.join(found, "team_id", "left").withColumn("source_id", F.coalesce("source_id", "found"))

    def faults(stored: dict[str, DataFrame]) -> Iterator[str]:
        teams = stored["teams"]
        if lost := lost_rows(c.teams.drop("source_id"), teams):
            yield f"{lost} teams are lost or changed"
        if repeated := repeated_keys(teams.join(found.select(F.col("found").alias("source_id")), "source_id"), "source_id"):
            yield f"{repeated} new site ids have several teams"

    return publish(c.spark, out_dir, {"teams": after.select(c.teams.columns)}, faults), links


def link_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site ids found on standings pages for stored teams that have none."""
    return publish_team_links(Catalog(spark, data_dir), scratch_dir(spark, "linked-teams"))[1]


def resolve_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted lineup rows mapped to stored players by site id."""
    return ingest.resolve_players(extract_lineups(spark, data_dir),
                                  Catalog(spark, data_dir).players)


def attribute_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted goals credited to stored matches, players and clubs."""
    c = Catalog(spark, data_dir)
    return ingest.attribute_goals(extract_goals(spark, data_dir), c.players, c.matches)


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """New player ids for site ids first seen on squad pages."""
    return ingest.assign_keys(clean_players(spark, data_dir), Catalog(spark, data_dir).players)


def insert_missing_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """League seasons named by competition pages that are not stored yet."""
    c = Catalog(spark, data_dir)
    return ingest.insert_missing_seasons(c.web_pages, c.leagues, c.seasons)


def upsert_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next players table after merging cleaned squad rows by site id."""
    c = Catalog(spark, data_dir)
    changes = ingest.player_changes(clean_players(spark, data_dir), c.web_pages, c.teams)
    return ingest.upsert_players(changes, c.players)


def refresh_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored matches with the scores of their latest fetched fixture row."""
    c = Catalog(spark, data_dir)
    return ingest.refresh_match_scores(clean_fixtures(spark, data_dir), c.web_pages, c.matches)


def upsert_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped standings merged into team_seasons by team and season."""
    c = Catalog(spark, data_dir)
    return ingest.upsert_standings(clean_standings(spark, data_dir), c.web_pages, c.teams,
                                   c.leagues, c.seasons, c.team_seasons)


# ---------------------------------------------------------------- full refresh

FOOTBALL_TABLES = ["leagues", "seasons", "teams", "players", "team_seasons", "matches",
                   "match_lineups", "match_event"]


def _with_new_ids(rows: DataFrame, stored: DataFrame, key: str, natural: list[str],
                  order: list[str], top: int | None = None) -> DataFrame:
    """Keep the stored id of rows whose natural key exists; number the rest above the max."""
    known = stored.groupBy(*natural).agg(F.min(key).alias(key))
    hit = rows.join(known, natural, "left")
    if top is None:
        top = stored.agg(F.max(key)).first()[0] or 0
    fresh = hit.where(F.col(key).isNull()).drop(key)
    numbered = global_row_number(fresh, [(c, True) for c in order], "__i")
    numbered = numbered.withColumn(key, (F.lit(top) + F.col("__i")).cast("bigint")).drop("__i")
    return hit.where(F.col(key).isNotNull()).unionByName(numbered)


def ingest_seasons_to(spark: SparkSession, pages_dir: str, snapshot_dir: str,
                      out_dir: str) -> DataFrame:
    """Rebuild the football tables of every season on the stored pages.

    Reads pages and the current snapshot, keeps only each URL's latest fetch,
    skips empty, rate-limited and cut-short pages, and replaces the standings and
    matches of each season, and the lineups and goals of each match, that a
    readable page covers; what no page covers stays as stored. Merges teams and
    players by site id and keeps existing ids (new ones above the current
    maximum). Other seasons and the user tables are untouched. Writes every
    football table to ``out_dir``, the facts by season, and returns per refreshed
    table and season label the row count. ``_skipped_pages`` and
    ``_rejected_rows`` there tell why pages and rows were left out.
    """
    cur = {n: read_table(spark, snapshot_dir, n) for n in FOOTBALL_TABLES}
    pages, skipped = ingest.usable_pages(
        ingest.latest_fetches(read_table(spark, pages_dir, "web_pages")))
    pages = materialize(pages)
    parsed_dir = scratch_dir(spark, "parsed-pages")
    extract.parsed_pages(pages).write.parquet(parsed_dir)
    parsed = spark.read.parquet(parsed_dir)
    new_seasons = ingest.insert_missing_seasons(pages, cur["leagues"], cur["seasons"])
    seasons = cur["seasons"].unionByName(new_seasons)
    comps = ingest.page_season(pages, cur["leagues"], seasons)
    refreshed = comps.select("season_id").distinct()
    labels = seasons.join(refreshed, "season_id", "left_semi").select("season_id", "year")

    # Teams: merge standings teams by site id (name refreshed), new ones get ids.
    all_standings = materialize(clean.clean_standings(extract.standings_rows(parsed)))
    standings = all_standings.join(comps, "page_id")
    standings = standings.join(pages.select("page_id", "fetched_at"), "page_id")
    order = F.struct("fetched_at", "page_id", "row_index")
    seen = standings.groupBy(F.col("team_key").alias("source_id")).agg(
        F.max_by("team_name", order).alias("seen_name"))
    teams_hit = cur["teams"].join(seen, "source_id", "left").withColumn(
        "name", F.coalesce("seen_name", "name")).drop("seen_name").select(*cur["teams"].columns)
    new_teams = (seen.join(cur["teams"].where(F.col("source_id").isNotNull()), "source_id",
                           "left_anti")
                 .join(cur["teams"].select(F.col("name").alias("seen_name")), "seen_name",
                       "left_anti"))
    top_team = cur["teams"].agg(F.max("team_id")).first()[0] or 0
    new_teams = global_row_number(new_teams, [("source_id", True)], "__i")
    new_teams = new_teams.select(
        (F.lit(top_team) + F.col("__i")).cast("bigint").alias("team_id"),
        F.col("seen_name").alias("name"), F.lit(None).cast("int").alias("founded_year"),
        F.lit(None).cast("string").alias("stadium_name"), F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("logo_url"), "source_id")
    teams = materialize(teams_hit.unionByName(new_teams))

    # Standings of refreshed seasons: the latest row per (team, season), all statistics.
    stats = ["points", "wins", "draws", "losses", "goals_for", "goals_against", "goal_diff",
             "position"]
    latest_rows = (standings.join(teams.select(F.col("source_id").alias("team_key"), "team_id"),
                                  "team_key")
                   .groupBy("team_id", "season_id")
                   .agg(F.max_by(F.struct(*stats), order).alias("s"))
                   .select("team_id", "season_id", "s.*"))
    ts_new = _with_new_ids(latest_rows, cur["team_seasons"], "team_season_id",
                           ["team_id", "season_id"], ["season_id", "team_id"])
    team_seasons = (cur["team_seasons"].join(latest_rows.select("season_id").distinct(), "season_id", "left_anti")
                    .unionByName(ts_new.select(*cur["team_seasons"].columns)))

    # Players: merge squad rows by site id.
    squads = materialize(clean.clean_players(extract.extract_squads(parsed)))
    players = materialize(ingest.upsert_players(ingest.player_changes(squads, pages, teams),
                                                cur["players"]))

    # Matches of refreshed seasons from schedule pages.
    all_fixtures = materialize(clean.clean_fixtures(extract.extract_fixtures(parsed)))
    fixtures = all_fixtures.join(comps, "page_id")
    resolved, rejected = ingest.resolve_team_names(fixtures, teams)
    resolved = resolved.join(pages.select("page_id", "fetched_at"), "page_id")
    fx = resolved.groupBy("match_key").agg(F.max_by(F.struct(
        "match_date", "home_score", "away_score", "home_xg", "away_xg", "venue", "season_id",
        "home_team_id", "away_team_id"), order).alias("f")).select(
        F.col("match_key").alias("source_id"), "f.*")
    fx = fx.select(
        "source_id", "match_date", "venue", F.col("home_score").alias("home_score_final"),
        F.col("away_score").alias("away_score_final"),
        F.col("home_xg").cast("decimal(4,2)").alias("home_xg"),
        F.col("away_xg").cast("decimal(4,2)").alias("away_xg"),
        F.lit(None).cast("int").alias("attendance"), F.lit(None).cast("string").alias("referee"),
        "season_id", "home_team_id", "away_team_id")
    m_new = _with_new_ids(fx, cur["matches"], "match_id", ["source_id"],
                          ["match_date", "source_id"])
    matches = materialize(cur["matches"].join(fx.select("season_id").distinct(), "season_id", "left_anti")
                          .unionByName(m_new.select(*cur["matches"].columns)))
    fresh_matches = matches.join(refreshed, "season_id", "left_semi").select(
        "match_id", F.col("source_id").alias("match_source_id"), "home_team_id", "away_team_id")

    # Lineups and goals of those matches from the reports.
    named = materialize(extract.extract_lineups(parsed))
    scored = materialize(extract.extract_goals(parsed))
    lu = ingest.resolve_players(named, players).join(
        fresh_matches, "match_source_id")
    lu = lu.select("match_id", "player_id", "is_starter", "minutes_played",
                   F.when(F.col("side") == "home", F.col("home_team_id"))
                   .otherwise(F.col("away_team_id")).alias("team_id"))
    lu = (lu.groupBy("match_id", "player_id")
          .agg(F.max(F.struct("is_starter", "minutes_played", "team_id")).alias("r"))
          .select("match_id", "player_id", "r.*")
          .withColumn("position_in_match", F.lit(None).cast("string")))
    lu = _with_new_ids(lu, cur["match_lineups"], "lineup_id", ["match_id", "player_id"],
                       ["match_id", "player_id"])
    lineups = (cur["match_lineups"].join(matches.select("match_id"), "match_id", "left_semi")
               .join(lu.select("match_id").distinct(), "match_id", "left_anti")
               .unionByName(lu.select(*cur["match_lineups"].columns)))
    goals = ingest.attribute_goals(scored, players, matches.join(refreshed, "season_id", "left_semi"))
    # Repeated goals of a player in one minute keep their ids in order.
    one_of = ["match_id", "player_id", "minute"]
    nth = F.row_number().over(Window.partitionBy(*one_of).orderBy("event_id"))
    stored_goals = cur["match_event"].where(F.col("event_type") == "Goal").withColumn("nth", nth)
    goals = goals.withColumn("nth", F.row_number().over(Window.partitionBy(*one_of).orderBy("team_id")))
    top_event = cur["match_event"].agg(F.max("event_id")).first()[0] or 0
    goals = _with_new_ids(goals, stored_goals, "event_id", [*one_of, "nth"], [*one_of, "nth"],
                          top_event)
    goals = goals.select(
        "match_id", "event_id", "minute", "event_type", F.lit(None).cast("decimal(4,3)").alias("xg"),
        F.lit(None).cast("decimal(4,3)").alias("xa"), "player_id", "team_id")
    # A match's stored goals go only if its report could be read.
    reported = lu.select("match_id").unionByName(goals.select("match_id")).distinct()
    replaced = stored_goals.join(reported, "match_id", "left_semi").select("event_id")
    kept_events = (cur["match_event"].join(matches.select("match_id"), "match_id", "left_semi")
                   .join(replaced, "event_id", "left_anti"))
    events = kept_events.unionByName(goals.select(*cur["match_event"].columns))

    out = {"leagues": cur["leagues"], "seasons": seasons, "teams": teams, "players": players,
           "team_seasons": team_seasons, "matches": matches, "match_lineups": lineups,
           "match_event": events}
    seasons_of = matches.select("match_id", "season_id")
    for name, df in out.items():
        if name in SEASON_FACTS:
            write_by_season(df if "season_id" in df.columns else df.join(seasons_of, "match_id"), table_path(out_dir, name))
        else:
            df.write.parquet(table_path(out_dir, name))
    skipped.write.parquet(os.path.join(out_dir, "_skipped_pages"))
    covered = matches.join(refreshed, "season_id", "left_semi")
    no_season = [(kind, rows.join(comps, "page_id", "left_anti").select(
        "page_id", F.col(key).alias("row_key"), F.lit("unknown_season").alias("reason")))
        for kind, rows, key in (("standings", all_standings, "team_key"), ("fixtures", all_fixtures, "match_key"))]
    rejects = [*no_season, ("fixtures", rejected.select("page_id", F.col("match_key").alias("row_key"), "reason")),
               ("lineups", ingest.rejected_report_rows(named, players, covered)),
               ("goals", ingest.rejected_report_rows(scored, players, covered, scorers=True))]
    reduce(DataFrame.unionByName, [df.select(F.lit(kind).alias("kind"), "*") for kind, df in rejects]).write.parquet(
        os.path.join(out_dir, "_rejected_rows"))
    return ingest_counts(spark, out_dir, labels)


def ingest_counts(spark: SparkSession, out_dir: str, labels: DataFrame) -> DataFrame:
    """Rows per refreshed table and season label in a written snapshot."""
    m = read_table(spark, out_dir, "matches").select("match_id", "season_id")
    ts = read_table(spark, out_dir, "team_seasons")
    lu = read_table(spark, out_dir, "match_lineups").join(m, "match_id")
    ev = read_table(spark, out_dir, "match_event").join(m, "match_id")
    parts = {
        "teams": ts.groupBy("season_id").agg(F.count_distinct("team_id").alias("row_count")),
        "team_seasons": ts.groupBy("season_id").agg(F.count(F.lit(1)).alias("row_count")),
        "players": lu.groupBy("season_id").agg(F.count_distinct("player_id").alias("row_count")),
        "matches": m.groupBy("season_id").agg(F.count(F.lit(1)).alias("row_count")),
        "match_lineups": lu.groupBy("season_id").agg(F.count(F.lit(1)).alias("row_count")),
        "match_event": ev.where(F.col("event_type") == "Goal").groupBy("season_id")
        .agg(F.count(F.lit(1)).alias("row_count")),
    }
    out = None
    for name, df in parts.items():
        df = df.join(labels, "season_id").select(F.lit(name).alias("table_name"), "year",
                                                  F.col("row_count").cast("bigint"))
        out = df if out is None else out.unionByName(df)
    return out


def ingest_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the seasons on the stored pages into a new snapshot; counts per table."""
    return ingest_seasons_to(spark, data_dir, data_dir, scratch_dir(spark, "snapshot"))
