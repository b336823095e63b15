"""Raw rows and links from stored stats-site pages.

Each page is read once by a small per-page helper (``matchday.functions.html``)
inside ``mapInPandas``; pages are independent, so this runs in parallel over
the page files with no shuffle. Everything after that is column expressions
on the parsed records: choosing columns, dropping header and spacer rows,
matching a row's name to the table's links (a per-page join done with
higher-order array functions, so it needs no shuffle either).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import html

ANCHOR = "struct<href:string, text:string>"
CELL = "struct<name:string, value:string>"
TABLE_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp_ntz, found boolean, headers array<string>, "
    f"rows array<struct<row_index:int, cells:array<{CELL}>, anchors:array<{ANCHOR}>>>, "
    f"anchors array<{ANCHOR}>")
ANCHORS_SCHEMA = f"page_id bigint, url string, anchors array<{ANCHOR}>"
REPORT_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp_ntz, side_names array<string>, "
    "tables array<struct<has_tbody:boolean, player_links:int, parent_text:string, "
    "rows:array<struct<row_index:int, hrefs:array<string>>>>>, "
    "score_elements array<struct<text:string, hrefs:array<string>, parent_hrefs:array<string>>>")

LINK_KINDS = {"team": "/en/squads/", "player": "/en/players/", "match": "/en/matches/"}
REPORT_URL = "/en/matches/"
# The tables that the extraction jobs choose, by id and fallback, and their columns in parsed pages.
TABLES = {("standings", "contains:Squad"): "standings_table", ("stats_standard", "none"): "squad_table",
          ("sched", "first"): "schedule_table"}
PAGES_AT_ONCE = 100
SITE_ID = r"/([0-9a-f]{8})(?=[/?#]|$)"
# A goal in the score block: text without commas, white space, the minute,
# then an apostrophe or a prime (U+2032).
GOAL_PATTERN = "(?U)[^,]+?\\s+([0-9]+)['′]"


# ---------------------------------------------------------------- page readers


def spread(pages: DataFrame) -> DataFrame:
    """Pages dealt over the session's shuffle partitions by page_id.

    Parsing is CPU-bound Python, and one input split may hold far more pages
    than another.
    """
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page_id")


def _page_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = [html.anchors(html.parse(h)) for h in pdf["html"]]
        yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"], "anchors": out})


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every page's links in document order."""
    return spread(pages.select("page_id", "url", "html")).mapInPandas(_page_anchors,
                                                                       ANCHORS_SCHEMA)


def _chosen_table(page: html.Node, id_pattern: str, fallback: str) -> dict:
    table = html.choose_table(page, id_pattern, fallback)
    if table is None:
        return {"found": False, "headers": [], "rows": [], "anchors": []}
    c = html.table_contents(table)
    rows = [{"row_index": r["row_index"], "cells": [{"name": k, "value": v} for k, v in r["cells"].items()],
             "anchors": r["anchors"]} for r in c["rows"]]
    return {"found": True, "headers": c["headers"], "rows": rows, "anchors": c["anchors"]}


def _table_reader(id_pattern: str, fallback: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [_chosen_table(html.parse(h), id_pattern, fallback) for h in pdf["html"]]
            yield pdf[["page_id", "url", "fetched_at"]].assign(
                **{c: [t[c] for t in found] for c in ("found", "headers", "rows", "anchors")})
    return read


def _page_reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), PAGES_AT_ONCE):
            some = pdf.iloc[start:start + PAGES_AT_ONCE]
            parts = {name: [] for name in (*TABLES.values(), "report")}
            for url, text in zip(some["url"], some["html"]):
                page = html.parse(text)
                for rule, name in TABLES.items():
                    parts[name].append(_chosen_table(page, *rule))
                parts["report"].append(html.report_parts(page) if REPORT_URL in url else None)
            yield some[["page_id", "url", "fetched_at"]].assign(**parts)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with all that the extraction of standings, squads, fixtures, lineups and goals reads from them.

    Each page is parsed once. Those jobs take the result in place of the pages, best after it was stored.
    """
    table, report = (f"struct<{s.split('fetched_at timestamp_ntz, ')[1]}>" for s in (TABLE_SCHEMA, REPORT_SCHEMA))
    schema = ", ".join(["page_id bigint, url string, fetched_at timestamp_ntz", *[f"{name} {table}" for name in TABLES.values()],
                        f"report {report}"])
    return spread(pages.select("page_id", "url", "fetched_at", "html")).mapInPandas(_page_reader, schema)


def page_tables(pages: DataFrame, id_pattern: str, fallback: str) -> DataFrame:
    """Each page's chosen table: header names, rows (cells by name, links) and links.

    The table is the first whose id contains id_pattern ignoring case, else by
    ``fallback``: 'first', 'none' or 'contains:<text>'.
    """
    parsed = TABLES.get((id_pattern, fallback))
    if parsed in pages.columns:
        return pages.select("page_id", "url", "fetched_at", f"{parsed}.*").where(F.col("found"))
    return (spread(pages.select("page_id", "url", "fetched_at", "html"))
            .mapInPandas(_table_reader(id_pattern, fallback), TABLE_SCHEMA)
            .where(F.col("found")))


def _report_reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        parts = [html.report_parts(html.parse(h)) for h in pdf["html"]]
        yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"],
                            "fetched_at": pdf["fetched_at"],
                            "side_names": [p["side_names"] for p in parts],
                            "tables": [p["tables"] for p in parts],
                            "score_elements": [p["score_elements"] for p in parts]})


def report_pages(pages: DataFrame) -> DataFrame:
    """Match-report pages with their side names, tables and score-block elements."""
    reports = pages.where(F.col("url").contains(REPORT_URL))
    if "report" in pages.columns:
        return reports.select("page_id", "url", "fetched_at", "report.*")
    return (spread(reports.select("page_id", "url", "fetched_at", "html"))
            .mapInPandas(_report_reader, REPORT_SCHEMA))


# ---------------------------------------------------------------- link columns


def site_id(href: Column) -> Column:
    """First path segment of exactly eight lowercase hex digits, else NULL."""
    return F.nullif(F.regexp_extract(href, SITE_ID, 1), F.lit(""))


def absolute_url(page_url: Column, href: Column) -> Column:
    """href resolved against the page's scheme and host when it starts with '/'."""
    origin = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", 1)
    return F.when(href.startswith("/"), F.concat(origin, href)).otherwise(href)


def cells_map(rows_col: str = "r") -> Column:
    return F.map_from_entries(F.col(f"{rows_col}.cells"))


def _cell(name: str) -> Column:
    return F.element_at(F.col("cells"), F.lit(name))


def _column_if_present(name: str) -> Column:
    return F.when(F.array_contains("headers", name), _cell(name))


# ---------------------------------------------------------------- extraction jobs


def extract_entity_links(pages: DataFrame, kind: str) -> DataFrame:
    """Team, player or match links of every page: anchor text, absolute URL, site id."""
    pattern = LINK_KINDS[kind]
    links = page_anchors(pages).select(
        "page_id", "url", F.posexplode(F.filter("anchors", lambda a: a["href"].contains(pattern)))
        .alias("link_index", "a"))
    out = links.select(
        "page_id", F.col("link_index").cast("int").alias("link_index"),
        F.col("a.text").alias("name"),
        absolute_url(F.col("url"), F.col("a.href")).alias("link_url"),
        site_id(F.col("a.href")).alias("sid"))
    if kind == "player":
        out = out.where(F.col("sid").isNotNull())
    return out.select("page_id", "link_index", "name", F.col("link_url").alias("url"),
                      F.coalesce("sid", "link_url").alias("source_id"))


def extract_table_rows(pages: DataFrame, pattern: str = "sched",
                       fallback: bool = True) -> DataFrame:
    """The chosen table's body and foot rows as maps of header name to cell text."""
    t = page_tables(pages, pattern, "first" if fallback else "none")
    return t.select("page_id", F.explode("rows").alias("r")).select(
        "page_id", F.col("r.row_index").alias("row_index"), cells_map().alias("cells"))


def _rows_with_cells(t: DataFrame, *extra: str) -> DataFrame:
    return t.select("page_id", "url", "fetched_at", "headers", "anchors", *extra,
                    F.explode("rows").alias("r")).select(
        "page_id", "url", "fetched_at", "headers", "anchors", *extra,
        F.col("r.row_index").alias("row_index"), cells_map().alias("cells"),
        F.col("r.anchors").alias("row_anchors"))


def _links_named(name: Column, kind: str, require_id: bool) -> Column:
    """The table's links of a kind whose text equals name (a per-page join)."""
    pattern = LINK_KINDS[kind]
    matches = F.filter("anchors", lambda a: a["href"].contains(pattern) & (a["text"] == name))
    if require_id:
        matches = F.filter(matches, lambda a: a["href"].rlike(SITE_ID))
    return matches


def table_rows_with_links(pages: DataFrame, pattern: str, fallback: str) -> DataFrame:
    """Rows of each page's chosen table: their cells by column name and their own links."""
    return _rows_with_cells(page_tables(pages, pattern, fallback))


def extract_standings(pages: DataFrame) -> DataFrame:
    """League-table rows of standings pages with each team's link, as raw text."""
    return standings_rows(pages).drop("ranks")


def standings_rows(pages: DataFrame) -> DataFrame:
    """The rows of ``extract_standings``, with the texts of all columns that may hold the position."""
    t = page_tables(pages, "standings", "contains:Squad")
    t = t.withColumn("team_col", F.try_element_at(
        F.filter("headers", lambda h: h.contains("Squad") | h.contains("Team")), F.lit(1)))
    rows = _rows_with_cells(t.where(F.col("team_col").isNotNull()), "team_col")
    rows = rows.withColumn("team_name", F.element_at("cells", F.col("team_col")))
    rows = rows.where(F.col("team_name").isNotNull() & (F.col("team_name") != F.col("team_col")))
    rows = rows.withColumn("link", F.explode_outer(
        _links_named(F.col("team_name"), "team", require_id=False)))
    link_url = absolute_url(F.col("url"), F.col("link.href"))
    sid = F.coalesce(site_id(F.col("link.href")), link_url)
    rk = (F.when(F.array_contains("headers", "Rk"), _cell("Rk"))
          .when(F.array_contains("headers", "Pos"), _cell("Pos"))
          .when(F.array_contains("headers", "Position"), _cell("Position")))
    return rows.select(
        "page_id", "row_index", "team_name", link_url.alias("team_url"),
        sid.alias("team_source_id"), rk.alias("rk"), F.array(*map(_column_if_present, ("Rk", "Pos", "Position"))).alias("ranks"),
        *[_column_if_present(c).alias(c.lower()) for c in ("W", "D", "L", "GF", "GA", "GD")],
        _column_if_present("Pts").alias("pts"))


def extract_squads(pages: DataFrame) -> DataFrame:
    """Player rows of squad pages that link a player with a site id, as raw text."""
    t = page_tables(pages, "stats_standard", "none")
    rows = _rows_with_cells(t)
    rows = rows.withColumn("player", _cell("Player"))
    rows = rows.where(F.col("player").isNotNull() & (F.col("player") != "Player"))
    rows = rows.withColumn("link", F.explode(_links_named(F.col("player"), "player",
                                                          require_id=True)))
    shirt = (F.when(F.array_contains("headers", "#"), _cell("#"))
             .when(F.array_contains("headers", "Num"), _cell("Num")))
    return rows.select(
        "page_id", "row_index",
        F.nullif(F.regexp_extract("url", r"/en/squads/([0-9a-f]{8})(?=[/?#]|$)", 1), F.lit(""))
        .alias("team_source_id"),
        site_id(F.col("link.href")).alias("player_source_id"),
        F.col("player").alias("full_name"),
        _column_if_present("Nation").alias("nation"), _column_if_present("Pos").alias("pos"),
        _column_if_present("Age").alias("age"), shirt.alias("shirt"))


def extract_fixtures(pages: DataFrame) -> DataFrame:
    """Played fixtures of schedule pages that link a match report, as raw text."""
    t = page_tables(pages, "sched", "first")
    rows = _rows_with_cells(t)
    has_score = F.array_contains("headers", "Score")
    score = _cell("Score")
    rows = rows.where(~has_score | (score.isNotNull() & (score != "") & (score != "Score")))
    report = F.try_element_at(F.filter(
        "row_anchors", lambda a: F.lower(a["text"]).contains("match report")
        & a["href"].contains("/en/matches/")), F.lit(1))
    rows = rows.withColumn("report", report).where(F.col("report").isNotNull())
    match_url = absolute_url(F.col("url"), F.col("report.href"))
    return rows.select(
        "page_id", "row_index", match_url.alias("match_url"),
        F.coalesce(site_id(F.col("report.href")), match_url).alias("match_source_id"),
        _column_if_present("Date").alias("date"), _column_if_present("Home").alias("home"),
        _column_if_present("Away").alias("away"), _column_if_present("Score").alias("score"),
        _column_if_present("xG").alias("home_xg"), _column_if_present("xG.1").alias("away_xg"),
        _column_if_present("Venue").alias("venue"))


def extract_lineups(pages: DataFrame) -> DataFrame:
    """Both sides' lineup players on match reports, with starter flag and minutes."""
    r = report_pages(pages)
    sides = r.select("page_id", "url", "tables",
                     F.posexplode(F.slice("side_names", 1, 2)).alias("i", "side_name"))
    chosen = F.try_element_at(F.filter(
        "tables", lambda t: t["has_tbody"] & (t["player_links"] >= 5)
        & t["parent_text"].contains(F.lower(F.col("side_name")))), F.lit(1))
    sides = sides.select("page_id", "url", F.when(F.col("i") == 0, "home").otherwise("away")
                         .alias("side"), chosen.alias("t")).where(F.col("t").isNotNull())
    rows = sides.select("page_id", "url", "side", F.explode("t.rows").alias("row"))
    first_id = F.try_element_at(F.filter("row.hrefs", lambda h: h.rlike(SITE_ID)), F.lit(1))
    rows = rows.withColumn("href", first_id).where(F.col("href").isNotNull())
    idx = F.col("row.row_index")
    return rows.select(
        "page_id", site_id(F.col("url")).alias("match_source_id"), "side",
        idx.alias("row_index"), site_id(F.col("href")).alias("player_source_id"),
        (idx < 11).alias("is_starter"),
        F.when(idx < 11, 90).otherwise(0).cast("int").alias("minutes_played"))


def extract_goals(pages: DataFrame) -> DataFrame:
    """Goals with minute and scorer from the score block of match reports, each once."""
    r = report_pages(pages)
    el = r.select("page_id", "url", F.explode("score_elements").alias("e"))

    def first_player(col: str) -> Column:
        return F.try_element_at(F.filter(col, lambda h: h.rlike(SITE_ID)), F.lit(1))

    el = el.select("page_id", "url", F.col("e.text").alias("text"),
                   F.coalesce(first_player("e.hrefs"), first_player("e.parent_hrefs"))
                   .alias("href"))
    goals = el.where(F.col("href").isNotNull()).select(
        "page_id", "url", "href",
        F.explode(F.regexp_extract_all("text", F.lit(GOAL_PATTERN), 1)).alias("minute"))
    return goals.select(
        "page_id", site_id(F.col("url")).alias("match_source_id"),
        site_id(F.col("href")).alias("player_source_id"),
        F.col("minute").cast("int").alias("minute"), F.lit("Goal").alias("event_type")
    ).distinct()
