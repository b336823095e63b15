"""What the newest stored pages say of the running season, as input for forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.operators import clean, extract
from matchday.operators.ingest import COMPS_URL
from matchday.session import materialize

# The statistics of a match request by the name that standings rows give them.
SIDE_STATS = {"points": "points", "wins": "wins", "draws": "draws", "losses": "losses",
              "gf": "goals_for", "ga": "goals_against", "gd": "goal_diff"}


def _season_of(url: Column) -> tuple[Column, Column]:
    """League and season label ('YYYY-YYYY') in a competition page's url, NULL if it lacks them."""
    part = lambda k: F.nullif(F.regexp_extract(url, COMPS_URL, k), F.lit(""))
    return part(1).alias("league_source_id"), F.concat_ws("-", part(2), part(3)).alias("season_label")


def newest_standings(pages: DataFrame) -> DataFrame:
    """Cleaned rows of each league season's newest complete standings page, one per team.

    A page is complete if its HTML is not cut short and holds a league table.
    """
    pages = pages.where(F.col("url").contains("/en/comps/") & ~F.col("url").contains("/schedule/") & F.col("html").endswith("</html>"))
    about = pages.select("page_id", "fetched_at", *_season_of(F.col("url"))).where(F.col("league_source_id").isNotNull())
    rows = materialize(clean.clean_standings(extract.standings_rows(pages)).join(about, "page_id"))
    season = ["league_source_id", "season_label"]
    newest = rows.groupBy(*season).agg(F.max(F.struct("fetched_at", "page_id")).alias("p")).select("p.page_id")
    stats = [c for c in rows.columns if c not in (*season, "team_key")]
    return (rows.join(newest, "page_id", "left_semi").groupBy(*season, "team_key")
            .agg(F.min_by(F.struct(*stats), "row_index").alias("s")).select(*season, "team_key", "s.*"))


def latest_season(standings: DataFrame) -> DataFrame:
    """The rows of each league's greatest season label."""
    last = standings.groupBy("league_source_id").agg(F.max("season_label").alias("season_label"))
    return standings.join(last, ["league_source_id", "season_label"], "left_semi")


def open_fixtures(pages: DataFrame) -> DataFrame:
    """Fixtures without a score on the newest complete fetch of each schedule page, with both sides' names and site ids."""
    pages = pages.where(F.col("url").contains("/schedule/") & F.col("html").endswith("</html>"))
    newest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("p")).select("p.page_id")
    rows = extract.table_rows_with_links(pages.join(newest, "page_id", "left_semi"), "sched", "first")
    teams = F.filter("row_anchors", lambda a: a["href"].contains(extract.LINK_KINDS["team"]))
    cell = lambda name: F.try_element_at("cells", F.lit(name))
    rows = rows.withColumn("sides", teams).where((F.size("sides") == 2) & (F.coalesce(cell("Score"), F.lit("")) == ""))
    return rows.select(
        "page_id", "row_index", *_season_of(F.col("url")),
        F.try_to_timestamp(F.trim(cell("Date")), F.lit("yyyy-MM-dd")).cast("date").alias("match_date"),
        *[c for k, side in enumerate(("home", "away")) for c in (
            F.col("sides")[k]["text"].alias(f"{side}_team"), extract.site_id(F.col("sides")[k]["href"]).alias(f"{side}_source_id"))])


def with_both_standings(fixtures: DataFrame, standings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fixtures with both sides' statistics, named as in match requests; rejects naming the side without any)."""
    for side in ("home", "away"):
        stats = standings.select("league_source_id", "season_label", F.col("team_key").alias(f"{side}_source_id"),
                                 F.lit(True).alias(f"{side}_found"), *[F.col(c).alias(f"{side}_{s}") for s, c in SIDE_STATS.items()])
        fixtures = fixtures.join(stats, ["league_source_id", "season_label", f"{side}_source_id"], "left")
    both = F.col("home_found").isNotNull() & F.col("away_found").isNotNull()
    none = F.lit(None).cast("double")
    missing = F.concat_ws(",", *[F.when(F.col(f"{s}_found").isNull(), f"no_standings:{s}") for s in ("home", "away")])
    return (fixtures.where(both).withColumn("home_xg", none).withColumn("away_xg", none),
            fixtures.where(~both).select("page_id", "row_index", missing.alias("reason")))
