"""League tables derived from match results, and checks against stored standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.datasets import played_matches, side_rows
from matchday.operators.views import attach_team_names

STAT_COLUMNS = ["played", "wins", "draws", "losses", "goals_for", "goals_against", "goal_diff",
                "points"]


def league_table(matches: DataFrame) -> DataFrame:
    """Each season's table from stored results: 3 points a win, 1 a draw.

    Sides are aggregated per (season, team) with a map-side partial
    aggregate; the position window then runs over one season's teams.
    """
    sides = side_rows(matches)
    table = sides.groupBy("season_id", "team_id").agg(
        F.count(F.lit(1)).cast("int").alias("played"),
        F.sum("wins").cast("int").alias("wins"),
        F.sum("draws").cast("int").alias("draws"),
        F.sum("losses").cast("int").alias("losses"),
        F.sum("gf").cast("int").alias("goals_for"),
        F.sum("ga").cast("int").alias("goals_against"))
    diff = (F.col("goals_for") - F.col("goals_against")).cast("int")
    table = (table.withColumn("goal_diff", diff)
             .withColumn("points", (3 * F.col("wins") + F.col("draws")).cast("int")))
    w = Window.partitionBy("season_id").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(),
        F.col("team_id").asc())
    return table.withColumn("position", F.row_number().over(w).cast("int"))


def standings_from_matches(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """The derived league tables with team names."""
    table = attach_team_names(league_table(matches), teams, {"team_id": "team_name"})
    return table.select("season_id", "team_id", "team_name", "position", *STAT_COLUMNS)


def team_form_table(matches: DataFrame, teams: DataFrame, last: int = 5) -> DataFrame:
    """Season points of each team and its `last` results (W, D or L), newest first.

    Of two matches on one date the larger match_id is newer; a match of a team
    with itself gives its home result first. Only the results that are shown are shuffled
    for the form; points come from the league table.
    """
    margin = F.col("home_score_final") - F.col("away_score_final")
    sides = played_matches(matches).select(
        "season_id", "match_date", "match_id", F.posexplode(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), margin.alias("margin")),
            F.struct(F.col("away_team_id").alias("team_id"), (-margin).alias("margin"))))
        .alias("side", "s"))
    newest = Window.partitionBy("season_id", "team_id").orderBy(
        F.desc("match_date"), F.desc("match_id"), F.asc("side"))
    letter = F.when(F.col("margin") > 0, "W").when(F.col("margin") == 0, "D").otherwise("L")
    shown = (sides.select("season_id", "s.team_id", "match_date", "match_id", "side",
                          F.col("s.margin").alias("margin"))
             .withColumn("nth", F.row_number().over(newest)).where(F.col("nth") <= last))
    form = (shown.groupBy("season_id", "team_id")
            .agg(F.array_sort(F.collect_list(F.struct("nth", letter.alias("letter")))).alias("r"))
            .select("season_id", "team_id", F.array_join("r.letter", "").alias("form")))
    table = league_table(matches).select("season_id", "team_id", "played", "points")
    named = attach_team_names(table.join(form, ["season_id", "team_id"]), teams,
                              {"team_id": "team_name"})
    return named.select("season_id", "team_id", "team_name", "played", "points", "form")


def reconcile_standings(team_seasons: DataFrame, matches: DataFrame) -> DataFrame:
    """Team-seasons whose stored standings disagree with those derived from matches."""
    derived = league_table(matches)
    d = derived.select(
        F.col("team_id").alias("d_team"), F.col("season_id").alias("d_season"),
        F.col("points").alias("derived_points"), F.col("wins").alias("d_wins"),
        F.col("draws").alias("d_draws"), F.col("losses").alias("d_losses"),
        F.col("played").alias("derived_played"),
        F.col("goals_for").alias("derived_goals_for"),
        F.col("goals_against").alias("derived_goals_against"))
    s = team_seasons.select(
        F.col("team_id").alias("s_team"), F.col("season_id").alias("s_season"),
        F.col("points").alias("stored_points"), F.col("wins").alias("s_wins"),
        F.col("draws").alias("s_draws"), F.col("losses").alias("s_losses"),
        (F.col("wins") + F.col("draws") + F.col("losses")).cast("int").alias("stored_played"),
        F.col("goals_for").alias("stored_goals_for"),
        F.col("goals_against").alias("stored_goals_against"))
    both = s.join(d, (F.col("s_team") == F.col("d_team"))
                  & (F.col("s_season") == F.col("d_season")), "full_outer")
    differs = None
    for a, b in (("stored_points", "derived_points"), ("s_wins", "d_wins"),
                 ("s_draws", "d_draws"), ("s_losses", "d_losses"),
                 ("stored_goals_for", "derived_goals_for"),
                 ("stored_goals_against", "derived_goals_against")):
        cond = ~F.col(a).eqNullSafe(F.col(b))
        differs = cond if differs is None else differs | cond
    status = (F.when(F.col("d_team").isNull(), "missing_derived")
              .when(F.col("s_team").isNull(), "missing_stored")
              .when(differs, "mismatch"))
    out = both.select(
        F.coalesce("s_team", "d_team").alias("team_id"),
        F.coalesce("s_season", "d_season").alias("season_id"),
        status.alias("status"),
        "stored_points", "derived_points", "stored_played", "derived_played",
        "stored_goals_for", "derived_goals_for", "stored_goals_against", "derived_goals_against")
    return out.where(F.col("status").isNotNull())


def init_team_seasons(leagues: DataFrame, seasons: DataFrame, team_seasons: DataFrame,
                      year: str = "2026-27") -> DataFrame:
    """Open a new season per league with a zeroed row for each team of its latest season."""
    labelled = seasons.where(F.col("year").rlike(r"^[0-9]{4}-[0-9]{2}$")
                             & F.col("league_id").isNotNull())
    latest = labelled.groupBy("league_id").agg(F.max("year").alias("latest_year"))
    latest_ids = (labelled.join(latest, "league_id")
                  .where(F.col("year") == F.col("latest_year"))
                  .join(leagues.select("league_id"), "league_id", "left_semi")
                  .select("league_id", "season_id"))
    teams = (team_seasons.select("season_id", "team_id").join(latest_ids, "season_id")
             .select("league_id", "team_id").distinct())
    w = Window.partitionBy("league_id").orderBy("team_id")
    zero = F.lit(0).cast("int")
    return teams.select(
        "league_id", F.lit(year).alias("year"), "team_id",
        *[zero.alias(c) for c in ("points", "wins", "draws", "losses", "goals_for",
                                  "goals_against", "goal_diff")],
        F.row_number().over(w).cast("int").alias("position"))


def team_season_report(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Each team's season: position, points, mean xG for and against, goals, top scorer, cards."""
    table = league_table(matches).select(
        "season_id", "team_id", "position", "played", "points")
    played = played_matches(matches).where(F.col("home_xg").isNotNull()
                                           & F.col("away_xg").isNotNull())
    xg_sides = played.select("season_id", F.explode(F.array(
        F.struct(F.col("home_team_id").alias("team_id"),
                 F.col("home_xg").cast("double").alias("xf"),
                 F.col("away_xg").cast("double").alias("xa")),
        F.struct(F.col("away_team_id").alias("team_id"),
                 F.col("away_xg").cast("double").alias("xf"),
                 F.col("home_xg").cast("double").alias("xa")))).alias("s"))
    xg = xg_sides.groupBy("season_id", F.col("s.team_id").alias("team_id")).agg(
        F.avg("s.xf").alias("avg_xg_for"), F.avg("s.xa").alias("avg_xg_against"))
    ev = events.join(matches.select("match_id", "season_id"), "match_id")
    goals = (ev.where(F.col("event_type") == "Goal")
             .select("season_id", "team_id", "match_id", "player_id", "minute").distinct())
    event_goals = goals.groupBy("season_id", "team_id").agg(
        F.count(F.lit(1)).alias("event_goals"))
    per_player = (goals.where(F.col("player_id").isNotNull())
                  .groupBy("season_id", "team_id", "player_id")
                  .agg(F.count(F.lit(1)).alias("g")))
    top = per_player.groupBy("season_id", "team_id").agg(
        F.max_by(F.struct("g", (-F.col("player_id")).alias("neg_pid")),
                 F.struct("g", (-F.col("player_id")).alias("neg_pid"))).alias("best"))
    top = top.select("season_id", "team_id", (-F.col("best.neg_pid")).alias("top_scorer_id"),
                     F.col("best.g").alias("top_scorer_goals"))
    cards = (ev.where(F.col("event_type").isin("Yellow Card", "Red Card"))
             .groupBy("season_id", "team_id").agg(F.count(F.lit(1)).alias("cards")))
    keys = ["season_id", "team_id"]
    out = (table.join(xg, keys, "left").join(event_goals, keys, "left")
           .join(top, keys, "left").join(cards, keys, "left"))
    return out.select(
        "season_id", "team_id", "position", "played", "points", "avg_xg_for", "avg_xg_against",
        F.coalesce("event_goals", F.lit(0)).cast("bigint").alias("event_goals"),
        F.col("top_scorer_id").cast("bigint").alias("top_scorer_id"),
        F.coalesce("top_scorer_goals", F.lit(0)).cast("bigint").alias("top_scorer_goals"),
        F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"))
