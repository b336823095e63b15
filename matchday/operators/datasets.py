"""Training sets and flat exports derived from the stored tables.

Fact tables (matches, lineups, events) are aggregated per key before they are
joined to anything, and dimension tables (teams, seasons, leagues) are joined
last; the planner broadcasts them while they stay under the size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.exprs import result_code
from matchday.operators.views import attach_team_names

SIDE_STATS = ["points", "wins", "draws", "losses", "gf", "ga", "gd"]

MATCH_OUTCOME_COLUMNS = (
    ["match_id", "match_date", "home_team", "away_team", "home_score_final",
     "away_score_final", "result", "home_xg", "away_xg", "venue", "attendance", "season"]
    + [f"home_{s}" for s in SIDE_STATS] + [f"away_{s}" for s in SIDE_STATS])

TEAM_SEASON_PERFORMANCE_COLUMNS = [
    "team_season_id", "team_id", "season_id", "team", "season", "points", "wins", "draws",
    "losses", "goals_for", "goals_against", "goal_diff", "position", "league", "country"]


def played_matches(matches: DataFrame) -> DataFrame:
    """Matches with both final scores."""
    return matches.where(F.col("home_score_final").isNotNull()
                         & F.col("away_score_final").isNotNull())


def _match_header(matches: DataFrame, teams: DataFrame, seasons: DataFrame) -> DataFrame:
    """The first twelve training columns of every played match."""
    played = played_matches(matches).select(
        "match_id", "season_id", "home_team_id", "away_team_id",
        F.to_date("match_date").alias("match_date"), "home_score_final", "away_score_final",
        result_code("home_score_final", "away_score_final").alias("result"),
        F.col("home_xg").cast("double").alias("home_xg"),
        F.col("away_xg").cast("double").alias("away_xg"), "venue", "attendance")
    named = attach_team_names(played, teams, {"home_team_id": "home_team",
                                              "away_team_id": "away_team"})
    labels = seasons.select(F.col("season_id").alias("__sid"), F.col("year").alias("season"))
    return named.join(labels, F.col("season_id") == F.col("__sid"), "left").drop("__sid")


def one_standing_per_team_season(team_seasons: DataFrame) -> DataFrame:
    """One stored standings row per (team, season): the smallest team_season_id."""
    best = team_seasons.groupBy("team_id", "season_id").agg(
        F.min_by(F.struct(*[c for c in team_seasons.columns
                            if c not in ("team_id", "season_id")]),
                 F.col("team_season_id")).alias("r"))
    return best.select("team_id", "season_id", "r.*")


def match_outcomes(matches: DataFrame, teams: DataFrame, seasons: DataFrame,
                   team_seasons: DataFrame) -> DataFrame:
    """Played matches with result and both sides' stored whole-season totals."""
    header = _match_header(matches, teams, seasons)
    totals = one_standing_per_team_season(team_seasons).select(
        "team_id", "season_id", "points", "wins", "draws", "losses",
        F.col("goals_for").alias("gf"), F.col("goals_against").alias("ga"),
        F.col("goal_diff").alias("gd"))
    out = header
    for side in ("home", "away"):
        side_totals = totals.select(
            F.col("team_id").alias(f"__{side}_tid"), F.col("season_id").alias(f"__{side}_sid"),
            *[F.col(s).alias(f"{side}_{s}") for s in SIDE_STATS])
        out = (out.join(side_totals,
                        (F.col(f"{side}_team_id") == F.col(f"__{side}_tid"))
                        & (F.col("season_id") == F.col(f"__{side}_sid")), "left")
               .drop(f"__{side}_tid", f"__{side}_sid"))
    return out.select(*MATCH_OUTCOME_COLUMNS)


def side_rows(matches: DataFrame) -> DataFrame:
    """One row per side of every played match: the side's team, goals and result.

    A match whose sides are equal gives that team two rows, a home and an
    away result.
    """
    played = played_matches(matches)
    sides = played.select(
        "match_id", "match_date", "season_id",
        F.explode(F.array(
            F.struct(F.col("home_team_id").alias("team_id"),
                     F.col("home_score_final").alias("gf"),
                     F.col("away_score_final").alias("ga")),
            F.struct(F.col("away_team_id").alias("team_id"),
                     F.col("away_score_final").alias("gf"),
                     F.col("home_score_final").alias("ga")))).alias("s"))
    sides = sides.select("match_id", "match_date", "season_id", "s.team_id", "s.gf", "s.ga")
    return sides.select(
        "*",
        (F.col("gf") > F.col("ga")).cast("int").alias("wins"),
        (F.col("gf") == F.col("ga")).cast("int").alias("draws"),
        (F.col("gf") < F.col("ga")).cast("int").alias("losses"))


def side_results(matches: DataFrame) -> DataFrame:
    """One row per (team, played match) with that team's results and goals summed."""
    return side_rows(matches).groupBy("team_id", "season_id", "match_id", "match_date").agg(
        *[F.sum(c).cast("int").alias(c) for c in ("wins", "draws", "losses", "gf", "ga")])


def match_outcomes_point_in_time(matches: DataFrame, teams: DataFrame,
                                 seasons: DataFrame) -> DataFrame:
    """Training rows whose side totals use only the team's earlier matches of the season.

    Running sums over each team-season in (match_date, match_id) order with a
    frame ending one row before the current match, so nothing from the match
    itself or later leaks in. A team-season is bounded by the fixture list.
    """
    header = _match_header(matches, teams, seasons)
    per_match = side_results(matches)
    w = (Window.partitionBy("team_id", "season_id").orderBy("match_date", "match_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    before = per_match.select(
        "team_id", "season_id", "match_id",
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).cast("int").alias(c)
          for c in ("wins", "draws", "losses", "gf", "ga")])
    before = (before.withColumn("points", (3 * F.col("wins") + F.col("draws")).cast("int"))
              .withColumn("gd", (F.col("gf") - F.col("ga")).cast("int")))
    out = header
    for side in ("home", "away"):
        b = before.select(F.col("team_id").alias(f"__{side}_tid"),
                          F.col("match_id").alias(f"__{side}_mid"),
                          *[F.col(s).alias(f"{side}_{s}") for s in SIDE_STATS])
        out = (out.join(b, (F.col(f"{side}_team_id") == F.col(f"__{side}_tid"))
                        & (F.col("match_id") == F.col(f"__{side}_mid")), "left")
               .drop(f"__{side}_tid", f"__{side}_mid"))
    return out.select(*MATCH_OUTCOME_COLUMNS)


def team_season_performance(team_seasons: DataFrame, teams: DataFrame, seasons: DataFrame,
                            leagues: DataFrame) -> DataFrame:
    """Stored standings with team, season, league and country names."""
    s = seasons.select(F.col("season_id").alias("__sid"), F.col("year").alias("season"),
                       F.col("league_id").alias("__lid"))
    lg = leagues.select(F.col("league_id").alias("__lid2"), F.col("name").alias("league"),
                        "country")
    out = attach_team_names(team_seasons, teams, {"team_id": "team"})
    out = (out.join(s, F.col("season_id") == F.col("__sid"), "left")
           .join(lg, F.col("__lid") == F.col("__lid2"), "left"))
    return out.select(*TEAM_SEASON_PERFORMANCE_COLUMNS)


def player_goal_stats(players: DataFrame, teams: DataFrame, lineups: DataFrame,
                      events: DataFrame) -> DataFrame:
    """Every player's appearances, goals, starts and mean minutes, zero-filled.

    Each fact table is reduced to one row per (player, match) first, so the
    shuffles carry pre-aggregated rows and a goal stored twice counts once.
    """
    per_match = lineups.groupBy("player_id", "match_id").agg(
        F.max(F.coalesce("minutes_played", F.lit(0))).alias("minutes"),
        F.max(F.coalesce(F.col("is_starter"), F.lit(False)).cast("int")).alias("started"))
    lineup_stats = per_match.groupBy("player_id").agg(
        F.avg("minutes").alias("avg_minutes"),
        F.sum("started").cast("bigint").alias("starts"))
    appearances = (per_match.select("player_id", "match_id")
                   .unionByName(events.where(F.col("player_id").isNotNull())
                                .select("player_id", "match_id"))
                   .distinct()
                   .groupBy("player_id").agg(F.count(F.lit(1)).alias("matches_played")))
    goals = (events.where((F.col("event_type") == "Goal") & F.col("player_id").isNotNull())
             .select("player_id", "match_id", "minute").distinct()
             .groupBy("player_id").agg(F.count(F.lit(1)).alias("goals_scored")))
    out = attach_team_names(players, teams, {"team_id": "team"})
    out = (out.join(appearances, "player_id", "left")
           .join(goals, "player_id", "left")
           .join(lineup_stats, "player_id", "left"))
    return out.select(
        "player_id", "full_name", "position", "nationality", "shirt_number", "team",
        F.coalesce("matches_played", F.lit(0)).cast("bigint").alias("matches_played"),
        F.coalesce("goals_scored", F.lit(0)).cast("bigint").alias("goals_scored"),
        F.coalesce("avg_minutes", F.lit(0.0)).cast("double").alias("avg_minutes"),
        F.coalesce("starts", F.lit(0)).cast("bigint").alias("starts"))


def top_scorers(players: DataFrame, teams: DataFrame, lineups: DataFrame, events: DataFrame,
                k: int = 20) -> DataFrame:
    """The k leading goal scorers (goals desc, player_id asc) with club and appearances."""
    stats = player_goal_stats(players, teams, lineups, events)
    top = stats.orderBy(F.col("goals_scored").desc(), F.col("player_id").asc()).limit(k)
    w = Window.orderBy(F.col("goals_scored").desc(), F.col("player_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "player_id",
                      F.col("full_name").alias("player_name"), F.col("team").alias("team_name"),
                      F.col("goals_scored").alias("goals"), "matches_played")


def _match_context(matches: DataFrame, teams: DataFrame) -> DataFrame:
    ctx = matches.select(F.col("match_id").alias("__mid"),
                         F.to_date("match_date").alias("match_date"),
                         "home_team_id", "away_team_id")
    ctx = attach_team_names(ctx, teams, {"home_team_id": "home_team",
                                         "away_team_id": "away_team"})
    return ctx.drop("home_team_id", "away_team_id")


def match_events_flat(events: DataFrame, matches: DataFrame, players: DataFrame,
                      teams: DataFrame) -> DataFrame:
    """Events of stored matches with match date, team names and the scorer's details."""
    ctx = _match_context(matches, teams)
    p = players.select(F.col("player_id").alias("__pid"), F.col("full_name").alias("player_name"),
                       "position", F.col("team_id").alias("__ptid"))
    out = (events.join(ctx, F.col("match_id") == F.col("__mid"))
           .join(p, F.col("player_id") == F.col("__pid"), "left"))
    out = attach_team_names(out, teams, {"__ptid": "player_team"})
    return out.select("event_id", "match_id", "match_date", "home_team", "away_team", "minute",
                      "event_type", F.col("xg").cast("double").alias("xg"), "player_name",
                      "position", "player_team")


def match_lineups_flat(lineups: DataFrame, matches: DataFrame, players: DataFrame,
                       teams: DataFrame) -> DataFrame:
    """Lineups of stored matches with match date, team names and the player's details."""
    ctx = _match_context(matches, teams)
    p = players.select(F.col("player_id").alias("__pid"), F.col("full_name").alias("player_name"),
                       "position")
    out = (lineups.join(ctx, F.col("match_id") == F.col("__mid"))
           .join(p, F.col("player_id") == F.col("__pid"), "left"))
    out = attach_team_names(out, teams, {"team_id": "player_team"})
    return out.select("lineup_id", "match_id", "match_date", "home_team", "away_team",
                      "player_name", "position", "player_team", "is_starter", "minutes_played")


def match_statistics(matches: DataFrame, teams: DataFrame, events: DataFrame) -> DataFrame:
    """Each match with team names, score line, xG, total goals and total cards."""
    cards = (events.where(F.col("event_type").isin("Yellow Card", "Red Card"))
             .groupBy("match_id").agg(F.count(F.lit(1)).alias("total_cards")))
    out = attach_team_names(matches, teams, {"home_team_id": "home_team",
                                             "away_team_id": "away_team"})
    out = out.join(cards, "match_id", "left")
    scored = F.col("home_score_final").isNotNull() & F.col("away_score_final").isNotNull()
    return out.select(
        "match_id", "home_team", "away_team",
        F.when(scored, F.concat(F.col("home_score_final").cast("string"), F.lit("-"),
                                F.col("away_score_final").cast("string"))).alias("score"),
        F.col("match_date").alias("date"), "home_xg", "away_xg",
        (F.col("home_score_final") + F.col("away_score_final")).cast("int").alias("total_goals"),
        F.coalesce("total_cards", F.lit(0)).cast("bigint").alias("total_cards"))


def result_distribution(outcomes: DataFrame) -> DataFrame:
    """Row count and home wins, draws and away wins of the match training set."""
    return outcomes.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("result") == "H").alias("home_wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "A").alias("away_wins"))


def dataset_profile(performance: DataFrame) -> DataFrame:
    """Row count and exact distinct seasons and teams of the season training set."""
    return performance.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("season_id").alias("seasons"),
        F.count_distinct("team_id").alias("teams"))


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table, then per season for teams, players, matches, lineups, events."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"),
                     F.lit(None).cast("bigint").alias("season_id"), "row_count")
             for name, df in tables.items()]
    matches = tables["matches"].select("match_id", "season_id")
    per_season = {
        "teams": tables["team_seasons"].groupBy("season_id")
        .agg(F.count_distinct("team_id").alias("row_count")),
        "matches": matches.groupBy("season_id").agg(F.count(F.lit(1)).alias("row_count")),
    }
    lineups = tables["match_lineups"].select("match_id", "player_id").join(matches, "match_id")
    per_season["match_lineups"] = lineups.groupBy("season_id").agg(
        F.count(F.lit(1)).alias("row_count"))
    per_season["players"] = lineups.groupBy("season_id").agg(
        F.count_distinct("player_id").alias("row_count"))
    per_season["match_event"] = (tables["match_event"].select("match_id").join(matches, "match_id")
                                 .groupBy("season_id").agg(F.count(F.lit(1)).alias("row_count")))
    for name, df in per_season.items():
        parts.append(df.where(F.col("season_id").isNotNull())
                     .select(F.lit(name).alias("table_name"), "season_id",
                             F.col("row_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
