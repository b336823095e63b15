"""Lookups, projections and paging over the stored tables.

These are the read paths fans and admins use: a team's squad, its matches,
the latest results, one page of matches, public projections and nested team
records. Everything is set-at-a-time: "for one team" is a filter on the
all-teams result, so one plan serves every team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEAM_RECORD_COLUMNS = ["team_id", "name", "founded_year", "stadium_name", "city", "logo_url",
                       "source_id"]

PUBLIC_MATCH_COLUMNS = ["match_id", "match_date", "venue", "home_score_final",
                        "away_score_final", "home_xg", "away_xg", "attendance", "season_id",
                        "home_team_id", "away_team_id", "source_id"]


def team_record(teams: DataFrame, name: str) -> DataFrame:
    """teams as (team_id key, nested struct record) for attaching to facts."""
    return teams.select(F.col("team_id").alias(f"{name}_key"),
                        F.struct(*TEAM_RECORD_COLUMNS).alias(name))


def team_players(players: DataFrame, team_id: int | None = None) -> DataFrame:
    """A team's squad; with team_id None every player. Only None disables the filter."""
    if team_id is None:
        return players
    return players.where(F.col("team_id") == F.lit(team_id).cast("bigint"))


def match_sides(matches: DataFrame) -> DataFrame:
    """One row per (team, match) the team played, home or away.

    The two sides are unpivoted with ``explode`` instead of joining on
    ``home OR away`` (an OR join cannot be hashed and would become a nested
    loop). A match with equal sides gives one row, marked home.
    """
    side = F.explode(F.array_distinct(F.array("home_team_id", "away_team_id")))
    return (matches
            .select("*", side.alias("team_id"))
            .withColumn("is_home", F.col("team_id") == F.col("home_team_id"))
            .withColumn("opponent_id", F.when(F.col("is_home"), F.col("away_team_id"))
                        .otherwise(F.col("home_team_id"))))


def team_matches(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Every (team, match) where the team is home or away."""
    sides = match_sides(matches.select("match_id", "match_date", "home_team_id", "away_team_id",
                                       "home_score_final", "away_score_final"))
    known = sides.join(teams.select("team_id"), "team_id", "left_semi")
    return known.select("team_id", "match_id", "is_home", "opponent_id", "match_date",
                        "home_score_final", "away_score_final")


def matches_with_teams(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Matches with both sides attached as nested team records (inner join)."""
    return (matches
            .join(team_record(teams, "home"), F.col("home_team_id") == F.col("home_key"))
            .join(team_record(teams, "away"), F.col("away_team_id") == F.col("away_key"))
            .select("match_id", "match_date", "season_id", "venue", "home_score_final",
                    "away_score_final", "home_xg", "away_xg", "home", "away"))


def attach_team_names(df: DataFrame, teams: DataFrame, pairs: dict[str, str],
                      how: str = "left") -> DataFrame:
    """Add team names for id columns: ``pairs`` maps id column -> name column."""
    for id_col, name_col in pairs.items():
        names = teams.select(F.col("team_id").alias(f"__{name_col}_id"),
                             F.col("name").alias(name_col))
        df = (df.join(names, F.col(id_col) == F.col(f"__{name_col}_id"), how)
              .drop(f"__{name_col}_id"))
    return df


def recent_matches(teams: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    """Each team's k most recent matches, newest first, with both team names.

    The per-team top-k filter on a row_number lets Spark insert a partial
    window group limit before the shuffle, so at most k rows per team leave
    each map task even when one team holds most of the matches.
    """
    if not 1 <= k <= 50:
        raise ValueError("k must be between 1 and 50")
    sides = team_matches(teams, matches.select(
        "match_id", "match_date", "home_team_id", "away_team_id", "home_score_final",
        "away_score_final"))
    w = Window.partitionBy("team_id").orderBy(F.col("match_date").desc(),
                                              F.col("match_id").desc())
    ranked = (sides.withColumn("recency", F.row_number().over(w))
              .where(F.col("recency") <= k))
    ranked = ranked.withColumn("home_team_id", F.when(F.col("is_home"), F.col("team_id"))
                               .otherwise(F.col("opponent_id")))
    ranked = ranked.withColumn("away_team_id", F.when(F.col("is_home"), F.col("opponent_id"))
                               .otherwise(F.col("team_id")))
    named = attach_team_names(ranked, teams, {"home_team_id": "home_name",
                                              "away_team_id": "away_name"})
    return named.select("team_id", F.col("recency").cast("int").alias("recency"), "match_id",
                        "match_date", "home_team_id", "home_name", "away_team_id", "away_name",
                        "home_score_final", "away_score_final")


def paginate_matches(matches: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of matches, newest first, numbered from 1, without the referee.

    Positions come from a global sort followed by ``offset``/``limit``; the
    sort is a range-partitioned shuffle and only the requested page is
    returned to the caller.
    """
    if skip < 0:
        raise ValueError("skip must be at least 0")
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    ordered = matches.select(*PUBLIC_MATCH_COLUMNS).orderBy(F.col("match_date").desc(),
                                                           F.col("match_id").desc())
    page = ordered.offset(skip).limit(limit) if skip else ordered.limit(limit)
    # The page is at most 100 rows: numbering it needs no data-sized window.
    w = Window.orderBy(F.col("match_date").desc(), F.col("match_id").desc())
    return page.select((F.row_number().over(w) + F.lit(skip)).cast("bigint").alias("position"),
                       *PUBLIC_MATCH_COLUMNS)


def public_match_view(matches: DataFrame) -> DataFrame:
    """Matches without the referee."""
    return matches.select(*PUBLIC_MATCH_COLUMNS)


def players_with_team(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Every player with an optional nested record of their team."""
    rec = team_record(teams, "team")
    return (players.join(rec, F.col("team_id") == F.col("team_key"), "left")
            .drop("team_key"))


def lookup_teams(requests: DataFrame, teams: DataFrame) -> DataFrame:
    """Every team id named by prediction requests, flagged when no team has it."""
    ids = (requests.where(F.col("kind").isin("match_prediction", "season_prediction"))
           .select(F.explode(F.array("match.home_team_id", "match.away_team_id",
                                     "season.team_id")).alias("team_id"))
           .where(F.col("team_id").isNotNull())
           .distinct())
    found = teams.select("team_id", "name", F.lit(True).alias("found"))
    return (ids.join(found, "team_id", "left")
            .select("team_id", F.coalesce("found", F.lit(False)).alias("found"), "name"))


PUBLIC_COLUMNS = {
    "team": TEAM_RECORD_COLUMNS,
    "player": ["player_id", "full_name", "dob", "nationality", "position", "height_cm",
               "weight_kg", "team_id", "source_id", "shirt_number"],
    "match": PUBLIC_MATCH_COLUMNS,
    "user": ["user_id", "username", "email", "full_name", "is_admin", "profile_picture_url",
             "created_at", "last_login", "is_active"],
}


def project_view(df: DataFrame, entity: str) -> DataFrame:
    """The public columns of a team, player, match or user table."""
    return df.select(*PUBLIC_COLUMNS[entity])


def lookup(table: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is asked for, asked keys that no row has).

    Both sides are joined on the key (a semi join and an anti join); the
    missing keys are the caller's not-found errors.
    """
    asked = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    return (table.join(asked, key, "left_semi"),
            asked.join(table.select(key), key, "left_anti"))


def paginate(df: DataFrame, order: list[str], skip: int = 0, limit: int = 100,
             descending: bool = False) -> DataFrame:
    """One page of any table in a total order (the last order column must be a key)."""
    if skip < 0:
        raise ValueError("skip must be at least 0")
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    ordered = df.orderBy(*cols)
    return ordered.offset(skip).limit(limit) if skip else ordered.limit(limit)
