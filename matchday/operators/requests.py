"""Checks on the request log and on stored rows: rules, references, uniqueness.

Every check is a set of column predicates evaluated in one projection; a row's
reasons are the names of the predicates that fired, sorted. Valid rows and
rejects come out of the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.exprs import sorted_reasons
from matchday.sources.schemas import MATCH_STAT_FIELDS, PLAYER_POSITIONS, SEASON_REQUEST_FIELDS

PREDICTION_KINDS = ("match_prediction", "season_prediction")
ADMIN_KINDS = ("admin_create", "admin_patch", "admin_delete")

# A well-formed address: one '@', text before it, and after it text, '.', text.
EMAIL_PATTERN_LOOSE = r"^[^@]+@[^@]+\.[^@]+$"


def _len(c: Column) -> Column:
    return F.char_length(c)


def request_checks() -> list[tuple[Column, str]]:
    """(condition, reason) pairs of the request rules; a true condition is a breach."""
    kind = F.col("kind")
    m, s, a = "match", "season", "admin"
    is_match = kind == "match_prediction"
    is_season = kind == "season_prediction"
    is_admin = kind.isin(*ADMIN_KINDS)
    checks = []
    for fld in ["home_team_id", "away_team_id", *MATCH_STAT_FIELDS]:
        checks.append((is_match & F.col(f"{m}.{fld}").isNull(), f"missing:{fld}"))
    pick = F.col(f"{m}.predicted_outcome")
    checks.append((is_match & ~F.coalesce(pick.isin("H", "D", "A"), F.lit(False)), "bad_pick"))
    for fld in SEASON_REQUEST_FIELDS:
        checks.append((is_season & F.col(f"{s}.{fld}").isNull(), f"missing:{fld}"))
    is_signup = kind == "signup"
    uname, email = F.col("signup.username"), F.col("signup.email")
    checks.append((is_signup & ~F.coalesce(_len(uname).between(3, 50), F.lit(False)),
                   "bad_username"))
    checks.append((is_signup & ~F.coalesce(email.rlike(EMAIL_PATTERN_LOOSE), F.lit(False)),
                   "bad_email"))
    checks.append((is_signup & (_len(F.col("signup.full_name")) > 150), "long_full_name"))
    is_follow = kind.isin("follow", "unfollow")
    target_ok = (F.col("follow.target_type").isin("team", "player")
                 & F.col("follow.target_id").isNotNull())
    checks.append((is_follow & ~F.coalesce(target_ok, F.lit(False)), "bad_target"))
    entity = F.col(f"{a}.entity")
    v = f"{a}.values"
    checks.append((kind.isin("admin_patch", "admin_delete") & F.col(f"{a}.entity_id").isNull(),
                   "missing:entity_id"))
    create = kind == "admin_create"
    checks.append((create & (entity == "team") & F.col(f"{v}.name").isNull(), "missing:name"))
    checks.append((create & (entity == "player") & F.col(f"{v}.full_name").isNull(),
                   "missing:full_name"))
    for fld, limit in (("name", 100), ("stadium_name", 100), ("city", 100), ("full_name", 150)):
        checks.append((is_admin & (_len(F.col(f"{v}.{fld}")) > limit), f"too_long:{fld}"))
    ranges = {"height_cm": (1, 249), "shirt_number": (1, 99)}
    for fld, (lo, hi) in ranges.items():
        c = F.col(f"{v}.{fld}")
        checks.append((is_admin & ~c.between(lo, hi), f"out_of_range:{fld}"))
    for fld in ("home_score_final", "away_score_final", "attendance"):
        checks.append((is_admin & (F.col(f"{v}.{fld}") < 0), f"out_of_range:{fld}"))
    pos = F.col(f"{v}.position")
    checks.append((is_admin & pos.isNotNull() & ~pos.isin(*PLAYER_POSITIONS), "bad_position"))
    return checks


def request_reasons() -> Column:
    """Sorted reasons why a request breaks the rules of its kind (empty when valid)."""
    return sorted_reasons(*[F.when(c, F.lit(r)) for c, r in request_checks()])


def request_is_valid() -> Column:
    """True when no rule of the request's kind is broken (no array is built)."""
    broken = F.lit(False)
    for c, _ in request_checks():
        broken = broken | F.coalesce(c, F.lit(False))
    return ~broken


def with_request_reasons(requests: DataFrame) -> DataFrame:
    return requests.withColumn("reasons", request_reasons())


def validate_requests(requests: DataFrame) -> DataFrame:
    """Each invalid request with its sorted reasons."""
    checked = with_request_reasons(requests)
    return (checked.where(F.size("reasons") > 0)
            .select("request_id", "kind", "reasons"))


def valid_requests(requests: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Requests that pass the rules of their kind (optionally of some kinds only)."""
    df = requests if kinds is None else requests.where(F.col("kind").isin(*kinds))
    return df.where(request_is_valid())


def request_references(requests: DataFrame) -> DataFrame:
    """(request_id, target table, id) for every entity a request names (NULL ids skipped)."""
    kind = F.col("kind")
    entity = F.col("admin.entity")
    refs = F.array(
        F.when(kind == "match_prediction", F.struct(F.lit("team").alias("t"),
                                                     F.col("match.home_team_id").alias("id"))),
        F.when(kind == "match_prediction", F.struct(F.lit("team").alias("t"),
                                                     F.col("match.away_team_id").alias("id"))),
        F.when(kind == "season_prediction", F.struct(F.lit("team").alias("t"),
                                                      F.col("season.team_id").alias("id"))),
        F.when(kind.isin(*ADMIN_KINDS), F.struct(F.lit("team").alias("t"),
                                                 F.col("admin.values.team_id").alias("id"))),
        F.when(kind.isin("follow", "unfollow") & F.col("follow.target_type").isin("team", "player"),
               F.struct(F.col("follow.target_type").alias("t"),
                        F.col("follow.target_id").alias("id"))),
        F.when(kind.isin("admin_patch", "admin_delete") & entity.isin("team", "player", "match"),
               F.struct(entity.alias("t"), F.col("admin.entity_id").alias("id"))))
    return (requests.select("request_id", F.explode(F.array_compact(refs)).alias("r"))
            .select("request_id", F.col("r.t").alias("target"), F.col("r.id").alias("id"))
            .where(F.col("id").isNotNull()))


def existing_keys(teams: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """(target table, id) of every stored team, player and match."""
    return (teams.select(F.lit("team").alias("target"), F.col("team_id").alias("id"))
            .unionByName(players.select(F.lit("player").alias("target"),
                                        F.col("player_id").alias("id")))
            .unionByName(matches.select(F.lit("match").alias("target"),
                                        F.col("match_id").alias("id"))))


def check_references(requests: DataFrame, teams: DataFrame, players: DataFrame,
                     matches: DataFrame) -> DataFrame:
    """Requests naming a team, player or match that does not exist, with reasons."""
    refs = request_references(requests)
    unknown = refs.join(existing_keys(teams, players, matches), ["target", "id"], "left_anti")
    return (unknown.groupBy("request_id")
            .agg(F.array_sort(F.collect_set(F.concat(F.lit("unknown_"), F.col("target"))))
                 .alias("reasons")))


def referenced_ok(requests: DataFrame, teams: DataFrame, players: DataFrame,
                  matches: DataFrame) -> DataFrame:
    """Requests all of whose named entities exist."""
    bad = check_references(requests, teams, players, matches).select("request_id")
    return requests.join(bad, "request_id", "left_anti")


def _first_by_value(df: DataFrame, value: str) -> DataFrame:
    """Per value, the earliest (received_at, request_id) that carries it."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(value)
            .agg(F.min(F.struct("received_at", "request_id")).alias(f"first_{value}")))


def check_unique(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Sign-ups whose username or email is taken, or repeats an earlier sign-up's."""
    signups = requests.where(F.col("kind") == "signup").select(
        "request_id", "received_at", F.col("signup.username").alias("username"),
        F.col("signup.email").alias("email"))
    taken_u = users.select("username", F.lit(True).alias("u_taken")).distinct()
    taken_e = users.select(F.col("email").alias("email"), F.lit(True).alias("e_taken")).distinct()
    first_u = _first_by_value(signups, "username")
    first_e = _first_by_value(signups, "email")
    me = F.struct("received_at", "request_id")
    out = (signups.join(taken_u, "username", "left").join(taken_e, "email", "left")
           .join(first_u, "username", "left").join(first_e, "email", "left"))
    reasons = sorted_reasons(
        F.when(F.col("u_taken"), F.lit("username_taken")),
        F.when(F.col("e_taken"), F.lit("email_taken")),
        F.when((F.col("first_username") < me) | (F.col("first_email") < me),
               F.lit("duplicate_in_batch")))
    return (out.select("request_id", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def validate_rows(teams: DataFrame, players: DataFrame, matches: DataFrame,
                  users: DataFrame) -> DataFrame:
    """Stored rows that break an entity rule, with sorted reasons."""
    def breaches(df: DataFrame, table: str, key: str, checks: list[Column]) -> DataFrame:
        return (df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                          sorted_reasons(*checks).alias("reasons"))
                .where(F.size("reasons") > 0))

    def too_long(c: str, limit: int, reason: str) -> Column:
        return F.when(_len(F.col(c)) > limit, F.lit(reason))

    def outside(c: str, lo: int, hi: int, reason: str) -> Column:
        return F.when(~F.col(c).between(lo, hi), F.lit(reason))

    t = breaches(teams, "teams", "team_id", [
        F.when(F.col("name").isNull(), F.lit("name_required")),
        too_long("name", 100, "name_too_long"), too_long("stadium_name", 100, "stadium_too_long"),
        too_long("city", 100, "city_too_long")])
    p = breaches(players, "players", "player_id", [
        F.when(F.col("full_name").isNull(), F.lit("full_name_required")),
        too_long("full_name", 150, "full_name_too_long"),
        too_long("nationality", 50, "nationality_too_long"),
        outside("height_cm", 1, 249, "height_out_of_range"),
        outside("weight_kg", 1, 199, "weight_out_of_range"),
        outside("shirt_number", 1, 99, "shirt_out_of_range"),
        F.when(F.col("position").isNotNull() & ~F.col("position").isin(*PLAYER_POSITIONS),
               F.lit("position_invalid"))])
    m = breaches(matches, "matches", "match_id", [
        F.when(F.col("match_date").isNull(), F.lit("match_date_required")),
        F.when(F.col("season_id").isNull(), F.lit("season_required")),
        F.when(F.col("home_team_id").isNull(), F.lit("home_team_required")),
        F.when(F.col("away_team_id").isNull(), F.lit("away_team_required")),
        F.when((F.col("home_score_final") < 0) | (F.col("away_score_final") < 0),
               F.lit("negative_score")),
        F.when(F.col("attendance") < 0, F.lit("negative_attendance")),
        too_long("venue", 100, "venue_too_long")])
    email = F.col("email")
    u = breaches(users, "users", "user_id", [
        outside_len("username", 3, 50, "username_length"),
        F.when(~F.coalesce(email.rlike(EMAIL_PATTERN_LOOSE), F.lit(False)) | (_len(email) > 100),
               F.lit("email_invalid")),
        too_long("full_name", 150, "full_name_too_long")])
    return t.unionByName(p).unionByName(m).unionByName(u)


def outside_len(c: str, lo: int, hi: int, reason: str) -> Column:
    return F.when(~F.coalesce(_len(F.col(c)).between(lo, hi), F.lit(False)), F.lit(reason))
