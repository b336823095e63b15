"""The prediction game's write side: attempts, cooldown, follows, sign-ups, admin creates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators import requests as rq
from matchday.operators import cooldown, sequential
from matchday.session import materialize

PREDICTION_TYPE_OF_KIND = {"match_prediction": "match_outcome",
                           "season_prediction": "season_performance"}


def prediction_attempts(requests: DataFrame, teams: DataFrame, players: DataFrame,
                        matches: DataFrame) -> DataFrame:
    """Valid prediction requests whose teams exist: the attempts the cooldown judges.

    The team checks are semi joins against the teams table row by row (no
    aggregation), so the same plan also runs on a request stream.
    """
    ids = teams.select("team_id")
    match = rq.valid_requests(requests, ("match_prediction",))
    match = (match.join(ids.withColumnRenamed("team_id", "__h"),
                        F.col("match.home_team_id") == F.col("__h"), "left_semi")
             .join(ids.withColumnRenamed("team_id", "__a"),
                   F.col("match.away_team_id") == F.col("__a"), "left_semi"))
    season = rq.valid_requests(requests, ("season_prediction",))
    season = season.join(ids.withColumnRenamed("team_id", "__s"),
                         F.col("season.team_id") == F.col("__s"), "left_semi")
    ptype = F.when(F.col("kind") == "match_prediction", "match_outcome") \
        .otherwise("season_performance")
    return match.unionByName(season).withColumn("prediction_type", ptype)


def cooldown_seeds(predictions: DataFrame) -> DataFrame:
    """Per (user, type), the time of the latest stored prediction: where the clock starts."""
    return (predictions.where(F.col("created_at").isNotNull())
            .groupBy("user_id", "prediction_type").agg(F.max("created_at").alias("clock")))


def apply_cooldown(attempts: DataFrame, predictions: DataFrame, hours: int = 24) -> DataFrame:
    """Each attempt with accepted: at least 24 hours after the last accepted one."""
    keys = ["user_id", "prediction_type"]
    chain_in = attempts.select(*keys, "request_id", F.col("received_at").alias("at"))
    return cooldown.cooldown_chain(chain_in, cooldown_seeds(predictions), keys, hours)


def rejected_attempts(requests: DataFrame, predictions: DataFrame, teams: DataFrame,
                      decided: DataFrame, hours: int = 24) -> DataFrame:
    """Every prediction request that was not accepted, with the first reason that applies.

    ``decided`` is what ``apply_cooldown`` says of the valid attempts. Reasons in order: 'invalid' (with
    the broken rules as details), 'cooldown' (with the time when it ends) and 'unknown_team'. A request
    meets the clock as earlier accepted attempts left it. Only an attempt accepted within the last
    ``hours`` can refuse a request, and it lies in the same stretch of that length or in the one before, so
    requests join accepted attempts on (user, type, stretch) and meet two of them at most.
    """
    keys = ["user_id", "prediction_type"]
    gap = F.expr(f"INTERVAL {hours} HOURS")
    stretch = F.floor(F.unix_seconds(F.col("received_at").cast("timestamp")) / (hours * 3600))
    kind = F.col("kind")
    asked = requests.where(kind.isin(*PREDICTION_TYPE_OF_KIND)).select(
        "request_id", "user_id", F.when(kind == "match_prediction", "match_outcome")
        .otherwise("season_performance").alias("prediction_type"), "received_at",
        stretch.alias("stretch"), rq.request_reasons().alias("details"),
        F.when(kind == "match_prediction", F.array("match.home_team_id", "match.away_team_id"))
        .otherwise(F.array("season.team_id")).alias("named"))
    accepted = decided.where(F.col("accepted")).select("request_id")
    refused = materialize(asked.join(accepted, "request_id", "left_anti"))
    times = asked.join(accepted, "request_id", "left_semi").select(
        *keys, F.struct(F.col("received_at").alias("at"), F.col("request_id").alias("id")).alias("last"),
        F.explode(F.array(F.col("stretch"), F.col("stretch") + 1)).alias("stretch"))
    me = F.struct(F.col("received_at").alias("at"), F.col("request_id").alias("id"))
    waits = (refused.join(times, [*keys, "stretch"])
             .where((F.col("last") < me) & (F.col("received_at") < F.col("last.at") + gap))
             .select("request_id", (F.col("last.at") + gap).alias("until")))
    seeded = refused.join(cooldown_seeds(predictions), keys).where(
        F.col("received_at") < F.col("clock") + gap).select("request_id", (F.col("clock") + gap).alias("until"))
    waits = waits.unionByName(seeded).groupBy("request_id").agg(F.max("until").alias("until"))
    unknown = (refused.select("request_id", F.explode("named").alias("team_id"))
               .join(teams.select("team_id"), "team_id", "left_anti").select("request_id").distinct()
               .withColumn("unknown", F.lit(True)))
    invalid, waiting = F.size("details") > 0, F.col("until").isNotNull()
    out = refused.join(waits, "request_id", "left").join(unknown, "request_id", "left")
    return out.select(
        "request_id", *keys, "received_at",
        F.when(invalid, "invalid").when(waiting, "cooldown").when(F.col("unknown"), "unknown_team").alias("reason"),
        F.when(invalid, F.col("details")).alias("details"),
        F.when(~invalid & waiting, F.col("until")).alias("next_allowed"))


def follow_events(requests: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Follow and unfollow requests for an existing team or player."""
    ev = requests.where(F.col("kind").isin("follow", "unfollow")).select(
        "request_id", "user_id", F.col("follow.target_type").alias("target_type"),
        F.col("follow.target_id").alias("target_id"), F.col("kind").alias("action"),
        F.col("received_at").alias("at"))
    known = (teams.select(F.lit("team").alias("target_type"), F.col("team_id").alias("target_id"))
             .unionByName(players.select(F.lit("player").alias("target_type"),
                                         F.col("player_id").alias("target_id"))))
    return ev.join(known, ["target_type", "target_id"], "left_semi")


def rejected_follow_events(requests: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Follow and unfollow requests that change nothing or name nothing, with a reason."""
    allev = requests.where(F.col("kind").isin("follow", "unfollow"))
    ok = follow_events(requests, teams, players)
    unknown = (allev.join(ok.select("request_id"), "request_id", "left_anti")
               .select("request_id", F.lit("unknown_target").alias("reason")))
    replay = sequential.follow_replay(ok).where(~F.col("accepted")).select("request_id", "reason")
    return unknown.unionByName(replay)


def apply_follow_events(requests: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """The followed (user, target) pairs after replaying the request log."""
    return sequential.follow_state(follow_events(requests, teams, players))


def followed_entities(state: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Followed pairs with the team's name or the player's full name."""
    names = (teams.select(F.lit("team").alias("target_type"), F.col("team_id").alias("target_id"),
                          F.col("name"))
             .unionByName(players.select(F.lit("player").alias("target_type"),
                                         F.col("player_id").alias("target_id"),
                                         F.col("full_name").alias("name"))))
    return (state.join(names, ["target_type", "target_id"], "left")
            .select("user_id", "target_type", "target_id", "name"))


def is_following(requests: DataFrame, state: DataFrame) -> DataFrame:
    """For each (user, team) named in a season prediction: does the user follow the team?"""
    pairs = (requests.where(F.col("kind") == "season_prediction")
             .select("user_id", F.col("season.team_id").alias("team_id"))
             .where(F.col("team_id").isNotNull()).distinct())
    teams_followed = (state.where(F.col("target_type") == "team")
                      .select("user_id", F.col("target_id").alias("team_id"),
                              F.lit(True).alias("f")))
    return (pairs.join(teams_followed, ["user_id", "team_id"], "left")
            .select("user_id", "team_id", F.coalesce("f", F.lit(False)).alias("following")))


def register_users(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept valid sign-ups in order; returns (new users, rejected sign-ups with reason).

    A sign-up is rejected when its username or email equals a stored user's
    or an earlier accepted sign-up's. New users get ids above the current
    maximum in acceptance order, and are active non-admins.
    """
    signups = rq.valid_requests(requests, ("signup",)).select(
        "request_id", "received_at", F.col("signup.username").alias("username"),
        F.col("signup.email").alias("email"), F.col("signup.full_name").alias("full_name"))
    taken = (signups.join(users.select("username"), "username", "left_semi").select("request_id")
             .unionByName(signups.join(users.select("email"), "email", "left_semi")
                          .select("request_id")).distinct())
    fresh = signups.join(taken, "request_id", "left_anti")
    decided = sequential.unique_in_order(fresh, ["username", "email"], ["received_at"])
    accepted = fresh.join(decided.where(F.col("accepted")), "request_id", "left_semi")
    max_id = users.agg(F.max("user_id")).first()[0] or 0
    new = sequential.number_in_order(accepted, ["received_at", "request_id"], max_id, "user_id")
    new = new.select("request_id", "user_id", "username", "email", "full_name",
                     F.col("received_at").alias("created_at"))
    rejected = (taken.select("request_id", F.lit("taken").alias("reason"))
                .unionByName(decided.where(~F.col("accepted"))
                             .select("request_id", F.lit("duplicate_in_batch").alias("reason")))
                .unionByName(rq.validate_requests(requests.where(F.col("kind") == "signup"))
                             .select("request_id", F.lit("invalid").alias("reason"))))
    return new, rejected


def new_user_rows(new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to append to users and to the leaderboard for newly registered users."""
    users_rows = new.select("user_id", "username", "email", "full_name",
                            F.lit(False).alias("is_admin"),
                            F.lit(None).cast("string").alias("profile_picture_url"),
                            "created_at", F.lit(None).cast("timestamp_ntz").alias("last_login"),
                            F.lit(True).alias("is_active"))
    zero = F.lit(0).cast("int")
    board = new.select("user_id", "username", zero.alias("total_predictions"),
                       zero.alias("correct_predictions"), zero.alias("total_points"),
                       F.lit(0).cast("decimal(5,2)").alias("accuracy_percentage"),
                       F.lit(None).cast("int").alias("rank"),
                       F.col("created_at").alias("updated_at"))
    return users_rows, board


def _supplied(field: str):
    """The admin value of a field when it is in set_fields, else NULL."""
    return F.when(F.array_contains(F.col("admin.set_fields"), field),
                  F.col(f"admin.values.{field}"))


def append_rows(requests: DataFrame, teams: DataFrame, players: DataFrame,
                matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create teams and players from admin create requests: (created, rejected).

    A team whose name is stored or was created earlier is rejected; the
    first creation of a name wins, so one pass decides all. Ids continue from
    each table's maximum in request order.
    """
    valid = rq.valid_requests(requests, ("admin_create",))
    ok = rq.referenced_ok(valid, teams, players, matches)
    cands = ok.where(F.col("admin.entity").isin("team", "player")).select(
        "request_id", "received_at", F.col("admin.entity").alias("entity"),
        F.when(F.col("admin.entity") == "team", _supplied("name"))
        .otherwise(_supplied("full_name")).alias("name"),
        F.when(F.col("admin.entity") == "player", _supplied("team_id")).alias("team_id"),
        F.col("admin.values").alias("values"), F.col("admin.set_fields").alias("set_fields"))
    team_c = cands.where(F.col("entity") == "team")
    stored_names = teams.select("name").where(F.col("name").isNotNull())
    clash_stored = team_c.join(stored_names, "name", "left_semi").select("request_id")
    fresh = team_c.join(clash_stored, "request_id", "left_anti")
    first = fresh.groupBy("name").agg(F.min(F.struct("received_at", "request_id")).alias("f"))
    later = (fresh.join(first, "name")
             .where(F.struct("received_at", "request_id") != F.col("f")).select("request_id"))
    team_ok = fresh.join(later, "request_id", "left_anti")
    max_team = teams.agg(F.max("team_id")).first()[0] or 0
    max_player = players.agg(F.max("player_id")).first()[0] or 0
    new_teams = sequential.number_in_order(team_ok, ["received_at", "request_id"], max_team,
                                           "new_id")
    new_players = sequential.number_in_order(cands.where(F.col("entity") == "player"),
                                             ["received_at", "request_id"], max_player, "new_id")
    created = new_teams.unionByName(new_players)
    rejected = (clash_stored.unionByName(later)
                .select("request_id", F.lit("name_taken").alias("reason")))
    return created, rejected


def created_rows(created: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New teams and players rows from created entities, unsupplied fields NULL."""
    def v(field, typ):
        return F.when(F.array_contains("set_fields", field), F.col(f"values.{field}")).cast(typ)

    t = created.where(F.col("entity") == "team").select(
        F.col("new_id").alias("team_id"), F.col("name"), v("founded_year", "int")
        .alias("founded_year"), v("stadium_name", "string").alias("stadium_name"),
        v("city", "string").alias("city"), F.lit(None).cast("string").alias("logo_url"),
        F.lit(None).cast("string").alias("source_id"))
    p = created.where(F.col("entity") == "player").select(
        F.col("new_id").alias("player_id"), F.col("name").alias("full_name"),
        F.lit(None).cast("date").alias("dob"), F.lit(None).cast("string").alias("nationality"),
        v("position", "string").alias("position"), v("height_cm", "int").alias("height_cm"),
        F.lit(None).cast("int").alias("weight_kg"), F.col("team_id"),
        F.lit(None).cast("string").alias("source_id"),
        v("shirt_number", "int").alias("shirt_number"))
    return t, p
