"""Admin requests decided in order without replaying them one by one.

Whether a request is accepted depends on the tables as earlier requests left them: on which rows exist
and on who holds a name. Each round assumes a set of accepted requests, works out from it when every row
appears and vanishes and who holds which name when, and judges all requests by that. A request that only
depends on requests judged right is judged right, so each round settles at least the next one, and a
round that changes nothing has found what a replay would. Logs settle in a few rounds, as chains of
requests that hang on each other are short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators import requests as rq
from matchday.operators import sequential
from matchday.session import materialize

ENTITIES = ("team", "player", "match")
CREATED = ("team", "player")
REQUIRED = {"team": "name", "player": "full_name"}


def _supplied(field: str) -> Column:
    return F.array_contains("admin.set_fields", field)


def admin_actions(requests: DataFrame, kinds: tuple[str, ...] = rq.ADMIN_KINDS) -> DataFrame:
    """Valid admin requests, numbered in order of arrival, with what decides on them.

    ``names`` tells whether a request gives a team its ``name``.
    """
    entity = F.col("admin.entity")
    valid = rq.valid_requests(requests, kinds)
    names = (entity == "team") & (F.col("kind") != "admin_delete") & F.coalesce(_supplied("name"), F.lit(False))
    rows = valid.select(
        "request_id", "received_at", "kind", entity.alias("entity"), F.col("admin.entity_id").alias("entity_id"),
        F.col("admin.values.team_id").alias("team_ref"), names.alias("names"),
        F.when(names, F.col("admin.values.name")).alias("name"), "admin")
    return materialize(sequential.number_in_order(rows, ["received_at", "request_id"], 0, "n"))


def new_ids(accepted: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """``n`` and ``new_id`` of accepted creates: ids above each table's largest, in order."""
    made = accepted.where(F.col("kind") == "admin_create")
    numbered = sequential.number_in_order(made.select("n", "entity", "name"), ["entity", "n"], 0, "i")
    tops = (teams.select(F.lit("team").alias("entity"), F.col("team_id").alias("id"))
            .unionByName(players.select(F.lit("player").alias("entity"), F.col("player_id").alias("id")))
            .groupBy("entity").agg(F.max("id").alias("top")))
    starts = numbered.groupBy("entity").agg(F.min("i").alias("first")).join(tops, "entity", "left")
    return numbered.join(starts, "entity").select(
        "n", "entity", "name", (F.coalesce("top", F.lit(0)) + F.col("i") - F.col("first") + 1).alias("new_id"))


def _lifetimes(accepted: DataFrame, made: DataFrame, teams: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """When each team, player and match appears and vanishes, as numbers of requests; stored rows appear at 0.

    A match vanishes with either of its teams, if ``matches`` tells them.
    """
    gone = (accepted.where(F.col("kind") == "admin_delete").groupBy(F.col("entity").alias("target"), F.col("entity_id").alias("id"))
            .agg(F.min("n").alias("death")))
    team_gone = gone.where(F.col("target") == "team").select(F.col("id").alias("team_id"), "death")
    with_team = [matches.select(F.lit("match").alias("target"), F.col("match_id").alias("id"), F.col(side).alias("team_id"))
                 .join(team_gone, "team_id").drop("team_id")
                 for side in ("home_team_id", "away_team_id") if side in matches.columns]
    death = reduce(DataFrame.unionByName, with_team, gone).groupBy("target", "id").agg(F.min("death").alias("death"))
    born = rq.existing_keys(teams, players, matches).withColumn("birth", F.lit(0).cast("bigint")).unionByName(
        made.select(F.col("entity").alias("target"), F.col("new_id").alias("id"), F.col("n").alias("birth")))
    return born.join(death, ["target", "id"], "left")


def _names_absent(actions: DataFrame, lives: DataFrame) -> DataFrame:
    """Numbers of requests that name something absent at their turn."""
    refs = F.array(F.when(F.col("kind") != "admin_create", F.struct(F.col("entity").alias("target"), F.col("entity_id").alias("id"))),
                   F.when(F.col("team_ref").isNotNull(), F.struct(F.lit("team").alias("target"), F.col("team_ref").alias("id"))))
    named = actions.select("n", F.explode(F.array_compact(refs)).alias("r")).select("n", "r.target", "r.id")
    there = (F.col("birth") < F.col("n")) & (F.col("death").isNull() | (F.col("death") >= F.col("n")))
    return named.join(lives, ["target", "id"], "left").where(~F.coalesce(there, F.lit(False))).select("n").distinct()


def _names_taken(actions: DataFrame, accepted: DataFrame, made: DataFrame, lives: DataFrame, teams: DataFrame) -> DataFrame:
    """Numbers of requests that give a team a name which another team holds at that moment.

    A first pass follows each team through its names, a second one each name through its holders. No
    two requests are ever paired.
    """
    none = F.lit(None).cast("string")
    row = lambda df, team, n, name, asks: df.select(F.col(team).alias("team"), n.cast("bigint").alias("n"), name.alias("name"), F.lit(asks).alias("asks"))
    renamed = (F.col("kind") == "admin_patch") & F.col("names")
    steps = [row(teams, "team_id", F.lit(0), F.col("name"), False),
             row(made.where(F.col("entity") == "team"), "new_id", F.col("n"), F.col("name"), False),
             row(accepted.where(renamed), "entity_id", F.col("n"), F.col("name"), False),
             row(lives.where((F.col("target") == "team") & F.col("death").isNotNull()), "id", F.col("death"), none, False),
             row(actions.where(renamed), "entity_id", F.col("n"), F.col("name"), True)]
    earlier = Window.partitionBy("team").orderBy("n", F.col("asks").desc()).rowsBetween(Window.unboundedPreceding, -1)
    held = F.last(F.when(~F.col("asks"), F.struct("name")), ignorenulls=True).over(earlier)["name"]
    follow = reduce(DataFrame.unionByName, steps).withColumn("held", held)
    change = follow.where(~F.col("asks"))
    asked = follow.where("asks").select("n", "name", F.when(F.col("held") == F.col("name"), -1).otherwise(0).alias("change"), F.lit(True).alias("asks"))
    created = actions.where((F.col("kind") == "admin_create") & F.col("names")).select("n", "name", F.lit(0).alias("change"), F.lit(True).alias("asks"))
    stream = (change.select("n", "name", F.lit(1).alias("change"), "asks")
              .unionByName(change.select("n", F.col("held").alias("name"), F.lit(-1).alias("change"), "asks"))
              .unionByName(asked).unionByName(created).where(F.col("name").isNotNull()))
    before = Window.partitionBy("name").orderBy("n", F.col("asks").desc()).rowsBetween(Window.unboundedPreceding, -1)
    holders = F.coalesce(F.sum(F.when(~F.col("asks"), F.col("change"))).over(before), F.lit(0))
    return stream.withColumn("holders", holders).where(F.col("asks") & (F.col("holders") + F.col("change") > 0)).select("n")


def decide(actions: DataFrame, teams: DataFrame, players: DataFrame, matches: DataFrame,
           keep_names: bool = True) -> DataFrame:
    """The actions with a ``reason`` why each was rejected, or None.

    Reasons: 'unknown_entity', 'not_created' (creates of matches), 'name_required' (a patch that clears the name of a team
    or player, unless ``keep_names`` is off), 'absent' and 'name_taken'.
    """
    cleared = reduce(lambda a, b: a | b, [(F.col("entity") == e) & _supplied(f) & F.col(f"admin.values.{f}").isNull()
                                          for e, f in REQUIRED.items()])
    known = F.coalesce(F.col("entity").isin(*ENTITIES), F.lit(False))
    fixed = (F.when(~known, "unknown_entity")
             .when((F.col("kind") == "admin_create") & ~F.col("entity").isin(*CREATED), "not_created")
             .when(F.lit(keep_names) & (F.col("kind") == "admin_patch") & cleared, "name_required"))
    actions = actions.withColumn("fixed", fixed)
    judged = materialize(actions.withColumn("reason", F.col("fixed")))
    while True:
        accepted = judged.where(F.col("reason").isNull())
        made = new_ids(accepted, teams, players)
        lives = materialize(_lifetimes(accepted, made, teams, players, matches))
        absent = _names_absent(actions, lives).withColumn("absent", F.lit(True))
        taken = _names_taken(actions, accepted, made, lives, teams).withColumn("taken", F.lit(True))
        reason = F.coalesce("fixed", F.when(F.col("absent"), "absent"), F.when(F.col("taken"), "name_taken"))
        again = materialize(judged.withColumnRenamed("reason", "was").join(absent, "n", "left").join(taken, "n", "left")
                            .withColumn("reason", reason).drop("absent", "taken"))
        settled = again.where(~F.col("reason").eqNullSafe(F.col("was"))).limit(1).count() == 0
        judged = again.drop("was")
        if settled:
            return judged.drop("fixed")
