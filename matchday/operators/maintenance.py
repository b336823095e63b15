"""Changes to the stored tables as batch jobs: each returns the next snapshot or its delta.

Plain Parquet has no row-level updates, so every change is a join of the
current snapshot with the changes, written to a new path; nothing rewrites a
path its own plan reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions.ordering import global_row_number
from matchday.operators import admin_log
from matchday.operators import requests as rq
from matchday.operators import submissions
from matchday.session import materialize


def dedupe_goal_events(events: DataFrame) -> DataFrame:
    """Keep one event per (match, player, minute, type), NULLs equal: the smallest event_id.

    A grouped min_by with a map-side partial aggregate, so a hot group never
    lands whole on one task.
    """
    keys = ["match_id", "player_id", "minute", "event_type"]
    rest = [c for c in events.columns if c not in keys]
    kept = events.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col("event_id")).alias("r"))
    return kept.select(*[F.col(k) if k in keys else F.col(f"r.{k}") for k in events.columns])


# ---------------------------------------------------------------- upserts


def upsert(target: DataFrame, changes: DataFrame, keys: list[str], update_cols: list[str],
           order: str, id_col: str | None = None, start_id: int = 0) -> DataFrame:
    """Merge ordered changes into a snapshot by key and return the next snapshot.

    Per key, the listed columns come from the key's last change and every
    other column from its first (``order`` is a sortable column of the
    changes). A stored row with a changed key gets the listed columns
    overwritten, NULL included, and keeps the rest; keys not stored are
    inserted, numbered from ``start_id + 1`` in key order when ``id_col`` is
    given. Rows with a NULL key never match. Applying the same changes twice
    gives the same snapshot.
    """
    rest = [c for c in target.columns if c not in keys and c not in update_cols
            and c != id_col and c in changes.columns]
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    per_key = changes.where(keyed).groupBy(*keys).agg(
            F.max_by(F.struct(*update_cols), order).alias("__last"),
            *([F.min_by(F.struct(*rest), order).alias("__first")] if rest else []))
    stored = target.join(per_key, keys, "left")
    hit = F.col("__last").isNotNull()
    updated = stored.select(*[
        F.when(hit, F.col(f"__last.{c}")).otherwise(F.col(c)).alias(c) if c in update_cols
        else F.col(c) for c in target.columns])
    fresh = per_key.join(target.select(*keys).where(keyed), keys, "left_anti")
    if id_col:
        fresh = global_row_number(fresh, [(k, True) for k in keys], "__i")
        fresh = fresh.withColumn(id_col, (F.lit(start_id) + F.col("__i")).cast(
            target.schema[id_col].dataType))
    inserted = fresh.select(*[
        F.col(c) if c in keys or c == id_col
        else F.col(f"__last.{c}").alias(c) if c in update_cols
        else F.col(f"__first.{c}").alias(c) if c in rest
        else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    return updated.unionByName(inserted)


# ---------------------------------------------------------------- deletes

FIRST_COLUMN = {"teams": "team_id", "players": "player_id", "team_seasons": "team_season_id",
                "matches": "match_id", "match_lineups": "lineup_id",
                "match_event": "event_id", "user_predictions": "prediction_id"}


def delete_targets(requests: DataFrame, teams: DataFrame, players: DataFrame,
                   matches: DataFrame) -> DataFrame:
    """(entity, entity_id) of admin delete requests whose row exists."""
    d = (requests.where((F.col("kind") == "admin_delete") & F.col("admin.entity_id").isNotNull())
         .select(F.col("admin.entity").alias("target"), F.col("admin.entity_id").alias("id")))
    return d.join(rq.existing_keys(teams, players, matches), ["target", "id"], "left_semi") \
        .distinct()


# What happens to a row whose column refers to a deleted row of the parent table. Parents come first.
FOREIGN_KEYS = [
    ("team_seasons", "team_id", "teams", "delete"),
    ("matches", "home_team_id", "teams", "delete"),
    ("matches", "away_team_id", "teams", "delete"),
    ("match_lineups", "match_id", "matches", "delete"),
    ("match_lineups", "team_id", "teams", "delete"),
    ("match_lineups", "player_id", "players", "delete"),
    ("match_event", "match_id", "matches", "delete"),
    ("match_event", "team_id", "teams", "delete"),
    ("match_event", "player_id", "players", "set_null"),
    ("players", "team_id", "teams", "set_null"),
    ("user_predictions", "predicted_team_id", "teams", "set_null"),
    ("user_predictions", "predicted_player_id", "players", "set_null"),
]
TARGET_TABLE = {"team": "teams", "player": "players", "match": "matches"}


def cascade_actions(targets: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """Every (table_name, row_key, action) a set of deletes causes, by ``FOREIGN_KEYS`` and transitively.

    ``targets`` has the ``target`` entity and ``id`` of existing rows. A deleted row gets no set_null.
    """
    gone = {table: targets.where(F.col("target") == entity).select(F.col("id").alias("row_key"))
            for entity, table in TARGET_TABLE.items()}

    def referring(table: str, column: str, parent: str) -> DataFrame:
        hit = gone[parent].select(F.col("row_key").alias(column))
        return t[table].join(hit, column, "left_semi").select(F.col(FIRST_COLUMN[table]).alias("row_key"))

    for table in FIRST_COLUMN:
        rows = [referring(table, column, parent) for child, column, parent, action in FOREIGN_KEYS
                if child == table and action == "delete"]
        if rows:
            gone[table] = materialize(reduce(DataFrame.unionByName, rows, gone.get(table, rows[0])).distinct())
    out = [rows.select(F.lit(table).alias("table_name"), "row_key", F.lit("delete").alias("action"))
           for table, rows in gone.items()]
    for table, column, parent, action in FOREIGN_KEYS:
        if action == "set_null":
            rows = referring(table, column, parent)
            if table in gone:
                rows = rows.join(gone[table], "row_key", "left_anti")
            out.append(rows.select(F.lit(table).alias("table_name"), "row_key", F.lit(f"set_null:{column}").alias("action")))
    return reduce(DataFrame.unionByName, out).distinct()


def apply_cascade(t: dict[str, DataFrame], actions: DataFrame) -> dict[str, DataFrame]:
    """Next snapshots of all tables after the actions: rows deleted, and columns set to NULL."""
    nxt = {}
    for name, key in FIRST_COLUMN.items():
        mine = (actions.where(F.col("table_name") == name).groupBy(F.col("row_key").alias(key))
                .agg(F.collect_set("action").alias("__actions")))
        df = t[name].join(mine, key, "left")
        has = lambda action: F.coalesce(F.array_contains("__actions", action), F.lit(False))
        cleared = {column for child, column, _, action in FOREIGN_KEYS if child == name and action == "set_null"}
        nxt[name] = df.where(~has("delete")).select(*[
            F.when(~has(f"set_null:{c}"), F.col(c)).alias(c) if c in cleared else F.col(c) for c in t[name].columns])
    return nxt


def dangling(tables: dict[str, DataFrame], actions: DataFrame) -> Iterator[str]:
    """What still refers to a deleted row, by foreign key."""
    for child, column, parent, _ in FOREIGN_KEYS:
        gone = actions.where((F.col("table_name") == parent) & (F.col("action") == "delete")).select(F.col("row_key").alias(column))
        if left := tables[child].join(gone, column, "left_semi").count():
            yield f"{left} rows of {child} refer by {column} to deleted {parent}"


# ---------------------------------------------------------------- patches

PATCH_FIELDS = {
    "team": ["name", "founded_year", "stadium_name", "city"],
    "player": ["full_name", "position", "shirt_number", "height_cm", "team_id"],
    "match": ["home_score_final", "away_score_final", "venue", "attendance"],
}
VALUE_FIELDS = ["name", "founded_year", "stadium_name", "city", "full_name", "position",
                "shirt_number", "height_cm", "team_id", "home_score_final", "away_score_final",
                "venue", "attendance"]


def _value_text(field: Column) -> Column:
    """The supplied value of a field as text (NULL when cleared)."""
    m = F.create_map(*[x for f in VALUE_FIELDS
                       for x in (F.lit(f), F.col(f"admin.values.{f}").cast("string"))])
    return F.element_at(m, field)


def patched_fields(patches: DataFrame) -> DataFrame:
    """The last value (as text) of every field that accepted patches touch; ``n`` is their order."""
    fields = patches.select("n", "entity", "entity_id", "admin", F.explode("admin.set_fields").alias("field"))
    fields = fields.where(F.col("field").isin(*VALUE_FIELDS)).select(
        "n", "entity", "entity_id", "field", _value_text(F.col("field")).alias("value"))
    return fields.groupBy("entity", "entity_id", "field").agg(F.max_by("value", "n").alias("value"))


def patch_rows(requests: DataFrame, teams: DataFrame, players: DataFrame,
               matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply admin patches in order: (final field values, rejected patches).

    Creates and deletes are left out. A team patch is rejected whole if another team holds its name then.
    """
    decided = admin_log.decide(admin_log.admin_actions(requests, ("admin_patch",)), teams, players, matches, keep_names=False)
    return (patched_fields(decided.where(F.col("reason").isNull())),
            decided.where(F.col("reason").isNotNull()).select("request_id", "reason"))


def apply_patches(table: DataFrame, entity: str, key: str, final: DataFrame) -> DataFrame:
    """Next snapshot of one table with the final patched values written in."""
    mine = final.where(F.col("entity") == entity)
    wide = mine.groupBy(F.col("entity_id").alias(key)).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("__patch"))
    out = table.join(wide, key, "left")
    cols = []
    for f in table.schema.fields:
        if f.name in PATCH_FIELDS.get(entity, []) or (entity == "team" and f.name == "name"):
            touched = F.coalesce(F.map_contains_key("__patch", F.lit(f.name)), F.lit(False))
            cols.append(F.when(touched, F.element_at("__patch", F.lit(f.name)).cast(f.dataType))
                        .otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return out.select(*cols)


def apply_admin_log(requests: DataFrame, t: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """All tables after every admin create, patch and delete in order, the deletes' actions, and the rejected requests.

    Once it is known which requests are accepted, their order matters little: the last value of a field
    stays, ids are never used twice, and a reference to a row that is deleted later is cleared in the end.
    """
    decided = admin_log.decide(admin_log.admin_actions(requests), t["teams"], t["players"], t["matches"])
    accepted = decided.where(F.col("reason").isNull())
    made = admin_log.new_ids(accepted, t["teams"], t["players"]).select("n", "new_id")
    created = accepted.join(made, "n").select("entity", "new_id", F.coalesce("admin.values.name", "admin.values.full_name").alias("name"),
                                              F.when(F.array_contains("admin.set_fields", "team_id"), F.col("team_ref")).alias("team_id"),
                                              F.col("admin.values").alias("values"), F.col("admin.set_fields").alias("set_fields"))
    new_teams, new_players = submissions.created_rows(created)
    fields = materialize(patched_fields(accepted.where(F.col("kind") == "admin_patch")))
    full = {"teams": t["teams"].unionByName(new_teams), "players": t["players"].unionByName(new_players), "matches": t["matches"]}
    changed = {table: materialize(apply_patches(full[table], entity, FIRST_COLUMN[table], fields))
               for entity, table in TARGET_TABLE.items()}
    targets = accepted.where(F.col("kind") == "admin_delete").select(F.col("entity").alias("target"), F.col("entity_id").alias("id"))
    actions = materialize(cascade_actions(targets, {**t, **changed}))
    return apply_cascade({**t, **changed}, actions), actions, decided.where(F.col("reason").isNotNull()).select("request_id", "reason")


def admin_view(t: dict[str, DataFrame]) -> DataFrame:
    """One row for each team, player and match, with the fields that admins can set."""
    out = []
    for entity, table in TARGET_TABLE.items():
        schema = t[table].schema
        known = {**{f.name: F.col(f.name) for f in schema}, **({"name": F.col("full_name")} if entity == "player" else {})}
        fields = [f for f in VALUE_FIELDS if f != "full_name"]
        types = {"name": "string", "stadium_name": "string", "city": "string", "position": "string", "venue": "string", "team_id": "bigint"}
        out.append(t[table].select(
            F.lit(entity).alias("entity"), F.col(FIRST_COLUMN[table]).alias("entity_id"),
            *[known[f].alias(f) if f in known and f in [*PATCH_FIELDS[entity], "name"] else F.lit(None).cast(types.get(f, "int")).alias(f)
              for f in fields]))
    return reduce(DataFrame.unionByName, out)
