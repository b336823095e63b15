"""Order-dependent rules of the prediction game, computed without per-key loops.

* Follow and unfollow toggle a state; an event is accepted exactly when it
  differs from the previous event of the same pair.
* Sign-ups must be unique on two keys against earlier *accepted* sign-ups;
  rounds accept every candidate that is first among the undecided on both
  keys, then reject those that collide with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.ordering import global_row_number
from matchday.session import materialize

# Events of a pair are compared within buckets of one hour, and across them by bucket.
BUCKET_SECONDS = 3600


def _bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(BUCKET_SECONDS * 1_000_000))


def follow_replay(events: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Decide follow/unfollow events per (user_id, target_type, target_id).

    events: request_id, user_id, target_type, target_id, action ('follow' or
    'unfollow'), at. Returns every event with accepted and, for rejects, a
    reason. An event is accepted when its action differs from the previous
    event's action of the pair. The state before the first is the pair's
    ``last`` action in ``before``, if it has a row there, else 'unfollow'.
    Previous actions are found within (pair, hour) buckets, and across
    buckets from a per-bucket table of last actions.
    """
    pair = ["user_id", "target_type", "target_id"]
    ev = events.withColumn("b", _bucket(F.col("at")))
    w = Window.partitionBy(*pair, "b").orderBy("at", "request_id")
    ev = ev.withColumn("prev", F.lag("action").over(w))
    last_in_bucket = ev.groupBy(*pair, "b").agg(
        F.max_by("action", F.struct("at", "request_id")).alias("last_action"))
    wb = Window.partitionBy(*pair).orderBy("b")
    carry = last_in_bucket.select(*pair, "b", F.lag("last_action").over(wb).alias("carried"))
    if before is not None:
        carry = carry.join(before.select(*pair, "last"), pair, "left").withColumn(
            "carried", F.coalesce("carried", "last")).drop("last")
    ev = ev.join(carry, [*pair, "b"])
    prev = F.coalesce(F.col("prev"), F.col("carried"), F.lit("unfollow"))
    accepted = F.col("action") != prev
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when(F.col("action") == "follow", F.lit("already_following"))
              .otherwise(F.lit("not_following")))
    return ev.select("request_id", *pair, "action", "at", accepted.alias("accepted"),
                     reason.alias("reason"))


def follow_state(events: DataFrame) -> DataFrame:
    """Pairs followed after the last event, with the time of the follow that began it.

    The state is the last event's action; the running follow began with the
    first follow after the pair's last unfollow. Both are per-pair aggregates.
    """
    pair = ["user_id", "target_type", "target_id"]
    order = F.struct("at", "request_id")
    last = events.groupBy(*pair).agg(
        F.max_by("action", order).alias("last_action"),
        F.max(F.when(F.col("action") == "unfollow", order)).alias("last_unfollow"))
    following = last.where(F.col("last_action") == "follow")
    follows = events.where(F.col("action") == "follow").join(following, pair)
    began = (follows.where(F.col("last_unfollow").isNull()
                           | (F.struct("at", "request_id") > F.col("last_unfollow")))
             .groupBy(*pair).agg(F.min(order).alias("first")))
    return began.select(*pair, F.col("first.at").alias("followed_at"))


def unique_in_order(candidates: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Accept candidates in order unless a key equals that of an earlier accepted one.

    candidates: request_id, the key columns and the order columns. Returns
    request_id, accepted. Each round accepts every undecided candidate that
    is the earliest undecided one for each of its keys, then rejects the
    undecided ones sharing a key with a newly accepted one. The earliest
    undecided candidate is always accepted, so rounds always progress.
    """
    pos = F.struct(*order, "request_id")
    undecided = candidates.select("request_id", *keys, pos.alias("pos"))
    decided = None
    while True:
        undecided = materialize(undecided)
        if undecided.limit(1).count() == 0:
            break
        firsts = undecided
        for k in keys:
            first_k = (undecided.where(F.col(k).isNotNull()).groupBy(k)
                       .agg(F.min("pos").alias(f"first_{k}")))
            firsts = firsts.join(first_k, k, "left")
        is_first = None
        for k in keys:
            cond = F.col(f"first_{k}").isNull() | (F.col(f"first_{k}") == F.col("pos"))
            is_first = cond if is_first is None else is_first & cond
        newly = materialize(firsts.where(is_first).select("request_id", *keys))
        blocked = None
        for k in keys:
            taken = newly.where(F.col(k).isNotNull()).select(k).distinct()
            hit = undecided.join(taken, k, "left_semi").select("request_id")
            blocked = hit if blocked is None else blocked.unionByName(hit)
        blocked = blocked.distinct().join(newly.select("request_id"), "request_id", "left_anti")
        round_out = (newly.select("request_id", F.lit(True).alias("accepted"))
                     .unionByName(blocked.select("request_id", F.lit(False).alias("accepted"))))
        round_out = materialize(round_out)
        decided = round_out if decided is None else decided.unionByName(round_out)
        undecided = undecided.join(round_out.select("request_id"), "request_id", "left_anti")
    if decided is None:
        return candidates.sparkSession.createDataFrame([], "request_id bigint, accepted boolean")
    return decided


def number_in_order(df: DataFrame, order: list[str], start: Column | int, name: str) -> DataFrame:
    """Give rows ids start+1, start+2, ... in ``order``."""
    numbered = global_row_number(df, [(c, True) for c in order], "__i")
    return numbered.withColumn(name, (F.lit(start) + F.col("__i")).cast("bigint")).drop("__i")
