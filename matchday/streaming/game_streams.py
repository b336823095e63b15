"""The prediction game as Structured Streaming queries over the request log.

Requests are read as a file stream, and the order-dependent rules decide each
micro-batch with the batch operators, so one key's requests are spread over
tasks. Every request counts once, however late it or a copy of it arrives: a
batch leaves out what earlier ones decided for the same times. What they
decided is where the next one starts:

* cooldown: per (user, prediction type) the last accepted time, or that of
  the latest stored prediction. Only those of the 24 hours before the batch's
  oldest request can refuse anything, so no older decision is read again. A
  late request never changes a decision: it is refused if an attempt less than
  24 hours before it, or any later one, has been accepted;
* follows: per (user, target) the last accepted action;
* leaderboard: a streaming aggregate of user totals whose ranks are
  rewritten per micro-batch in ``foreachBatch`` (replay-safe: each batch
  overwrites its own output folder with totals that already include it).

Each query runs to the end of the available input (``availableNow``) and
checkpoints, so a restart resumes without losing or repeating a decision.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import game
from matchday.operators import cooldown, sequential, submissions
from matchday.session import materialize
from matchday.sources.schemas import table_schema
from matchday.sources.tables import stream_path, table_path

COOLDOWN_HOURS = 24


def request_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The request log as a stream, copies of requests included."""
    reader = spark.readStream.schema(table_schema("api_requests"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(data_dir, "api_requests"))


def _times(rows: DataFrame, time: str) -> tuple:
    """The oldest and the newest time of a batch."""
    return tuple(rows.agg(F.min(time), F.max(time)).first())


def undecided(rows: DataFrame, time: str, batch_id: int, log_dir: str, log_schema: str) -> DataFrame:
    """The batch's requests that no earlier batch has in its log, each once.

    A copy has the time of its original, so only the log's rows of the batch's times are read.
    """
    rows = rows.dropDuplicates(["request_id"])
    first, last = _times(rows, time)
    if not batch_id or first is None:
        return rows
    log = rows.sparkSession.read.schema(log_schema).parquet(log_dir).where(
        (F.col("batch") < batch_id) & F.col(time).between(first, last))
    return rows.join(log.select("request_id"), "request_id", "left_anti")


# ---------------------------------------------------------------- cooldown

COOLDOWN_KEYS = ["user_id", "prediction_type"]
COOLDOWN_OUT = "request_id long, user_id long, prediction_type string, accepted boolean"
COOLDOWN_LOG = COOLDOWN_OUT + ", received_at timestamp_ntz, batch int"


def attempts_of(data_dir: str) -> Callable[[DataFrame], DataFrame]:
    """A function from a batch of requests to its valid prediction attempts."""
    def attempts(batch: DataFrame) -> DataFrame:
        teams, players, matches = (batch.sparkSession.read.schema(table_schema(t)).parquet(table_path(data_dir, t))
                                   for t in ("teams", "players", "matches"))
        return submissions.prediction_attempts(batch, teams, players, matches).select(
            "request_id", *COOLDOWN_KEYS, "received_at", "kind", "match", "season")
    return attempts


def decide_cooldown(attempts: DataFrame, batch_id: int, predictions: DataFrame, log_dir: str) -> DataFrame:
    """Judge a batch of attempts and write the decisions to a folder of its own under ``log_dir``.

    A batch that runs again replaces its folder. Returns the decisions.
    """
    spark = attempts.sparkSession
    attempts = materialize(undecided(attempts, "received_at", batch_id, log_dir, COOLDOWN_LOG))
    oldest, _ = _times(attempts, "received_at")
    since = F.lit(oldest) - F.expr(f"INTERVAL {COOLDOWN_HOURS} HOURS")
    seeds = submissions.cooldown_seeds(predictions.where(F.col("created_at") > since))
    if batch_id:
        earlier = spark.read.schema(COOLDOWN_LOG).parquet(log_dir).where(
            (F.col("received_at") > since) & (F.col("batch") < batch_id) & F.col("accepted"))
        seeds = seeds.unionByName(earlier.select(*COOLDOWN_KEYS, F.col("received_at").alias("clock")))
        seeds = seeds.groupBy(*COOLDOWN_KEYS).agg(F.max("clock").alias("clock"))
    decided = cooldown.cooldown_chain(
        attempts.select(*COOLDOWN_KEYS, "request_id", F.col("received_at").alias("at")), seeds,
        COOLDOWN_KEYS, COOLDOWN_HOURS)
    out = os.path.join(log_dir, f"batch={batch_id}")
    (attempts.select("request_id", *COOLDOWN_KEYS, "received_at").join(decided.select("request_id", "accepted"), "request_id")
     .write.mode("overwrite").parquet(out))
    return spark.read.schema(COOLDOWN_LOG).parquet(out).drop("batch")


def run_batches(requests: DataFrame, events: Callable[[DataFrame], DataFrame],
                handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand the ``events`` of all available requests to ``handle``, each micro-batch computed once."""

    def once(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(events(batch))
        handle(rows, batch_id)
        rows.unpersist()

    q = (requests.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_cooldown(spark: SparkSession, data_dir: str, work_dir: str,
                    max_files: int | None = None) -> DataFrame:
    """Apply the cooldown continuously; returns the decisions table written so far."""
    out = os.path.join(work_dir, "cooldown")
    preds = spark.read.schema(table_schema("user_predictions")).parquet(
        table_path(data_dir, "user_predictions"))
    run_batches(request_stream(spark, data_dir, max_files),
                lambda batch: attempts_of(data_dir)(batch).drop("kind", "match", "season"),
                lambda batch, batch_id: decide_cooldown(batch, batch_id, preds, out),
                os.path.join(work_dir, "_checkpoints", "cooldown"))
    return spark.read.schema(COOLDOWN_LOG).parquet(out).drop("received_at", "batch")


# ---------------------------------------------------------------- follows

PAIR = ["user_id", "target_type", "target_id"]
FOLLOW_LOG = ("request_id long, user_id long, target_type string, target_id long, action string, "
              "at timestamp_ntz, accepted boolean, reason string, batch int")


def _last_follow_actions(log: DataFrame) -> DataFrame:
    """Per pair, the last accepted action and its time; later batches come after earlier ones."""
    return (log.where(F.col("accepted")).groupBy(*PAIR)
            .agg(F.max_by(F.struct("action", "at"), F.struct("batch", "at", "request_id")).alias("s"))
            .select(*PAIR, F.col("s.action").alias("last"), F.col("s.at").alias("followed_at")))


def stream_follow_state(spark: SparkSession, data_dir: str, work_dir: str,
                        max_files: int | None = None) -> DataFrame:
    """Maintain follows continuously; returns the pairs followed after the last event."""
    out = os.path.join(work_dir, "follows")
    teams, players = (spark.read.schema(table_schema(t)).parquet(table_path(data_dir, t))
                      for t in ("teams", "players"))

    def decide(batch: DataFrame, batch_id: int) -> None:
        batch = undecided(batch, "at", batch_id, out, FOLLOW_LOG)
        before = None
        if batch_id:
            log = batch.sparkSession.read.schema(FOLLOW_LOG).parquet(out)
            before = _last_follow_actions(log.where(F.col("batch") < batch_id))
        sequential.follow_replay(batch, before).write.mode("overwrite").parquet(
            os.path.join(out, f"batch={batch_id}"))

    run_batches(request_stream(spark, data_dir, max_files), lambda batch: submissions.follow_events(batch, teams, players),
                decide, os.path.join(work_dir, "_checkpoints", "follows"))
    last = _last_follow_actions(spark.read.schema(FOLLOW_LOG).parquet(out))
    return last.where(F.col("last") == "follow").drop("last")


# ---------------------------------------------------------------- leaderboard


def stream_leaderboard(spark: SparkSession, data_dir: str, work_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Keep user totals and ranks current as stored predictions arrive.

    Totals are a streaming aggregate in update mode; every micro-batch merges
    the changed users into the totals snapshot and rewrites the ranks under a
    folder named by its batch id, so a replayed batch rewrites the same result.
    """
    users = spark.read.schema(table_schema("users")).parquet(table_path(data_dir, "users"))
    reader = spark.readStream.schema(table_schema("user_predictions"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    preds = reader.parquet(stream_path(data_dir, "user_predictions"))
    preds = preds.join(users.select("user_id"), "user_id", "left_semi")
    totals = game.prediction_totals(preds)
    board_root = os.path.join(work_dir, "leaderboard")

    def publish(batch: DataFrame, batch_id: int) -> None:
        prev = _latest_batch(spark, board_root, before=batch_id)
        merged = batch
        if prev is not None:
            merged = prev.select(*batch.columns).join(
                batch.select("user_id"), "user_id", "left_anti").unionByName(batch)
        merged = merged.withColumn("accuracy_percentage", _accuracy())
        ranked = game.rank_leaderboard(merged)
        ranked.write.mode("overwrite").parquet(os.path.join(board_root, f"batch={batch_id}"))

    q = (totals.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", os.path.join(work_dir, "_checkpoints", "leaderboard"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    final = _latest_batch(spark, board_root)
    return final.select("user_id", "total_predictions", "correct_predictions", "total_points",
                        "accuracy_percentage", "row_rank")


def _accuracy():
    from matchday.functions.exprs import accuracy_pct
    return accuracy_pct(F.col("correct_predictions"), F.col("total_predictions"))


def _latest_batch(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The rows written by the newest batch folder (optionally older than a batch id)."""
    try:
        everything = spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        everything = everything.where(F.col("batch") < before)
    newest = everything.agg(F.max("batch")).first()[0]
    if newest is None:
        return None
    return everything.where(F.col("batch") == newest).drop("batch")


# ---------------------------------------------------------------- grading

GRADED_OUT = "request_id long, kind string, user_id long, is_correct boolean, points_earned int"


def stream_grade_submissions(spark: SparkSession, data_dir: str, work_dir: str,
                             match_bundle, season_bundle,
                             max_files: int | None = None) -> DataFrame:
    """Grade accepted submissions continuously with fixed models; keep the leaderboard.

    Every micro-batch applies the cooldown and grades its accepted attempts with the models, writes them under its own batch
    folder (a replay overwrites the same rows) and rewrites leaderboard ranks
    from the stored predictions plus every graded batch so far.
    """
    from matchday.operators import features, metrics, models

    graded_root = os.path.join(work_dir, "graded")
    board_root = os.path.join(work_dir, "graded_leaderboard")
    users = spark.read.schema(table_schema("users")).parquet(table_path(data_dir, "users"))
    stored = spark.read.schema(table_schema("user_predictions")).parquet(
        table_path(data_dir, "user_predictions"))

    def grade(batch: DataFrame, batch_id: int) -> None:
        decided = decide_cooldown(batch, batch_id, stored, os.path.join(work_dir, "graded_cooldown"))
        acc = batch.dropDuplicates(["request_id"]).join(decided.where(F.col("accepted")).select("request_id"), "request_id", "left_semi").select(
            "request_id", "user_id", F.col("received_at").cast("timestamp").alias("received_at"),
            "kind", "match", "season")
        m = features.match_request_frame(acc.where(F.col("kind") == "match_prediction")
                                          .withColumn("created_at", F.col("received_at")))
        mf = m.select("request_id", *features.match_feature_columns("both"))
        probs = models.predict_match_probs(match_bundle, mf, "request_id")
        m = metrics.override_mismatch(m.join(probs, "request_id"))
        m_ok = F.coalesce(F.col("predicted_outcome") == F.col("outcome"), F.lit(False))
        m = m.select("request_id", F.lit("match_prediction").alias("kind"), "user_id",
                     m_ok.alias("is_correct"), m_ok.cast("int").alias("points_earned"))
        s = features.season_request_frame(acc.where(F.col("kind") == "season_prediction")
                                           .withColumn("created_at", F.col("received_at")))
        sf = s.select("request_id", *features.season_feature_columns())
        pred = models.predict_season_values(season_bundle, sf, "request_id").select(
            "request_id", F.col("predicted_points").alias("mp"),
            F.col("predicted_position").alias("mpos"))
        s = s.join(pred, "request_id")
        s_ok = metrics.season_guess_is_right(*map(F.col, ("predicted_points", "predicted_position", "mp", "mpos")))
        s = s.select("request_id", F.lit("season_prediction").alias("kind"), "user_id",
                     s_ok.alias("is_correct"), s_ok.cast("int").alias("points_earned"))
        m.unionByName(s).write.mode("overwrite").parquet(
            os.path.join(graded_root, f"batch={batch_id}"))
        so_far = spark.read.parquet(graded_root).where(F.col("batch") <= batch_id)
        preds = stored.select("user_id", "is_correct", "points_earned").unionByName(
            so_far.select("user_id", "is_correct", "points_earned"))
        board = game.rank_leaderboard(game.leaderboard(users, preds))
        board.write.mode("overwrite").parquet(os.path.join(board_root, f"batch={batch_id}"))

    run_batches(request_stream(spark, data_dir, max_files), attempts_of(data_dir), grade,
                os.path.join(work_dir, "_checkpoints", "grading"))
    return spark.read.schema(GRADED_OUT + ", batch int").parquet(graded_root).drop("batch")


# ---------------------------------------------------------------- request log ingest


def ingest_request_log(spark: SparkSession, data_dir: str, out_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Load the raw request log into a dated table, quarantining invalid requests.

    Files are read with the declared schema (structs included) in any order.
    Each batch takes a request once, leaves out those that earlier batches
    loaded for the same received date, and writes the rest to a folder of its
    own under ``out_dir/requests``, partitioned by status (valid or quarantine,
    the latter keeping its reasons) and received date. A batch that runs again
    replaces its folder, so no request is lost or repeated however late it
    arrives. Returns the loaded table.
    """
    from matchday.operators.requests import request_reasons

    reader = spark.readStream.schema(table_schema("api_requests"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = os.path.join(out_dir, "requests")

    def load(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["request_id"]).withColumn("received_date", F.to_date("received_at"))
        if batch_id:
            loaded = (batch.sparkSession.read.schema("request_id long, batch long, received_date date")
                      .parquet(path).where(F.col("batch") < batch_id))
            new = new.join(loaded, (new["request_id"] == loaded["request_id"])
                           & new["received_date"].eqNullSafe(loaded["received_date"]), "left_anti")
        (new.withColumn("reasons", request_reasons())
         .withColumn("status", F.when(F.size("reasons") == 0, "valid").otherwise("quarantine"))
         .write.mode("overwrite").partitionBy("status", "received_date")
         .parquet(os.path.join(path, f"batch={batch_id}")))

    q = (reader.parquet(stream_path(data_dir, "api_requests")).writeStream.foreachBatch(load)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(path).drop("batch")
