"""Streaming jobs end in the same state as their batch counterparts, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_root
from matchday.operators import submissions
from matchday.plans import game as G
from matchday.plans import submissions as P
from matchday.sources.tables import Catalog
from matchday.streaming import game_streams as S


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_stream_cooldown_equals_batch_and_restarts(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.01")
    work = os.path.join(scratch_dir, "cooldown-stream")
    first = S.stream_cooldown(spark, folder, work)
    again = S.stream_cooldown(spark, folder, work)
    batch = P.apply_cooldown(spark, folder)
    assert _rows(first) == _rows(batch.select(*first.columns))
    assert first.count() == again.count()


def test_stream_follows_equal_batch(spark, scratch_dir):
    folder = os.path.join(data_root(), "odd")
    stream = S.stream_follow_state(spark, folder, os.path.join(scratch_dir, "follow-stream"))
    assert _rows(stream) == _rows(P.apply_follow_events(spark, folder))


def test_stream_decisions_continue_over_batches(spark, scratch_dir):
    """A log in two files, one for each batch."""
    folder, split = os.path.join(data_root(), "sf0.001"), os.path.join(scratch_dir, "split")
    log = os.path.join(split, "api_requests.parquet")
    os.makedirs(log)
    for name in ("teams", "players", "matches", "user_predictions"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(split, f"{name}.parquet"))
    source = spark.read.parquet(os.path.join(folder, "api_requests.parquet"))
    middle = source.selectExpr("percentile_approx(unix_micros(cast(received_at as timestamp)), 0.5)").first()[0]
    later = F.unix_micros(F.col("received_at").cast("timestamp")) > middle
    for k, part in enumerate((source.where(~later), source.where(later))):
        path = os.path.join(scratch_dir, f"half{k}")
        part.coalesce(1).write.parquet(path)
        name = next(n for n in os.listdir(path) if n.endswith(".parquet"))
        os.link(os.path.join(path, name), os.path.join(log, f"half{k}.parquet"))
        os.utime(os.path.join(log, f"half{k}.parquet"), (1_000_000 + k, 1_000_000 + k))
    work = os.path.join(scratch_dir, "split-work")
    stream = S.stream_cooldown(spark, split, work, max_files=1)
    assert _rows(stream) == _rows(P.apply_cooldown(spark, folder).select(*stream.columns))
    assert _rows(S.stream_follow_state(spark, split, work, max_files=1)) == _rows(P.apply_follow_events(spark, folder))
    # The newer half first: late requests are decided too, and no two accepted ones lie within 24 hours.
    for k in range(2):
        os.utime(os.path.join(log, f"half{k}.parquet"), (1_000_000 - k, 1_000_000 - k))
    late = S.stream_cooldown(spark, split, os.path.join(scratch_dir, "late-work"), max_files=1)
    assert {r.request_id for r in late.collect()} == {r.request_id for r in stream.collect()}
    times = late.where("accepted").join(source.select("request_id", "received_at").distinct(), "request_id")
    before = F.lag("received_at").over(Window.partitionBy("user_id", "prediction_type").orderBy("received_at"))
    assert times.select((F.col("received_at") - before).alias("gap")).where("gap < INTERVAL 24 HOURS").count() == 0
    follows = os.path.join(scratch_dir, "late-follows")
    S.stream_follow_state(spark, split, follows, max_files=1)
    decided = spark.read.parquet(os.path.join(follows, "follows"))
    c = Catalog(spark, folder)
    assert decided.count() == submissions.follow_events(c.requests(), c.teams, c.players).count()


def test_stream_leaderboard_equals_batch(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.01")
    stream = S.stream_leaderboard(spark, folder, os.path.join(scratch_dir, "board-stream"))
    stats = G.user_stats(spark, folder)
    ranks = G.leaderboard_rank(spark, folder).select("user_id", "row_rank")
    batch = stats.join(ranks, "user_id").select(*stream.columns)
    assert _rows(stream) == _rows(batch)


def test_request_log_ingest_counts_equal_batch(spark, scratch_dir):
    from pyspark.sql import functions as F

    from matchday.operators import requests as rq
    from matchday.sources.tables import Catalog
    folder = os.path.join(data_root(), "odd")
    loaded = S.ingest_request_log(spark, folder, os.path.join(scratch_dir, "request-log"))
    again = S.ingest_request_log(spark, folder, os.path.join(scratch_dir, "request-log"))
    assert loaded.count() == again.count() == loaded.select("request_id").distinct().count()
    reqs = rq.with_request_reasons(Catalog(spark, folder).requests())
    want = {(r.request_id, r.ok) for r in reqs.select(
        "request_id", (F.size("reasons") == 0).alias("ok")).collect()}
    got = {(r.request_id, r.status == "valid") for r in loaded.collect()}
    assert got == want


def test_request_log_ingest_keeps_late_files(spark, scratch_dir):
    """The log as four files, the newest first and one for each batch, loses and repeats nothing."""
    folder = os.path.join(data_root(), "sf0.001")
    log = Catalog(spark, folder).api_requests.toPandas().sort_values("received_at", ascending=False)
    out = os.path.join(scratch_dir, "late", "api_requests.parquet")
    os.makedirs(out)
    source = spark.read.parquet(os.path.join(folder, "api_requests.parquet"))
    size = -(-len(log) // 4)
    for k in range(4):
        times = log["received_at"].iloc[k * size:(k + 1) * size]
        part = source.where(F.col("received_at").between(F.lit(times.min()).cast("timestamp_ntz"),
                                                         F.lit(times.max()).cast("timestamp_ntz")))
        path = os.path.join(scratch_dir, "late", f"part{k}")
        part.coalesce(1).write.parquet(path)
        name = next(n for n in os.listdir(path) if n.endswith(".parquet"))
        os.link(os.path.join(path, name), os.path.join(out, f"part{k}.parquet"))
        os.utime(os.path.join(out, f"part{k}.parquet"), (1_000_000 + k, 1_000_000 + k))
    loaded = S.ingest_request_log(spark, os.path.dirname(out), os.path.join(scratch_dir, "late-log"), max_files=1)
    ids = [r[0] for r in loaded.select("request_id").collect()]
    assert len(ids) == len(set(ids)) == log["request_id"].nunique()
