"""Spark session settings and lineage helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time for timestamp arithmetic, ANSI
# errors on bad casts (operators use try_* on untrusted text), adaptive query
# execution so partition counts, join strategy and skewed partitions are
# re-planned from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Dimension tables (leagues, seasons, teams) are broadcast by the planner
    # only when their measured size is under this bound; larger sides fall back
    # to a sort-merge join, so no broadcast grows unchecked with the data.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Multi-stage jobs (ingestion) build large plans; cap the plan text Spark
    # renders for its own events so it never costs driver memory.
    "spark.sql.maxPlanStringLength": str(64 * 1024),
}


def get_session(app: str = "matchday", master: str | None = None,
                shuffle_partitions: int | None = None,
                extra: dict | None = None) -> SparkSession:
    """Return a session with the settings above (existing sessions are reused)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL settings the jobs depend on for an already running session."""
    for k in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
              "spark.sql.adaptive.skewJoin.enabled", "spark.sql.maxPlanStringLength"):
        spark.conf.set(k, DEFAULT_CONF[k])


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result of an iterative job.

    With a shared checkpoint folder configured the result is written there
    (reliable checkpoint, survives executor loss without recomputation); it is
    cached first so the checkpoint write reads the computed rows instead of
    computing them a second time. Without a checkpoint folder the result is
    persisted to memory and disk, which keeps the lineage so lost blocks are
    recomputed.
    """
    spark = df.sparkSession
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(spark):
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    cached.count()
    return cached


_LOCAL_STORE: list[str] = []


def model_store(spark: SparkSession) -> str:
    """The folder that trained models are kept in, so that later jobs over the same data reuse them."""
    if checkpoint_dir(spark):
        return os.path.join(checkpoint_dir(spark), "matchday-models")
    if not _LOCAL_STORE:
        _LOCAL_STORE.append(scratch_dir(spark, "models"))
    return _LOCAL_STORE[0]


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for files a job writes and reads back (exports, model bundles).

    It lives under the shared checkpoint folder the cluster names. Only a
    local-mode session without one falls back to the machine's temporary
    folder, which is then the only storage every task can see.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        return tempfile.mkdtemp(prefix=f"matchday-{name}-")
    return os.path.join(base, f"matchday-{name}-{uuid.uuid4().hex}")
