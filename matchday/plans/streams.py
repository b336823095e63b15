"""Streaming jobs run over the whole stored log; each returns its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.plans import training
from matchday.session import scratch_dir
from matchday.sources.tables import Catalog
from matchday.streaming import game_streams


def stream_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cooldown applied as requests stream in; the append-only decisions table."""
    return game_streams.stream_cooldown(spark, data_dir, scratch_dir(spark, "stream-cooldown"))


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """User totals and ranks kept current as stored predictions stream in."""
    return game_streams.stream_leaderboard(spark, data_dir,
                                           scratch_dir(spark, "stream-leaderboard"))


def stream_follow_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who follows which team or player, maintained as requests stream in."""
    return game_streams.stream_follow_state(spark, data_dir, scratch_dir(spark, "stream-follows"))


def stream_grade_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions graded as they stream in, with the trained models held fixed."""
    tables = Catalog(spark, data_dir)
    return game_streams.stream_grade_submissions(
        spark, data_dir, scratch_dir(spark, "stream-grading"),
        training.match_bundle(tables), training.season_bundle(tables))
