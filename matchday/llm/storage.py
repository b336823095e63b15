"""Intermediate tables that are written once and read by several later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchday.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the cluster's shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that it ran, and steps that share the
    table don't compute it again.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
