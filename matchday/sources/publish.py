"""Several tables published together: readers see the next snapshot of all of them, or of none.

A snapshot's tables are written to a folder of their own and read back. Only when they pass their checks
does one small row in the manifest name that folder as current. A job that fails before leaves the
manifest, and with it every reader, as it was.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.tables import table_path

MANIFEST = "version long, folder string, tables array<string>"


class CheckFailed(ValueError):
    """A snapshot broke a rule, so nothing was published."""


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST).json(os.path.join(root, "manifest"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current snapshot under ``root``; none before the first one."""
    manifest = _manifest(spark, root)
    newest = manifest and manifest.orderBy(F.col("version").desc(), "folder").first()
    return {} if not newest else {
        name: spark.read.parquet(table_path(os.path.join(root, newest.folder), name)) for name in newest.tables}


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            check: Callable[[dict[str, DataFrame]], Iterable[str]]) -> dict[str, DataFrame]:
    """Write ``tables`` as the next snapshot under ``root`` and return them as stored.

    ``check`` gets the stored tables and gives the faults that it finds. With any fault the snapshot
    isn't published, and ``CheckFailed`` says why.
    """
    folder = f"snapshot-{uuid.uuid4().hex}"
    stored = {}
    for name, df in tables.items():
        path = table_path(os.path.join(root, folder), name)
        df.write.parquet(path)
        stored[name] = spark.read.schema(df.schema).parquet(path)
    faults = list(check(stored))
    if faults:
        raise CheckFailed("; ".join(faults))
    manifest = _manifest(spark, root)
    last = manifest.agg(F.max("version")).first()[0] if manifest else None
    (spark.createDataFrame([((last or 0) + 1, folder, list(tables))], MANIFEST).coalesce(1)
     .write.mode("append").json(os.path.join(root, "manifest")))
    return stored


def lost_rows(before: DataFrame, after: DataFrame) -> int:
    """Number of rows of ``before`` that ``after`` lacks or has changed; repeated rows count each."""
    return before.exceptAll(after.select(before.columns)).count()


def repeated_keys(df: DataFrame, key: str) -> int:
    """Number of values of ``key`` that several rows have."""
    return df.groupBy(key).count().where(F.col("count") > 1).count()
