"""Typed scans of the stored tables.

``Catalog`` reads each table of a snapshot folder once per job with its
declared schema; Catalyst prunes columns and pushes filters into the Parquet
scan, so loading a wide table and selecting two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.schemas import SEASON_FACTS, TABLE_DDL, TABLES, table_schema


def table_path(root: str, name: str) -> str:
    """Location of a table in a snapshot folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """A table's location as a glob, which a file stream source accepts for a single
    file as well as for a folder of files."""
    return os.path.join(root, "{" + f"{name}.parquet" + "}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema, whether or not it is stored by season."""
    schema = table_schema(name)
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df if df.columns == schema.names else df.select(*schema.names)


def write_by_season(df: DataFrame, path: str) -> None:
    """Write a table with one folder for each ``season_id``; large seasons are spread over several files."""
    df.hint("rebalance", "season_id").write.partitionBy("season_id").parquet(path)


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when a stored table's columns or types differ from the declaration.

    Only Parquet footers are read; no rows are scanned.
    """
    stored = spark.read.parquet(table_path(root, name)).schema
    declared = table_schema(name)
    got = {f.name: f.dataType.simpleString() for f in stored.fields}
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    if name in SEASON_FACTS and got.get("season_id") == "int":  # read from the names of the season folders
        del got["season_id"]
        want.pop("season_id", None)
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    wrong = sorted(c for c in want if c in got and got[c] != want[c])
    if missing or extra or wrong:
        detail = [f"missing column {c}" for c in missing]
        detail += [f"unexpected column {c}" for c in extra]
        detail += [f"{c}: stored {got[c]}, declared {want[c]}" for c in wrong]
        raise ValueError(f"table {name} does not match its schema: " + "; ".join(detail))


class Catalog:
    """Lazy, typed access to the tables of one snapshot folder.

    Tables given as ``newer`` take the place of the folder's, such as those published since.
    """

    def __init__(self, spark: SparkSession, root: str, newer: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(newer or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def requests(self) -> DataFrame:
        """The request log with redelivered copies (same request_id) taken once.

        Copies are identical rows; the partial aggregate runs map-side before
        the shuffle.
        """
        return dedupe_requests(self.api_requests)


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Take each request_id once.

    Redelivered rows are identical copies, so any of them will do. Only
    request_id is the key: columns that a job doesn't use are neither read nor
    shuffled.
    """
    return requests.dropDuplicates(["request_id"])


def load_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every stored table, each read with its declared schema."""
    counts = []
    for name in TABLES:
        check_schema(spark, root, name)
        counts.append(read_table(spark, root, name)
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
