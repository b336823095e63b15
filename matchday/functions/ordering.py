"""Global row numbers and ranks without a single-task window.

A window with no PARTITION BY moves every row to one task. Here rows are dealt
to tasks by ranges of the order, each task numbers its own rows, and a row's
number is shifted by the size of the ranges before its own. Only those sizes,
one for each task, are summed in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import materialize

# monotonically_increasing_id() holds the task's number above this many bits, and the row's number below.
ROW_BITS = 33


def _sort(c: str, asc: bool) -> Column:
    return F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last()


def global_row_number(df: DataFrame, order: list[tuple[str, bool]], name: str = "row_number") -> DataFrame:
    """Number rows 1..n by ``order`` (column, ascending) pairs; rows that tie come in any order."""
    sort = [_sort(c, asc) for c, asc in order]
    placed = materialize(df.repartitionByRange(*sort).sortWithinPartitions(*sort)
                         .withColumn("__place", F.monotonically_increasing_id()))
    task = F.shiftright("__place", ROW_BITS)
    before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(task.alias("__task")).agg(F.count(F.lit(1)).alias("__n")).select(
        "__task", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = F.col("__place").bitwiseAND((1 << ROW_BITS) - 1)
    numbered = placed.join(F.broadcast(offsets), task == F.col("__task"))
    return numbered.withColumn(name, F.col("__offset") + within + 1).drop("__place", "__task", "__offset")


def rank_by_value(numbered: DataFrame, value: str, number: str, name: str = "rank") -> DataFrame:
    """Standard competition rank from the row ``number`` in order of ``value``: that of the value's first row."""
    firsts = numbered.groupBy(value).agg(F.min(number).alias(name))
    return numbered.join(firsts, value)
