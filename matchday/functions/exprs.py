"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c, zero=0) -> Column:
    """NULL as zero."""
    return F.coalesce(col_or(c), F.lit(zero))


def ratio(num, den) -> Column:
    """num / den as a double; 0.0 when either is NULL or den is 0."""
    return F.coalesce(F.try_divide(col_or(num).cast("double"), col_or(den).cast("double")),
                      F.lit(0.0))


def result_code(home_goals, away_goals) -> Column:
    """H, D or A from a final score."""
    h, a = col_or(home_goals), col_or(away_goals)
    return F.when(h > a, "H").when(h < a, "A").otherwise("D")


def accuracy_pct(correct, total) -> Column:
    """100 x correct / total rounded half-up to two decimals, 0.00 with no rows."""
    pct = F.round(F.lit(100.0).cast("decimal(20,6)") * col_or(correct) / col_or(total), 2)
    return (F.when(col_or(total) > 0, pct).otherwise(F.lit(0))).cast("decimal(5,2)")


def sorted_reasons(*checks: Column) -> Column:
    """Array of the reason strings whose checks fired, sorted, each once.

    Each check is ``F.when(condition, 'reason')``; non-firing checks are NULL.
    """
    return F.sort_array(F.array_distinct(F.array_compact(F.array(*checks))))


def season_label(first_year: Column) -> Column:
    """'YYYY-YY' for a season starting in first_year."""
    return F.format_string("%d-%02d", first_year, (first_year + 1) % 100)
