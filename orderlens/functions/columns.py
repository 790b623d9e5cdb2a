"""Column expressions shared by the marts and reports.

All are built-in Spark expressions: they run in the JVM under whole-stage codegen, and none
needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def seconds_between(start, end) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end``; NULL if either is.

    Works on zone-free timestamps as an interval, so the session time zone and daylight
    saving gaps cannot change the result.
    """
    return (as_column(end) - as_column(start)).cast("interval second").cast("bigint")


def days_between(start, end) -> Column:
    """``end - start`` in fractional days of 86,400 wall-clock seconds; NULL if either is."""
    return seconds_between(start, end) / F.lit(SECONDS_PER_DAY)


def cents(value) -> Column:
    """A two-decimal money amount as whole cents."""
    return F.round(as_column(value) * 100).cast("bigint")


def money_sum(value) -> Column:
    """Exact sum of two-decimal amounts, as a double; NULL when all are NULL.

    Summing whole cents keeps the total independent of row order and partitioning.
    """
    return F.sum(cents(value)) / F.lit(100.0)


def money_avg(value) -> Column:
    """Mean of two-decimal amounts, from the exact cent sum; NULL when all are NULL."""
    return F.sum(cents(value)) / F.count(as_column(value)) / F.lit(100.0)


def share(flag) -> Column:
    """Share of rows where ``flag`` is true; NULL and false both count as not true."""
    return F.avg(F.when(as_column(flag), 1.0).otherwise(0.0))


def mean_of(flag_or_number) -> Column:
    """Mean skipping NULLs, as a double (booleans count as 0/1)."""
    c = as_column(flag_or_number)
    return F.avg(c.cast("double"))


def false_if_null(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def exactly(value, text: str) -> Column:
    """Null-safe exact text comparison (case and spaces count)."""
    return as_column(value).eqNullSafe(F.lit(text))
