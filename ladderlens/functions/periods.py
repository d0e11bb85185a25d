"""Column expressions for periods: the prefix of a snapshot's file name, normally ``YYYY-MM``.

Files are named manually, so a period may be any string. Calendar arithmetic applies only to valid
months. The format allows 120,000 months, which bounds the size of every table that has one row per
month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

MONTH_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"


def period_from_filename(file_name: Column | str) -> Column:
    """Extract the period: the file name before its first ``_``, or the whole name without one."""
    return F.substring_index(file_name, "_", 1)


def is_month(period: Column | str) -> Column:
    """Check whether the period is exactly ``YYYY-MM`` with a month from 01 to 12."""
    return F.regexp_like(period, F.lit(MONTH_PATTERN))


def period_to_month(period: Column | str) -> Column:
    """Return the first day of the period, or null for an invalid month."""
    return F.when(is_month(period), F.concat(period, F.lit("-01")).try_cast("date"))


def month_number(period: Column | str) -> Column:
    """Return a consecutive month index from January of year 0, or null for an invalid month."""
    year = F.substring(period, 1, 4).try_cast("int")
    month = F.substring(period, 6, 2).try_cast("int")
    return F.when(is_month(period), year * 12 + month - 1)


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def extract_year(period: Column | str) -> Column:
    """Return the period's year, or null for an invalid month."""
    return F.when(is_month(period), F.substring(period, 1, 4).try_cast("int"))


def quarter_number(period: Column | str) -> Column:
    """Return a consecutive quarter index from Q1 of year 0, or null for an invalid month."""
    return F.floor(month_number(period) / 3)


def quarter_label(quarter_index: Column) -> Column:
    """Format a :func:`quarter_number` as ``YYYY-Qn``."""
    return F.format_string(
        "%04d-Q%d", F.floor(quarter_index / 4), quarter_index % 4 + 1
    )


def previous_period_value(
    value_col: str, time_col: str, partition_cols: Sequence[str]
) -> Column:
    """Return a column's value at ``time_col - 1``, or null if the series has a gap there.

    ``time_col`` is a month, quarter or year index. Each partition must have at most one row per
    period, which bounds the window size regardless of the number of underlying facts.
    """
    window = Window.partitionBy(*partition_cols).orderBy(time_col)
    return F.when(
        F.lag(time_col).over(window) == F.col(time_col) - 1,
        F.lag(value_col).over(window),
    )
