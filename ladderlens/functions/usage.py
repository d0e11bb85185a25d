"""Column expressions for usage metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEAMS_PER_BATTLE = 2
COMPARISON_DECIMALS = 9
LEAST_MAGNITUDE, GREATEST_MAGNITUDE = -32, 8


def usage_ratio(raw_count: Column | str, battles: Column | str) -> Column:
    """Return uses per battle (normally 0 to 2), or null for a null input or zero battles."""
    return F.try_divide(raw_count, battles)


def implied_battles() -> Column:
    """Derive a snapshot's battle count from a fact's usage ratio. Null if that is null or 0."""
    return F.try_divide("raw_count", "usage_ratio")


def usage_pct(ratio: Column) -> Column:
    """Convert uses per battle to a percentage of teams."""
    return ratio / TEAMS_PER_BATTLE * 100


def round_for_comparison(metric: Column | str) -> Column:
    """Round a computed metric to the precision used for ranking.

    A floating-point mean depends on the order in which tasks sum its inputs. Rounding removes
    that noise, so equal values tie and rankings are deterministic.
    """
    return F.round(metric, COMPARISON_DECIMALS)


def log2_bucket(metric: Column) -> Column:
    """Return ``floor(log2(metric))`` clamped to a fixed range. Null and 0 get the lowest bucket.

    Joining on all buckets from a threshold upward finds the rows above the threshold without
    comparing against the many rows far below it.
    """
    exponent = F.greatest(F.floor(F.log2(metric)), F.lit(LEAST_MAGNITUDE))
    return F.least(exponent, F.lit(GREATEST_MAGNITUDE)).cast("int")
