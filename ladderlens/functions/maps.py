"""Row-level summaries of a fact's attribute maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlens.schemas import MAP_COLUMNS


def entry_count(map_col: Column | str) -> Column:
    """Return the size of a map, or null for a null map regardless of the session's ANSI mode."""
    return F.when(F.isnotnull(map_col), F.size(map_col))


def entry_count_or_zero(map_col: Column | str) -> Column:
    """Return the size of a map as a bigint, or 0 for a null map."""
    return F.greatest(F.size(map_col), F.lit(0)).cast("bigint")


def entry_count_columns() -> list[Column]:
    """Return one entry count column per attribute map, ``n_abilities`` to ``n_spreads``."""
    return [entry_count(name).alias(f"n_{name}") for name in MAP_COLUMNS]


def n_entries() -> Column:
    """Return the total number of entries across all six maps."""
    return sum(entry_count_or_zero(name) for name in MAP_COLUMNS).alias("n_entries")


def all_weights() -> Column:
    """Concatenate the weights of all six maps into one array."""
    return F.concat(
        *(F.coalesce(F.map_values(name), F.array()) for name in MAP_COLUMNS)
    )


def array_sum(array_col: Column, data_type: str) -> Column:
    """Sum an array's non-null elements, or return null if there are none."""
    zero = F.lit(0).cast(data_type)
    total = F.aggregate(array_col, zero, lambda acc, x: acc + F.coalesce(x, zero))
    return F.when(F.array_max(array_col).isNotNull(), total)
