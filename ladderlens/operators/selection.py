"""Filter facts and explode their map columns. The filters support predicate pushdown."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.names import normalize_move_name, nature_of_spread
from ladderlens.functions.periods import is_month

# Supported attributes, mapped to the name of their key column after exploding.
ATTRIBUTES = {
    "abilities": "ability",
    "items": "item",
    "moves": "move",
    "teammates": "teammate",
    "natures": "nature",
    "spreads": "spread",
}


def filter_by_entity(facts: DataFrame, entity: str) -> DataFrame:
    """Return the facts whose entity name matches ``entity`` exactly."""
    return facts.filter(F.col("entity") == entity)


def filter_by_period_range(
    facts: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Return the facts from ``start`` to ``end`` inclusive. Either bound may be omitted.

    Periods are compared as strings, so pass the bounds as ``YYYY-MM``: a start of ``2024-03-01``
    excludes the period ``2024-03``.
    """
    if start is not None:
        facts = facts.filter(F.col("period") >= start)
    if end is not None:
        facts = facts.filter(F.col("period") <= end)
    return facts


def filter_valid_months(facts: DataFrame) -> DataFrame:
    """Return the facts whose period is a valid month."""
    return facts.filter(is_month("period"))


def explode_attribute(
    facts: DataFrame, attribute: str, keep: Sequence[str] = ("period",)
) -> DataFrame:
    """Explode an attribute map into the ``keep`` columns, its key (e.g. ``item``) and ``weight``.

    Null and empty maps produce no rows. Natures are derived from the spread keys, because the
    stored nature map is mostly missing and may be inconsistent with them.
    """
    key_col = _key_column_name(attribute)
    entries = facts.select(
        *keep, F.explode(_map_column(attribute)).alias(key_col, "weight")
    )
    return (
        entries.withColumn(key_col, nature_of_spread(key_col))
        if attribute == "natures"
        else entries
    )


def explode_attributes(
    facts: DataFrame, attributes: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode several attributes in one scan into ``attribute``, ``name`` and ``weight`` columns.

    See :func:`explode_attribute` for how each map is handled.
    """
    attribute_structs = [
        F.struct(
            F.lit(attribute).alias("attribute"), _map_column(attribute).alias("entries")
        )
        for attribute in attributes
    ]
    maps = facts.select(*keep, F.inline(F.array(*attribute_structs)))
    entries = maps.select(
        *keep, "attribute", F.explode("entries").alias("name", "weight")
    )
    nature = F.when(F.col("attribute") == "natures", nature_of_spread("name"))
    return entries.withColumn("name", nature.otherwise(F.col("name")))


def summarise_per_attribute(
    facts: DataFrame,
    attributes: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Summarise each attribute separately and union the results with an ``attribute`` column.

    ``summarise`` receives the columns ``entity``, ``period``, ``name`` and ``weight``. On a full
    table this is faster than :func:`explode_attributes`, because each scan reads one map column
    and builds a smaller hash table.
    """

    def summarise_attribute(attribute: str) -> DataFrame:
        entries = explode_attribute(facts, attribute, keep=["entity", "period"])
        renamed = entries.withColumnRenamed(_key_column_name(attribute), "name")
        return summarise(renamed).withColumn("attribute", F.lit(attribute))

    return functools.reduce(DataFrame.unionByName, map(summarise_attribute, attributes))


def get_move_entries(facts: DataFrame, move: str) -> DataFrame:
    """Return the exploded entries for one move, normalizing the given name before matching."""
    return explode_attribute(facts, "moves").filter(
        F.col("move") == normalize_move_name(move)
    )


def _key_column_name(attribute: str) -> str:
    if attribute not in ATTRIBUTES:
        raise ValueError(
            f"unknown attribute {attribute!r}; choose from {', '.join(ATTRIBUTES)}"
        )
    return ATTRIBUTES[attribute]


def _map_column(attribute: str) -> Column:
    return F.col("spreads" if _key_column_name(attribute) == "nature" else attribute)
