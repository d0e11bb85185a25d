"""Aggregations over entity attributes: teammates, items, moves, abilities, natures and spreads.

Every analysis pre-aggregates the exploded weights map-side before the shuffle, so a very popular
entity or move does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.names import (
    STATS_PER_SPREAD,
    is_well_formed_spread,
    nature_of_spread,
    points_of_spread,
)
from ladderlens.functions.periods import period_to_month
from ladderlens.operators.joins import with_group_total
from ladderlens.operators.ranking import ranking_order, top_n, top_n_per_group
from ladderlens.operators.selection import (
    ATTRIBUTES,
    filter_by_entity,
    get_move_entries,
    summarise_per_attribute,
    explode_attribute,
    explode_attributes,
)
from ladderlens.sources.scratch import materialize

REPORTED_ATTRIBUTES = ("teammates", "items", "moves", "natures", "spreads")
MOVES_PER_BUILD = 4


def total_weight_agg() -> Column:
    """Sum the weights of exploded entries as ``total_weight``; null if all weights are null."""
    return F.sum("weight").alias("total_weight")


def weight_desc_order(name: str = "name") -> list[Column]:
    """Return the sort order shared by all rankings by ``total_weight``."""
    return ranking_order("total_weight", name)


def is_valid_entry(name: str = "name") -> Column:
    """Check that an entry is an actual player choice: a non-empty name with a positive weight."""
    return (F.col("weight") > 0) & (F.col(name) != "")


def attribute_totals(facts: DataFrame, entity: str, attribute: str) -> DataFrame:
    """Return one entity's total weight per item (or move, teammate...), in descending order."""
    entries = explode_attribute(filter_by_entity(facts, entity), attribute)
    name_col = ATTRIBUTES[attribute]
    return (
        entries.groupBy(name_col)
        .agg(total_weight_agg())
        .orderBy(*weight_desc_order(name_col))
    )


def top_attribute(
    facts: DataFrame, entity: str, attribute: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` rows of :func:`attribute_totals`, with their rank."""
    totals = attribute_totals(facts, entity, attribute)
    return top_n(totals, weight_desc_order(ATTRIBUTES[attribute]), n)


def entity_report(
    facts: DataFrame, entity: str, attributes: Sequence[str] = REPORTED_ATTRIBUTES
) -> DataFrame:
    """Compute the totals for several attributes of one entity in a single scan."""
    entries = explode_attributes(filter_by_entity(facts, entity), attributes, keep=())
    totals = entries.groupBy("attribute", "name").agg(total_weight_agg())
    return totals.orderBy("attribute", *weight_desc_order())


def move_history(facts: DataFrame, move: str) -> DataFrame:
    """Sum one move's weight per period across all entities, omitting periods without the move."""
    return (
        get_move_entries(facts, move)
        .groupBy("period")
        .agg(total_weight_agg())
        .orderBy("period")
    )


def move_history_series(facts: DataFrame, move: str) -> DataFrame:
    """Return :func:`move_history` as a time series. Invalid periods sort last, with a null date."""
    return (
        move_history(facts, move)
        .select("period", period_to_month("period").alias("month"), "total_weight")
        .orderBy(F.asc_nulls_last("month"), "period")
    )


def move_histories(facts: DataFrame) -> DataFrame:
    """Return the entry count and total weight per move and period. Supports streaming input."""
    by_move = explode_attribute(facts, "moves").groupBy("move", "period")
    return by_move.agg(F.count("*").alias("n_entries"), total_weight_agg())


def totals_per_entity(facts: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return ``total_weight`` per ``entity``, ``attribute`` and ``name``."""

    def aggregate_totals(entries: DataFrame) -> DataFrame:
        return entries.groupBy("entity", "name").agg(total_weight_agg())

    return summarise_per_attribute(facts, attributes, aggregate_totals)


def top_attributes_per_entity(facts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` names by total weight for each entity and attribute."""
    totals = totals_per_entity(facts, list(ATTRIBUTES))
    ranked = top_n_per_group(totals, ["entity", "attribute"], weight_desc_order(), n)
    return ranked.select("entity", "attribute", "rank", "name", "total_weight")


def standard_builds(facts: DataFrame) -> DataFrame:
    """Return each entity's most common ability, item, spread and four moves per period.

    Only entries with a non-empty name and a positive weight count. Unfilled slots are null.
    """
    key = ["entity", "period"]

    def aggregate_totals(entries: DataFrame) -> DataFrame:
        return (
            entries.filter(is_valid_entry())
            .groupBy(*key, "name")
            .agg(total_weight_agg())
        )

    def pivot_slot(attribute: str, rank: int = 1) -> Column:
        is_slot = (F.col("attribute") == attribute) & (F.col("rank") == rank)
        return F.max(F.when(is_slot, F.col("name")))

    totals = summarise_per_attribute(
        facts, ["abilities", "items", "spreads", "moves"], aggregate_totals
    )
    ranked = top_n_per_group(
        totals, [*key, "attribute"], weight_desc_order(), MOVES_PER_BUILD
    )
    # Union in all keys so that an entity with no valid entries still gets a row.
    with_all_keys = ranked.unionByName(
        facts.select(*key).distinct(), allowMissingColumns=True
    )
    return with_all_keys.groupBy(*key).agg(
        pivot_slot("abilities").alias("ability"),
        pivot_slot("items").alias("item"),
        pivot_slot("spreads").alias("spread"),
        *(
            pivot_slot("moves", rank).alias(f"move_{rank}")
            for rank in range(1, MOVES_PER_BUILD + 1)
        ),
    )


def attribute_histories(facts: DataFrame) -> DataFrame:
    """Return weight, share and entity count per period for each move, item, ability and nature."""

    def aggregate_totals(entries: DataFrame) -> DataFrame:
        by_name = entries.filter(F.col("weight") > 0).groupBy("name", "period")
        return by_name.agg(
            total_weight_agg(), F.count_distinct("entity").alias("n_entities")
        )

    totals = materialize(
        summarise_per_attribute(
            facts, ["moves", "items", "abilities", "natures"], aggregate_totals
        )
    )
    enriched = with_group_total(
        totals, ["attribute", "period"], "total_weight", "of_period", spread_by="name"
    )
    share = (F.col("total_weight") / F.col("of_period")).alias("share")
    return enriched.select(
        "attribute", "name", "period", "total_weight", share, "n_entities"
    )


def spread_point_profile(facts: DataFrame) -> DataFrame:
    """Compute the weighted mean points in each of the six stats, per entity and nature."""
    spreads = (
        explode_attribute(facts, "spreads", keep=["entity"])
        .filter((F.col("weight") > 0) & is_well_formed_spread("spread"))
        .groupBy("entity", "spread")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("points", points_of_spread("spread"))
    )
    means = [
        (F.sum(F.get("points", stat) * F.col("weight")) / F.sum("weight")).alias(
            f"mean_{stat + 1}"
        )
        for stat in range(STATS_PER_SPREAD)
    ]
    by_nature = spreads.groupBy("entity", nature_of_spread("spread").alias("nature"))
    return by_nature.agg(total_weight_agg(), F.count("*").alias("n_spreads"), *means)
