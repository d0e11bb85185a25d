"""Usage aggregations per entity.

Unless stated otherwise, a mean is the arithmetic mean of the non-null ratios. It is not weighted
by battles, and snapshots that omit the entity are excluded rather than counted as 0.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlens.functions.periods import period_from_filename, period_to_month
from ladderlens.functions.usage import round_for_comparison, usage_pct
from ladderlens.operators.joins import with_group_total
from ladderlens.operators.ranking import ranking_order, top_n
from ladderlens.operators.selection import filter_valid_months, filter_by_period_range
from ladderlens.sources.scratch import materialize


def usage_ranking_order() -> list[Column]:
    """Return the sort order shared by all ``usage_pct`` rankings."""
    return ranking_order(round_for_comparison("usage_pct"), "entity")


def mean_usage_pct() -> Column:
    """Return the aggregate expression for the mean ``usage_pct`` of a group of facts."""
    return usage_pct(F.avg("usage_ratio")).alias("usage_pct")


def ratio_sums() -> list[Column]:
    """Return the partial aggregates that :func:`pooled_usage_pct` combines across groups."""
    return [
        F.sum("usage_ratio").alias("ratio_sum"),
        F.count("usage_ratio").alias("n_ratios"),
    ]


def pooled_usage_pct() -> Column:
    """Combine the partial aggregates from :func:`ratio_sums` into a mean usage percentage."""
    return usage_pct(F.try_divide(F.sum("ratio_sum"), F.sum("n_ratios")))


def mean_usage(
    facts: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Return each entity's mean uses per battle, in descending order."""
    by_entity = filter_by_period_range(facts, start, end).groupBy("entity")
    means = by_entity.agg(F.avg("usage_ratio").alias("mean_usage"))
    return means.orderBy(*ranking_order("mean_usage", "entity"))


def total_usage(
    facts: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Return each entity's total usage count, in descending order."""
    by_entity = filter_by_period_range(facts, start, end).groupBy("entity")
    totals = by_entity.agg(F.sum("raw_count").alias("total_count"))
    return totals.orderBy(*ranking_order("total_count", "entity"))


def usage_totals(facts: DataFrame) -> DataFrame:
    """Return row count, total uses, mean usage and period range per entity. Supports streaming."""
    return facts.groupBy("entity").agg(
        F.count("*").alias("n_rows"),
        F.sum("raw_count").alias("total_count"),
        F.avg("usage_ratio").alias("mean_usage"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def top_usage_pct(
    facts: DataFrame, n: int = 20, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Return the top ``n`` entities by the percentage of teams that use them."""
    means = (
        filter_by_period_range(facts, start, end)
        .groupBy("entity")
        .agg(mean_usage_pct())
    )
    return top_n(means, usage_ranking_order(), n)


def usage_trend(
    facts: DataFrame,
    entities: Iterable[str],
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compute ``usage_pct`` per period for the given entities in one scan. Gaps are not filled."""
    filtered_facts = filter_by_period_range(facts, start, end).filter(
        F.col("entity").isin(list(entities))
    )
    return (
        filtered_facts.groupBy("entity", "period")
        .agg(mean_usage_pct())
        .select(
            "entity", "period", period_to_month("period").alias("month"), "usage_pct"
        )
        .orderBy("entity", F.asc_nulls_last("month"), "period")
    )


def filter_monthly_ratios(facts: DataFrame) -> DataFrame:
    """Return the facts with a non-null usage ratio and a period that is a valid month."""
    return filter_valid_months(facts).filter(F.col("usage_ratio").isNotNull())


def deduplicate_snapshot_ratios(facts: DataFrame) -> DataFrame:
    """Return one ``ratio`` per entity and monthly snapshot, averaging over duplicate loads."""
    by_entity_snapshot = filter_monthly_ratios(facts).groupBy(
        "entity", "period", "source_file"
    )
    return by_entity_snapshot.agg(F.avg("usage_ratio").alias("ratio"))


def mean_usage_with_absences(facts: DataFrame) -> DataFrame:
    """Average each entity's usage over snapshots that list it, and over all since its first period.

    ``mean_present`` overstates entities that appear rarely but with high usage. ``mean_overall``
    corrects for this by counting snapshots that omit the entity as 0. Duplicate loads count once.
    """
    by_entity = deduplicate_snapshot_ratios(facts).groupBy("entity")
    entity_totals = by_entity.agg(
        F.min("period").alias("first_period"),
        F.count("*").alias("n_present"),
        F.sum("ratio").alias("ratio_sum"),
    )
    # With one row per month, this is small enough for a global window and a broadcast.
    snapshot_counts = (
        filter_monthly_ratios(facts)
        .groupBy(F.col("period").alias("first_period"))
        .agg(F.count_distinct("source_file").alias("in_month"))
        .withColumn(
            "n_snapshots",
            F.sum("in_month").over(Window.orderBy(F.desc("first_period"))),
        )
    )
    return entity_totals.join(F.broadcast(snapshot_counts), "first_period").select(
        "entity",
        "first_period",
        "n_present",
        "n_snapshots",
        (F.col("ratio_sum") / F.col("n_present")).alias("mean_present"),
        (F.col("ratio_sum") / F.col("n_snapshots")).alias("mean_overall"),
    )


def battle_weighted_usage(documents: DataFrame) -> DataFrame:
    """Compute each entity's share of all teams per period, weighting ladders by battle count.

    Takes documents as input, because facts do not store the battle count.
    """
    entries = documents.filter(F.col("info.battles") > 0).select(
        period_from_filename("source_file").alias("period"),
        "info.battles",
        F.posexplode("data").alias("position", "entity", "stats"),
    )
    # Count a document's battles on its first entry only, so one JSON scan yields both sums.
    sums = entries.groupBy("period", "entity").agg(
        F.sum("stats.raw_count").alias("total_count"),
        F.sum(F.when(F.col("position") == 0, F.col("battles"))).alias("battles"),
    )
    totals = with_group_total(
        materialize(sums), ["period"], "battles", "total_battles", spread_by="entity"
    )
    return totals.filter(F.col("total_count").isNotNull()).select(
        "period",
        "entity",
        "total_count",
        "total_battles",
        usage_pct(F.col("total_count") / F.col("total_battles")).alias("usage_pct"),
    )
