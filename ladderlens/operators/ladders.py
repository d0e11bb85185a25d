"""Usage statistics per ladder. The other rankings aggregate across ladders.

A ladder name combines a competition and a rating cutoff, as in ``open-1700``. Its snapshots count
only the teams of players rated at or above the cutoff.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.names import (
    strip_rating_cutoff,
    extract_rating_cutoff,
    ladder_from_filename,
)
from ladderlens.functions.periods import (
    quarter_label,
    quarter_number,
    previous_period_value,
    extract_year,
)
from ladderlens.functions.usage import round_for_comparison, implied_battles, usage_pct
from ladderlens.operators.joins import salted_join
from ladderlens.operators.ranking import top_n_per_group
from ladderlens.operators.selection import filter_valid_months
from ladderlens.operators.usage import (
    mean_usage_pct,
    usage_ranking_order,
    filter_monthly_ratios,
    deduplicate_snapshot_ratios,
)

# Minimum percentage of teams for each tier, in descending order. Anything lower is "rare".
TIER_THRESHOLDS = {"staple": 20.0, "common": 5.0, "niche": 1.0}


def ladder_leaderboard(facts: DataFrame, n: int = 20) -> DataFrame:
    """Return each ladder's top ``n`` entities by usage, with their usage across all ladders."""
    with_ratio = facts.filter(F.col("usage_ratio").isNotNull())
    overall_usage = (
        with_ratio.groupBy("entity").agg(mean_usage_pct()).toDF("entity", "overall_pct")
    )
    ladder = ladder_from_filename("source_file").alias("ladder")
    ladder_usage = with_ratio.groupBy(ladder, "entity").agg(mean_usage_pct())
    top_entities = top_n_per_group(ladder_usage, ["ladder"], usage_ranking_order(), n)
    return salted_join(
        top_entities, overall_usage, ["entity"], spread_by="ladder"
    ).select("ladder", "rank", "entity", "usage_pct", "overall_pct")


def ladder_activity(facts: DataFrame) -> DataFrame:
    """Count snapshots and battles per ladder and year. A null ladder or year marks a total row.

    Facts do not store battle counts, so each snapshot uses the maximum count implied by its usage
    ratios. ``n_counted`` is the number of snapshots for which a count could be derived.
    """
    snapshots = (
        filter_valid_months(facts)
        .groupBy("source_file", "period")
        .agg(F.round(F.max(implied_battles())).try_cast("bigint").alias("battles"))
        .withColumns(
            {
                "ladder": ladder_from_filename("source_file"),
                "year": extract_year("period"),
            }
        )
    )
    return snapshots.cube("ladder", "year").agg(
        F.count("*").alias("n_snapshots"),
        F.count("battles").alias("n_counted"),
        F.sum("battles").alias("n_battles"),
    )


def usage_tiers(facts: DataFrame) -> DataFrame:
    """Assign each entity a usage tier per ladder and quarter.

    ``usage_pct`` is the mean over all the ladder's snapshots in the quarter, with 0 for those that
    omit the entity. ``previous_tier`` shows promotions and demotions, and is null if the ladder did
    not list the entity in the previous quarter.
    """
    group_cols = {
        "ladder": ladder_from_filename("source_file"),
        "quarter": quarter_number("period"),
    }
    ratio_totals = (
        deduplicate_snapshot_ratios(facts)
        .withColumns(group_cols)
        .groupBy(*group_cols, "entity")
        .agg(F.sum("ratio").alias("ratio_sum"))
    )
    snapshot_counts = (
        _distinct_snapshots(facts).withColumns(group_cols).groupBy(*group_cols).count()
    )
    tiered = (
        salted_join(ratio_totals, snapshot_counts, list(group_cols), spread_by="entity")
        .withColumn("usage_pct", usage_pct(F.col("ratio_sum") / F.col("count")))
        .withColumn("tier", _usage_tier(round_for_comparison("usage_pct")))
        .withColumn(
            "previous_tier",
            previous_period_value("tier", "quarter", ["ladder", "entity"]),
        )
        .withColumn("quarter", quarter_label(F.col("quarter")))
    )
    return tiered.select(
        "ladder", "quarter", "entity", "usage_pct", "tier", "previous_tier"
    )


def usage_by_rating(facts: DataFrame) -> DataFrame:
    """Compare each entity's usage among top-rated players with its usage in the whole field.

    Each competition and month with multiple cutoffs yields one comparison, between the highest and
    lowest cutoff. ``top_pct`` and ``field_pct`` are an entity's means over the comparisons that
    list it on either side, with 0 for a side that omits it.
    """
    ladder = ladder_from_filename("source_file")
    cutoff = F.col("cutoff")
    ladder_cols = {
        "competition": strip_rating_cutoff(ladder),
        "cutoff": extract_rating_cutoff(ladder),
    }
    comparison_key = ["competition", "period"]
    cutoff_bounds = (
        _distinct_snapshots(facts)
        .withColumns(ladder_cols)
        .groupBy(*comparison_key)
        .agg(F.min(cutoff).alias("field"), F.max(cutoff).alias("top"))
        .filter(F.col("field") < F.col("top"))
    )

    def usage_pct_at_cutoff(bound_col: str) -> Column:
        ratio = F.avg(F.when(cutoff == F.col(bound_col), F.col("ratio")))
        return usage_pct(F.zeroifnull(ratio)).alias(f"{bound_col}_pct")

    ratios = deduplicate_snapshot_ratios(facts).withColumns(ladder_cols)
    comparisons = (
        salted_join(ratios, cutoff_bounds, comparison_key, spread_by="entity")
        .filter(cutoff.isin(F.col("field"), F.col("top")))
        .groupBy(*comparison_key, "entity")
        .agg(usage_pct_at_cutoff("field"), usage_pct_at_cutoff("top"))
    )
    return comparisons.groupBy("entity").agg(
        F.count("*").alias("n_comparisons"),
        F.avg("field_pct").alias("field_pct"),
        F.avg("top_pct").alias("top_pct"),
        (F.avg("top_pct") - F.avg("field_pct")).alias("difference"),
    )


def _distinct_snapshots(facts: DataFrame) -> DataFrame:
    return filter_monthly_ratios(facts).select("period", "source_file").distinct()


def _usage_tier(pct: Column) -> Column:
    tier_cases = (
        F.when(pct >= threshold, tier) for tier, threshold in TIER_THRESHOLDS.items()
    )
    return F.coalesce(*tier_cases, F.lit("rare"))
