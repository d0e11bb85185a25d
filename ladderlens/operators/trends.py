"""Month-over-month usage trends.

Each analysis first aggregates the facts to one row per entity and month. A window partitioned by
entity therefore holds at most one row per calendar month, so popular entities do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlens.functions.periods import (
    month_label,
    month_number,
    previous_period_value,
)
from ladderlens.functions.usage import round_for_comparison
from ladderlens.operators.joins import salted_join
from ladderlens.operators.ranking import ranking_order, top_n_per_group
from ladderlens.operators.selection import filter_valid_months
from ladderlens.operators.usage import mean_usage_pct, filter_monthly_ratios
from ladderlens.sources.scratch import materialize


def monthly_usage(facts: DataFrame) -> DataFrame:
    """Aggregate non-null ratios into ``usage_pct`` and ``n_ratios`` per entity and month."""
    return (
        filter_monthly_ratios(facts)
        .groupBy("entity", "period")
        .agg(mean_usage_pct(), F.count("*").alias("n_ratios"))
        .withColumn("month", month_number("period"))
    )


def previous_month_value(column: str) -> Column:
    """Return the entity's value of ``column`` in the previous calendar month, or null if absent."""
    return previous_period_value(column, "month", ["entity"])


def monthly_leaderboard(facts: DataFrame, n: int = 20) -> DataFrame:
    """Return each month's top ``n`` entities by usage, with their previous month's rank.

    The previous rank may exceed ``n``. It is computed for the top entities only, by counting the
    entities that ranked at or above them, which avoids a full sort of each month.
    """
    usage = materialize(
        monthly_usage(facts).withColumn("score", round_for_comparison("usage_pct"))
    )
    with_previous_score = usage.withColumn("past_score", previous_month_value("score"))
    top_entities = top_n_per_group(
        with_previous_score, ["month"], ranking_order("score", "entity"), n
    )

    previous_scores = top_entities.select(
        (F.col("month") - 1).alias("past_month"), "entity", "past_score"
    )
    all_scores = usage.select("month", "entity", "score").toDF(
        "past_month", "rival", "score"
    )
    ranks_at_or_above = (F.col("score") > F.col("past_score")) | (
        (F.col("score") == F.col("past_score")) & (F.col("rival") <= F.col("entity"))
    )
    previous_ranks = (
        salted_join(all_scores, previous_scores, ["past_month"], spread_by="rival")
        .groupBy((F.col("past_month") + 1).alias("month"), "entity")
        .agg(F.sum(ranks_at_or_above.cast("int")).cast("int").alias("previous_rank"))
    )
    return top_entities.join(previous_ranks, ["month", "entity"], "left").select(
        "period", "rank", "entity", "usage_pct", "previous_rank"
    )


def usage_movers(facts: DataFrame, n: int = 10) -> DataFrame:
    """Return each month's ``n`` largest usage increases and decreases, in percentage points."""
    change = round_for_comparison("change")
    usage_changes = (
        monthly_usage(facts)
        .withColumn("change", F.col("usage_pct") - previous_month_value("usage_pct"))
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
    magnitude_order = ranking_order(F.abs(change), "entity")
    top_movers = top_n_per_group(
        usage_changes, ["period", "direction"], magnitude_order, n
    )
    return top_movers.select(
        "period", "direction", "rank", "entity", "usage_pct", "change"
    )


def entity_lifespans(facts: DataFrame) -> DataFrame:
    """Return each entity's first and last period, month count, longest streak and peak usage."""
    entity_months = (
        filter_valid_months(facts)
        .groupBy("entity", "period")
        .agg(mean_usage_pct())
        .withColumn("month", month_number("period"))
    )
    # Gaps and islands: month minus row number is constant within a run of consecutive months.
    row_number = F.row_number().over(Window.partitionBy("entity").orderBy("month"))
    runs = entity_months.withColumn("run", F.col("month") - row_number).withColumn(
        "run_length", F.count("*").over(Window.partitionBy("entity", "run"))
    )
    peak_sort_key = F.struct(
        (-round_for_comparison("usage_pct")).alias("depth"), "period", "usage_pct"
    )
    peak = F.min(F.when(F.col("usage_pct").isNotNull(), peak_sort_key))
    return runs.groupBy("entity").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count("*").cast("int").alias("n_months"),
        F.max("run_length").cast("int").alias("longest_run"),
        peak["period"].alias("peak_period"),
        peak["usage_pct"].alias("peak_pct"),
    )


def diversity_and_shift(facts: DataFrame, n: int = 20) -> DataFrame:
    """Compute each month's entity diversity and its distribution shift from the previous month.

    An entity's share is its fraction of the month's uses. ``effective_entities`` is the inverse
    Simpson index of the shares, and ``shift`` is the total variation distance between two months.
    """
    usage_counts = materialize(
        filter_valid_months(facts)
        .filter(F.col("raw_count") > 0)
        .groupBy("entity", "period")
        .agg(F.sum("raw_count").alias("uses"))
        .withColumn("month", month_number("period"))
    )
    # With one row per month, this is small enough for a global window and a broadcast.
    monthly_totals = (
        usage_counts.groupBy("month")
        .agg(F.sum(F.col("uses").cast("double")).alias("all_uses"))
        .withColumn(
            "has_past", previous_period_value("all_uses", "month", []).isNotNull()
        )
    )
    share = F.col("share")
    shares = usage_counts.join(F.broadcast(monthly_totals), "month").withColumn(
        "share", F.col("uses") / F.col("all_uses")
    )
    top_n_shares = (
        top_n_per_group(shares, ["month"], ranking_order("share"), n)
        .groupBy("month")
        .agg(F.sum(share).alias(f"top_{n}_share"))
    )
    # Shares sum to 1 in both months, so total gains equal total losses. Summing the gains gives
    # half the L1 distance without needing rows for entities absent from the current month.
    gain = F.greatest(share - F.zeroifnull(previous_month_value("share")), F.lit(0.0))
    monthly_metrics = (
        shares.withColumn("gain", gain)
        .groupBy("month", "has_past")
        .agg(
            F.count("*").alias("n_entities"),
            (1 / F.sum(share * share)).alias("effective_entities"),
            F.when(F.col("has_past"), F.least(F.sum("gain"), F.lit(1.0))).alias(
                "shift"
            ),
        )
    )
    return monthly_metrics.join(top_n_shares, "month").select(
        month_label(F.col("month")).alias("period"),
        "n_entities",
        f"top_{n}_share",
        "effective_entities",
        "shift",
    )
