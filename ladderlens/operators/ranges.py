"""Rank entities by usage over many period ranges, using only equi-joins.

Periods are indexed in lexicographic order, which turns each range into an integer interval. Usage
is pre-aggregated into aligned (dyadic) blocks of 1, 2, 4... periods, and any interval is the union
of a few such blocks. Summing blocks avoids the precision loss of subtracting running totals.

Candidates are pruned before an interval's usage is computed. The top entities of its blocks give a
lower bound on the usage needed to rank. A pooled mean never exceeds the largest block mean, so only
entities that reach this threshold in at least one block can appear in the ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.usage import GREATEST_MAGNITUDE, log2_bucket
from ladderlens.operators.joins import Lookup, salted_join
from ladderlens.operators.questions import top_n_per_request, rank_to_depth
from ladderlens.operators.ranking import (
    window_group_limit_threshold,
    with_running_total,
    top_n_per_group,
)
from ladderlens.operators.usage import usage_ranking_order, pooled_usage_pct, ratio_sums
from ladderlens.session import parallelism
from ladderlens.sources.scratch import materialize, materialize_with_metrics

# Tie-break order for equal labels, which makes both range bounds inclusive.
_START, _PERIOD, _END = 0, 1, 2

_INTERVAL_COLUMNS = ["low", "high"]
_BLOCK_COLUMNS = ["level", "block"]
# Safety margin that lowers each threshold by far more than rounding and ties can raise it.
_THRESHOLD_MARGIN = 1e-6


def rank_in_ranges(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's ``top_n`` entities from ``start_period`` to ``end_period``.

    A null bound leaves that end of the range unbounded.
    """
    period_sums = materialize(facts.groupBy("entity", "period").agg(*ratio_sums()))
    labels, metrics = materialize_with_metrics(
        _cumulative_period_counts(period_sums, requests), periods=F.max("counted")
    )
    n_periods = metrics["periods"] or 0
    resolved_requests = materialize(
        _resolve_request_intervals(requests, labels, n_periods)
    )

    levels = F.explode(F.sequence(F.lit(0), F.lit(max(n_periods, 1).bit_length() - 1)))
    period_indexes = labels.filter(F.col("role") == _PERIOD).select(
        F.col("label").alias("period"), (F.col("counted") - 1).alias("number")
    )
    # Each entity has one row per period. Partitioning by entity avoids a second shuffle for blocks.
    blocks = materialize(
        salted_join(period_sums, period_indexes, ["period"], spread_by="entity")
        .repartition(parallelism(facts.sparkSession), "entity")
        .withColumn("level", levels)
        .groupBy("entity", "level", F.expr("shiftright(number, level)").alias("block"))
        .agg(
            F.sum("ratio_sum").alias("ratio_sum"),
            F.sum("n_ratios").alias("n_ratios"),
            pooled_usage_pct().alias("usage_pct"),
        )
    )
    intervals = resolved_requests.groupBy(*_INTERVAL_COLUMNS).agg(
        F.max("top_n").alias("depth")
    )

    def split_into_blocks(df: DataFrame) -> DataFrame:
        return _decompose_intervals(df.withColumn("level", levels))

    def aggregate_usage(entities: DataFrame) -> DataFrame:
        key = [*_INTERVAL_COLUMNS, "depth", "entity"]
        block_sums = split_into_blocks(entities.select(*key).distinct()).join(
            blocks, [*_BLOCK_COLUMNS, "entity"]
        )
        return block_sums.groupBy(*key).agg(pooled_usage_pct().alias("usage_pct"))

    thresholds = _usage_thresholds(
        aggregate_usage(_top_entities_per_block(blocks, split_into_blocks(intervals)))
    )
    candidates = _candidate_entities(
        blocks, split_into_blocks(intervals.join(thresholds, _INTERVAL_COLUMNS, "left"))
    )
    ranked = rank_to_depth(
        aggregate_usage(candidates), _INTERVAL_COLUMNS, usage_ranking_order()
    )
    return top_n_per_request(resolved_requests, ranked, _INTERVAL_COLUMNS)


def _top_entities_per_block(blocks: DataFrame, interval_blocks: DataFrame) -> DataFrame:
    """Return each block's top ``depth`` entities, skipping depths above the window group limit."""
    max_depth = window_group_limit_threshold(blocks.sparkSession)
    top_entities = top_n_per_group(
        blocks, _BLOCK_COLUMNS, usage_ranking_order(), max_depth
    )
    request_cols = {
        "top_n": F.col("depth"),
        "request_id": F.xxhash64(*_INTERVAL_COLUMNS),
    }
    block_requests = interval_blocks.filter(F.col("depth") <= max_depth).withColumns(
        request_cols
    )
    return top_n_per_request(block_requests, top_entities, _BLOCK_COLUMNS)


def _usage_thresholds(usage: DataFrame) -> DataFrame:
    """Return a pruning threshold per interval, just below the usage at rank ``depth``."""
    max_depth = window_group_limit_threshold(usage.sparkSession)
    last_ranked = top_n_per_group(
        usage, _INTERVAL_COLUMNS, usage_ranking_order(), max_depth
    ).filter("rank = depth")
    threshold = F.col("usage_pct") - _THRESHOLD_MARGIN * (1 + F.abs("usage_pct"))
    return last_ranked.select(*_INTERVAL_COLUMNS, threshold.alias("floor"))


def _candidate_entities(blocks: DataFrame, interval_blocks: DataFrame) -> DataFrame:
    """Keep entities that reach an interval's threshold in any of its blocks, or all if it is null."""
    threshold = F.col("floor")
    usage = F.col("usage_pct")
    eligible_buckets = F.explode(
        F.sequence(log2_bucket(threshold), F.lit(GREATEST_MAGNITUDE))
    )
    bucket_lookup = Lookup(interval_blocks.withColumn("magnitude", eligible_buckets))
    blocks = blocks.withColumn("magnitude", log2_bucket(usage))
    joined = bucket_lookup.join_to(
        blocks, [*_BLOCK_COLUMNS, "magnitude"], spread_by="entity"
    )
    return joined.filter(threshold.isNull() | (usage >= threshold))


def _cumulative_period_counts(period_sums: DataFrame, requests: DataFrame) -> DataFrame:
    """Sort periods and range bounds together and compute a running count of the periods."""

    def select_labels(df: DataFrame, column: str, role: int) -> DataFrame:
        return df.select(F.col(column).alias("label"), F.lit(role).alias("role"))

    all_labels = (
        select_labels(period_sums, "period", _PERIOD)
        .union(select_labels(requests, "start_period", _START))
        .union(select_labels(requests, "end_period", _END))
        .dropna()
        .distinct()
    )
    is_period = (F.col("role") == _PERIOD).cast("int")
    return with_running_total(all_labels, [], ["label", "role"], is_period, "counted")


def _resolve_request_intervals(
    requests: DataFrame, labels: DataFrame, n_periods: int
) -> DataFrame:
    for bound_col, role, index_col in (
        ("start_period", _START, "low"),
        ("end_period", _END, "high"),
    ):
        bound_indexes = labels.filter(F.col("role") == role).select(
            F.col("label").alias(bound_col), F.col("counted").alias(index_col)
        )
        requests = salted_join(
            requests, bound_indexes, [bound_col], "left", spread_by="request_id"
        )
    return requests.fillna({"low": 0, "high": n_periods}).filter(
        F.col("low") < F.col("high")
    )


def _decompose_intervals(intervals: DataFrame) -> DataFrame:
    """Return the blocks at each ``level`` that fit in the interval but whose parent does not.

    These are the first contained block if it is a right child, and the last if it is a left child.
    """
    first = F.expr("shiftright(low - 1, level) + 1")
    last = F.expr("shiftright(high, level) - 1")
    edge_blocks = F.array_compact(
        F.array(F.when(first % 2 == 1, first), F.when(last % 2 == 0, last))
    )
    return intervals.filter(first <= last).withColumn("block", F.explode(edge_blocks))
