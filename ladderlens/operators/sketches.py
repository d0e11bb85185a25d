"""Approximate aggregations that use mergeable sketches to avoid shuffling long-tailed data."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.periods import is_month
from ladderlens.sources.scratch import materialize_with_metrics

# 2**14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_distinct_builds(facts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct entities and spreads per period, per year and overall.

    A single scan builds HyperLogLog sketches per period, which are merged for the other levels.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first, because HLL sketches ignore empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, HLL_LOG_REGISTERS)

    entries = facts.select("period", "entity", F.posexplode_outer("spreads"))
    period_sketches = entries.groupBy("period").agg(
        F.count_if(F.zeroifnull("pos") == 0).alias("n_rows"),
        build_sketch("entity").alias("entities"),
        build_sketch("key").alias("spreads"),
    )
    rollup_aggs = [
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("entities")).alias("approx_entities"),
        F.hll_sketch_estimate(F.hll_union_agg("spreads")).alias("approx_spreads"),
    ]
    year = F.when(is_month("period"), F.substring("period", 1, 4))
    labels = F.create_map(F.lit("period"), "period", F.lit("year"), year)
    labelled = period_sketches.select(
        "*", F.explode(labels).alias("level", "label")
    ).dropna(subset="label")
    overall = period_sketches.agg(
        F.lit("all").alias("level"), F.lit("all").alias("label"), *rollup_aggs
    )
    return labelled.groupBy("level", "label").agg(*rollup_aggs).unionByName(overall)


def approx_usage_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each entity's usage ratios."""
    quantiles = F.percentile_approx("usage_ratio", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        facts.filter(F.col("usage_ratio").isNotNull())
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_values"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )


def approx_heavy_spreads(
    facts: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Find the heavy hitters: all spreads with at least ``min_share`` of the positive weight.

    Each task keeps a weighted Misra-Gries summary of ``1 / max_error`` counters, so rare spreads
    are never shuffled (Agarwal et al., "Mergeable Summaries", 2012). Shares are underestimated by
    at most ``max_error``, and no spread below ``min_share - max_error`` is reported.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    capacity = math.ceil(1 / max_error)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's counters, then its total weight in a row with a null spread."""
        schema = pa.schema({"spread": pa.string(), "weight": pa.float64()})
        counters, total_weight = schema.empty_table(), 0.0
        for batch in batches:
            entries = pa.table(batch["entries"].flatten().flatten(), schema=schema)
            entries = entries.filter(pc.greater(entries["weight"], 0))
            total_weight += pc.sum(entries["weight"], min_count=0).as_py()
            grouped = pa.concat_tables([counters, entries]).group_by(
                "spread", use_threads=False
            )
            sums = grouped.aggregate([("weight", "sum")])
            weights = sums["weight_sum"].to_numpy()
            if (excess := len(weights) - capacity) > 0:
                weights = (
                    weights - weights[weights.argpartition(excess - 1)[excess - 1]]
                )
            counters = pa.table([sums["spread"], weights], schema=schema).filter(
                weights > 0
            )
        yield from counters.to_batches()
        yield pa.record_batch([[None], [total_weight]], schema=schema)

    summaries = facts.select(F.map_entries("spreads").alias("entries")).mapInArrow(
        summarise_partition, "spread string, weight double"
    )
    spread_weights, metrics = materialize_with_metrics(
        summaries.groupBy("spread").agg(F.sum("weight").alias("weight")),
        whole=F.sum(F.when(F.col("spread").isNull(), F.col("weight"))),
    )
    share = F.try_divide("weight", F.lit(metrics["whole"] or 0.0))
    heavy_hitters = spread_weights.filter(
        F.col("spread").isNotNull() & (share >= min_share - max_error)
    )
    return heavy_hitters.select("spread", share.alias("approx_share"))
