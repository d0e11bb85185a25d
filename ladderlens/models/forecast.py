"""One-month-ahead usage forecasting for each entity."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.operators.trends import monthly_usage
from ladderlens.sources.scratch import materialize_with_metrics

FAST_DECAY = 0.5
SLOW_DECAY = 0.9

_DECAYS = {"fast": FAST_DECAY, "slow": SLOW_DECAY}
_HISTORY_TYPE = """array<struct<
    month: bigint, pct: double,
    fast: struct<total: double, evidence: double>,
    slow: struct<total: double, evidence: double>>>"""


def forecast_usage(
    facts: DataFrame, test_from: str, robust_from: float = 100.0
) -> DataFrame:
    """Train on the months before ``test_from`` and forecast each later month from its history.

    Monthly means are noisy, especially when based on few snapshots. A linear regression learns how
    far to adjust last month's value towards short- and long-term moving averages, and how to
    discount small samples. With no training examples, the forecast is last month's value.

    Outliers are down-weighted rather than dropped. If an example's percentages exceed
    ``robust_from``, as they may in a corrupt file, its error is scaled relative to them, so it has
    no more influence than a large valid example.

    Returns ``previous_pct``, ``actual_pct`` and ``predicted_pct`` per entity and test period.
    """
    features = _feature_columns()
    is_train = F.col("period") < test_from
    dataset, metrics = materialize_with_metrics(
        _with_history(monthly_usage(facts)).withColumns(features).drop("past"),
        n_examples=F.count_if(is_train),
    )
    dataset = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        dataset
    )
    test_df = dataset.filter(~is_train)
    if metrics["n_examples"]:
        scale = F.greatest(F.lit(robust_from), *map(F.abs, ["usage_pct", *features]))
        train_df = dataset.filter(is_train).withColumns(
            {
                "label": F.col("usage_pct") - F.col("level"),
                "weight": (robust_from / scale) ** 2,
            }
        )
        estimator = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
        test_df = estimator.fit(train_df).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    return test_df.select(
        "entity",
        "period",
        "previous_pct",
        F.col("usage_pct").alias("actual_pct"),
        F.greatest(F.col("level") + F.col("prediction"), F.lit(0.0)).alias(
            "predicted_pct"
        ),
    )


def _with_history(usage: DataFrame) -> DataFrame:
    """Add the entity's state as of the previous month as ``past``, dropping rows without one.

    Each entity has at most one row per calendar month, and its series is processed in one pass.
    """
    month = F.struct("month", "period", "usage_pct", "n_ratios")
    series = usage.groupBy("entity").agg(
        F.sort_array(F.collect_list(month)).alias("now")
    )
    history = F.aggregate(
        "now", F.array(F.lit(None)).cast(_HISTORY_TYPE), _append_decayed_usage
    )
    return (
        series.select(
            "entity", F.inline(F.arrays_zip("now", history)).alias("now", "past")
        )
        .filter(F.col("past.month") == F.col("now.month") - 1)
        .select("entity", "now.period", "now.usage_pct", "past")
        .withColumn("previous_pct", F.col("past.pct"))
    )


def _append_decayed_usage(memories: Column, now: Column) -> Column:
    """Append the state for month ``now``: exponentially decayed usage, weighted by sample count."""
    previous = F.element_at(memories, -1)

    def decayed_sums(rate: str) -> Column:
        decay = F.pow(_DECAYS[rate], now["month"] - previous["month"])
        added = {
            "total": now["usage_pct"] * now["n_ratios"],
            "evidence": now["n_ratios"],
        }
        decayed = {name: F.zeroifnull(decay * previous[rate][name]) for name in added}
        return F.struct(
            *((decayed[name] + added[name]).alias(name) for name in added)
        ).alias(rate)

    state = F.struct(now["month"], now["usage_pct"], *map(decayed_sums, _DECAYS))
    return F.concat(memories, F.array(state).cast(_HISTORY_TYPE))


def _feature_columns() -> dict[str, Column]:
    def moving_average(rate: str) -> Column:
        return F.col(f"past.{rate}.total") / F.col(f"past.{rate}.evidence")

    level = F.col("previous_pct")
    sparsity = 1 / (1 + F.col("past.fast.evidence"))
    return {
        "level": level,
        "to_short_average": moving_average("fast") - level,
        "to_long_average": moving_average("slow") - level,
        "thinness": sparsity,
        "thin_level": sparsity * level,
    }
