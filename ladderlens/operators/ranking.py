"""Ordering, row numbering and top-N helpers that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlens.sources.scratch import materialize

Order = Sequence[Column | str]


def ranking_order(measure: Column | str, *tie_breakers: str) -> list[Column]:
    """Return the standard sort order: measure descending, nulls last, ties in code point order."""
    return [F.desc_nulls_last(measure), *(F.asc(name) for name in tie_breakers)]


def argmax(column: str, measure: Column | str) -> Column:
    """Aggregate to the ``column`` value with the highest measure, breaking ties by code point."""
    return F.min(F.struct(F.negative(measure), column))[column]


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``rank``. Each task emits at most ``n``."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(max(n, 0)).select(rank.alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Up to the window group limit threshold, Spark limits each group to ``n`` rows per task before
    the shuffle. Above it, Spark would send each whole group to a single task, so rows are numbered
    across range partitions instead.
    """
    if n <= window_group_limit_threshold(df.sparkSession):
        window = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= n
        )
    top_rows = with_row_number(df, group_cols, order, "rank").filter(F.col("rank") <= n)
    return top_rows.withColumn("rank", F.col("rank").cast("int"))


def window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest per-group rank limit that Spark pushes below the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return with_running_total(df, group_cols, order, F.lit(1), output_col)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row.

    Rows are range-partitioned evenly, so a large group spans many partitions. Each partition is
    summed independently, then offset by the group's total in earlier partitions. The partitions
    are materialized because their boundaries come from sampling. Group columns must not be null.
    """
    repartitioned = df.repartitionByRange(*group_cols, *order)
    materialized = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offset_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        materialized.groupBy(*group_cols, "_slice")
        .agg(F.sum(value).alias("_total"))
        .select(
            *group_cols,
            "_slice",
            F.zeroifnull(F.sum("_total").over(offset_window)).alias("_offset")
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.col("_offset") + F.sum(value).over(running_window)
    return materialized.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, total.alias(output_col)
    )
