"""Table profiling and summary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.maps import (
    all_weights,
    entry_count_columns,
    n_entries,
    array_sum,
)
from ladderlens.schemas import MAP_COLUMNS

MAP_SIZE_COLUMNS = [f"n_{name}" for name in MAP_COLUMNS]


def summarize_maps(facts: DataFrame) -> DataFrame:
    """Replace the six map columns with their sizes, overall ``n_entries`` and ``total_weight``."""
    # The array sum does not support codegen, so the map expressions go in an earlier projection.
    flattened = facts.select(
        "*", *entry_count_columns(), n_entries(), all_weights().alias("weights")
    )
    total_weight = array_sum(F.col("weights"), "double")
    return flattened.withColumn("total_weight", total_weight).drop(
        "weights", *MAP_COLUMNS
    )


def table_profile(facts: DataFrame) -> DataFrame:
    """Return each column's name, data type and non-null count in a single scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("non_null_rows"),
        )
        for name, data_type in facts.dtypes
    ]
    return facts.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def rows_per_period(facts: DataFrame) -> DataFrame:
    """Count the facts in each period, oldest first."""
    return facts.groupBy("period").agg(F.count("*").alias("n_rows")).orderBy("period")


def first_periods(facts: DataFrame, n: int = 20) -> DataFrame:
    """Return :func:`rows_per_period` for the ``n`` earliest periods."""
    return rows_per_period(facts).limit(n)


def distinct_entities(facts: DataFrame) -> DataFrame:
    """Return the exact count of distinct entity names."""
    return facts.agg(F.count_distinct("entity").alias("n_entities"))


def file_summaries(facts: DataFrame) -> DataFrame:
    """Return the row count, distinct entity count, total raw count and mean usage per file."""
    return facts.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("entity").alias("n_entities"),
        F.sum("raw_count").alias("total_count"),
        F.avg("usage_ratio").alias("mean_usage"),
    )
