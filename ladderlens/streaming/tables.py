"""Output tables maintained by the streaming jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ladderlens.operators.revisions import REVISION_ORDER
from ladderlens.schemas import FACT_SCHEMA, REVISION_SCHEMA
from ladderlens.sources.table import Table, hash_layout


def open_latest_facts(spark: SparkSession, path: str) -> Table:
    """Open the table of facts with their source revision's ``fetched_at`` and ``revision_id``."""
    revision_fields = [REVISION_SCHEMA[name] for name in REVISION_ORDER]
    return Table(spark, path, StructType([*FACT_SCHEMA.fields, *revision_fields]))


def open_usage_totals(spark: SparkSession, path: str) -> Table:
    """Open the usage totals table, which has one row per entity."""
    schema = StructType.fromDDL(
        "entity string, n_rows bigint, total_count bigint, mean_usage double, "
        "first_period string, last_period string"
    )
    return Table(spark, path, schema, hash_layout("entity"))


def open_move_histories(spark: SparkSession, path: str) -> Table:
    """Open the move history table, which has one row per move and period.

    The table is bucketed by period, so a late-arriving month affects only one bucket.
    """
    schema = StructType.fromDDL(
        "move string, period string, n_entries bigint, total_weight double"
    )
    return Table(spark, path, schema, hash_layout("period"))


def open_fetches_per_day(spark: SparkSession, path: str) -> Table:
    """Open the fetch metrics table, which has one row per day on which a revision was fetched."""
    schema = StructType.fromDDL(
        "fetch_day date, n_revisions bigint, n_entities bigint, n_unusable bigint, "
        "n_backfills bigint"
    )
    return Table(spark, path, schema, hash_layout("fetch_day"))
