"""Exploratory queries over the fact table: profiling, filtering and exploding map columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlens.functions import names, periods, usage
from ladderlens.operators import overview, selection
from ladderlens.plans import dataset, sql
from ladderlens.plans.dataset import ENTITY, MOVE, RANGE_END, RANGE_START
from ladderlens.schemas import FACT_SCHEMA
from ladderlens.sources.table import read_facts


def _condense_facts(facts: DataFrame) -> DataFrame:
    scalar_cols = [
        "entity",
        "period",
        "source_file",
        "raw_count",
        "usage_reported",
        "usage_ratio",
    ]
    return overview.summarize_maps(facts).select(
        *scalar_cols, "n_entries", "total_weight"
    )


def parquet_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all stored facts, with their maps reduced to an entry count and total weight."""
    return _condense_facts(read_facts(spark, dataset.facts_path(sf_dir)))


PARQUET_SCAN_SQL = f"""
SELECT entity, period, source_file, raw_count, usage_reported, usage_ratio,
       {sql.N_ENTRIES} AS n_entries, {sql.TOTAL_WEIGHT} AS total_weight
FROM usage_facts
"""


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored data type and non-null count of each column in the fact table."""
    return overview.table_profile(read_facts(spark, dataset.facts_path(sf_dir)))


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
               count({field.name}) AS non_null_rows FROM usage_facts"""
    for field in FACT_SCHEMA
)


def rows_per_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the facts in each period, to check what has been loaded."""
    return overview.rows_per_period(dataset.facts(spark, sf_dir))


ROWS_PER_PERIOD_SQL = (
    "SELECT period, count(*) AS n_rows FROM usage_facts GROUP BY 1 ORDER BY 1"
)


def first_periods(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """Count the facts in each of the ``n`` earliest periods."""
    return overview.first_periods(dataset.facts(spark, sf_dir), n)


FIRST_PERIODS_SQL = f"{ROWS_PER_PERIOD_SQL} LIMIT 20"


def distinct_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact count of distinct entities."""
    return overview.distinct_entities(dataset.facts(spark, sf_dir))


DISTINCT_ENTITIES_SQL = "SELECT count(DISTINCT entity) AS n_entities FROM usage_facts"


def filter_entity(spark: SparkSession, sf_dir: str, entity: str = ENTITY) -> DataFrame:
    """Return all facts for one entity."""
    return _condense_facts(
        selection.filter_by_entity(dataset.facts(spark, sf_dir), entity)
    )


FILTER_ENTITY_SQL = f"{PARQUET_SCAN_SQL} WHERE entity = '{ENTITY}'"


def filter_period_range(
    spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Return all facts within an inclusive period range."""
    return _condense_facts(
        selection.filter_by_period_range(dataset.facts(spark, sf_dir), start, end)
    )


FILTER_PERIOD_RANGE_SQL = f"{PARQUET_SCAN_SQL} WHERE {sql.IN_RANGE}"


def filter_move(spark: SparkSession, sf_dir: str, move: str = MOVE) -> DataFrame:
    """Return all map entries for one move."""
    return selection.get_move_entries(dataset.facts(spark, sf_dir), move)


FILTER_MOVE_SQL = f"SELECT period, name AS move, weight FROM {sql.ENTRIES_OF_MOVE}"


def unnest_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the item maps into rows of period, item and weight."""
    return selection.explode_attribute(dataset.facts(spark, sf_dir), "items")


UNNEST_ITEMS_SQL = f"SELECT period, name AS item, weight FROM {sql.entries('items')}"


def unnest_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the move maps into rows of period, move and weight."""
    return selection.explode_attribute(dataset.facts(spark, sf_dir), "moves")


UNNEST_MOVES_SQL = f"SELECT period, name AS move, weight FROM {sql.entries('moves')}"


def unnest_teammates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the teammate maps into rows of period, teammate and weight."""
    return selection.explode_attribute(dataset.facts(spark, sf_dir), "teammates")


UNNEST_TEAMMATES_SQL = (
    f"SELECT period, name AS teammate, weight FROM {sql.entries('teammates')}"
)


def unnest_spreads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the spread maps into rows of period, spread, nature and weight."""
    entries = selection.explode_attribute(dataset.facts(spark, sf_dir), "spreads")
    nature = names.nature_of_spread("spread").alias("nature")
    return entries.select("period", "spread", nature, "weight")


UNNEST_SPREADS_SQL = f"""
SELECT period, name AS spread, split_part(name, ':', 1) AS nature, weight
FROM {sql.entries("spreads")}
"""


def nature_of_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct spread key with its nature."""
    spreads = (
        selection.explode_attribute(dataset.facts(spark, sf_dir), "spreads")
        .select("spread")
        .distinct()
    )
    return spreads.withColumn("nature", names.nature_of_spread("spread"))


NATURE_OF_SPREAD_SQL = f"SELECT DISTINCT spread, nature FROM ({UNNEST_SPREADS_SQL})"


def usage_pct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each fact's uses per battle to a percentage of teams."""
    facts = dataset.facts(spark, sf_dir).select(
        "entity", "period", "source_file", "usage_ratio"
    )
    return facts.withColumn("usage_pct", usage.usage_pct(F.col("usage_ratio")))


USAGE_PCT_SQL = """
SELECT entity, period, source_file, usage_ratio, usage_ratio / 2 * 100 AS usage_pct FROM usage_facts
"""


def period_to_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct period with its ``month`` date, or null if it cannot be parsed."""
    distinct_periods = dataset.facts(spark, sf_dir).select("period").distinct()
    return distinct_periods.withColumn("month", periods.period_to_month("period"))


PERIOD_TO_MONTH_SQL = f"SELECT DISTINCT period, {sql.MONTH} AS month FROM usage_facts"
