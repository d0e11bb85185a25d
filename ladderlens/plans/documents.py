"""Queries for each step of the snapshot-to-fact transformation, and analyses of raw snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlens.functions import periods
from ladderlens.functions.maps import entry_count_columns
from ladderlens.operators import documents, inspection, revisions, usage
from ladderlens.operators.overview import MAP_SIZE_COLUMNS, summarize_maps
from ladderlens.plans import dataset, sql
from ladderlens.schemas import ENTITY_FIELDS
from ladderlens.sources.snapshots import read_documents


def _read_document_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the archived documents, parsing only ``raw_count`` from the entity statistics."""
    return read_documents(dataset.read_snapshots(spark, sf_dir), ["raw_count"])


def period_from_filename(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the period from each snapshot's filename."""
    period = periods.period_from_filename("source_file").alias("period")
    return dataset.read_snapshots(spark, sf_dir).select("source_file", period)


PERIOD_FROM_FILENAME_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS}
SELECT source_file, {sql.PERIOD_OF_FILE} AS period FROM files
"""


def explode_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per snapshot and entity, flagging whether the entity has statistics."""
    entities = documents.explode_entities(_read_document_counts(spark, sf_dir))
    return entities.select(
        "source_file", "entity", F.col("stats").isNotNull().alias("has_stats")
    )


EXPLODE_ENTITIES_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS}
SELECT source_file, entity, coalesce(json_type(stats) = 'OBJECT', false) AS has_stats FROM listed
"""


def battle_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every listed entity with the number of battles in its own document's header."""
    entities = documents.explode_entities(_read_document_counts(spark, sf_dir))
    return entities.select("source_file", "entity", "battles")


BATTLE_TOTALS_SQL = (
    f"WITH {sql.DECODED_SNAPSHOTS} SELECT source_file, entity, battles FROM listed"
)


def flatten_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each loadable entity's published statistics into the library's column names."""
    facts = documents.to_facts(read_documents(dataset.read_snapshots(spark, sf_dir)))
    columns = [
        "entity",
        "raw_count",
        "usage_reported",
        *MAP_SIZE_COLUMNS,
        "total_weight",
    ]
    return summarize_maps(facts).select(*columns)


FLATTEN_STATS_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS}
SELECT entity, raw_count, usage_reported, {sql.MAP_SIZES}, {sql.TOTAL_WEIGHT} AS total_weight
FROM loaded_facts
"""


def usage_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each loadable entity's uses per battle, along with ``raw_count`` and ``battles``."""
    facts = documents.to_facts(_read_document_counts(spark, sf_dir), keep=["battles"])
    return facts.select("source_file", "entity", "raw_count", "battles", "usage_ratio")


USAGE_RATIO_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS}
SELECT source_file, entity, raw_count, battles, usage_ratio FROM loaded_facts
"""


def source_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source file and period of each loadable fact."""
    facts = documents.to_facts(_read_document_counts(spark, sf_dir))
    return facts.select("entity", "period", "source_file")


SOURCE_LINEAGE_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS}
SELECT entity, period, source_file FROM loaded_facts
"""


def flatten_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten every record in the revision feed into facts."""
    facts = documents.to_facts(
        dataset.read_revisions(spark, sf_dir), keep=["revision_id", "battles"]
    )
    id_cols = ["revision_id", "source_file", "period", "entity"]
    metric_cols = ["battles", "raw_count", "usage_reported", "usage_ratio"]
    return facts.select(*id_cols, *metric_cols, *entry_count_columns())


FLATTEN_SNAPSHOTS_SQL = f"""
SELECT revision_id, source_file, period, entity, battles, raw_count, usage_reported, usage_ratio,
       {sql.MAP_SIZES}
FROM {sql.facts_from_revisions("snapshot_revisions")}
"""


def snapshot_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift by listing all entity fields in the snapshots, declared or not."""
    return inspection.field_drift(dataset.read_snapshots(spark, sf_dir))


SNAPSHOT_FIELD_DRIFT_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS},
objects AS (
    SELECT source_file, unnest(document -> '$.data.*') AS stats FROM decoded),
fields AS (
    SELECT source_file, {sql.PERIOD_OF_FILE} AS period, unnest(json_keys(stats)) AS field_name
    FROM objects)
SELECT field_name, declared_as, count(*) AS n_entries, count(DISTINCT source_file) AS n_files,
       min(period) AS first_period, max(period) AS last_period
FROM fields LEFT JOIN (SELECT unnest({list(ENTITY_FIELDS.values())}) AS declared_as)
    ON lower(field_name) = lower(declared_as) AND strlen(field_name) = strlen(declared_as)
GROUP BY ALL
"""


def battle_weighted_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each entity's share of all teams per period, weighting ladders by battle count."""
    return usage.battle_weighted_usage(_read_document_counts(spark, sf_dir))


BATTLE_WEIGHTED_USAGE_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS},
counts AS (
    SELECT period, entity, sum(raw_count)::BIGINT AS total_count
    FROM listed WHERE battles > 0 AND raw_count IS NOT NULL GROUP BY ALL),
played AS (
    SELECT {sql.PERIOD_OF_FILE} AS period, sum(battles)::BIGINT AS total_battles
    FROM decoded WHERE battles > 0 AND cardinality(data) > 0 GROUP BY ALL)
SELECT period, entity, total_count, total_battles,
       total_count / total_battles / 2 * 100 AS usage_pct
FROM counts JOIN played USING (period)
"""


def revision_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the entities that were added, removed or changed count in each snapshot revision."""
    return revisions.revision_changes(dataset.read_revisions(spark, sf_dir))


REVISION_CHANGES_SQL = f"""
WITH usable AS (
    SELECT DISTINCT ON (revision_id) * FROM snapshot_revisions WHERE {sql.IS_USABLE}),
steps AS (
    SELECT *, lag(revision_id) OVER history AS previous_id, lag(data) OVER history AS earlier
    FROM usable WINDOW history AS (PARTITION BY source_file ORDER BY fetched_at, revision_id)),
compared AS (
    SELECT *, unnest(list_distinct(map_keys(data) || map_keys(earlier))) AS entity
    FROM steps WHERE previous_id IS NOT NULL)
SELECT revision_id, previous_id, source_file, entity,
       CASE WHEN NOT map_contains(earlier, entity) THEN 'added'
            WHEN NOT map_contains(data, entity) THEN 'removed'
            WHEN earlier[entity].raw_count IS DISTINCT FROM data[entity].raw_count
                THEN 'recounted' END AS change,
       earlier[entity].raw_count AS old_count, data[entity].raw_count AS new_count
FROM compared WHERE change IS NOT NULL
"""
