"""Snapshot ingestion from the archive or from files in the restored download folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlens.jobs import load, report
from ladderlens.operators.attributes import REPORTED_ATTRIBUTES
from ladderlens.operators.documents import to_facts
from ladderlens.operators.inspection import document_summaries
from ladderlens.operators.overview import (
    MAP_SIZE_COLUMNS,
    summarize_maps,
    file_summaries,
)
from ladderlens.plans import dataset, sql
from ladderlens.plans.dataset import ENTITY
from ladderlens.schemas import STAT_COLUMNS
from ladderlens.sources.archive import restore_folder
from ladderlens.sources.folder import read_folder
from ladderlens.sources.scratch import create_scratch_folder
from ladderlens.sources.snapshots import read_documents
from ladderlens.sources.table import read_facts

SINGLE_SNAPSHOT = "2025-10_open-0.json"
FIRST_PART_END = "2019-12"


def _condense_loaded_facts(facts: DataFrame) -> DataFrame:
    scalar_cols = [
        "source_file",
        "period",
        "entity",
        "raw_count",
        "usage_reported",
        "usage_ratio",
    ]
    return summarize_maps(facts).select(*scalar_cols, *MAP_SIZE_COLUMNS, "total_weight")


def snapshot_json_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each JSON document in the download folder before ingestion."""
    return document_summaries(
        read_folder(spark, dataset.restore_download_folder(spark, sf_dir))
    )


SNAPSHOT_JSON_SCAN_SQL = f"""
WITH {sql.decoded_snapshots(array_test="true")}
SELECT source_file, battles, cardinality(data)::INT AS n_entities, {sql.DOCUMENT_TOTALS}
FROM decoded
UNION ALL BY NAME
SELECT source_file FROM files ANTI JOIN valid_files USING (source_file)
WHERE NOT regexp_full_match(content, '[ \t\r\n]*')
"""


def ingest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's ingestion status so that invalid files do not fail silently."""
    return load.folder_status(spark, dataset.restore_download_folder(spark, sf_dir))


_MISTYPED_STAT = " OR ".join(
    f"json_type({sql.stat_json(column)}) <> 'NULL' AND {column} IS NULL"
    for column in STAT_COLUMNS
)

INGEST_STATUS_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS},
headers AS (
    SELECT source_file, sum(cardinality(data)) AS n_listed,
           sum(cardinality(data)) FILTER (battles IS DISTINCT FROM 0) AS n_loaded,
           bool_or(battles = 0) AS has_zero, bool_or(battles IS NULL) AS lacks_header,
           bool_or(json_type(document -> '$.info') NOT IN ('OBJECT', 'NULL')
                   OR json_type({sql.BATTLES_JSON}) <> 'NULL' AND battles IS NULL
                   OR json_type(document -> '$.data') <> 'NULL' AND data IS NULL) AS is_mistyped
    FROM decoded GROUP BY ALL)
SELECT source_file,
       CASE WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
            WHEN source_file NOT IN (SELECT source_file FROM valid_files) THEN 'corrupt'
            WHEN coalesce(n_listed, 0) = 0 THEN 'no_data'
            WHEN has_zero THEN 'zero_battles'
            WHEN NOT {sql.is_month(sql.PERIOD_OF_FILE)} THEN 'bad_period'
            WHEN is_mistyped
              OR source_file IN (SELECT source_file FROM listed WHERE {_MISTYPED_STAT})
                THEN 'partial'
            WHEN lacks_header THEN 'no_header'
            ELSE 'ok' END AS status,
       coalesce(n_loaded, 0)::BIGINT AS n_rows
FROM files LEFT JOIN headers USING (source_file)
"""


def empty_snapshot_skip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files skipped for producing no fact rows, with the reason for each."""
    return ingest_status(spark, sf_dir).filter(F.col("n_rows") == 0).drop("n_rows")


EMPTY_SNAPSHOT_SKIP_SQL = (
    f"SELECT source_file, status FROM ({INGEST_STATUS_SQL}) WHERE n_rows = 0"
)


def batch_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the folder load, returning the facts without writing them."""
    files = read_folder(spark, dataset.restore_download_folder(spark, sf_dir))
    return _condense_loaded_facts(to_facts(read_documents(files)))


BATCH_INGEST_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS}
SELECT source_file, period, entity, raw_count, usage_reported, usage_ratio, {sql.MAP_SIZES},
       {sql.TOTAL_WEIGHT} AS total_weight
FROM loaded_facts
"""


def ingest_snapshot_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the folder into an empty table, and read the table back."""
    table_path = dataset.empty_table(spark)
    load.load_folder(spark, dataset.restore_download_folder(spark, sf_dir), table_path)
    return _condense_loaded_facts(read_facts(spark, table_path))


INGEST_SNAPSHOT_FOLDER_SQL = BATCH_INGEST_SQL


def ingest_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the archive into an empty table without a directory listing, and read the table back."""
    table_path = dataset.empty_table(spark)
    load.load_archive(dataset.read_archive(spark, sf_dir), table_path)
    return _condense_loaded_facts(read_facts(spark, table_path))


INGEST_ARCHIVE_SQL = BATCH_INGEST_SQL


def ingest_single_snapshot(
    spark: SparkSession, sf_dir: str, name: str = SINGLE_SNAPSHOT
) -> DataFrame:
    """Load one snapshot file, if it exists, into an empty table, and read the table back."""
    folder = create_scratch_folder(spark, "downloads")
    table_path = dataset.empty_table(spark)
    if restore_folder(
        dataset.read_archive(spark, sf_dir).filter(F.col("path") == name), folder
    ):
        load.load_file(spark, f"{folder}/{name}", table_path)
    return _condense_loaded_facts(read_facts(spark, table_path))


INGEST_SINGLE_SNAPSHOT_SQL = (
    f"{BATCH_INGEST_SQL} WHERE source_file = '{SINGLE_SNAPSHOT}'"
)


def append_to_fact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the folder's snapshots to a copy of the fact table, and summarise it by file."""
    table_path = dataset.create_working_copy(spark, sf_dir)
    load.load_folder(spark, dataset.restore_download_folder(spark, sf_dir), table_path)
    return file_summaries(read_facts(spark, table_path))


APPEND_TO_FACT_TABLE_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS}
SELECT {sql.FILE_SUMMARY}
FROM (FROM usage_facts UNION ALL BY NAME FROM loaded_facts) GROUP BY ALL
"""


def ingest_resume_skip_loaded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally load new files into a copy of the fact table, and summarise it by file.

    The load runs three times: a partial load of older files, a resumed load, and a no-op rerun.
    """
    table_path = dataset.create_working_copy(spark, sf_dir)
    folder = dataset.restore_download_folder(spark, sf_dir)
    for end_period in (FIRST_PART_END, None, None):
        load.load_folder(spark, folder, table_path, skip_loaded=True, end=end_period)
    existing = dataset.facts(spark, sf_dir).select(
        "source_file", F.lit(False).alias("is_new")
    )
    summaries = file_summaries(read_facts(spark, table_path))
    return summaries.join(existing.distinct(), "source_file", "left").fillna(
        {"is_new": True}
    )


INGEST_RESUME_SKIP_LOADED_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS}
SELECT {sql.FILE_SUMMARY}, is_new
FROM (SELECT *, false AS is_new FROM usage_facts
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM loaded_facts ANTI JOIN usage_facts USING (source_file))
GROUP BY ALL
"""


def snapshots_to_top_usage(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """Load raw snapshots into a new table, and return the top ``n`` entities by usage."""
    folder = dataset.restore_download_folder(spark, sf_dir)
    return load.load_and_rank(spark, folder, dataset.empty_table(spark), n)


SNAPSHOTS_TO_TOP_USAGE_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS}
{sql.top_usage("loaded_facts")}
"""


def load_and_report_entity(
    spark: SparkSession, sf_dir: str, entity: str = ENTITY
) -> DataFrame:
    """Append the folder's snapshots to a copy of the fact table, then report on one entity."""
    table_path = dataset.create_working_copy(spark, sf_dir)
    folder = dataset.restore_download_folder(spark, sf_dir)
    return load.load_and_report(spark, folder, table_path, entity)


LOAD_AND_REPORT_ENTITY_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS},
all_facts AS (FROM usage_facts UNION ALL BY NAME FROM loaded_facts)
SELECT attribute, name, sum(weight) AS total_weight
FROM {sql.all_entries(*REPORTED_ATTRIBUTES, facts="all_facts")}
WHERE entity = '{ENTITY}' GROUP BY ALL
"""


def archive_to_monthly_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the archive, clean the facts, and write a report by entity and period."""
    facts_path, quarantine_path, report_path = (
        dataset.empty_table(spark) for _ in range(3)
    )
    return report.report_archive(
        dataset.read_archive(spark, sf_dir), facts_path, quarantine_path, report_path
    )


ARCHIVE_TO_MONTHLY_REPORT_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS},
kept AS (
    FROM (SELECT * REPLACE ({sql.normalize_name("entity")} AS entity) FROM loaded_facts)
    WHERE entity <> '' AND raw_count IS NOT NULL AND battles > 0),
choices AS (
    SELECT period, entity, attribute, {sql.normalize_name("name")} AS choice, sum(weight) AS total
    FROM {sql.all_entries("teammates", "items", "moves", facts="kept")}
    WHERE weight > 0 AND choice <> '' AND (attribute <> 'teammates' OR choice <> entity)
    GROUP BY ALL),
leaders AS (
    SELECT period, entity, attribute, first(choice ORDER BY total DESC, choice) AS leader,
           max(total) / sum(total) AS share
    FROM choices GROUP BY ALL)
SELECT period, entity AS name_key, total_count, usage_pct,
       max(leader) FILTER (attribute = 'teammates') AS top_teammate,
       max(share) FILTER (attribute = 'teammates') AS teammate_share,
       max(leader) FILTER (attribute = 'items') AS top_item,
       max(leader) FILTER (attribute = 'moves') AS top_move
FROM (SELECT period, entity, sum(raw_count)::BIGINT AS total_count, {sql.MEAN_PCT} AS usage_pct
      FROM kept GROUP BY ALL)
    LEFT JOIN leaders USING (period, entity)
GROUP BY ALL
"""
