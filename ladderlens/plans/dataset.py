"""Access to a dataset, which is a directory containing four Parquet tables.

``usage_facts``
    The fact table populated by previous loads.
``snapshot_files``
    An archive of the download folder.
``snapshot_revisions``
    The feed of re-fetched snapshots.
``report_requests``
    The parameters of users' report requests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ladderlens.schemas import (
    ARCHIVE_SCHEMA,
    FACT_SCHEMA,
    REQUEST_SCHEMA,
    REVISION_SCHEMA,
)
from ladderlens.sources.archive import archived_snapshots, restore_folder
from ladderlens.sources.scratch import create_scratch_folder
from ladderlens.sources.storage import escape_glob
from ladderlens.sources.table import open_fact_table

# Default query parameters.
ENTITY = "Vorrukai"
MOVE = "Veil-Step Ward"
RANGE_START = "2022-01"
RANGE_END = "2023-12"


def facts_path(sf_dir: str) -> str:
    return f"{sf_dir}/usage_facts.parquet"


def facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read(spark, facts_path(sf_dir), FACT_SCHEMA)


def read_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read(spark, f"{sf_dir}/snapshot_files.parquet", ARCHIVE_SCHEMA)


def read_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return archived_snapshots(read_archive(spark, sf_dir))


def read_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read(spark, f"{sf_dir}/snapshot_revisions.parquet", REVISION_SCHEMA)


def read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read(spark, f"{sf_dir}/report_requests.parquet", REQUEST_SCHEMA)


def restore_download_folder(spark: SparkSession, sf_dir: str) -> str:
    """Restore the download folder from its archive, and return its path."""
    folder = create_scratch_folder(spark, "downloads")
    restore_folder(read_archive(spark, sf_dir), folder)
    return folder


def empty_table(spark: SparkSession) -> str:
    """Return a scratch path for a new, empty table."""
    return create_scratch_folder(spark, "table")


def create_working_copy(spark: SparkSession, sf_dir: str) -> str:
    """Copy the stored facts to a new table that a job can modify, and return its path."""
    path = empty_table(spark)
    open_fact_table(spark, path).append_stored(facts(spark, sf_dir))
    return path


def _read(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(path))
