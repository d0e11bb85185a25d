"""Load snapshot files into a fact table.

Each load processes all its files in one Spark plan and appends to the table once. Invalid files
add no rows and do not fail the load. A storage failure aborts the load, but each file is loaded
atomically.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlens.functions.periods import period_from_filename
from ladderlens.operators.attributes import entity_report
from ladderlens.operators.documents import to_facts
from ladderlens.operators.inspection import file_statuses
from ladderlens.operators.selection import filter_by_period_range
from ladderlens.operators.usage import top_usage_pct
from ladderlens.sources.archive import archived_snapshots
from ladderlens.sources.folder import read_file, read_folder
from ladderlens.sources.snapshots import read_documents
from ladderlens.sources.table import Table, open_fact_table, read_facts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileLoadResult:
    """Result of loading one file. See :func:`ladderlens.operators.inspection.with_status`."""

    source_file: str
    status: str
    n_rows: int


def load_folder(
    spark: SparkSession,
    folder: str,
    table_path: str,
    *,
    skip_loaded: bool = False,
    start: str | None = None,
    end: str | None = None,
    report_path: str | None = None,
) -> int:
    """Append facts from a folder's snapshots to the table and return the number of rows added.

    Reloading a file duplicates its rows unless ``skip_loaded`` is set. With that option, files
    already in the table are skipped without being read, so the load is idempotent and safe to retry.
    ``start`` and ``end`` restrict the load to a period range, for backfilling in batches.
    If ``report_path`` is set, the status of each file in the load is appended there as Parquet.
    """
    table = open_fact_table(spark, table_path)

    def filter_files(file_names: DataFrame) -> DataFrame:
        with_period = file_names.withColumn(
            "period", period_from_filename("source_file")
        )
        in_range = filter_by_period_range(with_period, start, end)
        return filter_unloaded_files(in_range, table) if skip_loaded else in_range

    has_filters = skip_loaded or start is not None or end is not None
    files = read_folder(spark, folder, filter_files if has_filters else None)
    if report_path:
        statuses = file_statuses(files).withColumn("checked_at", F.current_timestamp())
        statuses.write.mode("append").parquet(report_path)
    return append_files(files, table)


def load_archive(
    archive: DataFrame, table_path: str, *, skip_loaded: bool = False
) -> int:
    """Append facts from an archived download folder and return the number of rows added.

    The archive is a table with the ``path``, ``modified_at`` and ``content`` of each file. Use this
    when there are too many files to list on one machine.
    """
    table = open_fact_table(archive.sparkSession, table_path)
    files = archived_snapshots(archive)
    return append_files(
        filter_unloaded_files(files, table) if skip_loaded else files, table
    )


def load_file(spark: SparkSession, path: str, table_path: str) -> FileLoadResult:
    """Append one file's facts to the table and return its status and row count."""
    if not path:
        raise ValueError("the path of a snapshot file is required")
    file_df = read_file(spark, path)
    result = FileLoadResult(**file_statuses(file_df).first().asDict())
    append_files(file_df, open_fact_table(spark, table_path))
    log.log(logging.INFO if result.status == "ok" else logging.WARNING, "%s", result)
    return result


def folder_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and fact count of each snapshot in a folder without loading it."""
    return file_statuses(read_folder(spark, folder))


def load_and_rank(
    spark: SparkSession, folder: str, table_path: str, n: int = 20
) -> DataFrame:
    """Load a folder, then rank the table's ``n`` most used entities."""
    load_folder(spark, folder, table_path)
    return top_usage_pct(read_facts(spark, table_path), n)


def load_and_report(
    spark: SparkSession, folder: str, table_path: str, entity: str
) -> DataFrame:
    """Load a folder, then report one entity's teammates, items, moves, natures and spreads."""
    load_folder(spark, folder, table_path)
    return entity_report(read_facts(spark, table_path), entity)


def append_files(files: DataFrame, table: Table) -> int:
    """Parse ``source_file`` and ``content`` rows, append their facts and return the fact count."""
    return table.append(to_facts(read_documents(files)))


def select_file_metadata(files: DataFrame) -> DataFrame:
    """Return the ``source_file`` and ``period`` of each file."""
    return files.select(
        "source_file", period_from_filename("source_file").alias("period")
    )


def filter_unloaded_files(files: DataFrame, table: Table) -> DataFrame:
    """Return the rows whose ``source_file`` is not yet in the table."""
    return files.join(
        table.read().select("source_file").distinct(), "source_file", "left_anti"
    )
