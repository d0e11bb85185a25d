"""Fact table maintenance: revision merging, compaction, deduplication and cleaning.

Every job is idempotent and can be safely interrupted and rerun at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ladderlens.operators import quality
from ladderlens.operators.documents import to_facts
from ladderlens.operators.revisions import (
    REVISION_ORDER,
    filter_newer_revisions,
    latest_usable_revisions,
    latest_per_file,
)
from ladderlens.schemas import FACT_SCHEMA, REVISION_SCHEMA
from ladderlens.sources import swap
from ladderlens.sources.scratch import cached, materialize
from ladderlens.sources.storage import Location
from ladderlens.sources.table import (
    Table,
    open_fact_table,
    read_facts,
    read_parquet,
    require_different_paths,
)

DEDUPLICATED_SCHEMA = StructType(
    [*FACT_SCHEMA.fields, StructField("n_copies", LongType())]
)
QUARANTINE_SCHEMA = StructType(
    [*FACT_SCHEMA.fields, StructField("reason", StringType())]
)

# A fact table tracks its merged revisions in its metadata (``Table.notes``).
MERGED_REVISIONS_SCHEMA = StructType(
    [REVISION_SCHEMA[name] for name in ("source_file", *REVISION_ORDER)]
)


def merge_revisions(revisions: DataFrame, table_path: str) -> int:
    """Upsert the facts from the latest usable revision of each file.

    New files are inserted, and other files in a revised month are left unchanged. The table tracks
    merged revisions, so a late-arriving older revision never overwrites a newer one.
    Returns the number of rows in the rewritten Parquet files.
    """
    table = open_fact_table(revisions.sparkSession, table_path)
    updates = filter_newer_revisions(
        latest_usable_revisions(revisions), table.notes(MERGED_REVISIONS_SCHEMA)
    )
    with cached(updates):
        return table.upsert(
            to_facts(updates),
            ["source_file"],
            updates.select(*MERGED_REVISIONS_SCHEMA.names),
        )


def compact(spark: SparkSession, source_path: str, target_path: str) -> int:
    """Compact all facts into a few sorted files per period and return the row count.

    The source may be a plain Parquet table or the target itself. The target is overwritten only
    if the row count of the new files matches the source.
    """
    target = open_fact_table(spark, target_path)
    facts = read_facts(spark, source_path)
    return target.replace(
        facts, facts.count(), notes=_read_merged_revisions(spark, source_path)
    )


def compact_fragments(
    spark: SparkSession, table_path: str, small_bytes: int = 8 << 20
) -> int:
    """Compact partitions with multiple files below ``small_bytes`` and return their row count."""
    table = open_fact_table(spark, table_path)
    small_file_counts = (
        table.files()
        .filter(F.col("n_bytes") < small_bytes)
        .groupBy("partition")
        .count()
    )
    fragmented = [
        partition for partition, _ in small_file_counts.filter("count > 1").collect()
    ]
    if not fragmented:
        return 0
    return table.compact(fragmented, notes=_read_merged_revisions(spark, table_path))


def import_table(spark: SparkSession, source_path: str, target_path: str) -> int:
    """Import an externally written Parquet table as a fact table and return the row count.

    The source must have the twelve fact columns in schema order. Columns are matched by position,
    and 32-bit numbers are widened. As with :func:`compact`, a rerun overwrites the target.
    """
    source = read_parquet(spark, source_path)
    if len(source.columns) != len(FACT_SCHEMA):
        raise ValueError(
            f"{source_path} has {len(source.columns)} columns, not {len(FACT_SCHEMA)}"
        )
    facts = source.toDF(*FACT_SCHEMA.names).to(FACT_SCHEMA)
    return open_fact_table(spark, target_path).replace(
        facts, source.count(), notes=_read_merged_revisions(spark, source_path)
    )


def deduplicate(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Write the facts to the target, dropping exact duplicates caused by reloading a file.

    Returns the deduplicated rows with ``n_copies``, the number of occurrences in the source, and
    ``n_versions``, which exceeds 1 if a file was reloaded with different values.
    """
    require_different_paths(spark, source_path, target_path)
    target = Table(spark, target_path, DEDUPLICATED_SCHEMA)
    target.replace(quality.deduplicate_facts(read_facts(spark, source_path)))
    return quality.with_version_count(target.read()).select(
        "source_file",
        "period",
        "entity",
        "raw_count",
        "usage_ratio",
        "n_copies",
        "n_versions",
    )


def clean_names(
    spark: SparkSession, source_path: str, target_path: str, quarantine_path: str
) -> DataFrame:
    """Write the facts with canonical entity names, quarantining rows without a name or count.

    Spellings that differ only in case, spaces and hyphens are mapped to the most common variant.
    Returns a summary of the cleaned table with one row per entity.
    """
    require_different_paths(spark, source_path, target_path, quarantine_path)
    target = open_fact_table(spark, target_path)
    quarantine = Table(spark, quarantine_path, QUARANTINE_SCHEMA)
    facts = read_facts(spark, source_path).select("*", quality.rejection_reason())
    valid_facts = facts.filter(F.col("reason").isNull())

    n_rejected = quarantine.replace(facts.filter(F.col("reason").isNotNull()))
    spellings = materialize(quality.canonical_spellings(valid_facts))
    cleaned_facts = quality.canonicalize_entities(valid_facts, spellings)
    revisions = _read_merged_revisions(spark, source_path)
    target.replace(cleaned_facts, facts.count() - n_rejected, notes=revisions)

    spelling_counts = spellings.groupBy(
        "name_key", F.col("preferred").alias("entity")
    ).agg(F.count("*").alias("n_spellings"))
    by_entity = target.read().groupBy("entity")
    totals = by_entity.agg(
        F.count("*").alias("n_rows"),
        F.sum("raw_count").alias("total_count"),
        F.avg("usage_ratio").alias("mean_usage"),
    )
    return spelling_counts.join(totals, "entity").select(
        "name_key", "entity", "n_spellings", "n_rows", "total_count", "mean_usage"
    )


def unused_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List a table's backup and orphaned staging folders, which are never deleted automatically.

    Folder names start with the run timestamp. They are safe to delete when no job is writing.
    """
    return swap.list_leftover_folders(Location(spark, table_path))


def _read_merged_revisions(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the latest merged revision of each file, to carry over when rewriting the facts."""
    return latest_per_file(
        Table(spark, table_path, FACT_SCHEMA).notes(MERGED_REVISIONS_SCHEMA)
    )
