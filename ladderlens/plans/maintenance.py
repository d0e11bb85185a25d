"""Data quality checks and maintenance for the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlens.functions.maps import n_entries
from ladderlens.jobs import maintain, refresh
from ladderlens.operators import consistency, inspection, overview, quality, revisions
from ladderlens.operators.documents import to_facts
from ladderlens.plans import dataset, sql
from ladderlens.schemas import MAP_COLUMNS
from ladderlens.sources.table import open_fact_table, read_facts


def parquet_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append every delivered revision to a copy of the fact table, and count rows by period."""
    table = open_fact_table(spark, dataset.create_working_copy(spark, sf_dir))
    table.append(to_facts(dataset.read_revisions(spark, sf_dir)))
    return overview.rows_per_period(table.read())


PARQUET_APPEND_SQL = f"""
SELECT period, count(*) AS n_rows
FROM (FROM usage_facts UNION ALL BY NAME FROM {sql.facts_from_revisions("snapshot_revisions")})
GROUP BY ALL ORDER BY period
"""


def merge_snapshot_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest revisions into a copy of the fact table, and read the table back."""
    table_path = dataset.create_working_copy(spark, sf_dir)
    maintain.merge_revisions(dataset.read_revisions(spark, sf_dir), table_path)
    merged = read_facts(spark, table_path)
    return merged.select(
        "source_file", "period", "entity", "raw_count", "usage_ratio", n_entries()
    )


MERGE_SNAPSHOT_REVISIONS_SQL = f"""
WITH revised AS {sql.LATEST_FACTS}
SELECT source_file, period, entity, raw_count, usage_ratio, {sql.N_ENTRIES} AS n_entries
FROM (FROM usage_facts ANTI JOIN revised USING (source_file) UNION ALL BY NAME FROM revised)
"""


def refresh_table_and_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a load, two merges and compaction on a copy of the fact table, keeping totals in sync."""
    table_path = dataset.create_working_copy(spark, sf_dir)
    totals_path = dataset.empty_table(spark)
    refresh.update_totals(spark, table_path, totals_path)
    folder = dataset.restore_download_folder(spark, sf_dir)
    revision_feed = dataset.read_revisions(spark, sf_dir)
    return refresh.refresh(
        spark, folder, revision_feed, table_path, totals_path, merge_runs=2
    )


REFRESH_TABLE_AND_TOTALS_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS},
revised AS {sql.LATEST_FACTS},
loaded AS (
    FROM usage_facts UNION ALL BY NAME FROM loaded_facts ANTI JOIN usage_facts USING (source_file))
SELECT period, entity, count(*) AS n_rows, sum(raw_count)::BIGINT AS total_count,
       avg(usage_ratio) AS mean_usage
FROM (FROM loaded ANTI JOIN revised USING (source_file) UNION ALL BY NAME FROM revised)
GROUP BY ALL
"""


def revision_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the merge, returning before and after totals for each affected entity."""
    return revisions.revision_impact(
        dataset.read_revisions(spark, sf_dir), dataset.facts(spark, sf_dir)
    )


REVISION_IMPACT_SQL = f"""
WITH revised AS {sql.LATEST_FACTS},
touched AS (
    SELECT entity FROM revised
    UNION SELECT entity FROM usage_facts SEMI JOIN revised USING (source_file)),
stored AS (
    SELECT entity, count(*) AS n, sum(raw_count)::BIGINT AS uses, {sql.MEAN_PCT} AS pct
    FROM usage_facts GROUP BY ALL),
merged AS (
    SELECT entity, count(*) AS n, sum(raw_count)::BIGINT AS uses, {sql.MEAN_PCT} AS pct
    FROM ({MERGE_SNAPSHOT_REVISIONS_SQL}) GROUP BY ALL)
SELECT entity,
       coalesce(stored.n, 0) AS rows_before, stored.uses AS count_before, stored.pct AS pct_before,
       coalesce(merged.n, 0) AS rows_after, merged.uses AS count_after, merged.pct AS pct_after
FROM touched LEFT JOIN stored USING (entity) LEFT JOIN merged USING (entity)
"""


def compact_fact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the fact table into a new table, and return totals by period."""
    table_path = dataset.empty_table(spark)
    maintain.compact(spark, dataset.facts_path(sf_dir), table_path)
    by_period = overview.summarize_maps(read_facts(spark, table_path)).groupBy("period")
    return by_period.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("source_file").alias("n_sources"),
        F.sum("raw_count").alias("total_count"),
        F.sum("n_entries").alias("n_entries"),
        F.sum("total_weight").alias("total_weight"),
    )


COMPACT_FACT_TABLE_SQL = f"""
SELECT period, count(*) AS n_rows, count(DISTINCT source_file) AS n_sources,
       sum(raw_count)::BIGINT AS total_count, sum({sql.N_ENTRIES})::BIGINT AS n_entries,
       sum({sql.TOTAL_WEIGHT}) AS total_weight
FROM usage_facts GROUP BY ALL
"""


def dedupe_fact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the facts without exact duplicates, and report any remaining conflicting versions."""
    return maintain.deduplicate(
        spark, dataset.facts_path(sf_dir), dataset.empty_table(spark)
    )


_SORTED_MAPS = ", ".join(f"list_sort(map_entries({column}))" for column in MAP_COLUMNS)

DEDUPE_FACT_TABLE_SQL = f"""
SELECT source_file, period, entity, raw_count, usage_ratio, count(*) AS n_copies,
       count(*) OVER (PARTITION BY source_file, entity) AS n_versions
FROM usage_facts
GROUP BY source_file, period, entity, raw_count, usage_ratio, usage_reported, {_SORTED_MAPS}
"""


def clean_fact_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the facts with canonical entity names, and summarise them by entity."""
    clean_path = dataset.empty_table(spark)
    quarantine_path = dataset.empty_table(spark)
    return maintain.clean_names(
        spark, dataset.facts_path(sf_dir), clean_path, quarantine_path
    )


CLEAN_FACT_NAMES_SQL = f"""
WITH kept AS (
    SELECT *, {sql.normalize_name("entity")} AS name_key, count(*) OVER (PARTITION BY entity) AS uses
    FROM usage_facts WHERE name_key <> '' AND raw_count IS NOT NULL)
SELECT name_key, first(entity ORDER BY uses DESC, entity) AS entity,
       count(DISTINCT entity) AS n_spellings, count(*) AS n_rows,
       sum(raw_count)::BIGINT AS total_count, avg(usage_ratio) AS mean_usage
FROM kept GROUP BY name_key
"""


def fact_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the fact rows and source files that fail each data quality check."""
    return quality.audit(dataset.facts(spark, sf_dir))


FACT_QUALITY_AUDIT_SQL = f"""
WITH rosters AS (
    SELECT source_file, list(DISTINCT entity) AS roster FROM usage_facts GROUP BY ALL),
checked AS (
    SELECT source_file,
           NOT {sql.is_month()} AS bad_period,
           entity = '' AS empty_entity,
           raw_count IS NULL AS null_count,
           usage_ratio IS NULL OR usage_ratio NOT BETWEEN 0 AND 2 AS bad_ratio,
           count(*) OVER (PARTITION BY source_file, entity) > 1 AS repeated_key,
           list_contains({sql.ALL_KEYS}, '') AS empty_key,
           list_count({sql.ALL_WEIGHTS}) < len({sql.ALL_WEIGHTS}) AS null_weight,
           list_min({sql.ALL_WEIGHTS}) < 0 AS negative_weight,
           NOT list_has_all(roster, map_keys(teammates)) AS unlisted_teammate
    FROM usage_facts JOIN rosters USING (source_file))
SELECT check_name, count(*) FILTER (fails) AS n_rows,
       count(DISTINCT source_file) FILTER (fails) AS n_files
FROM (FROM checked UNION ALL BY NAME SELECT NULL AS source_file)
    UNPIVOT INCLUDE NULLS (fails FOR check_name IN (
        bad_period, empty_entity, null_count, bad_ratio, repeated_key, empty_key, null_weight,
        negative_weight, unlisted_teammate))
GROUP BY ALL
"""


def reported_usage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare publisher-reported usage with usage derived from raw counts, per file."""
    return consistency.reported_usage_gaps(dataset.facts(spark, sf_dir))


REPORTED_USAGE_GAPS_SQL = """
SELECT source_file, count(*) AS n_compared, avg(gap) AS mean_gap, max(abs(gap)) AS largest_gap,
       first(entity ORDER BY round(abs(gap), 9) DESC, entity) AS worst_entity
FROM (SELECT *, usage_reported * 100 - usage_ratio / 2 * 100 AS gap FROM usage_facts)
WHERE gap IS NOT NULL GROUP BY ALL
"""


def stray_attribute_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unnormalised ability, item and move keys, which other queries aggregate separately."""
    return consistency.stray_keys(dataset.facts(spark, sf_dir))


STRAY_ATTRIBUTE_KEYS_SQL = f"""
SELECT *, n_entries / sum(n_entries) OVER (PARTITION BY attribute, normal_key) AS share
FROM (SELECT attribute, name, {sql.normalize_name("name")} AS normal_key, count(*) AS n_entries,
             sum(weight) AS total_weight
      FROM {sql.all_entries("abilities", "items", "moves")} GROUP BY attribute, name)
QUALIFY name <> normal_key
"""


def nature_map_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each entity's published nature distribution with the one derived from its spreads."""
    return consistency.nature_map_gaps(dataset.facts(spark, sf_dir))


NATURE_MAP_GAPS_SQL = f"""
WITH compared AS (FROM usage_facts WHERE cardinality(natures) > 0 AND cardinality(spreads) > 0),
published AS (
    SELECT entity, key AS name, sum(value) AS weight
    FROM (SELECT entity, unnest(map_entries(natures), recursive := true) FROM compared)
    WHERE value > 0 AND key <> '' GROUP BY ALL),
implied AS (
    SELECT entity, name, sum(weight) AS weight FROM {sql.entries("natures", "compared")}
    WHERE weight > 0 AND name <> '' GROUP BY ALL),
natures AS (
    SELECT entity, sum(published.weight) OVER whole AS published_weight,
           sum(implied.weight) OVER whole AS implied_weight,
           coalesce(published.weight, 0) / published_weight
               - coalesce(implied.weight, 0) / implied_weight AS difference
    FROM published FULL JOIN implied USING (entity, name) WINDOW whole AS (PARTITION BY entity))
SELECT entity, published_weight, implied_weight, sum(abs(difference)) / 2 AS gap
FROM natures WHERE difference IS NOT NULL GROUP BY ALL
"""


def reconcile_folder_and_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile downloads with the fact table to identify pending and duplicate files."""
    return inspection.reconcile(
        dataset.read_snapshots(spark, sf_dir), dataset.facts(spark, sf_dir)
    )


RECONCILE_FOLDER_AND_TABLE_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS},
downloads AS (
    SELECT source_file,
           first(source_file) OVER (PARTITION BY content ORDER BY modified_at, source_file)
               AS original
    FROM files),
in_table AS (SELECT source_file, count(*) AS n_rows FROM usage_facts GROUP BY ALL)
SELECT source_file,
       CASE WHEN n_rows IS NULL THEN 'pending'
            WHEN original IS NULL THEN 'table_only' ELSE 'loaded' END AS state,
       coalesce(n_rows, 0) AS stored_rows, nullif(original, source_file) AS copy_of
FROM downloads FULL JOIN in_table USING (source_file)
"""


def ladder_month_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ranges of missing months to backfill for each ladder."""
    return quality.ladder_month_gaps(dataset.facts(spark, sf_dir))


LADDER_MONTH_GAPS_SQL = f"""
WITH months AS (
    SELECT DISTINCT {sql.LADDER} AS ladder, {sql.MONTH} AS month
    FROM usage_facts WHERE {sql.is_month()} AND contains(source_file, '_'))
SELECT ladder, strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
       strftime(next_month - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
       (date_diff('month', month, next_month) - 1)::INT AS n_months
FROM (SELECT *, lead(month) OVER (PARTITION BY ladder ORDER BY month) AS next_month FROM months)
WHERE n_months > 0
"""
