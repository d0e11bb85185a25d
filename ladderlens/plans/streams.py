"""Streaming jobs, each run against a replay of the dataset with mid-stream restarts."""

from pyspark.sql import DataFrame, SparkSession

from ladderlens.functions.maps import n_entries
from ladderlens.plans import dataset, sql
from ladderlens.sources.table import read_facts
from ladderlens.streaming import jobs, tables
from ladderlens.streaming.replay import StreamingJob, replay_downloads, replay_rows


def _replay_to_table(rows: DataFrame, job: StreamingJob) -> str:
    """Replay ``rows`` through a streaming job into a new table, and return its path."""
    table_path = dataset.empty_table(rows.sparkSession)
    replay_rows(rows, job, table_path)
    return table_path


def stream_ingest_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream files from the download folder into a new fact table, and read the table back."""
    table_path = dataset.empty_table(spark)
    replay_downloads(dataset.read_archive(spark, sf_dir), table_path)
    facts = read_facts(spark, table_path)
    return facts.select(
        "source_file", "period", "entity", "raw_count", "usage_ratio", n_entries()
    )


STREAM_INGEST_SNAPSHOTS_SQL = f"""
WITH {sql.DECODED_SNAPSHOTS}
SELECT source_file, period, entity, raw_count, usage_ratio, {sql.N_ENTRIES} AS n_entries
FROM loaded_facts
"""


def stream_merge_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each file's latest facts after merging late, duplicate and out-of-order revisions."""
    table_path = _replay_to_table(
        dataset.read_revisions(spark, sf_dir), jobs.keep_newest_revisions
    )
    columns = [
        "source_file",
        "entity",
        "revision_id",
        "period",
        "raw_count",
        "usage_ratio",
    ]
    return tables.open_latest_facts(spark, table_path).read().select(*columns)


STREAM_MERGE_REVISIONS_SQL = f"""
SELECT source_file, entity, revision_id, period, raw_count, usage_ratio FROM {sql.LATEST_FACTS}
"""


def stream_usage_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate each entity's total and mean usage as facts are appended."""
    facts = dataset.facts(spark, sf_dir).select(
        "entity", "period", "raw_count", "usage_ratio"
    )
    return tables.open_usage_totals(
        spark, _replay_to_table(facts, jobs.keep_usage_totals)
    ).read()


STREAM_USAGE_TOTALS_SQL = """
SELECT entity, count(*) AS n_rows, sum(raw_count)::BIGINT AS total_count,
       avg(usage_ratio) AS mean_usage, min(period) AS first_period, max(period) AS last_period
FROM usage_facts GROUP BY ALL
"""


def stream_move_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each move's monthly history, updating past months with late-arriving facts."""
    facts = dataset.facts(spark, sf_dir).select("period", "moves")
    return tables.open_move_histories(
        spark, _replay_to_table(facts, jobs.keep_move_histories)
    ).read()


STREAM_MOVE_HISTORIES_SQL = f"""
SELECT name AS move, period, count(*) AS n_entries, sum(weight) AS total_weight
FROM {sql.entries("moves")} GROUP BY ALL
"""


def stream_fetch_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the revision feed, and count fetches, unusable revisions and backfills by day."""
    table_path = _replay_to_table(
        dataset.read_revisions(spark, sf_dir), jobs.keep_fetches_per_day
    )
    return tables.open_fetches_per_day(spark, table_path).read()


STREAM_FETCH_WINDOWS_SQL = f"""
SELECT fetched_at::DATE AS fetch_day, count(*) AS n_revisions,
       sum(coalesce(cardinality(data), 0))::BIGINT AS n_entities,
       count(*) FILTER (NOT ({sql.IS_USABLE})) AS n_unusable,
       count(*) FILTER (date_diff('month', {sql.MONTH}, fetched_at::DATE) >= 2) AS n_backfills
FROM (SELECT DISTINCT ON (revision_id) *, {sql.PERIOD_OF_FILE} AS period FROM snapshot_revisions)
GROUP BY ALL
"""
