"""Streaming jobs. Each starts and returns a query that writes to a table.

With an ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it processes all
available data and stops, which suits scheduled runs. In both modes it saves its progress to
``checkpoint`` and resumes from there. Writes are idempotent, so a batch is safe to retry after a
crash.

None of the jobs use a watermark: old months are published years late and must still be included.
"""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ladderlens.jobs.load import append_files, select_file_metadata
from ladderlens.operators.attributes import move_histories
from ladderlens.operators.documents import to_facts
from ladderlens.operators.revisions import (
    REVISION_ORDER,
    fetches_per_day,
    filter_newer_revisions,
    latest_usable_revisions,
)
from ladderlens.operators.usage import usage_totals
from ladderlens.schemas import FACT_SCHEMA, REVISION_SCHEMA
from ladderlens.session import default_settings, parallelism
from ladderlens.sources.folder import (
    list_unsupported_names,
    read_files_by_name,
    stream_folder,
)
from ladderlens.sources.scratch import cached
from ladderlens.sources.table import Table, TableError, open_fact_table
from ladderlens.streaming import tables
from ladderlens.streaming.feeds import stream_parquet
from ladderlens.streaming.idle import IDLE_PROGRESS_CONF, register_idle_callback

FILES_PER_BATCH = 100_000

BatchWriter = Callable[[DataFrame, int], None]

# Without a watermark, state grows unbounded, so store it on disk rather than on the executor heap.
# Changelog checkpointing lets each batch persist only its own changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watch_folder(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load each snapshot that arrives in the folder into a fact table, exactly once.

    Files must appear atomically: download them with another extension, then rename to ``.json``.
    Files already in the table are skipped, so this job can take over from a batch load.
    """
    table = open_fact_table(spark, table_path)
    write_lock = threading.Lock()

    def load_unsupported_files() -> None:
        """Load pending files whose names Spark's file stream source does not support."""
        with write_lock, cached(list_unsupported_names(spark, folder)) as names_df:
            if (
                not names_df.isEmpty()
                and not (pending_df := _drop_loaded_files(names_df, table)).isEmpty()
            ):
                append_files(read_files_by_name(pending_df, folder), table)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with write_lock, cached(batch_df.coalesce(parallelism(spark))) as files_df:
            append_files(_drop_loaded_files(files_df, table), table)
        load_unsupported_files()

    stream_df = stream_folder(spark, folder, files_per_batch)
    load_unsupported_files()
    with default_settings(spark, IDLE_PROGRESS_CONF):
        query = _start_query(stream_df, load_batch, checkpoint, interval)
    if interval:
        register_idle_callback(spark, query, load_unsupported_files)
    return query


def keep_newest_revisions(
    spark: SparkSession,
    feed: str,
    table_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of facts from each file's latest usable revision in the ``feed`` folder.

    Each fact includes its revision ID and timestamp, so the table itself serves as the state for
    filtering out duplicate and stale revisions.
    """
    table = tables.open_latest_facts(spark, table_path).prepare_for_writing()

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with cached(latest_usable_revisions(batch_df)) as latest_df:
            existing_df = table.read(
                table.partitions_of(select_file_metadata(latest_df))
            )
            facts_df = to_facts(
                filter_newer_revisions(latest_df, existing_df), keep=REVISION_ORDER
            )
            table.upsert(facts_df, key=["period", "source_file"])

    return _start_query(
        stream_parquet(spark, feed, REVISION_SCHEMA), merge_batch, checkpoint, interval
    )


def keep_usage_totals(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of total and mean usage per entity from the fact table ``source``.

    After the source is merged or compacted, the next run recomputes the totals from scratch.
    """
    target_table = tables.open_usage_totals(spark, table_path)
    return _stream_fact_totals(
        spark, source, usage_totals, target_table, ["entity"], checkpoint, interval
    )


def keep_move_histories(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of each move's weight per period from the fact table ``source``.

    Late-arriving facts update past periods. After a merge or compaction, the next run recomputes
    the totals from scratch.
    """
    target_table = tables.open_move_histories(spark, table_path)
    key = ["move", "period"]
    return _stream_fact_totals(
        spark, source, move_histories, target_table, key, checkpoint, interval
    )


def keep_fetches_per_day(
    spark: SparkSession,
    feed: str,
    table_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of daily monitoring metrics for the revisions in the ``feed`` folder."""
    daily_df = fetches_per_day(stream_parquet(spark, feed, REVISION_SCHEMA))
    write_batch = _make_totals_writer(
        tables.open_fetches_per_day(spark, table_path), ["fetch_day"]
    )
    return _start_query(daily_df, write_batch, checkpoint, interval)


def _stream_fact_totals(
    spark: SparkSession,
    source: str,
    aggregate: Callable[[DataFrame], DataFrame],
    target_table: Table,
    key: Sequence[str],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Incrementally aggregate a fact table as files are appended to it.

    A rewrite copies existing rows into new files and deletes others, which a streaming aggregation
    cannot track. Each table generation therefore gets its own checkpoint, and a running query that
    detects a rewrite fails before writing the batch.
    """
    fact_table = Table(spark, source, FACT_SCHEMA)
    generation = fact_table.generation()
    write_batch = _make_totals_writer(target_table, key)

    def validate_and_write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if fact_table.generation() != generation:
            raise TableError(
                f"{source} has been rewritten; start this job again to count afresh"
            )
        write_batch(updates_df, batch_id)

    stream_df = aggregate(stream_parquet(spark, source, FACT_SCHEMA))
    return _start_query(
        stream_df, validate_and_write_batch, f"{checkpoint}/{generation}", interval
    )


def _drop_loaded_files(batch_df: DataFrame, table: Table) -> DataFrame:
    """Drop files that already have facts in the table, scanning only their periods' partitions."""
    # The batch size bounds the number of names, so broadcast them to avoid shuffling file contents.
    metadata_df = select_file_metadata(batch_df)
    existing_df = table.read(table.partitions_of(metadata_df)).select("source_file")
    loaded_df = existing_df.join(
        F.broadcast(metadata_df), "source_file", "left_semi"
    ).distinct()
    return batch_df.join(F.broadcast(loaded_df), "source_file", "left_anti")


def _make_totals_writer(table: Table, key: Sequence[str]) -> BatchWriter:
    """Return a batch writer that overwrites the table on the first batch and upserts afterwards.

    A checkpoint's first batch contains all totals so far; later batches contain only changed ones.
    """

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            table.replace(updates_df)
        else:
            # Repartition because Spark 4.1 cannot cache a batch that retains its aggregate's sort order.
            table.upsert(updates_df.repartition(*key), key)

    return write_batch


def _start_query(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    # A query retains the session settings that were in effect when it started.
    with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
