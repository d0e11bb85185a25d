"""Partitioned Parquet tables that jobs can append to and rewrite, and any tool can read.

Facts are partitioned by period and sorted by entity within each file::

    table/period_key=2024-01/part-....parquet
    table/period_key=other/part-....parquet

Periods that are not valid months come from misnamed files and share the ``other`` partition: their
cardinality is unbounded, and they may not be valid directory names. The data files always store the
original period.

As with any plain Parquet table, concurrent writers are not supported.
"""

import logging
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ladderlens.functions.periods import is_month
from ladderlens.operators.joins import Lookup
from ladderlens.schemas import FACT_SCHEMA
from ladderlens.session import batched_listing_conf, default_settings, required_settings
from ladderlens.sources import swap
from ladderlens.sources.scratch import cached
from ladderlens.sources.storage import Location, escape_glob

log = logging.getLogger(__name__)

PERIOD_KEY = "period_key"
OTHER_PERIODS = "other"
BUCKETS = 16
NOTES = "_notes"

# Opening files dominates a small write to many partitions, so spread that work across many tasks.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"}
# Sorting facts takes over ten times their Parquet size in memory, so larger splits would spill.
_SORT_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32MB"}
# Pack files into as few scan tasks as possible instead of distributing them across all cores.
_PACKED_SPLIT_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "16KB",
}
# Below this row count, a file is mostly dictionary and footer overhead.
_MIN_ROWS_PER_FILE = 1000


class TableError(RuntimeError):
    """Raised when a read or write is rejected. The table is left unchanged."""


@dataclass(frozen=True)
class PartitionLayout:
    """Defines how rows are distributed across a bounded number of partitions and their files.

    ``derive`` computes the partition value from the ``derived_from`` column. Without adaptive
    query execution, a large partition is split into files by ranges of ``split_by``.
    """

    partition_column: str
    derived_from: str
    derive: Callable[[Column], Column]
    sorted_by: str
    split_by: str

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self.derive(F.col(self.derived_from)).alias(self.partition_column)


def _period_key(period: Column) -> Column:
    return F.when(is_month(period), period).otherwise(OTHER_PERIODS)


def _bucket(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BUCKETS)).cast("string")


PERIOD_LAYOUT = PartitionLayout(
    PERIOD_KEY, "period", _period_key, sorted_by="entity", split_by="source_file"
)


def hash_layout(column: str) -> PartitionLayout:
    """Return a hash-bucketed layout for aggregate tables too small to partition by period."""
    return PartitionLayout("bucket", column, _bucket, sorted_by=column, split_by=column)


class Table:
    """A Parquet table at a path. A path that does not exist yet is treated as an empty table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionLayout = PERIOD_LAYOUT,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._layout = layout

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions. Filters on ``period`` also prune partitions."""
        self._require_settled()
        df = self._scan(self._root, self._existing(partitions))
        if self._layout.partition_column == PERIOD_KEY and partitions is None:
            # Derive the month from the partition column so that filters on it prune partitions.
            is_other = F.col(PERIOD_KEY) == OTHER_PERIODS
            monthly_df = df.filter(~is_other).withColumn("period", F.col(PERIOD_KEY))
            df = monthly_df.unionByName(df.filter(is_other))
        return df.select(*self._schema.names)

    def files(self) -> DataFrame:
        """Return the ``partition``, ``file`` name and ``n_bytes`` of each non-empty data file."""
        files_df = self._scan(self._root).select(*self._place(), "_metadata.file_size")
        return files_df.distinct().toDF("partition", "file", "n_bytes")

    def notes(self, schema: StructType) -> DataFrame:
        """Read the commit metadata that jobs have written alongside their changes."""
        notes_dir = self._root / NOTES
        paths = [
            escape_glob(str(notes_dir / name))
            for name in notes_dir.names(folders_only=True)
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def generation(self) -> str:
        """Return the generation ID, which changes on every rewrite but not on appends."""
        self._require_settled()
        return swap.generation(self._root)

    def partition_name(self) -> Column:
        """Return the expression that computes a row's partition directory name."""
        return F.concat(
            F.lit(f"{self._layout.partition_column}="), self._layout.partition()
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the names of the partitions ``df`` maps to. The layout bounds the result size."""
        return {
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        }

    def has_other_layout(self) -> bool:
        """Return whether the path has non-hidden entries other than this table's partitions."""
        return self._root.count("[!_.]*") > self._root.count(
            f"{self._layout.partition_column}=*"
        )

    def prepare_for_writing(self) -> "Table":
        """Validate the layout, complete any interrupted rewrite and return the table."""
        if self.has_other_layout():
            raise TableError(
                f"{self._root} holds other files; compact them into a new folder"
            )
        swap.finish_swap(self._root)
        return self

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written.

        All facts that a task decodes from one snapshot go into the same Parquet file, so each
        snapshot is written atomically even if the job fails mid-commit.
        """
        self.prepare_for_writing()
        return self._write(self._clustered(df), self._root)

    def append_stored(self, df: DataFrame) -> int:
        """Like :meth:`append`, but for a DataFrame read directly from Parquet files.

        When an input file has many rows for a partition, they are written without a shuffle. Only
        the remaining rows are shuffled, since shuffle data is several times its Parquet size.
        """
        self.prepare_for_writing()
        group_cols = ["_file", self._layout.partition_column]
        file_col = F.col("_metadata.file_path").alias("_file")
        source_df = df.select(*self._schema.names, self._layout.partition(), file_col)
        counts_df = source_df.groupBy(*group_cols).count()
        large_groups = Lookup(
            counts_df.filter(F.col("count") >= _MIN_ROWS_PER_FILE).select(*group_cols)
        )
        if not large_groups.n_rows:
            return self.append(df)
        passthrough_df = self._partitioned(
            large_groups.join_to(source_df, group_cols, "left_semi")
        )
        shuffled_df = self._clustered(
            large_groups.join_to(source_df, group_cols, "left_anti")
        )
        with default_settings(df.sparkSession, _SORT_SPLIT_CONF):
            return self._write(shuffled_df.unionByName(passthrough_df), self._root)

    def replace(
        self,
        df: DataFrame,
        expected_rows: int | None = None,
        *,
        partitions: Collection[str] | None = None,
        notes: DataFrame | None = None,
    ) -> int:
        """Overwrite the table with ``df``, or only the ``partitions`` that its rows belong to.

        The table is left unchanged if the written row count differs from ``expected_rows``.
        ``notes``, if given, replaces the table's commit metadata.
        """
        self.prepare_for_writing()
        return self._rewrite(self._clustered(df), expected_rows, partitions, notes)

    def compact(
        self, partitions: Collection[str], notes: DataFrame | None = None
    ) -> int:
        """Compact the given partitions into a few sorted files and return their row count.

        Each task merges files from a single partition into one file, which avoids a shuffle.
        The table is left unchanged if the row counts do not match. ``notes``, if given, replaces
        the table's commit metadata.
        """
        self.prepare_for_writing()
        existing_partitions = self._existing(partitions)
        df = self._partitioned(self._scan_apart(existing_partitions))
        n_rows = self.read(existing_partitions).count()
        with (
            default_settings(self._spark, _SORT_SPLIT_CONF),
            required_settings(self._spark, _PACKED_SPLIT_CONF),
        ):
            return self._rewrite(df, n_rows, existing_partitions, notes)

    def upsert(
        self, df: DataFrame, key: Sequence[str], notes: DataFrame | None = None
    ) -> int:
        """Upsert ``df``, replacing all existing rows with a matching key. Keys must not be null.

        Only files containing a matching key are rewritten. As long as the keys can be broadcast,
        the other rows in those files are copied without a shuffle. ``notes`` is appended to the
        table's commit metadata in the same commit. Returns the number of rows written.
        """
        self.prepare_for_writing()
        with cached(df.select(*self._schema.names)) as updates_df:
            update_keys = Lookup(updates_df.select(*key).distinct())
            if not update_keys.n_rows:
                return 0
            spread_by = self._layout.sorted_by
            candidate_partitions = (
                self.partitions_of(update_keys.rows)
                if self._layout.derived_from in key
                else None
            )
            existing_df = self._scan(self._root, self._existing(candidate_partitions))
            existing_df = existing_df.select(
                *key, F.concat_ws("/", *self._place()).alias("_file")
            )
            matched_df = update_keys.join_to(
                existing_df, key, "left_semi", spread_by="_file"
            ).select("_file")
            stale_files = [file for (file,) in matched_df.distinct().collect()]
            affected_df = self._partitioned(self._scan(self._root, stale_files))
            unchanged_df = update_keys.join_to(
                affected_df, key, "left_anti", spread_by=spread_by
            )
            staging_dir = swap.new_staging_folder(self._root)
            with default_settings(self._spark, _SORT_SPLIT_CONF):
                n_rows = self._write(
                    self._clustered(updates_df).unionByName(unchanged_df), staging_dir
                )
            self._commit(staging_dir, stale_files, notes)
        return n_rows

    def _rewrite(
        self,
        partitioned_df: DataFrame,
        expected_rows: int | None,
        partitions: Collection[str] | None,
        notes: DataFrame | None,
    ) -> int:
        staging_dir = swap.new_staging_folder(self._root)
        n_rows = self._write(partitioned_df, staging_dir)
        if (
            expected_rows is not None
            and (actual_rows := self._scan(staging_dir).count()) != expected_rows
        ):
            raise TableError(
                f"wrote {actual_rows} rows for {self._root} instead of {expected_rows}"
            )
        stale_partitions = (
            self._partitions() if partitions is None else self._existing(partitions)
        )
        self._commit(
            staging_dir,
            stale_partitions + ([] if notes is None else self._root.names(NOTES)),
            notes,
        )
        return n_rows

    def _commit(
        self, staging_dir: Location, stale_paths: list[str], notes: DataFrame | None
    ) -> None:
        if notes is not None:
            notes.write.parquet(str(staging_dir / NOTES / staging_dir.parent.name))
        swap.swap_in(self._root, staging_dir, stale_paths)

    def _require_settled(self) -> None:
        if swap.is_swapping(self._root):
            raise TableError(
                f"{self._root} is being rewritten; if that job stopped, run it again"
            )

    def _partitions(self) -> list[str]:
        return self._root.names(f"{self._layout.partition_column}=*")

    def _existing(self, partitions: Collection[str] | None) -> list[str] | None:
        return (
            None
            if partitions is None
            else sorted(set(self._partitions()) & set(partitions))
        )

    def _place(self) -> tuple[Column, Column]:
        """Return expressions for a scanned row's partition directory name and file name."""
        column = self._layout.partition_column
        return F.concat(F.lit(f"{column}="), column), F.col("_metadata.file_name")

    def _scan(
        self, folder: Location, subpaths: Collection[str] | None = None
    ) -> DataFrame:
        """Read a folder, or selected partitions or files in it, including the partition column."""
        base_path = str(folder)
        if subpaths is None:
            paths = [base_path] if folder.exists() else []
        else:
            paths = [f"{base_path}/{name}" for name in subpaths]
        partition_field = StructField(self._layout.partition_column, StringType())
        reader = self._spark.read.schema(
            StructType([*self._schema.fields, partition_field])
        )
        if subpaths:
            reader = reader.option("basePath", base_path)
        with default_settings(self._spark, batched_listing_conf(self._spark)):
            return reader.parquet(*map(escape_glob, paths))

    def _scan_apart(self, partitions: Sequence[str]) -> DataFrame:
        """Union a separate scan of each partition so that no task reads from more than one."""
        if len(partitions) <= 1:
            return self._scan(self._root, partitions)
        mid = len(partitions) // 2
        return self._scan_apart(partitions[:mid]).union(
            self._scan_apart(partitions[mid:])
        )

    def _write(self, df: DataFrame, folder: Location) -> int:
        partition_column = self._layout.partition_column
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("n_rows"))
        sorted_df = observed_df.sortWithinPartitions(
            partition_column, self._layout.sorted_by
        )
        # Use a unique attempt ID to avoid committing output left behind by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        writer = sorted_df.write.options(maxRecordsPerFile=0, **attempt_options)
        with default_settings(df.sparkSession, _SMALL_WRITE_CONF):
            writer.mode("append").partitionBy(partition_column).parquet(str(folder))
        n_rows = observation.get["n_rows"]
        log.info("wrote %d rows to %s", n_rows, folder)
        return n_rows

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names, self._layout.partition())

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Repartition so that small partitions get one file and large ones span many tasks."""
        df = self._partitioned(df)
        partition_column = self._layout.partition_column
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return df.hint("rebalance", partition_column)
        return df.repartitionByRange(partition_column, self._layout.split_by)


def require_different_paths(spark: SparkSession, *paths: str) -> None:
    """Reject duplicate paths, since a job that overwrites its own input is not idempotent."""
    if len({str(Location(spark, path)) for path in paths}) < len(paths):
        raise ValueError(f"each table needs a path of its own: {', '.join(paths)}")


def open_fact_table(spark: SparkSession, path: str) -> Table:
    """Open a fact table for writing."""
    return Table(spark, path, FACT_SCHEMA).prepare_for_writing()


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder without glob expansion."""
    return spark.read.parquet(escape_glob(path))


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact table, or any other Parquet file or folder that has the fact columns."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"no such table: {path}")
    table = Table(spark, path, FACT_SCHEMA)
    if table.has_other_layout():
        return read_parquet(spark, path).select(*FACT_SCHEMA.names)
    return table.read()
