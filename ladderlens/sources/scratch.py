"""Store intermediate results so that they survive executor loss.

Every operation that truncates lineage writes to the cluster's shared checkpoint folder.
"""

import contextlib
import tempfile
import warnings
from collections import deque
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ladderlens.sources.storage import Location, TemporaryFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_allocated_folders: ContextVar[list[TemporaryFolder]] = ContextVar("taken")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to the temp folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    master = spark.sparkContext.master.partition("[")[0]
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not master.startswith("local"):
            warnings.warn(
                f"{checkpoint_dir} has to be one mount that all machines share",
                stacklevel=2,
            )
        return checkpoint_dir
    if master == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder accessible to all executors. It is deleted when the application exits."""
    return str(_create_temp_folder(spark, purpose))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to Parquet and return a DataFrame that reads them back.

    This truncates the lineage. Unlike a checkpoint, it supports column pruning and gives the
    planner accurate size statistics, so the result is broadcast only if it is small.
    """
    return IterationMaterializer().store(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the named aggregates in the same pass."""
    return IterationMaterializer().store_measured(rows, **metrics)


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the scratch folders it created."""
    temp_folders: list[TemporaryFolder] = []
    token = _allocated_folders.set(temp_folders)
    try:
        rows = build_df()
    finally:
        _allocated_folders.reset(token)
    materialized_df = materialize(rows)
    for folder in temp_folders:
        folder.remove()
    return materialized_df


class IterationMaterializer:
    """Materializes each iteration's result, retaining only the latest ``keep`` results."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: deque[TemporaryFolder] = deque()

    def store(self, rows: DataFrame) -> DataFrame:
        folder = _create_temp_folder(rows.sparkSession, "step")
        rows.write.mode("append").parquet(str(folder))
        self._folders.append(folder)
        if len(self._folders) > self._keep:
            self._folders.popleft().remove()
        return rows.sparkSession.read.schema(rows.schema).parquet(
            escape_glob(str(folder))
        )

    def store_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        observation = Observation()
        metric_exprs = (metric.alias(name) for name, metric in metrics.items())
        materialized_df = self.store(rows.observe(observation, *metric_exprs))
        return materialized_df, observation.get


class AppendOnlyStore:
    """Accumulates ``rows`` across iterations without rewriting previously stored data."""

    def __init__(self, first: DataFrame):
        self._folder = create_scratch_folder(first.sparkSession, "pile")
        self.add(first)

    def add(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the number of rows written."""
        observation = Observation()
        rows.observe(observation, F.count("*").alias("n")).write.mode("append").parquet(
            self._folder
        )
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(
            escape_glob(self._folder)
        )
        return observation.get["n"]


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(
        Location(spark, get_scratch_root(spark)), f"ladderlens-{purpose}"
    )
    _allocated_folders.get([]).append(folder)
    return folder
