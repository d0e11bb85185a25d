"""Backfill a streaming job's table from historical data.

The data is replayed in several batches. For each batch, the job starts, processes the new data and
stops, so every run after the first resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ladderlens.session import batched_listing_conf, default_settings
from ladderlens.sources.archive import restore_folder
from ladderlens.sources.scratch import create_scratch_folder
from ladderlens.sources.storage import Location
from ladderlens.streaming.jobs import watch_folder

DELIVERIES = 3

StreamingJob = Callable[[SparkSession, str, str, str], StreamingQuery]


def replay_rows(
    df: DataFrame, job: StreamingJob, table_path: str, n_batches: int = DELIVERIES
) -> None:
    """Replay historical rows through ``job(spark, folder, table_path, checkpoint)``.

    ``df`` must be read directly from Parquet. Rows are assigned to batches by their row index
    within each file, which keeps the batches balanced regardless of data skew.
    """
    spark = df.sparkSession
    scratch_dir = Location(spark, create_scratch_folder(spark, "replay"))
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "arrived"
    batch_col = F.pmod(F.col("_metadata.row_index"), F.lit(n_batches))
    df.withColumn("delivery", batch_col).write.parquet(
        str(staging_dir), partitionBy="delivery"
    )
    input_dir.make_folder()
    # Use one shuffle partition per core, since each has a state store to open on every restart.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, shuffle_conf):
        for name in staging_dir.names("delivery=*"):
            (staging_dir / name).move_to(input_dir / name)
            job(
                spark, str(input_dir), table_path, str(scratch_dir / "checkpoint")
            ).awaitTermination()


def replay_downloads(
    archive_df: DataFrame, table_path: str, n_batches: int = DELIVERIES
) -> None:
    """Restore archived files to a watched folder in batches and load them into a table."""
    spark = archive_df.sparkSession
    scratch_dir = create_scratch_folder(spark, "replay")
    input_dir = f"{scratch_dir}/downloads"
    checkpoint = f"{scratch_dir}/checkpoint"
    batch_col = F.pmod(F.hash("path"), F.lit(n_batches))
    with default_settings(spark, batched_listing_conf(spark)):
        for batch_index in range(n_batches):
            restore_folder(archive_df.filter(batch_col == batch_index), input_dir)
            watch_folder(spark, input_dir, table_path, checkpoint).awaitTermination()
