"""Streaming sources for folders of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ladderlens.sources.storage import escape_glob

# Cap the micro-batch size to limit how much of a backlog is reprocessed after a restart.
BYTES_PER_BATCH = 1 << 40


def stream_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder or its subfolders."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=BYTES_PER_BATCH,
        maxFileAge="36500d",
    )
    return reader.parquet(escape_glob(folder))
