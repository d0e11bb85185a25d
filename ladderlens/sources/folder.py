"""Read the download folder as rows of ``source_file``, ``modified_at`` and ``content``.

A snapshot is a ``.json`` file at the top level of the folder. Spark's file source reads most of
them, but it skips zero-byte files and names that start with ``_`` or ``.``, cannot open names with
a colon, and lists non-ASCII names only under a UTF-8 locale. These files are read by name and
unioned with the scan result.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ladderlens.operators.joins import estimate_row_bytes, size_aware_join
from ladderlens.session import parallelism
from ladderlens.sources import task_io
from ladderlens.sources.scratch import materialize_with_metrics
from ladderlens.sources.storage import Location, escape_glob

SUFFIX = ".json"

# Spark's default file open cost of 4 MB results in one task per few dozen snapshots. These values
# pack about a thousand snapshots into each task.
BYTES_PER_TASK = 128 << 20
FILE_OPEN_COST_BYTES = 128 << 10

_SLOTS_PER_NAME = 64
_MAX_SLOTS = 1 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# In a URI, non-ASCII characters may be either literal or percent-encoded.
_COLON_OR_NOT_ASCII = r":|\P{ASCII}|%[89A-F]"


def read_folder(
    spark: SparkSession,
    folder: str,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read one row per snapshot, optionally filtering the file listing with ``choose``.

    Nearly all excluded files are pruned without being opened.
    """
    root = Location(spark, folder)
    scan_df = _scan(spark.read, root)
    listing_df = _list_snapshot_files(spark, root)
    needs_fallback = (F.col("size") == 0) | _is_unsupported_name(F.col("source_file"))
    listing_df, metrics = materialize_with_metrics(
        choose(listing_df) if choose else listing_df,
        n_names=F.count("*"),
        n_missed=F.count_if(needs_fallback),
        n_bytes=F.zeroifnull(F.sum(estimate_row_bytes(listing_df))),
        effort=F.zeroifnull(F.sum(F.col("size") + FILE_OPEN_COST_BYTES)),
    )
    n_tasks = max(
        metrics["effort"] // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if choose:
        scan_df = scan_df.filter(_build_path_prefilter(listing_df, metrics["n_names"]))
    files_df = _to_file_rows(scan_df).coalesce(n_tasks)
    if choose:
        files_df = size_aware_join(
            files_df,
            listing_df,
            ["source_file"],
            "left_semi",
            n_bytes=metrics["n_bytes"],
        )
    if metrics["n_missed"]:
        files_df = files_df.unionByName(
            read_files_by_name(listing_df.filter(needs_fallback), folder)
        )
    return files_df


def stream_folder(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream non-empty snapshots as they arrive, except those in :func:`list_unsupported_names`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default the source ignores files more than a week older than the newest it has seen, and
    # downloads keep the publisher's modification time.
    return _to_file_rows(
        _scan(reader.option("maxFileAge", "36500d"), Location(spark, folder))
    )


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file as one row, regardless of its name."""
    file = Location(spark, path)
    if not file.is_file():
        raise FileNotFoundError(f"no such file: {path}")
    listing_df = spark.range(1, numPartitions=1).select(
        F.lit(file.name).alias("source_file")
    )
    return _read_files_with_arrow(listing_df, file.parent)


def read_files_by_name(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read each file named in the ``source_file`` column from ``folder``.

    The listing is repartitioned before any file is opened, so file contents are not shuffled.
    """
    spark = listing_df.sparkSession
    repartitioned_df = listing_df.repartition(parallelism(spark), "source_file")
    return _read_files_with_arrow(repartitioned_df, Location(spark, folder))


def list_unsupported_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the snapshots whose file names Spark's file source does not support."""
    return _list_snapshot_files(spark, Location(spark, folder)).filter(
        _is_unsupported_name(F.col("source_file"))
    )


def _list_snapshot_files(spark: SparkSession, root: Location) -> DataFrame:
    """List the ``source_file`` and ``size`` of every snapshot in a single executor task."""
    list_files = functools.partial(task_io.list_files, str(root))
    listing_df = spark.range(1, numPartitions=1).mapInArrow(
        list_files, "source_file string, size long"
    )
    return listing_df.filter(F.col("source_file").endswith(SUFFIX))


def _is_unsupported_name(file_name: Column) -> Column:
    return file_name.rlike(r"\A[_.]|:|\P{ASCII}")


def _build_path_prefilter(listing_df: DataFrame, n_names: int) -> Column:
    """Build a bounded-size path filter that matches all listed files, with few false positives.

    This is a single-hash Bloom filter. Unlike a join, it prunes files before any are opened.
    """
    bucket_flags = bytearray(min(_SLOTS_PER_NAME * (n_names + 1), _MAX_SLOTS))

    def hash_to_bucket(file_name: Column) -> Column:
        return F.pmod(F.hash(file_name), F.lit(len(bucket_flags)))

    for (bucket,) in (
        listing_df.select(hash_to_bucket(F.col("source_file")))
        .distinct()
        .toLocalIterator()
    ):
        bucket_flags[bucket] = 1
    encoded_name = F.substring_index("_metadata.file_path", "/", -1)
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return F.substr(
        F.lit(bytes(bucket_flags)), hash_to_bucket(file_name) + 1, F.lit(1)
    ) == F.lit(b"\x01")


def _read_files_with_arrow(listing_df: DataFrame, root: Location) -> DataFrame:
    read_files = functools.partial(task_io.read_files, str(root))
    return (
        listing_df.select("source_file")
        .mapInArrow(
            read_files, "source_file string, modified_at timestamp, content binary"
        )
        .withColumn("content", F.col("content").cast("string"))
    )


def _scan(reader: DataFrameReader | DataStreamReader, root: Location) -> DataFrame:
    # Recursive lookup disables partition discovery. Otherwise a subfolder such as "year=2020"
    # would be treated as a partition and the top-level files would be ignored.
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(pathGlobFilter=f"[!_.]*{SUFFIX}", recursiveFileLookup=True)
        .load(escape_glob(str(root)))
    )
    # Filtering on the metadata column prunes the file list, so excluded files are never opened.
    return files_df.filter(
        _is_supported_direct_child(F.col("_metadata.file_path"), root)
    )


def _to_file_rows(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(
        F.substring_index("path", "/", -1).alias("source_file"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string"),
    )


def _is_supported_direct_child(uri: Column, root: Location) -> Column:
    """Check whether a file under ``root`` is a direct child with a name Spark reads reliably."""
    root_depth = len([part for part in str(root).split("/") if part])
    is_child = F.regexp_count(uri, F.lit("[^/]+")) == root_depth + 1
    return is_child & ~F.substring_index(uri, "/", -1).rlike(_COLON_OR_NOT_ASCII)
