"""Read and restore download folders archived as tables, with one row of ``path``, ``modified_at``
and ``content`` per file. Millions of small files are cheaper to store, copy and scan in this form.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.sources import task_io
from ladderlens.sources.folder import SUFFIX
from ladderlens.sources.storage import Location


def archived_snapshots(archive_df: DataFrame) -> DataFrame:
    """Return the archived snapshots as the same rows that reading the folder would produce."""
    path = F.col("path")
    return archive_df.filter(path.endswith(SUFFIX) & ~path.contains("/")).select(
        path.alias("source_file"), "modified_at", "content"
    )


def restore_folder(archive_df: DataFrame, folder: str) -> int:
    """Restore files missing from ``folder`` in parallel and return the archive's file count."""
    root = Location(archive_df.sparkSession, folder)
    root.make_folder()
    write_files = functools.partial(task_io.write_files, str(root))
    counts_df = archive_df.select("path", "content").mapInArrow(
        write_files, "n_files bigint"
    )
    return counts_df.agg(F.sum("n_files")).first()[0] or 0
