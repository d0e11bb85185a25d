"""Crash-safe replacement of files in a Parquet table.

Spark's overwrite modes delete a partition before its replacement is in place, so a job that fails
in between loses a whole month of data. This module writes new files to a staging folder first and
then renames them into the table. It uses the following folders, which Parquet readers ignore::

    _staging/<run>/new     write in progress; abandoned if the job fails
    _swapping              fully written and being moved in; the next job resumes after a failure
    _replaced/<run>/old    backup of the replaced files
    _generation/<run>      identifies the latest rewrite, for readers that track the table's files
"""

import logging
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime

from ladderlens.sources.storage import Location

log = logging.getLogger(__name__)

STAGING = "_staging"
SWAPPING = "_swapping"
REPLACED = "_replaced"
GENERATION = "_generation"

_OUTDATED_MANIFEST = "outdated.txt"


def new_staging_folder(table: Location) -> Location:
    """Return a unique staging path on the table's file system, without creating it."""
    return table / STAGING / _generate_run_id() / "new"


def swap_in(
    table: Location, staging_folder: Location, outdated_paths: Iterable[str]
) -> None:
    """Move staged files into the table, replacing the files or folders in ``outdated_paths``."""
    (staging_folder / GENERATION / staging_folder.parent.name).make_folder()
    (staging_folder.parent / _OUTDATED_MANIFEST).write_lines(
        [*table.names(GENERATION), *outdated_paths]
    )
    staging_folder.parent.move_to(table / SWAPPING)
    finish_swap(table)


def is_swapping(table: Location) -> bool:
    """Return whether a swap is incomplete, in which case the table may be missing files."""
    return (table / SWAPPING).exists()


def generation(table: Location) -> str:
    """Return the generation ID, which changes when a rewrite removes files but not on appends."""
    return "".join((table / GENERATION).names()) or "original"


def finish_swap(table: Location) -> None:
    """Resume and complete the table's pending swap. This is a no-op if there is none."""
    if not is_swapping(table):
        return
    staging_folder = table / SWAPPING / "new"
    backup_folder = table / SWAPPING / "old"
    outdated_paths = (table / SWAPPING / _OUTDATED_MANIFEST).read_lines()
    for name in outdated_paths:
        backup = backup_folder / name
        if not backup.exists():
            backup.parent.make_folder()
            (table / name).move_to(backup)
    for name in staging_folder.names(folders_only=True):
        source = staging_folder / name
        target = table / name
        if target.exists():
            for file_name in source.names():
                (source / file_name).move_to(target / file_name)
        else:
            source.move_to(target)
    (table / REPLACED).make_folder()
    (table / SWAPPING).move_to(table / REPLACED / _generate_run_id())
    log.info("replaced %d files or partitions of %s", len(outdated_paths), table)


def list_leftover_folders(table: Location) -> list[str]:
    """List the table's backups, then its abandoned staging folders, each sorted oldest first."""
    folders = (table / REPLACED, table / STAGING)
    return [f"{folder}/{name}" for folder in folders for name in folder.names()]


def _generate_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
