"""Executor-side file listing and reads and writes by name, which Spark's data sources lack.

Python workers have no Hadoop client, so they access storage through Arrow filesystems.
This module is pickled by value, so the library does not need to be installed on the executors.
"""

import itertools
import posixpath
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

BATCH_BYTES = 32 << 20
NAMES_PER_BATCH = 10_000

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a folder URI, which must include a scheme."""
    scheme, _, remainder = folder.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), remainder
    authority, _, path = remainder.removeprefix("//").partition("/")
    scheme = ARROW_SCHEMES.get(scheme, scheme)
    fs, root = arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return fs, posixpath.join(root, path)


def list_files(folder: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``source_file`` and ``size`` of each file in the folder, non-recursively."""
    fs, root = resolve_filesystem(folder)
    entries = (
        entry
        for entry in fs.get_file_info(arrow_fs.FileSelector(root))
        if entry.is_file
    )
    for batch in itertools.batched(entries, NAMES_PER_BATCH):
        rows = [{"source_file": entry.base_name, "size": entry.size} for entry in batch]
        yield pa.RecordBatch.from_pylist(rows)


def read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each ``source_file`` and yield batches of name, modification time and binary content."""
    fs, root = resolve_filesystem(folder)
    rows, buffered_bytes = [], 0
    for batch in batches:
        for name in batch["source_file"].to_pylist():
            path = f"{root}/{name}"
            with fs.open_input_file(path) as stream:
                content = stream.read()
            modified_at = fs.get_file_info(path).mtime
            rows.append(
                {"source_file": name, "modified_at": modified_at, "content": content}
            )
            buffered_bytes += len(name) + len(content)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to its ``path`` in the folder and yield the file count per batch.

    Files are written under a temporary name first, so readers never see a partial file. Existing
    files are skipped, which also lets a retried task resume where the previous attempt stopped.
    """
    fs, root = resolve_filesystem(folder)
    created_dirs = {root}
    for batch in batches:
        for name, content in zip(batch["path"].to_pylist(), batch["content"]):
            path = posixpath.normpath(f"{root}/{name}")
            if not path.startswith(f"{root}/"):
                raise ValueError(f"the path {name!r} leads out of the folder")
            if fs.get_file_info(path).is_file:
                continue
            parent = posixpath.dirname(path)
            if parent not in created_dirs:
                fs.create_dir(parent)
                created_dirs.add(parent)
            temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            fs.move(temp_path, path)
        yield pa.RecordBatch.from_pydict({"n_files": [batch.num_rows]})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
