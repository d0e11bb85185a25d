"""List, create and rename folders through the session's Hadoop file systems.

Using Hadoop ensures that paths resolve as they do in ``spark.read``, with the same credentials.
This module handles only paths and file names, never table data.
"""

import contextlib
import copy
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or folder on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified path, such as ``hdfs://host/stats``."""
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return self._at(self._path.suffix(f"/{name}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return self._at(self._path.getParent())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self, pattern: str = "*", *, folders_only: bool = False) -> list[str]:
        """Return sorted entry names matching a glob pattern, or ``[]`` if the folder is missing."""
        entries = (
            entry
            for entry in self._list(pattern)
            if not (folders_only and entry.isFile())
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern without fetching their names from the JVM."""
        return len(self._list(pattern))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def write_lines(self, lines: Iterable[str]) -> None:
        """Write ``lines`` to a new file, failing if it already exists."""
        with contextlib.closing(self._fs.create(self._path, False)) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())

    def read_lines(self) -> list[str]:
        with contextlib.closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode().splitlines()

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def _list(self, pattern: str) -> list:
        if not self.exists():
            return []
        return self._fs.listStatus(self._path, self._hadoop.GlobFilter(pattern))

    def _at(self, path: object) -> "Location":
        location = copy.copy(self)
        location._path = path
        return location


class TemporaryFolder:
    """A uniquely named folder that is deleted on application exit unless removed earlier.

    This is the only place where the library deletes files.
    """

    def __init__(self, parent: Location, prefix: str):
        self._made = parent / f"{prefix}-{uuid.uuid4().hex}"
        self._made.make_folder()
        self._made._fs.deleteOnExit(self._made._path)

    def __str__(self) -> str:
        return str(self._made)

    def remove(self) -> None:
        self._made._fs.delete(self._made._path, True)
        self._made._fs.cancelDeleteOnExit(self._made._path)
