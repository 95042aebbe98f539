"""File system operations for tables, using the Hadoop FileSystem API so that they work wherever Spark can write."""

from __future__ import annotations

import copy
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File creation is not atomic on the local file system: the existence check is a separate step.
_claim_lock = threading.Lock()


class HadoopPath:
    """A file or directory on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark's file sources report it."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def any_partition(self) -> str | None:
        """Return the name of any `column=value` partition subdirectory, without fetching the full listing."""
        entries = self._files.listStatusIterator(self._path) if self.exists() else None
        while entries and entries.hasNext():
            if "=" in (name := entries.next().getPath().getName()):
                return name
        return None

    def partition_levels(self) -> list[str]:
        """Return the partition column names below this path, outermost first, or an empty list if there are none."""
        name = self.any_partition()
        return (
            [name.partition("=")[0], *(self / name).partition_levels()] if name else []
        )

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return bool(self._files.globStatus(self._path))

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def empty_files(self) -> dict[str, int]:
        """Map each zero-byte file in this directory to its modification time. Spark's file sources skip these files."""
        empty_entries = [
            entry
            for entry in self._files.listStatus(self._path)
            if entry.getLen() == 0 and entry.isFile()
        ]
        return {
            entry.getPath().getName(): entry.getModificationTime()
            for entry in empty_entries
        }

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.createNewFile(self._path)

    def claim(self) -> bool:
        """Create this file exclusively. Return False if it exists or another writer is creating it."""
        try:
            with _claim_lock:
                return self._files.createNewFile(self._path)
        except Py4JJavaError:
            if self.exists():
                return False
            raise

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(text.encode())

    @contextmanager
    def temporary_folder(self, name: str | None = None) -> Iterator[HadoopPath]:
        """Create a subdirectory and delete it on exit. It is left in place if the block raises."""
        temp_dir = self / (name or uuid.uuid4().hex)
        if name and temp_dir.exists():
            raise FileExistsError(temp_dir.path)
        temp_dir.make_folder()
        yield temp_dir
        self._files.delete(temp_dir._path, True)

    @contextmanager
    def temporary_marker(self, name: str) -> Iterator[None]:
        """Create an empty marker file in this directory and delete it on exit. It is left in place if the block raises."""
        marker = self / name
        if not self._files.createNewFile(marker._path):
            raise FileExistsError(marker.path)
        yield
        self._files.delete(marker._path, False)
