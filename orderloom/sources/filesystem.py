"""File and folder operations that the DataFrame API lacks, for any file system Spark supports."""

from __future__ import annotations

import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path for Python workers."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, so that equivalent paths compare equal."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def age(self, path: str) -> float:
        """Return the number of seconds since the file was last modified."""
        mtime_ms = self._hadoop.getFileStatus(self._path(path)).getModificationTime()
        return time.time() - mtime_ms / 1000

    def has_entries(self, folder: str) -> bool:
        return (
            self.exists(folder)
            and self._hadoop.listStatusIterator(self._path(folder)).hasNext()
        )

    def names_in(self, folder: str, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``; empty for a missing folder."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def last_number(self, get_path: Callable[[int], str]) -> int:
        """Count the existing paths numbered 1, 2, 3, ... by binary search, without listing them."""
        upper = 1
        while self.exists(get_path(upper)):
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates, True, key=lambda n: not self.exists(get_path(n))
        )

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def claim(self, path: str) -> bool:
        """Atomically create an empty file. Return False if it already exists."""
        qualified_path = path if path.startswith("file:") else self.qualified(path)
        try:
            if qualified_path.startswith("file:"):
                # Check-and-create is not atomic on Hadoop's local file system.
                local_path = Path(qualified_path.removeprefix("file:"))
                local_path.parent.mkdir(parents=True, exist_ok=True)
                local_path.touch(exist_ok=False)
            else:
                self._hadoop.create(self._path(path), False).close()
        except (FileExistsError, Py4JJavaError):
            if not self.exists(path):
                raise
            return False
        return True

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file."""
        stream = self._hadoop.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        self._make_new_folder(path)
        self._hadoop.deleteOnExit(self._path(path))

    @contextmanager
    def short_lived_folder(self, path: str) -> Iterator[None]:
        """Create a new folder that is deleted when the context exits."""
        self._make_new_folder(path)
        try:
            yield
        finally:
            self._hadoop.delete(self._path(path), True)

    def _make_new_folder(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._hadoop.mkdirs(destination.getParent())
        try:
            succeeded = self._hadoop.rename(self._path(source), destination)
        except Py4JJavaError as error:
            raise OSError(f"Could not rename {source} to {target}") from error
        if not succeeded:
            raise OSError(f"Could not rename {source} to {target}")

    @contextmanager
    def revising(self, folder: str) -> Iterator[str]:
        """Yield a hidden staging path and commit its entries to ``folder`` on success."""
        revisions = Revisions(self, folder, f"{folder}/_revisions")
        revisions.finish()
        staging_path = f"{folder}/_revisions/_draft-{uuid.uuid4().hex}"
        yield f"{staging_path}/new"
        revisions.commit(staging_path, uuid.uuid4().hex)


class Revisions:
    """A commit protocol for replacing folder entries, with revision history under ``records``.

    A single rename commits a revision, after which its entries are swapped in one by one. If this is
    interrupted, the rest stay readable in ``pending`` until the next writer completes the swap.
    """

    def __init__(self, filesystem: FileSystem, folder: str, records: str):
        self._files = filesystem
        self._folder = folder
        self._records = records
        self._open = f"{records}/open"
        self.pending = f"{self._open}/new"

    def commit(self, staging_path: str, label: str) -> None:
        """Swap in the entries of ``<staging_path>/new``, archiving the ones they replace."""
        self.finish()
        self._files.claim(f"{staging_path}/label={label}")
        self._files.rename(staging_path, self._open)
        self.finish()

    def finish(self) -> None:
        filesystem = self._files
        for marker in filesystem.names_in(self._open, "label="):
            for name in filesystem.names_in(self.pending):
                if not name.startswith(("_", ".")):
                    if filesystem.exists(f"{self._folder}/{name}"):
                        filesystem.rename(
                            f"{self._folder}/{name}", f"{self._open}/old/{name}"
                        )
                    filesystem.rename(
                        f"{self.pending}/{name}", f"{self._folder}/{name}"
                    )
            filesystem.rename(
                self._open, f"{self._records}/{marker.removeprefix('label=')}"
            )

    def include(self, label: str = "") -> bool:
        """Return whether revision ``label`` is complete or, with no label, whether any exists."""
        return self._files.exists(f"{self._records}/{label}")
