"""Directory and small-file operations on any file system that Spark supports.

PySpark has no API for this, so this is the only module that calls Hadoop's FileSystem via the JVM.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Randomly named directories created by this run. No other directory is ever deleted.
_own_folders: set[str] = set()


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = _resolve_hadoop_path(self.spark, self.path)
        return fs.makeQualified(path).toString()

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or directory called ``name``."""
        fs, path = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        return fs.exists(path)

    def size(self) -> int:
        """Return the recursive size of this directory in bytes, or 0 if it does not exist."""
        fs, path = _resolve_hadoop_path(self.spark, self.path)
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        fs, path = _resolve_hadoop_path(self.spark, self.path)
        return fs.isDirectory(path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = _resolve_hadoop_path(self.spark, self.path)
        fs.mkdirs(path)

    def make_own(self, prefix: str) -> "Folder":
        """Create a randomly named subdirectory that this run owns and may delete."""
        folder = self / f"{prefix}{uuid.uuid4().hex}"
        folder.create()
        _own_folders.add(folder.qualified())
        return folder

    def is_own(self) -> bool:
        """Return whether this run created the directory with ``make_own``."""
        return self.qualified() in _own_folders

    def remove_own(self) -> None:
        """Delete the directory if this run owns it; otherwise raise ``PermissionError``."""
        if not self.is_own():
            raise PermissionError(f"{self.path} was not made by this run")
        fs, path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(path, True)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        fs, path = _resolve_hadoop_path(self.spark, f"{self.path}/{pattern}")
        depth = pattern.count("/") + 1
        matched_paths = (
            status.getPath().toString() for status in fs.globStatus(path) or ()
        )
        return sorted("/".join(match.split("/")[-depth:]) for match in matched_paths)

    def stamp(self, name: str) -> tuple[int, int]:
        """Return the size and modification time of a file or directory."""
        fs, path = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        modified_at = fs.getFileStatus(path).getModificationTime()
        return fs.getContentSummary(path).getLength(), modified_at

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        fs, path = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, name: str, text: str) -> bool:
        """Atomically create a small text file; return False if it already exists.

        Only one concurrent caller succeeds on a local disk or a file system with atomic rename,
        such as HDFS. On an object store without atomic rename, two racing callers may both succeed.
        """
        temp_name = f".{uuid.uuid4().hex}.unfinished"
        self.write_text(temp_name, text)
        fs, source = _resolve_hadoop_path(self.spark, f"{self.path}/{temp_name}")
        _, target = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        try:
            if fs.getUri().getScheme() != "file":
                return not fs.exists(target) and fs.rename(source, target)
            # A local rename would overwrite an existing target, whereas a hard link fails.
            os.link(
                *(fs.makeQualified(path).toUri().getPath() for path in (source, target))
            )
            return True
        except FileExistsError:
            return False
        finally:
            fs.delete(source, False)

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small text file."""
        fs, path = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[Folder]:
    """Create a randomly named directory, and delete only that directory on exit."""
    folder = Folder(spark, parent).make_own("temporary-")
    try:
        yield folder
    finally:
        folder.remove_own()


def read_file_head(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read up to the first ``size`` bytes of a file, given a ``DataFrame.inputFiles`` URI."""
    fs, path = _resolve_hadoop_path(spark, unquote(uri))
    stream = fs.open(path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes, given a ``DataFrame.inputFiles`` URI."""
    fs, path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(path).getLen()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
