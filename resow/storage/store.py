"""Versioned tables with atomic overwrites of season partitions.

Every write goes to a new ``version=`` directory, which becomes visible only once it is recorded in
the table's commit log. A job that fails partway therefore changes nothing, reruns are always safe,
and no directory has to be renamed, which is not atomic on object stores. Writers use optimistic
concurrency instead of locks: if two overwrite the same partition, the second to commit is rejected.
See ``resow.storage.expiry`` for garbage collection.
"""

import json
import re
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from resow.storage.commits import Commit, CommitLog
from resow.storage.exact_csv import csv_writer, read_csv
from resow.storage.files import Folder
from resow.storage.scratch import new_scratch_dir

SCHEMA_FILE = "_schema.json"
# Subdirectory of a version. Each empty ``<table>/<version>`` marker retains the version it names.
REFERENCES_DIR = "_references"
PINS_DIR = "pins"


class NotStoredError(LookupError):
    """The requested table, season or version has not been written, or has expired."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same partition after this write began."""


@dataclass(frozen=True)
class Draft:
    """An uncommitted version. As a context manager, it commits on success and aborts on error."""

    versions: "Versions"
    # The table snapshot at the start of this write.
    base: Commit
    version: Folder
    # The output directory for ``write`` within the version.
    folder: Folder
    # Whether to append to existing partitions instead of overwriting them.
    appends: bool

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        if exc_type is None:
            self.publish()
        else:
            self.abandon()

    @property
    def path(self) -> str:
        """The table-relative path of this write, for ``Store.read_version`` and ``Store.pin``."""
        return self.folder.path.removeprefix(f"{self.versions.folder.path}/")

    def into(self, partition: str) -> "Draft":
        """Create a partition directory and return a copy of this draft that writes to it."""
        (self.version / partition).create()
        return replace(self, folder=self.version / partition)

    def write(
        self, rows: DataFrame, csv: bool = False, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``rows`` as Parquet or CSV, along with a schema file."""
        self.folder.write_text(SCHEMA_FILE, rows.schema.json())
        writer = csv_writer(rows) if csv else rows.write.format("parquet")
        writer.mode("append").partitionBy(*partition_by).save(self.folder.path)

    def refer_to(self, target: "Versions", path: str) -> None:
        """Reference a write to another table in the store, retaining it as long as this version."""
        # Expiry writes a tombstone and then checks for references; this uses the opposite order.
        # In a race, whichever runs second therefore sees the other's marker.
        (self.version / REFERENCES_DIR / target.folder.name).write_text(
            version_of(path)
        )
        if target.log.is_noted("removed", version_of(path)):
            raise NotStoredError(
                f"{path} of {target.folder.path} is expiring or has expired"
            )
        target.require(path)

    def publish(self) -> Commit:
        """Commit the version, failing if any of its partitions changed since the base commit."""
        log = self.versions.log
        version_name = self.version.name
        partitions = self._partitions()
        if log.is_noted("abandoned", version_name):
            raise NotStoredError(f"{self.version.path} was abandoned")
        while True:
            head = log.head()
            conflicts = [
                part for part in partitions if head.paths(part) != self.base.paths(part)
            ]
            if conflicts:
                log.note("refused", version_name, partitions)
                raise ConcurrentWriteError(
                    f"{', '.join(conflicts)} of {self.versions.folder.path} was published anew"
                    " while this job ran; run it again"
                )
            retained = head.live if self.appends else {}
            live = {
                **head.live,
                **{
                    part: [*retained.get(part, ()), version_name] for part in partitions
                },
            }
            commit = Commit(
                head.number + 1, time.time(), version_name, partitions, live
            )
            if log.append(commit):
                return commit

    def abandon(self) -> None:
        """Abort the write, making the version eligible for garbage collection."""
        self.versions.log.note("abandoned", self.version.name, self._partitions())

    def _partitions(self) -> list[str]:
        return self.version.matches(
            "/".join(f"{column}=*" for column in self.versions.partition_by)
        )


class Versions:
    """The versions of a single table with Hive-style partitioning."""

    def __init__(self, folder: Folder, *partition_by: str):
        self.folder = folder
        self.partition_by = partition_by
        self.log = CommitLog(folder)

    def begin(self, appends: bool = False, base: Commit | None = None) -> Draft:
        """Start a write. If it depends on an earlier read, pass that read's commit as ``base``."""
        base = base or self.log.head()
        version_dir = self.folder.make_own(f"version={base.number + 1:010d}-")
        return Draft(self, base, version_dir, version_dir, appends)

    def require(self, path: str) -> None:
        """Raise ``NotStoredError`` if the table-relative path does not exist."""
        if not self.folder.has(path):
            raise NotStoredError(
                f"{self.folder.path} has no {path}; it may have expired"
            )

    def read(self, paths: Sequence[str], csv: bool = False) -> DataFrame:
        """Read the given relative paths, including each row's source ``version`` as a column."""
        if not paths:
            raise NotStoredError(f"nothing is stored in {self.folder.path}")
        schema_dir = self.folder / max(paths)
        if not schema_dir.has(SCHEMA_FILE):
            schema_dir = self.folder / version_of(max(paths))
        schema = StructType.fromJson(json.loads(schema_dir.read_text(SCHEMA_FILE)))
        schema.add("version", "string")
        spark, root = self.folder.spark, self.folder.path
        input_paths = [(self.folder / path).path for path in paths]
        if csv:
            df = read_csv(spark, input_paths, schema, basePath=root)
        else:
            df = (
                spark.read.schema(schema).option("basePath", root).parquet(*input_paths)
            )
        return df.select(*schema.names)

    def read_partitions(self, commit: Commit, partitions: Iterable[str]) -> DataFrame:
        """Read all versions that make up the given partitions as of ``commit``."""
        paths = [path for partition in partitions for path in commit.paths(partition)]
        if paths or commit.version is None:
            return self.read(paths)
        return self.read([commit.version]).filter("false")


class PartitionedTable:
    """A Parquet table with dynamic partition overwrite semantics."""

    def __init__(self, folder: Folder, *partition_by: str):
        self.versions = Versions(folder, *partition_by)
        self.partition_by = partition_by

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Sequence] = (),
        split_by: Sequence[str] = (),
    ) -> None:
        """Atomically overwrite the partitions present in ``rows``.

        The listed ``partitions`` are overwritten even if they receive no rows. ``split_by`` adds
        subpartition columns so that readers can prune within each partition.
        """
        with self.versions.begin() as draft:
            draft.write(rows, partition_by=[*self.partition_by, *split_by])
            for values in partitions:
                draft.into(self.partition_name(values))

    def read(self) -> DataFrame:
        """Read the latest snapshot of all partitions."""
        head = self.versions.log.head()
        return self.versions.read_partitions(head, head.live).drop("version")

    def read_partition(self, *values, csv: bool = False) -> DataFrame:
        """Read the latest version of the partition with the given values."""
        return self.versions.read([self.path_of(*values)], csv).drop("version")

    def path_of(self, *values) -> str:
        """Return the relative path of a partition's latest version."""
        partition = self.partition_name(values)
        current_paths = self.current()
        if partition not in current_paths:
            available = ", ".join(sorted(current_paths)) or "nothing"
            raise NotStoredError(
                f"{self.versions.folder.path} has no {partition}; it has {available}"
            )
        return current_paths[partition]

    def current(self) -> dict[str, str]:
        """Map each partition name to the relative path of its latest committed version."""
        head = self.versions.log.head()
        return {partition: head.paths(partition)[-1] for partition in head.live}

    def partition_name(self, values: Sequence) -> str:
        """Build a partition's path within a version, such as ``season=2019``."""
        pairs = zip(self.partition_by, values, strict=True)
        return "/".join(f"{column}={value}" for column, value in pairs)


class Store:
    """All job outputs under one root directory, addressed by name and season."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def table(self, name: str, *partition_by: str) -> PartitionedTable:
        """Return the named table, partitioned by the given columns."""
        return PartitionedTable(self.root / name, *partition_by)

    def versions(self, name: str) -> Versions:
        """Return the versions of an output that is partitioned by season."""
        return self._output(name).versions

    def publishing(self, name: str, season: int) -> Draft:
        """Start a draft that overwrites the season's output on commit."""
        table = self._output(name)
        return table.versions.begin().into(table.partition_name([season]))

    def write(self, name: str, season: int, rows: DataFrame, csv: bool = False) -> str:
        """Overwrite a season's output and return its relative path for ``read_version``."""
        with self.publishing(name, season) as draft:
            draft.write(rows, csv)
        return draft.path

    def read_version(self, name: str, path: str, csv: bool = False) -> DataFrame:
        """Read a specific version. Superseded versions remain readable until they expire."""
        self.versions(name).require(path)
        return self.versions(name).read([path], csv).drop("version")

    def read(self, name: str, season: int, csv: bool = False) -> DataFrame:
        """Read a season's output. ``csv`` must match the format it was written in."""
        return self._output(name).read_partition(season, csv=csv)

    def path_of(self, name: str, season: int) -> str:
        """Return the season's current relative path, for ``read_version`` and ``pin``."""
        return self._output(name).path_of(season)

    def folder(self, name: str, season: int) -> Folder:
        """Return the directory containing the season's output files."""
        return self.root / name / self.path_of(name, season)

    def seasons(self, name: str) -> list[int]:
        """List the seasons for which an output is stored."""
        return sorted(
            int(partition_name.partition("=")[2])
            for partition_name in self._output(name).current()
        )

    def pin(self, label: str, name: str, path: str) -> None:
        """Protect a version of an output from expiry, replacing the label's previous pin."""
        with self._pinning(label) as draft:
            draft.refer_to(self.versions(name), path)

    def unpin(self, label: str) -> None:
        """Release the version pinned under ``label``."""
        self._pinning(label).publish()

    def _pinning(self, label: str) -> Draft:
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label has only letters, digits, '_', '.' and '-', not {label!r}"
            )
        return Versions(self.root / PINS_DIR, "label").begin().into(f"label={label}")

    def _output(self, name: str) -> PartitionedTable:
        return self.table(name, "stored_season")


def open_store(spark: SparkSession, root: str | None) -> Store:
    """Open the store at ``root``, defaulting to an empty store in the scratch directory."""
    return Store(spark, root or new_scratch_dir(spark, "store"))


def version_of(path: str) -> str:
    """Extract the version directory name from a table-relative path."""
    return path.partition("/")[0]
