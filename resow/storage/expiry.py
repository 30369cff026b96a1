"""Version retention and garbage collection for a store.

A version is retained if it is visible to readers, is still being written, or is referenced by a
retained version. For example, a model references its feature table, and a pin can reference any
write.

The library never deletes pre-existing data. It deletes only version directories created by the
current run, and reports those from earlier runs, with their paths, for the storage owner to handle.
"""

import time
from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from resow.sources.tables import create_local_df
from resow.storage.commits import LOG_DIR, CommitLog
from resow.storage.files import Folder
from resow.storage.store import REFERENCES_DIR, Store

REMOVABLE_STATES = ("expired", "refused", "abandoned")
INVENTORY_SCHEMA = "output string, partitions array<string>, state string, stored_bytes bigint, path string"


class WriteRecord(NamedTuple):
    """Metadata for a single write to a table in the store."""

    output: str
    folder: Folder
    partitions: Sequence[str]
    # 'live': visible to readers.                 'open': in progress, or its writer was killed.
    # 'pinned': referenced by another version.    'replaced': may still be in use by older readers.
    # Otherwise one of ``REMOVABLE_STATES``.
    state: str


def list_writes(
    store: Store, grace_period: timedelta = timedelta()
) -> list[WriteRecord]:
    """List all writes to the store. Those replaced within ``grace_period`` are not yet expired."""
    writes = [
        write
        for table_name in _list_tables(store)
        for write in _list_table_writes(store, table_name, grace_period)
    ]
    references = {}
    for path in store.root.matches(f"*/version=*/{REFERENCES_DIR}/*/version=*"):
        table_name, version, _, *referenced = path.split("/")
        references.setdefault((table_name, version), []).append(tuple(referenced))

    stack = [
        (write.output, write.folder.name)
        for write in writes
        if write.state not in REMOVABLE_STATES
    ]
    reachable = set()
    while stack:
        referenced = references.pop(stack.pop(), [])
        reachable.update(referenced)
        stack += referenced
    return [
        (
            write._replace(state="pinned")
            if write.state in REMOVABLE_STATES
            and (write.output, write.folder.name) in reachable
            else write
        )
        for write in writes
    ]


def build_inventory(store: Store, grace_period: timedelta = timedelta()) -> DataFrame:
    """Return one row per write with its state, current size in bytes and path."""
    rows = [
        (
            write.output,
            write.partitions,
            write.state,
            write.folder.size(),
            write.folder.path,
        )
        for write in list_writes(store, grace_period)
    ]
    return create_local_df(store.spark, rows, INVENTORY_SCHEMA)


def expire_versions(
    store: Store, grace_period: timedelta = timedelta()
) -> list[WriteRecord]:
    """Delete the removable versions written by this run, and return those left by other runs.

    Choose a ``grace_period`` longer than the longest-running read of a table. This is safe to
    interrupt at any point; calling it again completes the cleanup.
    """

    def list_removable_writes() -> list[WriteRecord]:
        return [
            write
            for write in list_writes(store, grace_period)
            if write.state in REMOVABLE_STATES
        ]

    tombstoned_paths = set()
    for write in list_removable_writes():
        if write.folder.is_own():
            log = CommitLog(store.root / write.output)
            log.note("removed", write.folder.name, write.partitions)
            tombstoned_paths.add(write.folder.path)
    # List again to catch any reference created before the tombstone was written.
    still_removable = list_removable_writes()
    for write in still_removable:
        if write.folder.path in tombstoned_paths:
            write.folder.remove_own()
    return [write for write in still_removable if write.folder.is_folder()]


def _list_tables(store: Store) -> list[str]:
    """List the store's tables, including those that live tables nest one level deeper."""
    patterns = (
        f"{table_glob}/{marker}"
        for table_glob in ("*", "*/*")
        for marker in (LOG_DIR, "version=*")
    )
    paths = (path for pattern in patterns for path in store.root.matches(pattern))
    return sorted({path.rpartition("/")[0] for path in paths})


def _list_table_writes(
    store: Store, table_name: str, grace_period: timedelta
) -> Iterator[WriteRecord]:
    table_dir = store.root / table_name
    log = CommitLog(table_dir)
    # List directories before reading the log, so a write finishing in between is not misclassified.
    states = {version: ((), "open") for version in table_dir.matches("version=*")}
    for state in ("refused", "abandoned"):
        states |= {
            version: (partitions, state)
            for version, partitions in log.noted(state).items()
        }

    history = log.history()
    cutoff = time.time() - grace_period.total_seconds()
    recently_live = set()
    for commit, next_commit in pairwise(history):
        if grace_period and next_commit.time > cutoff:
            recently_live |= commit.needed
    live = history[-1].needed if history else set()
    for commit in history:
        superseded_state = "replaced" if commit.version in recently_live else "expired"
        states[commit.version] = (
            commit.partitions,
            "live" if commit.version in live else superseded_state,
        )
    return (
        WriteRecord(table_name, table_dir / version, *states[version])
        for version in sorted(states)
    )
