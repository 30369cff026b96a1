"""Commit log that determines which writes to a table are visible, and in what order.

Entries are small, consecutively numbered files, and each number can be claimed only once. Each is a
full snapshot of the table state, so readers binary search for the latest without listing files.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from resow.storage.files import Folder

LOG_DIR = "_log"


class Commit(NamedTuple):
    """A committed write and the resulting table snapshot."""

    number: int
    # Unix timestamp in seconds.
    time: float
    # The version directory that was written, and the partitions it contains.
    version: str | None
    partitions: Sequence[str]
    # The live versions of each table partition, oldest first.
    live: Mapping[str, Sequence[str]]

    @property
    def needed(self) -> set[str]:
        """Versions a reader may open. The latest supplies the schema if there are no partitions."""
        return {
            self.version,
            *(version for versions in self.live.values() for version in versions),
        }

    def paths(self, partition: str) -> list[str]:
        """Return a partition's directories, relative to the table root."""
        return [f"{version}/{partition}" for version in self.live.get(partition, ())]


EMPTY_COMMIT = Commit(0, 0.0, None, (), {})


class CommitLog:
    """A table's commit history, with status markers for its discarded versions."""

    def __init__(self, table_dir: Folder):
        self.folder = table_dir / LOG_DIR

    def head(self) -> Commit:
        """Return the latest commit, or ``EMPTY_COMMIT`` (number 0) if there is none."""

        def is_unclaimed(number: int) -> bool:
            return not self.folder.has(_commit_filename(number))

        upper_bound = 1
        while not is_unclaimed(upper_bound):
            upper_bound *= 2
        return self.read(
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_unclaimed
            )
            - 1
        )

    def read(self, number: int) -> Commit:
        """Read the commit with the given number."""
        return (
            Commit(**json.loads(self.folder.read_text(_commit_filename(number))))
            if number
            else EMPTY_COMMIT
        )

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self.read(number + 1) for number in range(self.head().number)]

    def append(self, commit: Commit) -> bool:
        """Append a commit. Return False if another writer claimed its number first."""
        return self.folder.claim(
            _commit_filename(commit.number), json.dumps(commit._asdict())
        )

    def note(self, status: str, version: str, partitions: Sequence[str]) -> None:
        """Record that a version was 'refused' or 'abandoned', or is about to be 'removed'."""
        (self.folder / status).claim(version, json.dumps(list(partitions)))

    def is_noted(self, status: str, version: str) -> bool:
        """Return whether a version is marked with the given status."""
        return (self.folder / status).has(version)

    def noted(self, status: str) -> dict[str, list[str]]:
        """Return the versions marked with the given status, mapped to their partitions."""
        status_dir = self.folder / status
        return {
            name: json.loads(status_dir.read_text(name))
            for name in status_dir.matches("version=*")
        }


def _commit_filename(number: int) -> str:
    return f"{number:010d}.json"
