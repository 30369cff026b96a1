"""Tests for concurrent write conflict detection and expiry of unreferenced versions."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from resow import Boosting, Settings, jobs
from resow.cli import main
from resow.sources.tables import Tables
from resow.storage import files
from resow.storage.commits import CommitLog
from resow.storage.expiry import expire_versions, list_writes
from resow.storage.files import Folder
from resow.storage.store import (
    Draft,
    NotStoredError,
    ConcurrentWriteError,
    Store,
    version_of,
)
from tests.rows import orders_from_quantities


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "the store"))


def begin_draft(store: Store, season: int = 2019, name: str = "notes") -> Draft:
    draft = store.publishing(name, season)
    draft.folder.write_text("note.txt", "something")
    return draft


def publish_version(store: Store, season: int = 2019) -> str:
    with begin_draft(store, season) as draft:
        return draft.path


def get_write_states(
    store: Store, *paths: str, grace: timedelta = timedelta()
) -> list[tuple[str, bool]]:
    """Return the state of each write and whether it still uses storage."""
    writes = {write.folder.name: write for write in list_writes(store, grace)}
    return [
        (writes[version].state, writes[version].folder.size() > 0)
        for version in map(version_of, paths)
    ]


def test_concurrent_writes_conflict_only_within_same_partition(store):
    stale_draft = begin_draft(store)
    other_season_draft = begin_draft(store, 2018)
    live_path = publish_version(store)
    with pytest.raises(ConcurrentWriteError, match="stored_season=2019"):
        stale_draft.publish()
    other_season_draft.publish()
    assert [store.path_of("notes", season) for season in (2018, 2019)] == [
        other_season_draft.path,
        live_path,
    ]


def test_concurrent_writers_commit_once_per_season_with_unique_commit_numbers(store):
    drafts = [begin_draft(store, 2016 + n % 4) for n in range(16)]
    with ThreadPoolExecutor(16) as pool:
        futures = [pool.submit(draft.publish) for draft in drafts]
    commits = [
        future.result()
        for future in futures
        if not isinstance(future.exception(), ConcurrentWriteError)
    ]
    assert sorted(commit.number for commit in commits) == [1, 2, 3, 4]
    live_versions = {
        version_of(store.path_of("notes", season)) for season in range(2016, 2020)
    }
    assert live_versions == {commit.version for commit in commits}


def test_read_avoids_directory_listing_and_full_commit_log_scan(store, monkeypatch):
    paths = [publish_version(store, 2018), *(publish_version(store) for _ in range(36))]
    lookups, original_has = [], Folder.has
    monkeypatch.delattr(Folder, "matches")
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: lookups.append(name) or original_has(folder, name),
    )
    assert store.path_of("notes", 2019) == paths[-1] and len(lookups) <= 12
    assert store.path_of("notes", 2018) == paths[0]


def test_expiry_retains_only_live_pinned_and_open_writes(store):
    old_path = publish_version(store)
    pinned_path = publish_version(store)
    store.pin("audit", "notes", pinned_path)
    stale_draft = begin_draft(store)
    abandoned_draft = begin_draft(store)
    open_draft = begin_draft(store, 2020)
    live_path = publish_version(store)
    abandoned_draft.abandon()
    with pytest.raises(ConcurrentWriteError):
        stale_draft.publish()
    unpublished_paths = (stale_draft.path, abandoned_draft.path, open_draft.path)
    for _ in range(2):
        assert expire_versions(store) == []
        assert get_write_states(
            store, old_path, pinned_path, *unpublished_paths, live_path
        ) == [
            ("expired", False),
            ("pinned", True),
            ("refused", False),
            ("abandoned", False),
            ("open", True),
            ("live", True),
        ]
    open_draft.publish()
    for invalid_operation in (
        abandoned_draft.publish,
        lambda: store.pin("late", "notes", old_path),
    ):
        with pytest.raises(NotStoredError):
            invalid_operation()
    store.unpin("audit")
    expire_versions(store)
    assert get_write_states(store, pinned_path, open_draft.path) == [
        ("expired", False),
        ("live", True),
    ]


def test_expiry_follows_references_only_from_retained_writes(store):
    referenced_path = publish_version(store)
    with begin_draft(store, name="summary") as summary:
        summary.refer_to(store.versions("notes"), referenced_path)
    store.pin("audit", "summary", summary.path)
    publish_version(store)
    begin_draft(store, name="summary").publish()
    expire_versions(store)
    assert (
        get_write_states(store, referenced_path, summary.path) == [("pinned", True)] * 2
    )
    store.unpin("audit")
    expire_versions(store)
    assert (
        get_write_states(store, referenced_path, summary.path)
        == [("expired", False)] * 2
    )


def test_replaced_version_is_retained_during_grace_period(store):
    old_path = publish_version(store)
    grace_period = timedelta(hours=1)
    publish_version(store)
    expire_versions(store, grace_period)
    assert get_write_states(store, old_path, grace=grace_period) == [("replaced", True)]


def test_version_pinned_during_expiry_is_retained(store, monkeypatch):
    old_path = publish_version(store)
    original_note = CommitLog.note
    publish_version(store)

    def pin_before_note(log: CommitLog, *args) -> None:
        store.pin("just-in-time", "notes", old_path)
        original_note(log, *args)

    monkeypatch.setattr(CommitLog, "note", pin_before_note)
    expire_versions(store)
    assert get_write_states(store, old_path) == [("pinned", True)]
    store.versions("notes").require(old_path)


def test_interrupted_expiry_completes_on_next_run(store, monkeypatch):
    *old_paths, _ = (publish_version(store) for _ in range(4))
    original_remove = Folder.remove_own

    def remove_and_interrupt(folder: Folder) -> None:
        original_remove(folder)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "remove_own", remove_and_interrupt)
        expire_versions(store)
    expire_versions(store)
    assert get_write_states(store, *old_paths) == [("expired", False)] * 3


def test_folders_not_created_by_current_run_are_reported_but_not_deleted(
    spark, store, tmp_path, monkeypatch
):
    old_path = publish_version(store)
    publish_version(store)
    copied_store = Store(
        spark, str(shutil.copytree(store.root.path, tmp_path / "copy"))
    )
    assert [write.folder.name for write in expire_versions(copied_store)] == [
        version_of(old_path)
    ]
    monkeypatch.setattr(files, "_own_folders", set())
    assert [write.folder.name for write in expire_versions(store)] == [
        version_of(old_path)
    ]
    assert (
        get_write_states(store, old_path)
        == get_write_states(copied_store, old_path)
        == [("expired", True)]
    )
    with pytest.raises(PermissionError):
        store.root.remove_own()


def test_expiry_retains_features_csv_referenced_by_model(spark, store, tables, capsys):
    inputs = Tables(
        spark, tables(order_lines=orders_from_quantities({"NE1": [1, 1, 0]}))
    )
    jobs.train(inputs, store, Settings(boosting=Boosting(trees=1)))
    referenced_path = store.path_of(jobs.SHEET, 2019)
    unreferenced_path, _ = (
        jobs.store_features_csv(spark.range(1), store, 2019) for _ in range(2)
    )
    expire_versions(store)
    assert get_write_states(store, referenced_path, unreferenced_path) == [
        ("pinned", True),
        ("expired", False),
    ]
    assert jobs.read_model_with_features(store, 2019, csv=True)[1].count() == 2
    with pytest.raises(NotStoredError, match="expired"):
        store.read_version(jobs.SHEET, unreferenced_path, csv=True)

    model_path = store.path_of(jobs.MODEL, 2019)
    store_args = ["--store", store.root.path]
    assert main(["pin", "model", "first", "--season", "2019", *store_args]) == 0
    begin_draft(store, name=jobs.MODEL).publish()
    assert (
        main(["versions", *store_args]) == 0
        and capsys.readouterr().out.count("|pinned") == 2
    )
    assert main(["unpin", "first", *store_args]) == 0
    expire_versions(store)
    assert (
        get_write_states(store, model_path, referenced_path) == [("expired", False)] * 2
    )
