"""Tests that incremental loads match a full rebuild and recompute only affected customers."""

import random

import pytest

from resow import DEFAULTS, Settings, feature_table
from resow.cli import main
from resow.feature_table import ROWS, FeatureTable
from resow.operators.packing import KEYS
from resow.plans.statements import build_statement
from resow.sources.tables import Tables
from resow.storage.commits import CommitLog
from resow.storage.expiry import expire_versions
from resow.storage.store import NotStoredError, ConcurrentWriteError, Store
from tests.compare import assert_same_rows, rows_by_key, collect_rows, run_reference_sql
from tests.odd import make_edge_case_tables
from tests.rows import order, orders_from_quantities


@pytest.fixture
def table(spark, tmp_path) -> FeatureTable:
    return FeatureTable(Store(spark, str(tmp_path)), DEFAULTS)


@pytest.fixture
def lines(spark, tables):
    return lambda *rows: Tables(spark, tables(order_lines=rows)).orders


def test_out_of_order_loads_match_full_rebuild_across_compaction_and_expiry(
    spark, table, tables, lines, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_table, "COMPACT_AFTER", 3)
    rows = make_edge_case_tables(lines=1500)["order_lines"]
    random.Random(1).shuffle(rows)
    for start, end in [(0, 1300), (1300, 1400), (1400, 1500), (1500, len(rows))]:
        assert table.merge(lines(*rows[start:end]), f"up to {end}")
        expire_versions(Store(spark, str(tmp_path)))
        expected = run_reference_sql(
            build_statement("customer_features"), tables(order_lines=rows[:end])
        )
        assert_same_rows(table.read(), expected)
    assert len(list(tmp_path.glob("*/version=*"))) == 2
    with pytest.raises(NotStoredError):
        table.read("up to 1300")


def test_late_arriving_order_rebuilds_its_customer_and_updates_other_size_tiers(
    table, lines
):
    table.merge(
        lines(*orders_from_quantities({f"NE{n}": [n] for n in (1, 2, 3, 4)})), "first"
    )
    table.merge(lines(order("NE1", 2014, 50), order("NE2", 2014, -5)), "late")
    written_df = table.versions.read(table.versions.log.head().paths(ROWS)[-1:])
    assert {row.customer_id for row in written_df.collect()} == {"NE1"}

    columns = ["is_active", "size_tier", "touched", "old_is_active", "old_qty_lag1"]
    assert sorted(table.effect_of("late").select(*KEYS, *columns).collect()) == [
        ("NE1", 2014, 1, 0, 1, 0, 1),
        ("NE1", 2015, 0, 3, 1, None, None),
        ("NE2", 2014, 0, None, 0, 0, 2),
        ("NE3", 2014, 0, 1, 0, 0, 3),
        ("NE4", 2014, 0, None, 0, 0, 4),
    ]
    assert rows_by_key(table.read("first"), *KEYS)["NE4", 2014]["size_tier"] == 3


def test_merge_is_atomic_and_idempotent(table, tables, lines, tmp_path, monkeypatch):
    first_order = order("NE1", 2013)
    late_order = order("NE1", 2013, 5)
    table.merge(lines(first_order), "first")
    rows_before = collect_rows(table.read())

    def fail_append(*_) -> bool:
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "append", fail_append)
        table.merge(lines(late_order), "late")
    assert_same_rows(table.read(), rows_before)

    path_args = ["--tables", tables(order_lines=[late_order]), "--store", str(tmp_path)]
    assert main(["merge", "late", "--season", "2019", *path_args]) == 0
    assert not table.merge(lines(late_order), "late") and table.loads() == [
        "first",
        "late",
    ]
    expected = run_reference_sql(
        build_statement("customer_features"),
        tables(order_lines=[first_order, late_order]),
    )
    assert_same_rows(table.read(), expected)


def test_merge_rejects_concurrent_write_and_mismatched_settings(
    spark, table, lines, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    original_rebuild = table._rebuilt

    def rebuild_after_concurrent_merge(*args):
        FeatureTable(store, DEFAULTS).merge(lines(order("NE1", 2014)), "fast")
        return original_rebuild(*args)

    monkeypatch.setattr(table, "_rebuilt", rebuild_after_concurrent_merge)
    with pytest.raises(ConcurrentWriteError):
        table.merge(lines(order("NE1", 2013)), "slow")
    assert table.loads() == ["fast"]
    with pytest.raises(ValueError, match="lags"):
        FeatureTable(store, Settings(lags=3)).merge(lines(), "other")
