"""Streaming tables produce the same results regardless of arrival order or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from resow import DEFAULTS, Settings
from resow.plans.catalog import QUERIES
from resow.plans.statements import has_statement, build_statement
from resow.sources.exports import get_typed_lines
from resow.sources.schemas import ORDERS
from resow.sources.tables import StreamingTables, Tables
from resow.sources.uploads import get_accepted_exports
from resow.storage.files import Folder
from resow.streaming import live, queries
from tests.compare import assert_same_rows, column_by_key, run_reference_sql
from tests.odd import make_edge_case_tables
from tests.rows import add_file, contact, export_line, numbered_lines, order, upload

STREAMING_TABLES = ("order_lines", "crm_contacts", "upload_lines")
STREAMING_QUERIES = [
    name for name in QUERIES if name.startswith("stream_") and has_statement(name)
]


def delete_last_commit(store_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    (commits,) = store_dir.glob("*/checkpoint/commits")
    last = max(commits.glob("[0-9]*"), key=lambda path: int(path.name))
    for file in (
        *commits.glob(f"{last.name}.*"),
        *commits.glob(f".{last.name}.*"),
        last,
    ):
        file.unlink()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_handles_out_of_order_rows_backdated_files_and_restarts(
    spark, tables, tmp_path, name
):
    inputs = make_edge_case_tables(seed=2, lines=1500)
    rng = random.Random(5)
    shuffled = {
        table: rng.sample(inputs[table], len(inputs[table]))
        for table in STREAMING_TABLES
    }
    data_dir = tables(
        **{
            table: rows
            for table, rows in inputs.items()
            if table not in STREAMING_TABLES
        }
    )
    for batch_index, age_days in enumerate([0, 500, 0]):
        for table, rows in shuffled.items():
            add_file(data_dir, table, rows[batch_index::3], age_days)
        result = QUERIES[name](spark, data_dir, store_dir=str(tmp_path))
        assert_same_rows(result, run_reference_sql(build_statement(name), data_dir))
        if batch_index == 1:
            delete_last_commit(tmp_path)


def test_streams_from_table_partitioned_by_season(spark, small_dir, tmp_path):
    lines = Tables(spark, small_dir).read("order_lines")
    lines.write.partitionBy("season").parquet(str(tmp_path / "order_lines.parquet"))
    expected = run_reference_sql(build_statement("stream_customer_status"), small_dir)
    assert_same_rows(queries.stream_customer_status(spark, str(tmp_path)), expected)


def test_late_arriving_orders_update_earlier_statuses(spark, tables, tmp_path):
    data_dir = tables(order_lines=[order("NE1", 2017), order("NE1", 2019)])

    def get_statuses() -> dict:
        status_df = queries.stream_customer_status(
            spark, data_dir, store_dir=str(tmp_path)
        )
        return column_by_key(status_df.filter("season >= 2017"), "status", "season")

    assert get_statuses() == {2017: "new", 2018: "churn", 2019: "regained"}
    add_file(data_dir, "order_lines", [order("NE1", 2018), order("NE1", 2013)])
    assert get_statuses() == {2017: "regained", 2018: "retained", 2019: "retained"}


@pytest.mark.parametrize("first", ["order_lines", "crm_contacts"])
def test_follow_up_join_matches_regardless_of_arrival_order(
    spark, tables, tmp_path, first
):
    join_inputs = {
        "order_lines": [order("NE1", 2019)] * 2,
        "crm_contacts": [contact("NE1", "14.1.2019"), contact("NE1", "15.1.2019")] * 2,
    }
    data_dir = tables(**{first: join_inputs.pop(first)})
    assert queries.stream_contact_follow_up(
        spark, data_dir, store_dir=str(tmp_path)
    ).isEmpty()
    add_file(data_dir, *join_inputs.popitem())
    (row,) = queries.stream_contact_follow_up(
        spark, data_dir, store_dir=str(tmp_path)
    ).collect()
    assert (row.activity_date.day, row.next_order.day, row.lines, row.qty) == (
        14,
        15,
        2,
        20,
    )


def test_newer_upload_supersedes_ingested_upload(spark, tables, tmp_path):
    data_dir = tables()
    for upload_id, customer in enumerate(["NE1", "NE2"], start=1):
        line = export_line(order(customer, 2019), ORDERS.fields).encode()
        add_file(data_dir, "uploads", [upload(upload_id)])
        add_file(data_dir, "upload_lines", numbered_lines({upload_id: [line]}))
        sources = StreamingTables(spark, data_dir)
        exports = get_accepted_exports(sources.uploads, sources.upload_lines)
        validated_df = live.ExportIngest(exports, Folder(spark, tmp_path)).catch_up()
        assert [
            row.customer_id for row in get_typed_lines(validated_df, ORDERS).collect()
        ] == [customer]


def test_failed_batch_write_is_retried_on_restart(spark, tables, tmp_path):
    data_dir = tables(order_lines=[order("NE1", 2019)])
    for _ in range(2):
        add_file(data_dir, "order_lines", [order("NE1", 2019)])

    def build_totals_stream():
        one_file_per_batch = StreamingTables(spark, data_dir, batch_bytes=1)
        return live.retailer_totals(
            one_file_per_batch.orders, Folder(spark, tmp_path), DEFAULTS
        )

    failing_stream = build_totals_stream()
    failing_stream.finish = lambda df: df.filter("assert_true(lines < 2) IS NULL")
    with pytest.raises(StreamingQueryException):
        failing_stream.catch_up()
    assert failing_stream.table.read().first().lines == 1
    assert build_totals_stream().catch_up().first().lines == 3


def test_resuming_stream_with_different_first_season_raises(spark, small_dir, tmp_path):
    queries.stream_customer_status(spark, small_dir, DEFAULTS, str(tmp_path))
    shifted_settings = Settings(first_season=2014, run_season=2020)
    with pytest.raises(ValueError, match="first_season"):
        queries.stream_customer_status(
            spark, small_dir, shifted_settings, str(tmp_path)
        )
