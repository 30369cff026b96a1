"""Tests for uploads, export ingestion and quarantine. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from resow.plans.intake import queries
from resow.sources.exports import read_validated_lines, get_quarantined_lines
from resow.sources.inbox import UploadedTables, upload_file
from resow.sources.schemas import CONTACTS, ORDERS, Field
from resow.sources.uploads import read_stored_exports
from resow.storage.store import NotStoredError, Store
from tests.compare import assert_same_rows, column_by_key, collect_rows
from tests.rows import contact, export_line, header_line, numbered_lines, order, upload


def order_line(fields=ORDERS.fields, **overrides) -> bytes:
    return export_line(order("NE1", 2019) | overrides, fields).encode()


def test_latest_valid_upload_is_stored_unchanged(spark, tables, tmp_path):
    later = datetime(2020, 1, 1)
    raw_lines = [b"a", b"", b"a", b"\xff\x00\r"]
    data_dir = tables(
        uploads=[
            upload(1),
            upload(2, file_name="B.Csv"),
            upload(3, uploaded_at=datetime(2019, 1, 1)),
            upload(4, uploaded_at=later, file_name=""),
            upload(5, uploaded_at=later, file_name="a.csv ", input_year=None),
            upload(6, uploaded_at=later, input_year="2019 "),
        ],
        upload_lines=numbered_lines(
            {1: [b"old"], 2: raw_lines, 5: [b"refused"], 99: [b"stray"]}
        ),
    )
    for _ in range(2):
        outcomes_df = queries.store_uploads(spark, data_dir, str(tmp_path)).orderBy(
            "upload_id"
        )
        assert outcomes_df.select(
            "outcome", "run_season", "stored_lines"
        ).collect() == [
            ("replaced", 2019, 0),
            ("stored", 2019, 4),
            ("replaced", 2019, 0),
            ("no_file", None, 0),
            ("not_csv", None, 0),
            ("no_season", None, 0),
        ]
    exports = read_stored_exports(Store(spark, str(tmp_path)), "transactions", 2019)
    assert [
        row.raw_line for row in exports.lines.orderBy("line_id").collect()
    ] == raw_lines
    assert exports.headers.first().header_line == header_line(ORDERS.fields)


def test_fields_are_mapped_by_header_name(spark, tables):
    reordered_fields = [Field("extra", "Remark"), *reversed(ORDERS.fields)]
    overrides = {
        "retailer_id": "007",
        "product": ' "A"; B ',
        "city": "null",
        "qty": "-1.5",
    }
    data_dir = tables(
        uploads=[
            upload(1),
            upload(
                2,
                input_year="2018",
                header_line=header_line(reordered_fields).replace(" ", "_"),
            ),
        ],
        upload_lines=numbered_lines(
            {
                1: [order_line(**overrides)],
                2: [order_line(reordered_fields, **overrides)],
            }
        ),
    )
    orders_df = queries.load_order_exports(spark, data_dir).drop(
        "line_id", "run_season"
    )
    first, second = orders_df.collect()
    assert first == second
    assert (first.retailer_id, first.product, first.city) == ("007", ' "A"; B ', None)
    assert (first.order_date, first.season, first.qty) == (
        date(2019, 1, 15),
        2019,
        -1.5,
    )


def test_invalid_lines_are_quarantined_with_first_failure_reason(
    spark, tables, tmp_path
):
    expected_reasons = {
        order_line(qty="x") + b"\xfc": "bad_encoding",
        header_line(ORDERS.fields).encode(): "repeated_header",
        order_line(qty="x") + b";": "field_count",
        order_line() + b'"': "field_count",
        order_line(qty="12,5", order_date="soon"): "bad_number",
        order_line(qty="1e3"): "bad_number",
        order_line(season="18/19"): "bad_number",
        order_line(order_date="31.02.2017"): "bad_date",
    }
    line_with_nulls = order_line(qty=None, season="null", order_date="")
    data_dir = tables(
        uploads=[upload(1)],
        upload_lines=numbered_lines({1: [*expected_reasons, b"", line_with_nulls]}),
    )
    assert queries.load_order_exports(spark, data_dir, str(tmp_path)).count() == 1
    quarantine_df = get_quarantined_lines(
        read_validated_lines(Store(spark, str(tmp_path)), ORDERS, 2019)
    )
    assert column_by_key(quarantine_df, "reason", "raw_line") == expected_reasons


@pytest.mark.parametrize(
    "fields", [ORDERS.fields[1:], ORDERS.fields + ORDERS.fields[:1]]
)
def test_rejects_header_with_missing_or_duplicate_fields(spark, tables, fields):
    data_dir = tables(
        uploads=[upload(1, header_line=header_line(fields))],
        upload_lines=numbered_lines({1: [order_line(fields)]}),
    )
    assert (
        queries.quarantined_export_lines(spark, data_dir).first().reason == "bad_header"
    )


def test_empty_export_overwrites_only_its_run_season(spark, tables, tmp_path):
    two_seasons_dir = tables(
        uploads=[upload(1, input_year="2018"), upload(2)],
        upload_lines=numbered_lines({1: [order_line()], 2: [order_line()]}),
    )
    rows_before = collect_rows(
        queries.load_order_exports(spark, two_seasons_dir, str(tmp_path))
    )
    result_df = queries.load_order_exports(
        spark, tables(uploads=[upload(3)]), str(tmp_path)
    )
    assert_same_rows(
        result_df, [row for row in rows_before if row["run_season"] == 2018]
    )


def test_reads_latin_1_crlf_file_across_input_splits(spark, tmp_path):
    rows = [contact(f"NE{n}", "1.2.2019", visit="Prüfung; Maß") for n in range(500)]
    lines = [
        header_line(CONTACTS.fields),
        *(export_line(row, CONTACTS.fields) for row in rows),
    ]
    csv_path = tmp_path / "contacts (1).csv"
    csv_path.write_bytes("\r\n".join(lines).encode("latin-1"))
    store = Store(spark, str(tmp_path / "store"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        counts = upload_file(store, "activities", 2019, str(csv_path)).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (counts.loaded, counts.quarantined) == (500, 0)
    contacts_df = UploadedTables(store, 2019).contacts
    assert set(column_by_key(contacts_df, "visit", "party_id").values()) == {
        "Prüfung; Maß"
    }


def test_lookup_tables_carry_forward_to_later_run_seasons_but_exports_do_not(
    spark, tmp_path
):
    (tmp_path / "farms.csv").write_text(" N1 ;12\nS1;\n")
    (tmp_path / "orders.csv").write_text(
        header_line(ORDERS.fields), encoding="utf-8-sig"
    )
    store = Store(spark, str(tmp_path / "store"))
    upload_file(store, "market_size", 2018, str(tmp_path / "farms.csv"))
    upload_file(store, "transactions", 2018, str(tmp_path / "orders.csv"))
    assert read_stored_exports(store).headers.first().header_line == header_line(
        ORDERS.fields
    )
    assert UploadedTables(store, 2018).orders.isEmpty()
    next_season_tables = UploadedTables(store, 2019)
    assert column_by_key(next_season_tables.market, "total_farms", "area") == {
        " N1 ": 12,
        "S1": None,
    }
    with pytest.raises(NotStoredError):
        next_season_tables.orders.count()
