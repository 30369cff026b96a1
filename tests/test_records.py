"""Tests for parsing multiline CSV records across file splits. All malformed input is synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from resow.cli import main
from resow.functions.fields import format_plain_number
from resow.session import changed_setting
from resow.sources import records
from resow.sources.export_files import read_export_files, write_export_files
from resow.sources.exports import read_validated_lines, get_quarantined_lines
from resow.sources.inbox import UploadedTables, upload_file
from resow.sources.records import assemble_records, read_lines
from resow.sources.schemas import CONTACTS, ORDERS
from resow.sources.tables import Tables, create_local_df
from resow.storage.store import Store
from tests.compare import (
    assert_same_rows,
    column_by_key,
    explain_plan,
    collect_rows,
    count_shuffled_rows,
)
from tests.rows import contact, export_line, header_line, order

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
NOTES = [
    "zwei\nGrüße",
    "\n",
    "\n\nstarts and ends with breaks\r\n",
    'a "quote"\n"\n""\n;";',
    "looks like records\nNE9;1.1.2019;;;\nNE8;1.1.2019;;;",
    "lone\rreturn",
    "longer than a split\n" * 60,
    "plain",
]


@pytest.fixture
def tiny_pieces(spark, monkeypatch):
    """Use 500-byte file splits, each divided into four-line chunks."""
    monkeypatch.setattr(records, "PIECE_BITS", 2)
    with changed_setting(spark, MAX_PARTITION_BYTES_SETTING, "500"):
        yield


def ends_in_quote(line: str, starts_in_quote: bool) -> bool | None:
    """Return whether the line ends inside quotes, or None if it cannot continue an open field."""
    state = "quoted" if starts_in_quote else "start"
    is_continuation = starts_in_quote
    for character in line.removesuffix("\r"):
        if state == "closing" and character not in '";' and is_continuation:
            return None
        if state == "quoted":
            state = "closing" if character == '"' else "quoted"
        elif character == ";":
            state, is_continuation = "start", False
        else:
            state = "quoted" if character == '"' and state != "plain" else "plain"
    return state == "quoted"


def parse_records_sequentially(text: str, max_bytes: int) -> list[str]:
    parsed, pending = [], []
    for line in text.removesuffix("\n").split("\n"):
        if pending and ends_in_quote(line, True) is None:
            parsed, pending = parsed + pending, []
        in_quote = ends_in_quote(line, bool(pending))
        pending.append(line)
        if not in_quote:
            record_text = "\n".join(pending)
            parsed, pending = (
                parsed + ([record_text] if len(record_text) < max_bytes else pending),
                [],
            )
    return [record.removesuffix("\r") for record in parsed + pending]


def csv_text(rows: list[dict], fields, line_end: str) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", lineterminator=line_end)
    writer.writerow(field.heading for field in fields)
    writer.writerows([row.get(field.column) for field in fields] for row in rows)
    return buffer.getvalue()


def test_record_assembly_matches_sequential_parser_on_random_input(
    spark, tmp_path, tiny_pieces, monkeypatch
):
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 60)
    rng, texts = random.Random(4), []
    for quote_weight in (0.1, 0.4, 1, 4):
        weights = {
            "a": 3,
            ";": 1,
            "\n": 3,
            "\r\n": 1,
            '"': quote_weight,
            ';"': quote_weight,
            '";': quote_weight,
        }
        texts.append(
            "".join(rng.choices(list(weights), list(weights.values()), k=2500))
        )
        (tmp_path / f"{quote_weight}.csv").write_bytes(texts[-1].encode())
    records_by_file = {}
    for row in sorted(assemble_records(read_lines(spark, str(tmp_path))).collect()):
        assert row.file_lines == row.raw_line.count(b"\n") + 1
        records_by_file.setdefault(row.file_id, []).append(row.raw_line.decode())
    assert sorted(records_by_file.values()) == sorted(
        parse_records_sequentially(text, 60) for text in texts
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_upload_preserves_multiline_fields_across_splits(
    spark, tmp_path, tiny_pieces, line_end
):
    rows = [
        contact(f"NE{n}", "1.2.2019", other_notes=note)
        for n, note in enumerate(NOTES * 3)
    ]
    file = tmp_path / "contacts.csv"
    store = Store(spark, str(tmp_path / "store"))
    file.write_bytes(csv_text(rows, CONTACTS.fields, line_end).encode("latin-1"))
    assert (
        spark.read.text(str(file)).select(F.spark_partition_id()).distinct().count()
        > 10
    )
    counts = upload_file(store, "activities", 2019, str(file)).first()
    assert (counts.loaded, counts.quarantined, counts.empty_lines) == (len(rows), 0, 0)
    notes = column_by_key(
        UploadedTables(store, 2019).contacts, "other_notes", "party_id"
    )
    assert notes == column_by_key(rows, "other_notes", "party_id")


def test_quarantines_only_lines_with_stray_or_unclosed_quotes(
    spark, tmp_path, tiny_pieces
):
    valid = [export_line(order(f"NE{n}", 2019), ORDERS.fields) for n in range(40)]
    quoted = export_line(order("NE40", 2019, order_assignment="a;\nb"), ORDERS.fields)
    malformed = [
        valid[0].replace("Alder", '5" pots'),
        valid[0].replace("Alder", '"never closed'),
    ]
    lines = [
        header_line(ORDERS.fields),
        malformed[0],
        *valid[:10],
        malformed[1],
        *valid[10:30],
        quoted,
        malformed[1],
    ]
    (tmp_path / "orders.csv").write_text("\n".join(lines + valid[30:]))
    store = Store(spark, str(tmp_path / "store"))
    counts_df = upload_file(store, "transactions", 2019, str(tmp_path / "orders.csv"))
    assert counts_df.first().loaded == 41
    quarantined_rows = (
        get_quarantined_lines(read_validated_lines(store, ORDERS, 2019))
        .orderBy("line_id")
        .collect()
    )
    assert [row.raw_line.decode() for row in quarantined_rows] == [
        *malformed,
        malformed[1],
    ]


def test_shuffles_only_chunks_with_an_open_quote(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "PIECE_BITS", 7)
    (tmp_path / "a.csv").write_text(
        'a;"b;c"\n' * 5000 + '1;"two\nlines"\n' + "a;b\n" * 5000
    )
    records_df = assemble_records(read_lines(spark, str(tmp_path)))
    assert (
        "Python" not in explain_plan(records_df)
        and count_shuffled_rows(records_df) == 128
    )
    assert records_df.count() == 10_001


def test_tables_round_trip_through_export_files(spark, tables, tmp_path):
    quantities = [1e300, -1.25e7, 1e7, 1e-9, 0.1, None, -3, 12345678.9]
    rows_by_kind = {
        ORDERS: [
            {},
            *(
                order("007", 5, qty, order_assignment=note)
                for note, qty in zip(NOTES, quantities)
            ),
        ],
        CONTACTS: [
            contact(" NE1 ", "soon", other_notes=note, city="Köln") for note in NOTES
        ]
        * 2,
    }
    source_tables = Tables(
        spark, tables(**{kind.table: rows for kind, rows in rows_by_kind.items()})
    )
    for kind, line_end in ((ORDERS, "\n"), (CONTACTS, "\r\n")):
        path = str(tmp_path / kind.name)
        write_export_files(
            source_tables.read(kind.table).repartition(3), kind, path, line_end
        )
        with changed_setting(spark, MAX_PARTITION_BYTES_SETTING, "500"):
            loaded_df = read_export_files(spark, path, kind).filter("reason IS NULL")
        assert_same_rows(
            loaded_df.drop("file_lines", "reason", "raw_line"),
            source_tables.read(kind.table),
        )


def test_formats_numbers_losslessly_without_scientific_notation(spark):
    rng = random.Random(1)
    numbers = [rng.uniform(-9, 9) * 10.0**exponent for exponent in range(-30, 30)]
    numbers += [0.0, 1e7, -1e22, 1e-5, 5e-324, 1.7976931348623157e308]
    df = create_local_df(spark, [(number,) for number in numbers], "qty double")
    formatted = [
        text for (text,) in df.select(format_plain_number(F.col("qty"))).collect()
    ]
    assert list(map(float, formatted)) == numbers and not any(
        "E" in text for text in formatted
    )


def test_cli_import_and_export_use_per_file_headers(spark, tmp_path, capsys):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    row = contact("NE1", "1.2.2019", other_notes="a\nb")
    (input_dir / "a.csv").write_text(
        csv_text([row], CONTACTS.fields, "\n") + "\ntoo;short\n"
    )
    (input_dir / "b.csv").write_text(csv_text([row], CONTACTS.fields[::-1], "\r\n"))
    (input_dir / "c.csv").write_text("SAP ID\nNE2")
    (input_dir / "empty.csv").write_text("")
    tables_args = ["--tables", str(tmp_path / "tables")]
    assert main(["import", "activities", str(input_dir), *tables_args]) == 0
    stdout = capsys.readouterr().out
    assert "field_count" in stdout and "too;short" in stdout and "bad_header" in stdout
    loaded_rows = collect_rows(Tables(spark, tables_args[1]).read("crm_contacts"))
    assert [{name: loaded_row[name] for name in row} for loaded_row in loaded_rows] == [
        row,
        row,
    ]

    assert (
        main(["export", "activities", *tables_args, "--to", str(tmp_path / "out")]) == 0
    )
    exported_contents = {
        file.read_text() for file in (tmp_path / "out").glob("part-*")
    } - {""}
    assert exported_contents <= {
        csv_text([row] * count, CONTACTS.fields, "\n") for count in (1, 2)
    }
