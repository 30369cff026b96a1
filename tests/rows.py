"""Helpers for building input tables. All farms, retailers and places in the tests are fictional."""

import os
import time
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from resow.sources.schemas import EXPORT_KINDS, TABLE_SCHEMAS, Field

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
DEFAULT_TERRITORY = {
    "sales_region": "North",
    "sales_area": "N1",
    "state_name": "Upland",
}
OTHER_TERRITORY = {"sales_region": "South", "sales_area": "S1", "state_name": "Lowland"}


def order(
    customer: str | None, season: int | None, qty: float | None = 10, **overrides
) -> dict:
    defaults = {
        "customer_id": customer,
        "retailer_id": "100",
        "outlet_id": "100-1",
        "product": "Alder",
        "product_group": "Corn",
        "order_date": f"15.01.{season}",
        "season": season,
        "qty": qty,
    }
    return defaults | DEFAULT_TERRITORY | overrides


def contact(party_id: str | None, date: str | None, **overrides) -> dict:
    return {"party_id": party_id, "activity_date": date} | DEFAULT_TERRITORY | overrides


def orders_from_quantities(
    quantities: Mapping[str, Sequence[float]], first_season: int = 2013
) -> list[dict]:
    """Build one order line per customer and season, skipping zero quantities."""
    return [
        order(customer, season, qty)
        for customer, by_season in quantities.items()
        for season, qty in enumerate(by_season, start=first_season)
        if qty
    ]


def upload(upload_id: int, kind: str = "transactions", **overrides) -> dict:
    defaults = {
        "upload_id": upload_id,
        "kind": kind,
        "input_year": "2019",
        "file_name": "export.csv",
        "uploaded_at": datetime(2019, 12, 1),
        "header_line": header_line(EXPORT_KINDS[kind].fields),
    }
    return defaults | overrides


def header_line(fields: Sequence[Field]) -> str:
    return ";".join(field.heading for field in fields)


def export_line(row: Mapping, fields: Sequence[Field]) -> str:
    def format_csv_value(value) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if {";", '"'} & set(text) else text

    return ";".join(format_csv_value(row.get(field.column)) for field in fields)


def numbered_lines(files: Mapping[int, Sequence[bytes]]) -> list[dict]:
    """Build ``upload_lines`` rows from each upload's raw lines."""
    lines = [
        (upload_id, raw) for upload_id, raw_lines in files.items() for raw in raw_lines
    ]
    return [
        {"line_id": line_id, "upload_id": upload_id, "raw_line": raw}
        for line_id, (upload_id, raw) in enumerate(lines, start=1)
    ]


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table as Parquet; omitted tables are written empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for name in TABLE_SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def add_file(
    folder: Path | str, name: str, rows: Sequence[dict], age_days: int = 0
) -> None:
    """Append a Parquet file to a table, backdating its modification time by ``age_days``."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"{uuid.uuid4().hex}.parquet"
    mtime = time.time() - age_days * 24 * 3600
    pq.write_table(pa.Table.from_pylist(list(rows), schema), file)
    os.utime(file, (mtime, mtime))
