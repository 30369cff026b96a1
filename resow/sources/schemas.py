"""Explicit schemas for all inputs. Schemas are never inferred, so IDs keep their leading zeros."""

from typing import NamedTuple


class Field(NamedTuple):
    """A column of an input table."""

    column: str
    # The field's name in an export header. Underscores and spaces are interchangeable.
    heading: str
    type: str = "string"
    # Whether the field is loaded. It is required in the header either way.
    kept: bool = True


class ExportKind(NamedTuple):
    """An export format: its text encoding and required header fields."""

    name: str
    # The input table that this export populates.
    table: str
    encoding: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields if field.kept]


PLACE_FIELDS = (
    Field("sales_region", "Region"),
    Field("sales_area", "Activity Sales Area"),
    Field("state_name", "Activity State"),
    Field("postal_code", "Activity Postal Code"),
    Field("city", "Activity City"),
    Field("district", "Activity Political District"),
    Field("promoter_area", "Activity Promoter Area"),
)

ORDERS = ExportKind(
    "transactions",
    "order_lines",
    "UTF-8",
    (
        Field("customer_id", "Farmer"),
        Field("retailer_id", "Soldto"),
        Field("outlet_id", "Shipto"),
        Field("material", "Material"),
        Field("product", "Product"),
        Field("product_group", "Product Group"),
        Field("order_date", "Order Date", "date"),
        Field("season", "Season_year", "int"),
        Field("qty", "Order Qty (Chg + FOC)", "double"),
        *PLACE_FIELDS,
        Field("distribution_channel", "Distribution channel", kept=False),
        Field("order_assignment", "Auftragszuordnung", kept=False),
    ),
)

CONTACTS = ExportKind(
    "activities",
    "crm_contacts",
    "ISO-8859-1",
    (
        Field("party_id", "SAP ID"),
        Field("activity_date", "Date", "date"),
        Field("visit", "Visit"),
        Field("phone", "Phone"),
        Field("services", "Services"),
        Field("mail", "Mail"),
        Field("field_events", "Events"),
        Field("sales_activities", "Sales Activities"),
        Field("other_notes", "Others"),
        *PLACE_FIELDS,
    ),
)

EXPORT_KINDS = {kind.name: kind for kind in (ORDERS, CONTACTS)}

# The contact columns that list the activities for each channel.
CHANNELS = ("visit", "phone", "services", "mail", "field_events", "sales_activities")
TERRITORY = ("sales_region", "sales_area", "state_name")


def _schema_with_string_dates(kind: ExportKind) -> str:
    return ", ".join(
        f"{f.column} {'string' if f.type == 'date' else f.type}" for f in kind.fields
    )


TABLE_SCHEMAS = {
    "order_lines": _schema_with_string_dates(ORDERS),
    "crm_contacts": _schema_with_string_dates(CONTACTS),
    "market_size": "area string, total_farms bigint",
    "state_spellings": "spelling string, canonical_state string",
    "uploads": (
        "upload_id bigint, kind string, input_year string, file_name string, "
        "uploaded_at timestamp_ntz, header_line string"
    ),
    "upload_lines": "line_id bigint, upload_id bigint, raw_line binary",
}
