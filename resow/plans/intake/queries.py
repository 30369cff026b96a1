"""Queries on uploaded export files and raw inputs. Without ``store_dir`` they use a new store."""

from pyspark.sql import DataFrame, SparkSession

from resow.config import DEFAULTS, Settings
from resow.functions.sql import aliased_columns
from resow.operators.quality import audit_inputs
from resow.operators.status import export_totals
from resow.sources import exports, uploads
from resow.sources.schemas import CONTACTS, ORDERS, ExportKind
from resow.sources.tables import Tables
from resow.storage.store import open_store


def store_uploads(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store accepted uploads and return each upload's outcome and stored line count.

    Uploads missing a .csv file or a four-digit season are rejected. The latest valid upload per
    kind and run season is stored byte for byte, and earlier ones are marked as replaced.
    """
    tables = Tables(spark, data_dir)
    store = open_store(spark, store_dir)
    uploads.store_exports(store, _get_accepted_exports(tables))
    stored_lines = uploads.read_stored_exports(store).lines
    counts = stored_lines.groupBy("upload_id").agg(
        *aliased_columns(stored_lines="count(*)")
    )
    outcomes = uploads.validate_uploads(tables.uploads).select(
        "upload_id", "kind", "outcome", "run_season"
    )
    return outcomes.join(counts, "upload_id", "left").fillna({"stored_lines": 0})


def load_order_exports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the accepted order exports into a typed table by run season, and return it.

    Exports are semicolon-delimited UTF-8, and columns are matched by header name. Malformed lines
    are quarantined; duplicates are kept.
    """
    return _load_typed_exports(Tables(spark, data_dir), ORDERS, store_dir)


def load_contact_exports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the accepted CRM exports into a typed table by run season, and return it.

    Exports are semicolon-delimited Latin-1, and columns are matched by header name. Activity lists
    are loaded as entered, without cleaning.
    """
    return _load_typed_exports(Tables(spark, data_dir), CONTACTS, store_dir)


def quarantined_export_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all accepted exports and return the quarantined lines with their rejection reasons.

    The reason is the first failed check among bad_header, bad_encoding, repeated_header,
    field_count, bad_number and bad_date. Missing values are not errors.
    """
    validated_lines = exports.load_exports(
        open_store(spark, store_dir), _get_accepted_exports(Tables(spark, data_dir))
    )
    return exports.get_quarantined_lines(validated_lines).select(
        "line_id", "upload_id", "kind", "reason"
    )


def uploaded_status_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return customer counts and volume by status for each run season's order export.

    Each export is a full snapshot of the history up to its export date, so comparing two run
    seasons shows how the newer one restates historical data.
    """
    totals = export_totals(load_order_exports(spark, data_dir, store_dir), settings)
    return totals.select("run_season", "season", "status", "customers", "volume")


def input_quality_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the order lines and contacts that the jobs would drop or misassign, by cause.

    Returns one row per table and data quality check, for review before running a season's jobs. An
    input row may fail multiple checks.
    """
    tables = Tables(spark, data_dir)
    raw_orders = tables.read("order_lines")
    raw_contacts = tables.read("crm_contacts")
    return audit_inputs(raw_orders, raw_contacts, tables.spellings, settings)


def _get_accepted_exports(tables: Tables) -> uploads.Exports:
    return uploads.get_accepted_exports(tables.uploads, tables.upload_lines)


def _load_typed_exports(
    tables: Tables, kind: ExportKind, store_dir: str | None
) -> DataFrame:
    store = open_store(tables.spark, store_dir)
    return exports.get_typed_lines(
        exports.load_exports(store, _get_accepted_exports(tables).only(kind)), kind
    )
