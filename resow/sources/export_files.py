"""Convert entire input tables to and from directories of export files.

Unlike an upload, this keeps every field and leaves dates as their original strings, so a table
round-trips losslessly. The only exceptions are '' and 'null', which are both read back as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resow.functions.fields import join_fields, format_plain_number
from resow.functions.sql import aliased_columns
from resow.scaling.lookup import Lookup
from resow.sources import exports
from resow.sources.records import assemble_records, get_first_lines, read_lines
from resow.sources.schemas import ExportKind, Field
from resow.storage.scratch import staged

# Number of low bits of monotonically_increasing_id() that hold the row index within a partition.
ROW_BITS = 33
# Patterns matching the characters that each encoding cannot represent.
UNENCODABLE_PATTERNS = {"ISO-8859-1": r"[^\x00-\xFF]"}


def write_export_files(
    df: DataFrame, kind: ExportKind, path: str, line_end: str = "\n"
) -> None:
    """Write a table to a new directory as one file per partition, each with a header.

    Characters that the kind's encoding cannot represent are replaced with a question mark.
    """

    def format_field(field: Field) -> Column:
        value = F.col(field.column)
        return (
            format_plain_number(value)
            if field.type == "double"
            else value.cast("string")
        )

    header = ";".join(field.heading for field in kind.fields) + line_end
    is_first_row = F.monotonically_increasing_id() % (1 << ROW_BITS) == 0
    cells_df = df.select(
        F.array(*map(format_field, kind.fields)).alias("cells"),
        is_first_row.alias("first"),
    )
    text = F.concat(
        F.when(F.col("first"), header).otherwise(""), join_fields(F.col("cells"))
    )
    if kind.encoding in UNENCODABLE_PATTERNS:
        text = F.encode(
            F.regexp_replace(text, UNENCODABLE_PATTERNS[kind.encoding], "?"),
            kind.encoding,
        )
    # Casting binary to string preserves the bytes, regardless of their encoding.
    cells_df.select(text.cast("string")).write.text(path, lineSep=line_end)


def read_export_files(spark: SparkSession, path: str, kind: ExportKind) -> DataFrame:
    """Read the export files at a path as one row per record, with the columns of the kind's table.

    Each file has a header and may order its fields differently. Files are read in parallel splits
    even if quoted fields contain line breaks; ``file_lines`` is the number of lines a record spans.
    Empty lines are skipped. Invalid records are kept, with their ``reason`` and ``raw_line``.
    """
    lines = read_lines(spark, path)
    headers = (
        get_first_lines(lines)
        .withColumn("kind", F.lit(kind.name))
        .select(
            "file_id",
            "kind",
            *aliased_columns(
                header_id="line_id", header_line=exports.decode_line_sql()
            ),
        )
    )
    layouts = Lookup.of(exports.parse_header_layouts(headers, kind.fields))
    records = layouts.join_to(assemble_records(lines), ["file_id"])
    data_records = records.filter("line_id > header_id AND length(raw_line) > 0")

    numeric_fields = [
        field for field in kind.fields if field.type in exports.NUMBER_PATTERNS
    ]
    validated_df = exports.with_parsed_values(
        data_records,
        kind.fields,
        {field: _parse_number(field) for field in numeric_fields},
    )
    return validated_df.select(
        *(field.column for field in kind.fields), "file_lines", *exports.ERROR_COLUMNS
    )


def import_export_files(
    spark: SparkSession, path: str, kind: ExportKind, data_dir: str
) -> DataFrame:
    """Write valid records to the kind's table, which must not exist yet, and return invalid ones.

    The invalid records are also saved next to the table as ``<table>_faults.parquet``.
    """
    records = staged(read_export_files(spark, path, kind))
    table_path, errors_path = (
        f"{data_dir}/{kind.table}{suffix}.parquet" for suffix in ("", "_faults")
    )
    records.filter("reason IS NULL").drop(
        "file_lines", *exports.ERROR_COLUMNS
    ).write.parquet(table_path)
    records.filter("reason IS NOT NULL").select(*exports.ERROR_COLUMNS).write.parquet(
        errors_path
    )
    return spark.read.parquet(errors_path).selectExpr(
        "reason", "make_valid_utf8(string(raw_line)) line"
    )


def _parse_number(field: Field) -> Column:
    text = F.col(field.column)
    return F.when(
        text.rlike(exports.NUMBER_PATTERNS["double"]), text.try_cast(field.type)
    )
