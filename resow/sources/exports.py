"""Load export lines into typed tables and quarantine the invalid ones.

Each header is parsed once into field positions. The lines are then validated and cast in a single
pass without a shuffle, regardless of file size.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.functions.dates import parse_date
from resow.functions.fields import select_fields, split_fields
from resow.functions.sql import array_sql, aliased_columns, text_literal
from resow.sources.schemas import EXPORT_KINDS, ExportKind, Field
from resow.sources.uploads import YEAR_PATTERN, Exports
from resow.storage.store import PartitionedTable, Store

KINDS = tuple(EXPORT_KINDS.values())
# The loaded fields across all export kinds. A field is null on lines of a kind that lacks it.
FIELDS = tuple(
    dict.fromkeys(field for kind in KINDS for field in kind.fields if field.kept)
)
# The required format for each numeric type.
NUMBER_PATTERNS = {"int": YEAR_PATTERN, "double": r"\A-?[0-9]+(\.[0-9]+)?\z"}
# Columns that are null unless a line is invalid.
ERROR_COLUMNS = ("reason", "raw_line")


def validate_lines(exports: Exports) -> DataFrame:
    """Validate each line and set its ``verdict`` to 'loaded', 'quarantined' or 'empty'.

    Loaded lines have their kind's typed columns. Quarantined lines have their raw bytes and the
    ``reason`` for the first failed check. Supports streaming input.
    """
    supported_exports = exports.only(*KINDS)
    lines = supported_exports.lines_with(
        parse_header_layouts(supported_exports.headers, FIELDS)
    )
    cast_exprs = {
        field: _cast_field(field) for field in FIELDS if field.type != "string"
    }
    verdict = """CASE WHEN reason IS NOT NULL THEN 'quarantined'
                      WHEN line = '' THEN 'empty'
                      ELSE 'loaded' END"""
    return with_parsed_values(lines, FIELDS, cast_exprs).select(
        *("line_id", "upload_id", "kind", "run_season"),
        *aliased_columns(verdict=verdict),
        *ERROR_COLUMNS,
        *(field.column for field in FIELDS),
    )


def with_parsed_values(
    lines: DataFrame, fields: Sequence[Field], cast_exprs: Mapping[Field, Column]
) -> DataFrame:
    """Add field values and ``ERROR_COLUMNS`` to lines joined with ``parse_header_layouts`` output.

    ``cast_exprs`` converts selected fields from strings. A string that casts to null is an error.
    """
    raw_values = {field.column: f"texts[{index}]" for index, field in enumerate(fields)}
    typed_values = {
        field.column: F.col(_value_column_name(field)) for field in cast_exprs
    }
    return (
        lines.withColumn("line", F.expr(decode_line_sql()))
        .withColumn("cells", split_fields(F.col("line")))
        .withColumn("texts", select_fields(F.col("cells"), F.col("positions")))
        .select("*", *aliased_columns(raw_values))
        .withColumns(
            {_value_column_name(field): expr for field, expr in cast_exprs.items()}
        )
        .withColumn("reason", F.expr(_first_error_sql(cast_exprs)))
        .withColumns(
            typed_values | {"raw_line": F.expr("IF(reason IS NULL, NULL, raw_line)")}
        )
    )


def load_exports(store: Store, exports: Exports) -> DataFrame:
    """Validate the exports, store the results, and return all validated lines in the store.

    A single write puts typed and quarantined lines in separate directories, so a run season's typed
    table and its quarantine are replaced together. Other run seasons are unaffected.
    """
    partitions = [(file.kind, file.run_season) for file in exports.only(*KINDS).files]
    table = _validated_lines_table(store)
    table.replace(validate_lines(exports), partitions=partitions, split_by=["verdict"])
    return table.read()


def read_validated_lines(store: Store, kind: ExportKind, run_season: int) -> DataFrame:
    """Read the stored validation results for one export."""
    return _validated_lines_table(store).read_partition(kind.name, run_season)


def get_typed_lines(validated_df: DataFrame, kind: ExportKind) -> DataFrame:
    """Return the loaded lines of one export kind, with that kind's columns."""
    loaded_df = validated_df.filter(
        (F.col("kind") == kind.name) & (F.col("verdict") == "loaded")
    )
    return loaded_df.selectExpr("line_id", "run_season", *kind.columns)


def get_quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with its reason and raw bytes."""
    return validated_df.filter("verdict = 'quarantined'").select(
        "line_id", "upload_id", "kind", "run_season", "reason", "raw_line"
    )


def decode_quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Decode the quarantined lines, using a replacement character for each invalid byte."""
    line_sql = f"coalesce({decode_line_sql()}, make_valid_utf8(string(raw_line)))"
    return get_quarantined_lines(validated_df).select(
        "line_id", "reason", *aliased_columns(line=line_sql)
    )


def count_lines_by_verdict(exports: Exports, validated_df: DataFrame) -> DataFrame:
    """Count the loaded, quarantined and empty lines of each export."""
    counts = validated_df.groupBy("upload_id").agg(
        *aliased_columns(
            loaded="count_if(verdict = 'loaded')",
            quarantined="count_if(verdict = 'quarantined')",
            empty_lines="count_if(verdict = 'empty')",
        )
    )
    files = exports.only(*KINDS).headers.drop("header_line")
    return files.join(counts, "upload_id", "left").fillna(0)


def _validated_lines_table(store: Store) -> PartitionedTable:
    return store.table("exports", "kind", "run_season")


def parse_header_layouts(headers: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each header into its field count, a validity flag and the positions of ``fields``."""
    required_headings = _case_by_kind(
        {kind: _headings_sql(kind, kind.fields) for kind in KINDS}
    )
    selected_headings = _case_by_kind(
        {kind: _headings_sql(kind, fields) for kind in KINDS}
    )
    is_valid_header = f"forall({required_headings}, heading -> size(filter(names, name -> name = heading)) = 1)"
    layout_columns = aliased_columns(
        width="array_size(names)",
        whole_header=f"coalesce({is_valid_header}, false)",
        positions=f"transform({selected_headings}, heading -> int(array_position(names, heading)) - 1)",
    )
    names = split_fields(F.translate("header_line", "_", " "))
    return headers.withColumn("names", names).select(*headers.columns, *layout_columns)


def _headings_sql(kind: ExportKind, fields: Iterable[Field]) -> str:
    """Build a SQL array of the fields' headings, with null for fields that the kind lacks."""
    return array_sql(
        (
            text_literal(field.heading.replace("_", " "))
            if field in kind.fields
            else "NULL"
        )
        for field in fields
    )


def decode_line_sql() -> str:
    """Build SQL that decodes ``raw_line``, returning null if invalid in its kind's encoding."""

    def decode_sql(encoding: str) -> str:
        if encoding == "UTF-8":
            return "try_validate_utf8(string(raw_line))"
        return f"decode(raw_line, '{encoding}')"

    return _case_by_kind({kind: decode_sql(kind.encoding) for kind in KINDS})


def _case_by_kind(sql_by_kind: Mapping[ExportKind, str]) -> str:
    cases = (f"WHEN '{kind.name}' THEN {sql}" for kind, sql in sql_by_kind.items())
    return f"CASE kind {' '.join(cases)} END"


def _value_column_name(field: Field) -> str:
    """Return the name of the helper column that holds a field's typed value."""
    return f"{field.column}_value"


def _cast_field(field: Field) -> Column:
    """Cast a field to its declared type, returning null if its format is invalid."""
    text = F.col(field.column)
    if field.type == "date":
        return parse_date(text)
    return F.when(text.rlike(NUMBER_PATTERNS[field.type]), text.try_cast(field.type))


def _first_error_sql(typed_fields: Collection[Field]) -> str:
    def cast_failed_sql(*types: str) -> str:
        fields = (field for field in typed_fields if field.type in types)
        conditions = (
            f"{field.column} IS NOT NULL AND {_value_column_name(field)} IS NULL"
            for field in fields
        )
        return " OR ".join(conditions) or "false"

    return f"""
        CASE WHEN length(raw_line) = 0 THEN NULL
             WHEN NOT whole_header THEN 'bad_header'
             WHEN line IS NULL THEN 'bad_encoding'
             WHEN line = header_line THEN 'repeated_header'
             WHEN cells IS NULL OR size(cells) <> width THEN 'field_count'
             WHEN {cast_failed_sql(*NUMBER_PATTERNS)} THEN 'bad_number'
             WHEN {cast_failed_sql("date")} THEN 'bad_date' END"""
