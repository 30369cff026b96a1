"""Parse and format the fields of semicolon-separated export lines.

Spark's CSV reader requires a fixed column order and does not report why a line is malformed.
Exports vary in column order and each invalid line needs a rejection reason, so lines are split
with column expressions instead.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches up to the next unquoted semicolon. Possessive quantifiers prevent backtracking.
FIELD_PATTERN = r'\G((?:[^;"]++|"[^"]*+")*+);'
# Treated as a missing value, like an empty field.
NULL_MARKER = "null"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, returning null if its quotes are unbalanced."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(FIELD_PATTERN)), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        quote_count % 2 == 0, fields
    )


def select_fields(fields: Column, positions: Column) -> Column:
    """Select fields by position, returning null for missing values or out-of-range positions.

    Uses a single ``transform`` because one expression per field generates more code than the JVM
    will compile.
    """

    def get_field(position: Column) -> Column:
        field = F.get(fields, position)
        return F.when((field != "") & (field != NULL_MARKER), field)

    return F.transform(positions, get_field)


def join_fields(fields: Column) -> Column:
    """Join a string array into one record, writing nulls as empty and quoting only when needed."""

    def quote_if_needed(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quoting = reduce(or_, map(field.contains, ';"\r\n'))
        return F.when(needs_quoting, quoted).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ";", "")


def format_plain_number(number: Column) -> Column:
    """Format a double as a plain decimal, since exports do not support scientific notation."""
    text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    large = F.concat(
        sign, F.left(padded, exponent + 1), F.lit("."), F.substr(padded, exponent + 2)
    )
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
