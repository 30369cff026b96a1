"""Normalize manually entered text: CRM activity lists and whitespace-padded names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements applied in order to a CRM list, and the resulting separator between entries.
LIST_REPLACEMENTS = ((",", "; "), ("lll", "ll"), ("null", ""), (" ", "_"))
ENTRY_SEPARATOR = ";_"
# An entry containing one of these means that no activity was selected.
PLACEHOLDERS = ("none", "?_Keine_?")

PADDING_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def list_entries(columns: Sequence[Column | str]) -> Column:
    """Normalize and split one or more CRM lists, keeping placeholders and duplicates."""
    text = F.concat_ws(ENTRY_SEPARATOR, *columns)
    for search, replacement in LIST_REPLACEMENTS:
        text = F.replace(text, F.lit(search), F.lit(replacement))
    # All commas have been replaced by now, and splitting on a single character avoids a regex.
    return F.split(F.replace(text, F.lit(ENTRY_SEPARATOR), F.lit(",")), ",")


def is_activity(entry: Column) -> Column:
    """Check that a normalized entry is non-empty and contains no placeholder."""
    is_valid = entry != ""
    for placeholder in PLACEHOLDERS:
        is_valid &= ~entry.contains(placeholder)
    return is_valid


def activity_tokens(columns: Sequence[Column | str]) -> Column:
    """Return the distinct activities in one or more CRM lists, or an empty array if all are null."""
    return F.filter(F.array_distinct(list_entries(columns)), is_activity)


def strip_whitespace(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, PADDING_PATTERN, "")
