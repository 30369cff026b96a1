"""Fuzzy matching for state and area names that are missing from the lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import aliased_columns
from resow.functions.text import strip_whitespace
from resow.operators.lines import all_not_null
from resow.scaling.edit_distance import TEXT_KEY, find_nearest_matches
from resow.storage.scratch import materialize

# Names beyond this edit distance from every known name are not treated as misspellings.
MAX_EDIT_DISTANCE = 2
NAME_KEY = ["kind", "name"]


def spelling_proposals(
    orders: DataFrame, contacts: DataFrame, market: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Propose corrections for unmatched state names and unmatched areas in the market sheet."""
    # Unpivot to read both states and areas in a single scan of the orders.
    name_counts = materialize(
        orders.selectExpr(
            "stack(2, 'state', state_name, 'area', sales_area) AS (kind, name)"
        )
        .union(contacts.selectExpr("'state'", "state_name"))
        .filter(all_not_null("name"))
        .groupBy(*NAME_KEY)
        .agg(*aliased_columns(row_count="count(*)"))
    )
    market_areas = (
        market.filter(all_not_null("area"))
        .groupBy(F.lit("area"), strip_whitespace("area"))
        .count()
    )
    known_areas = name_counts.filter("kind = 'area'").selectExpr(
        *NAME_KEY, "name AS meaning"
    )
    known_states = spellings.selectExpr(
        "'state'", "spelling", "canonical_state"
    ).dropna()
    return propose_matches(
        name_counts.filter("kind = 'state'").union(market_areas),
        known_areas.union(known_states),
    )


def propose_matches(
    names: DataFrame, known_names: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find candidate canonical names (``meaning``) for each ``name`` unmatched within its ``kind``.

    The edit ``distance`` ignores case and surrounding whitespace. The ``verdict`` is 'proposed' for
    one nearest candidate within ``max_edits``, 'tie' for several, and 'unknown' otherwise.
    """
    unmatched_df = names.join(known_names, NAME_KEY, "left_anti").withColumn(
        "text", _normalize_name()
    )
    lookup_df = known_names.select("kind", _normalize_name().alias("match"), "meaning")
    nearest_matches = (
        find_nearest_matches(
            unmatched_df, lookup_df.withColumnRenamed("match", "text"), max_edits
        )
        .join(lookup_df, ["kind", "match"])
        .groupBy(*TEXT_KEY, "distance")
        .agg(*aliased_columns(found="sort_array(collect_set(meaning))"))
    )
    verdict_expr = f"IF(distance <= {max_edits}, IF(size(found) = 1, 'proposed', 'tie'), 'unknown')"
    return unmatched_df.join(nearest_matches, TEXT_KEY, "left").select(
        *names.columns,
        "distance",
        *aliased_columns(candidates="coalesce(found, array())", verdict=verdict_expr),
    )


def with_proposed_spellings(spellings: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the state spelling lookup with all unambiguous proposals appended, ready for upload."""
    accepted = proposals.filter("kind = 'state' AND verdict = 'proposed'")
    return spellings.union(accepted.selectExpr("name", "candidates[0]"))


def _normalize_name() -> Column:
    return F.lower(strip_whitespace("name"))
