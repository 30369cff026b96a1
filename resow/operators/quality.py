"""Data quality checks that count the raw input rows the jobs would drop or misclassify."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions.dates import parse_date, season_of
from resow.functions.sql import aliased_columns, stack
from resow.operators.lines import all_not_null
from resow.scaling.lookup import broadcast_if_small
from resow.sources.schemas import TERRITORY


def audit_inputs(
    order_lines: DataFrame,
    crm_contacts: DataFrame,
    spellings: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Count failing rows per table and check. Date columns are expected as unparsed strings."""
    order_checks = _common_checks("customer_id") | {
        "no_season": F.expr("season IS NULL"),
        "qty_not_positive": F.expr("qty IS NULL OR qty <= 0"),
        "season_mismatch": season_of("day", settings) != F.col("season"),
    }
    order_audit = _audit_table(
        "order_lines", order_lines, "order_date", spellings, order_checks
    )
    contact_checks = _common_checks("party_id")
    contact_audit = _audit_table(
        "crm_contacts", crm_contacts, "activity_date", spellings, contact_checks
    )
    return order_audit.unionByName(contact_audit)


def _common_checks(party_col: str) -> dict[str, Column]:
    return {
        "no_party": ~all_not_null(party_col),
        "bad_date": ~all_not_null("day"),
        "no_territory": ~all_not_null(*TERRITORY),
        "unknown_state": all_not_null("state_name") & ~all_not_null("spelling"),
    }


def _audit_table(
    table_name: str,
    df: DataFrame,
    date_col: str,
    spellings: DataFrame,
    checks: Mapping[str, Column],
) -> DataFrame:
    """Count check failures and duplicate rows in a single scan.

    Each row is shuffled as a SHA-256 digest plus one bit per check, regardless of its width.
    """
    # Adding zero normalizes -0.0 to 0.0; they are equal but serialize differently.
    normalized_cols = [
        (df[c] + 0.0).alias(c) if dtype == "double" else c for c, dtype in df.dtypes
    ]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*normalized_cols)), 256))
    failure_bits = (
        F.when(is_invalid, 1 << bit).otherwise(0)
        for bit, is_invalid in enumerate(checks.values())
    )
    distinct_rows = (
        df.withColumn("day", parse_date(F.col(date_col)))
        .join(broadcast_if_small(spellings), F.expr("state_name = spelling"), "left")
        .groupBy(digest.alias("digest"), sum(failure_bits).alias("failures"))
        .agg(*aliased_columns(copies="count(*)"))
    )
    failure_exprs = {
        name: f"copies * getbit(failures, {bit})" for bit, name in enumerate(checks)
    }
    failure_exprs["repeated"] = "copies - 1"
    count_exprs = failure_exprs | {"total_rows": "copies"}
    agg_exprs = {name: f"coalesce(sum({sql}), 0)" for name, sql in count_exprs.items()}
    return distinct_rows.agg(*aliased_columns(agg_exprs)).selectExpr(
        f"'{table_name}' AS source_table",
        stack({name: name for name in failure_exprs}, "check_name", "failed_rows"),
        "total_rows",
    )
