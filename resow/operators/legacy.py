"""Legacy feature definitions for reconciling historical results. Do not use them as model inputs.

Legacy distinct counts are one higher if the entity has a value in any other season, including
future ones, and a customer's "retailers" measure counts the customer itself. The legacy longest
streak excludes the oldest lag and, for customers, includes the target season. Both leak the label.
"""

from pyspark.sql import DataFrame

from resow.config import Settings
from resow.functions import lags
from resow.functions.sql import array_sql, aliased_columns
from resow.operators.features import lag_panel
from resow.operators.history import CUSTOMER, RETAILER, EntitySpec, sales_history
from resow.operators.packing import LABEL
from resow.sources.tables import create_local_df

FEATURE_VERSIONS = ("current", "legacy")


def audit_legacy_features(orders: DataFrame, settings: Settings) -> DataFrame:
    """Compare current and legacy values and their label correlations, per entity type and feature."""
    customer_audit = _audit_entity_features("customer", CUSTOMER, orders, settings)
    return customer_audit.unionByName(
        _audit_entity_features("retailer", RETAILER, orders, settings)
    )


def _audit_entity_features(
    entity_type: str, entity: EntitySpec, orders: DataFrame, settings: Settings
) -> DataFrame:
    # SQL template for each legacy count; the placeholder takes a season's struct of measures.
    count_templates = {name: f"{{}}.{name}" for name in entity.counts}
    if "retailers" in count_templates:
        count_templates["retailers"] = "least({}.lines, 1)"
    legacy_count_exprs = {
        f"old_{name}": f"map_filter(transform_values(history, (s, v) -> {template.format('v')}),"
        " (s, n) -> n > 0)"
        for name, template in count_templates.items()
    }
    history = sales_history(orders, entity, settings).select(
        "*", *aliased_columns(legacy_count_exprs)
    )
    panel = lag_panel(history, entity, settings.judged_seasons, settings)

    feature_exprs = _current_and_legacy_exprs(entity, settings)
    feature_structs = array_sql(
        f"struct('{name}' AS feature, double({current}) AS current, double({legacy}) AS legacy)"
        for name, (current, legacy) in feature_exprs.items()
    )
    label_expr = LABEL if entity.labelled else "int(NULL)"
    values_df = panel.selectExpr(f"inline({feature_structs})", f"{label_expr} AS label")
    feature_names_df = create_local_df(
        orders.sparkSession, zip(feature_exprs), "feature string"
    )
    agg_exprs = {
        "row_count": "count(current)",
        "differing_rows": "count_if(current != legacy)",
    }
    agg_exprs |= {f"{version}_mean": f"avg({version})" for version in FEATURE_VERSIONS}
    agg_exprs |= {
        f"{version}_correlation": _label_correlation_expr(version)
        for version in FEATURE_VERSIONS
    }
    return (
        values_df.unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*aliased_columns(agg_exprs))
        .selectExpr(f"'{entity_type}' AS entity_type", "*")
    )


def _current_and_legacy_exprs(
    entity: EntitySpec, settings: Settings
) -> dict[str, tuple[str, str]]:
    """Return (current, legacy) SQL expressions per feature. Lags before the first season are 0."""
    lag_numbers = lags.lag_numbers(settings)
    feature_exprs = {}
    for name in entity.counts:
        for k in lag_numbers:
            base_count = f"coalesce(old_{name}[season - {k}], 0)"
            legacy_count = (
                f"{base_count} + int(size(old_{name}) > int({base_count} > 0))"
            )
            lag_col = f"{name}_lag{k}"
            feature_exprs[lag_col] = (
                f"coalesce({lag_col}, 0)",
                f"IF({lag_col} IS NULL, 0, {legacy_count})",
            )
    active_cols = [f"active_lag{k}" for k in lag_numbers]
    legacy_cols = [LABEL, *active_cols[:-1]] if entity.labelled else active_cols[:-1]
    return feature_exprs | {
        "longest_streak": (
            lags.longest_streak_sql(active_cols),
            lags.longest_streak_sql(legacy_cols),
        )
    }


def _label_correlation_expr(column: str) -> str:
    has_variance = f"min({column}) < max({column}) AND min(label) < max(label)"
    stddev_product = f"stddev_pop({column}) * stddev_pop(label)"
    return f"IF({has_variance}, covar_pop({column}, label) / ({stddev_product}), NULL)"
