"""Aggregations of the campaign fact table and the report series derived from them.

The fact table is aggregated once by season, region, area and status. Everything else is derived
from those totals, whose size does not depend on the number of customers.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.config import WILDCARD, Settings
from resow.functions.sql import growth_sql, aliased_columns, previous_season_sql, stack
from resow.operators.campaigns import FACT_STATUSES, campaign_columns

# Aggregate expressions that compute the report's farm counts from the fact totals.
COUNT_EXPRS = {"clients": "sum(clients)"} | {
    status: f"sum(IF(status = '{status}', farms, 0))" for status in FACT_STATUSES
}
# Churned customers do not count as reached, even if a campaign contacted them.
REACHED_STATUSES = ("new", "not_client", "regained", "retained")
ROLLUP_LEVELS = {
    "region": ["sales_region"],
    "area": ["sales_area"],
    "region_area": ["sales_region", "sales_area"],
}


def fact_totals(fact: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate row count, quantity, clients, contacts and reach by season, territory and status."""
    agg_exprs = {"farms": "count(*)", "qty": "sum(qty)", "clients": "sum(client)"}
    for column in campaign_columns(settings).values():
        agg_exprs[f"{column}_contacts"] = f"sum(`{column}`)"
        agg_exprs[f"{column}_reached"] = f"count_if(`{column}` > 0)"
    return fact.groupBy("season", "sales_region", "sales_area", "status").agg(
        *aliased_columns(agg_exprs)
    )


def territory_rollup(totals: DataFrame, settings: Settings) -> DataFrame:
    """Roll up season totals by region, by area, and by area within region."""
    agg_exprs = {"qty": "sum(qty)"} | COUNT_EXPRS
    agg_exprs |= {
        column: f"sum(`{column}_contacts`)"
        for column in campaign_columns(settings).values()
    }
    return _aggregate_by_levels(totals, list(ROLLUP_LEVELS), agg_exprs)


def territory_activity(activity_counts: DataFrame) -> DataFrame:
    """Count contacts and contacted farms per activity at each of the three rollup levels.

    A farm counts once per territory, even if it was logged in several of its areas or states.
    """
    by = ["season", "token"]
    agg_exprs = {"contacts": "sum(contacts)"}
    farm_contacts = _aggregate_by_levels(
        activity_counts, list(ROLLUP_LEVELS), agg_exprs, by=[*by, "customer_id"]
    )
    by_territory = farm_contacts.groupBy("level", "sales_region", "sales_area", *by)
    return by_territory.agg(*aliased_columns(agg_exprs, farms="count(*)"))


def territory_kpis(
    rollup: DataFrame, market_size: DataFrame, settings: Settings
) -> DataFrame:
    """Compute penetration, status shares, churn rate and growth for each region and area.

    The rollup's first season is used only as the baseline for the next season's growth.
    """
    market_totals = (
        market_size.selectExpr(
            stack(
                {"region": "sales_region", "area": "sales_area"}, "level", "territory"
            ),
            "total_farms",
        )
        .groupBy("level", "territory")
        .agg(*aliased_columns(total_farms="sum(total_farms)"))
    )
    territory_expr = "IF(level = 'region', sales_region, sales_area) AS territory"
    territories = rollup.filter("level <> 'region_area'").selectExpr(
        "level", territory_expr, "season", "qty", *COUNT_EXPRS
    )
    return (
        territories.join(market_totals, ["level", "territory"], "left")
        .select("*", *aliased_columns(_ratio_exprs()))
        .filter(_has_base_season(settings))
    )


def quantity_by_status(totals: DataFrame) -> DataFrame:
    """Sum quantity by season and status."""
    return totals.groupBy("season", "status").agg(*aliased_columns(qty="sum(qty)"))


def overall_status_series(totals: DataFrame, settings: Settings) -> DataFrame:
    """Return company-wide client and per-status farm counts by season, in long format."""
    overall = (
        totals.filter(_has_base_season(settings))
        .groupBy("season")
        .agg(*aliased_columns(COUNT_EXPRS))
    )
    return overall.selectExpr(
        "season", stack({name: name for name in COUNT_EXPRS}, "series", "farms")
    )


def campaign_reach(totals: DataFrame, settings: Settings) -> DataFrame:
    """Count the farms each campaign reached per season, by region and by area within region."""
    columns = campaign_columns(settings)
    agg_exprs = {
        name: f"sum(IF(status = 'churn', 0, `{name}_reached`))"
        for name in columns.values()
    }
    by_campaign = {campaign: f"`{column}`" for campaign, column in columns.items()}
    return _aggregate_by_levels(
        totals, ["region", "region_area"], agg_exprs
    ).selectExpr(
        "level",
        "sales_region",
        "sales_area",
        "season",
        stack(by_campaign, "campaign", "reached"),
    )


def campaign_reach_by_status(totals: DataFrame, settings: Settings) -> DataFrame:
    """Count the farms each campaign reached per season and status."""
    by_campaign = {
        c: f"`{column}_reached`" for c, column in campaign_columns(settings).items()
    }
    agg_exprs = {
        status: f"sum(IF(status = '{status}', reached, 0))"
        for status in REACHED_STATUSES
    }
    return (
        totals.selectExpr("season", "status", stack(by_campaign, "campaign", "reached"))
        .groupBy("season", "campaign")
        .agg(*aliased_columns(agg_exprs))
        .selectExpr(
            "season", "campaign", stack({s: s for s in agg_exprs}, "status", "reached")
        )
    )


def campaign_report(
    totals: DataFrame,
    market_size: DataFrame,
    monthly_contacts: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Union all report series in long format: report, territory, series, period and value."""

    def unpivot(rows: DataFrame, measures: Iterable[str]) -> DataFrame:
        return rows.selectExpr(
            "*", stack({m: f"double({m})" for m in measures}, "series", "value")
        )

    rollup = territory_rollup(totals, settings)
    region_kpis = territory_kpis(
        rollup.filter("level = 'region'"), market_size, settings
    )
    territory_cols = {"sales_region": "sales_region", "sales_area": "sales_area"}
    series_dfs = [
        _select_series_points(
            "overall", overall_status_series(totals, settings), value="farms"
        ),
        _select_series_points(
            "quantity", quantity_by_status(totals), series="status", value="qty"
        ),
        _select_series_points(
            "region",
            unpivot(region_kpis, [*COUNT_EXPRS, *_ratio_exprs()]),
            sales_region="territory",
        ),
        _select_series_points(
            "area",
            unpivot(rollup.filter("level = 'region_area'"), COUNT_EXPRS),
            **territory_cols,
        ),
        _select_series_points(
            "monthly",
            monthly_contacts.filter(F.col("token").isin(*settings.campaigns)),
            series="token",
            period="month_no",
            value="contacts",
        ),
        _select_series_points(
            "reach",
            campaign_reach(totals, settings),
            series="campaign",
            value="reached",
            **territory_cols,
        ),
        _select_series_points(
            "reach_status",
            campaign_reach_by_status(totals, settings),
            series="campaign || ':' || status",
            value="reached",
        ),
    ]
    return reduce(DataFrame.unionByName, series_dfs)


def _select_series_points(
    report: str,
    rows: DataFrame,
    sales_region: str = f"'{WILDCARD}'",
    sales_area: str = f"'{WILDCARD}'",
    series: str = "series",
    period: str = "season",
    value: str = "value",
) -> DataFrame:
    return rows.selectExpr(
        f"'{report}' AS report",
        f"{sales_region} AS sales_region",
        f"{sales_area} AS sales_area",
        f"{series} AS series",
        f"{period} AS period",
        f"double({value}) AS value",
    )


def _aggregate_by_levels(
    totals: DataFrame,
    levels: Sequence[str],
    agg_exprs: Mapping[str, str],
    by: Sequence[str] = ("season",),
) -> DataFrame:
    level_expr = """CASE WHEN grouping(sales_area) = 1 THEN 'region'
                    WHEN grouping(sales_region) = 1 THEN 'area'
                    ELSE 'region_area' END"""
    grouping_sets = [[*by, *ROLLUP_LEVELS[name]] for name in levels]
    return (
        totals.groupingSets(grouping_sets, *by, "sales_region", "sales_area")
        .agg(*aliased_columns(agg_exprs, level=level_expr))
        .selectExpr(
            "level",
            f"coalesce(sales_region, '{WILDCARD}') AS sales_region",
            f"coalesce(sales_area, '{WILDCARD}') AS sales_area",
            *by,
            *(f"`{name}`" for name in agg_exprs),
        )
    )


def _ratio_exprs() -> dict[str, str]:
    partition_by = "level, territory"
    ratios = {"penetration": "try_divide(clients, total_farms)"}
    ratios |= {
        f"pct_{s}": f"try_divide({s}, clients)" for s in ("new", "retained", "regained")
    }
    ratios["pct_churn"] = (
        f"try_divide(churn, {previous_season_sql('clients', partition_by)})"
    )
    return ratios | {
        f"{measure}_growth": growth_sql(measure, partition_by)
        for measure in ("qty", *COUNT_EXPRS)
    }


def _has_base_season(settings: Settings) -> str:
    return f"season > {settings.first_season + 1}"
