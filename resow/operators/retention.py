"""Customer retention analysis: cohorts, volume changes, status transitions and projections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions.sql import array_sql, aliased_columns, stack
from resow.operators.lines import all_not_null, purchases
from resow.operators.seasons import season_volumes, pad_seasons
from resow.operators.status import (
    LAPSED,
    STATUSES,
    explode_lifecycle_seasons,
    derive_statuses,
)
from resow.scaling.lookup import Lookup
from resow.storage.scratch import materialize


def cohort_retention(volumes: DataFrame, settings: Settings) -> DataFrame:
    """Compute retention per cohort and season, with cohorts defined by first purchase season."""
    gap_clauses = (
        f"WHEN {season} > first_season AND volumes[{i}] IS NULL THEN {season}"
        for i, season in enumerate(settings.seasons)
    )
    first_gap = f"CASE {' '.join(gap_clauses)} ELSE {settings.next_season} END"
    return (
        explode_lifecycle_seasons(volumes, settings.seasons)
        .groupBy(F.col("first_season").alias("cohort"), "season")
        .agg(
            *aliased_columns(
                cohort_size="count(*)",
                active="count_if(qty > 0)",
                unbroken=f"count_if(season < {first_gap})",
                qty="sum(qty)",
            )
        )
        .selectExpr("*", "active / cohort_size AS retention")
    )


def volume_bridge(volumes: DataFrame, settings: Settings) -> DataFrame:
    """Break down each season's change in volume by customer status."""
    components = {
        "previous_qty": "previous_qty",
        "new_qty": "IF(status = 'new', qty, 0)",
        "regained_qty": "IF(status = 'regained', qty, 0)",
        "expansion": "IF(status = 'retained', greatest(qty - previous_qty, 0), 0)",
        "contraction": "IF(status = 'retained', greatest(previous_qty - qty, 0), 0)",
        "churn_qty": "IF(status = 'churn', previous_qty, 0)",
        "qty": "qty",
    }
    status_df = pad_seasons(
        derive_statuses(volumes, settings.seasons), settings.judged_seasons
    )
    return status_df.groupBy("season").agg(
        *aliased_columns(
            {name: f"coalesce(sum({sql}), 0)" for name, sql in components.items()}
        )
    )


def status_transitions(volumes: DataFrame, settings: Settings) -> DataFrame:
    """Count customers per status transition and season."""
    return (
        _count_transitions(volumes, settings)
        .filter(_is_observed_transition(settings))
        .selectExpr(
            "*",
            "customers / sum(customers) OVER (PARTITION BY season, from_status) AS share",
        )
    )


def project_customer_base(
    volumes: DataFrame, settings: Settings, horizon: int = 10
) -> DataFrame:
    """Forecast customers per status for the next ``horizon`` seasons using a Markov chain.

    Probabilities are estimated from all observed transitions. A status with no observed outgoing
    transitions moves to 'lapsed', and every season adds as many new customers as the run season.
    """
    states = (*STATUSES, LAPSED)

    def build_count_expr(*conditions: str) -> str:
        return f"double(sum(IF({' AND '.join(conditions)}, customers, 0)))"

    def build_probability_expr(source: str, target: str) -> str:
        source_filters = (
            _is_observed_transition(settings),
            f"from_status = '{source}'",
        )
        transition_count = build_count_expr(*source_filters, f"to_status = '{target}'")
        return f"coalesce(try_divide({transition_count}, {build_count_expr(*source_filters)}), {int(target == LAPSED)})"

    def build_initial_expr(state: str) -> str:
        count_expr = build_count_expr(
            f"season = {settings.run_season}", f"to_status = '{state}'"
        )
        return f"coalesce({count_expr}, 0)"

    def build_step_expr(target: str) -> str:
        if target == "new":
            return f"start[{states.index('new')}]"
        return " + ".join(
            f"path[step][{i}] * {source}_to_{target}" for i, source in enumerate(states)
        )

    markov_chain = _count_transitions(volumes, settings).agg(
        *aliased_columns(
            {
                f"{src}_to_{dst}": build_probability_expr(src, dst)
                for src in states
                for dst in states
            }
        ),
        *aliased_columns(start=array_sql(map(build_initial_expr, states))),
    )
    forecast_expr = f"""aggregate(sequence(0, {horizon - 1}), array(start),
                         (path, step) -> array_append(path, {array_sql(map(build_step_expr, states))}))"""
    by_state = {state: f"counts[{i}]" for i, state in enumerate(states)}
    return (
        markov_chain.selectExpr(f"posexplode({forecast_expr}) AS (ahead, counts)")
        .filter("ahead > 0")
        .selectExpr(
            f"{settings.run_season} + ahead AS season",
            stack(by_state, "status", "expected_customers"),
        )
    )


def retailer_retention(orders: DataFrame, settings: Settings) -> DataFrame:
    """Count prior-season customers who stayed, switched or churned, per retailer and season."""
    seasons = settings.seasons
    account_volumes = materialize(
        season_volumes(
            purchases(orders, settings), ["customer_id", "retailer_id"], seasons
        )
    )
    active_flags = array_sql(f"count(volumes[{i}]) > 0" for i in range(len(seasons)))
    activity_lookup = Lookup.of(
        account_volumes.groupBy("customer_id").agg(*aliased_columns(buys=active_flags))
    )
    enriched_volumes = activity_lookup.join_to(
        account_volumes.filter(all_not_null("retailer_id")), ["customer_id"]
    )
    return (
        explode_lifecycle_seasons(enriched_volumes, seasons)
        .filter("previous_qty > 0")
        .groupBy("retailer_id", "season")
        .agg(
            *aliased_columns(
                customers="count(*)",
                kept="count_if(qty > 0)",
                switched="count_if(qty = 0 AND buys[place])",
                churned="count_if(NOT buys[place])",
                retention="count_if(qty > 0) / count(*)",
                lost_qty="sum(IF(qty = 0, previous_qty, 0))",
            )
        )
    )


def _count_transitions(volumes: DataFrame, settings: Settings) -> DataFrame:
    keys = aliased_columns(
        season="season", from_status="previous_status", to_status="status"
    )
    return (
        explode_lifecycle_seasons(volumes, settings.seasons)
        .groupBy(*keys)
        .agg(*aliased_columns(customers="count(*)"))
    )


def _is_observed_transition(settings: Settings) -> str:
    """Build a filter excluding transitions from the first season, where all customers appear new."""
    return f"from_status IS NOT NULL AND season > {settings.first_season + 1}"
