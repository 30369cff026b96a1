"""Packed feature tables for model training and scoring.

There is one row per customer and season. It holds the customer's features, those of their favourite
product (``product_``), their favourite retailer (``ret_``) and the company (``kpi_``), and contact
flags. Nulls are filled with 0 for numbers and '0' for strings. If no contacts are given, all flag
arrays are empty. If the same orders and contacts are also passed as shards of bucketed tables
(``shares``), customer histories and flags are built from those without a shuffle. Callers that need
both datasets can call ``build_customer_histories`` once and pass the result as ``histories``.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.config import UNKNOWN, Settings
from resow.functions.sql import double_array_sql, aliased_columns
from resow.operators import features
from resow.operators.contacts import (
    FLAG_EXPR,
    dated_customer_contacts,
    explode_mentions,
    filter_customer_contacts,
)
from resow.operators.history import (
    CUSTOMER,
    RETAILER,
    PREPARTITIONED_CUSTOMER,
    full_history,
    history_to_volumes,
)
from resow.operators.lines import current_customers, all_not_null, in_seasons
from resow.operators.packing import (
    CATEGORICAL_COLUMNS,
    NON_MEASURE_COLUMNS,
    FLAGS,
    KEYS,
    LABEL,
    MEASURES,
    build_measure_array,
    get_measure_names,
)
from resow.operators.products import product_lifecycle
from resow.operators.status import company_kpis
from resow.scaling.grouping import dealt, summarize_by
from resow.scaling.hot_keys import HotKeys
from resow.scaling.lookup import Lookup
from resow.session import map_concurrently, run_concurrently
from resow.sources.bucketed import CustomerSegment
from resow.storage.scratch import materialize

PRODUCT_FEATURES = ("vs_others", "age", "top_season", "vs_top", "vs_top_phase", "phase")
CONTEXT_BLOCKS = ("ret", "product", "kpi")

Shares = Sequence[CustomerSegment] | None


def build_customer_histories(
    orders: DataFrame,
    contacts: DataFrame | None,
    settings: Settings,
    shares: Shares = None,
) -> DataFrame:
    """Materialize customer histories with flags for the labelled seasons and the next season."""
    seasons = range(settings.judged_seasons.start, settings.next_season + 1)
    if shares:
        return materialize(
            build_histories_by_shard(shares, seasons, settings, contacts is not None)
        )
    hot_keys = HotKeys.find(
        _filter_positive_lines(orders, settings).filter(all_not_null(CUSTOMER.key)),
        [CUSTOMER.key],
    )
    history = full_history(orders, CUSTOMER, settings, hot=hot_keys)
    return materialize(_with_flags(history, contacts, seasons, settings, hot_keys))


def training_dataset(
    orders: DataFrame,
    contacts: DataFrame | None,
    settings: Settings,
    shares: Shares = None,
    histories: DataFrame | None = None,
) -> DataFrame:
    """Build one labelled row per customer and season with a purchase in the previous season."""
    context = _build_full_context(orders, settings)
    seasons = settings.judged_seasons
    return _assemble_dataset(
        orders, contacts, shares, histories, seasons, context, settings
    )


def scoring_dataset(
    orders: DataFrame,
    contacts: DataFrame | None,
    settings: Settings,
    shares: Shares = None,
    histories: DataFrame | None = None,
) -> DataFrame:
    """Build one unlabelled next-season row per customer who bought in the run season."""
    context = (
        _build_full_context if settings.score_in_full_context else _build_cohort_context
    )(orders, settings)
    seasons = _next_season_range(settings)
    return _assemble_dataset(
        orders, contacts, shares, histories, seasons, context, settings
    ).drop(LABEL)


def build_scoring_contexts(orders: DataFrame, settings: Settings) -> DataFrame:
    """Compute next season's product, retailer and company measures under both scoring contexts.

    ``cohort`` is computed from the current customers' orders and ``everyone`` from all orders.
    Rows are grouped by favourite product and retailer, with the group size in ``customers``.
    """
    spark = orders.sparkSession
    seasons = _next_season_range(settings)
    cohort_context, full_context = run_concurrently(
        spark,
        lambda: _build_cohort_context(orders, settings),
        lambda: _build_full_context(orders, settings),
    )
    history = materialize(
        full_history(orders, CUSTOMER, settings, hot=full_context.hot_customers)
    )

    def build_blocks(context: _FeatureContext) -> list:
        return run_concurrently(
            spark,
            lambda: Lookup.of(
                _build_retailer_block(orders, context, seasons, settings)
            ),
            lambda: Lookup.of(_build_product_block(context.product_sales, settings)),
            lambda: materialize(
                _build_company_block(context.narrow(history), settings)
            ),
        )

    def count_by_favourites(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("season", "fav_product", "fav_retailer")
        return grouped.agg(*aliased_columns(customers="count(*)"))

    customers = features.entity_features(history, CUSTOMER, seasons, settings)
    # Joining to a large lookup triggers a row count, so materialize to avoid aggregating twice.
    result_df = materialize(
        summarize_by(customers, "fav_retailer", count_by_favourites)
    )
    contexts = {"cohort": cohort_context, "everyone": full_context}
    for name, blocks in zip(
        contexts, map_concurrently(spark, build_blocks, contexts.values()), strict=True
    ):
        joined_df = _with_context(result_df, *blocks)
        result_df = joined_df.select(
            *result_df.columns, _merge_measure_arrays(joined_df, CONTEXT_BLOCKS, name)
        )
    return result_df


def build_histories_by_shard(
    shares: Sequence[CustomerSegment],
    seasons: range,
    settings: Settings,
    with_flags: bool = True,
) -> DataFrame:
    """Build full customer histories with flags for ``seasons`` per shard, then union the results."""

    def build_shard_history(shard: CustomerSegment) -> DataFrame:
        history = full_history(shard.orders, PREPARTITIONED_CUSTOMER, settings)
        return _with_flags(
            history, shard.contacts if with_flags else None, seasons, settings
        )

    return reduce(DataFrame.union, map(build_shard_history, shares))


def _next_season_range(settings: Settings) -> range:
    return range(settings.next_season, settings.next_season + 1)


class _FeatureContext(NamedTuple):
    """The customer population used to compute product, retailer and company features."""

    # Filters a DataFrame to the customers in this population.
    narrow: Callable[[DataFrame], DataFrame]
    # The population's sales by product and season, as order lines or pre-aggregated totals.
    product_sales: DataFrame
    hot_customers: HotKeys


def _build_full_context(orders: DataFrame, settings: Settings) -> _FeatureContext:
    """Build the all-customer context, summing product sales and detecting hot keys in one scan."""
    bucket = HotKeys.bucket_of(orders.sparkSession, [CUSTOMER.key])
    group_cols = ["product", "product_group", "season"]
    totals = materialize(
        _filter_positive_lines(orders, settings)
        .withColumn("bucket", F.when(all_not_null(CUSTOMER.key), bucket))
        .groupingSets([["bucket"], group_cols], "bucket", *group_cols)
        .agg(*aliased_columns(lines="count(*)", qty="sum(qty)"))
    )
    hot_keys = HotKeys.from_counts(
        bucket, totals.filter(all_not_null("bucket")).select("bucket", "lines")
    )
    return _FeatureContext(
        lambda rows: rows, totals.select(*group_cols, "qty"), hot_keys
    )


def _build_cohort_context(orders: DataFrame, settings: Settings) -> _FeatureContext:
    lines = _filter_positive_lines(orders, settings).filter(all_not_null(CUSTOMER.key))
    customer_keys, hot_keys = run_concurrently(
        orders.sparkSession,
        lambda: current_customers(orders, settings),
        lambda: HotKeys.find(lines, [CUSTOMER.key]),
    )

    def filter_to_cohort(rows: DataFrame) -> DataFrame:
        return customer_keys.keep(rows.filter(all_not_null(CUSTOMER.key)), hot_keys)

    return _FeatureContext(filter_to_cohort, filter_to_cohort(orders), hot_keys)


def _filter_positive_lines(orders: DataFrame, settings: Settings) -> DataFrame:
    return orders.filter("qty > 0").filter(in_seasons(settings.seasons))


def _assemble_dataset(
    orders: DataFrame,
    contacts: DataFrame | None,
    shares: Shares,
    histories: DataFrame | None,
    seasons: range,
    context: _FeatureContext,
    settings: Settings,
) -> DataFrame:
    spark = orders.sparkSession

    def get_histories_with_flags() -> DataFrame:
        if histories is not None:
            return context.narrow(histories)
        if shares:
            return context.narrow(
                build_histories_by_shard(
                    shares, seasons, settings, contacts is not None
                )
            )
        hot_keys = context.hot_customers
        history = full_history(orders, CUSTOMER, settings, hot=hot_keys)
        return _with_flags(
            context.narrow(history), contacts, seasons, settings, hot_keys
        )

    def build_customer_and_company_blocks() -> list[DataFrame]:
        history = get_histories_with_flags()
        if history is not histories:
            history = materialize(history)
        if contacts is None:
            history = _with_flags(history, None, seasons, settings)
        return run_concurrently(
            spark,
            lambda: _build_customer_block(history, seasons, settings),
            lambda: materialize(_build_company_block(history, settings)),
        )

    (features_df, company), retailers, products = run_concurrently(
        spark,
        build_customer_and_company_blocks,
        lambda: Lookup.of(_build_retailer_block(orders, context, seasons, settings)),
        lambda: Lookup.of(_build_product_block(context.product_sales, settings)),
    )
    features_df = _with_context(features_df, retailers, products, company)

    dtypes = dict(features_df.dtypes)
    defaults = {
        name: f"'{UNKNOWN}'" if dtypes[name] == "string" else "0"
        for name in CATEGORICAL_COLUMNS
    }
    defaults[FLAGS] = "array()"
    return features_df.select(
        *KEYS,
        LABEL,
        *aliased_columns(
            {name: f"coalesce({name}, {default})" for name, default in defaults.items()}
        ),
        _merge_measure_arrays(features_df, ["own", *CONTEXT_BLOCKS]),
    )


def _with_context(
    rows: DataFrame, retailers: Lookup, products: Lookup, company: DataFrame
) -> DataFrame:
    """Join the retailer, product and company features (``CONTEXT_BLOCKS``) to ``rows``."""
    # The retailer join is the most likely to shuffle, so run it while the rows are narrowest.
    rows = retailers.join_to(rows, ["fav_retailer", "season"])
    rows = products.join_to(rows, ["fav_product", "season"])
    # The company block has one row per configured season, so it is safe to broadcast.
    return rows.join(F.broadcast(company), "season", "left")


def _with_flags(
    history: DataFrame,
    contacts: DataFrame | None,
    seasons: range,
    settings: Settings,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a ``flags`` column with each customer's distinct (season, flag) pairs.

    If ``hot`` provides the hot keys used to build the history, flags are aggregated in tasks of
    bounded size and repartitioned to match the history.
    """
    if contacts is None:
        return history.withColumn(
            FLAGS, F.lit(None).cast("array<struct<season int, flag string>>")
        )
    dated_df = dated_customer_contacts(contacts, settings)
    lagged_df = dated_df.withColumn("season", dated_df.season + settings.activity_lag)
    flags_agg = F.collect_set(
        F.struct("season", *aliased_columns(flag=FLAG_EXPR))
    ).alias(FLAGS)
    mentions = explode_mentions(lagged_df.filter(in_seasons(seasons)))

    def aggregate_flags(rows: DataFrame) -> DataFrame:
        return rows.groupBy(CUSTOMER.key).agg(flags_agg)

    if hot is None:
        flags = aggregate_flags(mentions)
    else:
        # Skipping the date filter avoids parsing and can only overestimate a customer's contact count.
        contact_hot_keys = HotKeys.find(
            filter_customer_contacts(contacts, settings), [CUSTOMER.key]
        )
        flags = summarize_by(mentions, CUSTOMER.key, aggregate_flags, contact_hot_keys)
        flags = dealt(flags, CUSTOMER.key, hot.ordinary_rows)
    # Force a sort-merge join: Spark estimates the size of the flags from the compressed contact
    # files and would otherwise broadcast far too much data.
    return history.join(flags.hint("merge"), "customer_id", "left")


def _build_customer_block(
    history: DataFrame, seasons: range, settings: Settings
) -> DataFrame:
    features_df = features.customer_features(history, seasons, settings)
    non_measure_cols = [
        column
        for column in features_df.columns
        if column in NON_MEASURE_COLUMNS and column != FLAGS
    ]
    customer_measures = _pack_block_measures("own", features_df.columns, prefix="")
    flags_expr = f"sort_array(filter({FLAGS}, pair -> pair.season = season).flag)"
    return features_df.select(
        *non_measure_cols, *aliased_columns({FLAGS: flags_expr}), customer_measures
    )


def _build_retailer_block(
    orders: DataFrame, context: _FeatureContext, seasons: range, settings: Settings
) -> DataFrame:
    # Skipping the customer filter avoids a join and can only overestimate a retailer's line count.
    hot_keys = HotKeys.find(
        _filter_positive_lines(orders, settings).filter(all_not_null(RETAILER.key)),
        [RETAILER.key],
    )
    history = full_history(context.narrow(orders), RETAILER, settings, hot=hot_keys)
    features_df = features.entity_features(history, RETAILER, seasons, settings)
    return features_df.select(
        "season",
        *aliased_columns(fav_retailer="retailer_id"),
        *aliased_columns(ret_main_region="main_region", ret_main_area="main_area"),
        _pack_block_measures("ret", features_df.columns, prefix="ret_"),
    )


def _build_product_block(orders: DataFrame, settings: Settings) -> DataFrame:
    return product_lifecycle(orders, settings).select(
        *aliased_columns(season="season + 1", fav_product="product"),
        _pack_block_measures("product", PRODUCT_FEATURES, prefix="product_"),
    )


def _build_company_block(history: DataFrame, settings: Settings) -> DataFrame:
    kpis = company_kpis(history_to_volumes(history, settings), settings)
    return kpis.select(
        *aliased_columns(season="season + 1"),
        _pack_block_measures("kpi", kpis.columns, prefix="kpi_"),
    )


def _pack_block_measures(block: str, columns: Iterable[str], prefix: str) -> Column:
    names = sorted(set(columns) - set(NON_MEASURE_COLUMNS))
    array_expr = double_array_sql(f"coalesce({name}, 0)" for name in names)
    return build_measure_array(array_expr, [prefix + name for name in names], block)


def _merge_measure_arrays(
    rows: DataFrame, columns: Iterable[str], name: str = MEASURES
) -> Column:
    """Merge measure arrays, each sorted by measure name, into a single array sorted the same way.

    The result concatenates slices of the blocks. Blocks with no join match are filled with zeros.
    """
    names_by_block = {block: get_measure_names(rows, block) for block in columns}
    sorted_measures = sorted(
        (measure, block) for block, names in names_by_block.items() for measure in names
    )
    slice_exprs = []
    for block, entries in groupby(sorted_measures, key=lambda entry: entry[1]):
        names = [measure for measure, _ in entries]
        start = names_by_block[block].index(names[0]) + 1
        length = len(names)
        slice_exprs.append(
            f"coalesce(slice({block}, {start}, {length}), array_repeat(0D, {length}))"
        )
    return build_measure_array(
        f"concat({', '.join(slice_exprs)})",
        [measure for measure, _ in sorted_measures],
        name,
    )
