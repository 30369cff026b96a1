"""Scoring against a saved feature table's schema, and what-if scoring of campaigns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resow.model.classifier import PROBABILITY_COLUMN, RetentionModel, with_probability
from resow.model.flags import KnownFlags
from resow.operators.packing import (
    FLAGS,
    KEYS,
    LABEL,
    select_measures_expr,
    unpack_measures,
)
from resow.sources.schemas import CHANNELS
from resow.storage.scratch import staged


def score_with_saved_schema(
    saved_df: DataFrame, unlabelled_df: DataFrame, model: RetentionModel
) -> DataFrame:
    """Score a saved feature table plus unlabelled packed rows aligned to its columns and flags."""
    columns = [column for column in saved_df.columns if column != LABEL]
    aligned_df = KnownFlags.fit(saved_df).with_known(
        staged(unpack_measures(unlabelled_df).select(*columns))
    )
    unknown_count = F.size(FLAGS) - F.size("known")
    aligned_df = aligned_df.withColumns(
        {"unknown_flags": unknown_count, FLAGS: F.col("known.flag")}
    ).drop("known")
    combined_df = saved_df.withColumn("unknown_flags", F.lit(0)).unionByName(
        aligned_df, allowMissingColumns=True
    )
    scoring_df = combined_df.withColumn("known_flags", F.size(FLAGS))
    return model.score(scoring_df, [*KEYS, LABEL, "known_flags", "unknown_flags"])


def get_most_common_flags(df: DataFrame, campaigns: Sequence[str]) -> dict[str, str]:
    """Return the most frequent flag of each campaign found in ``df``, breaking ties by name."""
    campaign_by_flag = {
        flag: campaign
        for campaign in campaigns
        for flag in _get_campaign_flags(campaign)
    }
    flags_df = df.select(F.explode(FLAGS).alias("flag")).filter(
        F.col("flag").isin(*campaign_by_flag)
    )
    most_common = {}
    for flag, _ in sorted(
        flags_df.groupBy("flag").count().collect(), key=lambda row: (-row[1], row[0])
    ):
        most_common.setdefault(campaign_by_flag[flag], flag)
    return most_common


def rank_campaigns(
    customers: DataFrame, flag_by_campaign: Mapping[str, str], model: RetentionModel
) -> DataFrame:
    """Rank the campaigns each customer has not received by scoring them against a baseline.

    Each scenario adds one campaign's flag. Customers are encoded once, and their scenarios are
    generated and scored within the same partition, so only the scores are shuffled.
    """
    null_string = F.lit(None).cast("string")
    scenarios = [F.struct(null_string.alias("campaign"), null_string.alias("flag"))]
    for campaign, flag in flag_by_campaign.items():
        scenario = F.struct(
            F.lit(campaign).alias("campaign"), F.lit(flag).alias("flag")
        )
        scenarios.append(
            F.when(
                ~F.arrays_overlap(FLAGS, F.lit(_get_campaign_flags(campaign))), scenario
            )
        )
    with_qty_df = customers.withColumn(
        "qty", F.expr(f"{select_measures_expr(customers, ['qty_lag1'])}[0]")
    )
    scenarios_df = (
        model.encoding.encoded(with_qty_df, ["customer_id", "qty"])
        .select("*", F.inline(F.array_compact(F.array(*scenarios))))
        .withColumn(FLAGS, F.array_compact(F.array_append(FLAGS, F.col("flag"))))
    )
    keep_columns = ["customer_id", "campaign", "flag", "qty"]
    scored_df = with_probability(
        model.encoding.assembled(scenarios_df, keep_columns), model.trees
    )
    scored_df = scored_df.withColumnRenamed(PROBABILITY_COLUMN, "campaign_probability")

    customer_window = Window.partitionBy("customer_id")
    probability = F.col("campaign_probability")
    baseline = F.max(F.when(F.isnull("campaign"), probability)).over(customer_window)
    rank = F.row_number().over(customer_window.orderBy(probability.desc(), "campaign"))
    return (
        scored_df.select(*keep_columns, baseline.alias(PROBABILITY_COLUMN), probability)
        .filter("campaign IS NOT NULL")
        .withColumn(
            "expected_gain", F.col("qty") * (probability - F.col(PROBABILITY_COLUMN))
        )
        .withColumn("campaign_rank", rank)
    )


def _get_campaign_flags(campaign: str) -> list[str]:
    return [f"{channel}_{campaign}" for channel in CHANNELS]
