"""Tests for out-of-fold target encoding of categorical features, including label leakage."""

import random

import pytest
from pyspark.sql import functions as F

from resow import Boosting
from resow.model.categories import RATE_COLUMNS, Rates
from resow.operators.packing import CATEGORICAL_COLUMNS, LABEL
from resow.plans.models import queries
from resow.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.rows import order

SMALL_BOOSTING_PARAMS = Boosting(trees=3)
SCHEMA = f"customer_id string, season int, is_active int, {' string, '.join(CATEGORICAL_COLUMNS)} string"


def get_fold(row: dict) -> int:
    return sum(map(ord, row["customer_id"])) % 5


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    customer_ids = [*(f"NE{n}" for n in range(40)), "", "NE🌽", "é "]
    rows = [
        (
            customer_id,
            season,
            rng.randint(0, 1),
            *rng.choices([*"0aA", "", customer_id, str(season)], k=8),
        )
        for customer_id in customer_ids
        for season in (2017, 2018, 2019)
    ]
    return create_local_df(spark, rows, SCHEMA)


def test_target_encoding_matches_brute_force(labelled, without_broadcasts):
    rows = collect_rows(Rates.fit(labelled, 2019).with_rates(labelled))
    assert len(rows) == labelled.count()
    for row in rows:
        train_rows = [other for other in rows if other["season"] < 2019]
        fit_rows = [
            x
            for x in train_rows
            if row["season"] == 2019 or get_fold(x) != get_fold(row)
        ]
        prior = sum(fit_row[LABEL] for fit_row in fit_rows) / len(fit_rows)
        assert (row["fold"], row["prior"]) == (get_fold(row), pytest.approx(prior))
        for column, rate_column in RATE_COLUMNS.items():
            labels = [
                fit_row[LABEL] for fit_row in fit_rows if fit_row[column] == row[column]
            ]
            assert row[rate_column] == pytest.approx(
                (sum(labels) + 20 * prior) / (len(labels) + 20)
            )


def test_target_encoding_does_not_leak_same_customer_or_holdout_labels(labelled):
    flipped_label_sql = (
        f"IF(customer_id = 'NE7' OR season = 2019, 1 - {LABEL}, {LABEL})"
    )
    customer_df = labelled.filter("customer_id = 'NE7' AND season < 2019")
    flipped_rates = Rates.fit(
        labelled.withColumn(LABEL, F.expr(flipped_label_sql)), 2019
    )
    assert_same_rows(
        flipped_rates.with_rates(customer_df),
        Rates.fit(labelled, 2019).with_rates(customer_df),
    )
