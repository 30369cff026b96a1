"""Data mixing meets per-source targets, follows weight schedules, and is partition-independent."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from resow.llm.mixing import WORD_PATTERN, Curriculum, plan_mix
from resow.llm.queries import ANNEALING_CURRICULUM
from resow.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, sorted_rows
from tests.test_recovery import simulate_executor_loss

SCHEMA = "doc_id long, text string, source string"
# Sorted by code point, nulls last.
SOURCES = ["", "B", "a", "tiny", "～", "\U0001f33d", None]
SCHEDULES = [(3.5, 3.5, 1.5), (0.5, 0.5, 2.5), (2, 2, 2)]


def count_words(text: str | None) -> int:
    return len(re.findall(WORD_PATTERN, text or ""))


def reference_targets(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: int
) -> dict:
    """Compute exact per-source targets by iteratively redistributing budget above the epoch cap."""
    targets, remaining, uncapped = {}, budget * sum(sizes.values()), dict(weights)
    while uncapped:
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            remaining -= targets[source]
            del uncapped[source]
    return targets


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    sources = rng.choices(SOURCES, [6, 30, 10, 1, 12, 4, 9], k=400)
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, rng.randint(1, 40)) for _ in sources)]
    return [
        (n or None, text, source)
        for n, (text, source) in enumerate(zip(texts, sources))
    ]


@pytest.fixture(scope="module")
def mixed(spark, rows):
    return plan_mix(
        create_local_df(spark, [*rows, rows[20]], SCHEMA), ANNEALING_CURRICULUM, 1.5, 2
    )


def test_each_source_meets_its_redistributed_target(rows, mixed):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(SOURCES)}
    targets = reference_targets(sizes, weights, Fraction(3, 2), 2)
    assert (
        1
        < sum(targets[source] == 2 * sizes[source] for source in SOURCES)
        < len(SOURCES)
    )

    actual = mixed.per_document().collect()
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows) + 1 and actual.count(by_id[20]) == 2
    for doc_id, text, source in rows:
        row = by_id[doc_id]
        assert (row.size, row.source_size) == (count_words(text), sizes[source])
        assert row.target == pytest.approx(float(targets[source]), rel=1e-12)
        assert (
            row.size * (targets[source] // sizes[source]) <= row.taken <= 2 * row.size
        )
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5 for source in SOURCES
    )


def test_stream_is_ordered_by_inverse_cdf_of_weights(mixed):
    stream = mixed.stream().collect()
    assert [row.step for row in stream] == list(range(len(stream)))
    assert [row.position for row in stream] == sorted(row.position for row in stream)
    word_counts = np.array([count_words(row.text) for row in stream])
    assert [row.taken for row in stream] == list(word_counts)
    assert [row.words_before for row in stream] == list(
        word_counts.cumsum() - word_counts
    )

    progress = np.linspace(0, 1, 200_001)
    for i, source in enumerate(SOURCES):
        cumulative_weights = np.interp(progress, [0, 0.5, 1], SCHEDULES[i % 3]).cumsum()
        source_rows = [row for row in stream if row.source == source]
        sampled_words = np.array([row.taken for row in source_rows])
        midpoints = (sampled_words.cumsum() - sampled_words / 2) / sampled_words.sum()
        expected = np.interp(
            midpoints, cumulative_weights / cumulative_weights[-1], progress
        )
        assert [row.position for row in source_rows] == pytest.approx(
            expected, abs=1e-4
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )


def test_mix_is_independent_of_partitioning_join_strategy_and_executor_loss(
    spark, rows, mixed, without_broadcasts
):
    docs = create_local_df(spark, [rows[20], *reversed(rows)], SCHEMA).repartition(5)
    rerun_df = plan_mix(docs, ANNEALING_CURRICULUM, 1.5, 2).per_document()
    simulate_executor_loss(spark)
    assert sorted_rows(rerun_df) == sorted_rows(mixed.per_document())


def test_source_is_not_sampled_while_its_weight_is_zero(spark):
    schedules = [("early", [1.0, 0.0, 0.0, 0.0]), (None, [0.0, -1.0, None, 1.0])]
    weights_df = create_local_df(
        spark, schedules, "source string, weights array<double>"
    )
    docs = [(n, "one two", ("early", None, "unlisted")[n % 3]) for n in range(60)]
    docs.append((60, "long " * 500_000, "unlisted"))
    colliding_cols = ("size", "origin", "weight", "id", "STEP")
    docs = create_local_df(spark, docs, SCHEMA).select(
        "*", *(F.lit("x").alias(c) for c in colliding_cols)
    )
    stream = (
        plan_mix(docs, Curriculum.listed([0, 0.25, 0.75, 1], weights_df), 1, 1.5)
        .stream()
        .collect()
    )
    assert [row.source for row in stream] == ["early"] * 30 + [None] * 30
    assert stream[29].position < 0.25 and stream[30].position > 0.75
    assert {(row.size, row.origin, row.weight, row.id) for row in stream} == {
        ("x",) * 4
    }
    assert stream[7].step == 7


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_yields_empty_mix(spark, docs):
    mixed = plan_mix(create_local_df(spark, docs, SCHEMA), ANNEALING_CURRICULUM, 1.5, 2)
    assert sorted_rows(mixed.per_document()) == [
        (row[0], 0, 0, 0.0, 0, [], []) for row in docs
    ]
    assert mixed.stream().collect() == []


@pytest.mark.parametrize("moments", [[], [0], [0, 0.5], [0, 0.5, 0.5, 1]])
def test_schedule_breakpoints_must_increase_from_zero_to_one(moments):
    with pytest.raises(ValueError, match="rise from 0 to 1"):
        Curriculum.in_turn(moments, [[1] * len(moments)])
