"""The edit-distance join matches a brute-force comparison. All misspellings are synthetic."""

import random

import pytest

from resow.plans.campaigns.queries import extended_state_spellings, spelling_proposals
from resow.scaling import edit_distance
from resow.scaling.edit_distance import find_nearest_matches
from resow.sources.tables import create_local_df
from tests.rows import contact, order

SCHEMA = "kind string, text string"


def levenshtein(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, char_a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(target):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("near", [0, 2, 3])
def test_nearest_matches_equal_brute_force(spark, near):
    rng = random.Random(near)

    def make_texts(count: int, kinds: str) -> set[tuple[str, str]]:
        lengths = rng.choices(range(13), k=count)
        return {
            (rng.choice(kinds), "".join(rng.choices("abö🌽", k=n))) for n in lengths
        }

    inputs = make_texts(500, "xyz") | {("x", "ab" * 500)}
    known = make_texts(120, "xy")
    expected = []
    for kind, text in inputs:
        distances = {
            match: levenshtein(text, match)
            for match_kind, match in known
            if match_kind == kind
        }
        min_dist = min(distances.values(), default=None)
        expected += [
            (kind, text, match, min_dist)
            for match, n in distances.items()
            if n == min_dist
        ]
    matches_df = find_nearest_matches(
        *(create_local_df(spark, rows, SCHEMA) for rows in (inputs, known)), near
    )
    assert sorted(matches_df.collect()) == sorted(expected)


def test_candidate_pairs_are_pruned_before_comparison(
    spark, without_broadcasts, monkeypatch
):
    known_df = spark.range(3000).selectExpr(
        "'x' AS kind", "left(md5(string(id)), 15) AS text"
    )
    misspelt_df = known_df.selectExpr(
        "kind", "overlay(text PLACING 'zz' FROM 7 FOR 1) AS text"
    )
    pair_counts, original = [], edit_distance._within

    def spy(pairs_df, max_distance):
        pair_counts.append(pairs_df.count())
        return original(pairs_df, max_distance)

    monkeypatch.setattr(edit_distance, "_within", spy)
    assert (
        find_nearest_matches(misspelt_df, known_df).filter("distance = 2").count()
        == 3000
    )
    assert sum(pair_counts) < 3 * 3000


def test_spellings_are_classified_as_proposed_tie_or_unknown(spark, tables):
    spellings = {"Upland": "Upland", "Up-land": "Upland", "Opland": "Opland"}
    states = ["Upland", " UPLAND", "Up_land", "Up_land", "Epland", "Up", None]
    data_dir = tables(
        order_lines=[order("NE1", 2019, state_name=state) for state in states],
        crm_contacts=[contact("NE1", None, state_name="Up_land")],
        market_size=[{"area": area} for area in ("\xa0N1\t", "n1 ", "Total", None)],
        state_spellings=[
            {"spelling": s, "canonical_state": c} for s, c in spellings.items()
        ],
    )
    assert sorted(spelling_proposals(spark, data_dir).collect()) == [
        ("area", "Total", 1, 5, ["N1"], "unknown"),
        ("area", "n1", 1, 0, ["N1"], "proposed"),
        ("state", " UPLAND", 1, 0, ["Upland"], "proposed"),
        ("state", "Epland", 1, 1, ["Opland", "Upland"], "tie"),
        ("state", "Up", 1, 4, ["Upland"], "unknown"),
        ("state", "Up_land", 3, 1, ["Upland"], "proposed"),
    ]
    added = {" UPLAND": "Upland", "Up_land": "Upland"}
    assert (
        dict(extended_state_spellings(spark, data_dir).collect()) == spellings | added
    )


def test_no_proposals_without_known_names(spark, tables):
    data_dir = tables(crm_contacts=[contact("NE1", None)])
    assert spelling_proposals(spark, data_dir).collect() == [
        ("state", "Upland", 1, None, [], "unknown")
    ]
