"""Test the pruned Jaccard join's links and duplicate classes against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from resow.llm import jaccard_join, minhash, queries
from resow.llm.components import connected_components
from resow.llm.jaccard_join import find_near_duplicates
from resow.scaling.lookup import Lookup
from resow.sources.tables import create_local_df
from resow.storage import scratch
from resow.storage.scratch import temporary_tables
from tests.llm.corpus import (
    apply_random_edits,
    random_text,
    read_corpus_table,
    table,
    sorted_rows,
)


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_jaccard_join(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return each row's duplicate class and link count, and the links between distinct texts."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    classes, counts, links = {n: n for n in sets}, dict.fromkeys(sets, 0), []
    canonical_ids = set(
        {text: doc_id for doc_id, text in sorted(rows, reverse=True)}.values()
    )
    for a, b in combinations(sorted(sets), 2):
        similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if similarity >= 0.8:
            counts[a], counts[b] = counts[a] + 1, counts[b] + 1
            links += [(a, b, similarity)] * ({a, b} <= canonical_ids)
            low, high = sorted((classes[a], classes[b]))
            classes = {
                n: low if class_id == high else class_id
                for n, class_id in classes.items()
            }
    return sorted_rows((n, classes[n], counts[n]) for n in sets), sorted_rows(links)


@pytest.mark.parametrize("split", [False, True])
def test_all_links_are_found_and_counted_once(spark, monkeypatch, request, split):
    if split:
        request.getfixturevalue("without_broadcasts")
        for name, value in {
            "CHUNK_TEXTS": 9,
            "BLOCK_BYTES": 30_000,
            "PAIRS_AT_ONCE": 999,
        }.items():
            monkeypatch.setattr(jaccard_join, name, value)
    rng = random.Random(10)
    base_texts = [random_text(rng, size) for size in (3, 30, 60, 150, 150, 2000)]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 4)) + " end"
        for base in rng.choices(base_texts, k=200)
    ]
    for _ in range(25):
        texts.append(
            apply_random_edits(
                rng, base_texts[3] if len(texts) == 200 else texts[-1], 2
            )
        )
    texts += [random_text(rng, 50) for _ in range(30)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    result = find_near_duplicates(table(spark, rows))
    expected_classes, expected_links = brute_force_jaccard_join(rows)
    assert sorted_rows(result.classes().drop("text")) == expected_classes
    assert sorted_rows(result.links()) == expected_links
    retained_ids = sorted(row.doc_id for row in result.survivors().collect())
    assert retained_ids == sorted({class_id for _, class_id, _ in expected_classes})


def test_near_duplicates_on_edge_case_rows(spark):
    expected = {
        # Four of five shingles are shared, which is exactly the threshold.
        (2, "a b c d e f g h"): (2, 3),
        (3, "A, b c d e f g h i!"): (2, 3),
        (None, "a b c d e f g h"): (2, 3),
        (3, "a b c d e f g"): (3, 0),
        (4, None): (4, 1),
        (5, ""): (4, 1),
        (6, "?!"): (6, 0),
        (7, "!?"): (7, 0),
        (None, "alone"): (None, 0),
    }
    rows = [*expected, (2, "a b c d e f g h")]
    result = find_near_duplicates(table(spark, rows))
    assert sorted_rows(result.classes()) == sorted_rows(
        (*row, *expected[row]) for row in rows
    )
    assert sorted_rows(result.survivors()) == sorted_rows(
        row for row in expected if row[0] == expected[row][0]
    )


def test_posterior_assumes_uniform_prior():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**20 * (1 - similarity) ** 12
    expected = density[similarity >= 0.8].sum() / density.sum()
    assert minhash.posterior(20, 32, 0.8) == pytest.approx(expected)


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    rng = np.random.default_rng(0)
    schedule = minhash.pruning_schedule(160, 0.8, 1e-6)
    similarity = np.repeat([1, 0.85, 0.4], [1, 5000, 5000])
    signatures = (rng.random((10_001, 160)) >= similarity[:, None]).astype(np.uint16)
    retained = minhash.prune_pairs(
        signatures, np.zeros(10_000, int), np.arange(1, 10_001), schedule
    )[1]
    assert retained.tolist() == list(range(1, 5001))


def test_false_negative_probability_at_threshold_is_bounded():
    config = jaccard_join.SimilarityConfig()
    num_hashes = config.bands * config.band_values
    match_count_pmf = np.ones(1)
    schedule = minhash.pruning_schedule(num_hashes, config.threshold, config.tolerance)
    for num_compared in range(1, num_hashes + 1):
        match_count_pmf = np.convolve(
            match_count_pmf, [1 - config.threshold, config.threshold]
        )
        match_count_pmf[: schedule.get(num_compared, 0)] = 0
    lsh_miss_probability = (1 - config.threshold**config.band_values) ** config.bands
    assert 1 - match_count_pmf.sum() + lsh_miss_probability < 1.5e-5


def test_signature_agreement_has_binomial_mean_and_std():
    texts = []
    for pair in range(400):
        words = [f"p{pair}w{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[:84])]
    signatures = minhash.compute_signatures(texts, 5, 160)[1]
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.15)


def test_long_chain_forms_one_connected_component(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)] + [
        (99, 98)
    ]
    with temporary_tables(spark) as stage:
        roots_df = connected_components(
            create_local_df(spark, edges, "node long, root long"), stage
        )
        assert dict(roots_df.collect()) == dict.fromkeys(range(1, 40), 0) | {99: 98}


def test_near_duplicate_classes_on_sample_documents(spark, small_dir):
    expected = brute_force_jaccard_join(read_corpus_table(small_dir))[0]
    assert sorted_rows(queries.near_duplicate_classes(spark, small_dir)) == expected


def test_staged_data_size_grows_linearly_with_group_size(spark, monkeypatch):
    base = random_text(random.Random(4), 80)
    original_write = scratch._written
    staged_sizes = []

    def write_and_record_size(df, path):
        staged_df = original_write(df, path)
        staged_sizes[-1] += Lookup.of_stored(staged_df).size
        return staged_df

    monkeypatch.setattr(scratch, "_written", write_and_record_size)
    for group_size in (300, 1200):
        staged_sizes.append(0)
        docs = table(spark, [(n, f"{base} w{n}") for n in range(group_size)])
        classes_df = find_near_duplicates(docs).classes().select("class_id", "n_links")
        assert classes_df.distinct().collect() == [(0, group_size - 1)]
    assert staged_sizes[1] < 4.2 * staged_sizes[0]
