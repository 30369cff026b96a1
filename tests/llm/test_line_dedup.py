"""Test that the filtered similarity join removes the same lines as an all-pairs comparison."""

import random
import re
from fractions import Fraction

import pytest

from resow.llm import line_dedup, line_sieve, line_sieve_vectorized, queries
from resow.llm.documents import Documents
from resow.llm.line_dedup import remove_similar_lines
from tests.compare import explain_plan
from tests.llm.corpus import (
    apply_random_edits,
    random_text,
    read_corpus_table,
    table,
    sorted_rows,
)


def brute_force_line_dedup(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            words = frozenset(line.lower().split())
            if words and any(
                len(words & other) >= threshold * len(words | other) for other in seen
            ):
                removed.append(index)
            seen.add(words)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result.append((doc_id, deduped_text, len(lines) if text else 0, removed))
    return sorted_rows(result)


@pytest.fixture(params=[False, True], ids=["native", "vectorized"])
def vectorized(request) -> bool:
    return request.param


@pytest.mark.parametrize(
    ("threshold", "bits", "crowded"),
    [
        (Fraction(4, 5), 12, False),
        (Fraction(4, 5), 3, True),
        (Fraction(1, 2), 12, True),
    ],
)
def test_line_dedup_matches_brute_force(
    spark, monkeypatch, request, vectorized, threshold, bits, crowded
):
    if crowded:
        request.getfixturevalue("without_broadcasts")
        for name, value in {"COMMON_COUNT": 32, "CROWD": 3, "CHUNK": 8}.items():
            monkeypatch.setattr(line_dedup, name, value)
    monkeypatch.setattr(line_sieve_vectorized, "BUCKET_POSTINGS", 1000)
    monkeypatch.setattr(line_sieve_vectorized, "LEAST_LINE_BYTES", 4)
    rng = random.Random(2)
    base_lines = [
        random_text(rng, size) for size in (1, 2, 4, 5, 5, 9, 10, 14, 20, 45, 120, 400)
    ]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, 1 + base.count(" ") // 4))
        for base in rng.choices(base_lines, k=700)
    ]
    rows = [(n, "\n".join(lines[n::140])) for n in rng.sample(range(140), 140)]
    result_df = remove_similar_lines(
        table(spark, rows), float(threshold), bits, vectorized
    )
    assert sorted_rows(result_df) == brute_force_line_dedup(rows, threshold)


def test_line_dedup_on_edge_case_rows(spark, vectorized):
    long_line = " ".join(f"w{n}" for n in range(20_000))
    expected = {
        (1, "a b c d\n\nA  b\tc d e\n \na b c"): ("a b c d\n\n \na b c", 5, [2]),
        # This is similar only to a line that was itself removed.
        (2, "b c d e\n"): ("", 2, [0]),
        (3, long_line): (long_line, 1, []),
        (4, f"{long_line} more\nnew"): ("new", 2, [0]),
        (4, "same id"): ("same id", 1, []),
        (5, None): (None, 0, []),
        (6, ""): ("", 0, []),
        (None, "c b a\nlast"): ("last", 2, [0]),
    }
    rows = [*expected, (4, "same id"), (2, "b c d e\n")]
    result_df = remove_similar_lines(
        table(spark, rows), rarity_bits=6, vectorized=vectorized
    )
    assert sorted_rows(result_df) == sorted_rows(
        (row[0], *expected[row]) for row in rows
    )


def test_deduplicated_lines_on_sample_documents(spark, small_dir):
    expected = brute_force_line_dedup(read_corpus_table(small_dir), Fraction(4, 5))
    assert sorted_rows(queries.deduplicated_lines(spark, small_dir)) == expected


def test_deduplicated_lines_query_uses_no_python_udfs(spark, small_dir, staged_plans):
    result_df = queries.deduplicated_lines(spark, small_dir)
    assert not re.search(
        "Python|Pandas|Arrow", "\n".join([*staged_plans, explain_plan(result_df)])
    )


def test_rarity_table_is_not_materialized_per_row(spark):
    texts_df = Documents.of(table(spark, [(1, "a b")])).texts
    plan = explain_plan(
        line_sieve.sketch_lines(
            texts_df, line_sieve.SimilarityBounds(Fraction(4, 5)), 4
        )
    )
    assert "Subquery" in plan and "AS masks" not in plan


def test_prefilter_prunes_candidates_when_rarity_table_is_saturated(spark, monkeypatch):
    rng = random.Random(3)
    original_with_lines = line_dedup._with_lines
    candidate_counts = []
    lines = [
        " ".join(f"w{rng.randrange(9000)}" for _ in range(20)) for _ in range(1600)
    ]
    rows = list(enumerate([*lines, *(f"{line} more" for line in lines[:10])]))

    def record_candidate_count(candidates_df, texts_df, stage):
        candidate_counts.append(candidates_df.count())
        return original_with_lines(candidates_df, texts_df, stage)

    monkeypatch.setattr(line_dedup, "_with_lines", record_candidate_count)
    # About 8,000 words hash to each of the four slots.
    result_df = remove_similar_lines(table(spark, rows), rarity_bits=2)
    assert sorted_rows(result_df.where("text = ''").select("doc_id")) == [
        (n,) for n in range(1600, 1610)
    ]
    assert candidate_counts == [20]


def test_word_hashes_are_cached_for_sketching_then_unpersisted(spark, staged_plans):
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    remove_similar_lines(table(spark, [(1, "a b\nB a")]), rarity_bits=4)
    assert [
        n for n, plan in enumerate(staged_plans) if "InMemoryTableScan" in plan
    ] == [0]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_word_frequencies_use_normalized_words(spark):
    texts_df = Documents.of(table(spark, [(n, f"THE\tw{n}") for n in range(40)])).texts
    sketches_df = line_sieve.sketch_lines(
        texts_df, line_sieve.SimilarityBounds(Fraction(4, 5)), 16
    )
    assert sketches_df.select("prefix").distinct().count() == 40
