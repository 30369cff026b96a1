"""Sequence packing preserves all tokens, respects the length limit and keeps padding low."""

import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from resow.llm import cutting_stock, packing, queries
from resow.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    random_text,
    read_corpus_table,
    table,
    sorted_rows,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(queries.BYTE_VOCABULARY)


def expected_chunks(
    rows: list[tuple], vocabulary: Vocabulary, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            chunks.append((doc_id, start, len(chunk), chunk.tobytes(), len(ids)))
    return chunks


def tokens_per_sequence(rows: list) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return end_offsets


def test_knapsack_finds_best_pattern_containing_each_size():
    sizes = np.array([2, 3, 5, 7])
    prices = np.array([0.15, -0.1, 0.42, 0.6])
    feasible = np.array(
        [counts for counts in product(range(7), repeat=4) if sizes @ counts <= 13]
    )
    best = [(feasible[feasible[:, item] > 0] @ prices).max() for item in range(4)]
    assert cutting_stock.find_best_patterns(
        sizes, prices, 13
    ) @ prices == pytest.approx(best)


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert cutting_stock.solve_lp_relaxation(sizes, demand, 100)[
        1
    ].sum() == pytest.approx(452.25, 1e-3)
    assert (
        sum(count for _, count in cutting_stock.solve_cutting_stock(sizes, demand, 100))
        <= 454
    )


def test_cutting_stock_beats_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences for this input.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    assert (
        sum(count for _, count in cutting_stock.solve_cutting_stock(sizes, demand, 100))
        == 9000
    )


@settings(max_examples=100)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)))
def test_plan_meets_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = cutting_stock.solve_cutting_stock(sizes, demand, 40)
    assert all(0 < pattern @ sizes <= 40 for pattern, _ in plan)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()


@pytest.mark.parametrize("bins", [64, 20])
def test_sequences_contain_each_token_exactly_once(
    spark, vocabulary, monkeypatch, bins
):
    monkeypatch.setattr(packing, "BINS", bins)
    rng = random.Random(8)
    rows = with_edge_case_rows(
        [random_text(rng, rng.randint(1, 40)) for _ in range(300)]
    )
    packed = packing.pack(
        packing.tokenize_and_split(table(spark, rows), vocabulary, 1, 64), 64
    )
    placements = packed.placed(
        "doc_id", "start", "length", "ids", "doc_tokens"
    ).collect()
    assert sorted_rows(row[:5] for row in placements) == sorted_rows(
        expected_chunks(rows, vocabulary, 64)
    )

    expected = {
        sequence: np.full(64, 9, "<u4") for sequence in tokens_per_sequence(placements)
    }
    for row in placements:
        expected[row.sequence_id][row.offset :][: row.length] = np.frombuffer(
            row.ids, "<u4"
        )
    actual = {row.sequence_id: bytes(row.ids) for row in packed.sequences(9).collect()}
    assert actual == {sequence: ids.tobytes() for sequence, ids in expected.items()}


def test_sample_documents_pack_with_little_padding(spark, small_dir, vocabulary):
    rows = queries.packed_pieces(spark, small_dir).collect()
    chunks = expected_chunks(read_corpus_table(small_dir), vocabulary, 2048)
    expected = [(*chunk[:3], zlib.crc32(chunk[3]), chunk[4]) for chunk in chunks]
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(expected)
    lengths = tokens_per_sequence(rows).values()
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * 2048 * len(lengths)
