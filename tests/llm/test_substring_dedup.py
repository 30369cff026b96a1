"""Substring deduplication by suffix sorting matches a brute-force index of all byte windows."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from resow.llm import queries, substring_dedup
from resow.llm.documents import MAX_ID
from resow.llm.substring_dedup import remove_repeats
from resow.llm.suffix_sort import find_equal_windows
from tests.llm.corpus import (
    apply_random_edits,
    random_text,
    read_corpus_table,
    table,
    sorted_rows,
    with_edge_case_rows,
)


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    docs = [(MAX_ID if n is None else n, (text or "").encode()) for n, text in rows]
    first_doc_by_window, result = {}, []
    for doc_id, raw in sorted(docs):
        for start in range(len(raw) - length + 1):
            first_doc_by_window.setdefault(raw[start : start + length], doc_id)
    for row, (doc_id, raw) in zip(rows, docs, strict=True):
        keep_mask = bytearray([1]) * len(raw)
        for start in range(len(raw) - length + 1):
            if first_doc_by_window[raw[start : start + length]] < doc_id:
                keep_mask[start : start + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        result.append((*row, spans, bytes(compress(raw, keep_mask))))
    return sorted_rows(result)


def collect_tuples(df) -> list[tuple]:
    rows = df.collect()
    return sorted_rows(
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"abababab"])).map(b"".join),
    st.integers(1, 20),
)
def test_groups_duplicate_windows_in_sorted_order(raw, length):
    starts = np.arange(max(len(raw) - length + 1, 0))
    by_window = defaultdict(list)
    for start in starts:
        by_window[raw[start : start + length]].append(start)
    offsets, bounds = find_equal_windows(np.frombuffer(raw, np.uint8), starts, length)
    expected = [group for _, group in sorted(by_window.items()) if len(group) > 1]
    assert [sorted(offsets[a:b]) for a, b in pairwise(bounds)] == expected


@pytest.mark.parametrize(
    ("length", "bucket_windows", "waves", "fan_out"),
    [
        (50, 1 << 20, 2, 1024),
        (50, 1500, 3, 1024),
        (13, 9000, 1, 1024),
        (5, 9000, 2, 1024),
        (50, 1500, 1, 5),
        (13, 9000, 2, 4),
    ],
)
def test_spans_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, length, bucket_windows, waves, fan_out
):
    monkeypatch.setattr(substring_dedup, "WINDOWS_AT_ONCE", 20_000)
    monkeypatch.setattr(substring_dedup, "HASHES_AT_ONCE", 3000)
    rng = random.Random(9)
    passage = random_text(rng, 40)
    texts = [
        f"{random_text(rng, 20)} {apply_random_edits(rng, passage, n % 3)}{random_text(rng, 9)}"
        for n in range(90)
    ]
    texts += [
        "ab" * 2000,
        "ba" * 60,
        "x" * 50,
        "x" * 49,
        random_text(rng, 10_000) + passage,
    ]
    rows = with_edge_case_rows(texts)
    result = remove_repeats(table(spark, rows), length, bucket_windows, waves, fan_out)
    assert collect_tuples(result) == brute_force_substring_dedup(rows, length)


@pytest.mark.parametrize(
    ("buckets", "plan"),
    [(1, (1, 1)), (1024, (1024, 1)), (1025, (33, 2)), (10**8, (465, 3))],
)
def test_larger_corpus_adds_partition_rounds_with_bounded_fan_out(buckets, plan):
    assert substring_dedup._plan_partition_rounds(buckets, 1024) == plan


def test_worked_example(spark):
    rows = [
        (1, "abcd abcd"),
        (2, "xab"),
        (3, "cdy"),
        (4, "abcdyz"),
        (5, "zzé"),
        (6, "zzzéè"),
    ]
    rows += [(7, "zzzè")]
    deduped = {
        row.doc_id: bytes(row.kept)
        for row in remove_repeats(table(spark, rows), 4).collect()
    }
    assert [deduped[n] for n in (1, 3, 4)] == [b"abcd abcd", b"cdy", b"yz"]
    # The two accented characters share their first UTF-8 byte.
    assert [deduped[6], deduped[7]] == ["zè".encode(), "è".encode()[1:]]


def test_sample_document_dedup_matches_brute_force(spark, small_dir):
    expected = []
    for doc_id, text, spans, deduped in brute_force_substring_dedup(
        read_corpus_table(small_dir), 50
    ):
        size = len(text.encode())
        expected.append(
            (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        )
    assert sorted_rows(queries.repeated_passages(spark, small_dir)) == sorted_rows(
        expected
    )
