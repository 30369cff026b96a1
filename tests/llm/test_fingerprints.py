"""Test that fingerprints ignore order, count duplicates and support incremental updates."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from resow.llm import fingerprints, queries
from resow.llm.fingerprints import (
    remove_paragraphs,
    fingerprint,
    from_hex,
    add_paragraphs,
    estimate_similarity,
    to_hex,
)
from resow.sources.tables import create_local_df
from tests.llm.corpus import (
    pack_int,
    spark_hash,
    table,
    sorted_rows,
    with_edge_case_rows,
    write_corpus,
)


def test_lanes_match_python_reference(spark):
    def compute_lanes(text: str | None) -> list[int]:
        digests = [
            sha256(line.encode()).digest() for line in (text or "").split("\n") if line
        ]
        return [
            sum(spark_hash(pack_int(lane, 4), digest) >> 48 for digest in digests)
            for lane in range(fingerprints.NUM_LANES)
        ]

    rows = with_edge_case_rows(["a\nb", "b\n\na\n", "a\nb\nb", "é", "a\n" * 500])
    result_df = fingerprints.with_fingerprints(table(spark, rows))
    assert sorted_rows(result_df) == sorted_rows(
        (*row, compute_lanes(row[1])) for row in rows
    )


def test_fingerprints_match_iff_paragraph_multisets_match(spark, tmp_path):
    texts = [
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "a\na\nb",
        "a b",
        "A\nb",
        "a\n" * 5000,
        "ab",
    ]
    texts = [text for _, text in with_edge_case_rows(texts)]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    actual = dict(queries.document_fingerprints(spark, data_dir).collect())
    multisets = [
        tuple(sorted(filter(None, (text or "").split("\n")))) for text in texts
    ]
    assert len({(multiset, actual[n]) for n, multiset in enumerate(multisets)}) == len(
        set(multisets)
    )
    assert len(set(actual.values())) == len(set(multisets))
    assert actual[texts.index(None)] == "0" * 8 * fingerprints.NUM_LANES


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edits = [
        ("a\nb\nc", "b", "x\ny", "y\na\nx\nc"),
        ("a\na", "a", None, "a"),
        (None, "", "é", "é"),
        ("a", "a", "", None),
    ]
    df = create_local_df(
        spark, edits, "before string, gone string, new string, after string"
    )
    stored = from_hex(to_hex(fingerprint(df.before)))
    is_match = add_paragraphs(
        remove_paragraphs(stored, df.gone), df.new
    ) == fingerprint(df.after)
    assert [row[0] for row in df.select(is_match).collect()] == [True] * 4


def test_lanes_wrap_around_on_overflow(spark):
    combined = fingerprints.combine_fingerprints(
        F.lit([2**31 - 1, -(2**31)]), F.lit([1, -1])
    )
    lanes, hex_string = spark.range(1).select(combined, to_hex(combined)).first()
    assert (lanes, hex_string) == ([-(2**31), 2**31 - 1], "800000007fffffff")


def test_estimated_similarity_approximates_paragraph_jaccard(spark):
    def make_text(start: int) -> str:
        return "\n".join(f"paragraph {n}" for n in range(start, start + 60))

    pairs = [(make_text(0), make_text(start)) for start in (0, 5, 20, 60)] + [
        (None, ""),
        ("", "a"),
    ]
    df = create_local_df(spark, pairs, "first string, second string")
    similarity = estimate_similarity(
        fingerprint(F.col("first")), fingerprint(F.col("second"))
    )
    actual = [row[0] for row in df.select(similarity).collect()]
    assert actual == pytest.approx([1, 55 / 65, 40 / 80, 0, 1, 0], abs=0.12)
    assert actual[0] == actual[4] == 1 and min(actual) >= 0
