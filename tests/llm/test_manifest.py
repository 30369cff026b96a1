"""Test that the manifest matches a sort-based reference Merkle tree and detects modified rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from resow.llm import manifest
from resow.llm.bitmap_rank import with_positions
from resow.llm.documents import MAX_ID
from resow.llm.manifest import Manifest, build_manifest, proof_digest
from resow.sources.tables import create_local_df
from resow.storage.files import Folder
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows
from tests.test_recovery import simulate_executor_loss

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """Return the Merkle root and each node's sibling hashes, ordered from leaf to root."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof += nodes[start:position] + nodes[position + 1 : start + arity]
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def expected_proofs(rows: list[tuple], arity: int = 2) -> list[tuple]:
    """Return the expected ID, leaf hash, subroot, root and proof digest for each row."""
    langs = sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    ordered_rows = sorted(
        rows, key=lambda row: (MAX_ID if row[0] is None else row[0], leaf_hash(row))
    )
    groups = [[row for row in ordered_rows if row[2] == lang] for lang in langs]
    subtrees = [tree([leaf_hash(row) for row in group], arity) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row[0], leaf_hash(row), subroot, root, digest(*leaf_proof, *subroot_proof))
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def collect_proof_digests(proofs_df) -> list[tuple]:
    digest_col = proof_digest(F.col("proof"))
    return sorted_rows(
        proofs_df.select("doc_id", "leaf", "subroot", "root", digest_col)
    )


def make_documents(counts_by_lang: dict) -> list[tuple]:
    rng = random.Random(5)
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    ids = rng.sample(range(-3000, 9000), len(langs))
    sources, sizes = ["web", "", None], [None, 0, 17]
    return [
        (
            doc_id,
            rng.choice(sources),
            lang,
            rng.choice(sizes),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for doc_id, lang in zip(ids, langs)
    ]


def test_ranks_match_sort_order_for_dense_sparse_and_duplicate_ids(
    spark, without_broadcasts
):
    rng = random.Random(1)
    ids = [*range(-130, 4200), *(rng.randint(-MAX_ID, MAX_ID) for _ in range(200))]
    ids += [MAX_ID, -MAX_ID - 1, 63, 63, 63, 64, *[MAX_ID - 1] * 40]
    rows = [
        (rng.choice("aab"), value, tiebreaker) for tiebreaker, value in enumerate(ids)
    ]
    ranked_df = with_positions(
        create_local_df(spark, rows, "group string, id long, tie int"), "tie"
    )
    groups = [sorted(row for row in rows if row[0] == group) for group in "ab"]
    expected = [
        (*row, rank, len(group)) for group in groups for rank, row in enumerate(group)
    ]
    assert sorted_rows(ranked_df) == sorted_rows(expected)


@pytest.mark.parametrize(("arity", "slots"), [(2, 64), (2, 4), (3, 9)])
def test_proofs_match_reference_merkle_tree(spark, monkeypatch, arity, slots):
    monkeypatch.setattr(manifest, "BLOCK_SLOTS", slots)
    counts_by_lang = {
        None: 3,
        "": 1,
        "de": 64,
        "en": 65,
        "fr": 2,
        "～": 17,
        "\U0001f33d": 9,
    }
    rows = make_documents(counts_by_lang | {f"x{n}": 1 for n in range(4)})
    proofs_df = build_manifest(
        create_local_df(spark, rows, SCHEMA), arity=arity
    ).proofs()
    assert collect_proof_digests(proofs_df) == sorted_rows(expected_proofs(rows, arity))
    assert proofs_df.filter(
        manifest.fold(F.col("leaf"), F.col("proof")) != F.col("root")
    ).isEmpty()


def test_saved_manifest_verifies_edge_case_rows_and_detects_modified_rows(
    spark, tmp_path
):
    rows = make_documents({"en": 70, None: 5})
    rows += [
        rows[0],
        (*rows[1][:4], "another text"),
        (None,) * 5,
        (None, "a", None, 1, "b"),
    ]
    rows.append((20_000, "web", "en", 5, "long " * 1_000_000))
    conflicting_cols = (
        F.lit("x").alias(name) for name in ("leaf", "group", "id", "position", "root")
    )
    folder = Folder(spark, tmp_path / "manifest")
    build_manifest(
        create_local_df(spark, rows, SCHEMA).select("*", *conflicting_cols)
    ).save(folder)

    modified = [
        (*rows[2][:4], "edited"),
        (*rows[3][:2], "fr", *rows[3][3:]),
        (-9999, *rows[4][1:]),
    ]
    loaded = Manifest.load(folder)
    result_df = loaded.verify(create_local_df(spark, rows + modified, SCHEMA))
    simulate_executor_loss(spark)
    assert collect_proof_digests(loaded.proofs()) == sorted_rows(expected_proofs(rows))
    passed = collect_proof_digests(result_df.filter("verified"))
    assert len(passed) == len(rows) and set(passed) <= set(expected_proofs(rows))
    failed = {row.doc_id: row for row in result_df.filter("NOT verified").collect()}
    assert failed.keys() == {row[0] for row in modified}
    assert failed[rows[2][0]].leaf == leaf_hash(rows[2])
    assert failed[rows[2][0]].folded_root not in (None, loaded.root)
    assert failed[-9999].folded_root is None


def test_single_row_root_equals_leaf_and_empty_manifest_has_no_root(spark):
    docs = create_local_df(spark, [(7, "web", "en", 0, "")], SCHEMA)
    leaf = digest("1:7", "3:web", "2:en", "1:0", "0:")
    assert collect_proof_digests(build_manifest(docs).proofs()) == [
        (7, leaf, leaf, leaf, digest())
    ]
    empty_manifest = build_manifest(create_local_df(spark, [], SCHEMA))
    assert empty_manifest.root is None and empty_manifest.proofs().collect() == []
    assert [row.verified for row in empty_manifest.verify(docs).collect()] == [False]
