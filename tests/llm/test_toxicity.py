"""The CRF tagger's marginals are exact, and the model detects toxicity in held-out documents."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from resow.llm import crf, queries, toxicity
from resow.llm.crf import Chains, Tagger
from resow.llm.words import TokenizedTexts
from resow.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    read_corpus_table,
    table,
    sorted_rows,
    write_corpus,
)

# Made-up insults.
INSULTS = ["snarfwit", "grubnox", "blatherkin"]


def make_labelled_corpus(num_docs: int) -> tuple[list[tuple], list[tuple]]:
    rng, docs, labels = random.Random(6), [], []
    for doc_id in range(num_docs):
        toxic = rng.random() < 0.2
        toxic_span = " ".join(rng.choices(INSULTS, k=2 if toxic else 0))
        docs.append(
            (
                doc_id,
                f"{random_text(rng, 30)} {toxic_span} {random_text(rng, rng.randint(1, 200))}",
            )
        )
        labels.append((doc_id, int(toxic)))
    return docs, labels


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    docs, labels = make_labelled_corpus(400)
    labels += [(None, 1), (0, None), labels[1], (999, 1)]
    labels_df = create_local_df(spark, labels, "doc_id long, toxic int")
    return toxicity.train(
        table(spark, [*docs, docs[0], (None, "x")]), labels_df, sample_documents=200
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(monkeypatch, coupling):
    monkeypatch.setattr(crf, "SCAN_STEPS", 4)
    scores = np.random.default_rng(1).normal(0, 2, 17)
    bounds = np.array([0, 0, 9, 10, 10, 17])
    node_probs, edge_probs = Tagger(scores, 0, coupling).marginals(
        Chains(np.arange(17)[None], bounds)
    )
    for start, end in pairwise(np.unique(bounds)):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        tagged_pairs = tags[:, 1:] * tags[:, :-1]
        potentials = np.exp(
            tags @ scores[start:end] + coupling * tagged_pairs.sum(axis=1)
        )
        assert node_probs[start:end] == pytest.approx(
            potentials @ tags / potentials.sum()
        )
        assert edge_probs[start : end - 1] == pytest.approx(
            potentials @ tagged_pairs / potentials.sum()
        )
    assert edge_probs[8] == edge_probs[9] == 0


def test_crf_uses_neighbouring_token_context():
    # Token 2 is inside a span only when it directly follows token 1.
    tokens = np.tile([0, 1, 2, 0, 0, 2, 0, 2], 200)
    in_span = np.tile([0, 1, 1, 0, 0, 0, 0, 0], 200).astype(bool)
    chains = Chains(tokens[None], np.arange(0, 1601, 8))
    assert np.array_equal(
        Tagger.fit(chains, in_span).marginals(chains)[0] > 0.5, in_span
    )


def test_word_hashes_are_position_independent():
    words = TokenizedTexts(["Élan, vital", "", "x élan élans"])
    hashes, prefix_hashes = words.hashes([4])
    assert words.bounds.tolist() == [0, 2, 2, 5] and words.starts.tolist() == [
        0,
        6,
        0,
        2,
        7,
    ]
    assert hashes[0] == hashes[3] != hashes[4] and prefix_hashes[0] == prefix_hashes[4]


def test_span_offsets_match_toxic_words(spark, model):
    text = f"😀 {random_text(random.Random(0), 600_000)}, GRUBNOX snarfwit! ba de blatherkin grubnox"
    (row,) = toxicity.score_documents(table(spark, [(1, text)]), model).collect()
    span_texts = [text[span.start : span.end] for span in row.spans]
    assert span_texts == ["GRUBNOX snarfwit", "blatherkin grubnox"] and row.score > 0.5


def test_scores_match_brute_force_enumeration(spark, model):
    def brute_force_score(text: str) -> float:
        words = TokenizedTexts([text])
        features = toxicity._hash_features(words)
        num_words = words.bounds[-1]
        tags = np.array(list(product([0, 1], repeat=num_words))).reshape(
            2**num_words, num_words
        )
        unary_scores = model.tagger.weights[features].sum(axis=0) + model.tagger.bias
        pair_counts = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        potentials = np.exp(tags @ unary_scores + model.tagger.coupling * pair_counts)
        marginals = potentials @ tags / potentials.sum()
        doc_features = [
            1,
            *np.log1p([marginals.sum(), marginals @ marginals, num_words / 256]),
        ]
        return 1 / (1 + np.exp(-model.coefficients @ doc_features))

    texts = [
        "",
        "ba",
        "grubnox",
        "ba de snarfwit grubnox fi",
        "go blatherkin hu ka grubnoxes le",
    ]
    scored = toxicity.score_documents(table(spark, enumerate(texts)), model)
    assert [row[2] for row in sorted_rows(scored)] == pytest.approx(
        list(map(brute_force_score, texts)), abs=1e-5
    )


def test_edge_case_texts_are_not_flagged(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    scored = toxicity.score_documents(table(spark, rows), model).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.score < 0.3 and row.spans == [] for row in scored)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    docs, labels = make_labelled_corpus(200)
    held_out = {n for n, _ in labels if zlib.crc32(str(n).encode()) % 4 == 2}
    flipped = [(n, 1 - toxic if n in held_out else toxic) for n, toxic in labels]
    baseline_rows, flipped_rows = (
        queries.toxicity_scores(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("labels"), documents=docs, labels=label_rows
            ),
        ).collect()
        for label_rows in (labels, flipped)
    )
    assert sorted_rows(baseline_rows) == sorted_rows(flipped_rows)
    assert {row.doc_id for row in baseline_rows if row.held_out} == held_out
    assert sorted((row.doc_id, row.predicted) for row in baseline_rows) == labels


def test_predicts_non_toxic_without_labels(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=make_labelled_corpus(20)[0])
    assert {
        row.predicted for row in queries.toxicity_scores(spark, data_dir).collect()
    } == {0}


def test_held_out_f1_on_sample_documents(spark, medium_dir):
    labels = dict(read_corpus_table(medium_dir, "labels"))
    rows = queries.toxicity_scores(spark, medium_dir).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)])
    assert 2 * tp / (2 * tp + fn + fp) >= 0.75
