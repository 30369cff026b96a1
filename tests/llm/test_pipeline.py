"""Each pipeline stage applies its filter or transform, and all remaining tokens are packed."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from resow.llm import queries
from resow.storage.scratch import staged
from tests.llm.corpus import random_text, table, write_corpus
from tests.llm.test_toxicity import INSULTS, make_labelled_corpus


@pytest.fixture(autouse=True)
def surrogate_key(spark):
    spark.conf.set(queries.SURROGATE_KEY_CONF, "test key")
    yield
    spark.conf.unset(queries.SURROGATE_KEY_CONF)


def test_each_stage_removes_expected_content(spark, tmp_path):
    documents, labels = make_labelled_corpus(200)
    data_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    rng = random.Random(11)
    body = random_text(rng, 90)
    footer = random_text(rng, 12)
    long_body = random_text(rng, 20_000)
    rows = [
        (1, f"{body}\n{footer}"),
        (2, f"{random_text(rng, 40)} {' '.join(INSULTS)}"),
        (3, f"{long_body}\n{footer} again"),
        (4, f"{footer}\n\n{body}"),
        (5, f"{body} {footer}".replace(" ", "\n", 1).replace("a ", "a\n")),
        # The email address is synthetic.
        (6, "write to kim.lee@mail.example.com"),
        (6, "write to kim.lee@mail.example.com"),
        (7, None),
        (8, ""),
        (None, random_text(rng, 30)),
    ]
    docs = table(spark, rows).select(
        "*",
        F.length("text").cast("long").alias("n_chars"),
        F.lit("mine").alias("score"),
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = staged(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        assert result.filter(
            "NOT n_chars <=> length(text) OR score != 'mine'"
        ).isEmpty()
        docs = result
        ids_by_stage.append(sorted(row.doc_id or 99 for row in docs.collect()))
    assert ids_by_stage == [
        [1, 3, 4, 5, 6, 6, 7, 8, 99],
        [1, 3, 5, 6, 6, 7, 8, 99],
        [1, 3, 6, 7, 99],
        [1, 3, 6, 7, 99],
    ]
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert (
        texts[1] == rows[0][1] and texts[3] == long_body and "kim.lee" not in texts[6]
    )

    chunks = corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == set(texts)
    assert sum(c.length for c in chunks) == sum(
        c.doc_tokens for c in chunks if c.start == 0
    )


def test_line_dedup_drops_near_duplicate_documents_entirely(spark):
    rng = random.Random(13)
    lines = [random_text(rng, 30) for _ in range(40)]
    unique_line = random_text(rng, 30)
    edited_lines = [*lines[:20], random_text(rng, 30), *lines[21:]]
    docs = table(
        spark, enumerate(map("\n".join, [lines, edited_lines, [unique_line, lines[0]]]))
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert sorted(deduped_df.collect()) == [(0, "\n".join(lines)), (2, unique_line)]


def test_cli_requires_pseudonymization_key(spark, monkeypatch, capsys):
    spark.conf.set(queries.SURROGATE_KEY_CONF, "")
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", "tables", "packed"])
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert queries.SURROGATE_KEY_CONF in capsys.readouterr().err


def test_empty_corpus_yields_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_stage_releases_intermediate_data_and_result_stays_readable(
    spark, monkeypatch, tmp_path
):
    release = corpus_pipeline.release_finished_work
    calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "release_finished_work",
        lambda session: calls.append(release(session)),
    )
    docs = table(spark, [(1, "one text"), (2, "one text"), (3, "another")])
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert len(calls) == 1
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
