"""Test that every operator processes a multi-megabyte document without truncation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from resow.llm import fingerprints, queries
from resow.llm.jaccard_join import find_near_duplicates
from resow.llm.line_dedup import remove_similar_lines
from resow.llm.sharding import shuffle_into_shards
from resow.llm.substring_dedup import remove_repeats
from resow.llm.surrogates import replace_personal_data
from resow.llm.vocabulary import Vocabulary
from tests.llm.corpus import random_text, sorted_rows, write_corpus
from tests.llm.test_bpe import round_trip
from tests.llm.test_documents import encoded_and_decoded

NUM_LINES = 4000
# Synthetic last line of the long document, duplicating an earlier short document.
ENDING = (
    "Kindly write to our archive under reader@mail.example, for we answer every letter."
)


@pytest.fixture(scope="module")
def body() -> str:
    rng = random.Random(8)
    vocabulary = [
        f"{word}{n}x" for word in set(random_text(rng, 2000).split()) for n in range(40)
    ]
    vocabulary.sort()
    return "".join(
        " ".join(rng.choices(vocabulary, k=90)) + "\n" for _ in range(NUM_LINES)
    )


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory, body):
    assert len(body) > 3_000_000
    rows = [(1, ENDING), (2, body + ENDING)]
    data_dir = write_corpus(tmp_path_factory.mktemp("long"), documents=rows)
    return queries.read_table(spark, data_dir, "documents")


def get_long_row(df):
    return df.filter("doc_id = 2").first()


def test_bpe_encodes_and_decodes_full_text(docs, body):
    tokenizer = Tokenizer.from_str(Vocabulary.load(queries.WORD_VOCABULARY).definition)
    row = get_long_row(encoded_and_decoded(docs))
    assert (row.ids, row.decoded) == round_trip(tokenizer, body + ENDING)


@pytest.mark.parametrize("vectorized", [False, True])
def test_removes_duplicate_last_line(docs, body, vectorized):
    row = get_long_row(
        remove_similar_lines(docs, rarity_bits=14, vectorized=vectorized)
    )
    assert row.removed_lines == [NUM_LINES] and row.text == body[:-1]


def test_removes_duplicate_trailing_substring(docs, body):
    row = get_long_row(remove_repeats(docs))
    body_size = len(body.encode())
    assert (
        row.spans == [(body_size, body_size + len(ENDING))]
        and row.kept == body.encode()
    )


def test_replaces_email_address_in_last_line(docs, body):
    short_text, long_text = (
        row[1] for row in sorted_rows(replace_personal_data(docs, b"key"))
    )
    assert "reader@" not in short_text and long_text == body + short_text


def test_near_duplicate_detection_uses_all_shingles(docs):
    def make_truncated_copy(doc_id: int, fraction: float):
        text = F.left("text", (F.length("text") * fraction).cast("int"))
        return docs.filter("doc_id = 2").select(F.lit(doc_id), text)

    classes_df = find_near_duplicates(
        docs.union(make_truncated_copy(3, 0.9)).union(make_truncated_copy(4, 0.6))
    ).classes()
    assert dict(classes_df.select("doc_id", "class_id").collect()) == {
        1: 1,
        2: 2,
        3: 2,
        4: 4,
    }


def test_fingerprint_includes_last_paragraph(docs):
    body_fingerprint = fingerprints.fingerprint(
        F.substring_index("text", "\n", NUM_LINES)
    )
    fingerprinted_df = fingerprints.with_fingerprints(docs)
    is_match = (
        fingerprints.remove_paragraphs(F.col("fingerprint"), F.lit(ENDING))
        == body_fingerprint
    )
    assert get_long_row(fingerprinted_df.withColumn("same", is_match)).same


def test_sharding_preserves_document_larger_than_bucket_size(docs):
    sharded_df = shuffle_into_shards(docs, 2, bucket_bytes=1 << 19)
    assert sorted_rows(sharded_df.select("doc_id", "text")) == sorted_rows(docs)


def test_packing_includes_all_tokens(docs, body):
    tokenizer = Tokenizer.from_str(Vocabulary.load(queries.BYTE_VOCABULARY).definition)
    tokens_by_document = Counter()
    tokens_by_sequence = Counter()
    for piece in queries.placed_pieces(docs).drop("ids").collect():
        tokens_by_document[piece.doc_id] += piece.length
        tokens_by_sequence[piece.sequence_id] += piece.length
    assert tokens_by_document[2] == len(round_trip(tokenizer, body + ENDING)[0]) + 1
    assert max(tokens_by_sequence.values()) == 2048
