"""Test BPE encoding and decoding of whole texts against the tokenizers library."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from resow.llm import bpe, queries
from resow.llm.byte_level import ByteLevelEncoder
from resow.llm.vocabulary import Vocabulary
from resow.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    read_corpus_table,
    table,
    sorted_rows,
    with_edge_case_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "'s",
    "'",
    "a",
    "é",
    "7",
    ".",
    "<|endoftext|>",
    "я",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
)


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module")
def word_level() -> Tokenizer:
    return Tokenizer.from_str(Vocabulary.load(queries.WORD_VOCABULARY).definition)


@pytest.fixture(scope="module")
def byte_level() -> tuple[ByteLevelEncoder, Tokenizer]:
    vocabulary = Vocabulary.load(queries.BYTE_VOCABULARY)
    return ByteLevelEncoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


@pytest.mark.parametrize(
    ("name", "frequent_bytes"),
    [
        (queries.WORD_VOCABULARY, 0),
        (queries.WORD_VOCABULARY, 2000),
        (queries.BYTE_VOCABULARY, 2000),
    ],
)
def test_encode_and_decode_match_reference_tokenizer(spark, name, frequent_bytes):
    rng = random.Random(1)
    vocabulary = Vocabulary.load(name)
    rows = with_edge_case_rows(
        [random_text(rng, size) for size in (1, 5, 40, 40, 300, 30_000)]
    )
    encoded_df = bpe.encode(table(spark, rows), vocabulary, frequent_bytes)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [(*row, *round_trip(tokenizer, row[1])) for row in rows]
    assert sorted_rows(bpe.decode(encoded_df, vocabulary)) == sorted_rows(expected)


def test_word_table_has_one_row_per_distinct_word(spark):
    docs = table(spark, [(1, "to be or\nnot to be"), (2, "to")])
    counts_df = bpe.build_word_table(
        docs, Vocabulary.load(queries.WORD_VOCABULARY)
    ).select("word", "count")
    assert sorted_rows(counts_df) == [("be", 2), ("not", 1), ("or", 1), ("to", 3)]


def test_decode_skips_null_and_invalid_token_ids(spark):
    ids_df = create_local_df(
        spark, [([0, None, 99_999, -1, 1],), ([],), (None,)], "ids array<int>"
    )
    decoded_df = bpe.decode(ids_df, Vocabulary.load(queries.WORD_VOCABULARY))
    assert sorted(row.decoded for row in decoded_df.collect()) == ["", "", '! "']


def test_bpe_digests_on_sample_documents(spark, small_dir, staged_plans):
    tokenizer = Tokenizer.from_str(Vocabulary.load(queries.WORD_VOCABULARY).definition)
    expected = []
    for doc_id, text in read_corpus_table(small_dir):
        ids, decoded = round_trip(tokenizer, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    batch_size = spark.conf.get(bpe.ARROW_BATCH_BYTES_CONF)
    assert sorted_rows(queries.bpe_digests(spark, small_dir)) == sorted_rows(expected)
    assert "decoded_sha256" in staged_plans[-1] and "AS pieces" not in staged_plans[-1]
    assert (
        spark.conf.get(bpe.ARROW_BATCH_BYTES_CONF)
        == batch_size
        != str(bpe.ARROW_BATCH_BYTES)
    )


@settings(max_examples=300)
@given(
    TEXTS | st.lists(st.from_regex(r"[A-z\xa0-\xff]{1,9}[!-@]{0,3}", fullmatch=True))
)
def test_word_encoder_fast_path_matches_reference_tokenizer(word_level, words):
    encode_word = bpe.make_word_encoder(word_level)
    assert list(map(encode_word, words)) == [
        round_trip(word_level, word)[0] for word in words
    ]


@settings(max_examples=300)
@given(TEXTS)
def test_byte_level_encoder_matches_reference_tokenizer(byte_level, texts):
    encoder, tokenizer = byte_level
    for batch in (texts, [*texts, *filter(None, EDGE_CASE_TEXTS[:-1])]):
        expected = [round_trip(tokenizer, text)[0] for text in batch]
        assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == expected
