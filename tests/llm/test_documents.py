"""Contract tests for all operators: column passthrough, empty input and native execution."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.llm import bpe, packing, queries, toxicity
from resow.llm.fingerprints import with_fingerprints
from resow.llm.jaccard_join import find_near_duplicates
from resow.llm.line_dedup import remove_similar_lines
from resow.llm.sharding import shuffle_into_shards
from resow.llm.substring_dedup import remove_repeats
from resow.llm.surrogates import replace_personal_data
from resow.llm.vocabulary import Vocabulary
from resow.storage import scratch
from tests.compare import explain_plan
from tests.llm.corpus import table, write_corpus

CONFLICTING_COLUMNS = "id variant salt word rows position bucket digest lines given given_1 a.b c`d".split()


def encoded_and_decoded(docs: DataFrame) -> DataFrame:
    vocabulary = Vocabulary.load(queries.WORD_VOCABULARY)
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


def scored(docs: DataFrame) -> DataFrame:
    untrained_model = toxicity.ToxicityModel.fit([], np.zeros(0, bool), np.zeros(0))
    return toxicity.score_documents(docs, untrained_model)


# Operators under test, keyed by one of the columns they add.
OPERATORS = {
    "decoded": encoded_and_decoded,
    "removed_lines": lambda docs: remove_similar_lines(docs, rarity_bits=4),
    "n_lines": lambda docs: remove_similar_lines(docs, rarity_bits=8, vectorized=True),
    "entity_kinds": lambda docs: replace_personal_data(docs, b"key"),
    "score": scored,
    "slot": lambda docs: shuffle_into_shards(docs, 2),
    "fingerprint": with_fingerprints,
    "kept": remove_repeats,
    "n_links": lambda docs: find_near_duplicates(docs).classes(),
}


@pytest.mark.parametrize("added", OPERATORS)
def test_extra_columns_pass_through_despite_internal_name_conflicts(spark, added):
    names = [*CONFLICTING_COLUMNS, added.upper()]
    docs = table(spark, [(1, "one two"), (2, "one two")]).select(
        "*",
        *(F.lit(name).alias(name) for name in names),
        F.lit(None).cast("int").alias("nothing")
    )
    rows = [row.asDict() for row in OPERATORS[added](docs).collect()]
    assert sorted(row["doc_id"] for row in rows) == [1, 2]
    for row in rows:
        assert [
            row[name] for name in CONFLICTING_COLUMNS
        ] == CONFLICTING_COLUMNS and row["nothing"] is None
        assert added.upper() not in row and row[added] != added.upper()


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_no_rows_and_native_operators_avoid_udfs(
    spark, staged_plans, added
):
    result_df = OPERATORS[added](scratch.staged(table(spark, [])))
    assert added in result_df.columns and result_df.collect() == []
    plans = "\n".join([*staged_plans, explain_plan(result_df)])
    assert not re.search("Cartesian|NestedLoop", plans)
    if added in ("removed_lines", "entity_kinds", "fingerprint"):
        assert not re.search("Python|Pandas|Arrow", plans)


def test_packing_ignores_extra_columns(spark):
    docs = table(spark, [(1, "one two")]).selectExpr(
        "*", "'x' AS length", "'x' AS piece"
    )
    pieces_df = packing.tokenize_and_split(
        docs, Vocabulary.load(queries.BYTE_VOCABULARY), 1
    )
    assert packing.pack(pieces_df).placed("doc_id", "length").collect() == [
        (1, 3, 0, 0)
    ]


@pytest.mark.parametrize(
    "query",
    ["nearest_embeddings", "deduplicated_lines", "shuffled_shards", "packed_pieces"],
)
def test_queries_handle_empty_tables(spark, tmp_path, query):
    assert getattr(queries, query)(spark, write_corpus(tmp_path)).collect() == []
