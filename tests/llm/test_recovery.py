"""Results are unchanged after all executor state is lost."""

import random

import pytest

from resow.llm import queries
from resow.llm.sharding import shuffle_into_shards
from tests.llm.corpus import random_text, table, sorted_rows, with_edge_case_rows
from tests.llm.test_documents import OPERATORS
from tests.test_recovery import simulate_executor_loss

SHUFFLE_OPERATORS = {
    "encoding": OPERATORS["decoded"],
    "lines": OPERATORS["removed_lines"],
    "surrogates": OPERATORS["entity_kinds"],
    "passages": OPERATORS["kept"],
    "near_duplicates": OPERATORS["n_links"],
    "shards": lambda docs: shuffle_into_shards(docs, 3, bucket_bytes=4000),
    "packing": queries.placed_pieces,
}


@pytest.mark.parametrize("operator", SHUFFLE_OPERATORS)
def test_result_does_not_depend_on_lost_shuffle_files_or_temp_tables(
    spark, without_broadcasts, operator
):
    rng = random.Random(12)
    # The email addresses are synthetic.
    texts = [f"{random_text(rng, 30)} reader{n}@mail.example" for n in range(40)]
    near_duplicates = [f"{text} too" for text in texts[:5]]
    result = SHUFFLE_OPERATORS[operator](
        table(spark, with_edge_case_rows(texts * 2 + near_duplicates))
    )
    before = sorted_rows(result)
    simulate_executor_loss(spark)
    assert sorted_rows(result) == before
