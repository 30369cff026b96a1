"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output documents, and the tables directory.
All stages except the last preserve the input columns and keep ``n_chars`` up to date.
Null and empty texts pass every filter, but count as duplicates, so only one of them is packed.
See the operators in ``resow.llm`` for other edge cases. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resow.llm import jaccard_join, line_dedup, queries, surrogates, toxicity
from resow.llm.documents import Documents, text_or_empty
from resow.session import release_finished_work, start_session
from resow.storage.scratch import staged, temporary_tables

# A document is a near-duplicate if line deduplication removes at least this fraction of its text.
DUPLICATE_RATIO_THRESHOLD = 0.8

Step = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_cleanup(step: Step) -> Step:
    """Clean up after a stage, so state from its dozens of jobs does not accumulate on the driver."""

    @wraps(step)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        result = step(spark, docs, sf_dir)
        release_finished_work(spark)
        return result

    return wrapper


@_with_cleanup
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    corpus = Documents.of(docs)
    scored_df = toxicity.score_documents(
        corpus.rows, queries.train_toxicity_model(spark, sf_dir)
    )
    return corpus.result(
        scored_df.filter(
            (F.col("score") < queries.TOXICITY_THRESHOLD) | (text_or_empty() == "")
        )
    )


@_with_cleanup
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents left with little or no content.

    A near-duplicate document would be reduced to its changed lines. Those match nothing else, so
    the next stage could no longer detect it as a duplicate.
    """
    corpus = Documents.of(docs)
    deduplicated_df = line_dedup.remove_similar_lines(
        corpus.rows.withColumn("before", F.length("text"))
    )
    is_duplicate = F.col("before") - F.length(
        "text"
    ) >= DUPLICATE_RATIO_THRESHOLD * F.col("before")
    has_content = (F.size("removed_lines") == 0) | (
        F.col("text").rlike(r"\S") & ~is_duplicate
    )
    return _with_updated_char_count(corpus, deduplicated_df.filter(has_content))


@_with_cleanup
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates."""
    return jaccard_join.find_near_duplicates(docs).survivors()


@_with_cleanup
def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) and secrets with surrogate values."""
    corpus = Documents.of(docs)
    key = queries.surrogate_key(spark)
    return _with_updated_char_count(
        corpus, surrogates.replace_personal_data(corpus.rows, key)
    )


@_with_cleanup
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk's token IDs and position."""
    return queries.placed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Intermediate tables still contain real personal data, so they are deleted when the run ends.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return staged(final_stage(spark, docs, sf_dir))


def _with_updated_char_count(corpus: Documents, rows: DataFrame) -> DataFrame:
    has_char_count = "n_chars" in corpus.given.values()
    return corpus.result(
        rows, **({"n_chars": F.length("text").cast("long")} if has_char_count else {})
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("to", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    spark = start_session()
    if not spark.conf.get(queries.SURROGATE_KEY_CONF, None):
        parser.error(
            f"set {queries.SURROGATE_KEY_CONF}, or surrogates can be traced by guessing"
        )
    run(spark, arguments.tables).write.parquet(arguments.to)


if __name__ == "__main__":
    main()
