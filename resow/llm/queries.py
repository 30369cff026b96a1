"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resow.llm import (
    bpe,
    collocations,
    fingerprints,
    jaccard_join,
    line_dedup,
    manifest,
    mixing,
    packing,
    search,
    sharding,
    substring_dedup,
    surrogates,
    toxicity,
)
from resow.llm.documents import text_or_empty
from resow.llm.vocabulary import Vocabulary
from resow.storage.scratch import new_scratch_dir, staged, temporary_tables

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.3
SURROGATE_KEY_CONF = "spark.resow.surrogateSecret"
DEMO_SURROGATE_KEY = "a key that everybody knows"
# The schedules average 3, 1 and 2. The mix shifts toward low-weight sources in the second half.
ANNEALING_CURRICULUM = mixing.Curriculum.in_turn(
    [0, 0.5, 1], [(3.5, 3.5, 1.5), (0.5, 0.5, 2.5), (2, 2, 2)]
)


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(WORD_VOCABULARY, tokenizer_dir)
    encoded = bpe.encode(_read_texts(spark, data_dir), vocabulary).drop("text")
    digests = bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    with bpe.small_batches(spark), temporary_tables(spark):
        return staged(digests)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, scale: int = 64, every: int = 20
) -> DataFrame:
    """Find the top ``k`` inner-product matches for vectors with an id divisible by ``every``."""
    vectors = search.quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), scale
    )
    return search.top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    return line_dedup.remove_similar_lines(_read_texts(spark, data_dir), rarity_bits=20)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values."""
    replaced = surrogates.replace_personal_data(
        _read_texts(spark, data_dir), surrogate_key(spark)
    )
    return replaced.withColumn("n_entities", F.size("entity_kinds"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, toxic spans and holdout flag."""
    scored = toxicity.score_documents(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = 8,
    seed: int = 0,
    to: str | None = None,
) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and list the written rows.

    ``to`` must not already exist and defaults to a scratch directory. ``grown_shard`` is null
    because equal row counts rule out any guarantee about a row's placement when a shard is added.
    """
    sharded = sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), shards, seed
    )
    return sharding.write_shards(
        sharded, to or new_scratch_dir(spark, "shards")
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the location of each document piece in packed 2,048-token training sequences."""
    return placed_pieces(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is invariant to paragraph order."""
    fingerprinted = fingerprints.with_fingerprints(_read_texts(spark, data_dir))
    return fingerprinted.select(
        "doc_id", fingerprints.to_hex(F.col("fingerprint")).alias("fingerprint")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's spans of 50 bytes or more that also occur in an earlier one."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + (span.end - span.start)
    )
    return substring_dedup.remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return (
        jaccard_join.find_near_duplicates(_read_texts(spark, data_dir))
        .classes()
        .drop("text")
    )


def mixed_sources(
    spark: SparkSession, data_dir: str, budget: float = 1.5, max_epochs: float = 2
) -> DataFrame:
    """Return each document's sampled word count and positions in a training mix of all sources."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, ANNEALING_CURRICULUM, budget, max_epochs
    ).per_document()


def top_collocations(spark: SparkSession, data_dir: str, top: int = 2000) -> DataFrame:
    """Return the most strongly associated bigrams and trigrams for each language."""
    candidates = collocations.find_collocations(
        read_table(spark, data_dir, "documents")
    )
    return collocations.rank_collocations(candidates).filter(F.col("rank") <= top)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf and inclusion proof in the corpus Merkle tree."""
    return manifest.build_manifest(read_table(spark, data_dir, "documents")).proofs()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels table, holding out a quarter for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(_read_texts(spark, data_dir), labels)


def placed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents and return each piece's token ids, checksum, sequence and offset."""
    vocabulary = Vocabulary.load(BYTE_VOCABULARY, tokenizer_dir)
    packed = packing.pack(
        packing.tokenize_and_split(docs, vocabulary, END_OF_DOCUMENT_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.placed("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization secret, or warn and fall back to a public demo key."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"set {SURROGATE_KEY_CONF}, or surrogates can be traced by guessing",
            stacklevel=2,
        )
    return (key or DEMO_SURROGATE_KEY).encode()


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
