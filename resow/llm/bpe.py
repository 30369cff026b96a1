"""Byte-pair encoding (BPE) and decoding using word and piece lookup tables.

Merges never cross word boundaries, so a text's token ids are the concatenated ids of its words.
The expensive merge step runs once per distinct word in the corpus.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from resow.llm.arrays import (
    ARROW_BATCH_BYTES_CONF,
    GOLDEN_GAMMA,
    WORD_BYTES,
    lengths_to_offsets,
    flatten_to_bytes,
    concat_lists,
    list_lengths,
    to_list_array,
    batch_slices,
    mix64,
    iter_text_batches,
    sliding_uint64,
)
from resow.llm.byte_level import WORD_START_PATTERN, split_before_spaces
from resow.llm.documents import DOC_KEY, Documents, text_or_empty
from resow.llm.vocabulary import Vocabulary, bytes_by_symbol
from resow.session import changed_setting
from resow.sources.tables import create_local_df
from resow.storage.scratch import staged, temporary_tables

# Per-executor memory limit for the frequent words and their token ids.
FREQUENT_WORDS_MAX_BYTES = 32 << 20
SLOTS_PER_WORD = 6
ENTRY_OVERHEAD = 8 + 4 * SLOTS_PER_WORD
WORDS_PER_BATCH = 1 << 19
TEXT_BYTES_PER_BATCH = 1 << 20
ARROW_BATCH_BYTES = 8 << 20
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PLAIN_PUNCTUATION = '.,;:!?")#$%&*'
ID_LIST_TYPE = pa.list_(pa.int32())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_bytes: int = FREQUENT_WORDS_MAX_BYTES,
) -> DataFrame:
    """Add token ``ids`` matching the tokenizers library on the full text, with no tokens added.

    The most frequent words, up to ``max_broadcast_bytes``, are broadcast to avoid shuffle skew.
    The rest use a shuffle join and are reordered by position. The limit does not affect the
    result. If memory is tight, write the result inside ``small_batches``.

    Null or empty texts produce no ids, and long texts are not truncated. A special token's text is
    encoded as that token. See ``documents`` for the handling of unusual document ids, duplicate
    rows, extra columns and empty tables.
    """
    corpus = Documents.of(docs)
    spark = docs.sparkSession
    text = _normalize_newlines(vocabulary)
    keeps_spaces = vocabulary.keeps_spaces

    def lookup_words(
        batches: Iterator[pa.Array],
    ) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        """Yield words, their broadcast table indices (null on a miss) and per-text offsets."""
        frequent_words = broadcast_table.value["word"].combine_chunks()
        hash_index = broadcast_index.value
        for batch in batches:
            for texts in iter_text_batches(batch, TEXT_BYTES_PER_BATCH):
                word_lists = (
                    split_before_spaces(texts)
                    if keeps_spaces
                    else pc.split_pattern(texts, " ")
                )
                words = word_lists.flatten()
                indices = pa.array(hash_index[_hash_slots(words, len(hash_index))])
                is_match = pc.equal(
                    words,
                    frequent_words.take(pc.if_else(pc.less(indices, 0), None, indices)),
                )
                yield words, pc.if_else(
                    is_match, indices, None
                ), word_lists.offsets.to_numpy()

    @F.arrow_udf("array<string>")
    def extract_rare_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words, indices, offsets in lookup_words(batches):
            misses = pc.indices_nonzero(indices.is_null())
            yield to_list_array(
                words.take(misses).cast(pa.string()), np.searchsorted(misses, offsets)
            )

    @F.arrow_udf("array<int>")
    def get_word_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, indices, offsets in lookup_words(batches):
            yield to_list_array(indices.fill_null(-1), offsets)

    @F.arrow_udf("array<int>")
    def assemble_token_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        frequent_ids = broadcast_table.value["ids"].combine_chunks().cast(ID_LIST_TYPE)
        for indices, rare_ids in batches:
            for chunk in batch_slices(list_lengths(indices), WORDS_PER_BATCH):
                yield _interleave_ids(indices[chunk], frequent_ids, rare_ids[chunk])

    with small_batches(spark), temporary_tables(spark) as stage:
        word_table = stage(build_word_table(docs, vocabulary))
        is_frequent = _frequency_level() > _highest_rare_level(
            word_table, max_broadcast_bytes
        )
        sort_keys = [("count", "descending"), ("word", "ascending")]
        frequent_table = (
            word_table.filter(is_frequent)
            .toArrow()
            .sort_by(sort_keys)
            .drop_columns("count")
        )
        broadcast = spark.sparkContext.broadcast
        broadcast_table = broadcast(frequent_table)
        broadcast_index = broadcast(_build_hash_index(frequent_table["word"]))
        rare_words_df = stage(
            corpus.rows.select(
                *DOC_KEY, extract_rare_words(text).alias("words")
            ).distinct()
        )
        exploded_df = rare_words_df.select(
            *DOC_KEY, F.posexplode("words").alias("position", "word")
        )
        matched_df = stage(exploded_df.join(word_table, "word").drop("word", "count"))
        ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
        # A text's words now span partitions, so map-side aggregation would not shrink the shuffle.
        rare_ids_df = staged(
            matched_df.repartition(*DOC_KEY)
            .groupBy(*DOC_KEY)
            .agg(ordered_ids.alias("rare"))
        )

    # Shuffle indices into the broadcast table, which are much smaller than the text itself.
    indexed_df = corpus.rows.withColumn("rows", get_word_indices(text))
    joined_df = indexed_df.join(rare_ids_df.hint("merge"), DOC_KEY, "left")
    return corpus.result(joined_df, ids=assemble_token_ids("rows", "rare"))


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size, since token ids use several times the text's memory."""
    return changed_setting(spark, ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and token ``ids``.

    Texts are split only at guaranteed token boundaries; the tokenizer handles further splitting.
    """
    tokenizer_json = vocabulary.definition

    @F.arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_word = make_word_encoder(Tokenizer.from_str(tokenizer_json))
        for words in batches:
            yield pa.array(map(encode_word, words.to_pylist()), ID_LIST_TYPE)

    word_lists = F.split(
        _normalize_newlines(vocabulary),
        WORD_START_PATTERN if vocabulary.keeps_spaces else " ",
    )
    words_df = docs.select(F.explode(word_lists).alias("word"))
    return words_df.groupBy("word").count().withColumn("ids", encode_words("word"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded`` text of ``ids``, matching the tokenizers library with special tokens.

    The piece table is only vocabulary-sized, so it is sent to every task as an array indexed by
    id. Looking up ids in place avoids a shuffle to restore token order.

    Null and out-of-vocabulary ids are skipped. A null or empty list decodes to an empty string.
    """
    pieces_by_id = F.sort_array(F.collect_list(F.struct("id", "piece")))["piece"]
    piece_lookup = (
        build_piece_table(encoded_df.sparkSession, vocabulary)
        .agg(pieces_by_id)
        .scalar()
    )
    df = encoded_df.select(F.struct("*").alias("given"), piece_lookup.alias("pieces"))
    pieces = F.transform(
        F.coalesce("given.ids", F.array()), lambda token: F.get("pieces", token)
    )
    # Byte-level pieces may end mid-character. Without a decoder, pieces are joined with spaces.
    decoded = (
        F.make_valid_utf8(F.array_join(pieces, ""))
        if vocabulary.keeps_spaces
        else F.array_join(pieces, " ")
    )
    return df.select(F.col("given").withField("decoded", decoded).alias("row")).select(
        "row.*"
    )


def build_piece_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Map each token ``id``, starting at 0, to its decoded ``piece``, or null if it is unused."""
    pieces = create_local_df(
        spark, enumerate(vocabulary.pieces), "id int, piece binary"
    )
    return pieces.withColumn("piece", F.col("piece").cast("string"))


def _normalize_newlines(vocabulary: Vocabulary) -> Column:
    """Return the text column, replacing newlines with spaces if the vocabulary drops both."""
    if vocabulary.keeps_spaces:
        return text_or_empty()
    return F.replace(text_or_empty(), F.lit("\n"), F.lit(" "))


def make_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Return a function that encodes a word as token ids.

    Normalization and pre-tokenization dominate the library's runtime. Words of plain letters with
    optional trailing punctuation skip both, provided the fast path gives the same ids on probes.
    """
    model = tokenizer.model
    byte_to_symbol = {byte: symbol for symbol, byte in bytes_by_symbol().items()}
    match_plain_word = re.compile(
        f"([{PLAIN_LETTERS}]+)([{PLAIN_PUNCTUATION}]{{0,8}})"
    ).fullmatch

    def encode_full(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    encode_suffix = lru_cache(4096)(encode_full)

    def encode_fast(word: str) -> list[int]:
        if not (match := match_plain_word(word)):
            return encode_full(word)
        symbols = match[1].lower().encode().decode("latin-1").translate(byte_to_symbol)
        return [token.id for token in model.tokenize(symbols)] + encode_suffix(match[2])

    probes = [PLAIN_LETTERS + suffix for suffix in ("", *PLAIN_PUNCTUATION, "?!")]
    probes += [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return (
        encode_fast
        if all(encode_fast(word) == encode_full(word) for word in probes)
        else encode_full
    )


def _frequency_level() -> Column:
    """Bucket word counts into at most 512 log-scale levels."""
    return F.floor(8 * F.log2("count"))


def _highest_rare_level(word_table: DataFrame, budget_bytes: int) -> int:
    entry_bytes = F.octet_length("word") + 4 * F.size("ids") + ENTRY_OVERHEAD
    level_sizes = (
        word_table.groupBy(_frequency_level()).agg(F.sum(entry_bytes)).collect()
    )
    for level, size in sorted(level_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            return level
    return -1


def _build_hash_index(words: pa.ChunkedArray) -> np.ndarray:
    """Map each hash slot to its first word's index, or -1. Later collisions are treated as rare."""
    hash_index = np.full(SLOTS_PER_WORD * len(words) + 1, -1, np.int32)
    slots, first_indices = np.unique(
        _hash_slots(words.combine_chunks(), len(hash_index)), return_index=True
    )
    hash_index[slots] = first_indices
    return hash_index


def _hash_slots(words: pa.Array, num_slots: int) -> np.ndarray:
    """Map words to ``[0, num_slots)`` with a fast hash of their length, prefix and suffix."""
    data, offsets = flatten_to_bytes(words)
    windows = sliding_uint64(data)
    lengths = np.diff(offsets).view(np.uint64)
    excess_bits = 8 * (WORD_BYTES - np.minimum(lengths, WORD_BYTES))
    prefix = windows[offsets[:-1]]
    suffix = windows[np.maximum(offsets[:-1], offsets[1:] - WORD_BYTES)]
    hashes = (
        mix64(prefix << excess_bits) + (suffix << excess_bits >> excess_bits) + lengths
    ) * GOLDEN_GAMMA
    return ((hashes >> 32) * num_slots >> 32).view(np.int64)


def _interleave_ids(
    word_indices: pa.Array, frequent_ids: pa.Array, rare_ids: pa.Array
) -> pa.Array:
    """Assemble each text's token ids. An index of -1 is a placeholder for its next rare word."""
    indices = word_indices.flatten().to_numpy().copy()
    rare_word_ids = rare_ids.flatten().cast(ID_LIST_TYPE)
    indices[indices < 0] = len(frequent_ids) + np.arange(len(rare_word_ids))
    ids_per_word = pa.concat_arrays([frequent_ids, rare_word_ids]).take(indices)
    return concat_lists(ids_per_word, lengths_to_offsets(list_lengths(word_indices)))
