"""NumPy versions of the two ``line_sieve`` steps, for when CPU time matters more than a JVM-only job."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.llm.arrays import (
    GOLDEN_GAMMA,
    WORD_BYTES,
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    group_offsets,
    list_lengths,
    to_list_array,
    batch_slices,
    ranges,
    mix64,
    sliding_uint64,
)
from resow.llm.documents import DOC_KEY
from resow.llm.line_sieve import (
    HASH_BITS,
    LEVELS_PER_DOUBLING,
    LINE_KEY,
    SET_COLUMNS,
    SKETCH_COLUMNS,
    SimilarityBounds,
)

# Each word's line index, frequency level and hash are packed into a single integer sort key.
LINE_BITS, LEVEL_BITS, KEPT_HASH_BITS = 12, 7, 45
# Low bits of a token that this leaves unused; a posting stores its set size in them.
SPARE_BITS = HASH_BITS - KEPT_HASH_BITS
WHITESPACE_BYTES = b" \t\r\n"
LEAST_LINE_BYTES = 256
COUNT_PAGES = 64
BUCKET_POSTINGS = 1 << 18
LINE_SCHEMA = (
    "place struct<id: long, variant: long, number: int>, set_hash long, last_token long,"
    " size int, low_bits long, high_bits long, prefix array<long>"
)


def sketched_lines(texts: DataFrame, bounds: SimilarityBounds, bits: int) -> DataFrame:
    """Compute the line key, set identity, sketch and prefix of each line that contains words."""
    levels = _compute_frequency_levels(texts, bits)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, text_offsets = flatten_to_bytes(batch["text"])
            first_lines = np.searchsorted(_line_offsets(data), text_offsets)
            for start_line, lines, hashes in _iter_word_hashes(data):
                lines, columns = _build_sketches(
                    lines, hashes, levels[hashes >> (64 - bits)], bounds
                )
                doc_indices = (
                    np.searchsorted(first_lines, start_line + lines, side="right") - 1
                )
                line_numbers = (start_line + lines - first_lines[doc_indices]).astype(
                    np.int32
                )
                doc_keys = [batch[name].take(doc_indices) for name in DOC_KEY]
                line_keys = pa.StructArray.from_arrays(
                    [*doc_keys, line_numbers], LINE_KEY
                )
                yield pa.record_batch(
                    [line_keys, *columns], names=["place", *SET_COLUMNS, "prefix"]
                )

    terminated_text = F.concat(F.lower("text"), F.lit("\n")).alias("text")
    return texts.select(*DOC_KEY, terminated_text).mapInArrow(
        sketch_batches, LINE_SCHEMA
    )


def paired_sets(
    sets: DataFrame, bounds: SimilarityBounds, min_common_token: int
) -> DataFrame:
    """Return the ``set_hash`` of each set that has a candidate match on an uncommon token."""
    num_postings = sets.agg(F.sum(bounds.prefix_length(F.col("size")))).first()[0]
    num_buckets = math.ceil((num_postings or 1) / BUCKET_POSTINGS)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, lengths = batch["prefix"].flatten().to_numpy(), list_lengths(
                batch["prefix"]
            )
            set_columns = [
                np.repeat(batch[name].to_numpy(), lengths)
                for name in ("set_hash", *SKETCH_COLUMNS)
            ]
            rows = np.column_stack(
                [tokens, ranges(np.zeros_like(lengths), lengths), *set_columns]
            )
            bucket = (tokens >> SPARE_BITS) % num_buckets
            order = np.flatnonzero(tokens < min_common_token)
            order = order[np.argsort(bucket[order])]
            offsets = group_offsets(bucket[order])
            packed_postings = to_binary_array(
                rows[order].ravel(), rows.strides[0] * offsets
            ).cast(pa.binary())
            yield pa.record_batch(
                {"bucket": bucket[order[offsets[:-1]]], "postings": packed_postings}
            )

    return (
        sets.select("set_hash", *SKETCH_COLUMNS, "prefix")
        .mapInArrow(partition_postings, "bucket long, postings binary")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket_table: _pair_postings(bucket_table, bounds), "set_hash long"
        )
    )


def _pair_postings(bucket_table: pa.Table, bounds: SimilarityBounds) -> pa.Table:
    """Sort postings by token and size, and compare each with its successors within the length bound."""
    rows = np.frombuffer(
        b"".join(bucket_table["postings"].to_pylist()), np.int64
    ).reshape(-1, 6)
    capped_size = np.minimum(rows[:, 3], (1 << SPARE_BITS) - 1)
    order = np.argsort(rows[:, 0] | capped_size)
    token, position, set_hash, size, low_bits, high_bits = rows[order].T.copy()
    max_size = np.minimum(
        size / float(bounds.threshold) + 1, (1 << SPARE_BITS) - 1
    ).astype(np.int64)
    ends = np.searchsorted(token | capped_size[order], token | max_size, side="right")

    has_candidate, x, suffix_length = (
        np.zeros(len(rows), dtype=bool),
        np.arange(len(rows)),
        size - position,
    )
    for offset in count(1):
        x = x[x + offset < ends[x]]
        if not len(x):
            return pa.table({"set_hash": np.unique(set_hash[has_candidate])})
        y, total_size = x + offset, size[x] + size[x + offset]
        hamming_distance = sum(
            np.bitwise_count((b[x] ^ b[y]).view(np.uint64))
            for b in (low_bits, high_bits)
        )
        max_overlap = np.minimum(
            np.minimum(suffix_length[x], suffix_length[y]),
            (total_size - hamming_distance) // 2,
        )
        is_candidate = bounds.is_enough(max_overlap, total_size)
        has_candidate[x[is_candidate]] = has_candidate[y[is_candidate]] = True


def _build_sketches(
    lines: np.ndarray, hashes: np.ndarray, levels: np.ndarray, bounds: SimilarityBounds
) -> tuple[np.ndarray, list]:
    """Aggregate words by line, returning the line indices and the columns that follow ``place``."""
    token_bits = LEVEL_BITS + KEPT_HASH_BITS
    keys = (lines.view(np.uint64) << LEVEL_BITS | levels) << KEPT_HASH_BITS
    keys |= hashes & ((1 << KEPT_HASH_BITS) - 1)
    keys.sort()
    keys = keys[group_offsets(keys)[:-1]]
    token_offsets = group_offsets(keys >> token_bits)
    word_offsets = group_offsets(lines)[:-1]
    starts = token_offsets[:-1]
    sizes = np.diff(token_offsets)

    tokens = (keys & ((1 << token_bits) - 1)).view(np.int64) << SPARE_BITS
    prefix_lengths = (
        sizes * (1 - bounds.threshold).numerator // (1 - bounds.threshold).denominator
        + 1
    )
    bit_masks = [(half & 1) << (keys >> 1 & 63) for half in (keys, ~keys)]
    return lines[word_offsets], [
        np.add.reduceat(hashes, word_offsets).view(np.int64),
        tokens[starts + prefix_lengths - 1],
        sizes.astype(np.int32),
        *(np.bitwise_xor.reduceat(half, starts).view(np.int64) for half in bit_masks),
        to_list_array(
            tokens[ranges(starts, prefix_lengths)], lengths_to_offsets(prefix_lengths)
        ),
    ]


def _compute_frequency_levels(texts: DataFrame, bits: int) -> np.ndarray:
    """Compute log-scale word frequencies, indexed by the top bits of the word hash."""
    num_pages = min(COUNT_PAGES, 1 << bits)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, _, hashes in _iter_word_hashes(flatten_to_bytes(batch["text"])[0]):
                np.add.at(counts, (hashes >> (64 - bits)).view(np.int64), 1)
        pages = [page.tobytes() for page in np.split(counts, num_pages)]
        yield pa.record_batch({"page": range(num_pages), "counts": pages})

    def compute_page_levels(page_table: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(partial.as_buffer(), np.int64)
            for partial in page_table["counts"]
        )
        levels = (LEVELS_PER_DOUBLING * np.log2(counts + 1)).astype(np.uint8)
        return pa.table({"page": page_table["page"][:1], "levels": [levels.tobytes()]})

    # Coalesce to a few partitions to limit the number of partial counts merged per page.
    terminated_texts = texts.select(F.concat("text", F.lit("\n")).alias("text"))
    partial_counts = terminated_texts.coalesce(
        4 * texts.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(count_words, "page long, counts binary")
    page_rows = (
        partial_counts.groupBy("page")
        .applyInArrow(compute_page_levels, "page long, levels binary")
        .collect()
    )
    return np.frombuffer(b"".join(row.levels for row in sorted(page_rows)), np.uint8)


def _iter_word_hashes(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each batch of lines, yield its start line and each word's relative line index and hash."""
    line_offsets = _line_offsets(data)
    weights = np.maximum(np.diff(line_offsets), LEAST_LINE_BYTES)
    for batch in batch_slices(weights, LEAST_LINE_BYTES << LINE_BITS):
        offsets = line_offsets[batch.start : batch.stop + 1]
        text = data[offsets[0] : offsets[-1]]
        is_word_byte = np.all(
            [text != separator for separator in WHITESPACE_BYTES], axis=0
        )
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        word_counts = np.diff(np.searchsorted(starts, offsets - offsets[0]))

        # Hash a word by summing its 8-byte chunk hashes, each salted with the remaining byte count.
        chunk_counts = (ends - starts + WORD_BYTES - 1) // WORD_BYTES
        chunk_starts = np.repeat(starts, chunk_counts) + WORD_BYTES * ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
        values = sliding_uint64(text)[chunk_starts] << 8 * (
            WORD_BYTES - np.minimum(remaining_bytes, WORD_BYTES)
        )
        sums = np.add.reduceat(
            mix64(values + remaining_bytes * GOLDEN_GAMMA),
            lengths_to_offsets(chunk_counts)[:-1],
        )
        yield batch.start, np.repeat(np.arange(len(word_counts)), word_counts), mix64(
            sums
        )


def _line_offsets(data: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
