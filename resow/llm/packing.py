"""Pack tokenized documents into fixed-length sequences by solving a cutting-stock problem.

A document is split only if it exceeds the sequence length. ``cutting_stock`` computes packing
patterns from a histogram of piece lengths. Each piece is then ranked within its length bin and
assigned to a sequence by rank, so each task processes only a subset of the pieces.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resow.llm import cutting_stock
from resow.llm.arrays import (
    ARROW_BATCH_BYTES_CONF,
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    list_lengths,
    batch_slices,
    ranges,
)
from resow.llm.byte_level import ByteLevelEncoder
from resow.llm.documents import text_or_empty
from resow.llm.vocabulary import Vocabulary
from resow.scaling.lookup import Lookup
from resow.scaling.ordering import with_row_number
from resow.session import changed_setting
from resow.sources.tables import create_local_df
from resow.storage.scratch import staged

SEQUENCE_LENGTH = 2048
# Maximum number of histogram bins. For planning, lengths are rounded up to their bin's upper edge.
BINS = 512
BYTES_PER_BATCH = 2 << 20
ID_BYTES = 4
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class Packing:
    """Tokenized ``pieces`` and a ``layout`` that maps each piece to a sequence and offset."""

    pieces: DataFrame
    layout: DataFrame
    sequence_length: int

    def placed(self, *columns: Column | str) -> DataFrame:
        """Return the given columns for each piece, plus its ``sequence_id`` and ``offset``."""
        pieces = self.pieces.select("piece", *columns)
        return (
            Lookup.of_stored(self.layout)
            .join_to(pieces, ["piece"], "inner")
            .drop("piece")
        )

    def sequences(self, padding_id: int) -> DataFrame:
        """Return one row per sequence with its padded ``ids`` and its pieces' start ``offsets``."""
        sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
        ids = F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        padding = F.lit(padding_id.to_bytes(ID_BYTES, "little"))
        padded = F.rpad(ids, ID_BYTES * self.sequence_length, padding)
        grouped = self.placed("ids").groupBy("sequence_id")
        return grouped.agg(
            padded.alias("ids"), sorted_pieces["offset"].alias("offsets")
        )


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it every ``sequence_length`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset), ``length``, ``doc_tokens`` and ``ids``
    (little-endian uint32 values). A null or empty text produces one piece containing only
    ``end_id``. Every row is treated as a document, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    if not vocabulary.keeps_spaces:
        raise ValueError("packing needs a byte-level vocabulary")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or ByteLevelEncoder(vocabulary)
            for row_slice in batch_slices(
                np.diff(flatten_to_bytes(batch["text"])[1]), BYTES_PER_BATCH
            ):
                ids = encoder.encode(batch["text"][row_slice])
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids, end_id, sequence_length
                )
        # Spark reuses the Python worker, which would otherwise hold this memory in later stages.
        pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def pack(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> Packing:
    """Pack the pieces from ``tokenize_and_split`` into sequences numbered consecutively from 0.

    Pieces are never split further. Equal-length pieces are ranked by a hash, which shuffles the
    documents independently of partitioning. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    keys = {
        "piece": F.monotonically_increasing_id(),
        "draw": F.xxhash64("doc_id", "start", "ids"),
    }
    with changed_setting(spark, ARROW_BATCH_BYTES_CONF, str(2 * BYTES_PER_BATCH)):
        pieces = staged(pieces.withColumns(keys))
    capacity = min(BINS, sequence_length)
    size = F.ceil(F.col("length") * capacity / sequence_length).alias("size")
    items = pieces.select("piece", "draw", "length", size)
    histogram = np.array(
        sorted(items.groupBy("size").count().collect()), np.int64
    ).reshape(-1, 2)
    if (histogram[:, 0] > capacity).any():
        raise ValueError(f"there are pieces of more than {sequence_length} ids")

    # Small enough to broadcast: a few rows per bin, regardless of corpus size.
    slots = create_local_df(
        spark,
        _iter_pattern_slots(*histogram.T, capacity),
        "size long, first_rank long, last_rank long, per_sequence long, first_sequence long",
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("length").over(sequence_window) - F.col("length")
    layout = (
        with_row_number(items, "rank", ["size"], ["draw", "piece"])
        .join(F.broadcast(slots), "size")
        .filter("rank BETWEEN first_rank AND last_rank")
        .withColumn("sequence_id", sequence_id)
        .select("piece", "sequence_id", offset.alias("offset"))
    )
    return Packing(pieces.drop("draw"), staged(layout), sequence_length)


def _build_piece_batch(
    doc_ids: pa.Array, ids: pa.Array, end_id: int, max_length: int
) -> pa.RecordBatch:
    token_counts = list_lengths(ids).astype(np.int64) + 1
    flat_ids = np.insert(
        ids.flatten().to_numpy().astype("<u4"), np.cumsum(token_counts - 1), end_id
    )
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = max_length * ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": to_binary_array(
                flat_ids, ID_BYTES * lengths_to_offsets(lengths)
            ).cast(pa.binary()),
        }
    )


def _iter_pattern_slots(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and sequence assignment for each size in each packing pattern."""
    next_rank, next_sequence = [1] * len(sizes), 0
    for pattern, num_sequences in cutting_stock.solve_cutting_stock(
        sizes, demand, capacity
    ):
        for size_idx in np.flatnonzero(pattern):
            first_rank = next_rank[size_idx]
            per_sequence = int(pattern[size_idx])
            next_rank[size_idx] += num_sequences * per_sequence
            yield int(sizes[size_idx]), first_rank, next_rank[
                size_idx
            ] - 1, per_sequence, next_sequence
        next_sequence += num_sequences
