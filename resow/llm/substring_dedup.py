"""Exact substring deduplication across documents, using suffix sorting.

A window is a suffix truncated to the threshold length, so windows that sort equal are exactly the
duplicates. There are too many to sort on one machine, and shuffling them individually would move
fifty times the corpus size. Windows are therefore partitioned into buckets by their minimizer: the
minimum hash of their k-grams (Roberts et al., 2004). Equal windows share a minimizer, and adjacent
windows usually do too, so a run of them is shuffled as one text segment. Each bucket is then
radix sorted on the raw bytes, so hash collisions cannot cause false matches.

Each task writes to at most ``fan_out`` buckets, which keeps shuffle blocks large and the list of
hot minimizers short. Larger corpora take extra rounds that split each bucket into smaller ones.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resow.llm.arrays import (
    GOLDEN_GAMMA,
    WORD_BYTES,
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    group_offsets,
    batch_slices,
    ranges,
    mix64,
    sliding_uint64,
)
from resow.llm.documents import DOC_KEY, MAX_ID, Documents, text_or_empty
from resow.llm.suffix_sort import find_equal_windows
from resow.storage.scratch import temporary_tables

WINDOW_BYTES = 50
MINIMIZER_BYTES = 12
BUCKET_WINDOWS = 1 << 20
NUM_PASSES = 2
FAN_OUT = 1024
TAGS = 1 << 24
# Per-task batch sizes for partitioning and hashing windows. Hash batches fit in the CPU cache.
WINDOWS_AT_ONCE = 8 << 20
HASHES_AT_ONCE = 1 << 16
SHUFFLE_BLOCK_SCHEMA = "bucket long, places binary, text binary"
HEAVY_MINIMIZER_SCHEMA = "minimizer long, windows_sum long"
SPAN_SCHEMA = "id long, variant long, start long, end long"


def remove_repeats(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
    waves: int = NUM_PASSES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Adds ``spans``, the maximal removed ranges as ``start`` and ``end`` UTF-8 byte offsets, and
    ``kept``, the remaining bytes. ``kept`` is binary because a span may end mid-character.
    Matches are evaluated against the original input and never cross document boundaries.

    Duplicates within a document, or between documents with the same id, are retained. Null or empty
    texts yield no bytes, and texts shorter than ``length`` are kept in full. The windows of a very
    long text are distributed across buckets like any others. See ``documents`` for the handling of
    null ids, duplicate rows, extra columns and empty tables.

    Each task sorts about ``bucket_windows`` windows at a time and writes to at most ``fan_out``
    buckets. Buckets are shuffled in ``waves`` sequential passes: more passes use less disk but need
    more scans. None of these three parameters affects the result.
    """
    corpus = Documents.of(docs)
    n_bytes, ids_are_unique = corpus.texts.agg(
        F.sum(F.octet_length("text")), F.count("*") == F.count_distinct("id")
    ).first()
    corpus = corpus.keyed_by_id() if ids_are_unique else corpus
    buckets, rounds = _plan_partition_rounds(
        math.ceil((n_bytes or 1) / bucket_windows), fan_out
    )
    # Target number of windows per bucket after each round.
    bucket_sizes = [
        bucket_windows * buckets**rounds_left for rounds_left in reversed(range(rounds))
    ]
    hot_minimizers = _find_hot_minimizers(
        corpus.texts, length, buckets, bucket_sizes[0]
    )
    texts = corpus.texts.withColumn("offset", F.lit(0))
    spans_by_wave = []

    with temporary_tables(docs.sparkSession) as stage:
        for wave in range(min(waves, buckets)):
            partitioner = _WindowPartitioner(
                length, buckets, hot_minimizers, wave, waves
            )
            blocks = texts.mapInArrow(partitioner.parcels, SHUFFLE_BLOCK_SCHEMA)
            with temporary_tables(docs.sparkSession) as stage_blocks:
                for seed, bucket_size in enumerate(bucket_sizes[1:], start=1):
                    blocks = _repartition_buckets(
                        stage_blocks(blocks), length, buckets, bucket_size, seed
                    )
                spans = blocks.groupBy("bucket").applyInArrow(
                    lambda bucket: _find_repeated_spans(bucket, length), SPAN_SCHEMA
                )
                spans_by_wave.append(stage(spans))
        rows = corpus.joined(_merge_spans(reduce(DataFrame.union, spans_by_wave)))

    text_bytes = text_or_empty().cast("binary")
    spans = F.coalesce("spans", F.array())
    retained_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(text_bytes)),
        lambda start, end: F.substr(text_bytes, start + 1, end - start).cast("string"),
    )
    return corpus.result(
        rows, spans=spans, kept=F.concat_ws("", retained_segments).cast("binary")
    )


def _plan_partition_rounds(buckets: int, fan_out: int) -> tuple[int, int]:
    """Return the per-round fan-out and the minimum number of rounds needed to reach ``buckets``."""
    if fan_out < 2:
        raise ValueError("a round must deal into at least two buckets")
    rounds = next(n for n in count(1) if fan_out**n >= buckets)
    return next(n for n in count(1) if n**rounds >= buckets), rounds


@dataclass(frozen=True)
class _WindowPartitioner:
    """Partitions texts, each at an ``offset`` in its document, into shuffle blocks for one pass.

    A block holds text segments and their locations (``places``), a matrix with one row per field:
    document id, variant, offset in the document, window count, and a hash tag shared by equal
    windows. A block with null text holds the locations of known duplicates.
    """

    length: int
    buckets: int
    hot: np.ndarray
    wave: int = 0
    waves: int = 1
    # Each round needs its own seed, or a whole bucket would hash to the same sub-bucket.
    seed: int = 0
    first_bucket: int = 0

    def parcels(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_drop_duplicate_rows, batches):
            data, bounds = flatten_to_bytes(batch["text"])
            partition = partial(self._deal, batch, data, bounds)
            for starts, counts, minimizers in _iter_minimizer_runs(
                data, bounds, self.length
            ):
                is_hot = np.isin(minimizers, self.hot)
                yield from partition(
                    starts[~is_hot], counts[~is_hot], minimizers[~is_hot]
                )
                # A hot minimizer would skew its bucket, so partition its windows individually.
                starts, counts = starts[is_hot], counts[is_hot]
                for chunk in batch_slices(counts * self.length, WINDOWS_AT_ONCE):
                    window_starts = ranges(starts[chunk], counts[chunk])
                    text = _gather_byte_ranges(
                        data, window_starts, np.full_like(window_starts, self.length)
                    )
                    hashes = _string_hashes(
                        flatten_to_bytes(text)[0], self.length, self.length
                    )
                    yield from partition(
                        window_starts, np.ones_like(window_starts), hashes
                    )

    def _deal(
        self,
        batch: pa.RecordBatch,
        data: np.ndarray,
        bounds: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        hashes: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        tags, buckets = np.divmod(
            (mix64(hashes + self.seed) >> 1).view(np.int64), self.buckets
        )
        in_wave = buckets % self.waves == self.wave
        if not in_wave.any():
            return
        starts = starts[in_wave]
        counts = counts[in_wave]
        buckets = buckets[in_wave] + self.first_bucket
        row_indices = np.searchsorted(bounds, starts, side="right") - 1
        ids, variants, offsets = (
            batch[name].to_numpy()[row_indices] for name in (*DOC_KEY, "offset")
        )
        offsets = offsets + starts - bounds[row_indices]
        locations = np.stack([ids, variants, offsets, counts, tags[in_wave] % TAGS])
        segments = _gather_byte_ranges(data, starts, counts + self.length - 1)

        # Map-side deduplication: among equal segments, only those with the lowest id need sorting.
        # Text shared by many documents in this batch is thus shuffled once, not once per document.
        segment_codes = segments.dictionary_encode().indices.to_numpy()
        min_ids = np.full(len(segment_codes), MAX_ID)
        np.minimum.at(min_ids, segment_codes, ids)
        is_duplicate = ids > min_ids[segment_codes]

        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [(buckets[-1], compress(locations[:, is_duplicate].tobytes()), None)]
        order = np.flatnonzero(~is_duplicate)
        order = order[np.argsort(buckets[order], kind="stable")]
        locations, (text, text_offsets) = locations[:, order], flatten_to_bytes(
            segments.take(order)
        )
        for start, end in pairwise(group_offsets(buckets[order]).tolist()):
            payload = compress(locations[:, start:end].tobytes()), compress(
                text[text_offsets[start] : text_offsets[end]]
            )
            blocks.append((buckets[order[start]], *payload))
        columns = zip(
            ("bucket", "places", "text"), zip(*blocks, strict=True), strict=True
        )
        yield pa.record_batch({name: pa.array(values) for name, values in columns})


def _repartition_buckets(
    blocks: DataFrame, length: int, parts: int, windows_per_part: int, seed: int
) -> DataFrame:
    """Repartition each bucket's segments into ``parts`` sub-buckets, as an independent corpus.

    Each bucket is processed in bounded-size chunks, keyed by ``lot``. Hot minimizers stay in a
    DataFrame, and each chunk receives only those of its own bucket.
    """

    def unpack_segments(chunk: pa.Table) -> pa.RecordBatch:
        ids, variants, offsets, counts, _ = _unpack_locations(chunk)
        text = to_binary_array(
            _unpack_text_bytes(chunk), lengths_to_offsets(counts + length - 1)
        )
        return pa.record_batch(
            {"id": ids, "variant": variants, "offset": offsets, "text": text}
        )

    def find_heavy_minimizers(chunk: pa.Table) -> pa.Table:
        candidates = pa.concat_tables(
            _find_local_heavy_minimizers(unpack_segments(chunk), length, parts)
        )
        return candidates.append_column(
            "bucket", pa.repeat(chunk["bucket"][0], len(candidates))
        )

    def repartition_chunk(chunk: pa.Table, hot_minimizers: pa.Table) -> pa.Table:
        if not len(chunk):
            return chunk.drop_columns("lot")
        minimizers = hot_minimizers["minimizer"].to_numpy().view(np.uint64)
        parent_bucket = chunk["bucket"][0].as_py()
        partitioner = _WindowPartitioner(
            length, parts, minimizers, seed=seed, first_bucket=parent_bucket * parts
        )
        return pa.Table.from_batches(partitioner.parcels([unpack_segments(chunk)]))

    n_chunks = math.ceil(parts * windows_per_part / WINDOWS_AT_ONCE)
    chunks = blocks.dropna().withColumn("lot", F.pmod(F.xxhash64("places"), n_chunks))
    hot_minimizers = (
        chunks.groupBy("bucket", "lot")
        .applyInArrow(find_heavy_minimizers, f"{HEAVY_MINIMIZER_SCHEMA}, bucket long")
        .groupBy("bucket", "minimizer")
        .agg(F.sum("windows_sum").alias("windows"))
        .filter(F.col("windows") > windows_per_part / 2)
        .withColumn("lot", F.expr(f"explode(sequence(0L, {n_chunks - 1}L))"))
    )
    cogrouped = chunks.groupBy("bucket", "lot").cogroup(
        hot_minimizers.groupBy("bucket", "lot")
    )
    sub_bucket = F.col("bucket") * parts + F.pmod(F.xxhash64("places"), parts)
    known_duplicates = blocks.filter("text IS NULL").withColumn("bucket", sub_bucket)
    return cogrouped.applyInArrow(repartition_chunk, SHUFFLE_BLOCK_SCHEMA).union(
        known_duplicates
    )


def _unpack_locations(blocks: pa.Table) -> np.ndarray:
    parts = [
        b"",
        *map(zstandard.ZstdDecompressor().decompress, blocks["places"].to_pylist()),
    ]
    return np.hstack([np.frombuffer(part, np.int64).reshape(5, -1) for part in parts])


def _unpack_text_bytes(blocks: pa.Table) -> np.ndarray:
    parts = map(zstandard.ZstdDecompressor().decompress, blocks["text"].to_pylist())
    return np.frombuffer(b"".join(parts), np.uint8)


def _find_repeated_spans(blocks: pa.Table, length: int) -> pa.Table:
    """Sort one bucket and return the spans of windows that also occur in an earlier document."""
    known_duplicates = _unpack_locations(blocks.filter(blocks["text"].is_null()))
    blocks = blocks.drop_null()
    ids, variants, offsets, counts, tags = _unpack_locations(blocks)
    data = _unpack_text_bytes(blocks)
    bounds = lengths_to_offsets(counts + length - 1)
    byte_to_segment = np.repeat(np.arange(len(counts), dtype=np.int32), np.diff(bounds))

    # Equal windows share a tag, so skip tags that occur under only one document id.
    order = np.lexsort((ids, tags))
    tag_bounds = group_offsets(tags[order])
    order = order[
        np.repeat(
            ids[order[tag_bounds[:-1]]] < ids[order[tag_bounds[1:] - 1]],
            np.diff(tag_bounds),
        )
    ]
    sizes = np.diff(lengths_to_offsets(counts[order])[group_offsets(tags[order])])
    starts, group_bounds = find_equal_windows(
        data, ranges(bounds[order], counts[order]), length, sizes
    )
    doc_ids = ids[byte_to_segment[starts]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )
    duplicate_starts = np.sort(starts[doc_ids > min_doc_ids])

    run_bounds = group_offsets(
        duplicate_starts - np.arange(len(duplicate_starts)),
        byte_to_segment[duplicate_starts],
    )
    starts = duplicate_starts[run_bounds[:-1]]
    segment_idx = byte_to_segment[starts]
    new_duplicates = [
        ids[segment_idx],
        variants[segment_idx],
        offsets[segment_idx] + starts - bounds[segment_idx],
        np.diff(run_bounds),
    ]
    ids, variants, offsets, counts = np.hstack(
        [known_duplicates[:4], np.stack(new_duplicates)]
    )
    ends = offsets + counts + length - 1
    return pa.table({"id": ids, "variant": variants, "start": offsets, "end": ends})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    run_id = F.count_if("opens").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.expr("struct(int(min(start)) AS start, int(max(end)) AS end)")
    return (
        spans.withColumn("opens", is_run_start)
        .withColumn("run", run_id)
        .groupBy(*DOC_KEY, "run")
        .agg(span.alias("span"))
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _find_hot_minimizers(
    texts: DataFrame, length: int, buckets: int, bucket_windows: int
) -> np.ndarray:
    """Collect the minimizers frequent enough to skew a bucket (fewer than ``2 * fan_out``)."""

    def find_heavy_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for candidates in _find_local_heavy_minimizers(batch, length, buckets):
                yield from candidates.to_batches()

    partial_counts = texts.select("text").mapInArrow(
        find_heavy_minimizers, HEAVY_MINIMIZER_SCHEMA
    )
    totals = partial_counts.groupBy("minimizer").agg(
        F.sum("windows_sum").alias("windows")
    )
    hot_minimizers = totals.filter(F.col("windows") > bucket_windows / 2).toArrow()
    return hot_minimizers["minimizer"].to_numpy().view(np.uint64)


def _find_local_heavy_minimizers(
    batch: pa.RecordBatch, length: int, buckets: int
) -> Iterator[pa.Table]:
    """Yield window counts for minimizers with at least ``1 / (4 * buckets)`` of a chunk's windows.

    Each minimizer's global total is therefore undercounted by less than a quarter of a bucket.
    """
    for _, counts, minimizers in _iter_minimizer_runs(
        *flatten_to_bytes(batch["text"]), length
    ):
        runs = pa.table({"minimizer": minimizers.view(np.int64), "windows": counts})
        totals = runs.group_by("minimizer", use_threads=False).aggregate(
            [("windows", "sum")]
        )
        yield totals.filter(
            totals["windows_sum"].to_numpy() * 4 * buckets >= counts.sum()
        )


def _iter_minimizer_runs(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, in chunks, the starts, window counts and minimizers of runs covering all windows."""
    split_points = np.union1d(bounds, bounds - length + 1)
    n_windows = len(data) - length + 1
    for chunk_start in range(0, n_windows, WINDOWS_AT_ONCE):
        chunk_end = min(chunk_start + WINDOWS_AT_ONCE, n_windows)
        starts = []
        minimizers = []
        for low in range(chunk_start, chunk_end, HASHES_AT_ONCE):
            high = min(low + HASHES_AT_ONCE, chunk_end)
            min_hashes = _minimizers(data[low : high + length - 1], length)
            is_run_start = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
            is_run_start[
                split_points[slice(*np.searchsorted(split_points, [low, high]))] - low
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            starts.append(low + run_starts)
            minimizers.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        minimizers = np.concatenate(minimizers)
        in_bounds = (
            starts + length <= bounds[np.searchsorted(bounds, starts, side="right")]
        )
        yield starts[in_bounds], np.diff(starts, append=chunk_end)[
            in_bounds
        ], minimizers[in_bounds]


def _minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum k-gram hash of each window."""
    covered_bytes = min(MINIMIZER_BYTES, length)
    min_hashes = _string_hashes(data, covered_bytes, 1)
    while covered_bytes < length:
        step = min(covered_bytes - MINIMIZER_BYTES + 1, length - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes = covered_bytes + step
    return min_hashes


def _string_hashes(data: np.ndarray, length: int, stride: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every ``stride``-th position."""
    words = sliding_uint64(data)
    n_positions = len(data) - length + 1
    hashes = (
        words[:n_positions:stride] << 8 * max(WORD_BYTES - length, 0)
    ) * GOLDEN_GAMMA
    for offset in range(length - WORD_BYTES, 0, -WORD_BYTES):
        hashes ^= hashes >> 32
        hashes += words[offset : offset + n_positions : stride]
        hashes *= GOLDEN_GAMMA
    return hashes


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy possibly overlapping byte ranges into an Arrow binary array."""
    values = pa.LargeListViewArray.from_arrays(
        starts, lengths, pa.array(data)
    ).flatten()
    return to_binary_array(values.to_numpy(), lengths_to_offsets(lengths))


def _drop_duplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = np.stack([batch[name].to_numpy() for name in (*DOC_KEY, "offset")])
    unique_indices = np.unique(keys, axis=1, return_index=True)[1]
    return batch if len(unique_indices) == len(batch) else batch.take(unique_indices)
