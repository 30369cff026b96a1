"""Compute exact n-gram counts for a corpus, stored as one weighted automaton per prefix range.

A phrase is keyed by its ``path``: its language followed by its words. A path with only the language
holds that language's total word count.

1. Sample paths uniformly from the text to split the sorted key space into balanced ranges. A range
   can start at any path, so even phrases that begin with the same hot bigram are spread out.
2. Build a prefix tree for each text shard, sorting one level at a time, and split it at the range
   bounds into minimal automata. Each shard emits a phrase once, however often it occurs.
3. Shuffle the automata by range and union them, which sums their weights.

No task splits its tree into more than ``fan_out`` automata. If there are more ranges, it splits at
coarser bounds, and later rounds merge groups of automata in each coarse range and split them again.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    batch_slices,
)
from resow.llm.automata import Automaton, Branches, alphabet
from resow.scaling.hot_keys import get_shuffle_partitions
from resow.scaling.ordering import with_row_number, with_running_totals
from resow.storage.scratch import Stage, staged, temporary_tables

# Both sets of delimiters separate words. Phrase delimiters also end the phrase.
WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
SAMPLES_PER_RANGE = 64
SAMPLE_CHARS = 200
SHUFFLE_BLOCK_SCHEMA = "range long, salt long, automaton binary"
COUNT_SCHEMA = "path array<binary>, count long"

# A range id and the first path in that range.
RangeBound = tuple[int, Sequence[bytes]]


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings that bound per-task memory without affecting the counts."""

    # Bytes of text sorted at a time.
    shard_bytes: int = 8 << 20
    # Approximate bytes of text per range.
    range_bytes: int = 8 << 20
    fan_out: int = 256


@dataclass(frozen=True)
class PhraseCounts:
    """Counts of the phrases that meet the minimum count."""

    # The starting ``path`` of each ``range`` except the first (range 0).
    bounds: DataFrame
    # One ``automaton`` per ``range``.
    automata: DataFrame

    def phrases(self) -> DataFrame:
        """Return every ``path`` with its ``count``."""

        def expand_automata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for serialized in (
                value.as_py() for batch in batches for value in batch["automaton"]
            ):
                for paths, counts in Automaton.from_bytes(serialized).sequences():
                    yield pa.record_batch({"path": paths, "count": counts})

        return self.automata.mapInArrow(expand_automata, COUNT_SCHEMA)

    def look_up(self, queries: DataFrame) -> DataFrame:
        """Return the ``count`` of each distinct ``path`` in ``queries``, or 0 if below the minimum.

        A path's range id is the number of bounds at or before it, found by range-sorting the paths
        and bounds together.
        """

        def look_up_counts(
            range_queries: pa.Table, range_automata: pa.Table
        ) -> pa.Table:
            paths = range_queries["path"].combine_chunks()
            counts = np.zeros(len(paths), np.int64)
            for serialized in range_automata["automaton"].to_pylist():
                counts += Automaton.from_bytes(serialized).compose(paths)
            return pa.table({"path": paths, "count": counts})

        paths = (
            queries.select("path").dropna().distinct().withColumn("is_bound", F.lit(0))
        )
        combined = paths.union(self.bounds.select("path", F.lit(1)))
        order = ["path", F.desc("is_bound")]
        routed = with_running_totals(
            combined, [], order, {"range": F.col("is_bound")}
        ).filter("is_bound = 0")
        by_range = routed.select("range", "path").groupBy("range")
        return by_range.cogroup(self.automata.groupBy("range")).applyInArrow(
            look_up_counts, COUNT_SCHEMA
        )


def count_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    sizes: PartitionSizes = PartitionSizes(),
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words. ``lang`` and ``text`` must be non-null."""
    spark = texts.sparkSession
    bounds = staged(_sample_range_bounds(texts, max_words, sizes.range_bytes))
    num_ranges = bounds.count() + 1
    # Number of ranges between consecutive split points in a round.
    stride = 1
    while stride * sizes.fan_out < num_ranges:
        stride *= sizes.fan_out
    coarse_bounds = [
        (0, []),
        *sorted(map(tuple, bounds.filter(f"range % {stride} = 0").collect())),
    ]

    def build_shard_automata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), sizes.shard_bytes
            ):
                symbols, tree = _build_prefix_tree(
                    batch["lang"][shard], batch["text"][shard], max_words
                )
                yield _build_shuffle_blocks(
                    symbols, tree, coarse_bounds, batch["salt"][0].as_py()
                )

    # Salt by partition id so a retry emits the same totals per salt, even if it shards differently.
    salted = texts.select(
        *(F.col(name).cast("binary") for name in ("lang", "text")),
        F.spark_partition_id().alias("salt"),
    )
    blocks = salted.mapInArrow(build_shard_automata, SHUFFLE_BLOCK_SCHEMA)

    def merge_automata(group: pa.Table) -> pa.Table:
        automaton = Automaton.union(_deserialize_automata(group), min_count)
        return pa.table(
            {"range": group["range"][:1], "automaton": [automaton.to_bytes()]}
        )

    with temporary_tables(spark) as stage:
        while stride > 1:
            blocks = _refine_ranges(
                blocks, bounds, stride, stride // sizes.fan_out, stage
            )
            stride //= sizes.fan_out
        by_range = blocks.repartition(get_shuffle_partitions(spark), "range").groupBy(
            "range"
        )
        automata = staged(
            by_range.applyInArrow(merge_automata, "range long, automaton binary")
        )
    return PhraseCounts(bounds, automata)


def _sample_range_bounds(
    texts: DataFrame, max_words: int, range_bytes: int
) -> DataFrame:
    """Sample start paths for balanced ranges. The choice of bounds does not affect the counts."""
    sample_interval = max(range_bytes // SAMPLES_PER_RANGE, 1)
    row_hash = F.xxhash64("text", F.monotonically_increasing_id())
    num_samples = (
        (F.octet_length("text") + F.pmod(row_hash, sample_interval)) / sample_interval
    ).cast("int")
    sampled = texts.select(
        "*", num_samples.alias("draws"), row_hash.alias("lot")
    ).filter("draws > 0")
    snippets = F.expr(
        f"""transform(sequence(1, draws), draw ->
        substring(text, int(pmod(xxhash64(lot, draw), length(text))) + 1, {SAMPLE_CHARS}))"""
    )
    delimiter_pattern = (
        "["
        + "".join(rf"\x{byte:02x}" for byte in WORD_DELIMITERS + PHRASE_DELIMITERS)
        + "]+"
    )
    # Skip the first word because the snippet may start mid-word.
    words = F.slice(F.split(F.lower("stretch"), delimiter_pattern), 2, max_words)
    paths = sampled.select(
        "lang", "lot", F.posexplode(snippets).alias("draw", "stretch")
    ).select(
        F.concat(F.array("lang"), words).cast("array<binary>").alias("path"),
        "lot",
        "draw",
    )
    ranked = with_row_number(staged(paths), "place", [], paths.columns)
    bounds = ranked.filter(f"place % {SAMPLES_PER_RANGE} = 0")
    return bounds.selectExpr(f"place DIV {SAMPLES_PER_RANGE} AS range", "path")


def _refine_ranges(
    blocks: DataFrame, bounds: DataFrame, stride: int, next_stride: int, stage: Stage
) -> DataFrame:
    """Merge each coarse range in ``stride`` salted groups and split each result at finer bounds."""

    def merge_and_split(
        key: tuple[pa.Scalar, ...], group: pa.Table, group_bounds: pa.Table
    ) -> pa.Table:
        first_range, salt = (value.as_py() for value in key)
        if not len(group):
            return group
        splits = sorted(
            zip(
                group_bounds["part"].to_pylist(),
                group_bounds["path"].to_pylist(),
                strict=True,
            )
        )
        merged = Automaton.union(_deserialize_automata(group))
        return pa.table(
            _build_shuffle_blocks(
                merged.symbols, merged.tree(), [(first_range, []), *splits], salt
            )
        )

    inner_bounds = bounds.filter(
        f"range % {next_stride} = 0 AND range % {stride} > 0"
    ).selectExpr(
        f"range - range % {stride} AS range",
        f"explode(sequence(0L, {stride - 1}L)) AS salt",
        "range AS part",
        "path",
    )
    groups = blocks.withColumn("salt", F.col("salt") % stride).groupBy("range", "salt")
    cogrouped = groups.cogroup(inner_bounds.groupBy("range", "salt"))
    return stage(cogrouped.applyInArrow(merge_and_split, SHUFFLE_BLOCK_SCHEMA))


def _deserialize_automata(blocks: pa.Table) -> list[Automaton]:
    return [
        Automaton.from_bytes(serialized)
        for serialized in blocks["automaton"].to_pylist()
    ]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased words, an end-of-phrase mask, and the word count per text."""
    terminator, empty = (
        pa.scalar(value, texts.type) for value in (PHRASE_DELIMITERS[:1], b"")
    )
    data, text_offsets = flatten_to_bytes(
        pc.binary_join_element_wise(texts, empty, terminator)
    )
    class_lookup = np.zeros(256, np.uint8)
    class_lookup[list(WORD_DELIMITERS)], class_lookup[list(PHRASE_DELIMITERS)] = 1, 2
    byte_classes = class_lookup[data]
    in_word = byte_classes == 0
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_bounds[::2].copy()
    ends = word_bounds[1::2]
    begins_phrase = np.zeros(len(starts) + 1, bool)
    begins_phrase[np.searchsorted(starts, np.flatnonzero(byte_classes == 2))] = True
    word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    words = to_binary_array(word_bytes, lengths_to_offsets(ends - starts))
    return words, begins_phrase[1:], np.diff(np.searchsorted(starts, text_offsets))


def _build_prefix_tree(
    langs: pa.Array, texts: pa.Array, max_words: int
) -> tuple[pa.Array, list[Branches]]:
    """Build a shard's symbol table and prefix tree, storing each path's count on its last arc."""
    words, ends_phrase, word_counts = _tokenize(texts)
    symbols, labels = alphabet(pa.concat_arrays([words, langs.cast(words.type)]))
    positions = np.arange(len(words), dtype=np.int32)
    lang_labels = np.repeat(labels[len(words) :], word_counts)
    branches, states = Branches.summed(np.zeros_like(positions), lang_labels)
    tree = [branches]
    for _ in range(max_words):
        branches, states = Branches.summed(states, labels[positions])
        tree.append(branches)
        has_next = ~ends_phrase[positions]
        positions = positions[has_next] + 1
        states = states[has_next]
    return symbols, tree


def _build_shuffle_blocks(
    symbols: pa.Array, tree: list[Branches], bounds: Sequence[RangeBound], salt: int
) -> pa.RecordBatch:
    """Split the tree at ``bounds`` and serialize one automaton per non-empty range."""
    split_offsets = [_count_arcs_before(symbols, tree, path) for _, path in bounds]
    split_offsets.append([len(branches.label) for branches in tree])
    range_ids, serialized = [], []
    for (range_id, _), (starts, ends) in zip(
        bounds, pairwise(split_offsets), strict=True
    ):
        if starts != ends:
            range_ids.append(range_id)
            serialized.append(
                Automaton.minimal(symbols, _slice_tree(tree, starts, ends)).to_bytes()
            )
    schema = pa.schema(
        {"range": pa.int64(), "salt": pa.int64(), "automaton": pa.binary()}
    )
    return pa.record_batch(
        [range_ids, [salt] * len(range_ids), serialized], schema=schema
    )


def _count_arcs_before(
    symbols: pa.Array, tree: list[Branches], path: Sequence[bytes]
) -> list[int]:
    """Count the arcs at each depth whose path sorts before ``path``."""
    counts, state, prefix_matches = [], 0, True
    for depth, branches in enumerate(tree):
        low, high = np.searchsorted(
            branches.state, np.int32([state, state + 1])
        ).tolist()
        state = low
        prefix_matches = prefix_matches and depth < len(path)
        if prefix_matches:
            word = bytes(path[depth])
            state = bisect_left(
                branches.label, word, low, high, key=lambda n: symbols[n].as_py()
            )
            prefix_matches = (
                state < high and symbols[branches.label[state]].as_py() == word
            )
        # A proper prefix of the path sorts before it.
        counts.append(state + (prefix_matches and depth + 1 < len(path)))
    return counts


def _slice_tree(
    tree: list[Branches], starts: list[int], ends: list[int]
) -> list[Branches]:
    """Return the arcs between two split points, plus any earlier ancestor arcs with zero weight."""
    slice_starts = list(starts)
    for depth in range(len(tree) - 1, 0, -1):
        if slice_starts[depth] < ends[depth]:
            slice_starts[depth - 1] = min(
                slice_starts[depth - 1], int(tree[depth].state[slice_starts[depth]])
            )
    subtree = []
    for branches, first, start, end, base in zip(
        tree, slice_starts, starts, ends, [0, *slice_starts]
    ):
        weight = branches.weight[first:end].copy()
        weight[: start - first] = 0
        subtree.append(
            Branches(
                branches.state[first:end] - base, branches.label[first:end], weight
            )
        )
    return subtree
