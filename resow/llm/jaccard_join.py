"""Near-duplicate detection using the Jaccard similarity of word shingles.

This follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Deduplicate identical texts and compute a MinHash signature for each distinct text.
2. Generate candidate pairs from texts whose signatures match in at least one LSH band.
3. Compare each pair's signatures a few values at a time. Prune the pair as soon as the posterior
   probability that it reaches the threshold falls below a tolerance.
4. Verify the remaining pairs against their shingles.

Pairs exist only inside tasks. Large buckets are split into cells for pruning, which yields the
texts to compare; those are pruned again and verified in tiles. Cells and tiles have bounded size,
so a huge cluster is spread over many tasks. Only each text's degree and spanning edges are written.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    group_offsets,
    to_list_array,
    batch_slices,
    ranges,
    iter_text_batches,
)
from resow.llm.components import connected_components
from resow.llm.documents import DOC_KEY, MAX_ID, Documents, text_or_empty
from resow.llm.minhash import jaccard, prune_pairs, pruning_schedule, compute_signatures
from resow.scaling.lookup import Lookup
from resow.storage.scratch import Stage, staged, temporary_tables

BYTES_PER_BATCH = 1 << 20
PAIRS_AT_ONCE = 1 << 19
# Buckets are split into chunks of roughly this many texts. A cell compares two chunks.
CHUNK_TEXTS = 256
CELL_ROWS_PER_BATCH = 4096
# Texts are grouped into blocks of roughly this size. A tile verifies the pairs between two blocks.
BLOCK_BYTES = 1 << 20
MIN_TEXT_WEIGHT = BLOCK_BYTES // CHUNK_TEXTS

CELL_KEY = ["bucket", "band", "low", "high"]
TILE_KEY = ["first_block", "second_block"]
CANDIDATE_SCHEMA = "first_block long, second_block long, nodes array<long>"
DEGREE_SCHEMA = "id long, variant long, root_id long, root_variant long, linked long"
LINK_SCHEMA = "doc_id long, other_id long, jaccard double"

# Builds output rows from a tile and its similar pairs: earlier indices, later indices and scores.
TileReporter = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 100,000 at the threshold and far lower
    for more similar pairs. A lower threshold needs more bands, or fewer values per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    def schedule(self) -> dict[int, int]:
        """Map the number of signature values compared to the matches needed to keep a pair."""
        return pruning_schedule(
            self.bands * self.band_values, self.threshold, self.tolerance
        )


@dataclass(frozen=True)
class NearDuplicates:
    """The result of ``find_near_duplicates``."""

    corpus: Documents
    rule: SimilarityConfig
    # One row per distinct text that shares an LSH bucket with another. Omits the text column.
    members: DataFrame
    # Cluster root and link count for each text with at least one link, keyed by digest.
    linked_texts: DataFrame

    def classes(self) -> DataFrame:
        """Return all rows with ``class_id`` and ``n_links`` added.

        A cluster is a connected component of linked rows, and ``class_id`` is its smallest doc_id.
        ``n_links`` counts the other rows that are exact or near duplicates of this one.
        """
        class_id = F.nullif(F.coalesce("root.id", "id"), F.lit(MAX_ID))
        n_links = F.coalesce("n_links", F.lit(0))
        return self.corpus.result(self._rows(), class_id=class_id, n_links=n_links)

    def links(self) -> DataFrame:
        """Return each pair of similar, non-identical texts as their first doc_ids and ``jaccard``.

        The pair count is quadratic in cluster size, so pairs are recomputed instead of stored.
        """
        return _verify_candidates(
            self.members, self.corpus.texts, self.rule, _report_links, LINK_SCHEMA
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the corpus, keeping the first document in each cluster."""
        representatives = self._rows().filter(
            F.isnull("root") | (F.col("root") == F.struct(*DOC_KEY))
        )
        has_duplicates = F.coalesce("copies", F.lit(1)) > 1
        deduplicated = representatives.filter(has_duplicates).dropDuplicates(DOC_KEY)
        return self.corpus.result(
            representatives.filter(~has_duplicates).unionByName(deduplicated)
        )

    def _rows(self) -> DataFrame:
        rows = self.corpus.rows.withColumn("digest", _text_digest())
        return Lookup.of_stored(self.linked_texts).join_to(rows, ["digest"])


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> NearDuplicates:
    """Link documents whose texts are identical or whose shingles meet the similarity threshold.

    Tokenisation follows ``words``, so case and punctuation are ignored. A text with too few words
    has one shingle. A text with no words is linked only to identical texts, and null is treated as
    empty. The threshold is inclusive, and duplicate rows are linked. ``class_id`` is null if every
    id in the cluster is null. Long texts are not truncated for signatures or verification. See
    ``documents`` for the handling of other columns and empty inputs.
    """
    corpus = Documents.of(docs)
    texts = corpus.texts.withColumn("digest", _text_digest())
    with temporary_tables(docs.sparkSession) as stage:
        distinct_texts = stage(_distinct_with_signatures(texts, config))
        members = staged(_bucket_members(distinct_texts, config, stage))
        edges = stage(
            _spanning_edges(
                _verify_candidates(
                    members, corpus.texts, config, _report_degrees, DEGREE_SCHEMA
                )
            )
        )
        roots = connected_components(
            edges.select("node", "root").filter("node != root"), stage
        )
        degrees = edges.groupBy("node").agg(F.sum("linked").alias("linked"))
        linked_texts = staged(
            distinct_texts.select(F.struct(*DOC_KEY).alias("node"), "digest", "copies")
            .join(degrees.join(roots, "node", "left"), "node", "left")
            .selectExpr(
                "digest",
                "copies",
                "coalesce(root, node) AS root",
                "copies - 1 + coalesce(linked, 0) AS n_links",
            )
            .filter("n_links > 0")
        )
    return NearDuplicates(corpus, config, members, linked_texts)


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _distinct_with_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with its node id, first document key and signature."""
    shingle_words = config.shingle_words
    num_hashes = config.bands * config.band_values

    @F.arrow_udf("binary")
    def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for sub_batch in iter_text_batches(batch, BYTES_PER_BATCH):
                has_words, signatures = compute_signatures(
                    sub_batch.to_pylist(), shingle_words, num_hashes
                )
                yield to_binary_array(
                    signatures.ravel(), 2 * num_hashes * lengths_to_offsets(has_words)
                ).cast(pa.binary())

    weight = F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_WEIGHT)).alias("weight")
    return (
        texts.select(*DOC_KEY, "digest", weight, signature("text").alias("signature"))
        .groupBy("digest", "variant", "weight", "signature")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_members(
    distinct_texts: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return the texts that share an LSH bucket, with their shared ``buckets`` and ``block``."""
    band_bytes = 2 * config.band_values
    band_slice = F.substr(
        "signature", F.col("band") * band_bytes + 1, F.lit(band_bytes)
    )
    banded = (
        distinct_texts.filter(F.length("signature") > 0)
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1))))
        .select(
            "node", "weight", "band", F.xxhash64("band", band_slice).alias("bucket")
        )
    )
    shared_buckets = stage(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("texts"), F.sum("weight").alias("bytes"))
        .filter("texts > 1")
    )
    # Similar texts usually share their largest bucket by bytes, so blocking on it gives dense tiles.
    largest_bucket = F.array_max("buckets")
    block = F.xxhash64(
        largest_bucket["bucket"],
        _hash_range_index(F.ceil(largest_bucket["bytes"] / BLOCK_BYTES)),
    )
    return (
        Lookup.of_stored(shared_buckets)
        .join_to(banded, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("bytes", "bucket", "band", "texts")).alias(
                "buckets"
            )
        )
        .join(distinct_texts, "node")
        .withColumn("block", block)
    )


def _hash_range_index(parts: Column) -> Column:
    """Map the text hash to one of ``parts`` ranges, so each chunk overlaps only a few blocks."""
    return F.shiftright(F.shiftrightunsigned("variant", 32) * parts, 32)


def _find_candidates(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``nodes`` of the pairs that pass pruning, keyed by their verification tile."""
    num_chunks = F.ceil(F.col("texts") / CHUNK_TEXTS)
    memberships = members.select(
        "node", "variant", "block", "signature", F.inline("buckets")
    )
    num_batches = math.ceil(
        (memberships.agg(F.sum(num_chunks)).first()[0] or 1) / CELL_ROWS_PER_BATCH
    )
    cells = (
        memberships.withColumn("chunk", _hash_range_index(num_chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .withColumns(
            {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
        )
        .select(*CELL_KEY, "chunk", "node", "block", "signature")
    )
    schedule = config.schedule()
    return (
        cells.withColumn("lot", F.pmod(F.xxhash64(*CELL_KEY), num_batches))
        .groupBy("lot")
        .applyInArrow(
            lambda batch: _prune_cells(batch, config, schedule), CANDIDATE_SCHEMA
        )
    )


def _prune_cells(
    rows: pa.Table, config: SimilarityConfig, schedule: dict[int, int]
) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in (*CELL_KEY, "chunk")])
    bucket, band, low, high, chunk, node, block = (
        rows[name].to_numpy() for name in (*CELL_KEY, "chunk", "node", "block")
    )
    signature_bytes = flatten_to_bytes(rows["signature"].combine_chunks())[0]
    signatures = signature_bytes.view(np.uint16).reshape(len(rows), -1)
    band_slices = to_binary_array(
        signature_bytes, np.arange(0, len(signature_bytes) + 1, 2 * config.band_values)
    )
    band_keys = (
        band_slices.dictionary_encode()
        .indices.to_numpy()
        .reshape(len(rows), -1)
        .T.copy()
    )

    # Pair each row with the later rows in its cell; in a two-chunk cell, only across chunks.
    cell_ends, chunk_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (
            group_offsets(bucket, band, low, high, *extra_keys)
            for extra_keys in ([], [chunk])
        )
    )
    right_starts = np.where(low == high, np.arange(len(rows)) + 1, chunk_ends)
    pair_counts = cell_ends - right_starts
    row_block_pairs = []
    blocks, block_idx = np.unique(block, return_inverse=True)
    for batch_slice in batch_slices(pair_counts, PAIRS_AT_ONCE):
        left = np.repeat(np.arange(len(rows))[batch_slice], pair_counts[batch_slice])
        right = ranges(right_starts[batch_slice], pair_counts[batch_slice])
        # Evaluate each pair only in its first matching band.
        for band_idx, keys in enumerate(band_keys):
            keep_mask = (keys[left] != keys[right]) | (band[left] <= band_idx)
            left, right = left[keep_mask], right[keep_mask]
        # For each endpoint of a remaining pair, record only the other endpoint's block.
        endpoints = np.stack(prune_pairs(signatures, left, right, schedule))
        row_block_pairs.append(
            np.unique(endpoints * len(blocks) + block_idx[endpoints[::-1]])
        )

    row_idx, other_block_idx = np.divmod(
        np.unique(np.concatenate(row_block_pairs)), len(blocks)
    )
    first = np.minimum(block[row_idx], blocks[other_block_idx])
    second = np.maximum(block[row_idx], blocks[other_block_idx])
    order = np.lexsort((second, first))
    offsets = group_offsets(first[order], second[order])
    tile_keys = [first[order[offsets[:-1]]], second[order[offsets[:-1]]]]
    return pa.table(
        [*tile_keys, to_list_array(node[row_idx[order]], offsets)],
        names=[*TILE_KEY, "nodes"],
    )


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    reporter: TileReporter,
    schema: str,
) -> DataFrame:
    """Group candidate texts by tile and apply ``reporter`` to each tile's verified pairs."""
    member_lookup = Lookup.of_stored(members.select(*DOC_KEY, "node", "copies"))
    member_texts = member_lookup.join_to(texts, DOC_KEY, "inner").distinct()
    enriched_texts = member_texts.join(
        members.select("node", "block", "signature"), "node"
    )
    nodes = F.explode(F.array_distinct(F.flatten(F.collect_list("nodes")))).alias(
        "node"
    )
    tile_nodes = (
        _find_candidates(members, config)
        .groupBy(*TILE_KEY)
        .agg(nodes)
        .toDF(*TILE_KEY, "node")
    )
    schedule = config.schedule()
    return (
        tile_nodes.join(enriched_texts, "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: reporter(*_find_similar_pairs(tile, config, schedule)), schema
        )
    )


def _find_similar_pairs(
    tile: pa.Table, config: SimilarityConfig, schedule: dict[int, int]
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile sorted by document key, and the similar pairs between its two blocks."""
    tile = tile.sort_by([(name, "ascending") for name in DOC_KEY])
    in_first, in_second = (
        tile["block"].to_numpy() == tile[block_col][0].as_py() for block_col in TILE_KEY
    )
    pair_mask = np.outer(in_first, in_second)
    signatures = flatten_to_bytes(tile["signature"].combine_chunks())[0].view(np.uint16)
    pairs = np.nonzero(np.triu(pair_mask | pair_mask.T, 1))
    earlier, later = prune_pairs(signatures.reshape(len(tile), -1), *pairs, schedule)
    scores = jaccard(tile["text"].to_pylist(), earlier, later, config.shingle_words)
    is_similar = scores >= config.threshold
    return tile, earlier[is_similar], later[is_similar], scores[is_similar]


def _report_links(
    tile: pa.Table, earlier: np.ndarray, later: np.ndarray, scores: np.ndarray
) -> pa.Table:
    ids = tile["id"].to_numpy()
    return pa.table({"doc_id": ids[earlier], "other_id": ids[later], "jaccard": scores})


def _report_degrees(
    tile: pa.Table, earlier: np.ndarray, later: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked text's degree and connected component root within the tile."""
    ids, variants, copies = (tile[name].to_numpy() for name in (*DOC_KEY, "copies"))
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    np.add.at(degrees, earlier, copies[later])
    np.add.at(degrees, later, copies[earlier])
    while (roots[earlier] != roots[later]).any():
        np.minimum.at(roots, later, roots[earlier])
        np.minimum.at(roots, earlier, roots[later])
        roots = roots[roots]

    columns = [ids, variants, ids[roots], variants[roots], degrees]
    return pa.table(
        columns, names=[*DOC_KEY, "root_id", "root_variant", "linked"]
    ).filter(degrees > 0)


def _spanning_edges(degrees: DataFrame) -> DataFrame:
    """Reduce per-tile results to about one edge per text, preserving connected components.

    Each text and all of its per-tile roots are connected to the smallest of those roots.
    """
    edges = degrees.selectExpr(
        "struct(id, variant) AS node",
        "struct(root_id AS id, root_variant AS variant) AS root",
        "linked",
    )
    return (
        edges.selectExpr("*", "min(root) OVER (PARTITION BY node) AS least")
        .selectExpr(
            "stack(2, node, linked, root, 0L) AS (node, linked)", "least AS root"
        )
        .groupBy("node", "root")
        .agg(F.sum("linked").alias("linked"))
    )
