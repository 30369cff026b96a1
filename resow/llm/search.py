"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is a term whose postings are the candidates' weights in that dimension. Candidates
are partitioned into shards and queries into blocks. Each task searches one shard for one block, and
the top hits from all shards are merged. Neither side is broadcast, and both are partitioned by a
hash that includes the id, so many identical vectors do not cause skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resow.llm.arrays import group_offsets, list_lengths, ranges

SHARD_ROWS = 1 << 15
# Each shard is replicated per query block, so blocks are large and are searched in batches.
BLOCK_ROWS = 1 << 16
QUERIES_PER_BATCH = 1 << 10
# A shard is scanned in windows of candidates, and the pruning thresholds are raised after each.
FIRST_WINDOW, WIDEST_WINDOW = 32, 512
INT64_INFO = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``weights``, quantizing each ``embedding`` as ``floor(scale * x)``.

    Rows are dropped if the vector is null or has a null, infinite or NaN component.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    weights = F.transform(vector, lambda x: F.floor(scale * x))
    return embeddings.filter(is_finite).select("vec_id", weights.alias("weights"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``weights``; other columns are ignored. Ties go to the smaller
    id, and a query never matches its own id. With fewer than ``k`` candidates, all are returned.

    Rows with a null id or null weights are dropped, and both inputs are deduplicated. Different
    queries with the same id share one ranking. Short or empty vectors are zero-padded. Scores are
    clamped to the int64 range. The result is empty if either input is empty.
    """
    queries = _select_vectors(queries)
    candidates = _select_vectors(candidates)
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    query_blocks = queries.distinct().withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    candidate_shards = candidates.distinct().withColumn(
        "shard", _hash_partition_id(num_shards)
    )

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by("vec_id")
        starts = range(0, max(len(block), 1), QUERIES_PER_BATCH)
        batches = (block.slice(start, QUERIES_PER_BATCH) for start in starts)
        return pa.concat_tables(
            _search_shard(batch, sorted_shard, k) for batch in batches
        )

    hits = (
        query_blocks.withColumn("shard", _explode_partition_ids(num_shards))
        .groupBy("block", "shard")
        .cogroup(
            candidate_shards.withColumn(
                "block", _explode_partition_ids(num_blocks)
            ).groupBy("block", "shard")
        )
        .applyInArrow(search_cogroup, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def find_pairs_above_threshold(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair above its query's threshold.

    ``queries`` has one row per query and ``postings`` has one row per term.
    """
    bounds = np.maximum(
        queries * postings.max(axis=1), queries * postings.min(axis=1)
    ).clip(0)
    terms = np.argsort(bounds, axis=1)
    # cum_bounds[q, n] is the maximum score contribution of query q's n lowest-impact terms.
    cum_bounds = np.insert(np.take_along_axis(bounds, terms, 1), 0, 0, axis=1).cumsum(
        axis=1
    )
    query_rows = np.arange(len(queries))
    num_unscored = (cum_bounds[:, 1:] <= thresholds[:, None]).sum(axis=1)

    # Traverse postings only for essential terms: all but the ``num_unscored`` lowest-impact ones.
    partial_scores = np.zeros((len(queries), postings.shape[1]), queries.dtype)
    for scores, weights, sorted_terms, cutoff in zip(
        partial_scores, queries, terms, num_unscored, strict=True
    ):
        essential = sorted_terms[cutoff:]
        scores[:] = weights[essential] @ postings.take(essential, axis=0)
    query_idx, candidate_idx = np.nonzero(
        partial_scores > (thresholds - cum_bounds[query_rows, num_unscored])[:, None]
    )
    score = partial_scores[query_idx, candidate_idx]

    # Probe non-essential terms, highest impact first, for pairs that can still beat the threshold.
    while len(query_idx) and num_unscored.any():
        term = terms[query_rows, num_unscored - 1]
        probed_pairs = np.flatnonzero(num_unscored[query_idx])
        probed_queries = query_idx[probed_pairs]
        num_unscored = np.maximum(num_unscored - 1, 0)
        offsets = (term * postings.shape[1])[probed_queries] + candidate_idx[
            probed_pairs
        ]
        score[probed_pairs] += queries[query_rows, term][
            probed_queries
        ] * postings.take(offsets)
        unpruned = np.flatnonzero(
            score > (thresholds - cum_bounds[query_rows, num_unscored])[query_idx]
        )
        query_idx = query_idx[unpruned]
        candidate_idx = candidate_idx[unpruned]
        score = score[unpruned]
    return query_idx, candidate_idx, score


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Find each query's top ``k`` hits. ``shard`` must be sorted by id so smaller ids win ties."""
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _to_matrices(block["weights"], shard["weights"])
    thresholds = np.full(len(queries), -math.inf, dtype=queries.dtype)
    top_hits = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.dtype),
    ]
    start = 0
    while start < len(candidate_ids):
        end = start + min(max(start, FIRST_WINDOW), WIDEST_WINDOW)
        postings = np.ascontiguousarray(candidates[start:end].T)
        query_idx, candidate_idx, score = find_pairs_above_threshold(
            queries, postings, thresholds
        )
        hit_ids = candidate_ids[start + candidate_idx]
        not_self_match = hit_ids != query_ids[query_idx]
        query_idx, hit_ids, score = (
            np.concatenate([old, new[not_self_match]])
            for old, new in zip(top_hits, (query_idx, hit_ids, score), strict=True)
        )
        order = np.lexsort((hit_ids, -score, query_idx))
        offsets = group_offsets(query_idx[order])
        kth_idx = order[offsets[:-1][np.diff(offsets) >= k] + k - 1]
        thresholds[query_idx[kth_idx]] = score[kth_idx]
        top_idx = order[ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
        top_hits, start = [query_idx[top_idx], hit_ids[top_idx], score[top_idx]], end
    scores = top_hits[2].clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64)
    return pa.table(
        {"query_id": query_ids[top_hits[0]], "vec_id": top_hits[1], "score": scores}
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build equal-width matrices, using float64 if all sums are exact and Python ints otherwise."""
    width = max(list_lengths(column).max(initial=1) for column in columns)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column in zip(matrices, columns, strict=True):
        mask = np.arange(width) < list_lengths(column)[:, None]
        matrix[mask] = column.combine_chunks().flatten().fill_null(0).to_numpy()
    max_abs = max(max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in matrices)
    dtype = np.float64 if 2 * max_abs**2 * int(width) < 1 << 53 else object
    return [matrix.astype(dtype) for matrix in matrices]


def _select_vectors(df: DataFrame) -> DataFrame:
    cast_columns = F.col("vec_id").cast("long"), F.col("weights").cast("array<long>")
    return df.select(
        cast_columns[0].alias("vec_id"), cast_columns[1].alias("weights")
    ).dropna()


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "weights"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
