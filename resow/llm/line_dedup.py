"""Near-duplicate line removal using an exact set-similarity join.

This follows PPJoin (Xiao et al., 2008):

1. Each line is represented as its set of words, ordered by ascending frequency.
2. Two similar sets share a token in their short prefixes, so only prefixes are joined.
3. Length, positional and bitmap filters (Sandes et al., 2020) prune most pairs inside the join.
   None of the filters produces false negatives.
4. The remaining candidate pairs are verified against their actual words.

One match is enough to remove a line, so a group of duplicates is never expanded into all pairs.
"""

import math
from fractions import Fraction
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.llm import line_sieve, line_sieve_vectorized
from resow.llm.documents import DOC_KEY, Documents, text_or_empty
from resow.llm.line_sieve import (
    HASH_BITS,
    LEVELS_PER_DOUBLING,
    SET_COLUMNS,
    SKETCH_COLUMNS,
    SimilarityBounds,
    plain,
    explode_postings,
    filter_with_candidates,
)
from resow.scaling.lookup import Lookup
from resow.storage.scratch import Stage, temporary_caches, temporary_tables

THRESHOLD = 0.8
RARITY_BITS = 18
# Tokens in more prefixes than this are hot keys and are excluded from the prefix self-join.
COMMON_COUNT = 1 << 12
# If more lines than this share a token, they are first compared with a few leaders among them.
CROWD = 16
NUM_LEADERS = 4
# Maximum number of lines per token that a single task searches.
CHUNK = 2048


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    rarity_bits: int = RARITY_BITS,
    vectorized: bool = False,
) -> DataFrame:
    """Remove each line whose Jaccard similarity to any earlier line is at least the threshold.

    Returns the rows with their deduplicated ``text``, ``n_lines`` (the original line count) and
    ``removed_lines`` (zero-based line numbers). Lines are split on line feeds. Words are split on
    spaces, tabs and carriage returns, and compared case-insensitively. Earlier lines are preceding
    lines in the same document and all lines of earlier documents, even if removed themselves.

    Lines without words are always kept. A null or empty text has no lines and is returned
    unchanged. Very long texts and lines are not truncated. See ``documents`` for the handling of
    unusual ids, duplicate rows, extra columns and empty tables.

    Word frequencies are counted in ``2**rarity_bits`` hash buckets, and every task receives one
    value per bucket. More buckets order a large vocabulary more accurately, which saves comparisons
    without affecting the result. Only DataFrame operations are used unless ``vectorized`` is set,
    which runs the per-word steps in NumPy and gives the same result with less CPU time.
    """
    backend = line_sieve_vectorized if vectorized else line_sieve
    corpus = Documents.of(docs)
    bounds = SimilarityBounds(Fraction(threshold).limit_denominator(10**6))
    with temporary_tables(docs.sparkSession) as stage:
        lines = _build_sketches(
            corpus.texts, bounds, rarity_bits, vectorized, stage
        ).filter("size > 0")
        sets, exact_duplicates = _split_exact_duplicates(lines, stage)
        candidates = stage(
            _with_lines(
                _find_candidate_sets(sets, backend, bounds, stage), corpus.texts, stage
            )
        )
        duplicate_keys = exact_duplicates.union(
            _find_similar_sets(candidates, bounds, stage)
        ).select("place.*")
        removed = duplicate_keys.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_set("number")).alias("removed")
        )
        rows = corpus.joined(removed).withColumn(
            "lines", F.split(text_or_empty(), "\n")
        )

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return corpus.result(
        rows,
        text=F.when(F.isnull("removed"), F.col("text")).otherwise(deduplicated_text),
        n_lines=F.when(text_or_empty() == "", 0).otherwise(F.size("lines")),
        removed_lines=F.coalesce("removed", F.array()),
    )


def _build_sketches(
    texts: DataFrame,
    bounds: SimilarityBounds,
    bits: int,
    vectorized: bool,
    stage: Stage,
) -> DataFrame:
    """Build a sketch of each line, releasing cached word hashes to free disk space for the joins."""
    if vectorized:
        return stage(line_sieve_vectorized.sketched_lines(texts, bounds, bits))
    with temporary_caches() as cache:
        return stage(line_sieve.sketch_lines(texts, bounds, bits, cache))


def _split_exact_duplicates(
    lines: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the first line for each distinct word set, and the ``place`` of later duplicates."""
    duplicate_groups = (
        lines.groupBy(*SET_COLUMNS)
        .agg(F.min("place").alias("first"), F.count("*").alias("lines"))
        .filter("lines > 1")
    )
    with_first = Lookup.of_stored(stage(duplicate_groups.drop("lines"))).join_to(
        lines, SET_COLUMNS
    )
    sets = with_first.filter("first IS NULL OR place = first").drop("first")
    return sets, with_first.filter("place > first").select("place")


def _find_candidate_sets(
    sets: DataFrame, backend: ModuleType, bounds: SimilarityBounds, stage: Stage
) -> DataFrame:
    """Return sets that have a candidate match or a hot prefix token excluded from the self-join.

    A high bucket count does not imply that the bucket's words are hot, and in a large corpus every
    bucket has a high count. Tokens in such buckets are therefore counted individually, over the
    prefixes only.
    """
    min_common_token = (
        math.floor(LEVELS_PER_DOUBLING * math.log2(COMMON_COUNT)) << HASH_BITS
    )
    postings = explode_postings(
        sets.filter(F.col("last_token") >= min_common_token), "set_hash"
    )
    common_postings = stage(postings.filter(F.col("token") >= min_common_token))
    token_counts = common_postings.groupBy("token").count()
    hot_tokens = Lookup.of_stored(
        stage(token_counts.filter(F.col("count") > COMMON_COUNT).select("token"))
    )
    candidate_hashes = (
        backend.paired_sets(sets, bounds, min_common_token)
        .union(
            filter_with_candidates(
                hot_tokens.join_to(common_postings, ["token"], "left_anti"), bounds
            )
        )
        .union(
            hot_tokens.join_to(common_postings, ["token"], "left_semi").select(
                "set_hash"
            )
        )
    )
    candidates = Lookup.of_stored(stage(candidate_hashes.distinct())).join_to(
        sets, ["set_hash"], "left_semi"
    )
    return stage(
        candidates.select("place", "prefix", "last_token", *SKETCH_COLUMNS).distinct()
    )


def _with_lines(sets: DataFrame, texts: DataFrame, stage: Stage) -> DataFrame:
    """Add each set's ``line`` text. The explode makes Spark split once per text, not per line."""
    line_numbers = F.collect_list("place.number").alias("numbers")
    line_lookup = Lookup.of_stored(
        stage(sets.groupBy("place.id", "place.variant").agg(line_numbers))
    )
    extract_line_sql = (
        "number -> struct(struct(id, variant, number) AS place, lines[number] AS line)"
    )
    lines = (
        line_lookup.join_to(texts, DOC_KEY, "inner")
        .withColumn("lines", F.explode(F.array(F.split("text", "\n"))))
        .selectExpr(f"inline(transform(numbers, {extract_line_sql}))")
    )
    return sets.join(lines.dropDuplicates(["place"]), "place")


def _find_similar_sets(
    candidates: DataFrame, bounds: SimilarityBounds, stage: Stage
) -> DataFrame:
    """Return the ``place`` of each set that is similar to an earlier one."""
    postings = explode_postings(candidates, "place", "last_token")
    frequent_tokens = stage(
        postings.groupBy("token")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > CROWD)
    )
    leader_matches = stage(
        _verify_pairs(
            _leader_pairs(postings, frequent_tokens, bounds, stage), candidates, bounds
        )
    )
    other_matches = _verify_pairs(
        _unresolved_pairs(postings, leader_matches, frequent_tokens, bounds),
        candidates,
        bounds,
    )
    return leader_matches.union(other_matches)


def _leader_pairs(
    postings: DataFrame,
    frequent_tokens: DataFrame,
    bounds: SimilarityBounds,
    stage: Stage,
) -> DataFrame:
    """Pair sets with per-token leaders, resolving most of a large near-duplicate group in linear time."""
    leaders = stage(
        Lookup.of_stored(frequent_tokens)
        .join_to(postings, ["token"], "left_semi")
        .groupBy("token", F.pmod(F.xxhash64("place"), NUM_LEADERS))
        .agg(F.min(F.struct("place", "position", *SKETCH_COLUMNS)).alias("leader"))
        .groupBy("token")
        .agg(F.collect_list("leader").alias("leaders"))
    )
    return (
        Lookup.of_stored(leaders)
        .join_to(postings, ["token"], "inner")
        .select(F.struct(*postings.columns).alias("x"), F.explode("leaders").alias("y"))
        .filter(F.expr("y.place < x.place") & bounds.by_position() & bounds.by_sketch())
        .selectExpr("x.place AS later", "y.place AS earlier")
        .distinct()
    )


def _unresolved_pairs(
    postings: DataFrame,
    resolved: DataFrame,
    frequent_tokens: DataFrame,
    bounds: SimilarityBounds,
) -> DataFrame:
    """Return all candidate pairs for unresolved sets. Skewed tokens are salted into chunks."""
    chunk_counts = frequent_tokens.filter(F.col("n") > CHUNK).select(
        "token", F.ceil(F.col("n") / CHUNK).alias("n")
    )
    with_chunk_counts = (
        Lookup.of_stored(chunk_counts).join_to(postings, ["token"]).fillna(1, "n")
    )
    index_side = with_chunk_counts.withColumn("chunk", F.pmod(F.xxhash64("place"), "n"))
    probe_side = with_chunk_counts.join(resolved, "place", "left_anti").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    )
    keys_match = F.expr("x.token = y.token AND x.chunk = y.chunk")
    # Upper bound on the overlap before and after a shared token, valid at any position.
    max_overlap = "least(x.position, y.position) + least(x.size - x.position, y.size - y.position)"
    is_candidate = (
        bounds.by_sketch() & bounds.suffices(max_overlap) & F.expr("y.place < x.place")
    )
    pair_columns = [
        F.expr(f"struct({s}.place, {s}.size, {s}.last_token)").alias(s) for s in "xy"
    ]
    # For the prefix that ends first, every token shared with the other set has been counted.
    first_ending_set_size = F.expr("if(x.last_token < y.last_token, x.size, y.size)")
    return (
        probe_side.alias("x")
        .join(index_side.alias("y").hint("merge"), keys_match & is_candidate)
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("shared"))
        .withColumn(
            "unseen",
            first_ending_set_size - bounds.prefix_length(first_ending_set_size),
        )
        .filter(bounds.suffices("shared + unseen"))
        .selectExpr("x.place AS later", "y.place AS earlier")
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, bounds: SimilarityBounds
) -> DataFrame:
    """Return the ``place`` of the later set in each pair whose exact similarity meets the threshold.

    Leaders appear in many pairs, which skews the join; Spark splits the skewed partitions.
    """
    for side, join_key in (("x", "later"), ("y", "earlier")):
        pairs = pairs.join(
            candidates.selectExpr(f"place AS {join_key}", f"line AS {side}"), join_key
        )
    words = {
        s: F.array_remove(F.array_distinct(F.split(plain(F.col(s)), " ")), "")
        for s in "xy"
    }
    sizes = [F.struct(F.size(side).alias("size")).alias(side) for side in "xy"]
    return (
        pairs.withColumns(words)
        .select("later", F.size(F.array_intersect("x", "y")).alias("shared"), *sizes)
        .groupBy(F.col("later").alias("place"))
        .agg(F.bool_or(bounds.suffices("shared")).alias("similar"))
        .filter("similar")
        .select("place")
    )
