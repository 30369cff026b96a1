"""Fuzzy matching of strings to their nearest reference strings by Levenshtein distance.

Near matches are found with an equi-join. To allow k edits, each reference string is split into
k + 1 segments, so at least one segment is unchanged and shifted by at most k positions. Only
strings without a near match fall back to a wider search. Each is compared with one reference string
per length to get an upper bound on the distance, then with all whose length is within that bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import aliased_columns
from resow.scaling.lookup import Lookup
from resow.storage.scratch import materialize

TEXT_KEY = ["kind", "text"]


def find_nearest_matches(
    texts: DataFrame, reference_texts: DataFrame, near_threshold: int = 2
) -> DataFrame:
    """Pair each ``text`` with every ``match`` of the same ``kind`` at the minimum ``distance``.

    Distance is measured in code points. Both inputs need non-null ``kind`` and ``text`` columns.
    Texts whose kind has no reference strings are omitted. ``near_threshold`` only affects
    performance: the result is exact at any distance.
    """
    texts = materialize(texts.select(*TEXT_KEY).distinct())
    candidates = materialize(
        reference_texts.selectExpr(
            "kind", "text AS match", "length(text) AS match_length"
        ).distinct()
    )
    near_matches = materialize(
        _filter_min_distance(
            _find_pairs_within_distance(texts, candidates, near_threshold)
        )
    )
    return near_matches.unionByName(
        _filter_min_distance(
            _find_distant_candidates(
                texts.join(near_matches, TEXT_KEY, "left_anti"), candidates
            )
        )
    )


def _find_pairs_within_distance(
    texts: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return all pairs within ``max_edits`` edits. The result may contain duplicates."""
    part_expr = f"explode(sequence(0, {max_edits})) AS part"
    start = f"int(part * match_length DIV {max_edits + 1})"
    length = f"int((part + 1) * match_length DIV {max_edits + 1}) - {start}"
    segments = candidates.selectExpr("*", part_expr).select(
        "*", *aliased_columns(segment=f"substring(match, {start} + 1, {length})")
    )
    # Some unchanged segment has at most ``part`` edits before it and ``max_edits - part`` after it.
    length_diff = "(length(text) - match_length)"
    edits_after = f"({max_edits} - part)"
    shifts = f"sequence(greatest(-part, {length_diff} - {edits_after}), least(part, {length_diff} + {edits_after}))"
    shifted_segments = (
        f"transform({shifts}, shift -> substring(text, {start} + shift + 1, {length}))"
    )
    candidate_lengths = (
        f"sequence(greatest(length(text) - {max_edits}, 0), length(text) + {max_edits})"
    )
    probes = (
        texts.selectExpr("*", f"explode({candidate_lengths}) AS match_length")
        .selectExpr("*", part_expr)
        .selectExpr("*", f"explode(array_distinct({shifted_segments})) AS segment")
    )
    join_keys = ["kind", "match_length", "part", "segment"]
    return _within(
        Lookup.of(segments).join_to(probes, join_keys, "inner"), str(max_edits)
    )


def _find_distant_candidates(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return candidate pairs guaranteed to include each text's nearest matches."""
    examples = (
        candidates.groupBy("kind", "match_length")
        .agg(*aliased_columns(example="min(match)"))
        .groupBy("kind")
        .agg(*aliased_columns(examples="collect_list(example)"))
    )
    upper_bound = (
        "array_min(transform(examples, example -> levenshtein(text, example)))"
    )
    candidate_lengths = "filter(transform(examples, e -> length(e)), n -> abs(n - length(text)) <= bound)"
    probes = (
        Lookup.of(examples)
        .join_to(texts, ["kind"], "inner")
        .select("*", *aliased_columns(bound=upper_bound))
        .selectExpr(*TEXT_KEY, "bound", f"explode({candidate_lengths}) AS match_length")
    )
    pairs = Lookup.of_stored(candidates).join_to(
        probes, ["kind", "match_length"], "inner"
    )
    return _within(pairs, "bound")


def _within(pairs: DataFrame, bound: str) -> DataFrame:
    scored_pairs = pairs.withColumn("distance", F.levenshtein("text", "match"))
    return scored_pairs.filter(f"distance <= {bound}").select(
        *TEXT_KEY, "match", "distance"
    )


def _filter_min_distance(pairs: DataFrame) -> DataFrame:
    """Keep the pairs at each text's minimum distance, using an aggregation to avoid a sort."""
    min_distances = Lookup.of(
        pairs.groupBy(*TEXT_KEY).agg(*aliased_columns(distance="min(distance)"))
    )
    nearest_pairs = min_distances.join_to(pairs, [*TEXT_KEY, "distance"], "left_semi")
    return nearest_pairs.select(*TEXT_KEY, "match", "distance").distinct()
