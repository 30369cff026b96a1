"""Incremental text fingerprints that support adding and removing paragraphs.

Each paragraph is hashed to a vector of 128 signed 16-bit integers, and a fingerprint is the sum of
those vectors modulo 2**32: the lattice hash of Bellare and Micciancio (1997). Texts with the same
multiset of paragraphs have the same fingerprint, regardless of order. After an edit, only the
changed paragraphs need to be hashed. The fingerprint is not cryptographically secure.

A paragraph is a non-empty line. All operations are column expressions and require no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_LANES = 128
VALUE_BITS = 16
HEX_DIGITS_PER_LANE = 8


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column, replacing any existing column of that name.

    Rows are processed independently, so ids, duplicate rows and other columns have no effect.
    Long texts are not truncated.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Compute a fingerprint as an array of integer lanes, all 0 for null or empty text."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_digest(acc: Column, digest: Column) -> Column:
        return F.transform(
            acc,
            lambda total, lane: total
            + F.shiftright(F.xxhash64(lane, digest), 64 - VALUE_BITS),
        )

    zeros = F.array_repeat(F.lit(0).cast("long"), NUM_LANES)
    return F.transform(F.aggregate(digests, zeros, add_digest), _wrap_to_int32)


def add_paragraphs(lanes: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return combine_fingerprints(lanes, fingerprint(text))


def remove_paragraphs(lanes: Column, text: Column) -> Column:
    """Return the fingerprint after removing the paragraphs of ``text``."""
    return F.zip_with(
        lanes, fingerprint(text), lambda a, b: _wrap_to_int32(a.cast("long") - b)
    )


def combine_fingerprints(first: Column, second: Column) -> Column:
    """Add two fingerprints to get the fingerprint of both texts' paragraphs combined."""
    return F.zip_with(first, second, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate the fraction of paragraphs that two texts share, from 0 to 1.

    Equal fingerprints score exactly 1. The vectors of different paragraphs are nearly
    orthogonal, so the Tanimoto coefficient of two sums is within about 0.1 of the Jaccard
    similarity of their paragraphs. Lanes do not overflow unless a paragraph is
    repeated more than 65,000 times.
    """

    def sum_over_lanes(term_fn) -> Column:
        terms = F.zip_with(
            first, second, lambda a, b: term_fn(a.cast("double"), b.cast("double"))
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, value: acc + value)

    dot_product = F.greatest(sum_over_lanes(lambda a, b: a * b), F.lit(0.0))
    squared_distance = sum_over_lanes(lambda a, b: (a - b) * (a - b))
    return F.when(first == second, 1.0).otherwise(
        dot_product / (dot_product + squared_distance)
    )


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = F.transform(lanes, lambda lane: F.hex(F.pmod(lane.cast("long"), 1 << 32)))
    return F.lower(
        F.array_join(
            F.transform(digits, lambda d: F.lpad(d, HEX_DIGITS_PER_LANE, "0")), ""
        )
    )


def from_hex(hex_string: Column) -> Column:
    """Decode a hex string into a fingerprint."""
    digits = F.regexp_extract_all(hex_string, F.lit(f".{{{HEX_DIGITS_PER_LANE}}}"), 0)
    return F.transform(
        digits, lambda lane: _wrap_to_int32(F.conv(lane, 16, 10).cast("long"))
    )


def _wrap_to_int32(value: Column) -> Column:
    """Wrap a long to a signed 32-bit integer (modulo 2**32)."""
    return F.shiftright(F.shiftleft(value, 32), 32).cast("int")
