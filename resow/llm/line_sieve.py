"""Word-level stages of line deduplication, implemented with DataFrame operations only.

These stages compute a sketch for each line and filter out lines with no near-duplicate candidates.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import array_sql
from resow.llm.documents import DOC_KEY
from resow.storage.scratch import Stage

# A token stores a word's hash in the low bits and its log-scaled frequency in the next 8 bits.
HASH_BITS = 55
LEVELS_PER_DOUBLING = 2

LINE_KEY = [*DOC_KEY, "number"]
SKETCH_COLUMNS = ["size", "low_bits", "high_bits"]
# Composite key that identifies a token set.
SET_COLUMNS = ["set_hash", "last_token", *SKETCH_COLUMNS]


@dataclass(frozen=True)
class SimilarityBounds:
    """Necessary conditions for Jaccard similarity between token sets aliased ``x`` and ``y``."""

    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length: the maximum number of tokens a similar set can lack, plus 1."""
        numerator, denominator = (1 - self.threshold).as_integer_ratio()
        return F.floor(size.cast("long") * numerator / denominator).cast("int") + 1

    def is_enough[Numbers](self, overlap: Numbers, total_size: Numbers) -> Numbers:
        """Check whether two sets' overlap meets the Jaccard threshold, using exact arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def suffices(self, overlap_sql: str) -> Column:
        """Check whether the overlap computed by a SQL expression meets the threshold."""
        return self.is_enough(
            F.expr(f"bigint({overlap_sql})"), F.expr("bigint(x.size) + y.size")
        )

    def by_sketch(self) -> Column:
        """Combine the length and bitmap filters. Each unshared token flips one bitmap bit."""
        hamming_sql = (
            "bit_count(x.low_bits ^ y.low_bits) + bit_count(x.high_bits ^ y.high_bits)"
        )
        length_filter = self.suffices("least(x.size, y.size)")
        return length_filter & self.suffices(
            f"shiftright(x.size + y.size - ({hamming_sql}), 1)"
        )

    def by_position(self) -> Column:
        """Return the positional filter, which similar sets pass at their first shared token."""
        return self.suffices("least(x.size - x.position, y.size - y.position)")


def plain(text: Column) -> Column:
    """Lowercase text and convert tabs and CRs to spaces, since a single delimiter splits faster."""
    for separator in "\t\r":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.lower(text)


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each line's ``LINE_KEY`` and the ``hashes`` of its distinct words."""
    lines = documents.select(
        *DOC_KEY, F.posexplode(F.split(plain(F.col("text")), "\n"))
    )
    hashes = F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    distinct_hashes = F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))
    return lines.toDF(*LINE_KEY, "line").select(
        *LINE_KEY, distinct_hashes.alias("hashes")
    )


def _rarity_masks(lines: DataFrame, bits: int) -> Column:
    """Build the XOR masks that convert word hashes to tokens, indexed by each hash's top bits."""
    word_hash = F.explode("hashes").alias("word")
    slot = F.shiftrightunsigned("word", 64 - bits).alias("slot")
    slots = (
        lines.select(word_hash).select(slot).union(lines.sparkSession.range(1 << bits))
    )
    level = F.floor(LEVELS_PER_DOUBLING * F.log2("count"))
    top_bits = F.shiftrightunsigned(F.shiftleft("slot", 64 - bits), HASH_BITS)
    entries = F.sort_array(
        F.collect_list(F.shiftleft("slot", 32) + level.bitwiseXOR(top_bits))
    )
    masks = F.transform(entries, lambda entry: F.shiftleft(entry, HASH_BITS))
    return slots.groupBy("slot").count().agg(masks).scalar()


def sketch_lines(
    documents: DataFrame,
    bounds: SimilarityBounds,
    bits: int,
    materialize: Stage = lambda df: df,
) -> DataFrame:
    """Compute the line key, token set key, sketch and prefix for each line.

    Word hashes are read twice, for counting and sorting; ``materialize`` can persist them.
    Spark interprets higher-order array functions, so per-word expressions are kept minimal.
    ``masks`` must be referenced only once, or Spark copies the whole array into every row.
    """

    def hash_to_token(word_hash: Column) -> Column:
        mask = F.col("masks")[F.shiftrightunsigned(word_hash, 64 - bits)]
        return word_hash.bitwiseXOR(F.coalesce(mask, F.lit(0)))

    def build_bitmap(half: int) -> Column:
        masks = array_sql(
            f"shiftleft({int(bit // 64 == half)}L, {bit % 64})" for bit in range(128)
        )
        return F.expr(
            f"aggregate(tokens, 0L, (bits, token) -> bits ^ {masks}[token & 127])"
        )

    lines = materialize(_hash_lines(documents))
    sorted_tokens = F.sort_array(F.transform("hashes", hash_to_token))
    prefix_length = bounds.prefix_length(F.size("tokens"))
    return (
        lines.withColumn("masks", _rarity_masks(lines, bits))
        .select(F.struct(*LINE_KEY).alias("place"), sorted_tokens.alias("tokens"))
        .select(
            "place",
            F.xxhash64("tokens").alias("set_hash"),
            F.get("tokens", prefix_length - 1).alias("last_token"),
            F.size("tokens").alias("size"),
            build_bitmap(0).alias("low_bits"),
            build_bitmap(1).alias("high_bits"),
            F.slice("tokens", 1, prefix_length).alias("prefix"),
        )
    )


def explode_postings(sets: DataFrame, *columns: str) -> DataFrame:
    return sets.select(
        *columns, *SKETCH_COLUMNS, F.posexplode("prefix").alias("position", "token")
    )


def paired_sets(
    sets: DataFrame, bounds: SimilarityBounds, min_frequent_token: int
) -> DataFrame:
    """Return the ``set_hash`` of each set that has a candidate match on an infrequent token."""
    postings = explode_postings(sets, "set_hash")
    return filter_with_candidates(
        postings.filter(F.col("token") < min_frequent_token), bounds
    )


def filter_with_candidates(postings: DataFrame, bounds: SimilarityBounds) -> DataFrame:
    """Return ``set_hash`` for postings with a candidate. The semi join stops at the first match."""
    shares_token = F.expr("x.token = y.token AND x.set_hash != y.set_hash")
    condition = bounds.by_position() & bounds.by_sketch() & shares_token
    matched = postings.alias("x").join(
        postings.alias("y").hint("merge"), condition, "left_semi"
    )
    return matched.select("set_hash")
