"""Semi-joins and anti-joins against a key set with minimal shuffling.

A small set is broadcast. A larger one needs a shuffle join, but its Bloom filter is about 30 times
smaller and can still be broadcast. The filter identifies nearly all non-matching rows map-side,
before the shuffle. The result is exact either way.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import aliased_columns
from resow.scaling.hot_keys import HotKeys
from resow.scaling.lookup import Lookup, get_broadcast_threshold
from resow.storage.scratch import materialize

# Gives a false positive rate of about 0.5%.
BITS_PER_KEY = 16
PAGE_WORDS = 512
# Size of one page in a broadcast table.
PAGE_BYTES = 8 * PAGE_WORDS + 256


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. Each key sets bits in one 64-bit word, so a probe is one lookup."""

    key: Sequence[str]
    # One row per ``bloom_page``, holding its ``bloom_words`` array.
    pages: DataFrame
    # SQL expressions for a key's word index and its bitmask within that word.
    word: str
    mask: str

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int) -> "BloomFilter | None":
        """Build a filter from distinct keys, or return None if they would saturate ``max_bytes``."""
        num_keys = max(keys.count(), 1)
        target_pages = math.ceil(num_keys * BITS_PER_KEY / 64 / PAGE_WORDS)
        num_words = PAGE_WORDS * min(target_pages, max_bytes // PAGE_BYTES)
        if 64 * num_words < num_keys:
            return None
        key_hash = f"xxhash64({', '.join(keys.columns)})"
        word_index = f"pmod({key_hash}, {num_words}L)"
        hash_indices = range(min(math.ceil(64 * num_words / num_keys / 2), 6))
        bit_positions = (
            f"int(shiftright(xxhash64({key_hash}), {6 * n}) & 63)" for n in hash_indices
        )
        mask = f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"

        zero_words = keys.sparkSession.range(num_words).selectExpr("id", "0L")
        pages = (
            keys.select(*aliased_columns(word=word_index, mask=mask))
            .union(zero_words)
            .groupBy("word")
            .agg(*aliased_columns(bits="bit_or(mask)"))
            .groupBy(*aliased_columns(bloom_page=f"word DIV {PAGE_WORDS}"))
            .agg(
                *aliased_columns(
                    bloom_words="sort_array(collect_list(struct(word, bits))).bits"
                )
            )
        )
        return cls(keys.columns, materialize(pages), word_index, mask)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the set: all true matches plus a few false positives."""
        return self._tested(df, "left_semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return rows that the filter rejects, whose key is definitely not in the set."""
        return self._tested(df, "left_anti")

    def _tested(self, df: DataFrame, how: str) -> DataFrame:
        masked_bits = f"bloom_words[int({self.word} % {PAGE_WORDS})] & {self.mask}"
        join_condition = f"bloom_page = {self.word} DIV {PAGE_WORDS} AND ({masked_bits}) = {self.mask}"
        return df.join(F.broadcast(self.pages), F.expr(join_condition), how)


@dataclass(frozen=True)
class KeySet:
    """A set of distinct keys for filtering DataFrames, whose key column types must match."""

    keys: Lookup
    # None if the keys can be broadcast directly, or if even their Bloom filter would be too large.
    sieve: BloomFilter | None

    @classmethod
    def of(cls, df: DataFrame, *key_cols: str) -> "KeySet":
        """Eagerly materialize the distinct keys and estimate their size."""
        keys = Lookup.of(df.select(*key_cols).distinct())
        threshold = get_broadcast_threshold(df.sparkSession)
        return cls(
            keys, None if keys.is_small else BloomFilter.of(keys.table, threshold)
        )

    def keep(self, df: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Return rows whose key is in the set. Null keys never match."""
        candidates = self.sieve.possible(self._checked(df)) if self.sieve else df
        return self.keys.join_to(candidates, self.keys.table.columns, "left_semi", hot)

    def drop(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set."""
        if not self.sieve:
            return self.keys.join_to(df, self.keys.table.columns, "left_anti")
        candidates = self.sieve.possible(self._checked(df))
        false_positives = self.keys.join_to(candidates, self.sieve.key, "left_anti")
        return false_positives.unionByName(self.sieve.impossible(df))

    def _checked(self, df: DataFrame) -> DataFrame:
        # Key types must match because equal values of different types hash differently.
        if not set(self.keys.table.dtypes) <= set(df.dtypes):
            raise TypeError(f"the rows need the key columns {self.keys.table.dtypes}")
        return df
