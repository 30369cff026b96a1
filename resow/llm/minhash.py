"""Word shingling, MinHash signatures, and signature-based Bayesian pruning of candidate pairs."""

import math
from collections.abc import Sequence

import numpy as np

from resow.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    batch_slices,
    ranges,
    mix64,
)
from resow.llm.words import TokenizedTexts

# Number of signature values compared between posterior probability checks.
STEP = 16
BITSET_WORDS_PER_BATCH = 1 << 19


def compute_signatures(
    texts: Sequence[str], shingle_size: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of texts with words and, for each, the low 16 bits of its MinHash values."""
    words = TokenizedTexts(texts)
    columns, counts = _shingles(words, words.hashes()[0], shingle_size)
    hashes = np.zeros(counts.sum(), np.uint64)
    for column in columns:
        hashes = hashes * GOLDEN_GAMMA + column
    hashes = mix64(hashes).astype(np.uint32)

    starts = lengths_to_offsets(counts[counts > 0])[:-1]
    signatures = np.empty((len(starts), num_hashes), np.uint16)
    permuted = np.empty_like(hashes)
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for position, multiplier in enumerate(multipliers):
        np.multiply(hashes, multiplier, out=permuted)
        signatures[:, position] = np.minimum.reduceat(permuted, starts)
    return counts > 0, signatures


def posterior(num_matches: int, num_compared: int, threshold: float) -> float:
    """Return the probability that a pair's similarity meets the threshold, given a uniform prior.

    This is the upper tail of a beta distribution, computed as the equivalent binomial lower tail.
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


def pruning_schedule(
    num_hashes: int, threshold: float, tolerance: float
) -> dict[int, int]:
    """Map the number of values compared to the minimum number of matches needed to keep a pair."""
    return {
        num_compared: next(
            (
                n
                for n in range(num_compared)
                if posterior(n, num_compared, threshold) >= tolerance
            ),
            num_compared,
        )
        for num_compared in (*range(STEP, num_hashes, STEP), num_hashes)
    }


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    schedule: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of ``signatures`` rows that pass the schedule, pruning unlikely ones early."""
    match_counts = np.zeros(len(left), np.int64)
    offset = 0
    for num_compared, min_matches in schedule.items():
        chunk = signatures[:, offset:num_compared]
        match_counts += np.count_nonzero(chunk[left] == chunk[right], axis=1)
        keep_mask = match_counts >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        match_counts = match_counts[keep_mask]
        offset = num_compared
    return left, right


def jaccard(
    texts: Sequence[str], left: np.ndarray, right: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute exact Jaccard similarity for pairs of texts with words, comparing shingles, not hashes."""
    words = TokenizedTexts(texts)
    columns, counts = _shingles(words, words.numbers(), shingle_size)
    shingle_matrix = np.column_stack(columns)
    offsets = shingle_matrix.strides[0] * np.arange(len(shingle_matrix) + 1)
    shingle_ids = (
        to_binary_array(shingle_matrix, offsets).dictionary_encode().indices.to_numpy()
    )
    packed_keys = np.sort(np.repeat(np.arange(len(texts)), counts) << 32 | shingle_ids)
    text_ids, shingle_ids = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) != 0], 1 << 32
    )
    sizes = np.bincount(text_ids, minlength=len(texts))

    # Encode each text as a bitset over the shingles that occur in more than one text.
    is_shared = np.bincount(shingle_ids) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    bits = np.cumsum(is_shared)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        text_ids * bitsets.shape[1] + bits // 64,
        1 << (bits % 64).astype(np.uint64),
    )
    overlap = np.empty(len(left), np.int64)
    for batch in batch_slices(
        np.full(len(left), bitsets.shape[1]), BITSET_WORDS_PER_BATCH
    ):
        overlap[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return overlap / (sizes[left] + sizes[right] - overlap)


def _shingles(
    words: TokenizedTexts, values: np.ndarray, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return an array of word values for each shingle position, and the shingle count per text.

    A text with fewer than ``shingle_size`` words produces a single zero-padded shingle.
    """
    word_counts = np.diff(words.bounds)
    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = ranges(words.bounds[:-1], counts)
    lengths = np.repeat(word_counts, counts)
    return [
        values.take(starts + n, mode="clip") * (n < lengths)
        for n in range(shingle_size)
    ], counts
