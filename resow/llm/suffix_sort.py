"""Most-significant-digit (MSD) radix sort of suffixes, limited in depth to the window length."""

import numpy as np

from resow.llm.arrays import (
    WORD_BYTES,
    lengths_to_offsets,
    group_offsets,
    ranges,
    sliding_uint64,
)


def find_equal_windows(
    data: np.ndarray, starts: np.ndarray, length: int, sizes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes that share their first ``length`` bytes with another, in sorted order.

    Returns their start offsets and the bounds of each group of equal windows. ``sizes`` optionally
    partitions ``starts`` into groups that are known to differ, which are sorted independently.

    Each pass sorts every group by its next few bytes and splits it. Singleton groups are dropped,
    and groups that match on all ``length`` bytes skip the remaining passes.
    """
    words = sliding_uint64(data, ">")
    sizes = np.array([len(starts)]) if sizes is None else sizes
    # A group's rank is the index of its first suffix in the overall sort order.
    ranks = lengths_to_offsets(sizes)[:-1]
    depth = 0
    resolved = [(starts[:0], sizes[:0], sizes[:0])]
    while len(starts):
        order, bounds, digit_bytes = _sort_by_digit(
            words[depth:][starts], sizes, length - depth
        )
        rank_offsets = np.repeat(ranks - lengths_to_offsets(sizes)[:-1], sizes)
        tied_groups = np.flatnonzero(np.diff(bounds) > 1)
        group_starts = bounds[tied_groups]
        sizes = np.diff(bounds)[tied_groups]
        depth = depth + digit_bytes
        starts = starts[order[ranges(group_starts, sizes)]]
        ranks = rank_offsets[group_starts] + group_starts

        needs_sort = _has_differing_suffixes(
            words, starts, sizes, range(depth, length, WORD_BYTES)
        )
        is_active = np.repeat(needs_sort, sizes)
        resolved.append((starts[~is_active], sizes[~needs_sort], ranks[~needs_sort]))
        starts = starts[is_active]
        sizes = sizes[needs_sort]
        ranks = ranks[needs_sort]

    starts, sizes, ranks = map(np.concatenate, zip(*resolved, strict=True))
    order = np.argsort(ranks)
    return starts[
        ranges(lengths_to_offsets(sizes)[order], sizes[order])
    ], lengths_to_offsets(sizes[order])


def _sort_by_digit(
    words: np.ndarray, sizes: np.ndarray, max_bytes: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one radix pass, returning the sort order, new group bounds and digit width in bytes.

    Each key packs the group, the digit and the index within the group. Sorting packed keys is much
    faster than an argsort. The digit uses the bits left over by the other two fields.
    """
    group_bits = (len(sizes) - 1).bit_length()
    index_bits = int(sizes.max() - 1).bit_length()
    digit_bytes = min((64 - group_bits - index_bits) // 8, max_bytes)
    indices = np.repeat(lengths_to_offsets(sizes)[:-1].astype(np.uint64), sizes)
    keys = words >> (64 - 8 * digit_bytes)
    keys |= np.repeat(
        np.arange(len(sizes), dtype=np.uint64) << (8 * digit_bytes), sizes
    )
    keys <<= index_bits
    keys |= np.arange(len(words), dtype=np.uint64) - indices
    keys.sort()
    indices += keys & ((1 << index_bits) - 1)
    return indices.view(np.int64), group_offsets(keys >> index_bits), digit_bytes


def _has_differing_suffixes(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depths: range
) -> np.ndarray:
    """Return a mask of the groups in which any two suffixes differ within ``depths``."""
    group_starts = lengths_to_offsets(sizes)[:-1]
    differs_from_prev = np.zeros(len(starts), dtype=bool)
    for depth in depths:
        digits = words[depth:][starts] >> 8 * max(depth + WORD_BYTES - depths.stop, 0)
        differs_from_prev[1:] |= digits[1:] != digits[:-1]
    differs_from_prev[group_starts] = False
    return np.logical_or.reduceat(differs_from_prev, group_starts)
