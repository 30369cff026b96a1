"""Vectorized word tokenization and hashing for batches of texts.

A word is a run of letters, digits and combining marks. Words are case-insensitive.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np

from resow.llm.arrays import GOLDEN_GAMMA, to_binary_array, lengths_to_offsets, mix64

GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


class TokenizedTexts:
    """The word tokens of a batch of texts, in input order."""

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        char_map = np.bincount(code_points).astype(bool).astype(np.uint32)
        unique_points = np.flatnonzero(char_map)
        char_map[unique_points] = [
            _normalize_character(chr(point)) for point in unique_points.tolist()
        ]
        normalized = char_map.take(code_points)
        is_word_char = normalized != 0
        word_boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])

        # The words of text i are in the slice bounds[i]:bounds[i + 1].
        self.bounds = np.searchsorted(word_boundaries[::2], text_starts)
        # Starts and lengths are in code points; starts are relative to the containing text.
        self.starts = word_boundaries[::2] - np.repeat(
            text_starts[:-1], np.diff(self.bounds)
        )
        self.lengths = word_boundaries[1::2] - word_boundaries[::2]
        self._letters = normalized[is_word_char]

    def hashes(self, prefix_lengths: Sequence[int] = ()) -> list[np.ndarray]:
        """Return 64-bit hashes of the full words, followed by one hash array per prefix length.

        Cumulative sums of a polynomial hash give the hash of any substring with one subtraction.
        """
        num_chars = len(self._letters)
        sums = np.zeros(num_chars + 1, np.uint64)
        np.cumsum(
            np.full(num_chars, GOLDEN_GAMMA).cumprod() * self._letters, out=sums[1:]
        )
        starts = lengths_to_offsets(self.lengths)[:-1]
        start_sums = sums[starts]
        inverse_powers = np.full(num_chars, GOLDEN_INVERSE).cumprod()[starts]
        lengths = [
            self.lengths,
            *(np.minimum(self.lengths, limit) for limit in prefix_lengths),
        ]
        return [
            mix64(
                (sums[starts + length] - start_sums) * inverse_powers
                + np.uint64(salt << 40)
            )
            for salt, length in enumerate(lengths)
        ]

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based ids, which are collision-free within this batch."""
        words = to_binary_array(self._letters, 4 * lengths_to_offsets(self.lengths))
        return words.dictionary_encode().indices.to_numpy() + 1


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LNM" else 0
    )
