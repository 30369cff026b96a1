"""Task-local byte-level BPE for single-pass jobs where a shuffle would be too expensive."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from resow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    concat_lists,
    to_list_array,
)
from resow.llm.vocabulary import Vocabulary

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space starts a new word when followed by a known non-whitespace character. The constants below
# define those characters and their UTF-8 leading bytes.
WORD_START_PATTERN = r"(?= [!-~\u00c0-\u07ff])"
WORD_START_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE0)]
# Latin, Cyrillic and common punctuation, classified consistently across Unicode versions.
VISIBLE_CHARS = r"!-~\x{a1}-\x{24f}\x{400}-\x{45f}\x{2010}-\x{2027}"
# Words matching this pattern keep their token boundaries when concatenated.
FAST_PATH_WORD_PATTERN = rf"^ [{VISIBLE_CHARS}]+(\n+[{VISIBLE_CHARS}]+)*$"
FAST_PATH_MAX_BYTES = 256


def split_before_spaces(texts: pa.Array) -> pa.Array:
    """Split each text into words at ``WORD_START_PATTERN`` without copying the data."""
    data, text_offsets = flatten_to_bytes(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[text_offsets] = True
    is_boundary[
        spaces[~is_boundary[spaces + 1] & np.isin(data[spaces + 1], WORD_START_BYTES)]
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, word_offsets).view(pa.large_string()),
        np.searchsorted(word_offsets, text_offsets),
    )


class ByteLevelEncoder:
    """BPE encoder that matches the tokenizers library, encoding each distinct word once per batch.

    Fast-path words use tiktoken, which is several times faster. The rest fall back to the
    tokenizers library, since the two may differ on rare characters and special tokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        special_ids = set(vocabulary.special.values())
        ranks = {
            piece: i
            for i, piece in enumerate(vocabulary.pieces)
            if piece and i not in special_ids
        }
        self._fast = tiktoken.Encoding(
            "byte-level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._general = Tokenizer.from_str(vocabulary.definition)
        self._special = list(vocabulary.special)
        self._widths = np.array(
            [len(piece or b"") for piece in vocabulary.pieces], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. The texts must not be null."""
        word_lists = split_before_spaces(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return concat_lists(ids, word_lists.offsets.to_numpy())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        fast_path_mask = pc.and_(
            pc.match_substring_regex(words, FAST_PATH_WORD_PATTERN),
            pc.less(pc.binary_length(words), FAST_PATH_MAX_BYTES),
        )
        for token in self._special:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(words, token)
            )

        data, offsets = flatten_to_bytes(words.filter(fast_path_mask))
        ids = self._fast.encode_to_numpy(data.tobytes().decode()).astype(np.int32)
        fast_ids = to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)
        )
        fallback_ids = (
            self._general.encode(word, add_special_tokens=False).ids
            for word in words.filter(pc.invert(fast_path_mask)).to_pylist()
        )
        all_ids = pa.concat_arrays([fast_ids, pa.array(fallback_ids, fast_ids.type)])
        is_fast = fast_path_mask.to_numpy(zero_copy_only=False)
        indices = (
            np.where(is_fast, np.cumsum(is_fast), len(fast_ids) + np.cumsum(~is_fast))
            - 1
        )
        return all_ids.take(indices)
