"""Byte-pair encoding (BPE) vocabularies loaded from ``tokenizers`` library files."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary that is either byte-level (preserving spaces) or uses end-of-word suffixes."""

    # The tokenizer as JSON, with truncation and padding disabled.
    definition: str
    keeps_spaces: bool
    # Decoded bytes indexed by token id; None for unused ids.
    pieces: list[bytes | None]
    special: dict[str, int]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``folder`` (default: $TOKENIZER_DIR). Executors need no copy."""
        tokenizer = Tokenizer.from_file(
            str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        config = json.loads(definition)
        keeps_spaces = _is_byte_level(config)
        if not keeps_spaces and (
            config["decoder"] or not config["model"].get("end_of_word_suffix")
        ):
            raise ValueError(
                f"{name} is neither plain byte-level BPE nor BPE with word ends"
            )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_ids = tokenizer.get_vocab()
        byte_decoder = bytes_by_symbol()
        pieces = [None] * (max(token_ids.values()) + 1)
        for piece, token_id in token_ids.items():
            is_byte_encoded = keeps_spaces and piece not in special_tokens
            pieces[token_id] = (
                bytes(map(byte_decoder.get, piece))
                if is_byte_encoded
                else piece.encode()
            )
        return cls(definition, keeps_spaces, pieces, special_tokens)


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return (
        expected.items() <= pre_tokenizer.items()
        and bool(config["decoder"])
        and not config["normalizer"]
    )


def bytes_by_symbol() -> dict[str, int]:
    """Map byte-level symbols to bytes. Visible bytes represent themselves; others start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
