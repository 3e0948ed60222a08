"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

Encoding uses ``tiktoken``, which produces the same token ids about five times as fast.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

# Standard byte-level BPE pre-tokenization. Branches without lookahead are grouped to match as a unit.
_PRETOKENIZE_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer's JSON definition, with id mappings for regular and special tokens."""

    definition: str
    token_ids: dict[bytes, int]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Load a tokenizer file, which only needs to exist on the driver.

        Raises:
            ValueError: If the tokenizer modifies its input or its token ids are not in merge order.
        """
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _has_ordered_merges(config):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # Visible bytes are stored as Latin-1 characters; the rest map to code points from U+0100.
        remapped_bytes = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        unicode_to_byte = dict(enumerate(remapped_bytes, 256))
        token_ids = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_ids
        }
        return cls(definition, token_ids, special_ids)

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text as ids. Special tokens are recognized but not added."""
        encoding = Encoding(
            "bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.token_ids,
            special_tokens=self.special_ids,
        )

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # A million consecutive whitespace characters overflow tiktoken's pre-tokenizer.
                fallback = Tokenizer.from_str(self.definition)
                return np.array(
                    fallback.encode(text, add_special_tokens=False).ids, np.uint32
                )

        return encode


def _has_ordered_merges(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
        "use_regex", True
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or any(
        map(config.get, ("normalizer", "truncation", "padding"))
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(merge_ids)
