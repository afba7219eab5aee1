"""Encode text as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level pre-tokenizer's split pattern, and the bytes it maps to their own code points.
_PRETOKENIZE_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the job so executors do not need the file.

    A plain byte-level BPE also has merge ``ranks``, which let tiktoken produce the same ids about
    four times as fast.
    """

    definition: str
    added_tokens: tuple[str, ...]
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        added_tokens = tuple(
            token["content"] for token in config.get("added_tokens") or ()
        )
        return cls(definition, added_tokens, _extract_merge_ranks(config))

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text without adding special tokens or truncating."""
        tiktoken_encoding = self.ranks and tiktoken.Encoding(
            "vocabulary",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        @cache
        def get_fallback_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode(text: str) -> np.ndarray:
            if tiktoken_encoding and not any(
                token in text for token in self.added_tokens
            ):
                with suppress(
                    ValueError
                ):  # tiktoken fails on very long runs of whitespace
                    return tiktoken_encoding.encode_to_numpy(
                        text, disallowed_special=()
                    )
            return np.array(
                get_fallback_tokenizer().encode(text, add_special_tokens=False).ids,
                np.uint32,
            )

        return encode


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        return None
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    codepoint_to_byte = dict(enumerate(non_printable_bytes, 256))
    byte_tokens = list(map(chr, [*_PRINTABLE_BYTES, *codepoint_to_byte]))
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    token_ids = list(map(model["vocab"].get, byte_tokens + merged_tokens))
    if None in token_ids or token_ids[256:] != sorted(set(token_ids[256:])):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in zip(byte_tokens + merged_tokens, token_ids)
    }
