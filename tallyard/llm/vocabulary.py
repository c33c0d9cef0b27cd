"""Byte-level BPE vocabularies, read from the JSON files of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from tallyard.llm.arrays import RaggedArray

# Pre-tokenizer pattern for vocabularies that drop whitespace and split numbers into single digits.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


@dataclass(frozen=True)
class Vocabulary:
    """The lookup tables and settings needed to encode, decode and count tokens.

    ``tokens`` maps each id to its bytes. ``merges`` has one row per rank: left, right, merged id.
    ``byte_ids`` maps each byte to its id, and ``last_byte_ids`` to its id at the end of a
    pre-token; they differ only if the vocabulary has an end-of-word suffix. ``normalizer`` is the
    normalizer config from the tokenizer file, if any.
    """

    tokens: RaggedArray
    merges: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    specials: dict[str, int]
    keeps_spaces: bool
    normalizer: dict | None

    @property
    def lossless(self) -> bool:
        """Whether text round-trips exactly through encoding and decoding."""
        preserves_text = self.keeps_spaces and self.normalizer is None
        return preserves_text and np.array_equal(self.byte_ids, self.last_byte_ids)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a local tokenizer file, rejecting unsupported settings."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        t[key]
        for t in added_tokens
        for key in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if model["type"] != "BPE" or any(unsupported_options):
        raise ValueError(f"{path} is not a plain BPE vocabulary")
    keeps_spaces = _preserves_whitespace(spec["pre_tokenizer"] or {})
    _check_normalizer(spec["normalizer"], keeps_spaces)

    token_to_id = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    alphabet = _build_byte_alphabet()
    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    id_to_bytes = {
        token_id: content.encode() for content, token_id in special_tokens.items()
    }
    for token, token_id in token_to_id.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = (
                token.removesuffix(suffix).translate(byte_decoder).encode("latin-1")
            )
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
        np.int32,
    ).reshape(-1, 3)
    _check_merge_order(merges, len(tokens))
    return Vocabulary(
        RaggedArray.from_lengths(
            np.frombuffer(b"".join(tokens), np.uint8), list(map(len, tokens))
        ),
        merges,
        np.array([token_to_id[char] for char in alphabet], np.int32),
        np.array([token_to_id[char + suffix] for char in alphabet], np.int32),
        special_tokens,
        keeps_spaces,
        spec["normalizer"],
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    fallback_code_points = iter(range(0x100, 0x200))
    visible_mask = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_visible else next(fallback_code_points))
        for byte, is_visible in enumerate(visible_mask)
    ]


def _preserves_whitespace(pre_tokenizer: dict) -> bool:
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            return False
    raise ValueError(f"this way of splitting text is not supported: {pre_tokenizer}")


def _check_normalizer(normalizer: dict | None, keeps_spaces: bool) -> None:
    supported = [
        None,
        {"type": "NFC"},
        {"type": "Lowercase"},
        *[_COLLAPSE_WHITESPACE] * (not keeps_spaces),
    ]
    if any(
        step not in supported
        for step in (normalizer or {}).get("normalizers", [normalizer])
    ):
        raise ValueError(f"this way of normalizing text is not supported: {normalizer}")


def _check_merge_order(merges: np.ndarray, vocab_size: int) -> None:
    ranks = np.arange(len(merges))
    rank_by_id = np.full(vocab_size, -1)
    rank_by_id[merges[:, 2]] = ranks
    if np.any(rank_by_id[merges[:, 2]] != ranks) or np.any(
        rank_by_id[merges[:, :2]] >= ranks[:, None]
    ):
        raise ValueError(
            "each token must come from one merge, after those that make its halves"
        )
