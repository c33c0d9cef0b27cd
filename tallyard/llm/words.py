"""Word splitting and shingle hashing for batches of UTF-8 texts. ASCII letters are lowercased."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import RaggedArray, mix, ragged_arange, windows

# Supported sets of word separator bytes.
WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(
    texts: RaggedArray, separators: bytes, end_mark: bool = False
) -> pa.ListArray:
    """Split each text into words, as binary. ``end_mark`` appends an empty word to each text."""
    normalized, starts, lengths = _find_words(texts, separators)
    offsets = np.searchsorted(starts, texts.offsets)
    if end_mark:
        lengths = np.insert(lengths, offsets[1:], 0)
        offsets += np.arange(len(offsets))
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    words = RaggedArray.from_lengths(word_bytes, lengths).to_bytes()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words)


def hash_words(texts: RaggedArray, separators: bytes = WHITESPACE) -> RaggedArray:
    """Compute a 64-bit hash of each word in each text, using all of its bytes in 8-byte chunks."""
    normalized, starts, lengths = _find_words(texts, separators)
    byte_windows = windows(np.frombuffer(normalized, np.uint8), "<u8")
    hashes = mix(byte_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * _HASH_MULTIPLIER

    long_words = np.flatnonzero(lengths > 8)
    chunk_indices = ragged_arange(1, (lengths[long_words] - 1) // 8)
    word_indices = long_words[chunk_indices.row_numbers()]
    byte_offsets = 8 * chunk_indices.values
    chunks = (
        byte_windows[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_words] += chunk_indices.sums(
        mix(mix(chunks) + byte_offsets.view(np.uint64)), np.uint64
    )
    return RaggedArray(mix(hashes), np.searchsorted(starts, texts.offsets))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words to 64 bits; a shorter non-empty row is one shingle."""
    hashes = rolling_polynomial_hash(words, width, _HASH_MULTIPLIER)
    return RaggedArray(mix(hashes.values), hashes.offsets)


def rolling_polynomial_hash(
    words: RaggedArray, width: int, multiplier: np.integer
) -> RaggedArray:
    """Compute a polynomial hash per window of ``width`` values, zero-padding short non-empty rows."""
    counts = words.lengths
    pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded_values = np.insert(words.values, np.repeat(words.offsets[1:], pad_counts), 0)
    padded = RaggedArray.from_lengths(padded_values, counts + pad_counts)

    window_count = max(len(padded_values) - width + 1, 0)
    hashes = padded_values[:window_count].copy()
    for shift in range(1, width):
        hashes *= multiplier
        hashes += padded_values[shift : shift + window_count]
    valid_starts = ragged_arange(
        padded.offsets[:-1], np.maximum(padded.lengths - width + 1, 0)
    )
    return RaggedArray(hashes[valid_starts.values], valid_starts.offsets)


def _find_words(
    texts: RaggedArray, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the lowercased bytes with separators as spaces, and each word's start and length."""
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = texts.values.tobytes().translate(table) + b" " * 8
    is_word_byte = np.frombuffer(normalized, np.uint8) != _SPACE
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return (
        normalized,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts,
    )
