"""Vectorized pre-tokenization: split a batch of texts into the pieces that BPE merges within.

A piece (pre-token) is a special token, an English contraction, a run of letters, digits or other
symbols with at most one leading space, or a run of whitespace. The rules are applied to all bytes
of a batch at once, which is many times faster than running a regular expression on each text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallyard.llm.arrays import RaggedArray

LETTER, DIGIT, SYMBOL, SPACE = range(4)

# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharacterClassifier(dict):
    """Cache that maps a character to its kind: LETTER, DIGIT, SYMBOL or SPACE.

    Unicode versions disagree on recent characters, so this probes the pre-tokenizer used to train
    the vocabularies: a character has the kind of the probe character that it is not split from.
    """

    def __missing__(self, character: str) -> int:
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {LETTER: "a", DIGIT: "0", SYMBOL: "!"}
        matches = (
            kind for kind, probe in probes.items() if len(split(probe + character)) == 1
        )
        return self.setdefault(character, next(matches, SPACE))


class PreTokenizer:
    """Splits texts into pieces for a vocabulary that preserves whitespace."""

    def __init__(self, specials: Iterable[str]):
        self.kinds = CharacterClassifier()
        self.ascii_kinds = bytes(self.kinds[chr(byte)] for byte in range(128)) + bytes(
            128
        )
        longest_first = sorted(
            (special.encode() for special in specials), key=len, reverse=True
        )
        self.specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def split(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the pieces of all texts, and each text's offset into those pieces."""
        raw, data = texts.values.tobytes(), texts.values
        special_spans = list(self._find_specials(raw, texts.offsets))
        hard_breaks = np.zeros(len(data) + 1, bool)
        hard_breaks[texts.offsets] = True
        hard_breaks[np.array(special_spans, np.intp).ravel()] = True

        kinds = self._kinds_of_bytes(raw, data)
        is_start = hard_breaks.copy()
        is_start[1:-1] |= kinds[1:] != kinds[:-1]
        _split_trailing_whitespace(is_start, hard_breaks, data, kinds == SPACE)
        _split_contractions(is_start, hard_breaks, data)
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False

        offsets = np.flatnonzero(is_start)
        return RaggedArray(data, offsets), np.searchsorted(offsets, texts.offsets)

    def _find_specials(
        self, raw: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self.specials.search(raw):
            for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                yield from (
                    match.span() for match in self.specials.finditer(raw, start, stop)
                )

    def _kinds_of_bytes(self, raw: bytes, data: np.ndarray) -> np.ndarray:
        kinds = np.frombuffer(raw.translate(self.ascii_kinds), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct = np.flatnonzero(np.bincount(code_points))
        kind_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
        kind_lookup[distinct] = [
            self.kinds[chr(code_point)] for code_point in distinct.tolist()
        ]
        kinds[non_ascii] = kind_lookup[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return kinds


def _split_trailing_whitespace(
    is_start: np.ndarray,
    hard_breaks: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
) -> None:
    """Split the last character off each whitespace run; attach it to the next piece if a space."""
    is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_breaks[1:-1]
    is_trailing_space = is_run_end & (data[:-1] == ord(" "))
    is_start[:-2] |= is_trailing_space
    is_start[1:-1] &= ~is_trailing_space
    other_whitespace = np.flatnonzero(is_run_end & ~is_trailing_space)
    for _ in range(3):
        other_whitespace -= (data[other_whitespace] & 0xC0) == 0x80
    is_start[other_whitespace] = True


def _split_contractions(
    is_start: np.ndarray, hard_breaks: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix.encode(), 1):
            matches = matches[~hard_breaks[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
