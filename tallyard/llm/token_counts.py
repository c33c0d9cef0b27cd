"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a text changes how its end is tokenized, so prefix counts cannot be derived from the full
text's tokens. However, a BPE encoding minus its last token is still a valid encoding, and exactly
one token ending at a given byte is compatible with the encoding of what precedes it (Berglund and
van der Merwe 2023). Storing that token and a count per byte gives all prefix counts in one pass.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, get, least, lit, transform, when
from tokenizers import Tokenizer

from tallyard.llm.arrays import SLICE_SIZE, RaggedArray, lengths_to_offsets
from tallyard.llm.frames import ColumnBatch, sanitize_text, with_arrow_columns
from tallyard.llm.pieces import CONTRACTIONS, DIGIT, SPACE, SYMBOL, CharacterClassifier
from tallyard.llm.vocabulary import Vocabulary

# Words are deduplicated within slices of this many bytes of text, which bounds a task's memory.
SHARED_SLICE_BYTES = 32 * SLICE_SIZE

# Piece kinds in addition to the character kinds: a complete piece, or a lone apostrophe so far.
_COMPLETE, _APOSTROPHE = -1, -2
# Possible second-to-last bytes in the UTF-8 encoding of a non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class TokenPairValidator(dict):
    """Caches, per pair of token ids, whether BPE encodes their concatenated bytes as that pair."""

    def __init__(self, merges: list[list[int]]):
        super().__init__()
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self.origins = {
            merged: (rank, *pair) for rank, (*pair, merged) in enumerate(merges)
        }

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > SLICE_SIZE // 2:
            self.clear()
        return self.setdefault(pair, pair not in self.ranks and self.grow_apart(*pair))

    def grow_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first; check that no cross-boundary merge ranks earlier."""
        unmerged = (-1, None, None)
        while True:
            left_rank, _, left_edge = self.origins.get(left, unmerged)
            right_rank, right_edge, _ = self.origins.get(right, unmerged)
            if left_rank > right_rank:
                left, rank_limit = left_edge, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_edge, right_rank + 1
            else:
                return True
            if self.ranks.get((left, right), rank_limit) < rank_limit:
                return False


class PrefixTokenCounter:
    """Tracks the token count of a prefix as it is extended one character at a time.

    A *cell* represents a piece's bytes so far: ``(last token, token count, byte, previous cell)``.
    A *state* represents the text so far: ``(token count, token count before the open piece, that
    piece's cell, its kind, last character, previous state)``. Both are immutable, so words with a
    common prefix share them.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.keeps_spaces = vocabulary.keeps_spaces
        self.kinds = CharacterClassifier()
        self.specials = tuple(sorted(vocabulary.specials, key=len, reverse=True))
        self.forms = _NormalizationCache(vocabulary.normalizer)
        merges = vocabulary.merges.tolist()
        self.neighbours = TokenPairValidator(merges)

        inner_ids = set(vocabulary.byte_ids.tolist())
        final_ids = set(vocabulary.last_byte_ids.tolist())
        for left, right, merged in merges:
            if left in inner_ids and self.neighbours.grow_apart(left, right):
                for reachable_ids in (inner_ids, final_ids):
                    if right in reachable_ids:
                        reachable_ids.add(merged)
        # Trie of reversed token bytes. Each node is [inner token, piece-final token, children].
        self.endings: dict[int, list] = {}
        for token, token_bytes in enumerate(vocabulary.tokens):
            node = [None, None, self.endings]
            for byte in reversed(token_bytes.tolist()):
                node = node[2].setdefault(byte, [None, None, {}])
            node[0] = token if token in inner_ids else node[0]
            node[1] = token if token in final_ids else node[1]

    def count_words(self, words: pa.StringArray) -> RaggedArray:
        """Return the token count after each character of each word. Fastest on sorted words."""
        counts, prev_word = array("i"), ""
        steps, totals = [self._restart(0)], []
        for start in range(0, len(words), 4096):
            for word in words.slice(start, 4096).to_pylist():
                prefix_len = 0
                for prev_char, character in zip(prev_word, word):
                    if prev_char != character:
                        break
                    prefix_len += 1
                del steps[prefix_len + 1 :], totals[prefix_len:]
                for end in range(prefix_len + 1, len(word) + 1):
                    steps.append(step := self._read(steps, word, end))
                    totals.append(step[0][0])
                counts.fromlist(totals)
                prev_word = word
        return RaggedArray.from_lengths(
            np.array(counts, np.int32), pc.utf8_length(words).to_numpy()
        )

    def _restart(self, n_tokens: int) -> tuple:
        state = (n_tokens, n_tokens, None, _COMPLETE, "", None)
        return state, state, "", ""

    def _read(self, steps: list[tuple], word: str, end: int) -> tuple:
        """Consume the raw character ``word[end - 1]`` and return the next step.

        A combining mark can change its base letter, so each step holds the current state, a
        checkpoint from before that letter, and the characters since then in raw and normalized form.
        """
        if word.endswith(self.specials, 0, end):
            size = next(
                len(special)
                for special in self.specials
                if word.endswith(special, 0, end)
            )
            return self._restart(steps[end - size][0][0] + 1)
        state, checkpoint, cluster, normalized = steps[-1]
        character = word[end - 1]
        new_chars = self.forms[character]
        if new_chars is not None:
            checkpoint = state
            cluster = character
            normalized = new_chars
        else:
            cluster += character
            consumed = normalized
            normalized = self.forms.normalize(cluster)
            if not normalized.startswith(consumed):
                state, consumed = checkpoint, ""
            new_chars = normalized[len(consumed) :]
        for character in new_chars:
            state = self._advance(state, character)
        return state, checkpoint, cluster, normalized

    def _advance(self, state: tuple, character: str) -> tuple:
        """Consume a normalized character, which extends the open piece or starts a new one."""
        total, committed, cell, open_kind, last_char, prev_state = state
        kind, suffix = self.kinds[character], character
        if (
            prev_state
            and prev_state[3] == _APOSTROPHE
            and last_char + character in CONTRACTIONS
        ):
            committed = prev_state[1]
            cell = prev_state[2]
            kind = _COMPLETE
            suffix = last_char + character
        elif kind == open_kind or (open_kind == _APOSTROPHE and kind == SYMBOL):
            pass
        elif open_kind == _APOSTROPHE and character in CONTRACTIONS:
            kind = _COMPLETE
        elif open_kind == SPACE and last_char == " ":
            committed = prev_state[0]
            cell = None
            suffix = last_char + character
        elif kind == SPACE and not self.keeps_spaces:
            return total, total, None, _COMPLETE, character, state
        else:
            committed = (
                prev_state[0] + self._extend(None, last_char)[1]
                if open_kind == SPACE
                else total
            )
            cell = None
            if character == "'":
                kind = _APOSTROPHE
            elif kind == DIGIT and not self.keeps_spaces:
                kind = _COMPLETE
        cell, piece_tokens = self._extend(cell, suffix)
        return committed + piece_tokens, committed, cell, kind, character, state

    def _extend(self, cell: tuple | None, text: str) -> tuple[tuple, int]:
        """Append ``text``; return the new cell and the piece's token count if it ends there."""
        is_valid_pair = self.neighbours
        for byte in text.encode():
            node = self.endings[byte]
            cursor = cell
            new_cell = None
            final_count = 0
            while cursor is not None:
                (inner_id, final_id, children), (token, count, prev_byte, prev_cell) = (
                    node,
                    cursor,
                )
                if (
                    not new_cell
                    and inner_id is not None
                    and is_valid_pair[token, inner_id]
                ):
                    new_cell = (inner_id, count + 1, byte, cell)
                if (
                    not final_count
                    and final_id is not None
                    and is_valid_pair[token, final_id]
                ):
                    final_count = count + 1
                if new_cell and final_count:
                    break
                node, cursor = children[prev_byte], prev_cell
            cell = new_cell or (node[0], 1, byte, cell)
        return cell, final_count or 1


class _NormalizationCache(dict):
    """Maps a character to its normalized form, or to None if that depends on what precedes it."""

    def __init__(self, normalizer: dict | None):
        super().__init__()
        config = {
            "normalizer": normalizer,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        pipeline = Tokenizer.from_str(json.dumps(config)).normalizer
        self.normalize = pipeline.normalize_str if normalizer else None

    def __missing__(self, character: str) -> str | None:
        if self.normalize is None:
            return self.setdefault(character, character)
        is_combining_jamo = 0x1160 <= ord(character) <= 0x11FF
        is_combining = is_combining_jamo or unicodedata.category(character).startswith(
            "M"
        )
        return self.setdefault(
            character, None if is_combining else self.normalize(character)
        )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limit: int,
    text: str = "text",
    keep_prefixes: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, plus ``fit_chars`` and ``fit_tokens`` of the longest prefix within ``limit``.

    Encoding only the first ``fit_chars`` characters gives exactly ``fit_tokens`` tokens.
    ``keep_prefixes`` also adds ``prefix_tokens``, the count after each character, which
    :func:`tokens_in_prefix` and :func:`max_prefix_chars` use to look up any other length or budget.

    BOS and EOS tokens are not added; a special token inside a text counts as one. Null and empty
    texts count as 0. Rows are processed independently with no shuffle, and existing columns with
    these names are replaced. Time and memory are linear in text length, even for one long word.
    """
    if limit < 0:
        raise ValueError("the limit cannot be negative")

    def compute_columns(column: pa.Array) -> Iterator[ColumnBatch]:
        for counts in compute_prefix_counts(
            PrefixTokenCounter(vocabulary), RaggedArray.from_bytes(column)
        ):
            starts = counts.offsets[:-1]
            ends = counts.offsets[1:]
            within_limit = np.flatnonzero(np.append(True, counts.values <= limit))
            cutoffs = np.maximum(
                within_limit[np.searchsorted(within_limit, ends, "right") - 1], starts
            )
            count_at = np.append(np.int32(0), counts.values)
            columns = [
                count_at[ends] * (ends > starts),
                cutoffs - starts,
                count_at[cutoffs] * (cutoffs > starts),
            ]
            yield [*columns, counts.to_lists()] if keep_prefixes else columns

    schema = "n_tokens bigint, fit_chars bigint, fit_tokens bigint"
    schema += ", prefix_tokens array<int>" * keep_prefixes
    return with_arrow_columns(docs, sanitize_text(text), compute_columns, schema)


def tokens_in_prefix(prefix_tokens: Column | str, chars: Column | int) -> Column:
    """Return the token count of the first ``chars`` characters, or of the whole text if shorter."""
    last_idx = least(lit(chars), F.size(prefix_tokens)).cast("int") - 1
    return coalesce(get(prefix_tokens, last_idx), lit(0))


def max_prefix_chars(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic, since they can drop as a word is completed. This finds the last prefix
    that fits rather than stopping at the first one that exceeds the budget.
    """
    lengths = transform(
        prefix_tokens, lambda count, idx: when(count <= budget, idx + 1)
    )
    return coalesce(array_max(lengths), lit(0))


def compute_prefix_counts(
    counter: PrefixTokenCounter, batch: RaggedArray
) -> Iterator[RaggedArray]:
    """Yield the token count after each character of each text, one chunk of texts at a time."""
    for texts in batch.slices(SHARED_SLICE_BYTES):
        chunks = [
            (split.to_bytes(), bounds)
            for split, bounds in map(_split_at_whitespace, texts.slices())
        ]
        encoded = pa.concat_arrays([words for words, _ in chunks]).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary)
        counts_by_word = counter.count_words(
            encoded.dictionary.take(order).view(pa.string())
        )
        inverse_order = np.argsort(order.to_numpy())
        offset = 0
        for words, bounds in chunks:
            word_ids = encoded.indices.slice(offset, len(words)).to_numpy()
            offset += len(words)
            counts = counts_by_word.take(inverse_order[word_ids])
            token_offsets = lengths_to_offsets(
                counts.values[counts.offsets[1:] - 1]
            ).astype(np.int32)
            offsets_in_text = token_offsets[:-1] - np.repeat(
                token_offsets[bounds[:-1]], np.diff(bounds)
            )
            totals = counts.values + np.repeat(offsets_in_text, counts.lengths)
            yield RaggedArray(totals, counts.offsets[bounds])


def _split_at_whitespace(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split where ASCII whitespace follows non-whitespace; no token or combining mark spans this."""
    data = texts.values
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    after_multibyte = np.flatnonzero(is_start[1:] & (data >= 0x80)) + 1
    is_start[
        after_multibyte[np.isin(data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES)]
    ] = False
    is_start[texts.offsets] = True
    offsets = np.flatnonzero(is_start)
    return RaggedArray(data, offsets), np.searchsorted(offsets, texts.offsets)
