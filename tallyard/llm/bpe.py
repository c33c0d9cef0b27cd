"""Byte-level BPE encoding and decoding that matches the ``tokenizers`` library exactly.

Instead of merging word by word, each task concatenates the distinct pieces (pre-tokens) of its
texts and indexes the positions of adjacent token pairs. Merges are applied in ascending rank order,
each at all of its positions at once, and only the neighbouring pairs are re-indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyard.llm.arrays import (
    SLICE_SIZE,
    RaggedArray,
    look_up,
    lengths_to_offsets,
    run_start_mask,
)
from tallyard.llm.frames import ColumnBatch, sanitize_text, with_arrow_columns
from tallyard.llm.pieces import PreTokenizer
from tallyard.llm.vocabulary import Vocabulary, read_vocabulary

# Maximum bytes of a partition's text covered by one index, to bound task memory.
MAX_INDEXED_BYTES = 32 * SLICE_SIZE


class PairIndex:
    """Doubly linked token lists for many pieces, with the positions of each mergeable pair.

    A pair's position is that of its left token. Position lists are append-only: stale entries are
    dropped lazily when their rank is processed.
    """

    def __init__(self, vocabulary: Vocabulary, pieces: RaggedArray):
        self.merges = vocabulary.merges
        self.offsets = pieces.offsets
        self.nothing = len(vocabulary.tokens)
        pair_keys = self._pair_numbers(self.merges[:, 0], self.merges[:, 1])
        self.ranks = np.argsort(pair_keys)
        self.ranked_pairs = pair_keys[self.ranks]

        # Both ends of every piece link to a shared sentinel position that holds no token.
        end = len(pieces.values)
        self.position_bits = np.uint64(end.bit_length())
        if (self.nothing + 1) ** 2 << end.bit_length() > 2**64:
            raise ValueError(
                f"one text with {end} bytes of distinct pieces is too large to index"
            )
        self.tokens = np.append(
            vocabulary.byte_ids[pieces.values], np.int32(self.nothing)
        )
        self.next = np.arange(1, end + 2, dtype=np.int32)
        self.previous = np.arange(-1, end, dtype=np.int32)
        self.next[pieces.offsets - 1] = self.previous[pieces.offsets] = end

        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, end, SLICE_SIZE):
            self._list_pairs_at(np.arange(start, min(start + SLICE_SIZE, end)))

    def merge_all(self) -> RaggedArray:
        """Apply all pending merges, lowest rank first, and return each piece's token ids."""
        while self.active:
            self._apply(heapq.heappop(self.active))
        return RaggedArray(self.tokens, self.offsets).where(self.tokens != self.nothing)

    def _apply(self, rank: int) -> None:
        left, right, merged = self.merges[rank].tolist()
        pos = np.concatenate(self.positions.pop(rank), dtype=np.intp)
        pos = pos[(self.tokens[pos] == left) & (self.tokens[self.next[pos]] == right)]
        if not len(pos):
            return
        if left == right:
            pos = self._without_overlaps(np.sort(pos))
        right_pos = self.next[pos]
        next_pos = self.next[right_pos]
        self.tokens[pos], self.tokens[right_pos] = merged, self.nothing
        self.next[pos], self.previous[next_pos] = next_pos, pos
        prev_pos = self.previous[pos]
        self._list_pairs_at(
            np.concatenate([prev_pos[self.tokens[prev_pos] != merged], pos])
        )

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of equal tokens, keeping the first, third, and so on."""
        indices = np.arange(len(pos))
        is_run_start = np.append(True, self.next[pos[:-1]] != pos[1:])
        return pos[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]

    def _list_pairs_at(self, pos: np.ndarray) -> None:
        pair_keys = self._pair_numbers(self.tokens[pos], self.tokens[self.next[pos]])
        entries = np.sort(pair_keys << self.position_bits | pos.view(np.uint64))
        pair_keys = entries >> self.position_bits
        pos = (entries - (pair_keys << self.position_bits)).astype(np.int32)
        bounds = np.append(np.flatnonzero(run_start_mask(pair_keys)), len(pair_keys))
        ranks = look_up(self.ranked_pairs, self.ranks, pair_keys[bounds[:-1]], -1)
        for run in np.flatnonzero(ranks >= 0).tolist():
            rank = int(ranks[run])
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(pos[bounds[run] : bounds[run + 1]].copy())

    def _pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) * (self.nothing + 1) + right).view(np.uint64)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: str | None = None,
) -> DataFrame:
    """Tokenize each text in full and add ``n_tokens`` and ``token_ids``, without a shuffle.

    The ids are an ``array<int>``, or a binary value if ``packed`` is a NumPy dtype such as
    ``"<u2"``. No special tokens are inserted, but those already in a text map to their own ids.
    Null and empty texts produce no ids. Rows are encoded independently, and existing columns with
    the output names are replaced.
    """
    encoder = _make_encoder(vocabulary, partial(_merge_with_pair_index, vocabulary))
    return _with_token_ids(docs, text_column, vocabulary, encoder, packed)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode an array of token ids into a text column, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and a null array decodes to an
    empty string. An existing ``output_column`` is replaced.
    """
    _require_lossless(vocabulary)

    def decode_batch(column: pa.Array) -> Iterator[ColumnBatch]:
        for chunk in RaggedArray.from_lists(column).slices():
            yield [_decode_ids(vocabulary, chunk)]

    return with_arrow_columns(
        df,
        col(ids_column).cast("array<bigint>"),
        decode_batch,
        f"`{output_column}` string",
    )


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: str | None = None,
) -> DataFrame:
    """Run :func:`encode`, then :func:`decode` into ``decoded``, in a single Python UDF."""
    encoder = _make_encoder(vocabulary, partial(_merge_with_pair_index, vocabulary))
    return _with_token_ids(docs, text_column, vocabulary, encoder, packed, decoded=True)


def encode_with_library(
    docs: DataFrame, path: str, text_column: str = "text", packed: str | None = None
) -> DataFrame:
    """Like :func:`encode`, but use the ``tokenizers`` library to encode each distinct piece."""
    vocabulary = read_vocabulary(path)
    merge_fn = partial(
        _merge_with_library, vocabulary, Path(path).read_text(encoding="utf-8")
    )
    return _with_token_ids(
        docs, text_column, vocabulary, _make_encoder(vocabulary, merge_fn), packed
    )


def _with_token_ids(
    docs: DataFrame,
    text_column: str,
    vocabulary: Vocabulary,
    encoder: Callable[[pa.Array], Iterator[RaggedArray]],
    packed: str | None,
    decoded: bool = False,
) -> DataFrame:
    if packed and np.iinfo(packed).max < len(vocabulary.tokens) - 1:
        raise ValueError(f"the ids of this vocabulary do not fit {packed}")

    def encode_batch(column: pa.Array) -> Iterator[ColumnBatch]:
        for ids in encoder(column):
            columns = [ids.lengths, ids.to_bytes(packed) if packed else ids.to_lists()]
            yield [*columns, _decode_ids(vocabulary, ids)] if decoded else columns

    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return with_arrow_columns(
        docs,
        sanitize_text(text_column),
        encode_batch,
        schema + ", decoded string" * decoded,
    )


def _make_encoder(
    vocabulary: Vocabulary, merge_fn: Callable[[pa.Array], RaggedArray]
) -> Callable[[pa.Array], Iterator[RaggedArray]]:
    """Build a text-to-ids encoder that deduplicates pieces before calling ``merge_fn``."""
    _require_lossless(vocabulary)
    pre_tokenizer = PreTokenizer(vocabulary.specials)

    def encode_texts(column: pa.Array) -> Iterator[RaggedArray]:
        for texts in RaggedArray.from_bytes(column).slices(MAX_INDEXED_BYTES):
            chunks = [
                (split.to_bytes(), ends)
                for split, ends in map(pre_tokenizer.split, texts.slices())
            ]
            dict_encoded = pa.chunked_array(
                [pieces for pieces, _ in chunks]
            ).dictionary_encode()
            distinct = (
                dict_encoded.chunk(0).dictionary
                if len(dict_encoded)
                else pa.array([], pa.binary())
            )
            ids_by_piece, offset = merge_fn(distinct), 0
            for pieces, bounds in chunks:
                indices = (
                    dict_encoded.slice(offset, len(pieces)).combine_chunks().indices
                )
                ids = ids_by_piece.take(indices.to_numpy().astype(np.intp))
                offset += len(pieces)
                yield RaggedArray(ids.values, ids.offsets[bounds])

    return encode_texts


def _merge_with_pair_index(vocabulary: Vocabulary, pieces: pa.Array) -> RaggedArray:
    ids = PairIndex(vocabulary, RaggedArray.from_bytes(pieces)).merge_all()
    keep_mask = np.ones(len(ids.values), bool)
    for special_token, special_id in vocabulary.specials.items():
        if (piece_idx := pieces.index(special_token.encode()).as_py()) >= 0:
            start, stop = ids.offsets[piece_idx : piece_idx + 2]
            ids.values[start], keep_mask[start + 1 : stop] = special_id, False
    return ids.where(keep_mask)


def _merge_with_library(
    vocabulary: Vocabulary, description: str, pieces: pa.Array
) -> RaggedArray:
    tokenizer = Tokenizer.from_str(description)
    encode_fast = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )
    strings = pieces.view(pa.string())
    batches = (
        strings.slice(start, 256).to_pylist() for start in range(0, len(strings), 256)
    )
    ids = np.fromiter(
        chain.from_iterable(encode_fast([batch])[0].ids for batch in batches), "i4"
    )
    # Tokens reproduce the pieces byte for byte, so their lengths give the piece boundaries.
    byte_offsets = lengths_to_offsets(vocabulary.tokens.lengths[ids])
    return RaggedArray(
        ids, np.searchsorted(byte_offsets, RaggedArray.from_bytes(pieces).offsets)
    )


def _decode_ids(vocabulary: Vocabulary, ids: RaggedArray) -> list[str]:
    in_vocab = (ids.values >= 0) & (ids.values < len(vocabulary.tokens))
    ids = ids if in_vocab.all() else ids.where(in_vocab)
    token_bytes = vocabulary.tokens.take(ids.values.astype(np.intp))
    texts = RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])
    return [str(data, "utf-8", "replace") for data in texts]


def _require_lossless(vocabulary: Vocabulary) -> None:
    if not vocabulary.lossless:
        raise ValueError("encoding needs a vocabulary that keeps case and white space")
