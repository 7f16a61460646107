"""Tokenize text using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starloom.llm.words import (
    binary_array,
    byte_set,
    hash_values,
    slice_by_bytes,
    utf8_buffers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MEMO_PIECES = 600_000
_MEMO_PIECE_BYTES = 64
_MEMO_BYTES = 24 << 20
_ENTRY_MASK = np.uint64((1 << _MEMO_PIECES.bit_length()) - 1)
# UTF-8 leading bytes that never start a Unicode whitespace character.
_KNOWN_NON_SPACE_BYTES = byte_set(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_LETTERS = byte_set(rb"[A-Za-z]")
_MARKS_AND_LINE_BREAKS = byte_set(rb"[\n\r!-/:-@\[-`{-~]")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer file at ``path``, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The broadcast includes an empty ``Encoder`` cache. Each Python worker reuses its copy of a broadcast across tasks.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast((file.read_text(encoding="utf-8"), {}))


def token_count(text: Column | str, tokenizer: Broadcast) -> Column:
    """Count the tokens in ``text`` without adding special tokens. Nulls are treated as empty."""

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(*tokenizer.value)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for row_slice in slice_by_bytes(texts):
                counts[row_slice] = np.diff(encoder.encode(texts[row_slice])[1])
            yield pa.array(counts)

    return count_tokens(text)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, encoding each distinct word once.

    A byte-level tokenizer always splits before a space followed by a non-whitespace character, and between a letter and
    a punctuation mark or newline. Texts are pre-split at these boundaries and the pieces are looked up in a bounded
    cache. Other tokenizer types receive whole texts.

    Encoders given the same ``cache`` (initially an empty dict) share the token cache and the loaded tokenizer. A
    discarded tokenizer does not free its internal word cache, so loading one per task would leak worker memory.
    """

    def __init__(self, tokenizer_json: str, cache: dict) -> None:
        if not cache:
            cache.update(
                tokenizer=Tokenizer.from_str(tokenizer_json), memo=_TokenCache()
            )
        self._tokenizer = cache["tokenizer"]
        self._memo = cache["memo"]
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._after_space, self._after_letter = _safe_split_bytes(self._tokenizer)
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, followed by the final end offset."""
        data, text_offsets = utf8_buffers(texts)

        def byte_mask(table: bytes) -> np.ndarray:
            return np.frombuffer(data.translate(table), bool)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & byte_mask(
            self._after_space
        )[1:]
        is_boundary[1:-1] |= (
            byte_mask(_LETTERS)[:-1] & byte_mask(self._after_letter)[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        ids, piece_offsets = utf8_buffers(
            self._encode_distinct(pieces.dictionary).take(pieces.indices)
        )
        return (
            np.frombuffer(ids, np.uint32),
            piece_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        cached_ids = self._memo.recall(pieces)
        misses = pieces.filter(cached_ids.is_null())
        ids = pa.array(
            [
                self._encode_piece(piece)
                for piece in misses.to_numpy(zero_copy_only=False)
            ],
            pa.large_binary(),
        )
        self._memo.add(misses, ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = self._tokenizer.encode(
            piece.decode(errors="replace"), add_special_tokens=False
        ).ids
        return array("I", ids).tobytes()


class _TokenCache:
    """Caches token ids for short pieces, without eviction. Fixed-size arrays avoid two Python objects per entry.

    Entry ``n`` stores its piece in slot ``2n`` and its ids in slot ``2n + 1``; entry 0 is empty. The sorted index packs
    each entry number into the low bits of its piece's hash. Lookups compare the bytes to rule out hash collisions.
    """

    def __init__(self) -> None:
        self._index = np.zeros(_MEMO_PIECES, np.uint64)
        self._count = 1
        self._data = np.zeros(_MEMO_BYTES, np.uint8)
        self._offsets = np.zeros(2 * _MEMO_PIECES + 1, np.int64)

    def recall(self, pieces: pa.Array) -> pa.Array:
        """Return the cached token ids for each piece, or null on a cache miss."""
        index = self._index[: self._count]
        values = binary_array(self._data, self._offsets[: 2 * self._count + 1])
        entries = (
            index.take(
                np.searchsorted(index, hash_values(pieces) & ~_ENTRY_MASK), mode="clip"
            )
            & _ENTRY_MASK
        )
        return pc.if_else(
            pc.equal(values.take(2 * entries), pieces),
            values.take(2 * entries + 1),
            None,
        )

    def add(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache as many short pieces as the remaining capacity allows."""
        start = self._count
        used_bytes = self._offsets[2 * self._count]
        piece_bytes = pc.binary_length(pieces).to_numpy()
        id_bytes = pc.binary_length(ids).to_numpy()
        selected = np.flatnonzero(piece_bytes <= _MEMO_PIECE_BYTES)[
            : len(self._index) - start
        ]
        selected = selected[
            used_bytes + (piece_bytes + id_bytes)[selected].cumsum() <= len(self._data)
        ]
        if not len(selected):
            return
        self._count = end = start + len(selected)
        data, offsets = utf8_buffers(
            pa.concat_arrays([pieces, ids]).take(
                (selected[:, None] + [0, len(pieces)]).ravel()
            )
        )
        self._data[used_bytes : used_bytes + len(data)] = np.frombuffer(data, np.uint8)
        self._offsets[2 * start : 2 * end + 1] = used_bytes + offsets
        hashes = hash_values(pieces.take(selected))
        self._index[start:end] = hashes & ~_ENTRY_MASK | np.arange(
            start, end, dtype=np.uint64
        )
        self._index[:end].sort(kind="stable")


def _safe_split_bytes(tokenizer: Tokenizer) -> tuple[bytes, bytes]:
    """Return tables of next bytes that allow a split before a space and after a letter; all zero unless known safe."""
    splitter = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    has_space_tokens = any(
        " " in token.content or token.lstrip or token.rstrip for token in added_tokens
    )
    if not is_supported or tokenizer.normalizer is not None or has_space_tokens:
        return bytes(256), bytes(256)
    after_space = bytearray(_KNOWN_NON_SPACE_BYTES)
    after_letter = bytearray(_MARKS_AND_LINE_BREAKS)
    for content in (token.content.encode() for token in added_tokens):
        after_space[content[0]] = 0
        for value in content:
            after_letter[value] = 0
    return bytes(after_space), bytes(after_letter)
