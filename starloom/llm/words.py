"""Vectorized word splitting and n-gram hashing for batches of text, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def byte_set(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = byte_set(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_set(rb"[0-9A-Za-z\x80-\xFF]")
NON_NEWLINE = byte_set(rb"[^\n]")


class Words:
    """Words indexed consecutively across a batch. A word is a maximal run of ``word_bytes``; null texts have none.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` has ``counts[t]`` words
    starting at ``offsets[t]``, and its bytes start at ``byte_offsets[t]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ) -> None:
        data, self.byte_offsets = utf8_buffers(texts)
        self.data = data.lower() if lower else data
        self._inside = np.frombuffer(self.data.translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = parent_indices(self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary as a binary array."""
        word_data = np.frombuffer(self.data, np.uint8)[self._inside]
        dict_array = binary_array(
            word_data, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        indices, vocabulary = self.encoded()
        return hash_values(vocabulary)[indices]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the words joined with a space after each, and their start offsets followed by the final end offset."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        joined = np.full(offsets[-1], ord(" "), np.uint8)
        joined[is_word_byte] = np.frombuffer(self.data, np.uint8)[self._inside]
        return joined.tobytes(), offsets

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the words at ``positions`` belong to each text."""
        return np.bincount(self.owners[positions], minlength=len(self.counts))


def utf8_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and text offsets, including the final end offset. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each, to limit a task's memory use. Texts are never split."""
    lengths = pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_numpy()
    starts = np.unique(
        lengths_to_offsets(lengths)[:-1] // target_bytes, return_index=True
    )[1].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute the Rabin-Karp hash (mod 2**64) of each window of ``length`` values, in constant time per window."""
    count = max(len(values) - length + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.full(len(values), _BASE, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    return (prefix_sums[length:] - prefix_sums[:count]) * np.full(
        count, _INVERSE_BASE, np.uint64
    ).cumprod()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
