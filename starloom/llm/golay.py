"""Fuzzy keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the code's 4,096 codewords. Decoding a word and its 23
one-bit neighbours gives one or six codewords. Two words that differ in at most two bits share a neighbour, and
therefore a codeword (Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing").
"""

from __future__ import annotations

import itertools

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
# (bit offset, width) of each of the three fingerprint segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def error_patterns(width: int, max_errors: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_errors`` bits set."""
    bit_combinations = (
        bits
        for weight in range(max_errors + 1)
        for bits in itertools.combinations(range(width), weight)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that give its nearby codewords. A single mask is repeated six times."""
    errors = error_patterns(WORD_BITS, 3)
    flips = error_patterns(WORD_BITS, 1)
    error_by_syndrome = errors[np.argsort(_syndromes(errors))]
    corrections = (
        flips ^ error_by_syndrome[np.arange(len(errors))[:, None] ^ _syndromes(flips)]
    )
    return np.array([(sorted(set(row)) * 6)[:6] for row in corrections.tolist()])


_CORRECTIONS = _correction_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return a row of six 12-bit codeword indices, possibly with duplicates, for each 23-bit word."""
    return (words[:, None] ^ _CORRECTIONS[_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of keys per fingerprint. Any two within Hamming distance ``max_distance`` (at most 5) share a key.

    Each key combines an anchor segment with a codeword near the next segment. Two bit errors leave at least one of the
    three segments intact, so up to that distance the anchor is used as is, giving about 16 distinct 33-bit keys. Five
    errors leave two segments within the code's tolerance, so for distances above two the anchor is decoded as well.
    """
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    keys = []
    for segment_idx, (segment, next_segment) in enumerate(
        itertools.pairwise([*segments, segments[0]])
    ):
        anchors = (
            [segment]
            if max_distance <= TOLERATED_ERRORS
            else nearby_codewords(segment).T
        )
        codewords = nearby_codewords(next_segment)
        keys += [
            ((segment_idx << WORD_BITS | anchor) << INDEX_BITS)[:, None] | codewords
            for anchor in anchors
        ]
    return np.hstack(keys)
