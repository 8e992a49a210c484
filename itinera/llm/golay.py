"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code, based on Berkovich and El-Qawasmeh (2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and all its
single-bit-flip variants yields either one or six distinct indices. Two words that differ in at most two bits share a
variant, and therefore an index.

A fingerprint is split into three segments. By the pigeonhole principle, two differing bits leave at least one segment
unchanged, so each key combines one exact segment with the decoded indices of the other two. Unrelated fingerprints
collide on such a key about once per ten billion pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

# Maximum Hamming distance at which two fingerprints are guaranteed to share a key.
MAX_HAMMING_DISTANCE = 2

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (bit + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << bit
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error pattern of up to three bits. The code is perfect, so the mapping is one-to-one."""
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


_MESSAGES = np.arange(1 << _INDEX_BITS) << _CHECK_BITS
CODEWORDS = _MESSAGES | _compute_syndromes(_MESSAGES)
_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index in ``CODEWORDS`` of each word's nearest codeword."""
    syndromes = words ^ CODEWORDS[words >> _CHECK_BITS]
    return (words ^ _SYNDROME_TABLE[syndromes]) >> _CHECK_BITS


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-flip variants and their keys, one row per fingerprint. Each row has at most 33 distinct keys."""
    all_variants, all_keys = [], []
    for segment_index, exact_segment in enumerate(_SEGMENTS):
        flip_masks = np.array(
            [0, *(1 << bit for bit in range(64) if bit not in exact_segment)], np.uint64
        ).view(np.int64)
        variants = fingerprints[:, None] ^ flip_masks
        keys = segment_index
        for segment in _SEGMENTS:
            words = variants >> segment.start & (1 << len(segment)) - 1
            keys = (
                keys << _WORD_BITS | words
                if segment is exact_segment
                else keys << _INDEX_BITS | decode(words)
            )
        all_variants.append(variants)
        all_keys.append(keys)
    return np.hstack(all_variants), np.hstack(all_keys)
