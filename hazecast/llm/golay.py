"""Fuzzy hashing with the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword. A word's hash keys are the indices of all
codewords within distance 4, of which there are either one or six. Two words within distance 2 of each other always
share a key: that of the codeword nearest to a word halfway between them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
NUM_KEYS = 1 << (WORD_BITS - CHECK_BITS)
TOLERATED_ERRORS = 2

# The generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR_POLYNOMIAL = 0xAE3
_SEARCH_RADIUS = 4
_MAX_KEYS_PER_WORD = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def build_error_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of at most four bits, padded with -1."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [
            sum(masks)
            for weight in range(_SEARCH_RADIUS + 1)
            for masks in combinations(bit_masks, weight)
        ]
    )
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((1 << CHECK_BITS, _MAX_KEYS_PER_WORD), -1, np.int32)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table


def compute_fuzzy_keys(
    words: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all hash keys of the 23-bit ``words`` as parallel arrays of word indices and keys."""
    errors = table[_compute_syndromes(words)]
    word_idx, error_idx = np.nonzero(errors >= 0)
    return word_idx, (words[word_idx] ^ errors[word_idx, error_idx]) >> CHECK_BITS
