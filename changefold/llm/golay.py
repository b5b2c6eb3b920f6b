"""Fuzzy join keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, whose index is the
word's home bucket. The word and its 23 one-bit neighbours map to at most six buckets. So if two
words differ in at most one bit, each word's home bucket is among the other's six nearby buckets.
"""

from itertools import combinations

import numpy as np

_WORD_BITS = 23
_CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
# The (bit offset, width) of each of the three fingerprint segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _errors_by_syndrome() -> np.ndarray:
    bits = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(error_bits) for n in range(4) for error_bits in combinations(bits, n)]
    )
    return errors[np.argsort(_syndromes(errors))]


_ERRORS = _errors_by_syndrome()


def nearby_indices(words: np.ndarray, width: int = _WORD_BITS) -> np.ndarray:
    """Return one row per word: its codeword index, then those of its ``width`` one-bit flips."""
    flip_masks = np.array([0, *(1 << bit for bit in range(width))])
    errors = _ERRORS[_syndromes(words)[:, None] ^ _syndromes(flip_masks)]
    return (words[:, None] ^ flip_masks ^ errors) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return columns (fingerprint, key, is_home), with up to 18 rows per INT64 fingerprint.

    A key combines one exact segment with a nearby bucket of the next segment; ``is_home`` marks
    keys that use the home bucket. Two bit errors across three segments always leave an error-free
    segment whose successor has at most one error. So for two fingerprints within Hamming distance
    2, each has an ``is_home`` key among the other's keys.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    parts = []
    for segment_id, (_, width) in enumerate(_SEGMENTS):
        buckets = nearby_indices(segments[segment_id], width)
        sorted_buckets = np.sort(buckets, axis=1)
        row, column = np.nonzero(np.diff(sorted_buckets, axis=1, prepend=-1))
        bucket = sorted_buckets[row, column]
        key = (
            segment_id << _WORD_BITS | segments[segment_id - 1][row]
        ) << _WORD_BITS - _CHECK_BITS | bucket
        parts.append((fingerprints[row], key, bucket == buckets[row, 0]))
    return tuple(np.concatenate(column) for column in zip(*parts))
