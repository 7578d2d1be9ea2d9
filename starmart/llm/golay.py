"""Fuzzy keys from the binary Golay code: fingerprints within Hamming distance 3 always share a key.

The code is perfect, so every 23-bit word decodes to exactly one of 4,096 codewords. Decoding a word
and its 23 neighbors gives one or six codeword indices. Two words at most two bits apart have a
neighbor in common, and therefore an index (Berkovich and El-Qawasmeh, "Reversing the
error-correction scheme for a fault-tolerant indexing", 2000).

A fingerprint is split into three segments. Three bit errors can be distributed in two ways:

- Some segment has no errors, and the next (wrapping around) has at most two. The first key type
  combines a segment's exact value with each index of the next segment (33 bits).
- Each segment has exactly one error. Then, per segment, each fingerprint's own index is among the
  other's indices, and all three parities differ. The fingerprint whose first segment has odd parity
  emits all indices for the first two segments, the other emits all indices for the third, and both
  emit only their own index elsewhere. The second key type combines one emitted index per segment
  with the parities relative to the first segment (38 bits).

This yields about 33 keys per fingerprint. Two random fingerprints share a key with a probability of
about one in thirty million.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the (23, 12) code.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_INDICES = 6
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_KIND_SHIFT = 40


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build the per-syndrome XOR masks that map a word's top 12 bits to its codeword indices.

    Each row starts with the mask for the word's own index and is padded with -1.
    """
    bits = 1 << np.arange(_WORD_BITS)
    errors = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bits, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    neighbor_masks = (
        bits ^ errors[_compute_syndromes(errors[:, None] ^ bits)]
    ) >> _CHECK_BITS
    table = np.full((len(errors), _MAX_INDICES), -1, np.int16)
    for row, own_mask, other_masks in zip(
        table, errors >> _CHECK_BITS, neighbor_masks.tolist(), strict=True
    ):
        unique_masks = list(dict.fromkeys([own_mask, *other_masks]))
        row[: len(unique_masks)] = unique_masks
    return table


_CORRECTIONS = _build_correction_table()


def find_neighbor_indices(words: np.ndarray) -> np.ndarray:
    """Return the codeword indices of each word and its neighbors. Unused entries are negative."""
    return words[:, None] >> _CHECK_BITS ^ _CORRECTIONS[_compute_syndromes(words)]


def generate_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fuzzy keys and the 64-bit fingerprint each key belongs to."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = [find_neighbor_indices(segment) for segment in segments]
    # Unused entries are negative, so any key built from one is also negative and is dropped below.
    keys = [
        i << _KIND_SHIFT | segments[i - 1][:, None] << _INDEX_BITS | indices[i]
        for i in range(len(segments))
    ]
    parities = [
        np.bitwise_count(segment).astype(np.int64)[:, None] & 1 for segment in segments
    ]
    combined = (parities[0] ^ parities[1]) << 1 | parities[0] ^ parities[2]
    for neighbors, emit_all in zip(
        indices, (parities[0], parities[0], 1 - parities[0]), strict=True
    ):
        emitted_indices = np.where(
            emit_all | (np.arange(_MAX_INDICES) == 0), neighbors, -1
        )
        combined = combined[:, :, None] << _INDEX_BITS | emitted_indices[:, None, :]
        combined = combined.reshape(len(fingerprints), -1)
    keys = np.hstack([*keys, len(segments) << _KIND_SHIFT | combined])
    is_valid = keys >= 0
    return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))
