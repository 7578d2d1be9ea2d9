"""Split texts into bags of passages with character-shape, repetition and lexicon features."""

import string
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    find_sorted,
    get_binary_buffers,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
)
from starmart.llm.attention import Bags

PASSAGE_WORDS = 64
WORD_GROUPS = 16

# Character classes used for the shape features. Any other character is class 0.
_CLASSES = (
    " ",
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\_=<>[]{}",
    "#$%&*+@^`~",
)
_N_CLASSES = len(_CLASSES) + 1
_WORD_LENGTHS, _REPETITIONS = 16, 3
# Per-group word counts saturate at this value; higher counts add no information.
_MIN_WORDS = 4

N_FEATURES = _N_CLASSES + _N_CLASSES**2 + _WORD_LENGTHS + _REPETITIONS + WORD_GROUPS + 1


class Lexicon(NamedTuple):
    """Sorted word hashes from `hash_words`, and the group index of each word."""

    hashes: np.ndarray
    groups: np.ndarray


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of the distinct words, and each input word's index into them.

    Hashing ignores case and leading or trailing punctuation.
    """
    encoded = words.dictionary_encode()
    normalized = pc.utf8_lower(
        pc.ascii_trim(encoded.dictionary, string.punctuation)
    ).cast(pa.binary())
    hashes = np.fromiter(
        map(crc32, normalized.to_numpy(zero_copy_only=False)), np.int64
    )
    return hashes, encoded.indices.to_numpy()


def build_passage_bags(texts: pa.Array, lexicon: Lexicon) -> Bags:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and extract features.

    Features are the square roots of the relative frequencies of character classes, class bigrams,
    word lengths and repeated words, then of the scaled lexicon group counts and passage length.
    """
    words, word_offsets = split_words(texts)
    n_words = np.diff(word_offsets)
    text_ids = offsets_to_parent_indices(word_offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(n_passages)
    positions = np.arange(len(words)) - word_offsets[text_ids]
    passage_ids = (
        offsets[text_ids] + positions * n_passages[text_ids] // n_words[text_ids]
    )

    def count_per_passage(
        rows: np.ndarray, bins: np.ndarray | int = 0, n_bins: int = 1
    ) -> np.ndarray:
        counts = np.bincount(rows * n_bins + bins, minlength=offsets[-1] * n_bins)
        return counts.reshape(-1, n_bins).astype(np.float32)

    data, byte_offsets = get_binary_buffers(pc.binary_join_element_wise(words, "", " "))
    lengths = np.diff(byte_offsets)
    classes = _build_byte_class_table()[data]
    class_bigrams = np.roll(classes, 1) * _N_CLASSES + classes
    bigram_counts = count_per_passage(
        passage_ids.repeat(lengths), class_bigrams, _N_CLASSES**2
    )
    char_counts = np.hstack(
        [bigram_counts.reshape(-1, _N_CLASSES, _N_CLASSES).sum(axis=1), bigram_counts]
    )

    hashes, hash_indices = hash_words(words)
    word_hashes = hashes[hash_indices]
    bigram_ends = np.flatnonzero(passage_ids[1:] == passage_ids[:-1]) + 1
    bigram_hashes = (
        word_hashes[bigram_ends - 1] * 31 + word_hashes[bigram_ends]
    ) & 0xFFFFFFFF
    word_counts = [
        count_per_passage(
            passage_ids, np.minimum(lengths - 2, _WORD_LENGTHS - 1), _WORD_LENGTHS
        ),
        count_per_passage(
            passage_ids[
                bigram_ends[word_hashes[bigram_ends] == word_hashes[bigram_ends - 1]]
            ]
        ),
        count_per_passage(_find_repeats(passage_ids, word_hashes)),
        count_per_passage(_find_repeats(passage_ids[bigram_ends], bigram_hashes)),
    ]
    group_counts = count_per_passage(
        passage_ids, _lookup_word_groups(hashes, lexicon)[hash_indices], WORD_GROUPS + 1
    )[:, :-1]
    passage_lengths = count_per_passage(passage_ids)
    ratios = [
        char_counts / np.maximum(bigram_counts.sum(axis=1, keepdims=True), 1),
        np.hstack(word_counts) / np.maximum(passage_lengths, 1),
        np.minimum(group_counts / _MIN_WORDS, 1),
        passage_lengths / PASSAGE_WORDS,
    ]
    return Bags(np.sqrt(np.hstack(ratios)), offsets)


def _lookup_word_groups(hashes: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Return each word's group, or `WORD_GROUPS` for out-of-vocabulary words."""
    if not len(lexicon.hashes):
        return np.full(len(hashes), WORD_GROUPS)
    indices, in_lexicon = find_sorted(lexicon.hashes, hashes)
    return np.where(in_lexicon, lexicon.groups[indices], WORD_GROUPS)


def _find_repeats(passage_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the passage id of each 32-bit value that duplicates an earlier one in its passage."""
    sorted_keys = np.sort(passage_ids << 32 | values)
    return sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32


def _build_byte_class_table() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CLASSES, start=1):
        classes[list(characters.encode())] = class_id
    return classes
