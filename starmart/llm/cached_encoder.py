"""Run a `tokenizers` tokenizer inside a Spark task, caching the ids of recently seen words."""

import os
import re
from collections.abc import Callable, Iterable
from operator import attrgetter
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    merge_by_mask,
    concat_lists,
    get_list_offsets,
    to_list_array,
    lengths_to_offsets,
)
from starmart.llm.word_bpe import bytes_to_unicode

# Number of cache slots, and the maximum bytes and token ids of the word stored in each.
_SLOTS, _SLOT_BYTES, _SLOT_IDS = 1 << 20, 24, 12
# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Latin, Cyrillic and Chinese characters that are classified as letters in every Unicode version.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſЀ-џ一-龥]+$"
# ASCII punctuation that never appears in a contraction or an added token.
_PUNCTUATION = b'!"#$%&()*+,-./'


class WordCache:
    """A fixed-size, direct-mapped cache of token ids by word. A collision evicts the old entry."""

    def __init__(self, vocab_size: int):
        self._no_id = vocab_size
        self._words = np.full((_SLOTS, _SLOT_BYTES), _PAD_BYTE, np.uint8).view(
            np.uint64
        )
        self._ids = np.zeros((_SLOTS, _SLOT_IDS), np.min_scalar_type(vocab_size))

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct `words`, calling `encode` for cache misses."""
        data, offsets = get_binary_buffers(words)
        keys = _pad_sequences(data, offsets, _SLOT_BYTES, _PAD_BYTE).view(np.uint64)
        slots = ((keys ^ keys >> 31) @ _HASH_MULTIPLIERS >> 32).view(np.int64) * len(
            self._ids
        ) >> 32
        fits_slot = np.diff(offsets) <= _SLOT_BYTES
        is_hit = fits_slot & (self._words.take(slots, axis=0) == keys).all(axis=1)
        rows = self._ids.take(slots[is_hit], axis=0)
        is_token = rows != self._no_id
        cached_ids = to_list_array(
            rows[is_token].astype(np.int32), lengths_to_offsets(is_token.sum(axis=1))
        )
        new_ids = encode(words.filter(~is_hit))
        self._store(
            slots[fits_slot & ~is_hit],
            keys[fits_slot & ~is_hit],
            new_ids.filter(fits_slot[~is_hit]),
        )
        return merge_by_mask(is_hit, cached_ids, new_ids)

    def _store(self, slots: np.ndarray, keys: np.ndarray, ids: pa.ListArray) -> None:
        offsets = get_list_offsets(ids)
        rows = _pad_sequences(ids.flatten().to_numpy(), offsets, _SLOT_IDS, self._no_id)
        cacheable = np.flatnonzero(np.diff(offsets) <= _SLOT_IDS)
        unique_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        self._words[unique_slots], self._ids[unique_slots] = (
            keys[cacheable[first_idx]],
            rows[cacheable[first_idx]],
        )


class CachedEncoder:
    """Produces the same ids as the wrapped tokenizer, caching per word for plain byte-level BPE."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism, since Spark allocates one core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and (pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space)
            == (True, False)
            and all(
                re.fullmatch(r"<[\w|]+>", token.content, re.ASCII)
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )
        self._letters = np.array([ord(char) for char in bytes_to_unicode()], "<u2")
        self._cache = WordCache(tokenizer.get_vocab_size())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._encode_each(texts)
        words, offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._cache.ids_of(dict_encoded.dictionary, self._encode_words)
        return concat_lists(ids.take(dict_encoded.indices), offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, bypassing the pre-tokenizer for those that are a single run of letters."""
        is_single_word = pc.match_substring_regex(
            words.cast(pa.string()), _SINGLE_WORD_PATTERN
        ).to_numpy(False)
        data, offsets = get_binary_buffers(words.filter(is_single_word))
        byte_level_words = str(
            np.insert(self._letters[data], offsets[1:], ord(" ")), "utf-16-le"
        ).split()
        token_lists = map(self._tokenizer.model.tokenize, byte_level_words)
        ids = _to_id_list_array(map(attrgetter("id"), tokens) for tokens in token_lists)
        return merge_by_mask(
            is_single_word, ids, self._encode_each(words.filter(~is_single_word))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return _to_id_list_array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.string()).to_pylist()
        )


def _to_id_list_array(id_lists: Iterable[Iterable[int]]) -> pa.ListArray:
    flat_ids, offsets = [], [0]
    for ids in id_lists:
        flat_ids += ids
        offsets.append(len(flat_ids))
    return to_list_array(np.array(flat_ids, np.int32), np.array(offsets))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable segments and return them with per-text offsets."""
    data, offsets = get_binary_buffers(texts)
    candidates = np.flatnonzero(data <= max(_PUNCTUATION))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        candidates[_is_word_boundary(data, candidates)]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _is_word_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether byte-level BPE starts a new word at each position, regardless of context.

    This holds for whitespace after a visible character and for punctuation after a letter.
    """
    byte, prev_byte, prev_prev_byte = (
        data.take(positions - lag, mode="clip") for lag in range(3)
    )
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    maybe_whitespace = (prev_byte >= 0x80) & _is_in_byte_set(
        b"\x80\x81\x9a\xa0\xc2", prev_prev_byte
    )
    after_visible = (
        _is_in_byte_set(b" \n", byte) & (prev_byte > ord(" ")) & ~maybe_whitespace
    )
    return after_visible | _is_in_byte_set(_PUNCTUATION, byte) & _is_in_byte_set(
        ascii_letters.encode(), prev_byte
    )


def _is_in_byte_set(byte_set: bytes, data: np.ndarray) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set)).take(data)


def _pad_sequences(
    values: np.ndarray, offsets: np.ndarray, width: int, pad_value: int
) -> np.ndarray:
    """Return one row per sequence, truncated to `width` or right-padded with `pad_value`."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return np.where(np.arange(width) < np.diff(offsets)[:, None], rows, pad_value)
