"""Executor-side implementation of a byte-level BPE tokenizer with an end-of-word suffix."""

import heapq
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from starmart.llm.arrays import (
    find_sorted,
    get_binary_buffers,
    get_list_offsets,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    split_words,
)

# Printable Latin characters, which behave the same across Unicode versions and regex engines.
_PLAIN_TEXT_PATTERN = r"^[\x21-\x7e\xa1-\x{17f}]*$"
_NO_RANK = 2**31 - 1
# Words up to this many bytes use the vectorized merge. Longer words are merged one at a time.
_SHORT_WORD_LIMIT = 64


def is_supported(definition: dict) -> bool:
    """Return whether `WordBpe` implements the pipeline in this tokenizer definition."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    whitespace_rule = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    expected_normalizer = {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, whitespace_rule, {"type": "Lowercase"}],
    }
    match pre_tokenizer.get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": _},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            unsupported_options = (
                "dropout",
                "continuing_subword_prefix",
                "ignore_merges",
            )
            return (
                definition["normalizer"] == expected_normalizer
                and definition["decoder"] is None
                and bool(model.get("end_of_word_suffix"))
                and not any(model.get(option) for option in unsupported_options)
            )
    return False


class WordBpe:
    """Pre-tokenization, BPE merging and decoding for a supported tokenizer definition."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.specials = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]
        self._inner_ids = np.array([vocabulary[char] for char in bytes_to_unicode()])
        self._final_ids = np.array(
            [vocabulary[char + suffix] for char in bytes_to_unicode()]
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges]
        )

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self.specials).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Normalize and pre-tokenize texts into dictionary-encoded words.

        Returns the distinct words as bytes, the dictionary index of each word occurrence, and the
        per-text offsets. Each special token is treated as a separate word.
        """
        pieces, offsets = split_words(texts)
        encoded_pieces = pieces.dictionary_encode()
        words = self._split_pieces(encoded_pieces.dictionary)
        encoded_words = words.flatten().cast(pa.binary()).dictionary_encode()
        indices = to_list_array(encoded_words.indices, get_list_offsets(words)).take(
            encoded_pieces.indices
        )
        return (
            encoded_words.dictionary,
            indices.flatten().to_numpy(),
            get_list_offsets(indices)[offsets],
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode non-special words as ids by applying BPE merges to their bytes in rank order."""
        data, offsets = get_binary_buffers(words)
        symbols = self._inner_ids[data]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self._final_ids[data[last_byte_idx]]
        word_idx = offsets_to_parent_indices(offsets)
        is_long = np.diff(offsets) > _SHORT_WORD_LIMIT
        self._merge_side_by_side(symbols, np.flatnonzero(~is_long[word_idx]), word_idx)
        for start, stop in zip(
            offsets[:-1][is_long], offsets[1:][is_long], strict=True
        ):
            self._merge_alone(symbols[start:stop])
        keep_mask = symbols >= 0
        return to_list_array(
            symbols[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._tokens))
        tokens = self._tokens.take(pa.array(flat_ids, mask=is_unknown))
        is_valid = tokens.is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(is_valid)[get_list_offsets(ids)]
        return pc.binary_join(to_list_array(tokens.drop_null(), offsets), " ")

    def _split_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Pre-tokenize each ASCII-whitespace-delimited piece into words."""
        plain_mask = pc.match_substring_regex(pieces, _PLAIN_TEXT_PATTERN)
        for special_token in self.specials:
            plain_mask = pc.and_not(
                plain_mask, pc.match_substring(pieces, special_token)
            )
        find_words = regex.compile(self._pattern).findall
        special_token_pattern = regex.compile(
            r"(\L<specials>)", specials=[*self.specials, "\n"]
        )
        # Outside the plain range, matching the tokenizer's output requires its own Unicode tables.
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True)

        def split_with_tokenizer(part: str) -> list[str]:
            if part in self.specials:
                return [part]
            return [
                word
                for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(part))
            ]

        words = [
            (
                find_words(piece.lower())
                if is_plain
                else list(
                    chain(
                        *map(split_with_tokenizer, special_token_pattern.split(piece))
                    )
                )
            )
            for piece, is_plain in zip(
                pieces.to_numpy(False), plain_mask.to_numpy(False), strict=True
            )
        ]
        return pa.array(words, pa.list_(pa.string()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx, exists = find_sorted(self._pairs, left << 32 | right)
        return np.where(exists, self._ranks[pair_idx], _NO_RANK)

    def _merge_side_by_side(
        self, symbols: np.ndarray, active: np.ndarray, word_idx: np.ndarray
    ) -> None:
        """Apply one merge per unfinished word in each vectorized pass. Removed symbols become -1."""
        ranks = np.zeros(len(active), np.int64)
        stale = np.arange(len(active))
        while len(active):
            offsets = find_run_offsets(word_idx[active])
            next_idx = active.take(stale + 1, mode="clip")
            ranks[stale] = self._rank(symbols[active[stale]], symbols[next_idx])
            ranks[offsets[1:] - 1] = _NO_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < _NO_RANK
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[active[merge_idx]], symbols[active[merge_idx + 1]] = (
                self._merged_ids[ranks[merge_idx]],
                -1,
            )
            keep_mask = can_merge.repeat(np.diff(offsets))
            changed = np.zeros(len(active), bool)
            keep_mask[merge_idx + 1] = False
            changed[merge_idx] = changed[merge_idx - 1] = True
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            stale = np.flatnonzero(changed[keep_mask])

    def _merge_alone(self, symbols: np.ndarray) -> None:
        """Merge one word of any length using a min-heap of pairs. Removed symbols become -1."""
        size = len(symbols)
        next_idx = list(range(1, size + 1))
        prev_idx = list(range(-1, size))
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), _NO_RANK]
        heap = sorted(zip(ranks, range(size), strict=True))
        while heap[0][0] < _NO_RANK:
            rank, left = heapq.heappop(heap)
            if ranks[left] != rank:
                continue
            right = next_idx[left]
            symbols[left], symbols[right] = self._merged_ids[rank], -1
            ranks[left] = ranks[right] = _NO_RANK
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for idx in (prev_idx[left], left):
                if idx >= 0 and next_idx[idx] < size:
                    ranks[idx] = int(self._rank(symbols[idx], symbols[next_idx[idx]]))
                    heapq.heappush(heap, (ranks[idx], idx))


def bytes_to_unicode() -> list[str]:
    """Map printable bytes to their own character and the rest to code points from U+0100 up."""
    extra_code_points = iter(range(256, 512))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return [
        chr(byte if byte in printable else next(extra_code_points))
        for byte in range(256)
    ]
