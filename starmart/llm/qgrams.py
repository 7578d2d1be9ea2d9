"""Approximate string matching of many short passages against one long text, within a single task.

By the q-gram lemma, a passage of m characters shares at least m + 1 - q(k + 1) q-grams with any
text within k edits of it. These lie on at most k + 1 adjacent diagonals, where a diagonal is the
position in the text minus the position in the passage. Shared q-grams are therefore counted in
half-overlapping bands of 2(k + 1) diagonals, and only bands that reach the bound are aligned.
The filter has no false negatives (Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding
all epsilon-matches over a given length", 2006).

An item's passages overlap, so its q-grams are indexed only once. Band hits are first counted per
item. Within the bands that reach the bound, each passage that contains enough hits is aligned.
"""

from collections.abc import Iterator

import numpy as np

from starmart.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Outside the Unicode range, so it never matches a passage character.
SENTINEL_CODE_POINT = 0x110000

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_SLOT_BITS = 23
# These limit memory use per batch. Larger inputs are split into multiple batches.
_CHARS_PER_BATCH = 1 << 18
_HITS_PER_BATCH = 1 << 20
_BANDS_PER_BATCH = 2048
# Number of DP rows (passage characters) to process before pruning alignments over their edit limit.
_ROWS_PER_BATCH = 20
# Bias added to a half-band index, which may be negative, so that it fits in 32 unsigned bits.
_MIDDLE = 1 << 31


class PassageIndex:
    """A q-gram index over items of at least `q` characters and their sliding-window passages.

    A passage has `passage_chars` characters, or is the whole item if that is shorter. The window
    has a stride of one character, so an excerpt gets the full edit budget at any offset.
    `edit_rate` is either a scalar or one value per item.

    `verbatim` gives the start (ascending) and end offsets in `codes` of extra passages that must
    match exactly. Each lies within one item and has between `q` and `passage_chars` characters.
    """

    def __init__(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        q: int,
        edit_rate: float | np.ndarray,
        passage_chars: int,
        verbatim: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self.q, self.codes = q, codes
        item_lengths = np.diff(offsets)
        lengths = np.minimum(item_lengths, passage_chars)
        # Cap the edits so at least one q-gram stays intact; otherwise the lemma gives no guarantee.
        max_edits = np.minimum((lengths * edit_rate).astype(int), lengths // q - 1)
        self.item_bounds = lengths + 1 - q * (max_edits + 1)
        self.half_band = int(max_edits.max()) + 1
        self.longest = int(lengths.max())

        n_passages = item_lengths - lengths + 1
        self.item_passages = lengths_to_offsets(n_passages)
        self.items = offsets_to_parent_indices(self.item_passages)
        self.lengths, self.budgets = lengths[self.items], max_edits[self.items]
        self.starts = concat_ranges(offsets[:-1], n_passages)
        self.verbatim_at = np.full(len(codes), -1, np.int32)
        if verbatim:
            self._add_verbatim(offsets, *verbatim)
        self.ends = self.starts + self.lengths

        gram_starts = concat_ranges(offsets[:-1], item_lengths - q + 1)
        self.slot_bits = min(len(gram_starts).bit_length() + 6, _MAX_SLOT_BITS)
        slots = self._slots(codes)[gram_starts]
        self.gram_start = gram_starts[np.argsort(slots)]
        self.gram_item = offsets_to_parent_indices(offsets)[self.gram_start]
        slot_counts = np.bincount(slots, minlength=1 << self.slot_bits)
        self.filled = slot_counts > 0
        self.slot_offsets = lengths_to_offsets(slot_counts).astype(np.int32)

    def search(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the best match per band, as arrays whose rows are passage, start, end and edits."""
        for passages, diagonals in self._promising_bands(text, 0, len(text)):
            batches = (
                slice(n, n + _BANDS_PER_BATCH)
                for n in range(0, len(passages), _BANDS_PER_BATCH)
            )
            if matches := [
                self._aligned(text, passages[batch], diagonals[batch])
                for batch in batches
            ]:
                yield _select_best_matches(np.hstack(matches))

    def _add_verbatim(
        self, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Append exact-match passages, and lower any item bound that would filter one out."""
        items = np.searchsorted(offsets, starts, "right") - 1
        lengths = ends - starts
        np.minimum.at(self.item_bounds, items, lengths + 1 - self.q)
        self.verbatim_at[starts] = len(self.items) + np.arange(len(starts))
        self.items, self.starts = np.r_[self.items, items], np.r_[self.starts, starts]
        self.lengths = np.r_[self.lengths, lengths]
        self.budgets = np.r_[self.budgets, np.zeros_like(lengths)]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only inflate counts, so no match is lost."""
        hashes = np.zeros(max(len(codes) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> 32 - self.slot_bits

    def _promising_bands(
        self, text: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and lowest diagonal of each band in the range that meets its bound."""
        if stop - start <= _CHARS_PER_BATCH + 4 * self.longest:
            max_hits = _HITS_PER_BATCH if stop - start > 4 * self.longest else np.inf
            if candidates := self._passage_bands(text[start:stop], max_hits):
                passages, min_diagonals = candidates
                yield passages, min_diagonals + start
                return
        # Split the range into halves that overlap by the longest possible match.
        middle = (start + stop) // 2
        overlap = (self.longest + self.half_band + 1) // 2
        yield from self._promising_bands(text, start, middle + overlap)
        yield from self._promising_bands(text, middle - overlap, stop)

    def _passage_bands(
        self, text: np.ndarray, max_hits: float
    ) -> tuple[np.ndarray, ...] | None:
        """Compute `_promising_bands` in one batch, or return None if it would exceed `max_hits`."""
        slots = self._slots(text)
        positions = np.flatnonzero(self.filled.take(slots))
        range_starts = self.slot_offsets.take(slots[positions])
        counts = self.slot_offsets.take(slots[positions] + 1) - range_starts
        if counts.sum() > max_hits:
            return None
        bands, gram_starts = self._dense_hits(
            positions.repeat(counts), concat_ranges(range_starts, counts)
        )
        candidate_bands, range_starts, counts = self._full_passages(bands, gram_starts)
        if counts.sum() > max_hits:
            return None
        # An exact-match passage is a candidate wherever its first q-gram occurs.
        is_verbatim_start = self.verbatim_at[gram_starts] >= 0
        passages = np.r_[
            concat_ranges(range_starts, counts),
            self.verbatim_at[gram_starts[is_verbatim_start]],
        ]
        bands = np.r_[candidate_bands.repeat(counts), bands[is_verbatim_start]]
        return (
            passages,
            ((bands & 0xFFFFFFFF) - _MIDDLE) * self.half_band + self.starts[passages],
        )

    def _dense_hits(
        self, positions: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the band and q-gram start of each hit in a band that meets its item's bound.

        Hits are sorted by band, then by q-gram start. A band key packs the item index into the
        high 32 bits and the lower half-band index into the low 32 bits.
        """
        gram_starts = self.gram_start[entries]
        half_bands = (
            self.gram_item[entries] << 32
            | (positions - gram_starts) // self.half_band + _MIDDLE
        )
        candidate_bands = np.r_[-1, _find_candidate_bands(half_bands, self.item_bounds)]
        lower, upper = (
            np.flatnonzero(find_sorted(candidate_bands, half_bands - half)[1])
            for half in (0, 1)
        )
        bands = np.r_[half_bands[lower], half_bands[upper] - 1]
        hits = np.r_[lower, upper]
        order = np.lexsort((gram_starts[hits], bands))
        return bands[order], gram_starts[hits[order]]

    def _full_passages(
        self, bands: np.ndarray, gram_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ranges of passages that meet the bound in a band, as (band, first passage, count).

        A passage meets a bound of b if it contains both hit i and hit i + b - 1 for some i.
        """
        last_hits = np.arange(len(bands)) + self.item_bounds[bands >> 32] - 1
        first_hits = np.flatnonzero(
            (last_hits < len(bands)) & (bands.take(last_hits, mode="clip") == bands)
        )
        bands = bands[first_hits]
        span_starts = gram_starts[first_hits]
        span_ends = gram_starts[last_hits[first_hits]] + self.q
        item_starts = self.item_passages[bands >> 32]
        item_stops = self.item_passages[(bands >> 32) + 1]
        range_starts = item_starts + np.maximum(span_ends - self.ends[item_starts], 0)
        range_stops = np.minimum(
            item_starts + span_starts - self.starts[item_starts] + 1, item_stops
        )
        # Ranges are monotonic within a band, so clip each start to the previous stop to deduplicate.
        range_starts[1:] = np.maximum(
            range_starts[1:], range_stops[:-1] * (bands[1:] == bands[:-1])
        )
        return bands, range_starts, np.maximum(range_stops - range_starts, 0)

    def _aligned(
        self, text: np.ndarray, passages: np.ndarray, min_diagonals: np.ndarray
    ) -> np.ndarray:
        """Align whole passages to any substring of the text by banded semi-global edit distance."""
        width = 2 * self.half_band
        lengths = self.lengths[passages]
        max_edits = self.budgets[passages]
        # Each DP cell stores edits * width + the starting diagonal of its alignment.
        edit_cost = np.min_scalar_type((self.longest + width) * width).type(width)
        diagonal = np.arange(width, dtype=edit_cost.dtype)[:, None]
        # Any run of insertions within the edit limit is a sum of these powers of two.
        shifts = [1 << bit for bit in range((self.half_band - 1).bit_length())]
        cells = diagonal.repeat(len(passages), axis=1)
        last_row = np.full_like(cells, edit_cost * self.half_band)
        active = np.arange(len(passages))
        for row_start in range(0, self.longest, _ROWS_PER_BATCH):
            row_stop = min(row_start + _ROWS_PER_BATCH, self.longest)
            remaining = lengths[active] - row_start
            text_indices = (
                min_diagonals[active] + np.arange(row_start, row_stop + width)[:, None]
            )
            text_chars = text.take(text_indices, mode="clip")
            text_chars[(text_indices < 0) | (text_indices >= len(text))] = (
                SENTINEL_CODE_POINT
            )
            code_indices = (
                self.starts[passages[active]] + np.arange(row_start, row_stop)[:, None]
            )
            for row, passage_chars in enumerate(
                self.codes.take(code_indices, mode="clip")
            ):
                next_cells = cells + edit_cost * (
                    text_chars[row : row + width] != passage_chars
                )
                np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
                cells = next_cells
                for shift in shifts:
                    np.minimum(
                        cells[shift:],
                        cells[:-shift] + edit_cost * shift,
                        out=cells[shift:],
                    )
                if (is_finished := remaining == row + 1).any():
                    last_row[:, active[is_finished]] = cells[:, is_finished]
            within_limit = cells.min(axis=0) // width <= max_edits[active]
            active = active[within_limit]
            cells = cells.compress(within_limit, axis=1)
            if not len(active):
                break
        edits, start_diagonals = np.divmod(last_row.min(axis=0), width)
        ends = min_diagonals + lengths + last_row.argmin(axis=0)
        matches = np.array(
            [
                passages,
                (min_diagonals + start_diagonals).clip(0),
                ends.clip(0, len(text)),
                edits,
            ]
        )
        return matches[:, edits <= max_edits]


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Deduplicate matches from overlapping bands by passage and start.

    Keeps the match with the fewest edits, breaking ties by shortest length.
    """
    passages, starts, ends, edits = matches
    matches = matches[:, np.lexsort((ends, edits, starts, passages))]
    return matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]


def _find_candidate_bands(hits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the lower of each pair of adjacent half bands whose hits reach their item's bound."""
    hits = np.sort(hits)
    offsets = find_run_offsets(hits)
    half_bands = hits[offsets[:-1]]
    counts = np.diff(offsets)
    band_counts = counts.copy()
    band_counts[:-1] += counts[1:] * (np.diff(half_bands) == 1)
    bounds = bounds[half_bands >> 32]
    return np.union1d(
        half_bands[band_counts >= bounds], half_bands[counts >= bounds] - 1
    )
