"""A memory-mapped, minimal acyclic finite-state transducer (FST) from words to token ids.

Each arc consumes one byte and emits ids as soon as they are common to all words using that arc.
States with identical arcs are merged, so words share both prefixes and suffixes
(Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001).

The file is a sequence of little-endian 32-bit integers: the start state, the number of arcs, the
sorted arc keys (256 * state + byte), the target states, the output offsets, and the outputs.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    find_sorted,
    get_binary_buffers,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
)

# Word terminator. This byte never occurs in valid UTF-8.
_END_MARKER = b"\xff"


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a transducer mapping exactly the UTF-8 words in `lexicon` to their ids."""
    states: dict[tuple, int] = {}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        """Build or reuse the state for sorted entries that share a prefix of `depth` bytes."""
        arcs = []
        for byte, group in groupby(entries, lambda entry: entry[0][depth]):
            group = list(group)
            output_prefix = commonprefix([ids for _, ids in group])
            target = build_state(
                group if byte != _END_MARKER[0] else [], depth + 1, len(output_prefix)
            )
            arcs.append((byte, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted((word + _END_MARKER, tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    keys = [256 * state + byte for arcs, state in states.items() for byte, _, _ in arcs]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs]).tolist()
    values = chain([start, len(keys)], keys, targets, offsets, *outputs)
    return np.fromiter(values, "<i4").tobytes()


class Transducer:
    """A compiled transducer, memory-mapped so that workers on the same host share its pages."""

    def __init__(self, path: str):
        values = np.asarray(np.memmap(path, "<i4", "r"))
        self._start, self.n_arcs = map(int, values[:2])
        bounds = [self.n_arcs, 2 * self.n_arcs, 3 * self.n_arcs + 1]
        self._keys, self._targets, offsets, outputs = np.split(values[2:], bounds)
        self._outputs = to_list_array(outputs, offsets)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Run a vectorized lookup of binary `words`, returning a match mask and the matches' ids."""
        data, offsets = get_binary_buffers(
            pc.binary_join_element_wise(words, b"", _END_MARKER)
        )
        traversed_arcs = np.full(len(data), -1, np.int32)
        position = offsets[: -1 if self.n_arcs else 0]
        state = np.full(len(position), self._start, np.int32)
        while len(position):
            arc, exists = find_sorted(self._keys, 256 * state + data[position])
            traversed_arcs[position[exists]] = arc[exists]
            is_active = exists & (data[position] != _END_MARKER[0])
            position = position[is_active] + 1
            state = self._targets[arc[is_active]]
        is_match = traversed_arcs[offsets[1:] - 1] >= 0
        lengths = np.diff(offsets)
        outputs = self._outputs.take(traversed_arcs[is_match.repeat(lengths)])
        return is_match, concat_lists(outputs, lengths_to_offsets(lengths[is_match]))
