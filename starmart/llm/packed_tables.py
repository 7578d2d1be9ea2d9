"""Aggregation and lookup by 64-bit hash, for workloads with several keys per word of the corpus.

One Spark row per key would make each shuffle many times larger than the corpus. Instead, each row
is a block: the sorted keys from one chunk of text that fall in one `shard`, or hash range. Keys are
delta-encoded, and numbers are packed to the smallest byte width that fits their block's maximum.

Keys are deduplicated within each chunk, which avoids hot keys. Aggregations and lookups stream
through the shards, so a task holds the distinct keys of only one shard at a time.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import (
    to_binary_array,
    find_sorted,
    get_binary_buffers,
    lengths_to_offsets,
    find_run_offsets,
)

Columns = dict[str, np.ndarray]
# Maps each value column's name to its 64-bit NumPy dtype.
Layout = Mapping[str, str]

_BYTE_LIMITS = np.array([1 << 8 * width for width in range(8)], np.uint64)
_LOW_BYTE_MASKS = (np.arange(8) < np.arange(9)[:, None]).view(np.uint64).ravel()


@dataclass(frozen=True, eq=False)
class PackedTable:
    """A key-value table with unique keys in `n_shards`, one `blocks` row per non-empty shard."""

    blocks: DataFrame
    n_shards: int
    layout: Layout


def block_schema(layout: Layout) -> str:
    """Return the DDL schema of the blocks produced by `to_blocks`."""
    return "shard long, size long, first long, gaps binary" + _value_schema(layout)


def to_blocks(keys: np.ndarray, values: Columns, n_shards: int) -> pa.RecordBatch:
    """Partition sorted, distinct, unsigned keys and their values into one block per shard."""
    shards = ((keys >> 32) * n_shards >> 32).view(np.int64)
    offsets = find_run_offsets(shards)
    starts = offsets[:-1]
    deltas = keys - np.roll(keys, 1)
    deltas[starts] = 0
    header = {
        "shard": shards[starts],
        "size": np.diff(offsets),
        "first": keys[starts].view(np.int64),
    }
    packed = {
        name: _pack(column, offsets)
        for name, column in {"gaps": deltas, **values}.items()
    }
    return pa.record_batch(header | packed)


def unpack_values(blocks: pa.RecordBatch, layout: Layout) -> Columns:
    """Decode each value column, concatenated across blocks."""
    sizes = blocks["size"].to_numpy()
    return {
        name: _unpack(blocks[name], sizes).view(dtype) for name, dtype in layout.items()
    }


def sum_by_key(keys: np.ndarray, values: Columns) -> tuple[np.ndarray, Columns]:
    """Return the sorted distinct keys and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = find_run_offsets(keys)[:-1]
    sums = {
        name: np.add.reduceat(column[order], starts) for name, column in values.items()
    }
    return keys[starts], sums


def aggregate_blocks(
    blocks_df: DataFrame,
    n_shards: int,
    layout: Layout,
    finalize: Callable[[Columns], Columns] = dict,
    output_layout: Layout | None = None,
) -> DataFrame:
    """Sum values by key into table blocks, using `finalize` to map the sums to `output_layout`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_batches in _group_by_shard(batches):
            keys = np.zeros(0, np.uint64)
            sums = {name: np.zeros(0, dtype) for name, dtype in layout.items()}
            for batch in shard_batches:
                values = unpack_values(batch, layout)
                combined = {name: np.r_[sums[name], values[name]] for name in layout}
                keys, sums = sum_by_key(np.r_[keys, _unpack_keys(batch)], combined)
            yield to_blocks(keys, finalize(sums), n_shards)

    partitioned_df = blocks_df.repartition("shard").sortWithinPartitions("shard")
    return partitioned_df.mapInArrow(
        aggregate_partition, block_schema(output_layout or layout)
    )


def lookup_keys(table: PackedTable, requests_df: DataFrame) -> DataFrame:
    """Return a block of values for each block of keys a `chunk` requests, with zeros for misses.

    Ordered by `shard`, a chunk's results align with its sorted keys, so the keys are not returned.
    """
    layout = table.layout

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in _group_by_shard(batches):
            keys = np.zeros(1, np.uint64)
            values = {name: np.zeros(1, dtype) for name, dtype in layout.items()}
            for batch in shard_batches:
                if batch["chunk"].null_count:
                    table_block, batch = batch[:1], batch[1:]
                    keys = _unpack_keys(table_block)
                    values = unpack_values(table_block, layout)
                indices, found = find_sorted(keys, _unpack_keys(batch))
                offsets = lengths_to_offsets(batch["size"].to_numpy())
                results = batch.select(["chunk", "shard", "size"])
                for name, column in values.items():
                    results = results.append_column(
                        name, _pack(column[indices] * found, offsets)
                    )
                yield results

    # The table's block has a null chunk, so it sorts before the lookup requests for its shard.
    combined_df = table.blocks.unionByName(requests_df, allowMissingColumns=True)
    partitioned_df = combined_df.repartition("shard").sortWithinPartitions(
        "shard", "chunk"
    )
    return partitioned_df.mapInArrow(
        lookup_partition, "chunk long, shard long, size long" + _value_schema(layout)
    )


def count_value_frequencies(table: PackedTable, col_name: str) -> DataFrame:
    """Count the keys (`n_keys`) for each distinct `value` of an integer column."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                column = unpack_values(batch.slice(i, 1), {col_name: "int64"})[col_name]
                yield pa.record_batch(
                    list(np.unique_counts(column)), ["value", "n_keys"]
                )

    counts_df = table.blocks.select("size", col_name).mapInArrow(
        count_values, "value long, n_keys long"
    )
    return counts_df.groupBy("value").sum("n_keys").toDF("value", "n_keys")


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group a shard-sorted stream of blocks into one iterator of batch slices per shard."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(find_run_offsets(batch["shard"].to_numpy()))
    )
    return (
        group for _, group in groupby(slices, lambda batch: batch["shard"][0].as_py())
    )


def _unpack_keys(blocks: pa.RecordBatch) -> np.ndarray:
    sizes = blocks["size"].to_numpy()
    prefix_sums = np.cumsum(_unpack(blocks["gaps"], sizes))
    first_keys = blocks["first"].to_numpy().view(np.uint64)
    return prefix_sums + np.repeat(
        first_keys - prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    max_values = np.maximum.reduceat(values.view("<u8"), offsets[:-1])
    widths = np.searchsorted(_BYTE_LIMITS, max_values, "right")
    sizes = np.diff(offsets)
    byte_mask = _LOW_BYTE_MASKS[widths].repeat(sizes).view(bool)
    return to_binary_array(
        values.view(np.uint8)[byte_mask], lengths_to_offsets(widths * sizes)
    )


def _unpack(packed: pa.Array, sizes: np.ndarray) -> np.ndarray:
    data, offsets = get_binary_buffers(packed)
    byte_mask = _LOW_BYTE_MASKS[np.diff(offsets) // sizes].repeat(sizes).view(bool)
    values = np.zeros(len(byte_mask), np.uint8)
    values[byte_mask] = data
    return values.view("<u8")


def _value_schema(layout: Layout) -> str:
    return "".join(f", {name} binary" for name in layout)
