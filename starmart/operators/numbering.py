"""Gap-free row numbers and running totals over a whole table, without a single-partition window.

Every `order_by` must define a total order, so that results are independent of input partitioning.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    row_number,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.scratch import is_tiny, measure

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33
# `RangeBlocks` bounds are sampled. Blocks have about this many rows or more; each task gets a few.
_BLOCK_ROWS = 32 * 1024
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16
_LONG_MIN = -(2**63)


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add row numbers 1..n sorted by `order_by`, and running sums of integer columns.

    Spark's sort range-partitions the rows, which are then checkpointed. Per-partition totals give
    each partition its offset. A tiny DataFrame uses one partition, which skips the sort's sampling.
    `running` maps new column names to the columns to sum.
    """
    running = running or {}
    sorted_df = (
        df.coalesce(1).sortWithinPartitions(*order_by)
        if is_tiny(df)
        else df.orderBy(*order_by)
    )
    indexed_df, last_partition = _checkpoint_with_positions(sorted_df)
    totals = [count("*"), *(F.sum(column) for column in running.values())]
    row_offset, *sum_offsets = _compute_partition_offsets(
        indexed_df, last_partition, totals
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {output_col: row_offset + col("_step")}
    for (total_col, column), offset in zip(running.items(), sum_offsets, strict=True):
        new_cols[total_col] = offset + F.sum(zeroifnull(column)).over(running_window)
    return indexed_df.withColumns(new_cols).drop("_slice", "_step")


def _checkpoint_with_positions(sorted_df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint rows with their partition id and position in it; also return the last such id."""
    partition_stats = Observation()
    indexed_df = sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        f"(monotonically_increasing_id() & {2**_ROW_INDEX_BITS - 1}) + 1 AS _step",
    )
    checkpointed_df = measure(
        indexed_df.observe(partition_stats, F.max("_slice").alias("last"))
    ).frame
    return checkpointed_df, partition_stats.get["last"] or 0


def _compute_partition_offsets(
    indexed_df: DataFrame, last_partition: int, totals: Sequence[Column]
) -> list[Column]:
    """Sum each total over the partitions preceding a row's own. Collects one row per partition."""
    partition_totals = [[0] * last_partition for _ in totals]
    if last_partition:
        totals_df = (
            indexed_df.filter(col("_slice") < last_partition)
            .groupBy("_slice")
            .agg(*totals)
        )
        for partition_id, *values in totals_df.collect():
            for series, value in zip(partition_totals, values, strict=True):
                series[partition_id] = value or 0
    return [
        _array_literal(accumulate(series, initial=0))[col("_slice")]
        for series in partition_totals
    ]


def _array_literal(numbers: Iterable[int]) -> Column:
    """Build a constant array in a form that Spark plans quickly even if it is long."""
    return split(lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def add_surrogate_key(
    members: DataFrame, key_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign dimension members consecutive 32-bit keys from `after` + 1, sorted by `order_by`."""
    key_sql = f"coalesce(try_cast({key_col} + {after} AS int), raise_error('{key_col} passes 32 bits'))"
    return add_row_numbers(members, key_col, order_by).withColumn(
        key_col, expr(key_sql)
    )


class RangeBlocks(NamedTuple):
    """Ranges over integer columns with roughly equal row counts, however the values are clustered.

    `bounds` are the lower bounds of all blocks but the first, and `offsets` count the rows before
    each block. There are at most a few blocks per shuffle partition.
    """

    bounds: list[tuple[int, ...]]
    offsets: list[int]

    @classmethod
    def of(cls, df: DataFrame, *order_by: Column | str) -> Self:
        """Compute the block bounds and offsets, reading only the `order_by` columns."""
        sort_cols = [f"_order_{i}" for i in range(len(order_by))]
        keys_df = df.select(*map(_coalesce_to_min, order_by)).toDF(*sort_cols)
        n_rows = df.count()
        n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_blocks = min(n_rows // _BLOCK_ROWS, _BLOCKS_PER_TASK * n_tasks)
        if n_blocks < 2:
            return cls([(_LONG_MIN,)], [0, 0])
        rows_per_sample = max(n_rows // (n_blocks * _SAMPLES_PER_BLOCK), 1)
        sample = keys_df.filter(xxhash64(*sort_cols) % rows_per_sample == 0).collect()
        bounds = sorted(set(map(tuple, sample)))[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
        block_sizes = dict(
            cls(bounds, [])
            .assign(keys_df, sort_cols)
            .groupBy("_block")
            .count()
            .collect()
        )
        offsets = accumulate(
            (block_sizes.get(block, 0) for block in range(len(bounds))), initial=0
        )
        return cls(bounds, list(offsets))

    def assign(self, df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        """Add each row's `_block`, found by a binary search of the bounds."""
        df = df.withColumn("_block", lit(0))
        block = col("_block")
        if not self.bounds:
            return df
        bound_arrays = [
            _array_literal(column) for column in zip(*self.bounds, strict=True)
        ]
        values = [_coalesce_to_min(column) for column in order_by[: len(bound_arrays)]]
        df = df.withColumn("_value", _build_sort_key(values))
        for bit in reversed(range(len(self.bounds).bit_length())):
            index = block + (2**bit - 1)
            bound = _build_sort_key([get(array, index) for array in bound_arrays])
            at_or_above_bound = (index < len(self.bounds)) & (bound <= col("_value"))
            df = df.withColumn(
                "_block", block + when(at_or_above_bound, 2**bit).otherwise(0)
            )
        return df.drop("_value")


def _build_sort_key(values: Sequence[Column]) -> Column:
    return struct(*values) if len(values) > 1 else values[0]


def _coalesce_to_min(column: Column | str) -> Column:
    return coalesce(column, lit(_LONG_MIN))


def add_sequential_id(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[Column | str],
    after: int = 0,
    blocks: RangeBlocks | None = None,
) -> DataFrame:
    """Add sequential ids from `after` + 1 to a large table, with one shuffle and no checkpoint.

    The first `order_by` column must be a non-null integer with at most a few rows per value, such
    as a row id. Pass `blocks` if a cheaper DataFrame has the same values, for example `df` before
    its joins, or if several leading `order_by` columns are needed to distinguish the rows.
    """
    blocks = blocks or RangeBlocks.of(df, order_by[0])
    rank = row_number().over(Window.partitionBy("_block").orderBy(*order_by))
    sequential_id = _array_literal(blocks.offsets)[col("_block")] + rank + after
    return blocks.assign(df, order_by).withColumn(id_col, sequential_id).drop("_block")
