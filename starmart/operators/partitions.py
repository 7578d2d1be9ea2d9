"""Partitioning for work that costs far more per byte than Spark assumes when it plans a scan."""

from pyspark.sql import DataFrame

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 64 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is derived from its input sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_known_empty(df: DataFrame) -> bool:
    """Return whether the query plan alone proves that `df` has no rows."""
    max_rows = df._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def repartition_small_input(df: DataFrame, bytes_per_core: int) -> DataFrame:
    """Repartition evenly across cores if the input has less than `bytes_per_core` for each.

    A larger input already has enough splits, and is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = estimate_size_bytes(df)
    if estimated_bytes >= n_cores * bytes_per_core:
        return df
    return df.repartition(max(2, min(n_cores, estimated_bytes // _MIN_TASK_BYTES)))
