"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starmart import files
from starmart.errors import ConfigurationError
from starmart.functions.text import quoted
from starmart.operators.partitions import estimate_size_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.starmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row and per-field overhead in a hash table, excluding variable-length data.
_ROW_BYTES = 32
_FIELD_BYTES = 16
# Assumed upper bound on the ratio of a table's uncompressed size to its Parquet size.
_COMPRESSION_RATIO = 16


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as temporary Parquet, deleted on exit.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    """
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(files.literal(path))

        yield materialize


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with its measured row count and size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is smaller than `spark.starmart.broadcastBytes`."""
        return self.n_bytes < _get_broadcast_threshold(self.frame)


def is_tiny(df: DataFrame) -> bool:
    """Return whether `df`'s inputs are small enough to broadcast it without measuring it first."""
    return estimate_size_bytes(df) * _COMPRESSION_RATIO < _get_broadcast_threshold(df)


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce `df` to one partition if it is tiny, so that grouping it avoids a shuffle."""
    return df.coalesce(1) if is_tiny(df) else df


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def measure(df: DataFrame) -> SizedCheckpoint:
    """Checkpoint `df`, counting its rows and uncompressed bytes in the same pass.

    An empty result gets `limit(0)` so that the optimizer can prune it. A tiny result is coalesced
    to one partition so that grouping and sorting it avoid a shuffle.
    """
    row_size_exprs = [f"{_ROW_BYTES + _FIELD_BYTES * len(df.columns)}L"] + [
        f"coalesce(octet_length(cast({quoted(name)} AS string)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct", "variant"))
    ]
    observation = Observation()
    metrics = expr("count(*) AS n_rows"), expr(
        f"sum({' + '.join(row_size_exprs)}) AS n_bytes"
    )
    checkpointed_df = checkpoint(df.observe(observation, *metrics))
    n_rows = observation.get["n_rows"]
    n_bytes = observation.get["n_bytes"] or 0
    if n_bytes * _COMPRESSION_RATIO < _get_broadcast_threshold(df):
        checkpointed_df = (
            checkpointed_df.coalesce(1) if n_rows else checkpointed_df.limit(0)
        )
    return SizedCheckpoint(checkpointed_df, n_rows, n_bytes)
