"""Deterministic stratified sampling with an exact sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, row_number, xxhash64

from starmart.operators.joins import lookup

_NUM_HASH_BUCKETS = 1024


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, rows_per_sample: int, seed: int
) -> DataFrame:
    """Sample ceil(n / `rows_per_sample`) of each stratum's n rows, with a `weight` that sums to n.

    The rows with the lowest hashes of seed and id are selected. Hashes are counted in narrow buckets
    up to twice the sampling rate, with one overflow bucket for the rest. The counts set each
    bucket's quota, so only buckets with a quota are shuffled and no stratum is sorted in full.
    """
    row_hash = xxhash64(lit(seed), id_col)
    normalized_hash = row_hash / 2.0**64 + 0.5
    bucket = least(
        floor(normalized_hash * (rows_per_sample * _NUM_HASH_BUCKETS / 2)),
        lit(_NUM_HASH_BUCKETS),
    )
    bucketed_df = df.withColumn("_band", bucket)
    stratum_window = Window.partitionBy(*strata)
    bucket_offset = F.sum("count").over(stratum_window.orderBy("_band")) - col("count")
    quotas = (
        bucketed_df.groupBy(*strata, "_band")
        .count()
        .withColumns(
            {"_before": bucket_offset, "_size": F.sum("count").over(stratum_window)}
        )
        .withColumn(
            "_drawn", expr(f"(_size + {rows_per_sample - 1}) div {rows_per_sample}")
        )
        .selectExpr(
            *strata, "_band", "_drawn - _before AS _quota", "_size / _drawn AS weight"
        )
        .filter("_quota > 0")
    )
    rank = row_number().over(
        Window.partitionBy(*strata, "_band").orderBy(row_hash, id_col)
    )
    return (
        lookup(bucketed_df, quotas, [*strata, "_band"], how="inner", spread_by=id_col)
        .withColumn("_rank", rank)
        .filter("_rank <= _quota")
        .drop("_band", "_quota", "_rank")
    )
