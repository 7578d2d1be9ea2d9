"""Deduplication operators. Each reduces the duplicates of a hot key map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by


def distinct_rows(df: DataFrame, columns: Sequence[str], order_col: str) -> DataFrame:
    """Return the distinct values of `columns`, including null, with their minimum `order_col`."""
    return df.groupBy(*columns).agg(F.min(order_col).alias(order_col))


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the first row per key by `order_col`, which must be unique. Nulls are preserved."""
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    first_values = [min_by(name, order_col).alias(name) for name in value_cols]
    return (
        df.groupBy(*keys)
        .agg(F.min(order_col).alias(order_col), *first_values)
        .select(*df.columns)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are identical, as with redeliveries.

    This shuffles wide rows as they are, whereas `dropDuplicates` would aggregate every column.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")
