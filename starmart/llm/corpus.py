"""Shared helpers for corpus operators: text sanitization, row keys and skew-tolerant joins."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from starmart.operators.distinct import deduplicate_by_key

WHITESPACE = " \t\n\v\f\r"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the full, sanitized `text`."""
    return docs.select("doc_id", sanitize_text().alias("text"))


def update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` as the length of `text`, if the `n_chars` column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def row_key() -> Column:
    """Build a 128-bit key for joining results back to rows, even with null or duplicate ids."""
    hashes = xxhash64("doc_id").alias("id"), xxhash64("text").alias("text")
    return struct(*hashes).alias("row_key")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return `row_key` plus all columns nested in a `row` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each distinct `row_key` in `keys_df`."""
    return (
        deduplicate_by_key(wrap_rows(docs), "row_key")
        .join(keys_df, "row_key")
        .select("row.*")
    )


def doc_id_sort_fields() -> list[Column]:
    """Return struct fields that sort by `doc_id`, nulls last."""
    return [isnull("doc_id").alias("no_id"), col("doc_id")]


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string mod `n_folds` is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a DataFrame with one row per key, salting the join keys to handle skew.

    The number of salt values equals the number of shuffle partitions. Each lookup row is replicated
    only for the salts that occur with its key. Join keys must be non-null. `df` is read twice.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))
    )
    replicated_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name
