"""Null-safe joins that choose a strategy from the measured size of one side."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from starmart.functions.text import quoted
from starmart.operators.columns import project, rename_columns
from starmart.scratch import SizedCheckpoint, checkpoint, is_tiny, measure
from starmart.session import run_concurrently

JoinKeys = Sequence[str] | Mapping[str, str]

# Hot keys are split into salt buckets, sized so that an average shuffle partition holds this many.
_SALT_BUCKETS_PER_TASK = 4
# Approximate maximum number of key ranges that `range_pruned_join` pushes down to the scan.
_NUM_KEY_RANGES = 32
# The Bloom filter has one 64-bit word per few keys, capped at a size that is safe to broadcast.
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_NUM_HASHES = 4
_BLOOM_MAX_WORDS = 2**20


def lookup(
    df: DataFrame,
    lookup_table: DataFrame | SizedCheckpoint,
    on: JoinKeys,
    take: Sequence[str] | None = None,
    how: str = "left",
    spread_by: str | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_table`, adding the lookup table's non-key columns.

    `lookup_table` is materialized once and measured. It is broadcast if it is small; otherwise both
    sides are shuffled. Duplicate keys in `lookup_table` multiply rows.

    Args:
        on: Join keys shared by both sides, or a mapping from keys of `df` to `lookup_table`.
        take: The columns of `lookup_table` to add. Defaults to all.
        how: `left`, `inner`, `left_semi` or `left_anti`.
        spread_by: A column that distinguishes rows with the same key. Set it whenever keys may be
            skewed: a shuffle join then salts hot keys across several tasks.
        census: A DataFrame with the same keys as `df` that is cheaper to scan for hot keys.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    lookup_cols = None if take is None else [*key_mapping.values(), *take]
    if isinstance(lookup_table, DataFrame):
        lookup_table = measure(
            project(lookup_table, lookup_cols) if lookup_cols else lookup_table
        )
    key_aliases = {left_key: f"_key_{i}" for i, left_key in enumerate(key_mapping)}
    right = rename_columns(
        project(lookup_table.frame, lookup_cols) if lookup_cols else lookup_table.frame,
        {key_mapping[left_key]: alias for left_key, alias in key_aliases.items()},
    )
    if lookup_table.fits_broadcast:
        return _join(df, broadcast(right), key_aliases, how)
    if spread_by is None:
        return _join(df, right, key_aliases, how)
    return _salted_join(df, right, key_aliases, how, spread_by, census or df)


def lookup_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, JoinKeys]],
    spread_by: str | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply a left `lookup` per (table, keys) pair in order. Tables are measured concurrently."""
    sized_tables = run_concurrently(
        df.sparkSession, (partial(measure, table) for table, _ in lookups)
    )
    joined_df, census = df, census or df
    for table, (_, on) in zip(sized_tables, lookups, strict=True):
        key_source_df = census if set(on) <= set(census.columns) else joined_df
        joined_df = lookup(
            joined_df, table, on, spread_by=spread_by, census=key_source_df
        )
    return joined_df


def sparse_lookup(
    df: DataFrame,
    lookup_table: DataFrame | SizedCheckpoint,
    key: str,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Run a `lookup` in which few rows of `df` match, avoiding a shuffle of the rest.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead,
    and only the rows that pass it are shuffled and joined. `df` is then read more than once.
    """
    if isinstance(lookup_table, DataFrame):
        lookup_table = measure(lookup_table)
    if lookup_table.fits_broadcast:
        return lookup(df, lookup_table, [key], how=how)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, lookup_table, key)
    joined_df = lookup(candidates_df, lookup_table, [key], how=how, spread_by=spread_by)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _split_by_bloom_filter(
    df: DataFrame, lookup_table: SizedCheckpoint, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches with a bounded-size Bloom filter."""
    ((_, key_type),) = (
        project(df, [key]).union(project(lookup_table.frame, [key])).dtypes
    )
    key_hash = xxhash64(col(quoted(key)).cast(key_type))
    n_words = min(lookup_table.n_rows // _BLOOM_KEYS_PER_WORD + 1, _BLOOM_MAX_WORDS)
    word_index = shiftrightunsigned(key_hash, 32) % n_words
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BLOOM_NUM_HASHES)
    )
    bits = (
        call_function("shiftleft", expr("1L"), pos.cast("int")) for pos in bit_positions
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_df = lookup_table.frame.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_marks")
    )
    joined_df = df.join(
        broadcast(checkpoint(bloom_df)), word_index == col("_word"), "left"
    )
    might_match = col("_marks").bitwiseAND(mask).eqNullSafe(mask)
    candidates_df, unmatched_df = (
        joined_df.filter(condition).drop("_word", "_marks")
        for condition in (might_match, ~might_match)
    )
    return candidates_df, unmatched_df


def range_pruned_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `df` to a much larger `table`. Keys must be unique and non-null on both sides.

    Only the ranges covering the integer keys of `df` are read from the table. As long as those keys
    are small enough to broadcast, the table is never shuffled. Its matching rows are then broadcast
    too, so limit it to a few fixed-width columns.
    """
    key_stats = Observation()
    bounds = F.min(key).alias("low"), F.max(key).alias("high")
    sized_keys = measure(df.select(key).observe(key_stats, *bounds))
    pruned_df = table.filter(
        _build_key_range_predicate(
            sized_keys.frame, key, key_stats.get["low"] or 0, key_stats.get["high"] or 0
        )
    )
    if sized_keys.fits_broadcast:
        pruned_df = broadcast(
            pruned_df.join(broadcast(sized_keys.frame), key, "left_semi")
        )
    return df.join(pruned_df, key, how)


def _build_key_range_predicate(
    keys_df: DataFrame, key: str, min_key: int, max_key: int
) -> str:
    """Build a SQL predicate that covers all the keys and skips the large gaps between them."""
    width = (max_key - min_key) // _NUM_KEY_RANGES + 1
    ranges = (
        keys_df.groupBy(expr(f"{key} div {width}"))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return (
        " OR ".join(f"({key} >= {a} AND {key} <= {b})" for _, a, b in sorted(ranges))
        or "false"
    )


def range_pruned_anti_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key is not in `table`, using `range_pruned_join`."""
    return range_pruned_join(df, table.select(key), key, "left_anti")


def find_missing_members(
    members: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the `members` not in a much larger `table`. Keys are unique in both and may be null.

    If the members are small enough to broadcast, so are their matches, and the table is only scanned.
    """
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(on)}
    existing_keys = project(table, on)
    if is_tiny(existing_keys):
        return _join(
            members,
            rename_columns(existing_keys, key_aliases),
            key_aliases,
            "left_anti",
        )
    sized_members = measure(members)
    if sized_members.fits_broadcast:
        existing_keys = broadcast(
            lookup(existing_keys, sized_members, on, take=[], how="left_semi")
        )
    return _join(
        sized_members.frame,
        rename_columns(existing_keys, key_aliases),
        key_aliases,
        "left_anti",
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Mapping[str, str], how: str
) -> DataFrame:
    condition = " AND ".join(
        f"{quoted(left_key)} <=> {right_key}" for left_key, right_key in keys.items()
    )
    return left.join(right, expr(condition), how).drop(*keys.values())


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Mapping[str, str],
    how: str,
    spread_by: str,
    census: DataFrame,
) -> DataFrame:
    """Join with hot keys salted on the left, and their right-side rows replicated once per salt."""
    # Cast both sides to common types so that equal keys have equal hashes.
    common_types = project(left, list(keys)).union(right.select(*keys.values())).dtypes
    left_hash = xxhash64(
        *(col(quoted(name)).cast(dtype) for name, dtype in common_types)
    )
    right_hash = xxhash64(
        *(col(keys[name]).cast(dtype) for name, dtype in common_types)
    )
    hot_keys = broadcast(_find_hot_key_hashes(census, left_hash))
    n_salts = coalesce("_ways", lit(1))

    def add_salt(
        df: DataFrame, key_hash: Column, salt_col: str, salt: Column
    ) -> DataFrame:
        joined_df = df.join(hot_keys, key_hash == col("_hash"), "left")
        return joined_df.withColumn(salt_col, salt).drop("_hash", "_ways")

    salted_df = add_salt(left, left_hash, "_salt", pmod(xxhash64(spread_by), n_salts))
    replicated_df = add_salt(
        right, right_hash, "_copy", explode(sequence(lit(0), n_salts - 1))
    )
    return _join(salted_df, replicated_df, {**keys, "_salt": "_copy"}, how).drop(
        "_salt"
    )


def _find_hot_key_hashes(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the key hashes whose rows exceed one salt bucket, and how many buckets each needs.

    There are always fewer hot keys than buckets, so the result is safe to broadcast.
    """
    n_buckets = _SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_stats = Observation()
    counts = df.groupBy(key_hash.alias("_hash")).count()
    counts = checkpoint(counts.observe(row_stats, F.sum("count").alias("total")))
    bucket_size = (row_stats.get["total"] or 0) // n_buckets + 1
    hot_keys = counts.filter(col("count") > bucket_size)
    return hot_keys.select("_hash", ceil(col("count") / bucket_size).alias("_ways"))
