"""Fuzzy matching of strings at edit distance one, without pairwise comparison.

A wildcard variant of a string has a wildcard either replacing one code point or inserted between
two. Two strings are at most one insertion, deletion or substitution apart if and only if they share
a variant. All strings that share a variant therefore match, and one edge from each to the first
of them yields the same connected components as all pairwise edges would. A variant is shared by at
most one string per code point, which bounds the size of the window partitions below.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pandas_udf, posexplode

# An odd multiplier for the polynomial hash, which wraps around at 64 bits.
_HASH_BASE = 0x9E3779B97F4A7C15


def find_one_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect the nodes of all distinct strings one edit apart.

    Only hashes of the wildcard variants are shuffled. The few variants with a duplicate hash are
    then rebuilt and compared in full, so a hash collision neither adds nor drops an edge.
    """
    hashes_df = df.select(
        node_col,
        posexplode(_hash_wildcard_variants(col(text_col))).alias("_gap", "_hash"),
    )
    hash_count = count("*").over(Window.partitionBy("_hash"))
    candidates_df = hashes_df.withColumn("_repeats", hash_count).where("_repeats > 1")
    # `_gap` 2i inserts the wildcard before code point i, and `_gap` 2i + 1 replaces that code point.
    variants_df = candidates_df.join(df.hint("merge"), node_col).selectExpr(
        f"{node_col} AS a",
        f"left({text_col}, cast(_gap div 2 AS int)) AS _left",
        f"substring({text_col}, cast((_gap + 3) div 2 AS int)) AS _right",
    )
    min_node = F.min("a").over(Window.partitionBy("_left", "_right"))
    return variants_df.select("a", min_node.alias("b")).where("a != b")


def _hash_wildcard_variants(text: Column) -> Column:
    """Hash all 2n + 1 wildcard variants of a string of n code points in O(n) time."""

    def hash_variants(value: str) -> np.ndarray:
        code_points = (
            np.frombuffer(value.encode("utf-32-le"), dtype="<u4").astype(np.uint64) + 1
        )
        base = np.uint64(_HASH_BASE)
        terms = code_points * np.cumprod(np.full(len(code_points), base))
        prefix_sums = np.zeros(len(code_points) + 1, dtype=np.uint64)
        np.cumsum(terms, out=prefix_sums[1:])
        hashes = np.empty(2 * len(code_points) + 1, dtype=np.uint64)
        hashes[0::2] = prefix_sums + (prefix_sums[-1] - prefix_sums) * base
        hashes[1::2] = prefix_sums[-1] - terms
        return hashes.view(np.int64)

    @pandas_udf("array<bigint>")
    def hash_variants_udf(values: pd.Series) -> pd.Series:
        return values.map(hash_variants)

    return hash_variants_udf(text)
