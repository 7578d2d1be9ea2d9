"""Exact deduplication: group documents with identical content and keep one per group.

Rows are grouped by a 128-bit hash. Rows with a unique hash need no further work. The rest are
compared byte by byte with the top-ranked row of their group, and any that differ are regrouped by
their full content, so a hash collision never merges different texts.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    replace,
    sha2,
    struct,
    substring,
    unhex,
)

from starmart.llm.corpus import (
    WHITESPACE,
    select_rows_by_key,
    doc_id_sort_fields,
    row_key,
    salted_join,
    sanitize_text,
)
from starmart.scratch import checkpoint

HASH_BYTES = 16

TextFunction = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from `text`."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction | None = None,
    merit: TextFunction | None = None,
    hash_bytes: int = HASH_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the SHA-256 content `digest` per row.

    Null and empty texts are treated as equal. Rows with the same id and text all count towards
    `group_size` and get the same `kept` value. Texts are compared in full regardless of length.
    Other columns are ignored, and empty input returns no rows.

    Args:
        normalize: Maps a text to the content to compare. Defaults to the text itself.
        merit: Computes a score from the original text. The highest-scoring row is kept. On ties,
            or if omitted, the row with the smallest id is kept.
        hash_bytes: Number of digest bytes used as the hash. Affects performance, never the result.
    """
    return _group_duplicates(docs, normalize, merit, hash_bytes).selectExpr(
        "rank.doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "rank <=> best AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: TextFunction | None = None,
    merit: TextFunction | None = None,
) -> DataFrame:
    """Return exactly one row per `exact_duplicates` group: the kept row, with all its columns."""
    canonical_df = _group_duplicates(docs, normalize, merit, HASH_BYTES).filter(
        "rank <=> best"
    )
    return select_rows_by_key(docs, canonical_df.select("rank.row_key").distinct())


def _group_duplicates(
    docs: DataFrame,
    normalize: TextFunction | None,
    merit: TextFunction | None,
    hash_bytes: int,
) -> DataFrame:
    """Return each row's `rank` and `digest`, with its group's `best` rank and `group_size`."""
    text = sanitize_text()
    rank = struct(
        (-merit(text) if merit else lit(0)).alias("demerit"),
        *doc_id_sort_fields(),
        row_key(),
    )
    ranked_df = docs.select(row_key(), rank.alias("rank"), text.alias("text"))

    def add_content_hash(df: DataFrame) -> DataFrame:
        content = (normalize(col("text")) if normalize else col("text")).cast("binary")
        return (
            df.withColumn("content", content)
            .withColumn("digest", unhex(sha2("content", 256)))
            .withColumn("hash", substring("digest", 1, hash_bytes))
            .drop("text")
        )

    hashed_df = checkpoint(add_content_hash(ranked_df).drop("content"))
    aggs = F.min("rank").alias("best"), count("*").alias("group_size")
    duplicate_hashes_df = hashed_df.groupBy("hash").agg(*aggs).filter("group_size > 1")
    joined_df = checkpoint(
        salted_join(hashed_df, duplicate_hashes_df, ["hash"], "row_key", "left")
    )
    unique_df = joined_df.filter("best IS NULL").selectExpr(
        "rank", "digest", "rank best", "1L group_size"
    )
    candidate_keys_df = joined_df.filter("best IS NOT NULL").selectExpr(
        "row_key", "rank <=> best AS is_best"
    )
    candidates_df = checkpoint(
        add_content_hash(ranked_df.join(candidate_keys_df.distinct(), "row_key"))
    )
    flagged_df = checkpoint(_flag_hash_collisions(candidates_df))
    keys = ["hash", "differs", "other_content"]
    grouped_df = salted_join(
        flagged_df, flagged_df.groupBy(*keys).agg(*aggs), keys, "row_key"
    )
    return unique_df.union(grouped_df.select(unique_df.columns))


def _flag_hash_collisions(candidates_df: DataFrame) -> DataFrame:
    """Flag rows that differ from the top-ranked row for their hash. Only those retain content."""
    best_df = (
        candidates_df.filter("is_best")
        .selectExpr("hash", "content AS best_content")
        .distinct()
    )
    return salted_join(candidates_df, best_df, ["hash"], "row_key").selectExpr(
        *("row_key", "rank", "digest", "hash"),
        "content != best_content AS differs",
        "if(content != best_content, content, X'') AS other_content",
    )
