"""Remove boilerplate by deduplicating lines across documents, keeping them only in the first.

Lines are shuffled as 128-bit hashes and positions. The full text is shuffled only once, to join it
with the positions to drop.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode_outer,
    split,
    translate,
    xxhash64,
)

from starmart.llm.corpus import (
    WHITESPACE,
    row_key,
    salted_join,
    sanitize_text,
    wrap_rows,
)
from starmart.scratch import checkpoint

MIN_CHARS = 10
MIN_DOCUMENTS = 2


def dedup_lines(
    docs_df: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, the original `n_lines` and `n_dropped` for each row.

    Text is split on line feeds, and null or empty text counts as one empty line. The dedup key is
    the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least `min_chars`
    code points and occurs in at least `min_documents` distinct ids, its lines are dropped from all
    but the smallest id. Duplicates within a document, or across rows with the same id, therefore
    count once and are kept or dropped together.

    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    deduped_df = _remove_duplicate_lines(
        docs_df.select("doc_id", "text"), min_chars, min_documents
    )
    return deduped_df.select("row.doc_id", "text", "n_lines", "n_dropped")


def drop_shared_lines(
    docs_df: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Replace `text` with the `dedup_lines` result, even if empty, keeping all rows and columns."""
    deduped_df = _remove_duplicate_lines(docs_df, min_chars, min_documents)
    row = col("row").withField("text", col("text"))
    return deduped_df.select(row.alias("row")).select("row.*")


def _remove_duplicate_lines(
    docs_df: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    dropped_positions_df = _find_dropped_positions(docs_df, min_chars, min_documents)
    split_df = (
        wrap_rows(docs_df)
        .join(dropped_positions_df, "row_key", "left")
        .select(
            "row",
            split(sanitize_text("row.text"), "\n").alias("lines"),
            coalesce("lost", array()).alias("lost"),
        )
    )
    retained_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), lost), i -> lines[i])"
    )
    return split_df.selectExpr(
        "row",
        f"array_join({retained_expr}, chr(10)) AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lost)) AS n_dropped",
    )


def _find_dropped_positions(
    docs_df: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the line positions to drop for each affected `row_key`."""
    lines_df = checkpoint(_hash_lines(docs_df, min_chars))
    duplicates_df = (
        lines_df.select("high", "low", "doc_id")
        .distinct()
        .groupBy("high", "low")
        .agg(count("*").alias("n_documents"), F.min("doc_id").alias("owner"))
        .filter(col("n_documents") >= min_documents)
    )
    dropped_df = salted_join(
        lines_df, duplicates_df, ["high", "low"], "row_key"
    ).filter("NOT doc_id <=> owner")
    return dropped_df.groupBy("row_key").agg(collect_set("position").alias("lost"))


def _hash_lines(docs_df: DataFrame, min_chars: int) -> DataFrame:
    """Hash the dedup key of each line that meets `min_chars` into two 64-bit halves."""
    keyed_df = docs_df.select(
        "doc_id", row_key(), split(sanitize_text(), "\n").alias("lines")
    )
    lines_df = keyed_df.select(
        "doc_id", "row_key", posexplode_outer("lines").alias("position", "line")
    )
    stripped = btrim("line", lit(WHITESPACE))
    key = translate(stripped, ascii_uppercase, ascii_lowercase)
    hash_cols = xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low")
    return lines_df.filter(length(stripped) >= min_chars).select(
        "doc_id", "row_key", "position", *hash_cols
    )
