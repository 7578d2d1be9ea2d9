"""The current state of the raw sales, and the audit trail of changes to them.

An edit is either a full-row `upsert` or a `delete`. Edits may arrive duplicated and out of order.
For each row, the edit with the latest `changed_at` wins, with ties broken by highest `change_id`.

Edits are first appended to a log, at a cost proportional only to their size. They are visible
immediately through `read_raw_sales`, and a batch job later merges them into the stored table.
Overwritten and deleted rows are archived in the superseded sales table, so ids are never reused.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number, xxhash64

from starmart.operators.joins import lookup, sparse_lookup, range_pruned_anti_join
from starmart.schema import (
    EDIT_LOG,
    FILE_VERSIONS,
    RAW_FIELDS,
    RAW_TABLE,
    SUPERSEDED_SALES,
)
from starmart.scratch import SizedCheckpoint, checkpoint, measure
from starmart.session import run_concurrently
from starmart.sources.warehouse import Draft, Release

IS_VALID_EDIT_SQL = "coalesce(change_type IN ('upsert', 'delete'), false)"

# Sorted ids of the stored raw table, so that point lookups read only a few pages.
ID_INDEX_TABLE = "raw.row_ids"

_MERGED_EDITS_BOOKMARK = "bookmarks.merged_edits"
_ID_INDEX_BOOKMARK = "bookmarks.indexed_raw"


def read_raw_sales(release: Release) -> DataFrame:
    """Read the raw table, applying any logged edits that have not been merged yet."""
    raw = release.table(RAW_TABLE)
    if _is_merged(release):
        return raw
    edits = checkpoint(_get_unmerged_edits(release))
    edited_ids = measure(edits.select("row_id"))
    return _apply_edits(
        raw, edits, edited_ids, sparse_lookup(raw, edited_ids, "row_id", "left_semi")
    )


def merge_edits(draft: Draft) -> None:
    """Update the stored raw table to match `read_raw_sales`, in one anti-join, union and rewrite."""
    if _is_merged(draft):
        return
    raw = draft.table(RAW_TABLE)
    edits = checkpoint(_get_unmerged_edits(draft))
    cause_sql = "if(is_deleted, 'delete', 'upsert') AS cause"
    edited_ids = measure(
        edits.selectExpr("row_id", "change_id AS superseded_by", cause_sql)
    )
    previous_rows = checkpoint(sparse_lookup(raw, edited_ids, "row_id", "inner"))
    merged = _apply_edits(raw, edits, edited_ids, previous_rows.select(raw.columns))
    tasks = lambda: draft.replace(RAW_TABLE, merged), lambda: archive_superseded_rows(
        draft, previous_rows
    )
    run_concurrently(draft.spark, tasks)
    draft.bookmark(EDIT_LOG, _MERGED_EDITS_BOOKMARK)


def store_full_load(draft: Draft, tables: Mapping[str, DataFrame]) -> None:
    """Store the tables of a full load. Resent files and logged edits still take precedence."""
    loaded = tables[RAW_TABLE]
    if draft.has(FILE_VERSIONS) and draft.paths(FILE_VERSIONS):
        replaced_files = draft.table(FILE_VERSIONS).select("src_file")
        unaffected_rows = lookup(
            loaded, replaced_files, ["src_file"], how="left_anti", spread_by="row_id"
        )
        resent_rows = draft.table(RAW_TABLE).filter("stands_at IS NOT NULL")
        loaded = unaffected_rows.unionByName(resent_rows, allowMissingColumns=True)
    draft.replace_all({**tables, RAW_TABLE: loaded})
    draft.truncate(_MERGED_EDITS_BOOKMARK)


def archive_superseded_rows(draft: Draft, df: DataFrame) -> None:
    """Append superseded raw rows and their `cause` to the audit trail, unless already archived."""
    missing_columns = (
        name for name in ("change_id", "superseded_by") if name not in df.columns
    )
    df = df.withColumns(dict.fromkeys(missing_columns, lit(None).cast("bigint")))
    df = df.filter("(change_id = superseded_by) IS NOT TRUE")
    df = df.withColumn("version", xxhash64("change_id", *RAW_FIELDS))
    if draft.has(SUPERSEDED_SALES):
        df = df.join(
            draft.table(SUPERSEDED_SALES), ["row_id", "version", "cause"], "left_anti"
        )
    draft.append(SUPERSEDED_SALES, df)


def get_latest_edits(corrections: DataFrame) -> DataFrame:
    """Return the latest valid edit per `row_id`. Each task drops older edits before the shuffle."""
    window = Window.partitionBy("row_id").orderBy(desc("changed_at"), desc("change_id"))
    ranked = corrections.filter(IS_VALID_EDIT_SQL).withColumn(
        "_rank", row_number().over(window)
    )
    return ranked.filter("_rank = 1").selectExpr(
        "row_id",
        "change_id",
        "changed_at",
        "change_type = 'delete' AS is_deleted",
        *RAW_FIELDS
    )


def get_effective_edits(
    release: Release, corrections: DataFrame, prior_edits_table: str = EDIT_LOG
) -> DataFrame:
    """Return the latest edit per row, if it is newer than those in `prior_edits_table`.

    Edits to rows replaced by a resent file are also excluded, so a stale, late-arriving upsert
    cannot restore a deleted or replaced row.
    """
    edits = get_latest_edits(corrections)
    if release.has(prior_edits_table) and release.paths(prior_edits_table):
        prior_edits = release.table(prior_edits_table).select(
            "row_id", "changed_at", "change_id"
        )
        prior_edits = lookup(
            prior_edits,
            edits,
            ["row_id"],
            take=[],
            how="left_semi",
            spread_by="change_id",
        )
        latest_prior = prior_edits.groupBy("row_id").agg(
            expr("max((changed_at, change_id)) AS held")
        )
        is_newer_sql = "held IS NULL OR (changed_at, change_id) > held"
        edits = (
            edits.join(latest_prior, "row_id", "left").filter(is_newer_sql).drop("held")
        )
    if release.has(FILE_VERSIONS) and release.has(SUPERSEDED_SALES):
        edits = range_pruned_anti_join(
            edits, release.table(SUPERSEDED_SALES).filter("cause = 'resend'"), "row_id"
        )
    return edits


def get_used_ids(release: Release) -> DataFrame | None:
    """Return every current, superseded or edited `row_id`. The result may contain duplicates."""
    if not release.has(RAW_TABLE):
        return None
    current_rows = release.table(
        ID_INDEX_TABLE if release.is_at(RAW_TABLE, _ID_INDEX_BOOKMARK) else RAW_TABLE
    )
    history_tables = (
        release.table(name)
        for name in (SUPERSEDED_SALES, EDIT_LOG)
        if release.has(name)
    )
    historical_ids = (table.select("row_id").distinct() for table in history_tables)
    return reduce(DataFrame.union, historical_ids, current_rows.select("row_id"))


def get_max_used_id(release: Release, low: int, high: int) -> int | None:
    """Return the highest used id in a range. Parquet statistics let the scan skip most files."""
    used_ids = get_used_ids(release)
    return (
        used_ids
        and used_ids.filter(col("row_id").between(low, high))
        .agg(F.max("row_id"))
        .first()[0]
    )


def update_id_index(draft: Draft) -> None:
    """Update the id index from the raw table's new directories, or rebuild it after a rewrite."""
    if not draft.has(RAW_TABLE) or draft.is_at(RAW_TABLE, _ID_INDEX_BOOKMARK):
        return
    if not draft.only_grew(RAW_TABLE, _ID_INDEX_BOOKMARK):
        draft.truncate(ID_INDEX_TABLE, _ID_INDEX_BOOKMARK)
    draft.append(
        ID_INDEX_TABLE,
        draft.gained(RAW_TABLE, _ID_INDEX_BOOKMARK).select("row_id").orderBy("row_id"),
    )
    draft.bookmark(RAW_TABLE, _ID_INDEX_BOOKMARK)


def _is_merged(release: Release) -> bool:
    return not release.has(EDIT_LOG) or release.is_at(EDIT_LOG, _MERGED_EDITS_BOOKMARK)


def _get_unmerged_edits(release: Release) -> DataFrame:
    return get_effective_edits(
        release,
        release.gained(EDIT_LOG, _MERGED_EDITS_BOOKMARK),
        _MERGED_EDITS_BOOKMARK,
    )


def _apply_edits(
    raw: DataFrame,
    edits: DataFrame,
    edited_ids: SizedCheckpoint,
    previous_rows: DataFrame,
) -> DataFrame:
    """Apply `edits` to `raw`, preserving the metadata columns from `previous_rows`.

    Inserted rows have no source file. Only rows that may match `edited_ids` are shuffled.
    """
    metadata = previous_rows.drop("change_id", *RAW_FIELDS)
    upserts = edits.filter("NOT is_deleted").join(metadata, "row_id", "left")
    if "loaded_at" in raw.columns:
        upserts = upserts.withColumn("loaded_at", coalesce("loaded_at", "changed_at"))
    unchanged = sparse_lookup(raw, edited_ids, "row_id", "left_anti")
    return unchanged.unionByName(
        upserts.drop("is_deleted", "changed_at"), allowMissingColumns=True
    )
