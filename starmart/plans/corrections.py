"""Row-level corrections to raw sales, and their effect on history, monthly revenue and keys."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from starmart.functions.periods import month_start
from starmart.operators.columns import project, require_columns
from starmart.operators.distinct import deduplicate_by_key
from starmart.operators.joins import lookup, sparse_lookup, range_pruned_anti_join
from starmart.operators.numbering import add_row_numbers
from starmart.plans.raw import (
    IS_VALID_EDIT_SQL,
    get_effective_edits,
    merge_edits,
    read_raw_sales,
    get_latest_edits,
)
from starmart.plans.star import Dimensions, build_dimensions
from starmart.schema import EDIT_LOG, RAW_FIELDS, RAW_TABLE, SUPERSEDED_SALES
from starmart.scratch import checkpoint, measure
from starmart.session import run_concurrently
from starmart.sources.warehouse import Draft, Release

INVALID_EDITS = "quarantine.sale_corrections"
MONTHLY_REVENUE = "reports.monthly_revenue"

# History tables: every row as originally loaded, and all versions of the edited rows.
LOADED_VERSIONS = "history.loaded_sales"
EDITED_VERSIONS = "history.edited_sales"

_HISTORY_RAW_BOOKMARK = "bookmarks.raw_in_history"


def corrected(raw: DataFrame, edits: DataFrame) -> DataFrame:
    """Return `row_id` and the sale fields after applying `edits`, the effective edit per row."""
    unedited_df = sparse_lookup(raw, edits.select("row_id"), "row_id", "left_anti")
    columns = ["row_id", *RAW_FIELDS]
    return unedited_df.select(columns).union(
        edits.filter("NOT is_deleted").select(columns)
    )


def log_corrections(draft: Draft, corrections: DataFrame) -> None:
    """Append new edits to the log used by `read_raw_sales`, quarantining the invalid ones."""

    def append_new_edits(table: str, condition: str) -> None:
        edits = deduplicate_by_key(corrections.filter(condition), "change_id")
        if draft.has(table):
            edits = range_pruned_anti_join(edits, draft.table(table), "change_id")
        draft.append(table, edits)

    table_filters = {
        EDIT_LOG: IS_VALID_EDIT_SQL,
        INVALID_EDITS: f"NOT {IS_VALID_EDIT_SQL}",
    }
    run_concurrently(
        draft.spark,
        (partial(append_new_edits, *args) for args in table_filters.items()),
    )


def apply_corrections(draft: Draft, corrections: DataFrame) -> None:
    """Merge edits into the raw table and quarantine those of unknown type.

    An updated row keeps its source file, load time and undeclared columns, and gets the `change_id`.
    The merge is idempotent, and the resulting sales do not depend on the order edits are applied in.
    """
    log_corrections(draft, corrections)
    merge_edits(draft)


def build_sale_history(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every sale, with `version_no` and a validity interval.

    `raw` is the table as loaded, before any edit. Edits may be heavily skewed toward one row, so
    no window is partitioned by `row_id`. Instead, one distributed sort numbers the edits: the next
    version is at the next position, and the offset from a row's first position gives `version_no`.
    """
    require_columns(raw, ["row_id", "loaded_at", *RAW_FIELDS])
    valid_edits = deduplicate_by_key(corrections.filter(IS_VALID_EDIT_SQL), "change_id")
    edits = add_row_numbers(
        valid_edits, "position", ["row_id", "changed_at", "change_id"]
    )
    first_edits = measure(
        edits.groupBy("row_id").agg(
            F.min("position").alias("first_position"),
            F.min("changed_at").alias("valid_to"),
        )
    )
    initial_versions = _build_initial_versions(
        lookup(raw, first_edits, ["row_id"], ["valid_to"]), "valid_to"
    )
    edited_raw_ids = lookup(
        raw.selectExpr("row_id", "1 AS n_loaded"),
        first_edits,
        ["row_id"],
        how="left_semi",
    )
    version_offsets = first_edits.frame.join(
        edited_raw_ids, "row_id", "left"
    ).selectExpr("row_id", "coalesce(n_loaded, 0) + 1 - first_position AS shift")
    next_edits = edits.selectExpr(
        "row_id", "position - 1 AS position", "changed_at AS valid_to"
    )
    edited_versions = edits.join(next_edits, ["row_id", "position"], "left")
    edited_versions = lookup(
        edited_versions, version_offsets, ["row_id"], spread_by="position"
    ).selectExpr(
        "row_id",
        "cast(position + shift AS int)",
        "change_id",
        "changed_at",
        "valid_to",
        "change_type = 'delete'",
        *(f"if(change_type = 'upsert', {name}, null)" for name in RAW_FIELDS),
    )
    return initial_versions.union(edited_versions)


def _build_initial_versions(loaded_df: DataFrame, valid_to_sql: str) -> DataFrame:
    return loaded_df.selectExpr(
        "row_id",
        "1 AS version_no",
        "cast(null AS bigint) AS change_id",
        "loaded_at AS valid_from",
        f"{valid_to_sql} AS valid_to",
        "false AS is_deleted",
        *RAW_FIELDS,
    )


def store_history(draft: Draft, corrections: DataFrame) -> DataFrame:
    """Add new raw rows, logged edits and `corrections` to the stored history, and return it.

    New rows are appended, and only the versions of edited rows are renumbered and rewritten.
    Recorded versions are never dropped, and late-arriving edits are inserted in chronological order.
    """
    _append_loaded_versions(draft)
    sources = (
        [corrections, draft.table(EDIT_LOG)] if draft.has(EDIT_LOG) else [corrections]
    )
    if draft.has(EDITED_VERSIONS):
        change_type_sql = "if(is_deleted, 'delete', 'upsert') AS change_type"
        stored_edits = draft.table(EDITED_VERSIONS).filter("change_id IS NOT NULL")
        sources.append(
            stored_edits.selectExpr("*", "valid_from AS changed_at", change_type_sql)
        )
    columns = "change_id", "row_id", "change_type", "changed_at", *RAW_FIELDS
    edits = reduce(DataFrame.union, (source.select(*columns) for source in sources))
    edited_ids = edits.filter(IS_VALID_EDIT_SQL).select("row_id").distinct()
    loaded_df = checkpoint(
        sparse_lookup(draft.table(LOADED_VERSIONS), edited_ids, "row_id", "left_semi")
    )
    draft.replace(EDITED_VERSIONS, build_sale_history(loaded_df, edits))
    return read_history(draft)


def read_history(release: Release) -> DataFrame:
    """Read the history written by `store_history`, in the schema of `build_sale_history`."""
    edited_versions = release.table(EDITED_VERSIONS)
    edited_ids = edited_versions.filter("change_id IS NULL").select("row_id")
    unedited_df = sparse_lookup(
        release.table(LOADED_VERSIONS), edited_ids, "row_id", "left_anti"
    )
    return _build_initial_versions(unedited_df, "null").union(edited_versions)


def _append_loaded_versions(draft: Draft) -> None:
    if draft.is_at(RAW_TABLE, _HISTORY_RAW_BOOKMARK):
        return
    columns = ["row_id", "loaded_at", *RAW_FIELDS]
    sources = [draft.gained(RAW_TABLE, _HISTORY_RAW_BOOKMARK)]
    if draft.has(SUPERSEDED_SALES) and not draft.only_grew(
        RAW_TABLE, _HISTORY_RAW_BOOKMARK
    ):
        superseded_df = draft.table(SUPERSEDED_SALES).filter("change_id IS NULL")
        sources.append(deduplicate_by_key(superseded_df, "row_id"))
    for source in sources:
        unedited_df = (
            source.filter("change_id IS NULL")
            if "change_id" in source.columns
            else source
        )
        loaded_df = project(unedited_df, columns)
        if draft.has(LOADED_VERSIONS):
            new_ids = range_pruned_anti_join(
                loaded_df.select("row_id"), draft.table(LOADED_VERSIONS), "row_id"
            )
            loaded_df = lookup(loaded_df, new_ids, ["row_id"], how="left_semi")
        draft.append(LOADED_VERSIONS, loaded_df)
    draft.bookmark(RAW_TABLE, _HISTORY_RAW_BOOKMARK)


def compute_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate `n_orders` and `revenue` by invoice month, with undated sales under a null month."""
    return sales.groupBy(month_start("invoice_date")).agg(
        count("*").alias("n_orders"), zeroifnull(F.sum("total_sales")).alias("revenue")
    )


def restate_monthly_revenue(draft: Draft, corrections: DataFrame) -> DataFrame:
    """Update the stored monthly revenue from corrected sales, and return the change per month.

    Totals are recomputed and compared with the stored ones rather than adjusted by deltas, so the
    job is idempotent and can run before or after `apply_corrections`.
    """
    raw = read_raw_sales(draft)
    if not draft.has(MONTHLY_REVENUE):
        draft.replace(MONTHLY_REVENUE, compute_monthly_revenue(raw))
    before_df = draft.table(MONTHLY_REVENUE).toDF(
        "month_start", "orders_before", "revenue_before"
    )
    after_df = compute_monthly_revenue(
        corrected(raw, checkpoint(get_effective_edits(draft, corrections)))
    )
    combined_df = before_df.unionByName(
        after_df.toDF("month_start", "orders_after", "revenue_after"), True
    )
    metric_cols = "orders_before", "orders_after", "revenue_before", "revenue_after"
    deltas_df = combined_df.groupBy("month_start").agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in metric_cols)
    )
    deltas_df = checkpoint(
        deltas_df.withColumn("revenue_change", expr("revenue_after - revenue_before"))
    )
    changed_df = deltas_df.filter(
        "orders_after != orders_before OR revenue_change != 0"
    )
    restated_df = changed_df.filter("orders_after > 0").selectExpr(
        "month_start", "orders_after AS n_orders", "revenue_after AS revenue"
    )
    draft.upsert(MONTHLY_REVENUE, restated_df, changed_df.select("month_start"))
    return deltas_df


def find_key_drift(old_dims: Dimensions, new_dims: Dimensions) -> DataFrame:
    """Return the members whose surrogate key differs between two builds or exists in only one."""
    combined_df = _union_dimension_members(old_dims, "old_key").unionByName(
        _union_dimension_members(new_dims, "new_key"), allowMissingColumns=True
    )
    return (
        combined_df.groupBy("dimension", "member_name", "parent_state", "parent_region")
        .agg(F.max("old_key").alias("old_key"), F.max("new_key").alias("new_key"))
        .filter("old_key IS DISTINCT FROM new_key")
    )


def key_drift_after(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the key drift that a full refresh would cause once `corrections` are applied."""
    old_dims, new_dims = run_concurrently(
        raw.sparkSession,
        [
            lambda: build_dimensions(raw),
            lambda: build_dimensions(
                corrected(raw, checkpoint(get_latest_edits(corrections)))
            ),
        ],
    )
    return find_key_drift(old_dims, new_dims)


def _union_dimension_members(dims: Dimensions, key_col: str) -> DataFrame:
    dimension_specs = [
        ("city", dims.geography.city_paths(), "city", "state", "region"),
        ("state", dims.geography.state_paths(), "state", "null", "region"),
        ("region", dims.region, "region_name", "null", "null"),
        ("product", dims.product, "product_name", "null", "null"),
        ("sales_method", dims.sales_method, "method_name", "null", "null"),
    ]
    member_dfs = [
        table.selectExpr(f"'{name}'", *path, f"{name}_id")
        for name, table, *path in dimension_specs
    ]
    columns = "dimension", "member_name", "parent_state", "parent_region", key_col
    return reduce(DataFrame.union, member_dfs).toDF(*columns)
