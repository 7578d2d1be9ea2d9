"""Process files that a retailer resends to replace an earlier version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from starmart.operators.joins import lookup
from starmart.operators.numbering import add_sequential_id
from starmart.plans.raw import get_max_used_id, archive_superseded_rows, merge_edits
from starmart.schema import (
    FILE_VERSIONS,
    FIRST_RESENT_ID,
    LAST_RESENT_ID,
    RAW_FIELDS,
    RAW_TABLE,
    SUPERSEDED_SALES,
)
from starmart.scratch import SizedCheckpoint, measure
from starmart.sources.warehouse import Draft

_LONG_MAX = 2**63 - 1


def get_latest_versions(resent: DataFrame) -> DataFrame:
    """Return the highest `version_no` for each `src_file`, regardless of load time."""
    return resent.groupBy("src_file").agg(F.max("version_no").alias("version_no"))


def _filter_lines_by_version(resent: DataFrame, versions: SizedCheckpoint) -> DataFrame:
    join_keys = ["src_file", "version_no"]
    return lookup(
        resent, versions, join_keys, how="left_semi", spread_by="line_id"
    ).drop("version_no")


def replace_resent_files(draft: Draft, resent: DataFrame) -> None:
    """Replace each resent file's raw rows with its latest version, if newer than the stored one.

    Old rows are archived in the superseded sales table, so no feed or edit can restore them. New
    rows keep their `line_id` and get row ids from a reserved range. Their source-order sort key,
    `stands_at`, is the lowest id the file ever had. Rows from new files sort last.
    """
    versions = get_latest_versions(resent)
    if draft.has(FILE_VERSIONS):
        stored_versions = draft.table(FILE_VERSIONS).withColumnRenamed(
            "version_no", "held"
        )
        versions = versions.join(stored_versions, "src_file", "left")
        versions = versions.filter("held IS NULL OR version_no > held").drop("held")
    new_versions = measure(versions)
    files = new_versions.frame.select("src_file")
    if new_versions.n_rows:
        merge_edits(draft)
        replaced_rows = _filter_rows_by_file(draft.table(RAW_TABLE), new_versions)
        archive_superseded_rows(draft, replaced_rows.withColumn("cause", lit("resend")))
        draft.upsert(
            RAW_TABLE,
            _assign_line_ids(draft, resent, new_versions),
            files,
            spread_by="row_id",
        )
    if new_versions.n_rows or not draft.has(FILE_VERSIONS):
        draft.upsert(FILE_VERSIONS, new_versions.frame, files)


def _assign_line_ids(
    draft: Draft, resent: DataFrame, versions: SizedCheckpoint
) -> DataFrame:
    """Assign a new `row_id` and a `stands_at` sort key to each line of the given file versions."""
    originals = _filter_rows_by_file(draft.table(SUPERSEDED_SALES), versions)
    if "stands_at" in originals.columns:
        originals = originals.filter("stands_at IS NULL")
    sort_keys = originals.groupBy("src_file").agg(F.min("row_id").alias("stands_at"))
    max_id = get_max_used_id(draft, FIRST_RESENT_ID, LAST_RESENT_ID) or FIRST_RESENT_ID
    lines = add_sequential_id(
        _filter_lines_by_version(resent, versions), "row_id", ["line_id"], after=max_id
    )
    joined = lookup(lines, sort_keys, ["src_file"], spread_by="line_id")
    return joined.withColumn("stands_at", coalesce("stands_at", lit(_LONG_MAX)))


def _filter_rows_by_file(raw: DataFrame, files: SizedCheckpoint) -> DataFrame:
    return lookup(
        raw, files, ["src_file"], take=[], how="left_semi", spread_by="row_id"
    )


def diff_resent_files(raw: DataFrame, resent: DataFrame) -> DataFrame:
    """Return the sales whose count in a file differs between `raw` and the file's latest version.

    Sales have no natural key, so the two sides are compared as multisets in one aggregation. An
    edited sale appears as one removal and one addition.
    """
    versions = measure(get_latest_versions(resent))
    combined = (
        _filter_rows_by_file(raw, versions)
        .select("src_file", "row_id", *RAW_FIELDS)
        .unionByName(
            _filter_lines_by_version(resent, versions).select(
                "src_file", "line_id", *RAW_FIELDS
            ),
            allowMissingColumns=True,
        )
    )
    return (
        combined.groupBy("src_file", *RAW_FIELDS)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.min("line_id").alias("first_line_id"),
            count("row_id").alias("n_before"),
            count("line_id").alias("n_after"),
        )
        .filter("n_before != n_after")
        .withColumn("revenue_change", expr("(n_after - n_before) * total_sales"))
        .drop(*RAW_FIELDS)
    )
