"""Suggested row-level repairs: deduplicating sales and imputing missing regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    expr,
    isnull,
    last,
    xxhash64,
)

from starmart.operators.joins import lookup, sparse_lookup
from starmart.schema import RAW_FIELDS
from starmart.scratch import checkpoint


def find_duplicate_candidates(sales: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return sales whose hash of `fields`, added as `_sale`, occurs more than once."""
    hashed = sales.withColumn("_sale", xxhash64(*fields))
    dup_hashes = hashed.groupBy("_sale").count().filter("count > 1").select("_sale")
    return checkpoint(
        sparse_lookup(hashed, dup_hashes, "_sale", "left_semi", spread_by="row_id")
    )


def resolve_duplicates(sales: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each duplicate candidate with its group's `kept_row_id`, dropping `fields`.

    Most sales are unique and are ruled out by hash alone. Only the rest are compared on `fields`.
    """
    candidates = find_duplicate_candidates(sales, fields)
    keys = ["_sale", *fields]
    first_row_ids = candidates.groupBy(*keys).agg(F.min("row_id").alias("kept_row_id"))
    return checkpoint(
        lookup(candidates, first_row_ids, keys, spread_by="row_id").drop(*keys)
    )


def without_repeats(raw: DataFrame) -> DataFrame:
    """Deduplicate raw sales, keeping each group's first row with its `n_copies` and `n_files`."""
    duplicates = resolve_duplicates(
        raw.select("row_id", "src_file", *RAW_FIELDS), RAW_FIELDS
    )
    return deduplicate_sales(raw, duplicates, n_files=count_distinct("src_file"))


def deduplicate_sales(
    sales: DataFrame, duplicates: DataFrame, **counts: Column
) -> DataFrame:
    """Drop duplicates found by `resolve_duplicates`, adding per-group `n_copies` and `counts`."""
    counts = {"n_copies": F.count("*"), **counts}
    grouped = duplicates.groupBy(col("kept_row_id").alias("row_id"))
    group_counts = grouped.agg(*(count.alias(name) for name, count in counts.items()))
    dropped = duplicates.filter("row_id != kept_row_id").selectExpr(
        "row_id", "0L AS n_copies"
    )
    dup_counts = group_counts.unionByName(dropped, allowMissingColumns=True)
    return (
        sparse_lookup(sales, dup_counts, "row_id")
        .fillna(1, list(counts))
        .filter("n_copies > 0")
    )


def missing_regions(sales: DataFrame) -> DataFrame:
    """Impute each missing region from the state's latest known region as of the invoice date.

    Sales without a state are skipped, and undated sales use the state's latest region overall. The
    as-of match runs on one row per state, day and region, then is joined back to the sales with
    no region.
    """
    with_state = sales.filter("state IS NOT NULL")
    daily_regions = (
        with_state.filter("region IS NULL OR invoice_date IS NOT NULL")
        .groupBy("state", "invoice_date", "region")
        .agg(F.max("row_id").alias("donor_row_id"))
    )
    order = asc_nulls_last("invoice_date"), isnull("region"), "donor_row_id"
    window = (
        Window.partitionBy("state")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    donor = expr(
        "if(region IS NULL, null, struct(region AS filled_region, donor_row_id))"
    )
    imputed_regions = (
        daily_regions.withColumn("donor", last(donor, ignorenulls=True).over(window))
        .filter("region IS NULL")
        .select("state", "invoice_date", "donor.*")
    )
    without_region = with_state.filter("region IS NULL").select(
        "row_id", "state", "invoice_date"
    )
    filled = lookup(
        without_region, imputed_regions, ["state", "invoice_date"], spread_by="row_id"
    )
    return filled.drop("invoice_date")
