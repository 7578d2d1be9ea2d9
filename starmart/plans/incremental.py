"""Incremental loading of new sales. Existing keys and rows never change.

Feeds have at-least-once delivery, so a sale is new only if its `row_id` has never been in the raw
table. This also makes every job in this module idempotent.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from starmart.operators.distinct import deduplicate_by_key
from starmart.operators.joins import lookup, range_pruned_anti_join
from starmart.operators.partitions import is_known_empty
from starmart.plans import star
from starmart.plans.cleaning import clean_sales_with_sort_keys
from starmart.plans.raw import merge_edits, get_used_ids
from starmart.schema import (
    FACT_LINEAGE_TABLE,
    FACT_TABLE,
    PROCESSED,
    STAR_RAW_BOOKMARK,
    RAW_TABLE,
)
from starmart.scratch import checkpoint, coalesce_if_tiny, is_tiny
from starmart.session import run_concurrently
from starmart.sources.warehouse import Draft, Release

PRODUCT_TABLE = f"{PROCESSED}.product"
GEOGRAPHY_TABLES = tuple(f"{PROCESSED}.{level}" for level in star.Geography._fields)


def filter_new_sales(release: Release, arrivals: DataFrame) -> DataFrame:
    """Deduplicate `arrivals` by `row_id` and drop ids ever used by the raw table or an edit."""
    deduplicated = deduplicate_by_key(coalesce_if_tiny(arrivals), "row_id")
    used_ids = get_used_ids(release)
    return (
        deduplicated
        if used_ids is None
        else range_pruned_anti_join(deduplicated, used_ids, "row_id")
    )


def look_up_existing_keys(arrivals: DataFrame, dims: star.Dimensions) -> DataFrame:
    """Return the existing dimension keys for each `row_id`, with null for new members."""
    key_columns = (
        "region_id",
        "state_id",
        "city_id",
        "product_id",
        "sales_method_id",
        "retailer_known",
    )
    return star.look_up_keys(arrivals, dims).select("row_id", *key_columns).distinct()


def append_raw(draft: Draft, arrivals: DataFrame) -> DataFrame:
    """Append the new sales to the raw table, and return them."""
    return draft.append(RAW_TABLE, filter_new_sales(draft, arrivals))


def extend_products(draft: Draft, sales: DataFrame) -> None:
    """Append new products from cleaned `sales` to the stored dimension."""
    draft.append(PRODUCT_TABLE, star.dim_product(sales, stored=draft))


def extend_geography(draft: Draft, sales: DataFrame) -> None:
    """Append new regions, states and cities from cleaned `sales` to the stored dimensions."""
    new_members = star.build_geography(sales, stored=draft)
    draft.append_all(dict(zip(GEOGRAPHY_TABLES, new_members, strict=True)))


def extend_dimensions(draft: Draft, sales: DataFrame) -> None:
    """Append new members from cleaned `sales` to the six dimensions, skipping unchanged ones."""
    stored = draft if draft.has(FACT_TABLE) else None
    new_members = (
        star.build_dimensions(star.get_dimension_source_rows(sales), stored=stored)
        .tables()
        .items()
    )
    draft.append_all(
        {name: df for name, df in new_members if not (stored and is_known_empty(df))}
    )


def append_sales(draft: Draft, arrivals: DataFrame) -> None:
    """Load new sales into the raw, dimension and fact tables. Assumes the "path" match mode."""
    append_raw(draft, arrivals)
    update_star(draft)


def update_star(draft: Draft) -> None:
    """Create or update the star schema from all unprocessed raw rows, whichever job wrote them.

    Dimension keys are preserved. If previously processed rows have been corrected, resent or
    reloaded, the fact table is fully rebuilt to keep it consistent with the raw table.
    """
    merge_edits(draft)
    if draft.is_at(RAW_TABLE, STAR_RAW_BOOKMARK) and draft.has(FACT_LINEAGE_TABLE):
        return
    if not draft.only_grew(RAW_TABLE, STAR_RAW_BOOKMARK):
        draft.truncate(FACT_TABLE, FACT_LINEAGE_TABLE, STAR_RAW_BOOKMARK)
    sales = clean_sales_with_sort_keys(
        coalesce_if_tiny(draft.gained(RAW_TABLE, STAR_RAW_BOOKMARK))
    )
    tasks = lambda: extend_dimensions(
        draft, sales
    ), lambda: star.compute_transaction_blocks(sales)
    _, blocks = run_concurrently(draft.spark, tasks)
    dims = star.Dimensions.published(draft)
    products = dims.product
    if not is_tiny(products):
        # One batch's products may be small enough to broadcast even if the full dimension is not.
        batch_products = sales.select("product").distinct()
        products = lookup(
            products, batch_products, {"product_name": "product"}, how="left_semi"
        )
    # Transaction ids are contiguous, so the fact table's row count is the highest id.
    max_id = draft.n_rows(FACT_TABLE)
    facts = star.fact_sales(
        sales, replace(dims, product=products), after=max_id, blocks=blocks
    )
    facts = checkpoint(facts)
    lineage = facts.selectExpr("raw_id AS row_id", "transaction_id")
    draft.append_all(
        {FACT_TABLE: facts.drop("row_id", "raw_id"), FACT_LINEAGE_TABLE: lineage}
    )
    draft.bookmark(RAW_TABLE, STAR_RAW_BOOKMARK)
