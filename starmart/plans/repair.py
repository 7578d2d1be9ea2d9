"""Data cleaning job: repair the sales, audit every repair, and publish the rebuilt star schema."""

from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from starmart.operators.joins import lookup, sparse_lookup
from starmart.plans.cleaning import clean_sales_in_source_order
from starmart.plans.raw import read_raw_sales
from starmart.plans.star import Star, build_star
from starmart.plans.transform import write_star
from starmart.quality.labels import product_typo_groups, standard_labels
from starmart.quality.repairs import (
    resolve_duplicates,
    deduplicate_sales,
    missing_regions,
    find_duplicate_candidates,
)
from starmart.schema import CLEAN_FIELDS, LABEL_FIELDS, PROCESSED
from starmart.scratch import SizedCheckpoint, checkpoint, measure
from starmart.session import run_concurrently
from starmart.sources.warehouse import Warehouse

REPAIRED_SALES = f"{PROCESSED}.sales_repaired"
REPAIRED_LABELS = "audit.repaired_labels"
REMOVED_SALES = "audit.removed_sales"

# Only sales that match on these fields can be duplicates after the repairs.
_NON_LABEL_FIELDS = tuple(name for name in CLEAN_FIELDS if name not in LABEL_FIELDS)


class _RepairStep(NamedTuple):
    """A mapping of keys to replacement values, its join key, and the label column to update."""

    pairs: SizedCheckpoint
    key: str
    label: str

    @classmethod
    def of(cls, pairs: DataFrame, key: str, label: str) -> Self:
        return cls(measure(pairs.toDF(key, "new_value")), key, label)


def repair_and_publish(warehouse: Warehouse) -> Star:
    """Rebuild and publish the star schema from repaired sales, leaving the raw table unchanged.

    Repairs apply in sequence: standardize label spellings, fix product name typos, and fill missing
    regions from the state. The result is deduplicated, keeping the first sale of each group with
    its copy count (`n_copies`) and number of repaired labels (`n_repaired`).
    """
    with warehouse.draft() as draft:
        sales = clean_sales_in_source_order(read_raw_sales(draft))
        steps, candidates = run_concurrently(
            draft.spark,
            [
                lambda: _build_repair_steps(sales),
                lambda: find_duplicate_candidates(sales, _NON_LABEL_FIELDS),
            ],
        )
        duplicates = resolve_duplicates(
            _apply_repair_steps(candidates, steps), CLEAN_FIELDS
        )
        repaired = _apply_repairs_with_audit(
            deduplicate_sales(sales, duplicates), steps
        )
        draft.replace_all(
            {
                REPAIRED_SALES: repaired.select(
                    *sales.columns, "n_copies", "n_repaired"
                ),
                REPAIRED_LABELS: _get_changed_labels(
                    _apply_repairs_with_audit(sales, steps)
                ),
                REMOVED_SALES: _get_removed_duplicates(duplicates),
            }
        )
        write_star(draft, build_star(draft.table(REPAIRED_SALES)))
    return Star.published(draft)


def _build_repair_steps(sales: DataFrame) -> list[_RepairStep]:
    """Build the ordered repair steps, computing each from only the columns it depends on."""
    spark = sales.sparkSession
    variants = checkpoint(standard_labels(sales).filter("spelling != standard"))

    def build_spelling_step(label: str) -> _RepairStep:
        pairs = variants.filter(col("field") == label).select("spelling", "standard")
        return _RepairStep.of(pairs, label, label)

    spelling_steps = run_concurrently(
        spark, (partial(build_spelling_step, label) for label in LABEL_FIELDS)
    )

    def select_standardized(*columns: str) -> DataFrame:
        steps = [step for step in spelling_steps if step.label in columns]
        return _apply_repair_steps(sales.select("row_id", *columns), steps)

    def build_product_step() -> _RepairStep:
        typos = product_typo_groups(select_standardized("product")).filter(
            "product_name != standard_name"
        )
        return _RepairStep.of(
            typos.select("product_name", "standard_name"), "product", "product"
        )

    def build_region_step() -> _RepairStep:
        filled = missing_regions(select_standardized("region", "state", "invoice_date"))
        return _RepairStep.of(
            filled.select("row_id", "filled_region"), "row_id", "region"
        )

    product_step, region_step = run_concurrently(
        spark, [build_product_step, build_region_step]
    )
    # Filled regions are already standardized, so they can be applied directly after the scan.
    return [region_step, *spelling_steps, product_step]


def _apply_repair_steps(sales: DataFrame, steps: list[_RepairStep]) -> DataFrame:
    """Apply the repair steps to `sales` in order."""
    repaired = sales
    for pairs, key, label in steps:
        if key == "row_id":
            joined = sparse_lookup(repaired, pairs, key)
        else:
            joined = lookup(repaired, pairs, [key], spread_by="row_id", census=sales)
        repaired = joined.withColumn(label, coalesce("new_value", label)).drop(
            "new_value"
        )
    return repaired


def _apply_repairs_with_audit(sales: DataFrame, steps: list[_RepairStep]) -> DataFrame:
    """Apply the repair steps, keeping the original labels and counting changes in `n_repaired`."""
    with_originals = sales.withColumns(
        {f"loaded_{label}": col(label) for label in LABEL_FIELDS}
    )
    n_repaired_sql = " + ".join(
        f"int(NOT loaded_{label} <=> {label})" for label in LABEL_FIELDS
    )
    return _apply_repair_steps(with_originals, steps).withColumn(
        "n_repaired", expr(n_repaired_sql)
    )


def _get_changed_labels(repaired: DataFrame) -> DataFrame:
    structs = (
        f"struct('{label}' AS field, loaded_{label} AS old_value, {label} AS new_value)"
        for label in LABEL_FIELDS
    )
    changed = repaired.filter("n_repaired > 0")
    unpivoted = changed.selectExpr(
        "raw_id AS row_id", f"inline(array({', '.join(structs)}))"
    )
    return unpivoted.filter("NOT old_value <=> new_value")


def _get_removed_duplicates(duplicates: DataFrame) -> DataFrame:
    """Map the raw id of each removed duplicate to the raw id of the retained sale."""
    retained = duplicates.filter("row_id = kept_row_id").selectExpr(
        "kept_row_id", "raw_id AS kept_raw_id"
    )
    removed = duplicates.filter("row_id != kept_row_id")
    joined = lookup(removed, retained, ["kept_row_id"], spread_by="row_id")
    return joined.selectExpr("raw_id AS row_id", "kept_raw_id AS kept_row_id")
