"""Apply new sales, corrections and resent files to the star schema, then reconcile totals."""

from pyspark.sql import DataFrame

from starmart.plans.cleaning import clean_sales
from starmart.plans.corrections import apply_corrections
from starmart.plans.incremental import append_raw
from starmart.plans.resent import replace_resent_files
from starmart.plans.star import Star
from starmart.plans.transform import rebuild_star
from starmart.quality.reconciliation import check_totals
from starmart.schema import FACT_LINEAGE_TABLE, STAR_RAW_BOOKMARK, RAW_TABLE
from starmart.sources.warehouse import Warehouse


def apply_changes(
    warehouse: Warehouse, arrivals: DataFrame, corrections: DataFrame, resent: DataFrame
) -> Star:
    """Append new sales, merge corrections and replace resent files, then rebuild the star schema.

    Changes are published atomically, and only if the fact table's row count and revenue match the
    raw table. Previous row versions are archived in the superseded sales table. Idempotent.
    """
    with warehouse.draft() as draft:
        append_raw(draft, arrivals)
        apply_corrections(draft, corrections)
        replace_resent_files(draft, resent)
        # Incrementally loaded facts are numbered in arrival order rather than source order.
        if not draft.is_at(RAW_TABLE, STAR_RAW_BOOKMARK) or draft.n_rows(
            FACT_LINEAGE_TABLE
        ):
            rebuild_star(draft)
        star = Star.published(draft)
        check_totals(clean_sales(draft.table(RAW_TABLE)), star)
    return star
