"""Tests for idempotent warehouse updates: new sales, corrections and resent files."""

from datetime import date, datetime

import pytest
from starmart.plans import corrections, cycle, incremental, resent
from starmart.plans.star import build_star, denormalize_facts
from starmart.schema import FILE_VERSIONS, FIRST_RESENT_ID, RAW_TABLE
from tests.support import (
    NULL_SALE,
    RESENT_SCHEMA,
    make_edit,
    create_corrections_df,
    frame,
    make_raw_df,
    rows,
    make_sale,
    write_raw_sales,
)


def run_and_assert_idempotent(warehouse, job, changes_df) -> None:
    """Run a job twice and assert that the second run leaves every table's rows unchanged."""
    with warehouse.draft() as draft:
        job(draft, changes_df)
    with warehouse.draft() as rerun:
        job(rerun, changes_df)
    for name in rerun.tables:
        if rerun.paths(name) != draft.paths(name):
            assert rows(rerun.table(name)) == rows(draft.table(name))


def test_latest_correction_wins_regardless_of_arrival_order(spark, warehouse):
    write_raw_sales(
        warehouse,
        [make_sale(1, promo_code="A"), make_sale(2), make_sale(3), make_sale(4)],
    )
    newer = [
        make_edit(10, 1, 9, city=None),
        make_edit(11, 2, 9, "delete"),
        make_edit(12, 3, 9, "UPSERT"),
    ]
    older = [
        make_edit(20, 1, 5, city="Old"),
        make_edit(21, 2, 5),
        make_edit(22, 7, 5),
        make_edit(23, 8, 5, "delete"),
    ]
    older += [make_edit(24, 4, 5, None), newer[2]]
    for batch in (newer, older):
        run_and_assert_idempotent(
            warehouse,
            corrections.apply_corrections,
            create_corrections_df(spark, batch * 2),
        )
    columns = "row_id", "change_id", "src_file", "city", "promo_code"
    assert rows(warehouse.table(RAW_TABLE), *columns) == [
        (1, 10, "a.xlsx", None, "A"),
        (3, None, "a.xlsx", "Salem", None),
        (4, None, "a.xlsx", "Salem", None),
        (7, 22, None, "Salem", None),
    ]
    assert rows(warehouse.table(corrections.INVALID_EDITS), "change_id") == [
        (12,),
        (24,),
    ]


def test_deleted_sale_is_not_reinserted_on_redelivery(spark, warehouse):
    write_raw_sales(warehouse, [make_sale(1)])
    with warehouse.draft() as draft:
        corrections.apply_corrections(
            draft, create_corrections_df(spark, [make_edit(10, 1, 9, "delete")])
        )
    run_and_assert_idempotent(
        warehouse,
        incremental.append_raw,
        make_raw_df(spark, [make_sale(1), make_sale(2)]),
    )
    assert rows(warehouse.table(RAW_TABLE), "row_id") == [(2,)]


def test_history_retains_versions_removed_from_raw_table(spark, warehouse):
    write_raw_sales(warehouse, [make_sale(1), make_sale(2)])
    first_batch_df = create_corrections_df(
        spark, [make_edit(10, 1, 9, "delete"), make_edit(11, 3, 9, units_sold=3)]
    )
    with warehouse.draft() as draft:
        corrections.apply_corrections(draft, first_batch_df)
    late_batch_df = create_corrections_df(spark, [make_edit(12, 1, 5, units_sold=1)])
    run_and_assert_idempotent(warehouse, corrections.store_history, late_batch_df)
    columns = "row_id", "version_no", "change_id", "valid_to", "units_sold"
    assert rows(corrections.read_history(warehouse.current()), *columns) == [
        (1, 1, None, datetime(2025, 1, 5), 5),
        (1, 2, 12, datetime(2025, 1, 9), 1),
        (1, 3, 10, None, None),
        (2, 1, None, None, 5),
        (3, 1, 11, None, 3),
    ]


def test_incremental_history_runs_write_only_new_and_edited_rows(spark, warehouse):
    write_raw_sales(warehouse, [make_sale(n) for n in range(500)])
    for change_id in (1, 2):
        with warehouse.draft() as draft:
            incremental.append_raw(
                draft, make_raw_df(spark, [make_sale(1000 + change_id)])
            )
            history_df = corrections.store_history(
                draft, create_corrections_df(spark, [make_edit(change_id, 7, 1)])
            )
    written_counts = (
        draft.rows_written[t]
        for t in (corrections.LOADED_VERSIONS, corrections.EDITED_VERSIONS)
    )
    assert (*written_counts, history_df.count()) == (1, 3, 504)


def test_restatement_moves_sales_between_monthly_aggregates(spark, warehouse):
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    write_raw_sales(
        warehouse,
        [
            make_sale(1),
            make_sale(2, invoice_date=march),
            make_sale(3, invoice_date=None),
        ],
    )
    edits = [
        make_edit(10, 1, 1, invoice_date=april, total_sales=7),
        make_edit(11, 9, 1, **NULL_SALE),
    ]
    run_and_assert_idempotent(
        warehouse,
        corrections.restate_monthly_revenue,
        create_corrections_df(spark, edits),
    )
    revenue_df = warehouse.table(corrections.MONTHLY_REVENUE)
    assert rows(revenue_df) == [(march, 1, 200), (april, 1, 7), (None, 2, 200)]


def test_resent_file_is_replaced_only_by_newer_version(spark, warehouse):
    def make_file_version(
        version_no: int, *line_ids: int, file: str = "a.xlsx"
    ) -> list[dict]:
        line = make_sale(0, src_file=file, version_no=version_no, units_sold=version_no)
        return [line | {"line_id": line_id} for line_id in line_ids]

    write_raw_sales(
        warehouse, [make_sale(1), make_sale(2), make_sale(3, src_file="b.xlsx")]
    )
    first_batch = make_file_version(2, 20, 21)
    second_batch = make_file_version(1, 10) + make_file_version(1, 3, file="c.xlsx")
    for lines in (first_batch, second_batch):
        run_and_assert_idempotent(
            warehouse, resent.replace_resent_files, frame(spark, lines, RESENT_SCHEMA)
        )
    assert rows(warehouse.table(RAW_TABLE), "row_id", "src_file", "units_sold") == [
        (3, "b.xlsx", 5),
        (FIRST_RESENT_ID + 1, "a.xlsx", 2),
        (FIRST_RESENT_ID + 2, "a.xlsx", 2),
        (FIRST_RESENT_ID + 3, "c.xlsx", 1),
    ]
    assert rows(warehouse.table(FILE_VERSIONS)) == [("a.xlsx", 2), ("c.xlsx", 1)]
