"""Tests for streaming jobs across restarts, using synthetic valid and corrupt workbooks."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from starmart.plans import incremental
from starmart.plans.raw import update_id_index, read_raw_sales
from starmart.schema import EDIT_LOG, RAW_TABLE, WORKBOOK_LEDGER
from starmart.sources.tables import FEED_SCHEMAS, read_feed
from starmart.streaming import loads, queries, summaries
from tests.support import (
    NULL_SALE,
    write_parquet_file,
    make_edit,
    write_files,
    get_executed_plan,
    make_raw_df,
    rows,
    make_sale,
    write_raw_sales,
)
from tests.workbook_builder import (
    HEADERS,
    build_corrupt_lzma_zip,
    make_sale_row,
    build_workbook,
)


def delete_last_checkpoint_commit(warehouse) -> None:
    """Delete the last checkpoint commit to simulate a crash right after publishing that batch."""
    (commits_dir,) = Path(warehouse.root.removeprefix("file:")).glob(
        "_streams/*/commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.fixture
def run_in_waves(warehouse, tmp_path):
    """Run a job once per batch, backdating each file years before the last and forcing a replay."""

    def run(job, *batches: list[dict], feed: str = "sales_incoming") -> None:
        for index, batch in enumerate(batches):
            path = tmp_path / "feed" / f"{index}.parquet"
            feed_dir = write_parquet_file(path, batch, FEED_SCHEMAS[feed])
            os.utime(path, (0, 10**9 - index * 10**8))
            job(
                warehouse, read_feed(warehouse.spark, feed_dir, feed)
            ).awaitTermination()
            delete_last_checkpoint_commit(warehouse)

    return run


def test_each_workbook_is_ingested_exactly_once(warehouse, tmp_path):
    def ingest(files: dict[str, bytes]) -> None:
        loads.ingest_arrivals(
            warehouse, write_files(tmp_path / "in", files)
        ).awaitTermination()

    valid_xlsx = build_workbook(
        [HEADERS, make_sale_row(), make_sale_row(product="Caps")]
    )
    ingest({})
    assert not warehouse.current().tables
    ingest(
        {
            "z é.xlsx": valid_xlsx,
            "empty.xlsx": b"",
            "lzma.xlsx": build_corrupt_lzma_zip(),
            "_b.xlsx": valid_xlsx,
        }
    )
    delete_last_checkpoint_commit(warehouse)
    ingest(
        {
            "sub/a.xlsx": valid_xlsx,
            "bad.xlsx": build_workbook([HEADERS, make_sale_row(units_sold="many")]),
        }
    )
    ingest({})
    relative_path_expr = "substring_index(src_file, '/in/', -1)"
    loaded = rows(
        warehouse.table(RAW_TABLE).selectExpr("row_id", relative_path_expr, "sheet_row")
    )
    expected_lineage = [
        ("z é.xlsx", 2),
        ("z é.xlsx", 3),
        ("sub/a.xlsx", 2),
        ("sub/a.xlsx", 3),
    ]
    assert [row[1:] for row in loaded] == expected_lineage
    assert rows(
        warehouse.table(WORKBOOK_LEDGER).selectExpr(relative_path_expr, "status")
    ) == [
        ("_b.xlsx", "skipped"),
        ("bad.xlsx", "bad_value"),
        ("empty.xlsx", "unreadable"),
        ("lzma.xlsx", "unreadable"),
        ("sub/a.xlsx", "ok"),
        ("z é.xlsx", "ok"),
    ]


def test_redelivered_sales_are_appended_once(warehouse, run_in_waves):
    write_raw_sales(warehouse, [make_sale(5, promo_code="A")])
    run_in_waves(
        loads.append_raw,
        [make_sale(5), make_sale(6), make_sale(6)],
        [make_sale(6), make_sale(1)],
    )
    stored = rows(warehouse.table(RAW_TABLE), "row_id", "promo_code")
    assert stored == [(1, None), (5, "A"), (6, None)]


def test_late_upsert_does_not_undo_newer_delete(warehouse, run_in_waves):
    write_raw_sales(warehouse, [make_sale(1), make_sale(2)])
    invalid_edits = [make_edit(9, 2, 9, None)]
    newer_edits = [make_edit(10, 1, 9, "delete")]
    older_edits = [
        make_edit(11, 1, 5),
        make_edit(12, 2, 5, city="Bend"),
        *invalid_edits,
    ]
    run_in_waves(
        loads.apply_corrections,
        invalid_edits,
        newer_edits,
        older_edits,
        feed="sale_corrections",
    )
    assert rows(read_raw_sales(warehouse.current()), "row_id", "city") == [(2, "Bend")]
    assert warehouse.table("quarantine.sale_corrections").count() == 1


def test_micro_batch_appends_edits_without_rewriting_raw_table(warehouse, run_in_waves):
    write_raw_sales(warehouse, [make_sale(n) for n in range(1000)])
    before = warehouse.current()
    edits = [make_edit(n, 100 * n, 1, units_sold=0) for n in range(10)]
    run_in_waves(loads.apply_corrections, edits, feed="sale_corrections")
    after = warehouse.current()
    assert after.paths(RAW_TABLE) == before.paths(RAW_TABLE)
    assert sum(map(after.n_rows, after.tables)) == 1000 + after.n_rows(EDIT_LOG) == 1010
    assert rows(read_raw_sales(after).groupBy("units_sold").count()) == [
        (0, 10),
        (5, 990),
    ]


def test_small_batch_pushes_range_filters_down_to_id_index(spark, warehouse, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    write_raw_sales(warehouse, [make_sale(n) for n in range(0, 9000, 9)])
    with warehouse.draft() as draft:
        update_id_index(draft)
    new_sales = incremental.filter_new_sales(
        draft, make_raw_df(spark, [make_sale(9), make_sale(10), make_sale(8000)])
    )
    (scan,) = (
        line for line in get_executed_plan(new_sales).splitlines() if "FileScan" in line
    )
    assert "row_ids" in scan
    assert "LessThanOrEqual(row_id,10)),And(GreaterThanOrEqual(row_id,8000)" in scan
    assert rows(new_sales, "row_id") == [(10,), (8000,)]


def test_late_arriving_sale_updates_its_invoice_month(warehouse, run_in_waves):
    old_month = date(2014, 5, 1)
    first_batch = [
        make_sale(1),
        make_sale(2, invoice_date=old_month),
        make_sale(3, **NULL_SALE),
    ]
    second_batch = [
        *first_batch,
        make_sale(4, invoice_date=old_month, units_sold=2),
        make_sale(5, **NULL_SALE),
    ]
    run_in_waves(summaries.monthly_revenue, first_batch, second_batch)
    assert rows(warehouse.table(summaries.REGIONAL_MONTHLY_REVENUE)) == [
        (old_month, "West", 2, 400, 3.5),
        (date(2024, 1, 1), "West", 1, 200, 5.0),
        (None, None, 2, None, None),
    ]


def test_weekly_top_products_are_reranked_after_refund(warehouse, run_in_waves):
    undated_sales = [make_sale(0, invoice_date=None)]
    sales = [
        make_sale(n, product=name, total_sales=100 - n)
        for n, name in enumerate("abcdef", 1)
    ]
    run_in_waves(
        summaries.top_products,
        undated_sales,
        sales,
        [make_sale(9, product="a", total_sales=-90)],
    )
    top_products = warehouse.table(summaries.WEEKLY_TOP_PRODUCTS)
    assert rows(top_products, "place", "product_name") == list(enumerate("bcdef", 1))


def test_load_monitor_counts_redeliveries_but_not_replays(warehouse, run_in_waves):
    late_sale = make_sale(
        2, src_file="b.xlsx", loaded_at=datetime(2024, 1, 22, 23, 59), city=None
    )
    run_in_waves(
        summaries.load_monitor, [make_sale(1), make_sale(1)], [make_sale(1), late_sale]
    )
    counts = {day: (3, 1, 0, 0, 1) for day in range(10, 16)} | {16: (4, 2, 1, 1, 2)}
    counts |= {day: (1, 1, 1, 1, 1) for day in range(17, 23)}
    expected = [(date(2024, 1, day), *metrics) for day, metrics in counts.items()]
    assert rows(warehouse.table(summaries.LOAD_MONITOR)) == expected
