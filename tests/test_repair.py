"""Tests for the data repair job, using synthetic misspelled labels."""

from datetime import date

from starmart.plans import queries, repair
from starmart.plans.star import denormalize_facts
from starmart.schema import RAW_TABLE
from starmart.sources.tables import read_table
from tests.support import NULL_SALE, rows, make_sale, write_raw_sales


def test_repairs_apply_in_sequence_and_are_recorded_in_audit_tables(
    warehouse, any_size
):
    later_date = {"invoice_date": date(2024, 2, 1)}
    sales = [
        make_sale(1, product="Shoez", price_per_unit=7),
        make_sale(2),
        make_sale(3, region=None, state=" OREGON", product="shoez"),
        make_sale(4, **later_date, city="salem"),
        make_sale(5, **later_date),
        make_sale(6, **NULL_SALE),
        make_sale(7, region=None, state="Iowa"),
    ]
    write_raw_sales(warehouse, sales)
    original_paths = warehouse.current().paths(RAW_TABLE)
    facts = denormalize_facts(repair.repair_and_publish(warehouse))
    assert rows(
        facts,
        "transaction_id",
        "region_name",
        "city_name",
        "product_name",
        "first_price",
    ) == [
        (1, "West", "Salem", "Shoes", 7),
        (2, "West", "Salem", "Shoes", 7),
        (3, "West", "Salem", "Shoes", 7),
        (4, None, None, None, None),
        (5, None, "Salem", "Shoes", 7),
    ]
    counts = rows(
        warehouse.table(repair.REPAIRED_SALES), "row_id", "n_copies", "n_repaired"
    )
    assert counts == [(1, 1, 1), (2, 2, 0), (4, 2, 1), (6, 1, 0), (7, 1, 0)]
    assert rows(warehouse.table(repair.REPAIRED_LABELS)) == [
        (1, "product", "Shoez", "Shoes"),
        (3, "product", "shoez", "Shoes"),
        (3, "region", None, "West"),
        (3, "state", " OREGON", "Oregon"),
        (4, "city", "salem", "Salem"),
    ]
    assert rows(warehouse.table(repair.REMOVED_SALES)) == [(3, 2), (5, 4)]
    assert warehouse.current().paths(RAW_TABLE) == original_paths


def test_repaired_facts_reconcile_with_raw_row_count(spark, data_dir):
    facts = rows(
        queries.sales_repair_and_publish(spark, data_dir),
        "row_id",
        "transaction_id",
        "n_copies",
    )
    assert [transaction_id for _, transaction_id, _ in facts] == list(
        range(1, len(facts) + 1)
    )
    assert (
        sum(n_copies for *_, n_copies in facts)
        == read_table(spark, data_dir, "sales_raw").count()
    )
