"""Test quality checks and reports against hand-computed results for ties, nulls and boundaries."""

import math
from datetime import date, datetime, timedelta

import pytest

from starmart.functions import queries as functions
from starmart.models import queries as models
from starmart.plans import queries as plans
from starmart.quality import queries as quality
from starmart.reports import queries as reports
from starmart.schema import AMOUNT_FIELDS
from starmart.sources.tables import FEED_SCHEMAS
from tests.support import (
    NULL_SALE,
    RAW_SCHEMA,
    RESENT_SCHEMA,
    write_parquet_file,
    make_edit,
    make_resent_line,
    rows,
    make_sale,
)

START_DATE = date(2024, 1, 1)


def make_date(day_number: int) -> date:
    return START_DATE + timedelta(day_number - 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on one sale per overrides dict, with IDs starting at 1."""

    def run_query(query, *overrides: dict) -> list[tuple]:
        sales = [
            make_sale(sale_id, **fields) for sale_id, fields in enumerate(overrides, 1)
        ]
        return rows(
            query(
                spark,
                write_parquet_file(tmp_path / "sales_raw.parquet", sales, RAW_SCHEMA),
            )
        )

    return run_query


def make_overrides(column_names: str, *values) -> list[dict]:
    """Build one overrides dict per value, or per tuple of values if several columns are named."""
    fields = column_names.split()
    return [
        dict(zip(fields, row if len(fields) > 1 else [row], strict=True))
        for row in values
    ]


def write_sheet_values(data_dir, *lines: tuple) -> str:
    records = [
        {"line_id": i, "src_file": src_file, "total_sales": amount}
        for i, (src_file, amount) in enumerate(lines)
    ]
    schema = "line_id bigint, src_file string, " + ", ".join(
        f"{name} double" for name in AMOUNT_FIELDS
    )
    return write_parquet_file(data_dir / "sheet_values.parquet", records, schema)


def test_raw_column_profile(run):
    overrides = make_overrides(
        "operating_margin city",
        (math.nan, "😀😀"),
        (-0.0, "a"),
        (0.0, "a "),
        (2.5, None),
    )
    profile = {
        column: tuple(stats)
        for column, *stats in run(quality.raw_column_profile, *overrides, NULL_SALE)
    }
    assert len(profile) == 13
    assert profile["operating_margin"] == (5, 2, 2, 0.0, 2.5, None, None, None)
    assert profile["city"] == (5, 2, 3, None, None, None, None, 2)
    assert profile["invoice_date"] == (
        5,
        1,
        1,
        None,
        None,
        make_date(15),
        make_date(15),
        None,
    )
    assert profile["operating_proft"] == (5, 1, 1, 50.0, 50.0, None, None, None)


def test_key_conflict_audit(run):
    prices = make_overrides(
        "product price_per_unit",
        ("a", 1),
        ("a", 1),
        *[("a", None)] * 3,
        (None, 1),
        (None, 2),
    )
    assert run(quality.key_conflict_audit, *prices, {"retailer": "acme"}) == [
        ("id_to_name", "101", 2, 8, 1, 8),
        ("product_to_price", "a", 2, 5, 2, 3),
    ]


def test_rounding_loss(spark, tmp_path):
    amounts = [2.5, -2.5, 1.25, 7.0, None, math.nan, math.inf, 2**31 - 0.5]
    data_dir = write_sheet_values(
        tmp_path, *(("a", amount) for amount in amounts), ("A", None)
    )
    assert rows(quality.rounding_loss(spark, data_dir)) == [
        ("A", 1, 0, 0, 0, 0.0, 0),
        ("a", 8, 4, 1, 2, 8.25, 8),
    ]


def test_round_to_integer_distinguishes_overflow_from_missing(spark, tmp_path):
    data_dir = write_sheet_values(
        tmp_path, *(("a", x) for x in (-2.5, None, math.nan, math.inf, 2**31 - 0.5))
    )
    overflow_error = "total_sales: out_of_range"
    actual = rows(
        functions.round_to_integer(spark, data_dir), "line_id", "total_sales", "fault"
    )
    assert actual == [
        (0, -3, None),
        (1, None, None),
        (2, None, None),
        (3, None, overflow_error),
        (4, None, overflow_error),
    ]


def test_measure_consistency(run):
    totals = make_overrides(
        "total_sales operating_margin", (203, None), (204, math.inf), (196, math.nan)
    )
    overflow_sale = {"price_per_unit": 2**30, "units_sold": -8}
    assert run(
        quality.measure_consistency,
        *totals,
        *make_overrides("operating_proft", 51, 52, None),
        overflow_sale,
    ) == [
        (2, "total", 204, 200.0),
        (3, "total", 196, 200.0),
        (5, "profit", 52, 50.0),
        (7, "total", 200, -(2.0**33)),
    ]


def test_price_outliers(run):
    prices = make_overrides("price_per_unit", 1, 2, 10, 11, 50, 51, 0, None)
    small_sample = make_overrides(
        "product price_per_unit", *[("Caps", 1)] * 3, ("Caps", 900)
    )
    assert run(quality.price_outliers, *prices, *small_sample) == [
        (1, "Shoes", 1, 10, 6),
        (6, "Shoes", 51, 10, 6),
    ]


def test_late_arrival_report(run):
    dates = make_overrides(
        "invoice_date", make_date(16), make_date(13), make_date(12), make_date(17), None
    )
    null_total_sale = {"invoice_date": make_date(6), "total_sales": None}
    prior_month_load = {"loaded_at": datetime(2023, 12, 31)}
    assert run(
        quality.late_arrival_report, *dates, null_total_sale, prior_month_load
    ) == [
        (date(2023, 12, 1), 1, 0, 1, 0, 0, None, None, None),
        (START_DATE, 6, 1, 1, 2, 200, 3, 10, 10),
    ]


def test_retailer_reporting_gaps(run):
    dates = make_overrides(
        "invoice_date", make_date(30), make_date(1), make_date(15), make_date(15), None
    )
    other_retailers = make_overrides(
        "retailer_id invoice_date",
        (None, make_date(1)),
        (None, make_date(90)),
        ("0101", make_date(20)),
    )
    assert run(quality.retailer_reporting_gaps, *dates, *other_retailers) == [
        ("101", make_date(15), make_date(30), 14)
    ]


def test_fill_missing_region(run):
    known_regions = [
        ("A", make_date(5)),
        ("B", make_date(5)),
        ("C", make_date(9)),
        ("undated", None),
    ]
    missing_regions = [
        (None, make_date(4)),
        (None, make_date(5)),
        (None, make_date(8)),
        (None, None),
    ]
    assert run(
        quality.fill_missing_region,
        *make_overrides("region invoice_date", *known_regions, *missing_regions),
        NULL_SALE,
    ) == [
        (5, "Oregon", None, None),
        (6, "Oregon", "B", 2),
        (7, "Oregon", "B", 2),
        (8, "Oregon", "C", 3),
    ]


def test_dedup_keep_first_preserves_first_row_values(run, any_size):
    signed_zeros = [(-0.0, "a", None), (0.0, "b", "X"), (0.0, "b", "Y")]
    overrides = make_overrides(
        "operating_margin src_file promo_code",
        *signed_zeros,
        *[(math.nan, "a", "Z")] * 2,
        (None, "c", None),
    )
    actual = [
        (row[0], str(row[-5]), *row[-3:])
        for row in run(quality.dedup_keep_first, *overrides)
    ]
    assert actual == [
        (1, "-0.0", None, 3, 2),
        (4, "nan", "Z", 2, 1),
        (6, "None", None, 1, 1),
    ]


def test_standardize_labels(run):
    precomposed = "LA  CITÉ "
    decomposed = "La Cité"
    actual = run(
        quality.standardize_labels,
        *make_overrides(
            "city", precomposed, decomposed, "La Cite", "b", "B", "B", None
        ),
    )
    assert [row[1:] for row in actual if row[0] == "city"] == [
        ("B", 2, "B", 2),
        (precomposed, 1, precomposed, 2),
        ("La Cite", 1, "La Cite", 1),
        (decomposed, 1, precomposed, 2),
        ("b", 1, "B", 2),
    ]


def test_retailer_identity_groups(run):
    linked_sales = [
        ("9", "a", 1),
        ("10", "a", 2),
        ("10", "b", None),
        ("7", "b", 4),
        ("7", None, 8),
    ]
    unlinked_sales = [
        ("5", None, None),
        ("6", "A", 16),
        (None, "A", 32),
        (None, "a", 64),
    ]
    assert run(
        quality.retailer_identity_groups,
        *make_overrides(
            "retailer_id retailer total_sales", *linked_sales, *unlinked_sales
        ),
    ) == [
        ("10", "10", 3, 2, 15),
        ("5", "5", 1, 0, 0),
        ("6", "6", 1, 1, 16),
        ("7", "10", 3, 2, 15),
        ("9", "10", 3, 2, 15),
    ]


def test_dashboard_cube(run):
    actual = run(
        reports.dashboard_cube, {}, {"total_sales": -50, "units_sold": 2}, NULL_SALE
    )
    assert len(actual) == 2 * 15 + 1
    assert [row for row in actual if row[0] in (0, 10, 15)] == [
        (0, START_DATE, "West", "Shoes", "Online", 2, 150, 3.5),
        (0, None, None, None, None, 1, None, None),
        (10, None, "West", None, "Online", 2, 150, 3.5),
        (10, None, None, None, None, 1, None, None),
        (15, None, None, None, None, 3, 150, 3.5),
    ]


def test_geography_rollup(run):
    refund = {
        "city": None,
        "retailer_id": None,
        "total_sales": -200,
        "operating_proft": None,
    }
    assert run(
        reports.geography_rollup, {}, refund, {"region": None, "total_sales": 80}
    ) == [
        (0, None, None, None, 3, 1, 80, 100, None),
        (1, "West", None, None, 2, 1, 0, 50, 0.0),
        (1, None, None, None, 1, 1, 80, 50, 1.0),
        (2, "West", "Oregon", None, 2, 1, 0, 50, None),
        (2, None, "Oregon", None, 1, 1, 80, 50, 1.0),
        (3, "West", "Oregon", "Salem", 1, 1, 200, 50, None),
        (3, "West", "Oregon", None, 1, 0, -200, None, None),
        (3, None, "Oregon", "Salem", 1, 1, 80, 50, 1.0),
    ]


def test_top_products_by_region_month(run):
    sales = [
        (None, 9),
        ("a", 9),
        ("B", 4),
        ("B", 5),
        ("c", -1),
        ("e", None),
        ("d", None),
    ]
    assert run(
        reports.top_products_by_region_month,
        *make_overrides("product total_sales", *sales),
        NULL_SALE,
    ) == [
        ("West", START_DATE, 1, "B", 9, 2),
        ("West", START_DATE, 2, "a", 9, 1),
        ("West", START_DATE, 3, None, 9, 1),
        ("West", START_DATE, 4, "c", -1, 1),
        ("West", START_DATE, 5, "d", None, 1),
        (None, None, 1, None, None, 1),
    ]


def test_product_revenue_ranking(run):
    sales = make_overrides(
        "product total_sales operating_proft",
        (None, 6, 1),
        ("z", 6, None),
        ("n", -4, 2),
        ("o", None, 3),
    )
    assert run(reports.product_revenue_ranking, *sales) == [
        (1, "z", 6, 0, 6, 0.75),
        (2, None, 6, 1, 12, 1.5),
        (3, "o", 0, 3, 12, 1.5),
        (4, "n", -4, 2, 8, 1.0),
    ]
    assert run(reports.product_revenue_ranking, {"total_sales": 0}) == [
        (1, "Shoes", 0, 50, 0, None)
    ]


def test_retailer_scorecard(run):
    column_names = "retailer product total_sales operating_proft sales_method"
    orders = [
        ("Old", "a", 100, 10, None),
        ("New", "A", 300, None, "b"),
        (None, None, None, 7, "a"),
    ]
    assert run(
        reports.retailer_scorecard, *make_overrides(column_names, *orders), NULL_SALE
    ) == [
        ("101", "New", 3, 2, 400, 0.1, "a"),
        (None, None, 1, 0, None, None, None),
    ]


def test_rolling_retailer_revenue(run):
    sales = make_overrides(
        "invoice_date total_sales",
        (make_date(1), 1),
        (make_date(1), 2),
        (make_date(28), None),
        (make_date(29), 8),
        (None, 16),
    )
    assert run(reports.rolling_retailer_revenue, *sales, {"retailer_id": None}) == [
        ("101", make_date(1), 3, 2, 3),
        ("101", make_date(28), 0, 3, 3),
        ("101", make_date(29), 8, 2, 8),
    ]


def test_product_price_history(run):
    prices = [
        (make_date(1), 9),
        (make_date(1), 5),
        (make_date(400), 5),
        (make_date(401), 6),
        (make_date(401), None),
        (make_date(402), 5),
        (None, 1),
    ]
    assert run(
        reports.product_price_history,
        *make_overrides("invoice_date price_per_unit", *prices),
    ) == [
        ("Shoes", 1, 5, make_date(1), make_date(401), 2),
        ("Shoes", 2, 6, make_date(401), make_date(402), 1),
        ("Shoes", 3, 5, make_date(402), None, 1),
    ]


def test_price_elasticity(run):
    column_names = "product price_per_unit units_sold"
    eligible_sales = [
        ("square", 1, 64),
        ("square", 4, 4),
        ("flat", 2, 3),
        ("flat", 3, 3),
    ] * 5
    small_sample = [("few", 1, 1), ("few", 2, 2), ("few", 3, 3)] * 3 + [
        ("few", 0, 1),
        ("few", 1, -1),
    ]
    flat_fit, square_fit = run(
        models.price_elasticity,
        *make_overrides(
            column_names, *eligible_sales, *small_sample, *[("one", 5, 5)] * 10
        ),
    )
    assert flat_fit == ("flat", "Online", 10, 0.0, pytest.approx(math.log(3)))
    assert square_fit == (
        "square",
        "Online",
        10,
        pytest.approx(-2),
        pytest.approx(math.log(64)),
    )


def test_refresh_key_drift(run, tmp_path):
    edits = [
        make_edit(1, 1, 1, "delete"),
        make_edit(2, 3, 1, product="a", city="Bend"),
        make_edit(3, 2, 1, "DELETE"),
    ]
    write_parquet_file(
        tmp_path / "sale_corrections.parquet", edits, FEED_SCHEMAS["sale_corrections"]
    )
    assert run(plans.refresh_key_drift, *make_overrides("product", "a", None, "c")) == [
        ("city", "Bend", "Oregon", "West", None, 2),
        ("product", "a", None, None, 1, 2),
        ("product", "c", None, None, 3, None),
        ("product", None, None, None, 2, 1),
    ]


def test_resent_file_diff(run, tmp_path):
    nan_margin = {"operating_margin": math.nan}
    lines = [
        make_resent_line(10, 1, total_sales=1),
        make_resent_line(11, 2),
        make_resent_line(12, 2, **nan_margin),
    ]
    lines += [make_resent_line(13, 1, src_file="new", **NULL_SALE)]
    write_parquet_file(tmp_path / "sales_resent.parquet", lines, RESENT_SCHEMA)
    assert run(
        plans.resent_file_diff, nan_margin, {}, {}, {}, {"src_file": "other"}
    ) == [
        ("a.xlsx", 2, 11, 3, 1, -400),
        ("new", None, 13, 0, 1, None),
    ]
