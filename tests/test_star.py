"""Tests for the star schema and the transform job, using data small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, date_format, lit

from starmart.errors import IntegrityError, MissingInputError, SchemaError
from starmart.plans.cleaning import clean_sales, publish_cleaned
from starmart.plans.star import Star, build_star
from starmart.quality.reconciliation import check_keys
from starmart.schema import RAW_FIELDS, STAR_TYPES
from starmart.sources.workbooks import read_workbooks
from tests.support import write_files, make_raw_df, rows, make_sale
from tests.workbook_builder import HEADERS, build_workbook

DECEMBER = date(2020, 12, 31)
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)
_SALES_ROWS = [
    (
        "Zen",
        "102",
        DECEMBER,
        "West",
        "Oregon",
        "Portland",
        "Shoes",
        51,
        10,
        505,
        253,
        0.5,
        "Shop",
    ),
    (
        "Acme",
        "101",
        JANUARY,
        "East",
        "Maine",
        "Portland",
        "Caps",
        None,
        3,
        60,
        14,
        0.24,
        "Online",
    ),
    (
        "Acme",
        "102",
        JANUARY,
        "West",
        "Oregon",
        "Salem",
        "Shoes",
        40,
        5,
        200,
        -3,
        -0.01,
        "Online",
    ),
    (
        "Acme",
        "101",
        FEBRUARY,
        "East",
        "Maine",
        "Portland",
        "Caps",
        20,
        2,
        40,
        10,
        0.25,
        "Shop",
    ),
    (
        "Acme",
        "101",
        FEBRUARY,
        "East",
        "Maine",
        "Portland",
        "Caps",
        20,
        2,
        40,
        10,
        0.25,
        "Shop",
    ),
    ("Bolt", "103", None, None, None, None, "Bags", 70, None, 140, 35, 0.25, "Online"),
]
SALES = [
    make_sale(10**n, **dict(zip(RAW_FIELDS, row, strict=True)))
    for n, row in enumerate(_SALES_ROWS)
]
GEORGIA_SALES = [
    make_sale(1, region="South", state="Georgia", city="Atlanta", total_sales=100),
    make_sale(2, region="Southeast", state="Georgia", city="Macon", total_sales=10),
]


@pytest.fixture(scope="module")
def star(spark) -> Star:
    return build_star(make_raw_df(spark, SALES[::-1]))


def test_surrogate_keys_follow_first_appearance_including_null_members(star):
    expected_retailers = [
        ("101", "Acme"),
        ("102", "Acme"),
        ("102", "Zen"),
        ("103", "Bolt"),
    ]
    assert rows(star.retailer) == expected_retailers
    assert rows(star.region) == [("East", 2), ("West", 1), (None, 3)]
    assert rows(star.state) == [("Maine", 2, 2), ("Oregon", 1, 1), (None, 3, 3)]
    expected_cities = [
        ("Portland", 1, 1),
        ("Portland", 2, 2),
        ("Salem", 1, 3),
        (None, 3, 4),
    ]
    assert rows(star.city) == expected_cities
    assert rows(star.product) == [("Bags", 70, 3), ("Caps", None, 2), ("Shoes", 51, 1)]
    assert rows(star.sales_method) == [("Online", 2), ("Shop", 1)]


def test_fact_table_preserves_duplicate_sales_and_measures(star):
    assert rows(star.sales_transaction) == [
        (1, "102", DECEMBER, 1, 1, 10, 505, 253, 0.5, 1, 1),
        (2, "101", JANUARY, 2, 2, 3, 60, 14, 0.24, 2, 2),
        (3, "102", JANUARY, 3, 1, 5, 200, -3, -0.01, 2, 1),
        (4, "101", FEBRUARY, 2, 2, 2, 40, 10, 0.25, 1, 2),
        (5, "101", FEBRUARY, 2, 2, 2, 40, 10, 0.25, 1, 2),
        (6, "103", None, 4, 3, None, 140, 35, 0.25, 2, 3),
    ]
    assert {
        name: dict(table.dtypes) for name, table in vars(star).items()
    } == STAR_TYPES


@pytest.mark.parametrize(
    ("match", "facts"),
    [
        ("path", [(1, 1, 1, 100), (2, 2, 2, 10)]),
        ("name", [(1, 1, 1, 100), (2, 2, 2, 100), (3, 3, 1, 10), (4, 4, 2, 10)]),
    ],
)
def test_state_in_two_regions_fans_out_only_when_joined_by_name(spark, match, facts):
    fact_df = build_star(make_raw_df(spark, GEORGIA_SALES), match).sales_transaction
    assert (
        rows(fact_df, "transaction_id", "city_id", "region_id", "total_sales") == facts
    )


def test_clean_sales_normalizes_workbook_headers_and_casts_types(spark):
    raw_df = make_raw_df(spark, SALES)
    workbook_df = raw_df.withColumn(
        "invoice_date", date_format("invoice_date", "M/d/yyyy")
    )
    workbook_df = workbook_df.withColumn(
        "retailer_id", col("retailer_id").cast("double")
    )
    workbook_df = workbook_df.withColumnsRenamed(
        dict(zip(RAW_FIELDS, HEADERS, strict=True))
    )
    assert rows(clean_sales(workbook_df)) == rows(clean_sales(raw_df))


def test_builds_star_schema_directly_from_workbooks(spark, star, tmp_path):
    files = {
        "b.xlsx": build_workbook([HEADERS, *_SALES_ROWS[2:]]),
        "a.xlsx": build_workbook([HEADERS, *_SALES_ROWS[:2]]),
    }
    actual = build_star(
        read_workbooks(spark, write_files(tmp_path, files)).checkpoint()
    )
    assert rows(actual.sales_transaction) == rows(star.sales_transaction)


def test_raises_on_missing_column_ambiguous_column_or_missing_table(spark, warehouse):
    raw_df = make_raw_df(spark, SALES)
    with pytest.raises(SchemaError, match="region"):
        build_star(raw_df.drop("region"))
    with pytest.raises(SchemaError, match="operating_profit"):
        clean_sales(raw_df.withColumn("Operating Profit", lit(1)))
    with pytest.raises(MissingInputError, match="sales_raw"):
        publish_cleaned(warehouse)


def test_check_keys_detects_missing_and_duplicate_dimension_keys(star):
    check_keys(star)
    with pytest.raises(IntegrityError, match="product_id 2 resolves to 0"):
        check_keys(replace(star, product=star.product.filter("product_id != 2")))
    with pytest.raises(IntegrityError, match="resolves to 2"):
        check_keys(replace(star, city=star.city.union(star.city)))
