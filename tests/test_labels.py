"""Tests for product typo groups against a brute-force reference, using synthetic misspellings."""

from collections import Counter
from itertools import combinations_with_replacement

from starmart.plans.queries import read_sales
from starmart.quality.labels import product_typo_groups
from tests.support import (
    sort_rows,
    find_connected_components,
    is_within_one_edit,
    rows,
    make_sale,
    create_clean_sales_df,
)


def compute_groups_brute_force(sales_df) -> list[tuple]:
    name_counts = Counter(
        name for _, name in rows(sales_df, "row_id", "product") if name is not None
    )
    pairs = combinations_with_replacement(name_counts, 2)
    expected = []
    for group in find_connected_components(
        p for p in pairs if is_within_one_edit(p[0].lower(), p[1].lower())
    ):
        canonical_name = max(
            (name for name in name_counts if name in group), key=name_counts.get
        )
        expected += [
            (name, name_counts[name], canonical_name, len(group)) for name in group
        ]
    return sort_rows(expected)


def test_typo_groups_match_brute_force_on_sample_products(spark, data_dir):
    sales_df = read_sales(spark, data_dir)
    assert rows(product_typo_groups(sales_df)) == compute_groups_brute_force(sales_df)


def test_typo_groups_match_brute_force_on_edge_case_names(spark, any_size):
    names = [
        "Shoe",
        "SHOES",
        "shoes ",
        "SHOES",
        "Shoe",
        "Hsoe",
        None,
        "",
        "a",
        "\U0001f3d4b",
        "ab",
    ]
    names += [
        "İz",
        "iz",
        "ΟΔΟΣ",
        "οδος!",
        "x" * 4500,
        "x" * 4499 + "\n",
        "y" + "x" * 4498 + "y",
    ]
    sales_df = create_clean_sales_df(
        spark, [make_sale(-n, product=name) for n, name in enumerate(names)]
    )
    assert rows(product_typo_groups(sales_df)) == compute_groups_brute_force(sales_df)
