import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, lit, spark_partition_id

from starmart.errors import SchemaError
from starmart.operators.columns import normalize_headers, project, rename_columns
from starmart.operators.components import connected_components
from starmart.operators.conform import enforce_schema, split_files, split_lines
from starmart.operators.distinct import distinct_rows, keep_first
from starmart.operators.joins import (
    find_missing_members,
    lookup,
    sparse_lookup,
    range_pruned_anti_join,
)
from starmart.operators.numbering import (
    RangeBlocks,
    add_row_numbers,
    add_sequential_id,
    add_surrogate_key,
)
from starmart.operators.spelling import find_one_edit_edges
from tests.support import (
    find_connected_components,
    is_within_one_edit,
    get_executed_plan,
    rows,
)

few_examples = settings(
    max_examples=4,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def test_rename_columns_matches_exactly_and_ignores_missing_columns(spark):
    df = spark.range(1).selectExpr("1 AS Region", "2 AS `a.b`")
    assert rename_columns(df, {"region": "x", "a.b": "c", "absent": "y"}).columns == [
        "Region",
        "c",
    ]


def test_normalize_headers_raises_on_name_collision(spark):
    df = spark.range(1).selectExpr("1 AS `Units Sold`", "2 AS ` Promo  Code `")
    assert normalize_headers(df).columns == ["units_sold", "promo__code"]
    with pytest.raises(SchemaError, match="units_sold"):
        normalize_headers(df.withColumn("units_sold", lit(3)))


def test_project_reorders_columns_and_reports_all_missing_columns(spark):
    df = spark.range(1).selectExpr("1 AS a", "2 AS `b.c`", "3 AS d")
    assert rows(project(df, ["b.c", "a"])) == [(2, 1)]
    with pytest.raises(SchemaError, match="A, e"):
        project(df, ["A", "d", "e"])


def test_invalid_value_rejects_row_rejects_file_or_raises(spark):
    data = [
        (1, "a", "1.5", "NA"),
        (2, "a", "x", "b"),
        (3, "b", None, None),
        (4, "a", "3e9", ""),
    ]
    df = spark.createDataFrame(
        data, "line int, file string, amount string, note string"
    )
    types = {"amount": "int", "absent": "date"}
    by_line = split_lines(df, types)
    assert rows(by_line.accepted) == [(1, "a", 2, "NA"), (3, "b", None, None)]
    assert rows(by_line.refused, "amount", "reason") == [
        ("3e9", "amount: out_of_range"),
        ("x", "amount: bad_number"),
    ]
    by_file = split_files(df, types, "file", "line")
    assert rows(by_file.accepted) == [(3, "b", None, None)]
    assert rows(by_file.refused) == [("a", 2, 2, "amount: bad_number")]
    with pytest.raises(SparkRuntimeException, match="amount does not fit"):
        enforce_schema(df, types).collect()


def test_deduplication_keeps_first_row_and_preserves_nulls(spark):
    sales = [(3, "a", 30), (1, "a", None), (2, None, 20), (4, None, 40)]
    df = spark.createDataFrame(sales, "position int, key string, price int")
    assert rows(distinct_rows(df, ["key"], "position")) == [("a", 1), (None, 2)]
    assert rows(keep_first(df, ["key"], "position")) == [(1, "a", None), (2, None, 20)]


@pytest.mark.parametrize("spread_by", [None, "id"])
def test_lookup_is_null_safe_and_returns_one_row_per_match(spark, any_size, spread_by):
    left = [(1, "x", 1), (2, None, 1), (3, "x", None), (4, "y", 1), (5, "x", 1)]
    right = [("x", 1, "a"), ("x", 1, "b"), (None, 1, "c"), ("x", None, "d")]
    sales = spark.createDataFrame(left, "id int, city string, state int")
    lookup_df = spark.createDataFrame(right, "name string, parent bigint, label string")

    def run_lookup(how: str):
        return lookup(
            sales, lookup_df, {"city": "name", "state": "parent"}, None, how, spread_by
        )

    expected = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (5, "a"), (5, "b")]
    assert rows(run_lookup("left"), "id", "label") == expected
    assert rows(run_lookup("left_semi"), "id") == [(1,), (2,), (3,), (5,)]
    assert rows(run_lookup("left_anti")) == [(4, "y", 1)]


def test_lookup_salts_skewed_key_when_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    sales = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, null, id) AS key")
    lookup_df = sales.select("key").distinct().withColumn("found", lit(True))
    joined = lookup(sales, lookup_df, ["key"], spread_by="id").filter("found")
    assert "SortMergeJoin" in get_executed_plan(joined)
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 6


def test_range_pruned_anti_join_returns_only_new_ids(spark, any_size):
    existing_df = spark.range(0, 100, 2)
    assert rows(range_pruned_anti_join(spark.range(97, 101), existing_df, "id")) == [
        (97,),
        (99,),
        (100,),
    ]
    assert rows(range_pruned_anti_join(spark.range(0), existing_df, "id")) == []


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_handles_null_duplicate_and_narrower_type_keys(
    spark, as_if_large, how
):
    df = spark.range(5000).selectExpr("id", "nullif(id % 4000 - 100, 7) AS key")
    lookup_df = spark.range(300).selectExpr(
        "int(nullif(id % 250 * 9 - 90, 0)) AS key", "id AS value"
    )
    renamed_df = lookup_df.withColumnRenamed("key", "wanted")
    expected = df.join(renamed_df, expr("key <=> wanted"), how).drop("wanted")
    assert rows(sparse_lookup(df, lookup_df, "key", how, spread_by="id")) == rows(
        expected
    )


def test_find_missing_members_is_null_safe(spark, any_size):
    members = spark.createDataFrame(
        [("a", 1), (None, 1), (None, 2)], "name string, parent int"
    )
    assert rows(
        find_missing_members(members, members.filter("parent = 1"), members.columns)
    ) == [(None, 2)]


@few_examples
@given(
    st.sets(
        st.integers(-(2**63), 2**63 - 1) | st.integers(65_000, 66_000), max_size=300
    )
)
def test_row_numbers_follow_sort_order_without_gaps(spark, any_size, ids):
    df = spark.createDataFrame([(n, n % 7 - 3) for n in ids], "id bigint, value bigint")
    sorted_ids = sorted(ids)
    numbered = add_sequential_id(df.repartition(5), "n", ["id"], after=10)
    assert rows(numbered, "n", "id") == list(enumerate(sorted_ids, 11))
    running_totals = add_row_numbers(df, "n", ["id"], {"total": "value"})
    assert rows(running_totals, "n", "total") == list(
        enumerate(accumulate(n % 7 - 3 for n in sorted_ids), 1)
    )


def test_range_blocks_are_balanced_for_sparse_and_clustered_ids(spark):
    df = spark.range(400_000).selectExpr(
        "id", "if(id < 200000, id, id * 1000000) AS row_id"
    )
    blocks = RangeBlocks.of(df, "row_id")
    assert 6 <= len(blocks.offsets) <= 24
    assert max(b - a for a, b in pairwise([*blocks.offsets, 400_000])) < 100_000
    assert (
        add_sequential_id(df, "n", ["row_id"], blocks=blocks)
        .filter("NOT n <=> id + 1")
        .isEmpty()
    )


def test_range_blocks_split_skewed_key_by_secondary_column(spark):
    df = spark.range(400_000).selectExpr(
        "id", "least(id, 1000) AS place", "id - 5000 AS line"
    )
    blocks = RangeBlocks.of(df, "place", "line")
    assert max(b - a for a, b in pairwise([*blocks.offsets, 400_000])) < 100_000
    numbered = add_sequential_id(df, "n", ["place", "line"], blocks=blocks)
    assert numbered.filter("NOT n <=> id + 1").isEmpty()


def test_surrogate_key_raises_on_int32_overflow(spark):
    assert rows(
        add_surrogate_key(spark.range(1), "key", ["id"], 2**31 - 2), "key"
    ) == [(2**31 - 1,)]
    with pytest.raises(SparkRuntimeException, match="32 bits"):
        add_surrogate_key(spark.range(2), "key", ["id"], 2**31 - 2).collect()


def test_connected_components_of_path_star_and_random_graphs(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    path_nodes = rng.sample(range(1000), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((-1, n) for n in range(2000, 2200)),
    ]
    edges += [(rng.randrange(5000, 5100), rng.randrange(5100, 5200)) for _ in range(90)]
    df = spark.createDataFrame(rng.sample(edges, len(edges)) * 2, "a bigint, b bigint")
    actual = rows(connected_components(df, links_per_piece=25))
    assert max(Counter(node for node, _ in actual).values()) == 1
    assert find_connected_components(actual) == find_connected_components(edges)


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(5)
    short_texts = {
        "".join(rng.choices("abc\U0001f3d4", k=rng.randrange(8))) for _ in range(150)
    }
    texts = sorted(
        short_texts | {"xy" * 2000, "xy" * 1999 + "yx", "xy" * 1000 + "z" + "xy" * 1000}
    )
    df = spark.createDataFrame(list(enumerate(texts)), "node bigint, text string")
    pairs = combinations(range(len(texts)), 2)
    expected = [(a, b) for a, b in pairs if is_within_one_edit(texts[a], texts[b])]
    assert find_connected_components(
        rows(find_one_edit_edges(df, "node", "text"))
    ) == find_connected_components(expected)
