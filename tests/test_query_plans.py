"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from starmart.operators.distinct import deduplicate_by_key
from starmart.operators.partitions import repartition_small_input
from starmart.plans import queries as plans
from starmart.plans.corrections import get_latest_edits
from starmart.reports import queries as reports
from starmart.reports.drilldowns import dashboard_cube
from starmart.sources.tables import read_table
from tests.support import get_executed_plan


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def test_fact_table_is_shuffled_once_after_dimension_key_lookups(spark, data_dir):
    plan = get_executed_plan(plans.fact_sales_transaction(spark, data_dir))
    assert re.findall(r"\bExchange (\w+\(\w+)", plan) == ["hashpartitioning(_block"]
    assert not re.search("Python|Arrow|SinglePartition|NestedLoop|Cartesian", plan)


def test_fact_table_recomputes_identically_after_shuffle_file_loss(
    spark, data_dir, as_if_large
):
    facts = plans.fact_sales_transaction(spark, data_dir).drop("operating_margin")
    before = set(facts.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(facts.collect()) == before


def test_large_fact_table_has_no_single_task_bottleneck(spark, data_dir, as_if_large):
    plan = get_executed_plan(plans.fact_by_state_name(spark, data_dir))
    assert "_salt" in plan
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (plans.dim_retailer, "retailer:string,retailer_id:string"),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, data_dir, query, columns):
    assert re.findall(
        "ReadSchema: struct<(.*)>", get_executed_plan(query(spark, data_dir))
    ) == [columns]


def test_deduplication_and_top_n_apply_window_group_limit_before_shuffle(
    spark, data_dir
):
    edits = read_table(spark, data_dir, "sale_corrections")
    top_products = reports.top_products_by_region_month(spark, data_dir)
    for df in (
        deduplicate_by_key(edits, "change_id"),
        get_latest_edits(edits),
        top_products,
    ):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .* Partial", get_executed_plan(df)
        )


def test_cube_does_not_shuffle_after_exploding_grouping_sets(spark, data_dir):
    plan = get_executed_plan(reports.dashboard_cube(spark, data_dir))
    assert "Exchange" not in plan[: plan.index("Generate explode")]


def test_cube_partition_count_scales_with_input_size(spark):
    def count_partitions(n_sales: int) -> int:
        sales = spark.range(n_sales).selectExpr(
            *(
                "date'2024-01-15' AS invoice_date",
                "'West' AS region",
                "id % 1000 AS product",
            ),
            *("'Online' AS sales_method", "1 AS units_sold", "2 AS total_sales"),
        )
        return dashboard_cube(sales).rdd.getNumPartitions()

    baseline_size = 500_000 * spark.sparkContext.defaultParallelism
    assert count_partitions(4 * baseline_size) >= 3 * count_partitions(baseline_size)


def test_repartition_small_input_scales_with_size_and_skips_large_inputs(spark):
    tiny = spark.range(100, numPartitions=1)
    small = spark.range(10**7, numPartitions=1)
    assert repartition_small_input(tiny, 1024**3).rdd.getNumPartitions() == 2
    assert (
        repartition_small_input(small, 1024**3).rdd.getNumPartitions()
        >= spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_executed_plan(repartition_small_input(small, 1))
