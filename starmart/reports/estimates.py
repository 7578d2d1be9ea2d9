"""Fast approximate reports based on sampling or bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

from starmart.functions.periods import month_start
from starmart.operators.sampling import stratified_sample

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error within 0.08% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 4000
# The count error is at most 3.5 * total rows / this value, regardless of row order.
_MAX_TRACKED_PRODUCTS = 10_000
# Pre-merge sketches in groups of this many tasks, so no single task receives all of them.
_TASKS_PER_MERGE = 1024


def _merge_group_id() -> Column:
    return expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")


def active_members(sales: DataFrame) -> DataFrame:
    """Estimate distinct retailers and products per month and region, with subtotals and a total.

    Sketches are built once at the finest `grain`, then unioned to produce the coarser grains.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)

    sketches = sales.groupBy(
        month_start("invoice_date"), "region", _merge_group_id()
    ).agg(
        count("*").alias("n_orders"),
        build_sketch("retailer_id").alias("retailers"),
        build_sketch("product").alias("products"),
    )
    totals = sketches.cube("month_start", "region").agg(
        expr("array('month_region', 'month', 'region', 'all')[grouping_id()] AS grain"),
        F.sum("n_orders").alias("n_orders"),
        hll_sketch_estimate(hll_union_agg("retailers")).alias("approx_retailers"),
        hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per region and sales method."""
    sketch = kll_sketch_agg_bigint("total_sales", _QUANTILE_SKETCH_SIZE)
    merged = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(merged, lit([0.5, 0.9, 0.99]))
    return (
        sales.filter("total_sales IS NOT NULL")
        .groupBy("region", "sales_method", _merge_group_id())
        .agg(count("*").alias("n_orders"), sketch.alias("sketch"))
        .groupBy("region", "sales_method")
        .agg(
            F.sum("n_orders").alias("n_orders"), quantiles.cast("array<int>").alias("q")
        )
        .selectExpr(
            "region", "sales_method", "n_orders", "q[0] p50", "q[1] p90", "q[2] p99"
        )
    )


def frequent_products(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate order counts for products in at least `min_share` of orders with a non-null product.

    The threshold is lowered by the sketch's error bound, so products just below it may also appear.
    """
    threshold = min_share - 3.5 / _MAX_TRACKED_PRODUCTS
    if threshold * _MAX_TRACKED_PRODUCTS < 2:
        raise ValueError(f"a share of {min_share} is within the error of the sketch")
    sketches = (
        sales.filter("product IS NOT NULL")
        .groupBy(_merge_group_id())
        .agg(
            count("*").alias("n_orders"),
            expr(
                f"approx_top_k_accumulate(product, {_MAX_TRACKED_PRODUCTS}) AS sketch"
            ),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the combine on empty input.
    merged = sketches.groupBy(lit(True)).agg(
        F.sum("n_orders").alias("n_total"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS}) AS sketch"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)}))"
    estimates = merged.selectExpr(
        f"{top_k_expr} AS (product_name, approx_orders)", "n_total"
    )
    return estimates.filter(col("approx_orders") >= col("n_total") * threshold)


def sales_sample(sales: DataFrame, one_in: int = 100, seed: int = 1) -> DataFrame:
    """Return a deterministic, weighted sample of sales, stratified by region and sales method."""
    strata = ["region", "sales_method"]
    projected = sales.select(
        "row_id", *strata, "invoice_date", "product", "total_sales"
    )
    return stratified_sample(projected, strata, "row_id", one_in, seed)
