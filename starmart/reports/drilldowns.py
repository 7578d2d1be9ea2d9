"""Drill-downs of the dashboard metrics by location, product and retailer.

Every report pre-aggregates the cleaned sales. Windows and joins run only on the aggregates, so a
skewed key, such as a retailer or product with a third of all sales, costs no more than any other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    expr,
    grouping_id,
    lit,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from starmart.functions.periods import month_start
from starmart.operators.numbering import add_row_numbers
from starmart.operators.ranking import best_first, best_name, top_n
from starmart.reports.dashboard import TOP_PRODUCTS, order_metrics, order_totals
from starmart.schema import LOCATION_FIELDS

# The bit set in `rolled_up` when each cube dimension is rolled up.
_GROUPING_ID_BITS = {"month_start": 8, "region": 4, "product": 2, "sales_method": 1}
# A task holds all grouping sets for its products at once, up to eight groups per sale.
_SALES_PER_CUBE_TASK = 200_000


def dashboard_cube(sales: DataFrame) -> DataFrame:
    """Compute metrics for every filter combination of month, region, product and sales method.

    `rolled_up` is a bitmask of the rolled-up dimensions. Spark's `cube` would shuffle 16 copies of
    the base aggregates. Instead, they are partitioned by product so one task computes all of a
    product's grouping sets, and the all-product sets come from a separate, tiny aggregate. The
    partition count scales with the number of sales, since Spark would size partitions from the
    aggregates before they are exploded.
    """

    def pre_aggregate(df: DataFrame) -> DataFrame:
        with_month = df.select("*", month_start("invoice_date"))
        return with_month.groupBy(*_GROUPING_ID_BITS).agg(*order_totals())

    parallelism = sales.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, sales.count() // _SALES_PER_CUBE_TASK)
    per_product = pre_aggregate(sales).repartition(n_partitions, "product")
    all_products = pre_aggregate(sales.withColumn("product", lit(None).cast("string")))
    return _aggregate_grouping_sets(per_product, 0).union(
        _aggregate_grouping_sets(all_products, _GROUPING_ID_BITS["product"])
    )


def _aggregate_grouping_sets(totals: DataFrame, product_bit: int) -> DataFrame:
    """Aggregate `totals` over the eight grouping sets that leave `product` unchanged."""
    grouping_ids = [
        bits for bits in range(16) if bits & _GROUPING_ID_BITS["product"] == product_bit
    ]
    dimensions = [
        (
            name
            if name == "product"
            else expr(f"if(rolled_up & {bit} = 0, {name}, null) AS {name}")
        )
        for name, bit in _GROUPING_ID_BITS.items()
    ]
    exploded = totals.withColumn("rolled_up", explode(lit(grouping_ids)))
    return exploded.groupBy("rolled_up", *dimensions).agg(*order_metrics())


def geography_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales metrics by location, with each row's share of its parent's revenue.

    `depth` is 0 (grand total), 1 (region), 2 (state) or 3 (city).
    """
    base_totals = sales.groupBy(*LOCATION_FIELDS, "retailer_id").agg(
        count("*").alias("n_orders"),
        F.sum("total_sales").alias("revenue"),
        F.sum("operating_profit").alias("profit"),
    )
    rollup = base_totals.rollup(*LOCATION_FIELDS).agg(
        (len(LOCATION_FIELDS) - bit_count(grouping_id())).alias("depth"),
        F.sum("n_orders").alias("n_orders"),
        count_distinct("retailer_id").alias("n_retailers"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    depth = col("depth")
    parent_keys = when(depth > 1, col("region")), when(depth > 2, col("state"))
    parent_revenue = F.sum("revenue").over(Window.partitionBy(depth, *parent_keys))
    share = when(depth > 0, try_divide("revenue", parent_revenue)).alias(
        "share_of_parent"
    )
    return rollup.select(
        depth, *LOCATION_FIELDS, "n_orders", "n_retailers", "revenue", "profit", share
    )


def top_products_by_region_month(sales: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top `n` products by revenue for each region and month."""
    product = col("product").alias("product_name")
    totals = sales.groupBy("region", month_start("invoice_date"), product).agg(
        *order_totals()
    )
    ranked = top_n(
        totals, n, best_first("revenue", "product_name"), ["region", "month_start"]
    )
    return ranked.select(
        "region", "month_start", "place", "product_name", "revenue", "n_orders"
    )


def product_revenue_ranking(sales: DataFrame) -> DataFrame:
    """Rank all products by descending revenue, with cumulative revenue and cumulative share."""
    products = sales.groupBy(col("product").alias("product_name")).agg(
        zeroifnull(F.sum("total_sales")).alias("revenue"),
        zeroifnull(F.sum("operating_profit")).alias("profit"),
    )
    order = best_first("revenue", "product_name")
    ranked = add_row_numbers(
        products, "place", order, running={"cumulative_revenue": "revenue"}
    )
    (total_revenue,) = ranked.agg(F.sum("revenue")).first()
    share = try_divide("cumulative_revenue", lit(total_revenue or 0)).alias(
        "cumulative_share"
    )
    return ranked.select("place", *products.columns, "cumulative_revenue", share)


def retailer_scorecard(sales: DataFrame) -> DataFrame:
    """Summarize each `retailer_id`: latest name, orders, products, revenue, margin and top method.

    Joining the retailer dimension would fan out the sales of ids with multiple names. Instead,
    three narrow aggregates are unioned and re-aggregated to one row per id.
    """
    both_non_null = "total_sales IS NOT NULL AND operating_profit IS NOT NULL"
    method_totals = sales.groupBy("retailer_id", "sales_method").agg(
        count("*").alias("method_orders"),
        F.sum("total_sales").alias("revenue"),
        expr(f"sum(if({both_non_null}, operating_profit, null)) AS paired_profit"),
        expr(f"sum(if({both_non_null}, total_sales, null)) AS paired_revenue"),
    )
    named = sales.filter("retailer IS NOT NULL")
    names = named.groupBy("retailer_id", "retailer").agg(
        F.max("row_id").alias("last_row_id")
    )
    products = (
        sales.filter("product IS NOT NULL").select("retailer_id", "product").distinct()
    )
    product_counts = products.groupBy("retailer_id").agg(count("*").alias("n_products"))
    combined = method_totals.unionByName(names, True).unionByName(product_counts, True)
    return combined.groupBy("retailer_id").agg(
        max_by("retailer", "last_row_id").alias("retailer_name"),
        F.sum("method_orders").alias("n_orders"),
        zeroifnull(F.sum("n_products")).alias("n_products"),
        F.sum("revenue").alias("revenue"),
        try_divide(F.sum("paired_profit"), F.sum("paired_revenue")).alias("margin"),
        best_name("method_orders", "sales_method").alias("best_method"),
    )
