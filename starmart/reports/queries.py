"""Entry points for reports on the raw sales in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.queries import read_sales
from starmart.reports import drilldowns, estimates, trends


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for every combination of month, region, product and sales method."""
    return drilldowns.dashboard_cube(read_sales(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales from city to grand total, with each row's share of its parent's revenue."""
    return drilldowns.geography_rollup(read_sales(spark, data_dir))


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each region and month."""
    return drilldowns.top_products_by_region_month(read_sales(spark, data_dir))


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with running totals."""
    return drilldowns.product_revenue_ranking(read_sales(spark, data_dir))


def retailer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, revenue, margin and top sales method per retailer id."""
    return drilldowns.retailer_scorecard(read_sales(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per region, with prior-month, prior-year and year-to-date values."""
    return trends.revenue_growth(read_sales(spark, data_dir))


def rolling_retailer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's daily revenue with a trailing 28-day total."""
    return trends.rolling_retailer_revenue(read_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history, which the star schema does not store."""
    return trends.product_price_history(read_sales(spark, data_dir))


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active retailers and products per month and region."""
    return estimates.active_members(read_sales(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per region and sales method."""
    return estimates.order_value_quantiles(read_sales(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of orders, with estimated counts."""
    return estimates.frequent_products(read_sales(spark, data_dir))


def stratified_sales_sample(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Return a deterministic, weighted 1% sample, stratified by region and sales method."""
    return estimates.sales_sample(read_sales(spark, data_dir), seed=seed)
