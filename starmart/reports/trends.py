"""Time series reports.

Sales are aggregated to one row per key and day or month before any window function, so window
partition size is bounded by the date range regardless of how many sales a key has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    month,
    row_number,
    unix_date,
    year,
    zeroifnull,
)

from starmart.functions.periods import month_start

TRAILING_DAYS = 28


def _sum_revenue() -> Column:
    return zeroifnull(F.sum("total_sales"))


def compute_regional_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Sum dated sales into `revenue` per region and month, using 0 if all amounts are null."""
    grouped = sales.filter("invoice_date IS NOT NULL").groupBy(
        "region", month_start("invoice_date")
    )
    return grouped.agg(_sum_revenue().alias("revenue"))


def revenue_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per region, with prior-month, prior-year and year-to-date values."""
    region_window = Window.partitionBy("region").orderBy("month_no")
    ytd_window = Window.partitionBy("region", year("month_start")).orderBy("month_no")

    def lag_revenue(months: int) -> Column:
        return F.sum("revenue").over(region_window.rangeBetween(-months, -months))

    yoy_growth = expr(
        "try_divide(revenue - previous_year_revenue, abs(previous_year_revenue))"
    )
    return (
        compute_regional_monthly_revenue(sales)
        .withColumn("month_no", year("month_start") * 12 + month("month_start"))
        .withColumns(
            {
                "previous_month_revenue": lag_revenue(1),
                "previous_year_revenue": lag_revenue(12),
                "ytd_revenue": F.sum("revenue").over(ytd_window),
            }
        )
        .withColumn("yoy_growth", yoy_growth)
        .drop("month_no")
    )


def rolling_retailer_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue per retailer and sale date, with trailing 28-day order count and revenue."""
    daily_totals = (
        sales.filter("retailer_id IS NOT NULL AND invoice_date IS NOT NULL")
        .groupBy("retailer_id", "invoice_date")
        .agg(count("*").alias("n_orders"), _sum_revenue().alias("day_revenue"))
    )
    retailer_window = Window.partitionBy("retailer_id").orderBy(
        unix_date("invoice_date")
    )
    trailing_window = retailer_window.rangeBetween(1 - TRAILING_DAYS, 0)
    return daily_totals.select(
        "retailer_id",
        "invoice_date",
        "day_revenue",
        F.sum("n_orders").over(trailing_window).alias(f"orders_{TRAILING_DAYS}d"),
        F.sum("day_revenue").over(trailing_window).alias(f"revenue_{TRAILING_DAYS}d"),
    )


def product_price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with a new version when a product's daily price changes.

    The daily price comes from the day's last sale. `valid_to` is exclusive, and is null for the
    current version.
    """
    daily_prices = (
        sales.filter("product IS NOT NULL AND invoice_date IS NOT NULL")
        .filter("price_per_unit IS NOT NULL")
        .groupBy(
            col("product").alias("product_name"),
            col("invoice_date").alias("valid_from"),
        )
        .agg(max_by("price_per_unit", "row_id").alias("price_per_unit"))
    )
    window = Window.partitionBy("product_name").orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily_prices.withColumns(
        {
            "previous_price": lag("price_per_unit").over(window),
            "day_no": row_number().over(window),
            "end_no": count("*").over(unbounded_window) + 1,
        }
    ).filter("previous_price IS DISTINCT FROM price_per_unit")
    return price_changes.select(
        "product_name",
        row_number().over(window).alias("version_no"),
        "price_per_unit",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        (coalesce(lead("day_no").over(window), "end_no") - col("day_no")).alias(
            "n_days"
        ),
    )
