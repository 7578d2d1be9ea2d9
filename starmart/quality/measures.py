"""Anomaly checks for measures. These are report-only, as the warehouse loads measures as is."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from starmart.functions.casts import try_finite, try_round
from starmart.operators.joins import lookup
from starmart.operators.ranking import lower_median


def rounding_loss(sheets: DataFrame) -> DataFrame:
    """Compare each file's source revenue with its stored revenue, rounded to integers."""
    amounts = sheets.withColumn("stored", try_round(col("total_sales")))
    usable = amounts.selectExpr(
        "src_file", "stored", "if(stored IS NULL, null, total_sales) given"
    )
    return usable.groupBy("src_file").agg(
        count("*").alias("n_rows"),
        count("stored").alias("n_usable"),
        expr("count_if(stored > given) AS n_raised"),
        expr("count_if(stored < given) AS n_lowered"),
        # Sum the integer and fractional parts separately so very large totals don't lose cents.
        expr("coalesce(sum(stored) + sum(given - stored), 0) AS sheet_revenue"),
        expr("coalesce(sum(stored), 0) AS stored_revenue"),
    )


def inconsistent_measures(sales: DataFrame) -> DataFrame:
    """Find totals and profits that differ from recomputed values beyond the rounding tolerance."""
    checks = sales.withColumn("margin", try_finite(col("operating_margin"))).selectExpr(
        "row_id",
        """stack(2,
            'total', total_sales, double(price_per_unit) * units_sold,
                (abs(double(units_sold)) + 1) / 2,
            'profit', operating_profit, total_sales * margin, 1D
        ) AS (check_name, stated, expected, tolerance)""",
    )
    return checks.filter("abs(stated - expected) > tolerance").drop("tolerance")


def price_outliers(sales: DataFrame, factor: int = 5, min_sales: int = 5) -> DataFrame:
    """Find sales priced more than `factor` times above or below their product's exact median."""
    priced = sales.filter("product IS NOT NULL AND price_per_unit > 0")
    priced = priced.select("row_id", "product", "price_per_unit")
    median_prices = (
        lower_median(priced, "product", "price_per_unit")
        .filter(col("n_values") >= min_sales)
        .selectExpr("product", "median AS median_price", "n_values AS n_priced")
    )
    price = col("price_per_unit").cast("bigint")
    median = col("median_price").cast("bigint")
    joined = lookup(priced, median_prices, ["product"], how="inner", spread_by="row_id")
    return joined.filter((price > median * factor) | (price * factor < median))
