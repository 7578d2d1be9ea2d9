"""Timeliness checks for late-arriving sales and reporting gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lead

from starmart.functions.periods import day_of, load_lag, month_start
from starmart.operators.columns import require_columns
from starmart.schema import LATE_AFTER_DAYS


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Summarize the lag in days from invoice date to load date, per load month.

    Percentiles are exact. They come from a lag histogram whose size is bounded by the date range.
    """
    require_columns(raw, ["loaded_at", "invoice_date", "total_sales"])
    load_month = month_start(day_of("loaded_at")).alias("load_month")
    histogram = raw.groupBy(load_month, load_lag().alias("lag")).agg(
        count("*").alias("n"), F.sum("total_sales").alias("revenue")
    )
    window = Window.partitionBy("load_month")
    valid_count = expr("sum(if(lag >= 0, n, 0))")
    cumulative = histogram.withColumns(
        {
            "reached": valid_count.over(window.orderBy("lag")),
            "n_lags": valid_count.over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"min(if(lag >= 0 AND reached * 100 >= n_lags * {percent}, lag, null))"
        )

    def sum_if(column: str, condition: str) -> Column:
        return expr(f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)")

    return cumulative.groupBy("load_month").agg(
        F.sum("n").alias("n_rows"),
        sum_if("n", "lag IS NULL").alias("n_undated"),
        sum_if("n", "lag < 0").alias("n_future"),
        sum_if("n", f"lag > {LATE_AFTER_DAYS}").alias("n_late"),
        sum_if("revenue", f"lag > {LATE_AFTER_DAYS}").alias("late_revenue"),
        percentile(50).alias("median_lag"),
        percentile(99).alias("p99_lag"),
        percentile(100).alias("max_lag"),
    )


def reporting_gaps(sales: DataFrame, min_days: int = 14) -> DataFrame:
    """Find gaps of at least `min_days` days between a retailer's consecutive sale dates."""
    dated_sales = sales.filter("retailer_id IS NOT NULL AND invoice_date IS NOT NULL")
    sale_dates = dated_sales.selectExpr(
        "retailer_id", "invoice_date AS last_sale"
    ).distinct()
    window = Window.partitionBy("retailer_id").orderBy("last_sale")
    return (
        sale_dates.withColumn("next_sale", lead("last_sale").over(window))
        .withColumn("silent_days", datediff("next_sale", "last_sale") - 1)
        .filter(col("silent_days") >= min_days)
    )
