"""Price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr


def price_elasticity(sales: DataFrame, min_sales: int = 10) -> DataFrame:
    """Fit a least-squares regression of log units on log price per product and sales method.

    The regression uses partial aggregation, so no group's rows are collected in one place.
    """
    valid_filter = (
        "product IS NOT NULL AND sales_method IS NOT NULL AND price_per_unit > 0"
    )
    observations = sales.filter(f"{valid_filter} AND units_sold > 0").selectExpr(
        "product", "sales_method", "ln(price_per_unit) AS x", "ln(units_sold) AS y"
    )
    fits = observations.groupBy("product", "sales_method").agg(
        count("*").alias("n_rows"),
        expr("min(x) < max(x) AS price_varies"),
        expr("if(min(y) = max(y), 0, regr_slope(y, x)) AS elasticity"),
        avg("x").alias("mean_x"),
        avg("y").alias("mean_y"),
    )
    return fits.filter(col("price_varies") & (col("n_rows") >= min_sales)).selectExpr(
        "product",
        "sales_method",
        "n_rows",
        "elasticity",
        "mean_y - elasticity * mean_x intercept",
    )
