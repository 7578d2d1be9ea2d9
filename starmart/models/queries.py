"""Model queries over the raw sales in `data_dir`. Predictive models hold out July 2024 onward."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starmart.models import elasticity, forecast, sales_method, segments
from starmart.plans.queries import read_sales

HISTORY_START = date(2022, 1, 1)
HOLDOUT_START = date(2024, 7, 1)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's six-month revenue forecast alongside the actuals."""
    train_end = HOLDOUT_START - timedelta(days=1)
    return forecast.forecast_revenue(
        read_sales(spark, data_dir), HISTORY_START, train_end
    )


def sales_method_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sales method for every holdout, undated or unlabelled sale."""
    predictions = sales_method.predict_methods(
        read_sales(spark, data_dir), HOLDOUT_START
    )
    return predictions.select("row_id", "sales_method", "predicted_method")


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per product and sales method."""
    return elasticity.price_elasticity(read_sales(spark, data_dir))


def retailer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retailers into four segments by their sales method mix."""
    return segments.retailer_segments(read_sales(spark, data_dir))
