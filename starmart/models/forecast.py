"""A seasonal forecast of each region's monthly revenue."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    isnotnull,
    lit,
    month,
    posexplode,
    when,
    year,
)

from starmart.errors import ConfigurationError
from starmart.reports.trends import compute_regional_monthly_revenue
from starmart.scratch import checkpoint

_MONTHS_PER_YEAR = 12


def forecast_revenue(
    sales: DataFrame, train_start: date, train_end: date, horizon: int = 6
) -> DataFrame:
    """Train on the months from `train_start` through `train_end` and forecast `horizon` months.

    A region's `baseline` is its mean monthly revenue over the last twelve training months.
    `forecast` scales it by trend and seasonality, which are pooled across regions because small
    regions are too noisy to fit separately. `actual_revenue` is the observed revenue in the
    forecast period and is not used for training.
    """
    n_months = (
        (train_end.year - train_start.year) * _MONTHS_PER_YEAR
        + train_end.month
        - train_start.month
        + 1
    )
    if n_months <= _MONTHS_PER_YEAR:
        raise ConfigurationError(
            "telling growth from season takes more than twelve months"
        )
    start_month = lit(train_start.replace(day=1))
    invoice_date = col("invoice_date")
    in_range = (invoice_date >= start_month) & (
        invoice_date < add_months(start_month, n_months + horizon)
    )
    month_no = (
        (year("month_start") - train_start.year) * _MONTHS_PER_YEAR
        + month("month_start")
        - train_start.month
    )
    monthly_revenue = compute_regional_monthly_revenue(
        sales.filter(in_range & isnotnull("region"))
    )
    monthly_revenue = checkpoint(monthly_revenue.withColumn("month_no", month_no))
    training = monthly_revenue.filter(col("month_no") < n_months)

    history = np.zeros(n_months)
    for month_idx, revenue in training.groupBy("month_no").sum("revenue").collect():
        history[month_idx] = revenue
    factors = lit(compute_seasonal_factors(history, horizon).tolist())

    last_year_revenue = when(
        col("month_no") >= n_months - _MONTHS_PER_YEAR, col("revenue")
    ).otherwise(0)
    forecast_months = (
        training.groupBy("region")
        .agg((F.sum(last_year_revenue) / _MONTHS_PER_YEAR).alias("baseline"))
        .select("*", posexplode(factors).alias("step", "factor"))
        .withColumn("month_start", add_months(start_month, col("step") + n_months))
    )
    return forecast_months.join(
        monthly_revenue, ["region", "month_start"], "left"
    ).selectExpr(
        "region",
        "month_start",
        "coalesce(revenue, 0) AS actual_revenue",
        "baseline",
        "baseline * factor AS forecast",
    )


def compute_seasonal_factors(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast `horizon` months of a monthly series as multiples of its last twelve-month mean.

    Uses classical multiplicative decomposition: a linear trend fitted to the twelve-month moving
    average, multiplied by each calendar month's ratio to that trend. The ratios require positive
    trend values, so a series without them gets factors of 1.
    """
    past = np.arange(len(history))
    future = len(history) + np.arange(horizon)
    moving_avg = np.convolve(
        history, np.ones(_MONTHS_PER_YEAR) / _MONTHS_PER_YEAR, "valid"
    )
    trend = np.poly1d(
        np.polyfit(past[: len(moving_avg)] + (_MONTHS_PER_YEAR - 1) / 2, moving_avg, 1)
    )
    if moving_avg[-1] <= 0 or trend(past).min() <= 0:
        return np.ones(horizon)
    seasonality = np.bincount(past % _MONTHS_PER_YEAR, history) / np.bincount(
        past % _MONTHS_PER_YEAR, trend(past)
    )
    return (
        trend(future).clip(min=0)
        * seasonality[future % _MONTHS_PER_YEAR]
        / moving_avg[-1]
    )
