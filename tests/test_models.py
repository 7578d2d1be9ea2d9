"""Tests for the models, with predictions evaluated on held-out sales."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.models import queries
from starmart.models.forecast import forecast_revenue, compute_seasonal_factors
from starmart.models.sales_method import predict_methods
from starmart.models.segments import retailer_segments
from starmart.plans.queries import read_sales
from tests.support import (
    NULL_SALE,
    connect_duckdb,
    rows,
    make_sale,
    create_clean_sales_df,
)


@pytest.mark.parametrize(
    ("scale", "allowed"), [("sf0.001", 2), ("sf0.01", 2), ("sf0.1", 0.75)]
)
def test_forecast_error_is_within_allowed_ratio_of_flat_baseline(
    spark, data_root, scale, allowed
):
    forecasts = queries.revenue_forecast(spark, str(data_root / scale)).collect()
    forecast_error = sum(abs(row.forecast - row.actual_revenue) for row in forecasts)
    assert forecast_error <= allowed * sum(
        abs(row.baseline - row.actual_revenue) for row in forecasts
    )


def test_forecast_does_not_leak_future_data(spark, data_dir):
    train_start = date(2022, 1, 1)
    train_end = date(2024, 6, 30)
    sales_df = read_sales(spark, data_dir)
    expected_df = forecast_revenue(
        sales_df.filter(col("invoice_date") <= train_end), train_start, train_end
    )
    columns = "region", "month_start", "baseline", "forecast"
    assert rows(forecast_revenue(sales_df, train_start, train_end), *columns) == rows(
        expected_df, *columns
    )


def test_every_region_with_training_data_gets_finite_forecast(spark):
    sales = [
        make_sale(1, total_sales=-120),
        make_sale(2, invoice_date=date(2024, 7, 31), total_sales=7),
        make_sale(3, region="East", invoice_date=date(2022, 1, 1), total_sales=None),
        make_sale(4, region="South", invoice_date=date(2024, 7, 1)),
        make_sale(5, **NULL_SALE),
    ]
    forecast_df = forecast_revenue(
        create_clean_sales_df(spark, sales), date(2022, 1, 1), date(2024, 6, 30), 1
    )
    july = date(2024, 7, 1)
    assert rows(forecast_df) == [
        ("East", july, 0, 0.0, 0.0),
        ("West", july, 7, -10.0, -10.0),
    ]


def test_separates_trend_from_seasonality():
    months = np.arange(36)
    series = (100 + 2 * months) * (1 + 0.3 * np.sin(months * math.pi / 6))
    assert compute_seasonal_factors(series[:30], 6) * series[
        18:30
    ].mean() == pytest.approx(series[30:], rel=0.03)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_predicted_methods_beat_majority_class_baseline(spark, data_root, scale):
    majority_query = (
        "SELECT mode(sales_method) FROM sales_raw WHERE invoice_date < '2024-07-01'"
    )
    [(majority_class,)] = (
        connect_duckdb(data_root / scale).sql(majority_query).fetchall()
    )
    predictions_df = queries.sales_method_model(spark, str(data_root / scale))
    labeled_rows = rows(predictions_df.dropna(), "sales_method", "predicted_method")
    error_count = sum(method != prediction for method, prediction in labeled_rows)
    assert error_count <= 0.6 * sum(
        method != majority_class for method, _ in labeled_rows
    )


def test_predicts_known_labels_for_null_and_unseen_feature_values(spark, any_size):
    train_sales = [make_sale(n) for n in range(5)]
    train_sales += [
        make_sale(n, retailer_id="9", sales_method="Outlet") for n in range(5, 9)
    ]
    holdout_fields = {"invoice_date": date(2024, 7, 1), "sales_method": "App"}
    scoring_sales = [
        make_sale(10, **NULL_SALE),
        make_sale(
            11,
            **holdout_fields,
            retailer_id="new",
            operating_margin=math.nan,
            units_sold=-(2**31),
        ),
        make_sale(12, **holdout_fields, retailer_id="9"),
        make_sale(13, retailer_id="9", sales_method=None),
    ]
    predictions_df = predict_methods(
        create_clean_sales_df(spark, train_sales + scoring_sales), date(2024, 7, 1)
    )
    expected = [(10, "Online"), (11, "Online"), (12, "Outlet"), (13, "Outlet")]
    assert rows(predictions_df, "row_id", "predicted_method") == expected


def test_predicts_minority_class_with_distinctive_features(spark):
    minority_features = {"retailer_id": "9", "operating_margin": 0.9, "units_sold": 900}
    train_sales = [make_sale(n) for n in range(5000)] + [
        make_sale(-n, **minority_features, sales_method="Fair") for n in range(1, 21)
    ]
    scoring_sales = [
        make_sale(6000, **minority_features, sales_method=None),
        make_sale(6001, sales_method=None),
    ]
    predictions_df = predict_methods(
        create_clean_sales_df(spark, train_sales + scoring_sales), date(2024, 7, 1)
    )
    assert rows(predictions_df, "row_id", "predicted_method") == [
        (6000, "Fair"),
        (6001, "Online"),
    ]


def test_segments_converge_and_are_no_worse_than_top_method_baseline(spark, any_dir):
    orders_query = (
        "SELECT retailer_id, sales_method FROM sales_raw WHERE sales_method IS NOT NULL"
    )
    pairs = connect_duckdb(any_dir).sql(orders_query).fetchall()
    method_counts = Counter(method for _, method in pairs)
    pair_counts = Counter(pairs)
    methods = sorted(
        sorted(method_counts, key=lambda method: (-method_counts[method], method))[:4]
    )
    retailer_counts = {
        id_: [pair_counts[id_, m] for m in methods]
        for id_, _ in pair_counts
        if id_ is not None
    }
    retailer_counts = {
        id_: counts
        for id_, counts in sorted(retailer_counts.items())
        if sum(counts) >= 20
    }
    actual = rows(queries.retailer_segments(spark, any_dir))
    expected = [
        (id_, sum(counts), methods[np.argmax(counts)])
        for id_, counts in retailer_counts.items()
    ]
    assert [row[:3] for row in actual] == expected

    shares = np.array(
        [np.divide(counts, sum(counts)) for counts in retailer_counts.values()]
    )

    def compute_distances(labels) -> tuple[np.ndarray, np.ndarray]:
        """Return each profile's squared distances to its assigned and nearest centroids."""
        unique_labels, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [shares[assignments == n].mean(axis=0) for n in range(len(unique_labels))]
        )
        squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[
            np.arange(len(assignments)), assignments
        ], squared_distances.min(axis=1)

    assigned_distances, nearest_distances = compute_distances(
        [row[3] for row in actual]
    )
    assert (assigned_distances <= nearest_distances + 1e-12).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= compute_distances([row[2] for row in actual])[0].sum() + 1e-9
    )


def test_segments_separate_retailers_with_same_top_method(spark):
    def make_orders(retailer_id: str, n_online: int) -> list[dict]:
        methods = ["Online"] * n_online + ["Outlet"] * (20 - n_online)
        return [
            make_sale(0, retailer_id=retailer_id, sales_method=method)
            for method in methods
        ]

    sales = (
        make_orders("a", 20)
        + make_orders("b", 19)
        + make_orders("c", 11)
        + make_orders("d", 12)[1:]
    )
    segments_df = retailer_segments(create_clean_sales_df(spark, sales), k=2)
    assert rows(segments_df, "retailer_id", "segment") == [("a", 1), ("b", 1), ("c", 2)]


def test_segments_fully_converge_from_poor_initialization(spark):
    online_counts = np.array([49, *range(51, 101, 2)])
    sales = [
        make_sale(
            0, retailer_id=f"{n:03}", sales_method="Online" if order < n else "Outlet"
        )
        for n in online_counts
        for order in range(100)
    ]
    segments_df = retailer_segments(
        create_clean_sales_df(spark, sales), k=2, unsettled=0
    )
    assignments = np.array(
        [segment - 1 for _, segment in rows(segments_df, "retailer_id", "segment")]
    )
    distances = abs(
        online_counts[:, None]
        - [online_counts[assignments == n].mean() for n in range(2)]
    )
    assert (
        distances[np.arange(len(assignments)), assignments]
        <= distances.min(axis=1) + 1e-9
    ).all()
    assert np.bincount(assignments).min() >= 12
