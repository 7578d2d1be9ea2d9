"""Retailer segmentation by sales method mix."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from starmart.operators.ranking import best_first, best_name
from starmart.scratch import checkpoint


def retailer_segments(
    sales: DataFrame, k: int = 4, min_orders: int = 20, unsettled: float = 0.005
) -> DataFrame:
    """Cluster retailers into `k` segments by their order shares across the top `k` sales methods.

    Runs k-means initialized from each retailer's `top_method`, so the result is deterministic and
    never worse than that grouping. MLlib's k-means does not accept a custom initialization. Each
    iteration aggregates the profiles once and collects at most k * k rows of sums to the driver.
    There is no iteration limit: it stops once the fraction of retailers closer to another
    segment's centroid is at most `unsettled`.
    """
    profiles = checkpoint(
        _build_retailer_profiles(sales, k).filter(col("n_orders") >= min_orders)
    )
    segment = _fit_kmeans(profiles, k, unsettled)
    return profiles.select(
        "retailer_id", "n_orders", "top_method", segment.alias("segment")
    )


def _build_retailer_profiles(sales: DataFrame, k: int) -> DataFrame:
    labelled = sales.filter("sales_method IS NOT NULL")
    counts = checkpoint(labelled.groupBy("retailer_id", "sales_method").count())
    method_counts = counts.groupBy("sales_method").agg(F.sum("count").alias("n"))
    top_methods = sorted(
        name
        for name, _ in method_counts.orderBy(*best_first("n", "sales_method")).take(k)
    )
    method = col("sales_method")
    orders = col("count")
    padded = top_methods + [None] * (k - len(top_methods))
    shares = [
        F.sum(when(method == name, orders).otherwise(0)) / F.sum(orders)
        for name in padded
    ]
    return (
        counts.filter(isnotnull("retailer_id") & method.isin(top_methods))
        .groupBy("retailer_id")
        .agg(
            F.sum(orders).alias("n_orders"),
            best_name("count", "sales_method").alias("top_method"),
            array(*shares).alias("shares"),
        )
    )


def _fit_kmeans(profiles: DataFrame, k: int, unsettled: float) -> Column:
    """Run Lloyd's algorithm, which always converges, and return the segment assignment column."""
    prev_segment = lit(0)
    segment = expr("int(array_position(shares, array_max(shares)))")
    # Sum as decimals so the result does not depend on task completion order.
    sums = [expr(f"sum(cast(shares[{dim}] AS decimal(13, 12)))") for dim in range(k)]
    while True:
        transitions = profiles.groupBy(prev_segment.alias("old"), segment.alias("new"))
        stats = np.array(
            sorted(transitions.agg(count("*"), *sums).collect()), dtype=float
        )
        if not len(stats):
            return segment
        old, new, sizes, totals = stats[:, 0], stats[:, 1], stats[:, 2], stats[:, 3:]
        if sizes[old != new].sum() <= unsettled * sizes.sum():
            return prev_segment
        centroids = [
            totals[new == n].sum(axis=0) / sizes[new == n].sum() for n in np.unique(new)
        ]
        while len(centroids) < k:
            centroids.append(_find_farthest_profile(profiles, centroids))
        distances = _squared_distances(centroids)
        prev_segment = segment
        segment = array_position(distances, array_min(distances)).cast("int")


def _find_farthest_profile(
    profiles: DataFrame, centroids: list[np.ndarray]
) -> np.ndarray:
    """Return the profile farthest from its nearest centroid, to reseed an empty cluster."""
    farthest = F.max(struct(array_min(_squared_distances(centroids)), "shares"))
    return np.array(profiles.agg(farthest["shares"]).first()[0])


def _squared_distances(centroids: list[np.ndarray]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow(shares[{dim}] - {value}D, 2)" for dim, value in enumerate(centroid)
        )
        for centroid in centroids
    ]
    return expr(f"array({', '.join(distance_exprs)})")
