"""Integrity checks and reconciliation of the star schema against the raw table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from starmart.errors import IntegrityError
from starmart.operators.joins import lookup
from starmart.plans.star import Geography, Star, dim_city
from starmart.session import run_concurrently

_KEYED_DIMENSIONS = ("region", "city", "product", "sales_method")


def check_keys(star: Star) -> None:
    """Raise unless every surrogate key in the fact table matches exactly one dimension row."""
    violations = []
    for dimension in _KEYED_DIMENSIONS:
        key = f"{dimension}_id"
        fact_keys = star.sales_transaction.select(key).distinct()
        dim_key_counts = getattr(star, dimension).groupBy(key).count()
        unresolved = fact_keys.join(dim_key_counts, key, "left").filter(
            "count IS DISTINCT FROM 1"
        )
        violations.append(unresolved.select(lit(key), key, zeroifnull("count")))
    violation = reduce(DataFrame.union, violations).first()
    if violation:
        raise IntegrityError("{} {} resolves to {} members".format(*violation))


def check_totals(sales: DataFrame, star: Star) -> None:
    """Raise unless the fact table's row count and total revenue match those of `sales`."""
    expected, actual = (
        tuple(_aggregate_totals(df).first()) for df in (sales, star.sales_transaction)
    )
    if actual != expected:
        raise IntegrityError(
            f"rows and revenue are {actual} in the fact, but {expected} in raw"
        )


def reconcile(sales: DataFrame, star: Star) -> DataFrame:
    """Compare row counts and revenue per region and state across raw, fact and a state-name join.

    `inflated` flags states whose sales would be duplicated by joining on the state name alone.
    """
    _, cities = run_concurrently(
        sales.sparkSession,
        [
            lambda: check_keys(star),
            lambda: dim_city(sales, star.state, star.region, match="name"),
        ],
    )
    geography_by_name = star.geography._replace(city=cities)
    facts_by_name = lookup(sales, *geography_by_name.places("name"), spread_by="row_id")
    sources = {
        "raw": _aggregate_totals(sales, "region", "state"),
        "fact": _aggregate_by_location(star.sales_transaction, star.geography),
        "by_name": _aggregate_by_location(facts_by_name, geography_by_name),
    }
    source_totals = [
        totals.select("region", "state", "rows", "revenue", lit(name).alias("source"))
        for name, totals in sources.items()
    ]
    agg_exprs = [F.sum(metric).alias(metric) for metric in ("rows", "revenue")]
    by_state = reduce(DataFrame.union, source_totals).groupBy("region", "state")
    return (
        by_state.pivot("source", list(sources))
        .agg(*agg_exprs)
        .fillna(0)
        .withColumn("inflated", expr("by_name_rows > raw_rows"))
        .withColumnsRenamed({"region": "region_name", "state": "state_name"})
    )


def _aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = count("*").alias("rows"), F.sum("total_sales").alias("revenue")
    return df.groupBy(*keys).agg(*agg_exprs)


def _aggregate_by_location(facts: DataFrame, geography: Geography) -> DataFrame:
    return _aggregate_totals(facts, "city_id").join(geography.city_paths(), "city_id")
