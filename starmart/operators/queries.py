"""Standalone queries that apply the generic operators to the raw sales in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import columns, distinct, numbering
from starmart.operators.joins import lookup
from starmart.schema import COLUMN_RENAMES
from starmart.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_raw")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw table with the misspelled profit column renamed."""
    return columns.rename_columns(_raw(spark, data_dir), COLUMN_RENAMES)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw columns that are copied to the fact table, in fact table order."""
    measures = "units_sold", "total_sales", "operating_proft", "operating_margin"
    fact_cols = "row_id", "retailer_id", "invoice_date", *measures
    return columns.project(_raw(spark, data_dir), fact_cols)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct retailer and product pairs, each with the id of its first row."""
    pairs = distinct.distinct_rows(
        _raw(spark, data_dir), ["retailer_id", "product"], "row_id"
    )
    return pairs.withColumnRenamed("row_id", "first_row_id")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a key to each retailer id and name pair by first appearance. Ids alone may repeat."""
    retailers = distinct.distinct_rows(
        _raw(spark, data_dir), ["retailer_id", "retailer"], "row_id"
    )
    return numbering.add_surrogate_key(retailers, "retailer_key", ["row_id"]).drop(
        "row_id"
    )


def sequential_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction id that a full refresh assigns to each raw row, for fact lineage."""
    sales = _raw(spark, data_dir).select("row_id", "src_file")
    return numbering.add_sequential_id(sales, "transaction_id", ["row_id"])


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale's price to the first price of its product, including the null product."""
    sales = _raw(spark, data_dir).select("row_id", "product", "price_per_unit")
    first_sales = distinct.keep_first(sales, ["product"], "row_id")
    first_prices = first_sales.selectExpr(
        "product AS product_name", "price_per_unit AS first_price"
    )
    return lookup(sales, first_prices, {"product": "product_name"}, spread_by="row_id")


def lookup_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its city's revenue, keyed on state and city as city names can repeat."""
    sales = _raw(spark, data_dir).select("row_id", "state", "city", "total_sales")
    city_revenue = sales.groupBy("state", "city").agg(
        F.sum("total_sales").alias("city_revenue")
    )
    return lookup(sales, city_revenue, ["state", "city"], spread_by="row_id")
