"""Run the streaming jobs on the tables in `data_dir` until all input is processed.

Each runs against a new scratch warehouse and returns results from its stored tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.plans.queries import raw_warehouse
from starmart.plans.raw import read_raw_sales, get_latest_edits
from starmart.plans.star import Dimensions, with_labels
from starmart.schema import (
    EDIT_LOG,
    FACT_LINEAGE_TABLE,
    FACT_TABLE,
    RAW_FIELDS,
    RAW_TABLE,
)
from starmart.sources.tables import stream_table
from starmart.sources.warehouse import Warehouse
from starmart.streaming import loads, summaries


def stream_raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rows that the sales feed appends to the raw table."""
    warehouse = raw_warehouse(spark, data_dir)
    base_snapshot = warehouse.current()
    loads.append_raw(
        warehouse, stream_table(spark, data_dir, "sales_incoming")
    ).awaitTermination()
    appended_df = warehouse.current().appended_since(base_snapshot, RAW_TABLE)
    return appended_df.select("row_id", "src_file", *RAW_FIELDS)


def stream_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edited row's latest edit and its resulting values in the raw table."""
    warehouse = raw_warehouse(spark, data_dir)
    raw_ids_df = warehouse.table(RAW_TABLE).selectExpr("row_id", "true AS was_in_raw")
    feed = stream_table(spark, data_dir, "sale_corrections")
    loads.apply_corrections(warehouse, feed).awaitTermination()
    snapshot = warehouse.current()
    edits_df = get_latest_edits(snapshot.table(EDIT_LOG)).select(
        "row_id", "change_id", "is_deleted"
    )
    matched_df = lookup(raw_ids_df, edits_df, ["row_id"], take=[], how="left_semi")
    sales_df = (
        read_raw_sales(snapshot)
        .filter("change_id IS NOT NULL")
        .select("row_id", *RAW_FIELDS)
    )
    flagged_df = edits_df.join(matched_df, "row_id", "left").fillna(
        {"was_in_raw": False}
    )
    return flagged_df.join(sales_df, "row_id", "left")


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming aggregates of the sales feed by month and region."""
    return _run_summary_stream(
        spark, data_dir, summaries.monthly_revenue, summaries.REGIONAL_MONTHLY_REVENUE
    )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming ranking of each week's top five products by revenue."""
    return _run_summary_stream(
        spark, data_dir, summaries.top_products, summaries.WEEKLY_TOP_PRODUCTS
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales feed health metrics over sliding seven-day windows of load time."""
    return _run_summary_stream(
        spark, data_dir, summaries.load_monitor, summaries.LOAD_MONITOR
    )


def _run_summary_stream(
    spark: SparkSession, data_dir: str, start_query: Callable, table: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    start_query(
        warehouse, stream_table(spark, data_dir, "sales_incoming")
    ).awaitTermination()
    return warehouse.table(table)
