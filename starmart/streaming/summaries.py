"""Streaming aggregations of the sales feed.

Spark's state store tracks seen row ids and running totals. Each micro-batch emits the updated
totals, which are upserted into stored tables. Tables that grow with the feed are partitioned by
day or week, and a micro-batch reads and writes only the affected partitions.
"""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    lit,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.periods import day_of, load_lag, month_start, week_start
from starmart.operators.joins import lookup
from starmart.operators.ranking import best_first, top_n
from starmart.reports.dashboard import TOP_PRODUCTS
from starmart.schema import LATE_AFTER_DAYS, RAW_FIELDS
from starmart.scratch import checkpoint
from starmart.sources.warehouse import Draft, Warehouse
from starmart.streaming.runner import publish_stream

REGIONAL_MONTHLY_REVENUE = "live.monthly_revenue"
WEEKLY_PRODUCT_REVENUE = "live.weekly_product_revenue"
WEEKLY_TOP_PRODUCTS = "live.weekly_top_products"
DAILY_FILE_COUNTS = "live.daily_file_counts"
LOAD_MONITOR = "live.load_monitor"

MONITOR_WINDOW_DAYS = 7
_MONITOR_COUNTS = ("n_delivered", "n_sales", "n_late", "n_incomplete")


def monthly_revenue(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain orders, revenue and average units by invoice month and region, with no watermark."""
    totals_df = (
        _deduplicate_feed(feed, "invoice_date", "region", "total_sales", "units_sold")
        .groupBy(month_start("invoice_date"), "region")
        .agg(
            count("*").alias("n_orders"),
            F.sum("total_sales").alias("revenue"),
            avg("units_sold").alias("avg_units_sold"),
        )
    )

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df)
        draft.upsert(
            REGIONAL_MONTHLY_REVENUE, batch_df, batch_df.select("month_start", "region")
        )

    return publish_stream(totals_df, warehouse, "monthly_revenue", upsert_batch, every)


def top_products(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the top five products by revenue for each week.

    Returned sales can drop a product out of the top five, so every product's total is stored and
    the weeks affected by a micro-batch are re-ranked.
    """
    dated_df = feed.filter("invoice_date IS NOT NULL")
    totals_df = (
        _deduplicate_feed(dated_df, "invoice_date", "product", "total_sales")
        .groupBy(week_start("invoice_date"), col("product").alias("product_name"))
        .agg(F.sum("total_sales").alias("revenue"))
    )

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        weeks = _upsert_by_day(
            draft, WEEKLY_PRODUCT_REVENUE, batch_df, "week_start", "product_name"
        )
        revenue_df = draft.days(WEEKLY_PRODUCT_REVENUE, weeks)
        top_df = top_n(
            revenue_df,
            TOP_PRODUCTS,
            best_first("revenue", "product_name"),
            ["week_start"],
        )
        top_df = top_df.select("week_start", "place", "product_name", "revenue")
        draft.upsert(WEEKLY_TOP_PRODUCTS, top_df, revenue_df.select("week_start"))

    return publish_stream(totals_df, warehouse, "top_products", upsert_batch, every)


def load_monitor(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track feed volume and duplicate, late and incomplete sales in sliding seven-day windows.

    The stream pre-aggregates by load day and file. Windows are summed from those counts, which
    avoids exploding each sale into seven rows and keeps the distinct file count exact.
    """
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in RAW_FIELDS)
    deliveries_df = feed.withColumns(
        {
            "load_day": day_of("loaded_at"),
            "n_delivered": lit(1),
            "n_sales": lit(1),
            "n_late": (load_lag() > LATE_AFTER_DAYS).cast("int"),
            "n_incomplete": expr(is_incomplete).cast("int"),
        }
    )
    group_keys = ["load_day", "src_file"]
    sales_df = _deduplicate_feed(
        deliveries_df, *group_keys, "n_sales", "n_late", "n_incomplete"
    )
    union_df = sales_df.unionByName(
        deliveries_df.select(*group_keys, "n_delivered"), allowMissingColumns=True
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in _MONITOR_COUNTS]
    window_starts = array(
        *(date_sub("load_day", days) for days in range(MONITOR_WINDOW_DAYS))
    )
    window_start = explode(window_starts).alias("window_start")

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        load_days = _upsert_by_day(draft, DAILY_FILE_COUNTS, batch_df, *group_keys)
        windows_df = (
            draft.days(DAILY_FILE_COUNTS, load_days).select(window_start).distinct()
        )
        offsets = [
            timedelta(days)
            for days in range(1 - MONITOR_WINDOW_DAYS, MONITOR_WINDOW_DAYS)
        ]
        window_days = {
            date.fromisoformat(day) + offset for day in load_days for offset in offsets
        }
        daily_df = draft.days(DAILY_FILE_COUNTS, window_days).select("*", window_start)
        by_window = lookup(
            daily_df, windows_df, ["window_start"], how="left_semi"
        ).groupBy("window_start")
        counts_df = by_window.agg(
            *sum_exprs, count_distinct("src_file").alias("n_files")
        )
        draft.upsert(LOAD_MONITOR, counts_df, windows_df)

    totals_df = union_df.groupBy(*group_keys).agg(*sum_exprs)
    return publish_stream(totals_df, warehouse, "load_monitor", upsert_batch, every)


def _deduplicate_feed(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the feed on `row_id`, keeping the first delivery.

    Spark shuffles every duplicate to the task that holds the state for its id. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a burst of redeliveries does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["row_id"], return_index=True)
            yield batch.take(first_indices)

    sales_df = feed.select("row_id", *columns)
    return sales_df.mapInArrow(deduplicate_batches, sales_df.schema).dropDuplicates(
        ["row_id"]
    )


def _upsert_by_day(
    draft: Draft, table: str, batch_df: DataFrame, day_col: str, key_col: str
) -> list[str]:
    """Upsert a micro-batch's totals and return the affected days. Runs the stateful plan once."""
    totals_df = batch_df = checkpoint(batch_df)
    if draft.has(table):
        days = [
            day
            for (day,) in batch_df.select(col(day_col).cast("string"))
            .distinct()
            .collect()
        ]
        unchanged_df = lookup(
            draft.days(table, days),
            batch_df,
            [day_col, key_col],
            take=[],
            how="left_anti",
        )
        totals_df = unchanged_df.unionByName(batch_df)
    return draft.replace_days(table, totals_df, day_col)
