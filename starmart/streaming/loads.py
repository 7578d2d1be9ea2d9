"""Streaming loads. Each runs the equivalent batch job on every micro-batch."""

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.joins import find_missing_members
from starmart.plans import corrections, incremental
from starmart.plans.cleaning import find_incomplete_files
from starmart.plans.load import decoded_workbooks, lasting_numbers, sort_text_lines
from starmart.plans.raw import update_id_index
from starmart.plans.transform import HELD_BACK_FILES
from starmart.schema import RAW_TABLE, WORKBOOK_LEDGER
from starmart.scratch import checkpoint
from starmart.sources import workbooks
from starmart.sources.warehouse import Draft, Warehouse
from starmart.streaming.runner import publish_stream

SWEEP_SECONDS = 3600

BatchHandler = Callable[[Draft, DataFrame], object]


def ingest_arrivals(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each new workbook in `folder` to the raw table and record it in the ledger.

    An empty folder is not an error, and a rejected file never stops the stream. Paths already in
    the ledger, from this stream or from a full load, are skipped, so a file overwritten in place
    requires a full refresh. Spark's file source omits empty and hidden files, so the whole folder
    is scanned for them in the first micro-batch and then in one every `SWEEP_SECONDS`.
    """
    files_df = workbooks.stream_files(warehouse.spark, folder)
    return publish_stream(
        files_df, warehouse, "workbooks", _make_workbook_appender(folder), every
    )


def publish_arrivals(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest like `ingest_arrivals`, then load the stored raw rows into the star schema.

    A micro-batch's raw rows, dimension members and facts are published atomically, so they stay
    consistent after a failure. Workbooks missing a sale column stay in raw and are recorded in
    `HELD_BACK_FILES`.
    """
    append_workbooks = _make_workbook_appender(folder)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        append_workbooks(draft, batch_df)
        draft.append(
            HELD_BACK_FILES,
            find_incomplete_files(draft.appended_since(draft.base, RAW_TABLE)),
        )
        incremental.update_star(draft)

    with warehouse.draft() as backfill_draft:
        if backfill_draft.has(RAW_TABLE):
            incremental.update_star(backfill_draft)
    files_df = workbooks.stream_files(warehouse.spark, folder)
    return publish_stream(files_df, warehouse, "workbooks", process_batch, every)


def _make_workbook_appender(folder: str) -> BatchHandler:
    last_scan = -math.inf

    def append_batch(draft: Draft, files_df: DataFrame) -> None:
        nonlocal last_scan

        def find_new_paths(df: DataFrame) -> DataFrame:
            paths_df = df.select("src_file")
            if draft.has(WORKBOOK_LEDGER):
                paths_df = find_missing_members(
                    paths_df, draft.table(WORKBOOK_LEDGER), ["src_file"]
                )
            return paths_df

        hidden_df = None
        if time.monotonic() - last_scan >= SWEEP_SECONDS:
            files_df = files_df.unionByName(
                workbooks.find_empty_files(workbooks.scan_files(draft.spark, folder))
            )
            hidden_df, last_scan = (
                find_new_paths(workbooks.find_hidden_files(draft.spark, folder)),
                time.monotonic(),
            )
        file_numbers = lasting_numbers(draft, checkpoint(find_new_paths(files_df)))
        with decoded_workbooks(files_df, file_numbers, hidden_df) as tables:
            draft.append_all(tables)

    return append_batch


def append_raw(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append an at-least-once sales feed to raw, dropping duplicates however late they arrive."""
    return publish_stream(
        feed, warehouse, "raw", _with_id_index(incremental.append_raw), every
    )


def extend_star(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally load the raw, dimension and fact tables, assigning keys to new members."""
    return publish_stream(
        feed, warehouse, "star", _with_id_index(incremental.append_sales), every
    )


def _with_id_index(handler: BatchHandler) -> BatchHandler:
    """Update the id index before `handler`, so lookups avoid the batch job's raw table scan."""

    def wrapper(draft: Draft, batch_df: DataFrame) -> None:
        update_id_index(draft)
        handler(draft, batch_df)

    return wrapper


def load_text(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Cast incoming text rows to their column types, and quarantine rows that fail."""

    def append_batch(draft: Draft, lines_df: DataFrame) -> None:
        draft.append_all(sort_text_lines(lines_df))

    return publish_stream(feed, warehouse, "text", append_batch, every)


def apply_corrections(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of edits to the raw sales, tolerating duplicate and out-of-order edits.

    A micro-batch writes only its own edits. The next batch job merges them into the stored table.
    """
    return publish_stream(
        feed, warehouse, "corrections", corrections.log_corrections, every
    )
