"""Clean the permissive raw layer into the strictly typed flat table used by all downstream jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from starmart.operators.columns import normalize_headers, project, rename_columns
from starmart.operators.conform import enforce_schema
from starmart.operators.joins import lookup
from starmart.operators.numbering import RangeBlocks, add_row_numbers, add_sequential_id
from starmart.plans.raw import read_raw_sales
from starmart.schema import CLEAN_FIELDS, CLEAN_TYPES, COLUMN_RENAMES, PROCESSED
from starmart.sources.warehouse import Warehouse
from starmart.sources.workbooks import source_row_id

CLEANED_TABLE = f"{PROCESSED}.sales_cleaned"


def clean_sales(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `row_id`, the 13 sale fields with cleaned names and types, and any `extra_cols`.

    Correctly typed columns are left unchanged. A missing sale column, or two columns that normalize
    to the same name, is an error. Rows from workbooks missing a sale header are filtered out.
    """
    if "missing_fields" in raw.columns:
        raw = raw.filter("missing_fields IS NULL OR missing_fields = ''")
    if "row_id" not in raw.columns and {"src_file", "sheet_row"} <= set(raw.columns):
        raw = _with_row_ids(raw)
    normalized_df = normalize_headers(rename_columns(raw, COLUMN_RENAMES))
    sales = project(normalized_df, ["row_id", *CLEAN_FIELDS, *extra_cols])
    actual_types = dict(sales.dtypes)
    required_casts = {
        name: dtype
        for name, dtype in CLEAN_TYPES.items()
        if actual_types[name] != dtype
    }
    return enforce_schema(sales, required_casts) if required_casts else sales


def clean_sales_with_sort_keys(raw: DataFrame) -> DataFrame:
    """Return cleaned sales with `raw_id` and the columns for `get_source_sort_keys`. No shuffle."""
    extra_cols = ["stands_at"] if "stands_at" in raw.columns else []
    return clean_sales(raw, *extra_cols).withColumn("raw_id", col("row_id"))


def get_source_sort_keys(sales: DataFrame) -> list[Column | str]:
    """Return the sort keys for source order: `row_id`, with resent rows placed at `stands_at`."""
    if "stands_at" not in sales.columns:
        return ["row_id"]
    return [coalesce("stands_at", "row_id"), "row_id"]


def clean_sales_in_source_order(raw: DataFrame) -> DataFrame:
    """Return cleaned sales with `row_id` in source order and the raw table's id as `raw_id`.

    The two differ only after files are resent: their rows take the position of the first delivery.
    """
    if "stands_at" not in raw.columns:
        return clean_sales_with_sort_keys(raw)
    sales = clean_sales(raw, "stands_at")
    sales = add_row_numbers(sales, "position", get_source_sort_keys(sales)).drop(
        "stands_at"
    )
    return rename_columns(sales, {"row_id": "raw_id", "position": "row_id"})


def with_transaction_ids(sales: DataFrame) -> DataFrame:
    """Add the `transaction_id` that a transform assigns each sale: its position in source order."""
    sort_keys = get_source_sort_keys(sales)
    return add_sequential_id(
        sales, "transaction_id", sort_keys, blocks=RangeBlocks.of(sales, *sort_keys)
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a `row_id` to rows read directly from workbooks, ordered by file path and sheet row."""
    files = add_row_numbers(df.select("src_file").distinct(), "file_no", ["src_file"])
    return lookup(df, files, ["src_file"], spread_by="sheet_row").select(
        "*", source_row_id()
    )


def find_incomplete_files(raw: DataFrame) -> DataFrame:
    """Return the workbooks that `clean_sales` filters out, with missing fields and row counts."""
    incomplete_files = raw.filter("missing_fields != ''").groupBy(
        "src_file", "missing_fields"
    )
    return incomplete_files.count().withColumnRenamed("count", "n_rows")


def publish_cleaned(warehouse: Warehouse) -> DataFrame:
    """Overwrite the cleaned sales table in the processed layer, and return it as stored."""
    with warehouse.draft() as draft:
        return draft.replace(CLEANED_TABLE, clean_sales(read_raw_sales(draft)))
