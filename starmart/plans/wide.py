"""The raw layer as a single wide table, with one column per workbook header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    get,
    inline,
    lit,
    struct,
)

from starmart.functions.text import clean_header, quoted
from starmart.operators.columns import deduplicate_names, require_columns
from starmart.operators.joins import lookup
from starmart.plans.raw import read_raw_sales
from starmart.schema import (
    CLEAN_FIELDS,
    HEADER_RENAMES,
    RAW_FIELDS,
    TEMPLATE_HEADERS,
    WORKBOOK_LEDGER,
)
from starmart.sources import workbooks
from starmart.sources.warehouse import Release, Warehouse

WIDE_TABLE = "raw.sales_wide"

_LINEAGE_COLUMNS = ("row_id", "src_file", "sheet_row")
_TYPES = ("string", "bigint", "double", "date", "boolean")


def build_wide_raw(release: Release) -> DataFrame:
    """Return all raw rows with sale fields named by template header, plus undeclared columns.

    Each undeclared header becomes a column whose type is inferred from all its stored cells. It is
    null for workbooks without that header. Colliding names are numbered, and the original is kept
    in the column's `header` metadata. Source files are not re-read.
    """
    raw = read_raw_sales(release)
    require_columns(raw, [*_LINEAGE_COLUMNS, "extra_cells"])
    cells = raw.selectExpr("inline(extra_cells)").filter("header IS NOT NULL")
    columns = cells.selectExpr(
        "header", "array(value) AS cells", "false AS opens"
    ).union(
        _get_undeclared_headers(release).selectExpr(
            "explode(headers)", "array()", "true"
        )
    )
    types = workbooks.collect_table_schema(workbooks.infer_column_types(columns))
    names = deduplicate_names([*_LINEAGE_COLUMNS, *TEMPLATE_HEADERS, *types])[
        len(_LINEAGE_COLUMNS) + len(RAW_FIELDS) :
    ]

    def extract_column(header: str, name: str) -> Column:
        index = array_position("extra_cells.header", header).cast("int") - 1
        cell = get("extra_cells.value", index)
        dtype = types[header]
        col = (
            workbooks.cell_text(cell)
            if dtype == "string"
            else workbooks.cell_value(cell, dtype)
        )
        return col.alias(name, metadata={"header": header})

    declared_cols = (
        F.col(a).alias(b) for a, b in zip(RAW_FIELDS, TEMPLATE_HEADERS, strict=True)
    )
    return raw.select(
        *_LINEAGE_COLUMNS, *declared_cols, *map(extract_column, types, names)
    )


def publish_wide(warehouse: Warehouse) -> DataFrame:
    """Overwrite `raw.sales_wide` with the `build_wide_raw` output and return the stored table."""
    with warehouse.draft() as draft:
        return draft.replace(WIDE_TABLE, build_wide_raw(draft))


def read_undeclared_values(release: Release) -> DataFrame:
    """Unpivot the published wide table to one row per sale and undeclared header in its file."""
    wide = release.table(WIDE_TABLE)

    def to_struct(
        header: str | None, dtype: str | None, value: Column | None
    ) -> Column:
        values = (
            lit(value if t == dtype else None).cast(t).alias(f"{t}_value")
            for t in _TYPES
        )
        metadata = {"header": header, "column_type": dtype}
        return struct(
            *(lit(text).cast("string").alias(name) for name, text in metadata.items()),
            *values,
        )

    entries = [
        to_struct(
            f.metadata["header"], f.dataType.simpleString(), F.col(quoted(f.name))
        )
        for f in wide.schema
        if "header" in f.metadata
    ]
    entry_array = array(*entries or [to_struct(None, None, None)])
    file_entries = F.filter(
        "listed", lambda entry: array_contains("headers", entry["header"])
    )
    df = wide.select("src_file", "sheet_row", entry_array.alias("listed"))
    df = lookup(
        df,
        _get_undeclared_headers(release),
        ["src_file"],
        how="inner",
        spread_by="sheet_row",
    )
    return df.select("src_file", "sheet_row", inline(file_entries))


def _get_undeclared_headers(release: Release) -> DataFrame:
    """Return the `headers` that match no sale field, per workbook that contributed raw rows.

    Workbooks with no such headers are omitted.
    """

    def is_undeclared(header: Column) -> Column:
        return ~clean_header(header, HEADER_RENAMES).isin(*CLEAN_FIELDS)

    ledger = release.table(WORKBOOK_LEDGER)
    loaded = ledger.filter("status IN ('ok', 'missing_columns') AND n_rows > 0")
    headers = loaded.select(
        "src_file", F.filter("headers", is_undeclared).alias("headers")
    )
    return headers.filter("size(headers) > 0")
