"""Shared test helpers for building small inputs and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from os.path import commonprefix
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.plans.cleaning import clean_sales
from starmart.schema import RAW_FIELDS, RAW_TABLE
from starmart.scratch import BROADCAST_SETTING
from starmart.sources.tables import FEED_SCHEMAS
from starmart.sources.warehouse import Warehouse

RAW_SCHEMA = FEED_SCHEMAS["sales_incoming"] + ", promo_code string"
RESENT_SCHEMA = FEED_SCHEMAS["sales_incoming"].replace(
    "row_id", "version_no int, line_id"
)

DEFAULT_SALE = {
    "retailer": "Acme",
    "retailer_id": "101",
    "invoice_date": date(2024, 1, 15),
    "region": "West",
    "state": "Oregon",
    "city": "Salem",
    "product": "Shoes",
    "price_per_unit": 40,
    "units_sold": 5,
    "total_sales": 200,
    "operating_proft": 50,
    "operating_margin": 0.25,
    "sales_method": "Online",
}
NULL_SALE = dict.fromkeys(RAW_FIELDS)

# Disable broadcasts and partition coalescing so that small inputs exercise large-input code paths.
LARGE_INPUT_SETTINGS = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_sale(row_id: int, **overrides) -> dict:
    """Build a raw sales record from the defaults and any field overrides."""
    metadata = {
        "src_file": "a.xlsx",
        "loaded_at": datetime(2024, 1, 16, 6),
        "promo_code": None,
    }
    return {"row_id": row_id, **metadata, **DEFAULT_SALE, **overrides}


def make_edit(
    change_id: int, row_id: int, day: int, change_type="upsert", **overrides
) -> dict:
    """Build a correction record dated on the given day of January 2025."""
    metadata = {"change_type": change_type, "changed_at": datetime(2025, 1, day)}
    return {
        "change_id": change_id,
        "row_id": row_id,
        **metadata,
        **DEFAULT_SALE,
        **overrides,
    }


def make_resent_line(line_id: int, version_no: int, **overrides) -> dict:
    """Build a record for one line of a resent file."""
    return make_sale(0, line_id=line_id, version_no=version_no, **overrides)


def frame(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame from records, so that scanning it starts no Python worker."""
    return spark.createDataFrame(
        _to_arrow_table(records, schema), StructType.fromDDL(schema)
    )


def write_parquet_file(path: Path, records: list[dict], schema: str) -> str:
    """Write records to a single Parquet file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, schema), path)
    return str(path.parent)


def _to_arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_raw_df(spark: SparkSession, sales: list[dict]) -> DataFrame:
    return frame(spark, sales, RAW_SCHEMA)


def create_clean_sales_df(spark: SparkSession, sales: list[dict]) -> DataFrame:
    return clean_sales(make_raw_df(spark, sales))


def create_corrections_df(spark: SparkSession, edits: list[dict]) -> DataFrame:
    return frame(spark, edits, FEED_SCHEMAS["sale_corrections"])


def write_raw_sales(warehouse: Warehouse, sales: list[dict]) -> None:
    with warehouse.draft() as draft:
        draft.replace(RAW_TABLE, make_raw_df(warehouse.spark, sales))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of `df` as sorted tuples, with nulls last."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_table_rows(
    warehouse: Warehouse, namespace: str = ""
) -> dict[str, list[tuple]]:
    """Collect the rows of all current tables, optionally filtered by namespace."""
    release = warehouse.current()
    table_names = [name for name in release.tables if name.startswith(namespace)]
    return {name: rows(release.table(name)) for name in table_names}


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    """Write files under a directory and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def find_connected_components(edges) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def is_within_one_edit(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most one."""
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual = df.toArrow()
    expected = pa.table(connection.sql(sql))
    assert _columns(actual) == _columns(expected)
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    extra = sort_rows((actual_rows - expected_rows).elements())
    missing = sort_rows((expected_rows - actual_rows).elements())
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, absent {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (column.name, str(column.type).removeprefix("large_"))
        for column in table.schema
    ]


def _to_tuples(table: pa.Table):
    columns = (column.to_pylist() for column in table.columns)
    nan_normalized = (
        [math.nan if value != value else value for value in column]
        for column in columns
    )
    return zip(*nan_normalized, strict=True)


def sort_rows(tuples) -> list[tuple]:
    """Sort tuples in the same order as `rows`, with nulls last."""

    def sort_key(row: tuple) -> list:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is None, value) for value in rounded]

    return sorted(tuples, key=sort_key)


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return ours is theirs or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
