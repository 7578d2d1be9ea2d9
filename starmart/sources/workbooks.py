"""Read Excel workbooks into DataFrames.

Workbooks are not splittable, so the unit of parallelism is the file. Functions that take `files`
accept any DataFrame with a binary `content` column, such as a directory scan or an archive table,
and pass its other columns through to identify the source file.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import islice, starmap

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    rint,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starmart.errors import MissingInputError, SchemaError
from starmart.files import list_hidden_paths, list_input_files
from starmart.functions.casts import (
    NUMERIC_CONVERTERS,
    Conversion,
    try_parse,
    try_plain_text,
)
from starmart.functions.text import clean_header
from starmart.operators.columns import deduplicate_names
from starmart.operators.partitions import repartition_small_input
from starmart.schema import NULL_MARKERS, CLEAN_FIELDS, HEADER_RENAMES
from starmart.sources import xlsx
from starmart.sources.tables import feed_options, must_exist, read_table

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# A chunk is flushed once it reaches this many rows, cells (including nulls), or text characters.
ROWS_PER_CHUNK = 1024
CELLS_PER_CHUNK = 32 * 1024
CHARS_PER_CHUNK = 1024**2
# Files with more chunks than this are decoded twice instead of being buffered in memory.
_MAX_BUFFERED_CHUNKS = 16
# Scans pack the largest files into one task of up to this size, a straggler in small jobs.
_SCAN_TASK_BYTES = 128 * 1024**2

_CELL_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("number", pa.float64()),
        ("day", pa.date32()),
        ("flag", pa.bool_()),
    ]
)
_CHUNK_SCHEMA = pa.schema(
    [
        ("error", pa.string()),
        ("headers", pa.list_(pa.string())),
        ("first_row", pa.int32()),
        ("columns", pa.list_(pa.int32())),
        ("rows", pa.list_(pa.list_(_CELL_TYPE))),
    ]
)
_FIRST_DATA_ROW = 2


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read non-empty files from a file, folder or glob as `src_file`, `loaded_at` and `content`."""
    with must_exist(path):
        binary_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    return _select_file_columns(binary_df)


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of `scan_files`. Producers must move in complete, uniquely named files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .options(**feed_options(spark))
    )
    with must_exist(folder):
        return _select_file_columns(
            reader.option("recursiveFileLookup", True).load(folder)
        )


def find_empty_files(scanned_df: DataFrame) -> DataFrame:
    """Return the zero-byte input files of a `scan_files` DataFrame, which Spark omits."""
    listed_df = list_input_files(scanned_df).withColumnRenamed("path", "src_file")
    return listed_df.join(
        scanned_df.select("src_file"), "src_file", "left_anti"
    ).selectExpr(
        "src_file", "cast(null AS timestamp_ntz) AS loaded_at", "X'' AS content"
    )


def find_hidden_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `src_file` of each entry in `path` that scans skip for its `_` or `.` prefix."""
    hidden_paths = lit(list_hidden_paths(spark, path)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(hidden_paths).alias("src_file")
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files, including empty ones, from a file, folder or glob. Raise if none exist."""
    scanned_df = scan_files(spark, path)
    if list_input_files(scanned_df).isEmpty():
        raise MissingInputError(f"no files in {path}")
    return scanned_df.unionByName(find_empty_files(scanned_df))


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `file_id` and `content` from the `workbooks` table (one row per landed file)."""
    return read_table(spark, data_dir, "workbooks").selectExpr(
        "file_id", "file_bytes AS content"
    )


def _select_file_columns(binary_df: DataFrame) -> DataFrame:
    utc_ts = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    return binary_df.selectExpr("path AS src_file", f"{utc_ts} AS loaded_at", "content")


def decode_sheets(files: DataFrame) -> DataFrame:
    """Decode the first sheet of each file into chunks of `rows` starting at sheet row `first_row`.

    Each chunk includes the file's `headers`, so headers are processed per chunk rather than per
    row, and without a join. A row is an array of cells ordered by `columns`, the column numbers
    used in the chunk. A cell is either null or has one of `text`, `number`, `day` and `flag` set.
    Every file produces at least one chunk. An unreadable file produces exactly one, with an `error`
    and no data.
    """
    passthrough = files.drop("content").schema
    null_markers = frozenset(NULL_MARKERS)

    def format_header(cell: xlsx.Cell) -> str:
        value = next(field for field in cell if field is not None)
        return (
            value if isinstance(value, str) else str(value).lower().removesuffix(".0")
        )

    def make_chunk(*values: object) -> pa.RecordBatch:
        return pa.record_batch([[value] for value in values], schema=_CHUNK_SCHEMA)

    def iter_chunks(content: bytes) -> Iterator[pa.RecordBatch]:
        sheet_rows = xlsx.FirstSheet(content, null_markers).rows()
        header_row = {
            column: format_header(cell) for column, cell in next(sheet_rows, {}).items()
        }
        headers = [
            header_row.get(column + 1) for column in range(max(header_row, default=0))
        ]
        first_row = _FIRST_DATA_ROW
        columns = {}
        rows = []
        n_chars = 0
        for cells in sheet_rows:
            is_full = (
                len(rows) == ROWS_PER_CHUNK
                or len(rows) * len(columns) >= CELLS_PER_CHUNK
            )
            if is_full or n_chars >= CHARS_PER_CHUNK:
                yield make_chunk(None, headers, first_row, list(columns), rows)
                first_row = first_row + len(rows)
                columns = {}
                rows = []
                n_chars = 0
            columns |= cells
            rows.append(list(map(cells.get, columns)))
            n_chars += sum([len(cell[0]) for cell in cells.values() if cell[0]])
        yield make_chunk(None, headers, first_row, list(columns), rows)

    def try_decode_file(content: bytes) -> Iterable[pa.RecordBatch]:
        """Parse the whole file before emitting chunks. Corrupt files can raise almost any error."""
        try:
            chunk_iter = iter_chunks(content)
            buffered_chunks = list(islice(chunk_iter, _MAX_BUFFERED_CHUNKS))
            return (
                iter_chunks(content) if sum(1 for _ in chunk_iter) else buffered_chunks
            )
        except MemoryError:
            raise
        except Exception as error:
            return [
                make_chunk(
                    f"{type(error).__name__}: {error}", None, _FIRST_DATA_ROW, [], []
                )
            ]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                metadata = batch.select(passthrough.names).take([index]).columns
                for chunk in try_decode_file(content.as_py() or b""):
                    yield pa.record_batch(
                        metadata + chunk.columns,
                        passthrough.names + _CHUNK_SCHEMA.names,
                    )

    output_schema = StructType(
        passthrough.fields + from_arrow_schema(_CHUNK_SCHEMA).fields
    )
    return repartition_small_input(files, _SCAN_TASK_BYTES).mapInArrow(
        decode, output_schema
    )


def explode_sheet_rows(chunks_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode into `sheet_row` and `cells`. `keep_empty` emits a null row for files with no rows."""
    explode = posexplode_outer if keep_empty else posexplode
    df = chunks_df.select("*", explode("rows").alias("sheet_row", "cells"))
    return df.withColumn("sheet_row", expr("first_row + sheet_row")).drop(
        "first_row", "rows"
    )


def source_row_id() -> Column:
    """Return a unique `row_id` that increases with `file_no`, then with `sheet_row`."""
    return expr(f"file_no * {xlsx.MAX_ROWS} + sheet_row - 1 AS row_id")


def clean_headers() -> Column:
    """Return the normalized names of a chunk's `headers`, in column order."""
    return transform("headers", lambda header: clean_header(header, HEADER_RENAMES))


def cell_index(column_no: Column) -> Column:
    """Return a sheet column's index in a chunk's row arrays, or -1 if the chunk does not use it."""
    return array_position("columns", column_no.cast("int")).cast("int") - 1


def cell_kind(cell: Column) -> Column:
    """Return the cell's type: `text`, `number`, `date` or `boolean`."""
    return (
        when(cell["text"].isNotNull(), "text")
        .when(cell["number"].isNotNull(), "number")
        .when(cell["day"].isNotNull(), "date")
        .when(cell["flag"].isNotNull(), "boolean")
    )


def cell_value(cell: Column, data_type: str) -> Column:
    """Cast a cell to `data_type`, or to null on failure. Text is parsed and amounts are rounded."""
    if data_type == "boolean":
        return cell["flag"]
    if data_type == "bigint":
        return when(_is_whole(cell["number"]), cell["number"].cast("bigint"))
    value = (
        cell["day"]
        if data_type == "date"
        else NUMERIC_CONVERTERS[data_type](cell["number"])
    )
    return coalesce(try_parse(cell["text"], data_type), value)


def cell_text(cell: Column) -> Column:
    """Cast a cell of any type to a string."""
    fallbacks = (cell[field].cast("string") for field in ("day", "flag"))
    return coalesce(cell["text"], try_plain_text(cell["number"]), *fallbacks)


def _is_whole(number: Column) -> Column:
    return (number == rint(number)) & (number >= -(2.0**63)) & (number < 2.0**63)


def scan_cells(files: DataFrame) -> DataFrame:
    """Return one row per non-null data cell, with its position, header and native type."""
    cell = col("cell")
    return (
        explode_sheet_rows(decode_sheets(files))
        .select("*", posexplode("cells").alias("index", "cell"))
        .where(cell.isNotNull())
        .select(
            *files.drop("content").columns,
            "sheet_row",
            expr("columns[index] AS column_no"),
            expr("get(headers, columns[index] - 1) AS header"),
            cell_kind(cell).alias("kind"),
            expr("coalesce(cell.text, cast(cell.flag AS string)) AS text_value"),
            expr("cell.number AS number_value"),
            expr("cell.day AS date_value"),
        )
    )


def scan_headers(files: DataFrame) -> DataFrame:
    """Return one row per header with its normalized name, flagging sale fields and collisions."""
    return (
        decode_sheets(files)
        .where(col("first_row") == _FIRST_DATA_ROW)
        .withColumn("names", clean_headers())
        .select("*", posexplode("names").alias("index", "clean_name"))
        .where("clean_name IS NOT NULL")
        .select(
            *files.drop("content").columns,
            expr("index + 1 AS column_no"),
            expr("headers[index] AS header"),
            "clean_name",
            col("clean_name").isin(*CLEAN_FIELDS).alias("is_sale_field"),
            expr("size(names) - size(array_remove(names, clean_name)) > 1 AS clashes"),
        )
    )


def infer_schema(files: DataFrame) -> DataFrame:
    """Return the file count, cell counts by type, and common data type of each distinct header."""
    # Cells are counted within each chunk, so the aggregation gets one row per chunk and header.
    column_chunks_df = (
        decode_sheets(files.select("content"))
        .select("*", posexplode("headers").alias("index", "header"))
        .where("header IS NOT NULL")
        .withColumn("place", cell_index(col("index") + 1))
        .selectExpr(
            "header",
            f"first_row = {_FIRST_DATA_ROW} AND array_position(headers, header) > index AS opens",
            "array_compact(transform(rows, cells -> get(cells, place))) AS cells",
        )
    )
    return infer_column_types(column_chunks_df)


def infer_column_types(column_chunks_df: DataFrame) -> DataFrame:
    """Infer each `header`'s type from chunks of `cells`. `opens` flags its first chunk per file."""

    def count_non_null(field: str) -> Column:
        return F.sum(size(array_compact(f"cells.{field}")))

    counts_df = column_chunks_df.groupBy("header").agg(
        expr("count_if(opens) AS n_files"),
        count_non_null("text").alias("n_text"),
        count_non_null("number").alias("n_number"),
        count_non_null("day").alias("n_date"),
        count_non_null("flag").alias("n_boolean"),
        F.sum(size(F.filter("cells.number", _is_whole))).alias("n_whole"),
        F.sum(size("cells")).alias("n_cells"),
    )
    inferred_type = expr(
        """CASE n_cells WHEN 0 THEN 'string' WHEN n_whole THEN 'bigint' WHEN n_number THEN 'double'
        WHEN n_date THEN 'date' WHEN n_boolean THEN 'boolean' ELSE 'string' END"""
    )
    return counts_df.withColumn("inferred_type", inferred_type).drop(
        "n_whole", "n_cells"
    )


def collect_table_schema(inferred_df: DataFrame) -> dict[str, str]:
    """Collect `infer_schema` types, sorted by header. Raise if over the sheet column limit."""
    columns = inferred_df.orderBy("header").limit(xlsx.MAX_COLUMNS + 1).collect()
    if len(columns) > xlsx.MAX_COLUMNS:
        raise SchemaError(
            "too many different headers for one table; scan the cells instead"
        )
    return {column.header: column.inferred_type for column in columns}


def tabulate(files: DataFrame, schema: Mapping[str, str] | None = None) -> DataFrame:
    """Combine arbitrary workbooks into one DataFrame with a column per raw header.

    `schema` maps headers to types, and a cell that cannot be cast fails the job. If omitted, the
    schema is inferred in an extra pass. A `string` column accepts cells of any type. Headers that
    differ only in case are numbered, since Spark column names are case-insensitive.
    """
    if schema is None:
        schema = collect_table_schema(infer_schema(files))

    def build_column(header: str, data_type: str) -> Column:
        cell = get("cells", cell_index(array_position("headers", header)))
        if data_type == "string":
            return cell_text(cell)
        value = cell_value(cell, data_type)
        return Conversion(value, cell.isNotNull(), cell_kind(cell)).or_fail(header)

    lineage = [*files.drop("content").columns, "sheet_row"]
    df = explode_sheet_rows(decode_sheets(files)).select(
        *lineage, *starmap(build_column, schema.items())
    )
    return df.toDF(*deduplicate_names([*lineage, *schema]))


def read_workbooks(
    spark: SparkSession, path: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Read workbooks from a file, folder or glob into one DataFrame, skipping unreadable files."""
    return tabulate(scan_files(spark, path).drop("loaded_at"), schema)
