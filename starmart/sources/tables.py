"""Input tables stored at `<data_dir>/<name>.parquet`, each a Parquet file or directory."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.errors import MissingInputError
from starmart.files import find_last_match, literal
from starmart.schema import RAW_TYPES

_SALE_DDL = ", ".join(f"{name} {dtype}" for name, dtype in RAW_TYPES.items())
_SALE_STRING_DDL = ", ".join(f"{name} string" for name in RAW_TYPES)

# Explicit schemas for the inputs that can also be read as streaming feeds.
FEED_SCHEMAS = {
    "sales_incoming": f"row_id bigint, src_file string, loaded_at timestamp_ntz, {_SALE_DDL}",
    "sale_corrections": (
        f"change_id bigint, row_id bigint, change_type string, changed_at timestamp_ntz, {_SALE_DDL}"
    ),
    "sheet_text": f"line_id bigint, src_file string, {_SALE_STRING_DDL}, promo_code string",
}

BATCH_SETTING = "spark.starmart.bytesPerTrigger"
DEFAULT_BATCH_BYTES = 8 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


@contextmanager
def must_exist(path: str) -> Iterator[None]:
    """Translate Spark's PATH_NOT_FOUND error into a `MissingInputError` for `path`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"no such file or folder: {path}") from error
        raise


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data from a file, directory or glob pattern."""
    with must_exist(path):
        return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, so that jobs can detect missing columns."""
    return read_parquet(spark, literal(table_path(data_dir, name)))


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream Parquet data from a file, directory or glob pattern with the named feed's schema."""
    if find_last_match(spark, path) is None:
        raise MissingInputError(f"no such file or folder: {path}")
    # Spark cannot stream a single file by name, so always pass the path as a glob pattern.
    parent, leaf = posixpath.split(path.rstrip("/"))
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).options(**feed_options(spark))
    return reader.parquet(posixpath.join(parent, f"{{{leaf}}}"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return read_feed(spark, literal(table_path(data_dir, name)), name)


def feed_options(spark: SparkSession) -> dict[str, str]:
    """Return the options shared by all streaming file sources.

    A backlog is processed in micro-batches of `spark.starmart.bytesPerTrigger`. `maxFileAge` is
    raised because by default Spark skips files modified more than a week before the latest file.
    """
    return {
        "maxBytesPerTrigger": spark.conf.get(BATCH_SETTING, str(DEFAULT_BATCH_BYTES)),
        "maxFileAge": "36500d",
    }
