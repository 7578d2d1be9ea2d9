"""Queries that profile the archived workbooks in `data_dir` and export to a relational database."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.distinct import deduplicate_by_key
from starmart.sources import workbooks
from starmart.sources.jdbc import Database, read_jdbc, write_jdbc
from starmart.sources.tables import read_table


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every workbook header with its normalized name, flagging name collisions."""
    return workbooks.scan_headers(workbooks.read_archived_files(spark, data_dir))


def workbook_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema for workbooks whose columns and cell types drift."""
    return workbooks.infer_schema(workbooks.read_archived_files(spark, data_dir))


def jdbc_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated corrections to a database table and read the table back."""
    database = Database.configured(spark) or Database.embedded(spark)
    corrections_df = deduplicate_by_key(
        read_table(spark, data_dir, "sale_corrections"), "change_id"
    )
    write_jdbc(corrections_df, database, "raw.sale_corrections")
    return read_jdbc(spark, database, "raw.sale_corrections", split_by="change_id")
