"""Standalone queries that apply each type conversion to the sheet rows in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, nullif

from starmart.functions.casts import convert, try_plain_text
from starmart.schema import AMOUNT_FIELDS
from starmart.sources.tables import read_table


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the invoice date of each text row, reporting any parse error in `fault`."""
    parsed = convert(col("invoice_date"), "string", "date")
    df = read_table(spark, data_dir, "sheet_text")
    return df.select(
        "line_id", parsed.value.alias("invoice_date"), parsed.fault.alias("fault")
    )


def round_to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each decoded row's amounts to integers. `fault` lists those that overflow 32 bits."""
    amounts = {name: convert(col(name), "double", "int") for name in AMOUNT_FIELDS}
    errors = (
        concat(lit(f"{name}: "), amount.fault) for name, amount in amounts.items()
    )
    return read_table(spark, data_dir, "sheet_values").select(
        "line_id",
        *(amount.value.alias(name) for name, amount in amounts.items()),
        nullif(concat_ws(", ", *errors), lit("")).alias("fault"),
    )


def id_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the numeric retailer id of each decoded row as a plain decimal string."""
    retailer_id = try_plain_text(col("retailer_id")).alias("retailer_id")
    return read_table(spark, data_dir, "sheet_values").select("line_id", retailer_id)
