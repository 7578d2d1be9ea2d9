"""Column profiling and natural key conflict detection for the raw table."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, isnotnull, lit

from starmart.operators.ranking import top_n
from starmart.schema import RAW_TYPES
from starmart.scratch import checkpoint

# Expected functional dependencies: rule name -> (determinant column, dependent column).
KEY_RULES = {
    "id_to_name": ("retailer_id", "retailer"),
    "name_to_id": ("retailer", "retailer_id"),
    "state_to_region": ("state", "region"),
    "city_to_state": ("city", "state"),
    "product_to_price": ("product", "price_per_unit"),
}

# The expression used to profile each distinct value, by column type.
_VALUE_EXPR_BY_TYPE = {
    "string": "length(value) AS length",
    "int": "double(value) AS number",
    "double": "value AS number",
    "date": "value AS day",
}


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each sale field: row, null and exact distinct counts, min/max and max string length.

    Each column is scanned once to compute its value counts, treating NaN as null. All statistics
    are derived from those counts.
    """
    counts = [
        raw.groupBy(
            expr(f"nanvl({name}, null)" if dtype == "double" else name).alias("value")
        )
        .count()
        .selectExpr(f"'{name}' AS field", "count", _VALUE_EXPR_BY_TYPE[dtype])
        for name, dtype in RAW_TYPES.items()
    ]
    # Seed each field with a zero count so it appears even when the table is empty.
    fields = raw.sparkSession.range(1).select(
        explode(lit(list(RAW_TYPES))).alias("field"), lit(0).alias("count")
    )
    values = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), counts, fields
    )
    is_null = "length IS NULL AND number IS NULL AND day IS NULL"
    return values.groupBy("field").agg(
        F.sum("count").alias("n_rows"),
        expr(f"sum(if({is_null}, count, 0)) AS n_null"),
        expr(f"count_if(NOT ({is_null})) AS n_distinct"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
        F.max("length").alias("max_length"),
    )


def key_conflicts(raw: DataFrame) -> DataFrame:
    """Find keys that violate `KEY_RULES` by mapping to multiple values. Null counts as a value.

    The first conflicting row is the first occurrence of a key's second value, so only the row
    count and minimum `row_id` per key and value are needed.
    """
    rule_counts = [
        raw.filter(isnotnull(determinant))
        .groupBy(determinant, dependent)
        .agg(count("*").alias("n_rows"), F.min("row_id").alias("row_id"))
        .selectExpr(
            f"'{rule}' AS rule_name", f"{determinant} AS key_value", "n_rows", "row_id"
        )
        for rule, (determinant, dependent) in KEY_RULES.items()
    ]
    value_counts = checkpoint(reduce(DataFrame.union, rule_counts))
    keys = ["rule_name", "key_value"]
    key_stats = value_counts.groupBy(*keys).agg(
        count("*").alias("n_values"),
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.max("n_rows")).alias("n_minority_rows"),
    )
    first_conflict = top_n(value_counts, 2, ["row_id"], keys).filter("place = 2")
    return key_stats.join(
        first_conflict.selectExpr(*keys, "row_id AS first_conflict_row_id"), keys
    )
