"""Cast columns to their declared types, failing the job or rejecting rows or files on bad values.

`types` maps column names to declared types. Undeclared columns pass through, and declared columns
missing from the DataFrame are ignored, so a source still loads under schema drift.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    min_by,
    struct,
)

from starmart.functions.casts import Conversion, convert
from starmart.functions.text import quoted
from starmart.operators.joins import lookup
from starmart.scratch import measure

Conversions = dict[str, Conversion]


class Split(NamedTuple):
    """Validation result: the typed rows, and the rejected rows or files with a `reason`."""

    accepted: DataFrame
    refused: DataFrame


def enforce_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the declared columns, failing the job on any invalid value."""
    conversions = _build_conversions(df, types)
    return df.withColumns(
        {name: conv.or_fail(name) for name, conv in conversions.items()}
    )


def split_lines(df: DataFrame, types: Mapping[str, str]) -> Split:
    """Cast the rows whose values are all valid, and reject the rest with their original values."""
    parsed_df, conversions = _add_converted_columns(df, types)
    is_invalid = _has_conversion_error(conversions)
    columns = [quoted(name) for name in df.columns]
    valid_df = _apply_conversions(
        parsed_df.filter(~is_invalid), conversions
    ).selectExpr(*columns)
    return Split(
        valid_df,
        parsed_df.filter(is_invalid).select(
            *columns, _format_rejection_reason(conversions)
        ),
    )


def split_files(
    df: DataFrame, types: Mapping[str, str], file_col: str, line_col: str
) -> Split:
    """Cast the rows of fully valid files, and list the other files with their first invalid line."""
    conversions = _build_conversions(df, types)
    errors_df = df.filter(_has_conversion_error(conversions)).select(
        file_col, line_col, _format_rejection_reason(conversions)
    )
    rejected_files = measure(
        errors_df.groupBy(file_col).agg(
            count("*").alias("n_bad_lines"),
            F.min(line_col).alias("first_bad_line"),
            min_by("reason", line_col).alias("reason"),
        )
    )
    valid_df = lookup(
        df, rejected_files, [file_col], how="left_anti", spread_by=line_col
    )
    return Split(_apply_conversions(valid_df, conversions), rejected_files.frame)


def rejected_cells(
    df: DataFrame, types: Mapping[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per invalid cell, with `keep_cols`, `field`, `cell_text` and `reason`."""
    parsed_df, conversions = _add_converted_columns(df, types)
    cell_structs = [
        struct(
            lit(name).alias("field"),
            col(quoted(name)).cast("string").alias("cell_text"),
            conv.fault.alias("reason"),
        )
        for name, conv in conversions.items()
    ]
    invalid_df = parsed_df.filter(_has_conversion_error(conversions))
    return invalid_df.select(*keep_cols, inline(array(*cell_structs))).filter(
        col("reason").isNotNull()
    )


def _build_conversions(df: DataFrame, types: Mapping[str, str]) -> Conversions:
    return {
        name: convert(col(quoted(name)), source_type, types[name])
        for name, source_type in df.dtypes
        if name in types
    }


def _add_converted_columns(
    df: DataFrame, types: Mapping[str, str]
) -> tuple[DataFrame, Conversions]:
    """Add a column for each cast that can fail, and return conversions that read those columns.

    The columns come from a generator (`inline`) because Spark would copy the expressions of a plain
    projection into every downstream filter, parsing each value twice.
    """
    conversions = _build_conversions(df, types)
    value_cols = []
    for name, conv in _get_fallible_conversions(conversions):
        temp_col = f"_value_{len(value_cols)}"
        value_cols.append(conv.value.alias(temp_col))
        conversions[name] = conv._replace(value=col(temp_col))
    return (
        df.select("*", inline(array(struct(*value_cols)))) if value_cols else df
    ), conversions


def _apply_conversions(df: DataFrame, conversions: Conversions) -> DataFrame:
    return df.withColumns({name: conv.value for name, conv in conversions.items()})


def _get_fallible_conversions(conversions: Conversions) -> list[tuple[str, Conversion]]:
    return [(name, conv) for name, conv in conversions.items() if conv.can_fail]


def _has_conversion_error(conversions: Conversions) -> Column:
    return reduce(
        or_,
        (conv.misfit for _, conv in _get_fallible_conversions(conversions)),
        lit(False),
    )


def _format_rejection_reason(conversions: Conversions) -> Column:
    """Format all of a row's conversion errors as `field: error, field: error`."""
    errors = [
        concat(lit(f"{name}: "), conv.fault)
        for name, conv in _get_fallible_conversions(conversions)
    ]
    return concat_ws(", ", *errors).alias("reason")
