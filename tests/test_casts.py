import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, struct

from starmart.errors import SchemaError
from starmart.functions.casts import (
    as_date,
    as_id,
    as_int,
    convert,
    try_plain_text,
    try_round,
)
from starmart.functions.text import clean_header, clean_name, fold_label
from starmart.schema import NULL_MARKERS, HEADER_RENAMES


def evaluate_column_function(spark, values, data_type, function) -> list:
    """Apply a column function to the values and return the results in order."""
    df = spark.createDataFrame([(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.select(function(col("cell"))).collect()]


def get_cast_results(spark, values, source_type, target_type) -> list:
    """Return each converted value, or its error code if the cast fails."""

    def cast_with_error(cell):
        conversion = convert(cell, source_type, target_type)
        return struct(conversion.value, conversion.fault)

    return [
        error or value
        for value, error in evaluate_column_function(
            spark, values, source_type, cast_with_error
        )
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_casts_string_to_int(spark, any_ansi_mode):
    expected = {
        "2.5": 3,
        "-2.5": -3,
        " 42 ": 42,
        ".5": 1,
        "7.": 7,
        "+1e2": 100,
        "0.49999999999999994": 0,
        "2147483647.4": 2**31 - 1,
        "-2147483648.4": -(2**31),
        "2147483647.5": "out_of_range",
        "1e400": "out_of_range",
        **dict.fromkeys(
            ["1,250", "35%", " ", "inf", "12d", "４", "4\n", "\t4", "."], "bad_number"
        ),
        **dict.fromkeys([None, *NULL_MARKERS]),
        " NA": "bad_number",
    }
    assert get_cast_results(spark, expected, "string", "int") == list(expected.values())


def test_casts_string_to_date(spark, any_ansi_mode):
    invalid_dates = [
        "2023-02-29",
        "13/1/2024",
        "2024-7-4",
        "2024-07-01 24:00:00",
        "2024",
        "0000-01-01",
        " ",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        " 2/9/2024 ": date(2024, 2, 9),
        "2024-07-01T23:59:59": date(2024, 7, 1),
        "2024-07-01 00:00:00": date(2024, 7, 1),
        "N/A": None,
        **dict.fromkeys(invalid_dates, "bad_date"),
    }
    assert get_cast_results(spark, expected, "string", "date") == list(
        expected.values()
    )


def test_casts_double_to_int(spark, any_ansi_mode):
    numbers = [3.5, -0.5, math.nan, None, math.inf, -2147483648.5]
    expected = [4, -1, None, None, "out_of_range", "out_of_range"]
    assert get_cast_results(spark, numbers, "double", "int") == expected


def test_rounding_distinguishes_ties_from_adjacent_floats(spark):
    ties = [
        sign * (integer + 0.5)
        for sign in (1, -1)
        for integer in (0, 1, 2, 2**20, 2**31 - 2)
    ]
    numbers = [
        n
        for tie in ties
        for n in (math.nextafter(tie, 0), tie, math.nextafter(tie, 2 * tie))
    ]
    expected = [
        int(Decimal(number).to_integral_value(ROUND_HALF_UP)) for number in numbers
    ]
    assert evaluate_column_function(spark, numbers, "double", try_round) == expected


def test_casts_timestamp_to_date_without_timezone_shift(spark):
    timestamps = [datetime(2024, 12, 31, 23, 59, 59), datetime(2024, 1, 1)]
    expected = [date(2024, 12, 31), date(2024, 1, 1)]
    assert get_cast_results(spark, timestamps, "timestamp_ntz", "date") == expected


def test_unsupported_cast_raises_schema_error(spark):
    with pytest.raises(SchemaError):
        convert(col("cell"), "boolean", "int")


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.floats(-3e9, 3e9) | st.integers(-99, 99).map(lambda n: n / 2), min_size=200
    )
)
def test_rounding_matches_decimal_arithmetic(spark, numbers):
    rounded = [
        int(Decimal(number).to_integral_value(ROUND_HALF_UP)) for number in numbers
    ]
    expected = [value if -(2**31) <= value < 2**31 else None for value in rounded]
    assert evaluate_column_function(spark, numbers, "double", try_round) == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=200))
def test_plain_text_round_trips_to_same_number(spark, numbers):
    formatted = evaluate_column_function(spark, numbers, "double", try_plain_text)
    assert [float(text) for text in formatted] == numbers
    assert not any("e" in text.lower() or text.endswith(".0") for text in formatted)


def test_plain_text_uses_shortest_representation(spark):
    numbers = [
        10000001.0,
        20400008.5,
        7000020400008.0,
        1e-7,
        -0.0,
        2e23,
        2.82879384806159e17,
    ]
    expected = [
        "10000001",
        "20400008.5",
        "7000020400008",
        "0.0000001",
        "0",
        "2" + "0" * 23,
    ]
    assert evaluate_column_function(spark, numbers, "double", try_plain_text) == [
        *expected,
        "282879384806159000",
    ]


def test_strict_casts_convert_valid_values(spark):
    assert evaluate_column_function(spark, [252.5, math.nan], "double", as_int) == [
        253,
        None,
    ]
    assert evaluate_column_function(spark, [1e7, None], "double", as_id) == [
        "10000000",
        None,
    ]
    assert evaluate_column_function(spark, ["007"], "string", as_id) == ["007"]
    assert evaluate_column_function(
        spark, [datetime(2021, 3, 4, 23)], "timestamp_ntz", as_date
    ) == [date(2021, 3, 4)]
    parsed_dates = evaluate_column_function(
        spark, ["4.3.2021", None], "string", lambda c: as_date(c, ["d.M.yyyy"])
    )
    assert parsed_dates == [date(2021, 3, 4), None]


@pytest.mark.parametrize(
    ("value", "kind", "function"),
    [(3e9, "double", as_int), ("nope", "string", as_date), (math.inf, "double", as_id)],
)
def test_strict_casts_raise_on_invalid_values(spark, value, kind, function):
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        evaluate_column_function(spark, [value], kind, function)


def test_clean_header_matches_clean_name(spark):
    headers = [
        "Retailer ID",
        " Promo  Code\t",
        "\u00a0ÉTAT\u2003",
        "İl",
        "ΟΔΟΣ",
        "OPERATING PROFT",
    ]
    cleaned = evaluate_column_function(
        spark, headers, "string", lambda cell: clean_header(cell, HEADER_RENAMES)
    )
    assert cleaned == [clean_name(header) for header in headers]
    assert cleaned[:3] == ["retailer_id", "promo__code", "état"]
    assert cleaned[-1] == "operating_proft"
    assert [clean_name(name) for name in cleaned] == cleaned


def test_fold_label_normalizes_case_whitespace_and_unicode(spark):
    labels = ["Côte d'Or", " CO\u0302TE\u00a0\td'or\n", "Cote d'Or", None]
    expected = ["côte d'or", "côte d'or", "cote d'or", None]
    assert evaluate_column_function(spark, labels, "string", fold_label) == expected
