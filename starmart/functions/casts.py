"""Cast sheet values to their declared types.

The `try_` functions return null for an invalid value, `convert` also reports the reason, and the
`as_` functions fail the job. None of them depends on the session's ANSI mode.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    concat,
    expr,
    get,
    isnan,
    lit,
    nanvl,
    printf,
    raise_error,
    regexp_replace,
    signum,
    transform,
    try_to_date,
    typeof,
    when,
)

from starmart.errors import SchemaError
from starmart.schema import NULL_MARKERS

_NULL_MARKERS_SQL = "array('" + "', '".join(NULL_MARKERS) + "')"
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_YEAR = r"(?!0000)[0-9]{4}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_DATE = rf"\A *+{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{_TIME})? *+\z"
_MONTH_FIRST_DATE = rf"\A *+([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR}) *+\z"

# Doubles represent every integer below this limit exactly, and no fractions at or above it.
_EXACT_INTEGER_LIMIT = 2.0**53
_DECIMAL_LIMIT = 1e38
# Adding the largest double below 0.5 and truncating rounds every double correctly,
# without the decimal arithmetic that makes Spark's `round` slow.
_NEARLY_HALF = 0.49999999999999994
# Every double round-trips with 15, 16 or 17 significant digits.
_SCIENTIFIC_FORMATS = "array('%.14e', '%.15e', '%.16e')"
# Enough decimal places for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGRAL_TYPES, "float", "double", "decimal")


class Conversion(NamedTuple):
    """A cast result. If `value` is null but the input is present (`filled`), `reason` says why."""

    value: Column
    filled: Column
    reason: Column
    can_fail: bool = True

    @classmethod
    def certain(cls, value: Column) -> "Conversion":
        """Create a conversion that cannot fail."""
        return cls(value, lit(False), lit(""), can_fail=False)

    @property
    def misfit(self) -> Column:
        """Whether the input is present but failed to convert."""
        return self.value.isNull() & self.filled

    @property
    def fault(self) -> Column:
        """The error code if the conversion failed, otherwise null."""
        return when(self.misfit, self.reason)

    def or_fail(self, field_label: str) -> Column:
        """Return the value, failing the task on invalid input with an error naming `field_label`."""
        message = concat(lit(f"{field_label} does not fit its type: "), self.reason)
        return coalesce(self.value, when(self.filled, raise_error(message)))


def try_parse_number(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation as a double. It may overflow to infinity."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def try_parse_date(text: Column) -> Column:
    """Parse a valid date from `yyyy-MM-dd`, with an optional time, or from `M/d/yyyy`."""
    reordered = regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2")
    iso = when(text.rlike(_ISO_DATE), text).when(
        text.rlike(_MONTH_FIRST_DATE), reordered
    )
    return iso.try_cast("date")


def try_finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def try_round(number: Column) -> Column:
    """Round a double half away from zero, returning null unless the result fits a 32-bit int."""
    return nanvl(number + signum(number) * _NEARLY_HALF, lit(None)).try_cast("int")


def try_plain_text(number: Column) -> Column:
    """Format a finite double as its shortest decimal string, with no exponent or trailing `.0`."""
    magnitude = F.abs(number)
    return (
        when(magnitude < _EXACT_INTEGER_LIMIT, _format_regular_number(number))
        .when(magnitude < _DECIMAL_LIMIT, _format_large_number(number))
        .when(magnitude < float("inf"), _format_plain_decimal(number))
    )


def _format_regular_number(number: Column) -> Column:
    integer = number.cast("bigint")
    return when(integer == number, integer.cast("string")).otherwise(
        _format_plain_decimal(number)
    )


def _format_large_number(number: Column) -> Column:
    """Format with the fewest digits that round-trip. Java 17 prints too many in this range."""
    candidates = transform(expr(_SCIENTIFIC_FORMATS), lambda fmt: printf(fmt, number))
    shortest = get(F.filter(candidates, lambda text: text.cast("double") == number), 0)
    return shortest.cast("decimal(38, 0)").cast("string")


def _format_plain_decimal(number: Column) -> Column:
    return call_function("format_number", number, lit(_PLAIN_DECIMAL_FORMAT))


# Converters for numeric input, keyed by target type.
NUMERIC_CONVERTERS = {"int": try_round, "double": try_finite, "string": try_plain_text}


def try_parse(text: Column, target_type: str) -> Column:
    """Parse text as a `string`, `date`, `int` or `double`. Assumes it is not a null marker."""
    if target_type == "string":
        return text
    return (
        try_parse_date(text)
        if target_type == "date"
        else NUMERIC_CONVERTERS[target_type](try_parse_number(text))
    )


def convert(cell: Column, source_type: str, target_type: str) -> Conversion:
    """Convert a cell of Spark type `source_type` to `string`, `date`, `int`, `bigint` or `double`.

    Null, NaN and null markers become null and are not errors. The error codes are `bad_date`,
    `bad_number` and `out_of_range`.
    """
    source_type = source_type.partition("(")[0]
    if source_type == "string" and target_type in ("date", *NUMERIC_CONVERTERS):
        return _convert_from_string(cell, target_type)
    if _is_safe_cast(source_type, target_type):
        return Conversion.certain(cell.cast(target_type))
    if source_type in _NUMERIC_TYPES and target_type in NUMERIC_CONVERTERS:
        number = cell.cast("double")
        is_present = number.isNotNull() & ~isnan(number)
        return Conversion(
            NUMERIC_CONVERTERS[target_type](number), is_present, lit("out_of_range")
        )
    raise SchemaError(f"no conversion from {source_type} to {target_type}")


def _is_safe_cast(source_type: str, target_type: str) -> bool:
    return (
        source_type == "void"
        or source_type == target_type == "int"
        or (source_type in _INTEGRAL_TYPES and target_type in ("bigint", "string"))
        or (
            source_type in ("date", "timestamp", "timestamp_ntz")
            and target_type == "date"
        )
    )


def _convert_from_string(text: Column, target_type: str) -> Conversion:
    is_present = text.isNotNull() & ~array_contains(expr(_NULL_MARKERS_SQL), text)
    if target_type == "string":
        return Conversion.certain(when(is_present, text))
    if target_type == "date":
        reason = lit("bad_date")
    else:
        reason = when(text.rlike(_NUMBER), "out_of_range").otherwise("bad_number")
    return Conversion(try_parse(text, target_type), is_present, reason)


def as_date(cell: Column, formats: Sequence[str] = ()) -> Column:
    """Cast a date, timestamp or string to a date.

    `formats` lists additional patterns to try. Unparseable strings fail the job.
    """
    text = cell.cast("string")
    parsed = convert(text, "string", "date")
    from_text = coalesce(parsed.value, *(try_to_date(text, fmt) for fmt in formats))
    date_col = when(typeof(cell) == "string", from_text).otherwise(
        cell.try_cast("date")
    )
    return parsed._replace(value=date_col).or_fail("a date")


def as_int(number: Column) -> Column:
    """Round a number half away from zero. NaN becomes null; 32-bit overflow fails the job."""
    return convert(number, "double", "int").or_fail("an amount")


def as_id(cell: Column) -> Column:
    """Cast an identifier to a string, formatting floats with no exponent or trailing `.0`."""
    formatted = convert(cell, "double", "string").or_fail("an id")
    return when(typeof(cell).isin("float", "double"), formatted).otherwise(
        cell.cast("string")
    )
