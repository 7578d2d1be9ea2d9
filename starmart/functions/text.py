"""Normalize headers and labels."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    pandas_udf,
    regexp_replace,
    translate,
    trim,
    when,
)

# Matches what `str.strip` removes, so that `clean_header` and `clean_name` give the same result.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_OUTER_WHITESPACE = rf"\A{_WHITESPACE}+|{_WHITESPACE}+\z"
_SPACING = r"[ \t\n\r ]+"


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def clean_name(header: str) -> str:
    """Trim and lowercase a header, and replace each space with an underscore."""
    return "_".join(header.lower().strip().split(" "))


def clean_header(header: Column, replacements: Mapping[str, str]) -> Column:
    """Normalize a column of headers like `clean_name`, after applying exact-match `replacements`."""
    cleaned = translate(lower(regexp_replace(header, _OUTER_WHITESPACE, "")), " ", "_")
    for original, replacement in replacements.items():
        cleaned = when(header == original, clean_name(replacement)).otherwise(cleaned)
    return cleaned


def fold_label(label: Column) -> Column:
    """Normalize a label's case, whitespace and Unicode composition (NFC).

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Apply this to distinct
    labels rather than to every sales row.
    """

    @pandas_udf("string")
    def normalize_nfc(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFC")

    return trim(regexp_replace(lower(normalize_nfc(label)), _SPACING, " "))
