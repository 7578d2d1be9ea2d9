"""Column renaming and selection. Unlike Spark's built-in methods, these match names exactly."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame

from starmart.errors import SchemaError
from starmart.functions.text import clean_name, quoted


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact match, ignoring missing ones. Raise `SchemaError` on duplicates."""
    names = [mapping.get(name, name) for name in df.columns]
    duplicates = sorted(
        name for name, occurrences in Counter(names).items() if occurrences > 1
    )
    if duplicates:
        raise SchemaError(f"several columns would be named {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names with `clean_name`, leaving values unchanged."""
    return rename_columns(df, {name: clean_name(name) for name in df.columns})


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique by appending `_2`, `_3`, ... to case-insensitive duplicates."""
    seen = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Check that `df` has all of `columns`, or raise `SchemaError` listing the missing ones."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly `columns`, in the given order."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))
