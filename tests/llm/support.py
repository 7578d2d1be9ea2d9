"""Test data and pure-Python helpers shared by the corpus operator tests."""

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key salt hash count lines lost position key score verdict label fingerprint "
    "first copy leader kind span start end ids chunk shard training item_id digest"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ba co de el fi go ha in jo ka lu me no or pa qui re so tu ul ve wo ya zi".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [12, 1, 1])[0] for word in words)


LONG_TEXT = "\n".join(generate_text(line, 12) for line in range(12_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "A line that repeats itself\nA line that repeats itself\n"),
    (5, "A line that repeats itself\nA line that repeats itself\n"),
    (6, "the first text of this id\na LINE that repeats itself "),
    (6, "another text with the same id"),
    (None, "a text without any id\nanother text with the same id"),
    (None, None),
    (-7, "ÉCOLE Straße İ ΟΔΟΣ 日本語 😀 é \x00\x01\x1c  <|endoftext|> it's  42"),
    (2**62, LONG_TEXT),
    (8, "x" * 50_000),
]


def make_docs_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs. `clashing` adds `CONFLICTING_COLUMNS`."""
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS if clashing else [], "extra")
    schema = ", ".join(
        ["doc_id long, text string", *(f"{name} string" for name in extra_cols)]
    )
    return frame(
        spark, [{"doc_id": i, "text": text, **extra_cols} for i, text in rows], schema
    )


def read_table_rows(data_dir: str | Path, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def read_sample_rows(data_dir: str | Path) -> list[tuple]:
    return read_table_rows(data_dir, "documents", "doc_id", "text")


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def null_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
