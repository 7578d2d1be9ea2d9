from pathlib import Path

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
)
from tests.support import write_parquet_file


def write_corpus(
    folder: Path, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    """Write `documents`, `labels` and `benchmark`, with extra columns to test name collisions."""
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [{"doc_id": i, "text": text} for i, text in rows],
        ),
        "labels": (
            "doc_id long, quality int",
            [{"doc_id": i, "quality": q} for i, q in labels],
        ),
        "benchmark": (
            "item_id long, text string",
            [{"item_id": i, "text": t} for i, t in items],
        ),
    }
    for name, (schema, records) in tables.items():
        extra_ddl = "".join(
            f", {col} string" for col in CONFLICTING_COLUMNS if f"{col} " not in schema
        )
        write_parquet_file(folder / f"{name}.parquet", records, schema + extra_ddl)
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    labels = [
        (1, 0),
        (3, 0),
        (4, 1),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (None, 1),
        (8, None),
        (-7, 7),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, generate_text(77, 12)),
        (3, generate_text(77, 12)),
        (None, generate_text(78, 12)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), EDGE_CASE_ROWS, [*labels, (2**62, 1)], items
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), [], [], [])


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Run a test on the sample, edge-case (with large-input settings) and empty corpora."""
    if request.param == "odd_corpus":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
