from collections import defaultdict
from hashlib import sha256

from starmart.equivalents import read_equivalent_sql
from starmart.llm import queries
from starmart.llm.line_dedup import dedup_lines, drop_shared_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    make_docs_df,
    null_last,
    read_sample_rows,
)
from tests.support import assert_same_rows, connect_duckdb, sort_rows, rows


def brute_force_line_dedup(docs: list[tuple]) -> list[tuple]:
    """Return (doc_id, line count, dropped line count, deduplicated text) for each row."""
    doc_ids_by_line = defaultdict(set)

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    result = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or min(doc_ids_by_line[normalize(x)], key=null_last) == doc_id
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


def test_query_matches_brute_force(spark, corpus_dir):
    deduped_rows = brute_force_line_dedup(read_sample_rows(corpus_dir))
    expected = [
        (*fields, sha256(text.encode()).hexdigest()) for *fields, text in deduped_rows
    ]
    assert rows(queries.line_dedup(spark, corpus_dir)) == sort_rows(expected)


def test_query_matches_equivalent_sql(spark, data_dir):
    sql = read_equivalent_sql(queries.line_dedup)
    assert_same_rows(queries.line_dedup(spark, data_dir), connect_duckdb(data_dir), sql)


def test_ignores_only_ascii_case_and_surrounding_ascii_whitespace(spark):
    first_text = "ten chars!\nnine char\nÉcole du soir\nten chars!"
    second_text = (
        "\tTEN CHARS!\r\nnine char\nécole du soir\n ten chars!\nten  chars!\nten chars!"
    )
    assert rows(
        dedup_lines(
            make_docs_df(spark, [(2, second_text), (1, first_text), (3, "Ten chars!")])
        )
    ) == [
        (1, first_text, 4, 0),
        (2, "nine char\nécole du soir\n ten chars!\nten  chars!", 6, 2),
        (3, "", 1, 1),
    ]


def test_min_documents_counts_distinct_doc_ids(spark):
    docs = [
        (1, "twice\ntwice\nthrice"),
        (2, "twice\nthrice"),
        (2, "twice\nthrice"),
        (3, "thrice"),
    ]
    deduped_df = dedup_lines(make_docs_df(spark, docs), min_chars=1, min_documents=3)
    assert rows(deduped_df, "doc_id", "text") == [
        docs[0],
        (2, "twice"),
        (2, "twice"),
        (3, ""),
    ]


def test_drop_shared_lines_preserves_other_columns(spark):
    docs_df = make_docs_df(
        spark, [(1, "a shared line"), (2, "own\na shared line")], clashing=True
    )
    deduped_df = drop_shared_lines(docs_df)
    extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df) == [
        (1, "a shared line", *extra_values),
        (2, "own", *extra_values),
    ]
