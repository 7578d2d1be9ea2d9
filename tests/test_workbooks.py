"""Tests for workbook parsing. All files, including the corrupt ones, are synthetic."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from starmart.errors import MissingInputError
from starmart.schema import CLEAN_FIELDS
from starmart.sources import workbooks
from starmart.sources.queries import normalize_headers, workbook_schema_inference
from tests import plain_workbooks as plain
from tests.support import sort_rows, write_files, rows
from tests.workbook_builder import RawXmlCell, build_corrupt_lzma_zip, build_workbook

CELL_VALUE_EXPR = "coalesce(text_value, string(number_value), string(date_value))"


def create_files_df(spark, *contents: bytes):
    return spark.createDataFrame(
        list(enumerate(contents)), "file_id int, content binary"
    )


def read_cell_values(spark, content: bytes) -> list[tuple]:
    cells = workbooks.scan_cells(create_files_df(spark, content))
    return rows(cells.selectExpr("sheet_row", "column_no", "kind", CELL_VALUE_EXPR))


@pytest.mark.parametrize(
    "form", [{}, {"inline": True}, {"from_1904": True}, {"addresses": False}], ids=str
)
def test_sheet_storage_variants_parse_to_same_cells(spark, form):
    content = build_workbook(
        [["a", "b", "c", "d"], [" x <&>\n", 2.5, date(2024, 2, 29), False]], **form
    )
    assert read_cell_values(spark, content) == [
        (2, 1, "text", " x <&>\n"),
        (2, 2, "number", "2.5"),
        (2, 3, "date", "2024-02-29"),
        (2, 4, "boolean", "false"),
    ]


def test_parses_formulas_and_rich_text_and_skips_errors_and_blanks(spark):
    rich_text = '<is><r><t>Tr</t></r><r><t>ail_x000D_</t></r><rPh sb="0" eb="1"><t>x</t></rPh></is>'
    column = [
        RawXmlCell("", "<f>1+1</f><v>2</v>"),
        RawXmlCell('t="str"', "<f>A1</f><v>a</v>"),
        RawXmlCell('t="inlineStr"', rich_text),
        RawXmlCell('t="d"', "<v>2024-03-01T10:00:00</v>"),
        *(
            RawXmlCell('t="e"', "<v>#DIV/0!</v>"),
            RawXmlCell('s="1"'),
            RawXmlCell("", "<f>1</f>"),
            "",
            "N/A",
            None,
        ),
        "N/A ",
    ]
    assert read_cell_values(
        spark, build_workbook([["a"], *([cell] for cell in column)])
    ) == [
        (2, 1, "number", "2.0"),
        (3, 1, "text", "a"),
        (4, 1, "text", "Trail\r"),
        (5, 1, "date", "2024-03-01"),
        (12, 1, "text", "N/A "),
    ]


def test_only_date_formatted_numbers_are_parsed_as_dates(spark):
    date_formats = ["yyyy-mm-dd hh:mm", "[$-409]mmm", "D.M."]
    other_formats = [
        '0 "days"',
        "[Red]0.0",
        "h:mm:ss",
        "[mm]",
        "0\\d",
        "General",
        "0.0E+00",
    ]
    cells = [RawXmlCell(f's="{style}"', "<v>45000.75</v>") for style in range(2, 12)]
    actual = read_cell_values(
        spark, build_workbook([["a"], cells], formats=date_formats + other_formats)
    )
    assert [value for *_, value in actual] == ["2023-03-15"] * 3 + ["45000.75"] * 7


def test_large_sheet_preserves_cell_positions(spark):
    data_rows = [[number, *[None] * 26, f"text {number}"] for number in range(2, 3000)]
    cells = workbooks.scan_cells(
        create_files_df(spark, build_workbook([["n"], *data_rows]))
    )
    matches_row = (
        "if(column_no = 1, number_value = sheet_row, text_value = 'text ' || sheet_row)"
    )
    counts = cells.filter(matches_row).groupBy("column_no", "header").count()
    assert rows(counts) == [(1, "n", 2998), (28, None, 2998)]


def test_chunk_size_is_bounded_for_sparse_sheets(spark):
    last_column = 2**14 - 1
    sheet = [["a"], *({number: number, last_column: "x"} for number in range(10_000))]
    files = create_files_df(spark, build_workbook(sheet), build_workbook(sheet, cut=30))
    max_chunk_size = (
        workbooks.decode_sheets(files).selectExpr("max(size(flatten(rows)))").first()[0]
    )
    assert max_chunk_size <= workbooks.CELLS_PER_CHUNK
    cells = workbooks.scan_cells(files).filter(
        f"column_no = nvl(number_value, {last_column}) + 1"
    )
    assert rows(cells.groupBy("file_id").count()) == [(0, 20_000)]


def test_corrupt_file_yields_no_cells_even_if_partially_readable(spark):
    sheet = [["a"], *([number] for number in range(3000))]
    valid_xlsx = build_workbook(sheet)
    corrupt_files = [
        b"",
        b"a,b\n1,2\n",
        valid_xlsx[:-40],
        build_workbook(sheet, cut=30),
        build_corrupt_lzma_zip(),
    ]
    cells = workbooks.scan_cells(create_files_df(spark, valid_xlsx, *corrupt_files))
    assert rows(cells.groupBy("file_id").count()) == [(0, 3000)]


def test_read_workbooks_accepts_file_directory_or_glob(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a é.xlsx": build_workbook([["n"], [1]]),
            "sub/b.xlsx": build_workbook([["n"], [2]]),
        },
    )

    def read_numbers(path) -> list[tuple]:
        return rows(workbooks.read_workbooks(spark, str(path), {"n": "int"}), "n")

    assert read_numbers(tmp_path) == [(1,), (2,)]
    assert (
        read_numbers(tmp_path / "a é.xlsx")
        == read_numbers(tmp_path / "*.xlsx")
        == [(1,)]
    )
    with pytest.raises(MissingInputError):
        read_numbers(tmp_path / "absent.xlsx")


def test_tabulate_merges_workbooks_with_schema_drift(spark):
    day = date(2024, 5, 6)
    first_xlsx = build_workbook([["n", "x", "mixed"], [1, 2, 7.0]])
    files = create_files_df(
        spark,
        first_xlsx,
        build_workbook([["mixed", "Day.1", "x", "n"], ["a", day, 0.5, 3]]),
    )
    df = workbooks.tabulate(files).drop("file_id", "sheet_row")
    assert dict(df.dtypes) == {
        "Day.1": "date",
        "mixed": "string",
        "n": "bigint",
        "x": "double",
    }
    assert rows(df) == [(day, "a", 3, 0.5), (None, "7", 1, 2.0)]
    with pytest.raises(SparkRuntimeException, match="mixed does not fit"):
        workbooks.tabulate(files, {"mixed": "int"}).collect()


def test_case_insensitive_header_collisions_get_suffixes(spark):
    files = create_files_df(
        spark, build_workbook([["City", "CITY", "File_ID"], ["a", "b", "c"]])
    )
    assert rows(workbooks.tabulate(files), "CITY", "City_2", "File_ID_2") == [
        ("b", "a", "c")
    ]


def test_archive_cells_match_reference_parser(spark, archive_dir):
    expected = []
    for file_id, sheet in plain.readable(archive_dir).items():
        for (row, column), value in sheet.cells.items():
            kind = plain.kind_of(value)
            typed_values = (
                {"text": value, "boolean": str(value).lower()}.get(kind),
                None,
                None,
            )
            typed_values = {
                "number": (None, value, None),
                "date": (None, None, value),
            }.get(kind, typed_values)
            expected.append(
                (file_id, row, column, sheet.headers.get(column), kind, *typed_values)
            )
    actual = workbooks.scan_cells(workbooks.read_archived_files(spark, archive_dir))
    assert rows(actual) == sort_rows(expected)


def test_archive_headers_match_reference_parser(spark, archive_dir):
    expected = [
        (
            file_id,
            column,
            sheet.headers[column],
            name,
            name in CLEAN_FIELDS,
            name_counts[name] > 1,
        )
        for file_id, sheet in plain.readable(archive_dir).items()
        for name_counts in [Counter(sheet.names.values())]
        for column, name in sheet.names.items()
    ]
    assert rows(normalize_headers(spark, archive_dir)) == sort_rows(expected)


def test_inferred_archive_schema_matches_reference_parser(spark, archive_dir):
    sheets = plain.readable(archive_dir).values()
    expected = []
    for header, n_files in Counter(
        h for s in sheets for h in set(s.headers.values())
    ).items():
        values = [
            v
            for s in sheets
            for (_, n), v in s.cells.items()
            if s.headers.get(n) == header
        ]
        kind_counts = Counter(map(plain.kind_of, values))
        dtype = next(iter(kind_counts)) if len(kind_counts) == 1 else "text"
        if dtype == "number":
            dtype = (
                "bigint"
                if all(v.is_integer() and abs(v) < 2**63 for v in values)
                else "double"
            )
        counts = (kind_counts[kind] for kind in ("text", "number", "date", "boolean"))
        expected.append((header, n_files, *counts, dtype.replace("text", "string")))
    assert rows(workbook_schema_inference(spark, archive_dir)) == sort_rows(expected)
