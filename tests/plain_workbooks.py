"""A slow, simple reference workbook parser that shares no code with the library's decoder.

It supports the formats used in the sample workbooks and gives expected results for the Spark jobs.
"""

import io
import math
import re
import zipfile
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import minidom

import pyarrow.parquet as pq

from starmart.schema import NULL_MARKERS, CLEAN_TYPES


@dataclass(frozen=True)
class Sheet:
    """A parsed worksheet, with headers keyed by column and data cells by (row, column)."""

    headers: dict[int, str]
    cells: dict[tuple[int, int], str | float | date | bool]

    @property
    def names(self) -> dict[int, str]:
        header_renames = {"Operating Proft": "operating_profit"}
        return {
            column: header_renames.get(header, header).strip().lower().replace(" ", "_")
            for column, header in self.headers.items()
        }

    @property
    def n_rows(self) -> int:
        return max((row for row, _ in self.cells), default=1) - 1

    def sales(self) -> dict[int, tuple]:
        """Return typed sales keyed by row number. Raises `ValueError` if a cell cannot be cast."""
        columns = {name: column for column, name in self.names.items()}
        return {
            row: tuple(
                _cast_value(self.cells.get((row, columns.get(name))), data_type)
                for name, data_type in CLEAN_TYPES.items()
            )
            for row in range(2, self.n_rows + 2)
        }


@cache
def archive(data_dir: str) -> dict[int, bytes]:
    """Return the bytes of every workbook in the archive table, in ascending `file_id` order."""
    files = pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    return dict(sorted((file["file_id"], file["file_bytes"]) for file in files))


@cache
def readable(data_dir: str) -> dict[int, Sheet]:
    sheets = {file_id: _read(content) for file_id, content in archive(data_dir).items()}
    return {file_id: sheet for file_id, sheet in sheets.items() if sheet}


def read_loadable_sheets(data_dir: str) -> dict[int, Sheet]:
    accepted = "ok", "missing_columns"
    return {
        file_id: sheet
        for file_id, sheet in readable(data_dir).items()
        if get_sheet_status(sheet) in accepted
    }


def get_sheet_status(sheet: Sheet | None) -> str:
    if sheet is None:
        return "unreadable"
    if len(set(sheet.names.values())) < len(sheet.names):
        return "header_clash"
    try:
        sheet.sales()
    except ValueError:
        return "bad_value"
    if set(CLEAN_TYPES) - set(sheet.names.values()):
        return "missing_columns"
    return "ok" if sheet.cells else "no_rows"


def kind_of(value) -> str:
    return {str: "text", float: "number", date: "date", bool: "boolean"}[type(value)]


def _cast_value(value, data_type: str):
    if value is None:
        return None
    if isinstance(value, str) and data_type != "string":
        value = _parse_text(value.strip(" "), data_type)
    if type(value) is {"string": str, "date": date}.get(data_type):
        return value
    if type(value) is not float or data_type == "date" or math.isinf(value):
        raise ValueError(value)
    if data_type == "string":
        return format(Decimal(repr(value)).normalize(), "f")
    if data_type == "int":
        value = int(Decimal(value).to_integral_value(ROUND_HALF_UP))
        if not -(2**31) <= value < 2**31:
            raise ValueError(value)
    return value


def _parse_text(text: str, data_type: str):
    if data_type != "date" and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ):
        return float(text)
    if data_type == "date" and re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", text, re.ASCII
    ):
        return datetime.fromisoformat(text).date()
    if data_type == "date" and re.fullmatch(r"\d\d?/\d\d?/\d{4}", text, re.ASCII):
        return datetime.strptime(text, "%m/%d/%Y").date()
    raise ValueError(text)


def _read(content: bytes) -> Sheet | None:
    try:
        package = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(package.read(name))
            for name in package.namelist()
            if name.startswith("xl/")
        }
        workbook = parts["xl/workbook.xml"]
    except (zipfile.BadZipFile, KeyError):
        return None
    relationships = _find_elements(parts["xl/_rels/workbook.xml.rels"], "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    target = targets[_find_elements(workbook, "sheet")[0].getAttribute("r:id")]
    shared_strings = [
        _text(item) for item in _find_elements(parts.get("xl/sharedStrings.xml"), "si")
    ]
    date_styles = _date_styles(parts.get("xl/styles.xml"))
    uses_1904_epoch = any(
        s.getAttribute("date1904") in ("1", "true")
        for s in _find_elements(workbook, "workbookPr")
    )
    epoch = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)

    headers, cells = {}, {}
    for cell in _find_elements(parts["xl/" + target.removeprefix("/xl/")], "c"):
        column_letter, row = re.fullmatch(
            r"([A-Z])(\d+)", cell.getAttribute("r")
        ).groups()
        cell_type = cell.getAttribute("t")
        value = _text(cell, "v")
        if cell_type == "inlineStr":
            value = _text(cell)
        elif cell_type == "e" or not value:
            continue
        elif cell_type == "s":
            value = shared_strings[int(value)]
        elif cell_type == "b":
            value = value == "1"
        elif cell_type != "str":
            is_date = int(cell.getAttribute("s") or 0) in date_styles
            value = (
                epoch + timedelta(days=math.floor(float(value)))
                if is_date
                else float(value)
            )
        if row == "1" and value != "":
            headers[ord(column_letter) - 64] = value
        elif value not in NULL_MARKERS:
            cells[int(row), ord(column_letter) - 64] = value
    return Sheet(headers, cells)


def _date_styles(styles) -> set[int]:
    date_format_ids = {"14", "15", "16", "17", "22"} | {
        custom_format.getAttribute("numFmtId")
        for custom_format in _find_elements(styles, "numFmt")
        if re.search(
            "[dy]",
            re.sub(r'".*?"|\[.*?\]|\\.', "", custom_format.getAttribute("formatCode")),
        )
    }
    cell_formats = [
        fmt
        for group in _find_elements(styles, "cellXfs")
        for fmt in _find_elements(group, "xf")
    ]
    return {
        index
        for index, fmt in enumerate(cell_formats)
        if fmt.getAttribute("numFmtId") in date_format_ids
    }


def _find_elements(node, tag: str) -> list:
    return node.getElementsByTagNameNS("*", tag) if node else []


def _text(node, tag: str = "t") -> str:
    visible_elements = (
        element
        for element in _find_elements(node, tag)
        if element.parentNode.localName != "rPh"
    )
    return "".join(
        child.data for element in visible_elements for child in element.childNodes
    )
