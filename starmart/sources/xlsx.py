"""Workbook decoding that Spark cannot do natively: unzipping the file and parsing its XML.

This runs on executors and only extracts stored cell values from the first sheet. Header handling,
type casting and file validation are done in Spark, in `workbooks` and `plans.load`.
"""

import io
import math
import posixpath
import re
from collections.abc import Collection, Iterator
from datetime import date, timedelta
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

MAX_ROWS = 2**20
MAX_COLUMNS = 2**14
_BLOCK_BYTES = 2**15

# The built-in number formats that show a day, month or year (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {
    14,
    15,
    16,
    17,
    22,
    27,
    28,
    29,
    30,
    31,
    36,
    50,
    51,
    52,
    53,
    54,
    57,
    58,
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]|am/pm|general')
_CHARACTER_ESCAPE = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")

# A cell is (text, number, day, flag) with exactly one field set.
Cell = tuple[str | None, float | None, date | None, bool | None]


class FirstSheet:
    """Reader for the first worksheet, in tab order, of an `.xlsx` file.

    Strings in `null_markers` are treated as null, except in the header row (row 1).
    """

    def __init__(self, content: bytes, null_markers: Collection[str]):
        self._zip = ZipFile(io.BytesIO(content))
        self._blank_marks = {"", *null_markers}
        workbook_path = dict(self._relations("").values())["officeDocument"]
        workbook = fromstring(self._zip.read(workbook_path))
        self._ns = workbook.tag[: workbook.tag.find("}") + 1]
        relationships = self._relations(workbook_path)
        sheets = [
            relationships[value]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        ]
        self._path = [path for rel_type, path in sheets if rel_type == "worksheet"][0]
        date1904_flags = [
            props.get("date1904") for props in workbook.iterfind("{*}workbookPr")
        ]
        self._from_1904 = date1904_flags in (["1"], ["true"])
        parts = dict(relationships.values())
        strings = (
            self._children(parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [(self._runs(item), None, None, None) for item in strings]
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        self._columns: dict[str, int] = {}

    def rows(self) -> Iterator[dict[int, Cell]]:
        """Yield each row's cells keyed by column number, from row 1 to the last non-empty row."""
        row_no = last_emitted = 0
        for row in self._children(self._path, f"*/{self._ns}sheetData"):
            row_no = int(row.get("r") or row_no + 1)
            if not last_emitted < row_no <= MAX_ROWS:
                raise ValueError(f"row {row_no} is out of order or out of range")
            cells = self._cells(row, self._blank_marks if row_no > 1 else {""})
            if cells:
                yield from ({} for _ in range(last_emitted + 1, row_no))
                yield cells
                last_emitted = row_no

    def _cells(self, row: Element, null_markers: Collection[str]) -> dict[int, Cell]:
        cells = {}
        column_no = 0
        column_cache = self._columns
        value_tag = self._ns + "v"
        for element in row:
            letters = element.get("r", "").rstrip("0123456789")
            if letters not in column_cache:
                column_cache[letters] = _parse_column_number(letters)
            column_no = column_cache[letters] or column_no + 1
            if column_no > MAX_COLUMNS:
                raise ValueError(f"a row has more than {MAX_COLUMNS} columns")
            cell = self._value(element, element.findtext(value_tag))
            if cell is not None and cell[0] not in null_markers:
                cells[column_no] = cell
        return cells

    def _value(self, element: Element, stored: str | None) -> Cell | None:
        cell_type = element.get("t")
        if cell_type == "inlineStr":
            inline = element.find(self._ns + "is")
            return None if inline is None else (self._runs(inline), None, None, None)
        if not stored or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(stored)]
        if cell_type == "str":
            return _unescape(stored), None, None, None
        if cell_type == "b":
            return None, None, None, stored.strip() in ("1", "true")
        if cell_type == "d":
            return None, None, date.fromisoformat(stored.partition("T")[0]), None
        number = float(stored)
        if element.get("s", "0") in self._date_styles and (
            date_value := self._day(number)
        ):
            return None, None, date_value, None
        return None if math.isnan(number) else (None, number, None, None)

    def _day(self, serial: float) -> date | None:
        """Convert a serial to a date (None if out of range). The 1900 system counts 1900-02-29."""
        epoch = (
            date(1904, 1, 1)
            if self._from_1904
            else date(1899, 12, 30 + (0 < serial < 60))
        )
        try:
            return epoch + timedelta(days=math.floor(serial))
        except (OverflowError, ValueError):
            return None

    def _runs(self, item: Element) -> str:
        """Return the text of a plain or rich-text string, excluding phonetic guides."""
        text = item.findtext(self._ns + "t", "")
        for run in item.findall(self._ns + "r"):
            text += run.findtext(self._ns + "t", "")
        return _unescape(text)

    def _find_date_styles(self, path: str) -> set[str]:
        styles = fromstring(self._zip.read(path))
        is_date_by_id = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
            is_date_by_id[num_fmt.get("numFmtId")] = _is_date_format(
                num_fmt.get("formatCode", "")
            )
        fmt_ids = [
            style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
        ]
        return {
            str(index)
            for index, fmt_id in enumerate(fmt_ids)
            if is_date_by_id.get(fmt_id)
        }

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of `part`, keyed by id."""
        folder, name = posixpath.split(part)
        relationships = {}
        for rel in fromstring(
            self._zip.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            path = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            relationships[rel.attrib["Id"]] = (
                posixpath.basename(rel.attrib["Type"]),
                path,
            )
        return relationships

    def _children(self, path: str, parent: str) -> Iterator[Element]:
        """Yield an element's children, parsing incrementally to avoid loading the whole part."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._zip.open(path) as part:
            while block := part.read(_BLOCK_BYTES):
                parser.feed(block)
                for element in document.findall(parent):
                    # The last child may continue in the next block.
                    yield from element[:-1]
                    del element[:-1]
        parser.close()
        yield from document.findall(f"{parent}/*")


def _is_date_format(format_code: str) -> bool:
    """Check if a number format has a day, month or year. With hours or seconds, `m` is minutes."""
    letters = set(_FORMAT_LITERALS.sub("", format_code.lower()).partition(";")[0])
    return bool(letters & set("dy")) or ("m" in letters and not letters & set("hs["))


def _parse_column_number(letters: str) -> int:
    column_no = 0
    for letter in letters:
        column_no = column_no * 26 + ord(letter) - 64
    if not 0 <= column_no <= MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return column_no


def _unescape(text: str) -> str:
    return (
        _CHARACTER_ESCAPE.sub(lambda m: chr(int(m[1], 16)), text)
        if "_x" in text
        else text
    )
