"""Build `.xlsx` workbooks for tests. All workbook data is synthetic."""

import io
import zipfile
from dataclasses import dataclass
from datetime import date
from xml.sax.saxutils import escape, quoteattr

from tests.support import DEFAULT_SALE

HEADERS = [
    "Retailer",
    "Retailer ID",
    "Invoice Date",
    "Region",
    "State",
    "City",
    "Product",
    "Price per Unit",
    "Units Sold",
    "Total Sales",
    "Operating Proft",
    "Operating Margin",
    "Sales Method",
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


@dataclass(frozen=True)
class RawXmlCell:
    """A worksheet cell defined by its raw attributes and inner XML."""

    attributes: str
    body: str = ""


def make_sale_row(**overrides) -> list:
    """Return the default sale, with overrides applied, as cell values in `HEADERS` order."""
    return list({**DEFAULT_SALE, **overrides}.values())


def build_workbook(
    rows, *, inline=False, from_1904=False, formats=(), addresses=True, cut=0
) -> bytes:
    """Build a workbook with `rows` in its first sheet and notes in its second.

    The notes sheet is stored before the data sheet in the archive.
    Each row is a list of cells or a mapping from column index to cell.
    Style 1 is a built-in date format, and `formats` are assigned style indices starting at 2.
    `cut` is the number of characters to truncate from the end of the data sheet's XML.
    """
    shared_strings: dict[str, int] = {}

    def to_xml_cell(value) -> RawXmlCell:
        if isinstance(value, RawXmlCell):
            return value
        if isinstance(value, bool):
            return RawXmlCell('t="b"', f"<v>{int(value)}</v>")
        if isinstance(value, date):
            epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30)
            return RawXmlCell('s="1"', f"<v>{(value - epoch).days}</v>")
        if not isinstance(value, str):
            return RawXmlCell("", f"<v>{value!r}</v>")
        if inline:
            return RawXmlCell('t="inlineStr"', f"<is><t>{escape(value)}</t></is>")
        return RawXmlCell(
            't="s"', f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>"
        )

    sheet_xml = ""
    for row_number, row in enumerate(rows, 1):
        cells_xml = ""
        for column_index, value in (
            row.items() if isinstance(row, dict) else enumerate(row)
        ):
            if value is not None:
                address = (
                    f'r="{_letters(column_index)}{row_number}"' if addresses else ""
                )
                cells_xml += "<c {} {}>{}</c>".format(
                    address, *vars(to_xml_cell(value)).values()
                )
        if cells_xml:
            sheet_xml += (
                f'<row r="{row_number}">{cells_xml}</row>'
                if addresses
                else f"<row>{cells_xml}</row>"
            )
    sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_xml}</sheetData></worksheet>'
    notes_xml = (
        '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2"><v>2</v></c></row>'
    )
    format_codes = dict(enumerate(formats, 164))
    formats_xml = "".join(
        f'<numFmt numFmtId="{fmt_id}" formatCode={quoteattr(format_codes[fmt_id])}/>'
        for fmt_id in format_codes
    )
    styles_xml = "".join(
        f'<xf numFmtId="{fmt_id}"/>' for fmt_id in (0, 14, *format_codes)
    )
    strings_xml = "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    parts = {
        "_rels/.rels": _relations(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": _relations(
            worksheet_notes="worksheets/sheet1.xml",
            worksheet_sales="/xl/worksheets/sheet2.xml",
            styles="styles.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}">'
            f'<workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Sales" sheetId="2" r:id="worksheet_sales"/>'
            '<sheet name="Notes" sheetId="1" r:id="worksheet_notes"/></sheets></workbook>'
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts>'
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{notes_xml}</sheetData></worksheet>'
        ),
        "xl/worksheets/sheet2.xml": sheet_xml[: len(sheet_xml) - cut],
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_corrupt_lzma_zip() -> bytes:
    """Build a ZIP archive whose first entry cannot be decompressed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("_rels/.rels", _relations(officeDocument="xl/workbook.xml"))
    return buffer.getvalue()[:50] + b"\xff" * 30 + buffer.getvalue()[80:]


def _letters(column_index: int) -> str:
    return (
        ""
        if column_index < 0
        else _letters(column_index // 26 - 1) + chr(65 + column_index % 26)
    )


def _relations(**targets: str) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_OFFICE_RELS_NS}/{rel_id.partition("_")[0]}" Target="{target}"/>'
        for rel_id, target in targets.items()
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships_xml}</Relationships>'
    )
