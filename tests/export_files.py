"""Helpers for building small CSV files and Excel workbooks with synthetic test data."""

import io
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

from starmart.sources.tables import EXPORT_HEADER

HEADER = ",".join(EXPORT_HEADER)
RECORD = "1001,A1,MUG,1,1/5/2024 10:00,2.50,100,France"

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Cell styles: 0 general, 1 built-in date, 2 custom date, 3 custom number.
_STYLES_XML = f"""<styleSheet {_SPREADSHEET_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/><numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/>
</numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def build_csv(*records: str, header: str = HEADER) -> bytes:
    return "\n".join([header, *records]).encode("latin-1")


def build_text_cells_xml(texts) -> str:
    return "".join(
        f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in texts
    )


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    elements = [
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    ]
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'


def build_workbook(
    rows_xml: str, header=EXPORT_HEADER, shared: str = "", from_1904: bool = False
) -> bytes:
    """Build an XLSX workbook whose first sheet is stored second, after a sheet that readers must ignore."""
    rows_xml = f"<row>{build_text_cells_xml(header)}</row>{rows_xml}"
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(from_1904)}"/>'
        '<sheets><sheet name="Lines" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_text_workbook(*rows, header=EXPORT_HEADER) -> bytes:
    return build_workbook(
        "".join(f"<row>{build_text_cells_xml(row)}</row>" for row in rows), header
    )


def create_landing_area(root: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)
