"""Build small .xlsx workbooks in memory for decoder tests (all content made up for the tests)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def cell_xml(ref: str, spec, strings: list[str]) -> str:
    """A cell from a spec: text (shared string), or a tuple (kind, value...)."""
    if isinstance(spec, str):
        strings.append(spec)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
    if isinstance(spec, (int, float)):
        return f'<c r="{ref}"><v>{spec}</v></c>'
    kind = spec[0]
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(spec[1])}</t></is></c>'
    if kind == "rich":
        runs = "".join(f"<r><t>{escape(t)}</t></r>" for t in spec[1])
        strings.append(runs)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{spec[1]}</v></c>'
    if kind == "formula":
        return f'<c r="{ref}"><f>{spec[1]}</f><v>{spec[2]}</v></c>'
    if kind == "error":
        return f'<c r="{ref}" t="e"><v>{spec[1]}</v></c>'
    raise ValueError(kind)


def workbook(
    rows: dict[int, dict[int, object]],
    date1904: bool = False,
    sheet_part: str = "worksheets/sheet1.xml",
    extra_sheet: bool = False,
) -> bytes:
    """An .xlsx whose first sheet has the given cells, ``rows[r][col] = spec``."""
    strings: list[str] = []
    body = []
    for r in sorted(rows):
        cells = "".join(cell_xml(f"{col_letters(c)}{r}", spec, strings) for c, spec in sorted(rows[r].items()))
        body.append(f'<row r="{r}">{cells}</row>')
    sheet = f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    sst = "".join(
        f"<si>{s}</si>" if s.startswith("<r>") else f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings
    )
    sheets = f'<sheet name="Data" sheetId="1" r:id="rId1"/>'
    rels = f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="{sheet_part}"/>'
    if extra_sheet:
        sheets += '<sheet name="Notes" sheetId="2" r:id="rId2"/>'
        rels += f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet9.xml"/>'
    rels += f'<Relationship Id="rId8" Type="{REL}/styles" Target="styles.xml"/>'
    rels += f'<Relationship Id="rId9" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types/>')
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                   f'Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr(f"xl/{sheet_part}", sheet)
        if extra_sheet:
            z.writestr("xl/worksheets/sheet9.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1">'
                       '<c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row>'
                       '<row r="2"><c r="A2"><v>1</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def header(width: int) -> dict[int, object]:
    # Made-up headers: CJK, dotted and repeated, as real sheets have.
    names = ["日期", "district", "cases.new", "cases.total", "cases.active", "x", "x", "x", "x", "x", "note", "风险"]
    return {i: names[i] for i in range(width)}
