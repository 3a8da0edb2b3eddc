"""Reading uploaded workbooks: cell kinds, serial dates, headers and bad files."""

from __future__ import annotations

import zipfile
from xml.etree import ElementTree

from panelcast.sources.workbooks import read_workbook, read_workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write_xlsx(path, shared, sheet_rows):
    """A minimal workbook; cells are (ref, kind, value) with kind s, inlineStr, n or None."""
    def cell(ref, kind, value):
        if kind == "inlineStr":
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        if kind == "s":
            return f'<c r="{ref}" t="s"><v>{value}</v></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'
    rows = "".join(f'<row r="{i}">' + "".join(cell(*c) for c in cells) + "</row>"
                   for i, cells in sheet_rows)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
                                       f'<sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
                    '</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{rows}</sheetData></worksheet>')


def test_workbook_cells_headers_and_bad_files(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    # made-up sales rows for the test
    shared = [" State ", "Date", "Total ", "Category", "Lake Test 000001", "08-03-2021", "Chilled"]
    _write_xlsx(folder / "good.xlsx", shared, [
        (1, [("A1", "s", 0), ("B1", "s", 1), ("C1", "s", 2), ("D1", "s", 3)]),
        (2, [("A2", "s", 4), ("B2", "s", 5), ("C2", "inlineStr", " 1234.5 "), ("D2", "s", 6)]),
        (3, [("A3", "inlineStr", "O'Neil Bay"), ("B3", None, "44263"), ("C3", None, "12")]),
        (5, [("B5", "inlineStr", "n/a")]),
    ])
    (folder / "broken.xlsx").write_bytes(b"not a zip file")
    (folder / "notes.csv").write_text("ignored")
    rows = {(r.path.rsplit("/", 1)[-1], r.row_number): r for r in read_workbooks(spark, str(folder)).collect()}
    good2 = rows[("good.xlsx", 2)]
    assert (good2.state, good2.sale_date, good2.total, good2.category) == ("Lake Test 000001", "08-03-2021",
                                                                        " 1234.5 ", "Chilled")
    good3 = rows[("good.xlsx", 3)]
    assert (good3.state, good3.sale_date, good3.total, good3.category) == ("O'Neil Bay", "2021-03-08", "12", None)
    assert rows[("good.xlsx", 5)].state is None and rows[("good.xlsx", 5)].sale_date == "n/a"
    broken = rows[("broken.xlsx", None)]
    assert broken.error.startswith("unreadable")
    assert not any(k[0] == "notes.csv" for k in rows)


def test_a_sheet_is_read_without_a_tree_of_its_elements(tmp_path, monkeypatch):
    parsed, parse = [], ElementTree.fromstring
    monkeypatch.setattr(ElementTree, "fromstring", lambda text: parsed.append(text) or parse(text))
    # made-up sales rows for the test; the first region is in two runs of text
    _write_xlsx(tmp_path / "a.xlsx", ["State", "Date", "Sales"], [
        (1, [("A1", "s", 0), ("B1", "s", 1), ("C1", "s", 2)]),
        (2, [("A2", "inlineStr", "Salt &amp; </t><t>Lake"), ("B2", "inlineStr", ""), ("C2", None, "7")]),
        (3, [("B3", None, ""), ("C3", None, "8.50")])])
    rows = read_workbook("a", (tmp_path / "a.xlsx").read_bytes())
    assert rows[["row_number", "state", "sale_date", "total"]].values.tolist() == [[2, "Salt & Lake", "", "7"], [3, None, None, "8.50"]]
    assert not any(b"sheetData" in text for text in parsed)
