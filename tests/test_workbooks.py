import io
import os
import tempfile
import zipfile

from netpulse.sources.workbooks import decode_workbook, decode_workbook_files

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _book() -> bytes:
    # a small workbook written by hand for the check
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="Data" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Tanggal</t></si><si><r><t>Ja</t></r><r><t>m</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="20"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>upload</t></is></c></row>'
                   '<row r="2"><c r="A2" s="1"><v>45667</v></c><c r="B2" s="2"><v>0.375</v></c><c r="C2" t="str"><v>12,5</v></c><c r="D2" s="0"/>'
                   '<c r="AB2"><v>7</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_decode_cells():
    cells = decode_workbook("p", _book())
    got = {(c[1], c[5]): c for c in cells}
    assert got[(1, "A1")][6:] == ("s", None, "Tanggal")
    assert got[(1, "B1")][8] == "Jam"
    assert got[(1, "C1")][8] == "upload"
    assert got[(1, "A2")][6:] == ("n", "dd/mm/yyyy", "45667")
    assert got[(1, "B2")][6:] == ("n", "h:mm", "0.375")
    assert got[(1, "C2")][6:] == ("s", None, "12,5")
    assert (1, "D2") not in got
    assert got[(1, "AB2")][3:5] == (2, 28)
    assert got[(2, "A1")][2] == "Notes"


def test_decode_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "7.xlsx"), "wb") as fh:
        fh.write(_book())
    rows = decode_workbook_files(spark, folder).collect()
    assert len(rows) == 8 and {r.sheet_name for r in rows} == {"Data", "Notes"}
