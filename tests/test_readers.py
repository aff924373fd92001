"""File readers on small hand-made files with odd layouts."""

import io
import os
import uuid
import zipfile

from pyspark.sql import types as T

from martforge.schemas import ORDER_FEED
from martforge.sources.files import read_json
from martforge.sources.workspace import shared_folder

TEXT4 = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("order_id", "payment_date", "payment_method", "paid_amount")]
    + [T.StructField("_seq", T.LongType())]
)
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _folder(spark, kind):
    path = f"{shared_folder(spark)}/reader-tests/{kind}-{uuid.uuid4().hex[:8]}"
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(local, exist_ok=True)
    return local


def _workbook(sheet1: str, shared: list[str]) -> bytes:
    """A workbook whose first listed sheet is sheet2.xml, with shared strings (made up for the test)."""
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} {RELNS}><sheets><sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/><Relationship Id="rId7" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {MAIN}>{sst}</sst>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{sheet1}</sheetData></worksheet>",
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()


SHEET = (
    # Header in another column order; the second data row skips a cell; values are made up.
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" t="inlineStr"><is><t>1,500.75</t></is></c><c r="C2" t="str"><v>25/01/2020</v></c><c r="D2" t="s"><v>5</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>6</v></c><c r="C3"><v>43831</v></c></row>'
)
SHARED = ["order_id", "paid_amount", "payment_date", "payment_method", "O1", " Card ", "O2"]


def test_json_arrays_and_lines_in_one_folder(spark):
    folder = _folder(spark, "json")
    # Made-up orders: a pretty-printed array (with a byte-order mark) and JSON Lines with missing keys.
    with open(f"{folder}/a-0.json", "w", encoding="utf-8") as out:
        out.write('\ufeff  [\n  {"order_id": "O1", "amount": 1.5,\n   "items": [{"sku": "S1", "qty": 2, "unit_price": 0.75}]},\n  {"order_id": "O2", "status": null}\n]\n')
    with open(f"{folder}/a-1.json", "w", encoding="utf-8") as out:
        out.write('{"order_id": "O3", "currency": " usd"}\n{"order_id": "O4", "items": []}\n')
    got = read_json(spark, folder, ORDER_FEED).orderBy("_seq").collect()
    assert [r.order_id for r in got] == ["O1", "O2", "O3", "O4"]
    assert got[0].amount == 1.5 and got[0]["items"][0]["qty"] == 2
    assert got[1].status is None and got[2].currency == " usd" and got[3]["items"] == []
