"""The workbook reader on a small workbook written by the test."""

import datetime
import os
import zipfile
from decimal import Decimal

from mealpath.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write(path, sheets, shared):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, body in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')


def test_reads_named_sheet_with_types(spark, tmp_path):
    folder = tmp_path / "books"
    os.makedirs(folder)
    shared = ["Order ID", "Order Date", "Item", "Total", "Paid", "Masala Dosa"]
    sales = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
             '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>'
             '<row r="2"><c r="A2"><v>101</v></c><c r="B2"><v>45292</v></c><c r="C2" t="s"><v>5</v></c>'
             '<c r="D2"><v>250.5</v></c><c r="E2" t="b"><v>1</v></c></row>'
             '<row r="3"><c r="A3"><v>102</v></c><c r="C3" t="inlineStr"><is><t>Idli</t></is></c>'
             '<c r="D3" t="str"><v>not a number</v></c><c r="E3" t="b"><v>0</v></c></row>')
    other = '<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2"><v>999</v></c></row>'
    _write(str(folder / "jan.xlsx"), {"Notes": other, "Sales": sales}, shared)
    _write(str(folder / "feb.xlsx"), {"Other": other}, shared)
    df = read_workbooks(spark, str(folder), "Sales",
                        "order_id BIGINT, order_date DATE, item STRING, total DECIMAL(18,2), paid BOOLEAN",
                        {"Order ID": "order_id", "Order Date": "order_date", "Item": "item", "Total": "total",
                         "Paid": "paid"})
    rows = sorted((r["order_id"], r["order_date"], r["item"], r["total"], r["paid"]) for r in df.collect())
    assert rows == [(101, datetime.date(2024, 1, 1), "Masala Dosa", Decimal("250.50"), True),
                    (102, None, "Idli", None, False)]
    assert {os.path.basename(r["source_file"]) for r in df.collect()} == {"jan.xlsx"}
