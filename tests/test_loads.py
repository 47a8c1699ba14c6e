"""Landing-file and workbook loads against a plain-Python reading of the same lines and files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile
from decimal import Decimal

import pytest

from palestra.plans import loads
from palestra.sources import workbooks


def _date(text):
    if text is None:
        return None
    for pat, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(pat, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def _fields(line):
    out = []
    for f in next(csv.reader([line])):
        f = f.strip()
        out.append(f if f else None)
    return out


def _python_members(lines):
    out = {}
    for file_name, line_no, line in lines:
        if not file_name.startswith("landing/members/") or line_no == 1 or not line.strip():
            continue
        f = _fields(line)
        if len(f) != 8:
            out[(file_name, line_no)] = (None,) * 8 + ("field_count",)
            continue
        code, name, email, phone, doc, birth, plan, joined = f
        b, j = _date(birth), _date(joined)
        reason = ("missing_key" if code is None else
                  "bad_date" if (birth is not None and b is None) or (joined is not None and j is None) else None)
        out[(file_name, line_no)] = (code, name, email, phone, doc, b, plan.lower() if plan else None, j, reason)
    return out


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pr = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="Caja" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pr}"><Relationship Id="rId1" '
                                                 f'Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">'
                   + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_cells_are_aligned_and_conformed(spark):
    shared = ["receipt_no", "member_code", "paid_on", "amount", "method", "note", "C1", "S1", " Card "]
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEF"))
    rows = (f'<row r="1">{header}</row>'
            '<row r="2"><c r="A2" t="s"><v>6</v></c><c r="B2" t="s"><v>7</v></c><c r="C2"><v>45292</v></c>'
            '<c r="D2"><f>A1*2</f><v>12.345</v></c><c r="E2" t="s"><v>8</v></c></row>'
            '<row r="3"><c r="A3" t="inlineStr"><is><t>C2</t></is></c><c r="C3" t="inlineStr"><is><t>5/2/2024</t></is></c>'
            '<c r="D3"><v>7</v></c><c r="F3" t="inlineStr"><is><r><t>pago </t></r><r><t>parcial</t></r></is></c></row>'
            '<row r="4"><c r="A4" t="s"><v>6</v></c><c r="B4" t="s"><v>7</v></c><c r="C4" t="inlineStr"><is><t>31/02/2024</t></is></c>'
            '<c r="D4" t="inlineStr"><is><t>pendiente</t></is></c></row>'
            '<row r="5"><c r="A5" t="s"><v>6</v></c><c r="B5" t="s"><v>7</v></c><c r="C5"><v>45292</v></c>'
            '<c r="D5" t="inlineStr"><is><t>pendiente</t></is></c></row>'
            '<row r="7"><c r="F7" t="inlineStr"><is><t>   </t></is></c></row>')
    # a made-up workbook for the test
    content = _xlsx(rows, shared)
    wb = spark.createDataFrame([("w.xlsx", dt.datetime(2024, 1, 1), len(content), content)],
                               "path string, modification_time timestamp_ntz, length bigint, content binary")
    got = {r.row_num: r for r in workbooks.load_cash_workbooks(wb).collect()}
    assert sorted(got) == [2, 3, 4, 5, 7]
    assert (got[7].note, got[7].reject_reason) == (None, "missing_key")
    r2 = got[2]
    assert (r2.receipt_no, r2.member_code, r2.paid_on, r2.amount, r2.method, r2.note, r2.reject_reason) == (
        "C1", "S1", dt.date(2024, 1, 1), Decimal("12.35"), "card", None, None)
    assert got[3].member_code is None and got[3].note == "pago parcial" and got[3].reject_reason == "missing_key"
    assert got[3].paid_on == dt.date(2024, 2, 5) and got[3].amount == Decimal("7.00")
    assert got[4].reject_reason == "bad_date" and got[5].reject_reason == "bad_amount"


def _landed(spark, *lines, file="landing/members/m.csv"):
    return spark.createDataFrame([(file, i, line) for i, line in enumerate(("header", *lines), 1)], "file_name string, line_no int, line string")


def test_unreadable_workbooks_are_quarantined(spark, sf001):
    """The damaged files are made up: cut off, no archive, an archive without a workbook, and an empty and a missing content."""
    good = spark.read.parquet(f"{sf001}/workbooks.parquet").first()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("readme.txt", "not a workbook")
    content = bytes(good.content)
    middle = bytearray(content)
    middle[len(content) // 4 : len(content) // 2] = b"x" * (len(content) // 2 - len(content) // 4)
    files = {"cut.xlsx": content[: len(content) // 2], "text.xlsx": b"receipt_no,member_code", "other.xlsx": buffer.getvalue(), "middle.xlsx": bytes(middle), "empty.xlsx": b"", "null.xlsx": None, "good.xlsx": content}
    loaded = workbooks.load_cash_workbooks(spark.createDataFrame(list(files.items()), "path string, content binary")).collect()
    bad = {r.path: r for r in loaded if r.reject_reason == "unreadable_file"}
    assert set(bad) == set(files) - {"good.xlsx"}
    assert all(r.row_num is None and r.note for r in bad.values())
    alone = workbooks.load_cash_workbooks(spark.createDataFrame([("good.xlsx", content)], "path string, content binary"))
    assert len(loaded) - len(bad) == alone.count() > 0
