"""Cash-register Excel workbooks (``.xlsx``) decoded on the executors.

Spark has no Excel reader, so the workbooks are read as binary content
(``spark.read.format("binaryFile")`` or a table of file contents) and each
file is unpacked inside a ``mapInPandas`` task with the standard library's
``zipfile`` and XML parser.  The decoder only turns cells into text and
reports which cells were stored as numbers; conforming values (dates,
amounts, trimming, rejection reasons) is done afterwards with built-in Spark
expressions.  Files are spread over tasks by path, so decoding scales with
the number of executors.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.functions.columns import parse_flexible_date, trim_space
from palestra.sources.landing import first_reason, name_below

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

#: The header of a cash-register sheet, columns A to F.
CASH_COLUMNS = ["receipt_no", "member_code", "paid_on", "amount", "method", "note"]

#: What the standard library raises for files that are cut off, no archive, encrypted, or lack a part of a workbook.
DAMAGE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError, AttributeError, TypeError, RuntimeError)

#: The serial number of 9999-12-31, the last day a workbook can hold.
LAST_DAY = 2_958_465

DECODED_SCHEMA = ("path string, row_num int, unreadable string, " + ", ".join(f"{c} string, {c}_is_number boolean" for c in CASH_COLUMNS))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Concatenated text of an ``<si>`` or ``<is>`` element (plain or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first worksheet")


def decode_sheet(content: bytes, width: int) -> Iterator[tuple[int, list[str | None], list[bool]]]:
    """Rows of the first worksheet: (row number, cell texts, cell-is-number flags) for ``width`` columns."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    for pos, row in enumerate(sheet.iterfind("m:sheetData/m:row", _NS), start=1):
        number = int(row.get("r") or pos)
        cells = row.findall("m:c", _NS)
        if not cells:
            continue
        texts: list[str | None] = [None] * width
        numeric = [False] * width
        for col, cell in enumerate(cells):
            ref = _CELL_REF.match(cell.get("r") or "")
            idx = _column_index(ref.group(1)) if ref else col
            if idx >= width:
                continue
            kind = cell.get("t", "n")
            v = cell.find("m:v", _NS)
            if kind == "s" and v is not None:
                texts[idx] = shared[int(v.text)]
            elif kind == "inlineStr":
                node = cell.find("m:is", _NS)
                texts[idx] = _text(node) if node is not None else None
            elif v is not None:
                texts[idx] = v.text
                numeric[idx] = kind == "n"
        yield number, texts, numeric


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    width = len(CASH_COLUMNS)
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = list(decode_sheet(bytes(content or b""), width))
            except DAMAGE as error:
                out.append({"path": path, "unreadable": f"{type(error).__name__}: {error}"[:500]})
                continue
            for number, texts, numeric in rows:
                rec = {"path": path, "row_num": number}
                for c, t, n in zip(CASH_COLUMNS, texts, numeric):
                    rec[c], rec[f"{c}_is_number"] = t, n
                out.append(rec)
        cols = ["path", "row_num", "unreadable"] + [x for c in CASH_COLUMNS for x in (c, f"{c}_is_number")]
        yield pd.DataFrame(out, columns=cols, dtype=object)


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Raw cells of every workbook's first sheet: one row per worksheet row with a cell (header included).

    A file that cannot be read gives one row without cells, which says in ``unreadable`` what is wrong with it.
    """
    files = workbooks.select("path", "content").repartition("path")
    return files.mapInPandas(_decode_batches, DECODED_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """All workbooks below ``folder``: path (relative to it) and content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select(name_below(spark, folder).alias("path"), "content")


def load_cash_workbooks(workbooks: DataFrame) -> DataFrame:
    """Typed payment rows from cash-register workbooks, bad rows kept with a reason.

    Text is trimmed (empty becomes NULL); ``paid_on`` is an Excel serial day
    (days since 1899-12-30) or ``d/M/yyyy`` / ``yyyy-MM-dd`` text; ``amount``
    must be a number and is rounded half up to cents; ``method`` is
    lower-cased.  A file that is damaged or no workbook gives one row
    without a row number, rejected as ``unreadable_file``; its ``note`` says
    what is wrong.
    """
    raw = decode_workbooks(workbooks).where((F.col("row_num") > 1) | F.col("unreadable").isNotNull())

    def txt(c: str):
        v = trim_space(c)
        return F.when(F.length(v) > 0, v)

    serial = F.when(F.col("paid_on_is_number"), F.col("paid_on").try_cast("double"))
    day = F.when(serial.between(0, LAST_DAY), F.floor(serial).cast("int"))
    paid_on = F.when(F.col("paid_on_is_number"), F.date_add(F.lit("1899-12-30").cast("date"), day)
                     ).otherwise(parse_flexible_date(txt("paid_on")))
    amount = F.when(F.col("amount_is_number"), F.round(F.col("amount").try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)"))
    reason = first_reason(
        ("unreadable_file", F.col("unreadable").isNotNull()),
        ("missing_key", txt("receipt_no").isNull() | txt("member_code").isNull()),
        ("bad_date", paid_on.isNull()),
        ("bad_amount", amount.isNull()))
    return raw.select("path", "row_num", txt("receipt_no").alias("receipt_no"), txt("member_code").alias("member_code"),
                      paid_on.alias("paid_on"), amount.alias("amount"), F.lower(txt("method")).alias("method"),
                      F.coalesce("unreadable", txt("note")).alias("note"), reason.alias("reject_reason"))
