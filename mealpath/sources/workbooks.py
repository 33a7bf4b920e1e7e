"""Spreadsheet workbooks (.xlsx) read in parallel, one file per task.

Files are loaded with Spark's ``binaryFile`` source and parsed on the
executors with ``mapInPandas``; a workbook is a zip of XML parts, so only the
standard library is needed. The named sheet's first row is the header; cells
are shared strings, inline strings, booleans or numbers, and numbers in date
or timestamp columns are spreadsheet date serials (days since 1899-12-30).
"""

from __future__ import annotations

import datetime
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
EPOCH = datetime.datetime(1899, 12, 30)
SOURCE_COLUMN = "source_file"

#: Rows of a sheet that are typed and passed on together.
BATCH_ROWS = 10_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def sheet_rows(content: bytes, sheet: str) -> Iterator[list]:
    """Rows of one sheet, one after another, as lists of raw cell values (str, float, bool or None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rid = None
        for s in wb.iter(f"{{{NS['m']}}}sheet"):
            if s.get("name") == sheet:
                rid = s.get(f"{{{NS['r']}}}id")
        if rid is None:
            return
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{NS['rel']}}}Relationship") if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{{{NS['m']}}}si")]
        with z.open(path) as part:
            yield from _cell_values(part, shared)


def _cell_values(part, shared: list[str]) -> Iterator[list]:
    data = None
    for event, row in ElementTree.iterparse(part, ("start", "end")):
        if row.tag == f"{{{NS['m']}}}sheetData":
            data = row
        if event == "start" or row.tag != f"{{{NS['m']}}}row":
            continue
        values = {}
        for c in row.iter(f"{{{NS['m']}}}c"):
            idx = _column_index(c.get("r"))
            kind = c.get("t")
            v = c.find(f"{{{NS['m']}}}v")
            if kind == "s":
                values[idx] = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                values[idx] = _text(c)
            elif kind == "b":
                values[idx] = (v.text == "1") if v is not None else None
            elif kind in ("str", "e"):
                values[idx] = v.text if v is not None else None
            else:
                values[idx] = float(v.text) if v is not None and v.text not in (None, "") else None
        width = max(values) + 1 if values else 0
        yield [values.get(i) for i in range(width)]
        data.clear()  # rows that are done would fill the memory


def _convert(value, dtype: T.DataType):
    if value is None or value == "":
        return None
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, float):
            ts = EPOCH + datetime.timedelta(days=value)
        else:
            try:
                ts = datetime.datetime.fromisoformat(str(value))
            except ValueError:
                return None
        return ts.date() if isinstance(dtype, T.DateType) else ts
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        try:
            return int(round(float(value)))
        except (TypeError, ValueError):
            return None
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        try:
            return float(value)
        except (TypeError, ValueError):
            return None
    if isinstance(dtype, T.DecimalType):
        import decimal
        try:
            return decimal.Decimal(str(value)).quantize(decimal.Decimal(1).scaleb(-dtype.scale))
        except (decimal.InvalidOperation, ValueError):
            return None
    if isinstance(dtype, T.BooleanType):
        return value if isinstance(value, bool) else str(value).strip().lower() in ("true", "1", "yes")
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def read_workbooks(spark: SparkSession, folder: str, sheet: str, schema: str | T.StructType,
                   renames: dict[str, str] | None = None) -> DataFrame:
    """Every ``*.xlsx`` under ``folder``: the named sheet, typed by ``schema``, one row per data row.

    Header cells are matched to schema fields by name after ``renames``;
    missing columns are NULL. A ``source_file`` column names the workbook.
    """
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    out_schema = T.StructType(list(st.fields) + [T.StructField(SOURCE_COLUMN, T.StringType())])
    renames = renames or {}
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content), sheet)
                header = [renames.get(str(h).strip(), str(h).strip()) if h is not None else None for h in next(rows, [])]
                pos = {h: i for i, h in enumerate(header) if h is not None}
                for some in batched(rows, BATCH_ROWS):
                    out = []
                    for r in some:
                        rec = {}
                        for f in st.fields:
                            i = pos.get(f.name)
                            rec[f.name] = _convert(r[i] if i is not None and i < len(r) else None, f.dataType)
                        rec[SOURCE_COLUMN] = path
                        out.append(rec)
                    yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return files.mapInPandas(parse, out_schema)
