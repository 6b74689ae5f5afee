"""Decode spreadsheet files (Office Open XML workbooks) into one row per non-empty cell.

Files are read with Spark's ``binaryFile`` source and decoded on the executors,
one file per call, with the standard library's zip and XML readers: shared and
inline strings, numbers, formula results, skipped cells and each cell's number
format (custom or built-in). The output has the columns of ``workbook_cells``
with the file's path in place of its id.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from netpulse.session import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
# Built-in number formats that carry dates and times (ids of the file format standard).
BUILTIN_FORMATS = {0: "General", 1: "0", 2: "0.00", 14: "mm-dd-yy", 15: "d-mmm-yy", 16: "d-mmm",
                   17: "mmm-yy", 18: "h:mm AM/PM", 19: "h:mm:ss AM/PM", 20: "h:mm", 21: "h:mm:ss",
                   22: "m/d/yy h:mm", 45: "mm:ss", 46: "[h]:mm:ss", 47: "mmss.0"}
CELL_SCHEMA = (
    "path string, sheet_index int, sheet_name string, row_index int, col_index int, cell_ref string, "
    "cell_type string, number_format string, cell_value string"
)
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def decode_workbook(path: str, content: bytes) -> list[tuple]:
    """Cells of every sheet of one workbook as tuples of ``CELL_SCHEMA``."""
    out: list[tuple] = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        formats: list[str | None] = []
        if "xl/styles.xml" in names:
            root = ET.fromstring(z.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode") for f in root.findall("m:numFmts/m:numFmt", _NS)}
            for xf in root.findall("m:cellXfs/m:xf", _NS):
                fid = int(xf.get("numFmtId", "0"))
                formats.append(custom.get(fid, BUILTIN_FORMATS.get(fid)))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG_REL)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for index, sheet in enumerate(book.findall("m:sheets/m:sheet", _NS), start=1):
            target = targets[sheet.get(_REL)].lstrip("/")
            member = target if target.startswith("xl/") else f"xl/{target}"
            root = ET.fromstring(z.read(member))
            for c in root.iter(f"{{{_NS['m']}}}c"):
                ref = c.get("r")
                m = _REF.match(ref or "")
                if not m:
                    continue
                kind = c.get("t", "n")
                v = c.find("m:v", _NS)
                if kind == "s":
                    if v is None or v.text is None:
                        continue
                    value, cell_type = shared[int(v.text)], "s"
                elif kind == "inlineStr":
                    node = c.find("m:is", _NS)
                    value, cell_type = (_text(node) if node is not None else None), "s"
                elif kind in ("str", "e"):
                    value, cell_type = (v.text if v is not None else None), "s"
                elif kind == "b":
                    value, cell_type = (v.text if v is not None else None), "n"
                else:
                    value, cell_type = (v.text if v is not None else None), "n"
                if value is None:
                    continue
                # a cell without a style attribute carries no explicit format
                style = c.get("s")
                fmt = None
                if style is not None and int(style) < len(formats):
                    fmt = formats[int(style)]
                out.append((path, index, sheet.get("name"), int(m.group(2)), _column_number(m.group(1)), ref,
                            cell_type, fmt, value))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [c.split(" ")[0] for c in CELL_SCHEMA.split(", ")]
    for batch in batches:
        rows: list[tuple] = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(decode_workbook(path, bytes(content)))
        yield pd.DataFrame(rows, columns=cols)


def decode_workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """One row per non-empty cell of every workbook in ``folder``."""
    ship_package()
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content").mapInPandas(_decode_batches, CELL_SCHEMA)


def _decode_received(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_id", *[c.split(" ")[0] for c in CELL_SCHEMA.split(", ")][1:], "reason"]
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            try:
                rows = [(*cell, None) for cell in decode_workbook(file_id, bytes(content))]
            except Exception:  # whatever is wrong with one file, the others are read
                rows = [(file_id, *[None] * (len(cols) - 2), "damaged")]
            found = pd.DataFrame(rows, columns=cols)
            yield found.astype({c: "Int32" for c in ("sheet_index", "row_index", "col_index")})


def decode_contents(files: DataFrame) -> DataFrame:
    """One row per non-empty cell of every workbook in ``files`` (``file_id``, ``content``); one with the ``reason`` ``damaged`` for others."""
    ship_package()
    return files.mapInPandas(_decode_received, f"{CELL_SCHEMA.replace('path string', 'file_id long')}, reason string")
