"""Overtime workbooks (.xlsx) decoded into typed rows, in parallel across files.

Spark has no spreadsheet source, so files are listed and read whole with the
`binaryFile` source (a workbook is one unit) and decoded by a small Office
Open XML reader inside `mapInArrow`: one task decodes its files and yields
Arrow batches.  Cells are typed by the declared schema: numbers for ids and
hours, date cells as serial days in the workbook's 1900 or 1904 system, text
as shared or inline strings.  Sheets are parsed row by row, so a task holds a
file's values but never its whole XML tree.  A file that cannot be decoded yields one row
with its path and the error; the other files still load.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.paths import relative_path

OVERTIME_COLUMNS = ["employee_id", "work_date", "hours", "approved_by"]
OUTPUT_SCHEMA = ("workbook STRING, sheet STRING, row_no INT, employee_id BIGINT, work_date DATE, "
                 "hours DOUBLE, approved_by STRING, error STRING")
_ARROW = pa.schema([("workbook", pa.string()), ("sheet", pa.string()), ("row_no", pa.int32()), ("employee_id", pa.int64()),
                    ("work_date", pa.date32()), ("hours", pa.float64()), ("approved_by", pa.string()), ("error", pa.string())])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_ROWS = 10_000  # handed to Spark at once
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


class CellError(str):
    """What stands in a cell that holds an error such as #N/A, or no value of the kind it names."""


def _elements(file: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Each `tag` element of an XML file once it is complete; what has been read is dropped."""
    events = ElementTree.iterparse(file, events=("start", "end"))
    _, root = next(events)
    for event, node in events:
        if event == "end" and node.tag == f"{{{_NS['m']}}}{tag}":
            yield node
            node.clear()
            root.clear()


def _value(cell: ElementTree.Element, shared: list[str]) -> object:
    """What a cell holds: text, a number, a truth value, a `CellError`, or None."""
    kind, v = cell.get("t", "n"), cell.find("m:v", _NS)
    if kind == "inlineStr":
        node = cell.find("m:is", _NS)
        return None if node is None else _text(node)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "d"):
        return v.text
    if kind == "b":
        return v.text == "1"
    try:
        return CellError(v.text) if kind == "e" else float(v.text)
    except ValueError:
        return CellError(v.text)


def _rows(sheet: IO[bytes], shared: list[str]) -> Iterator[tuple[int, dict[str, object]]]:
    """(row number, values by column letters) of every row with a value."""
    for row in _elements(sheet, "row"):
        cells = [(_CELL_REF.match(c.get("r", "")), _value(c, shared)) for c in row.findall("m:c", _NS)]
        found = {ref.group(1): value for ref, value in cells if ref and value is not None}
        if found:
            yield int(next(ref.group(2) for ref, _ in cells if ref)), found


def _whole(value: object) -> int:
    """A whole number; 12.7 is none."""
    if isinstance(value, float) and not value.is_integer():
        raise ValueError(value)
    return int(value)


def _serial_date(value, date1904: bool) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    base = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
    return base + dt.timedelta(days=int(value))


def decode_workbook(path: str, content: bytes) -> list[dict]:
    """Typed overtime rows of every sheet of one .xlsx file.

    A cell that cannot be read as its column's type becomes null, and its
    row's `error` names it; the row's other cells stay.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    pr = book.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        with z.open("xl/sharedStrings.xml") as strings:
            shared = [_text(si) for si in _elements(strings, "si")]
    types = {"employee_id": _whole, "work_date": lambda v: _serial_date(v, date1904), "hours": float, "approved_by": str}
    out = []
    for sheet in book.iter(f"{{{_NS['m']}}}sheet"):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
        columns: dict[str, str] = {}
        with z.open(target if target.startswith("xl/") else f"xl/{target}") as rows:
            for number, cells in _rows(rows, shared):
                if number == 1:
                    columns = {str(name).strip(): column for column, name in cells.items()}
                    continue
                row: dict = {"workbook": path, "sheet": sheet.get("name"), "row_no": number}
                errors = []
                for name, typed in types.items():
                    value = cells.get(columns.get(name))
                    try:
                        if isinstance(value, CellError):
                            raise ValueError(value)
                        row[name] = None if value is None else typed(value)
                    except (ValueError, OverflowError):
                        row[name] = None
                        errors.append(f"{name}: {value!r}")
                out.append(row | {"error": "; ".join(errors) or None})
    return out


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of all workbooks; small workbooks share a batch, as each batch has a cost of its own."""
    rows: list[dict] = []
    for batch in batches:
        for path, content in zip(batch.column("workbook"), batch.column("content")):
            try:
                rows += decode_workbook(path.as_py(), content.as_py())
            except Exception as err:  # any undecodable file becomes an error row
                rows.append({"workbook": path.as_py(), "error": f"{type(err).__name__}: {err}"})
            while len(rows) >= _ROWS:
                yield pa.RecordBatch.from_pylist(rows[:_ROWS], _ARROW)
                rows = rows[_ROWS:]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ARROW)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every workbook under `folder`; workbook is the path under it."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select(relative_path(F.col("path"), folder).alias("workbook"), "content"))
    return files.mapInArrow(_decode_batches, OUTPUT_SCHEMA)
