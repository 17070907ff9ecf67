"""Readers: HR CSV files with positions, overtime workbooks, JDBC slices."""

import datetime as dt
import uuid
import zipfile
from decimal import Decimal

import pyarrow as pa
from tillhouse.sources.hr_csv import read_hr_csv
from tillhouse.sources.workbooks import _decode_batches, read_workbooks

FIELDS = ["employee_id", "absence_date", "hours", "category"]


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_csv_positions_quotes_and_malformed_lines(spark, tmp_path):
    root = tmp_path / "hr"
    write(root / "hr/absence/2023-01/a.csv",
          'employee_id,absence_date,hours,category\n'
          '10,2023-01-02, 8 ,""\n'
          '11,,,\n'
          '"1,2",2023-01-03,4,"say ""hi"""\n'
          '1,2,3,4,5\n'
          '12,2023-01-04,4,Family\t\n')
    write(root / "hr/absence/2023-02/a.csv", "employee_id,absence_date,hours,category\n13,2023-02-01,2,sick\n")
    rows = {(r["source_file"], r["line_no"]): r for r in read_hr_csv(spark, str(root), FIELDS).collect()}
    first = "hr/absence/2023-01/a.csv"
    assert rows[(first, 2)]["hours"] == " 8 " and rows[(first, 2)]["category"] == ""
    assert rows[(first, 3)]["absence_date"] is None and rows[(first, 3)]["category"] is None
    assert rows[(first, 4)]["employee_id"] == "1,2" and rows[(first, 4)]["category"] == 'say "hi"'
    assert rows[(first, 5)]["malformed"] and rows[(first, 5)]["employee_id"] is None
    assert rows[(first, 6)]["category"] == "Family\t" and not rows[(first, 6)]["malformed"]
    assert rows[("hr/absence/2023-02/a.csv", 2)]["employee_id"] == "13"


def test_csv_names_with_odd_marks_and_uri_folders(spark, tmp_path):
    for name in ("a b.csv", "a+b.csv", "a%20b.csv"):
        write(tmp_path / "hr x" / name, "employee_id,absence_date,hours,category\n1,2023-01-01,2,sick\n")
    for root in (f"{tmp_path}/hr x", f"file://{tmp_path}/hr x", f"file:{tmp_path}/hr x/"):
        found = [(r.source_file, r.line_no) for r in read_hr_csv(spark, root, FIELDS).collect()]
        assert sorted(found) == [("a b.csv", 2), ("a%20b.csv", 2), ("a+b.csv", 2)]


def test_csv_positions_do_not_depend_on_splits(spark, tmp_path):
    root = tmp_path / "hr"
    for f in range(6):
        lines = ["employee_id,absence_date,hours,category"] + [f"{f}{i},2023-01-01,{i % 9},sick" for i in range(400)]
        write(root / f"x/{f:02d}.csv", "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = sorted(map(tuple, read_hr_csv(spark, str(root), FIELDS).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        split = sorted(map(tuple, read_hr_csv(spark, str(root), FIELDS).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole == split
    assert all(int(r[2]) == int(f"{r[0][2:4]}{r[1] - 2}") for r in whole)


SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>
{rows}
</sheetData></worksheet>"""


def workbook(path, sheets, date1904=False):
    shared = ["employee_id", "work_date", "hours", "approved_by", "Ann"]
    sst = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">' + pr + "<sheets>"
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
            + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/s{i + 1}.xml"/>'
                      for i in range(len(sheets))) + "</Relationships>")
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        for i, rows in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", SHEET.format(rows=rows))


def test_workbook_forms_and_broken_files(spark, tmp_path):
    root = tmp_path / "books"
    workbook(root / "a/one.xlsx", {
        "Week 1": '<row r="2"><c r="A2"><v>10</v></c><c r="B2" s="1"><v>36526</v></c><c r="C2"><v>1.5</v></c>'
                  '<c r="D2" t="s"><v>4</v></c></row>'
                  '<row r="4"><c r="A4"><v>11</v></c><c r="C4"><v>2</v></c>'
                  '<c r="D4" t="inlineStr"><is><t>Bo</t></is></c></row>',
        "Week 2": '<row r="2"><c r="A2"><v>12</v></c><c r="B2"><v>36527</v></c></row>'})
    workbook(root / "b/old.xlsx", {"Sheet1": '<row r="2"><c r="A2"><v>13</v></c><c r="B2"><v>35064</v></c></row>'},
             date1904=True)
    write(root / "b/broken.xlsx", "not a zip")
    rows = {(r["workbook"], r["sheet"], r["row_no"]): r for r in read_workbooks(spark, str(root)).collect()}
    a = rows[("a/one.xlsx", "Week 1", 2)]
    assert (a["employee_id"], a["work_date"], a["hours"], a["approved_by"]) == (10, dt.date(2000, 1, 1), 1.5, "Ann")
    b = rows[("a/one.xlsx", "Week 1", 4)]
    assert (b["employee_id"], b["work_date"], b["hours"], b["approved_by"]) == (11, None, 2.0, "Bo")
    assert rows[("a/one.xlsx", "Week 2", 2)]["work_date"] == dt.date(2000, 1, 2)
    assert rows[("b/old.xlsx", "Sheet1", 2)]["work_date"] == dt.date(2000, 1, 1)
    broken = rows[("b/broken.xlsx", None, None)]
    assert broken["error"] and broken["employee_id"] is None
    assert sum(1 for r in rows.values() if r["error"] is None) == 4


def test_an_odd_cell_keeps_its_row_and_workbook(spark, tmp_path):
    workbook(tmp_path / "one.xlsx", {"Week 1": '<row r="2"><c r="A2" t="inlineStr"><is><t>E12</t></is></c><c r="C2"><v>1.5</v></c></row>'
                                               '<row r="3"><c r="A3"><v>11</v></c><c r="C3"><v>2</v></c></row>'})
    rows = {r["row_no"]: r for r in read_workbooks(spark, str(tmp_path)).collect()}
    assert (rows[2]["employee_id"], rows[2]["hours"], rows[2]["error"]) == (None, 1.5, "employee_id: 'E12'")
    assert (rows[3]["employee_id"], rows[3]["hours"], rows[3]["error"]) == (11, 2.0, None)


def test_error_cells_and_fractional_ids_cost_one_value_each(spark, tmp_path):
    workbook(tmp_path / "north/a b.xlsx", {"Week 1": '<row r="2"><c r="A2"><v>12.7</v></c><c r="C2" t="e"><v>#N/A</v></c><c r="D2" t="s"><v>4</v></c></row>'
                                                     '<row r="3"><c r="A3"><v>11</v></c><c r="B3"><v>x1</v></c><c r="D3" t="e"><v>#REF!</v></c></row>'
                                                     '<row r="4"><c r="A4"><v>14</v></c><c r="C4"><v>2</v></c></row>'})
    for folder in (f"{tmp_path}", f"{tmp_path}/", f"file://{tmp_path}", f"file:{tmp_path}/"):
        rows = {r["row_no"]: tuple(r) for r in read_workbooks(spark, folder).collect()}
        assert rows == {
            2: ("north/a b.xlsx", "Week 1", 2, None, None, None, "Ann", "employee_id: 12.7; hours: '#N/A'"),
            3: ("north/a b.xlsx", "Week 1", 3, 11, None, None, None, "work_date: 'x1'; approved_by: '#REF!'"),
            4: ("north/a b.xlsx", "Week 1", 4, 14, None, 2.0, None, None)}


def test_small_workbooks_share_a_batch(tmp_path):
    for i in range(5):
        workbook(tmp_path / f"{i}.xlsx", {"Week 1": f'<row r="2"><c r="A2"><v>{i}</v></c></row>'})
    books = [{"workbook": f"{i}.xlsx", "content": (tmp_path / f"{i}.xlsx").read_bytes()} for i in range(5)]
    found = list(_decode_batches(iter([pa.RecordBatch.from_pylist(books)])))
    assert [batch.column("employee_id").to_pylist() for batch in found] == [[0, 1, 2, 3, 4]]
