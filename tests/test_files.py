"""File sources and sinks: exact round trips, and a small workbook built here."""

import os
import tempfile
import zipfile

import pytest

from hedonic.sources.files import json_leaves, read_csv_table, read_json_documents, read_json_records, read_workbooks, scan_csv, write_table
from hedonic.sources.tables import SCHEMAS, read_table

from compare import rows_of


def test_csv_and_json_round_trips(spark, sf_small):
    for name in ["population", "amenity_ratings"]:
        df = read_table(spark, sf_small, name)
        out = tempfile.mkdtemp(prefix="roundtrip-")
        write_table(df, os.path.join(out, "csv"), "csv")
        write_table(df, os.path.join(out, "json"), "json")
        back_csv = read_csv_table(spark, os.path.join(out, "csv"), SCHEMAS[name])
        back_json = read_json_records(spark, os.path.join(out, "json"), SCHEMAS[name])
        want = rows_of(df.toPandas(), df.columns)
        assert rows_of(back_csv.toPandas(), df.columns) == want
        assert rows_of(back_json.toPandas(), df.columns) == want


def _xlsx(path):
    # A made-up two-sheet workbook in the Office Open XML layout.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="annual" sheetId="1" r:id="rId1"/><sheet name="quarterly" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>Variables</t></si><si><t>Total Population</t></si>'
                   '<si><t>na</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2"><v>2019</v></c><c r="B2"><v>5703.6</v></c></row>'
                   '<row r="3"><c r="A3"><v>2020</v></c><c r="B3" t="s"><v>2</v></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="inlineStr"><is><t>Variables</t></is></c></row>'
                   '<row r="2"><c r="A2" t="inlineStr"><is><t>2019 3Q</t></is></c></row>'
                   '</sheetData></worksheet>')


def test_workbook_folder_to_cells(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    _xlsx(os.path.join(folder, "macro.xlsx"))
    got = sorted(tuple(r) for r in read_workbooks(spark, folder).collect())
    assert got == sorted([
        ("macro.xlsx", "annual", 1, "Variables", "2019"), ("macro.xlsx", "annual", 1, "Total Population", "5703.6"),
        ("macro.xlsx", "annual", 2, "Variables", "2020"), ("macro.xlsx", "annual", 2, "Total Population", "na"),
        ("macro.xlsx", "quarterly", 1, "Variables", "2019 3Q"),
    ])
    only = read_workbooks(spark, folder, sheets=["annual"], columns=["Total Population"])
    assert sorted(r["cell"] for r in only.collect()) == ["5703.6", "na"]


def _folder(files):
    folder = tempfile.mkdtemp(prefix="files-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def test_csv_columns_are_found_by_header(spark):
    # Made-up rows with everything that quoting has to protect.
    folder = _folder({
        "a.csv": ',id,name,at\n0,1," two ""words"", é\nnext line ",2020-01-02T03:04:05.000006Z\n1,2,"",\n',
        "b.csv": ',at,name,id\n0,,,3\n',
    })
    schema = "id long, name string, at timestamp"
    columns = spark.createDataFrame([], schema).schema
    got = scan_csv(spark, folder, columns).selectExpr("id", "name", "unix_micros(at)").collect()
    assert sorted(map(tuple, got)) == [(1, ' two "words", é\nnext line ', 1577934245000006), (2, "", None), (3, None, None)]
    assert scan_csv(spark, folder, columns, trial_rows=2).count() == 2
    with pytest.raises(Exception, match="columns missing"):
        scan_csv(spark, _folder({"c.csv": "id,name\n1,a\n"}), columns).collect()


def test_json_documents_become_leaves(spark):
    # Made-up records; keys differ in case and hold characters that pointers escape.
    folder = _folder({"7.json": '{"a": {"b/c": [1, true, {}]},\n "A": null, "~": "x "}', "8.json": "[]"})
    got = json_leaves(read_json_documents(spark, folder)).collect()
    assert sorted(map(tuple, got)) == [
        ("7.json", "/A", "null", None, None), ("7.json", "/a/b~1c/0", "number", 1.0, None),
        ("7.json", "/a/b~1c/1", "boolean", None, "true"), ("7.json", "/~0", "string", None, "x ")]
    lines = _folder({"all.json": '{"k": 1}\n\n{"k": 2.5}\n'})
    assert sorted(r["number"] for r in json_leaves(read_json_documents(spark, lines, lines=True)).collect()) == [1.0, 2.5]
