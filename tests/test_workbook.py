"""A small workbook made up for the tests, with the ways in which cells are stored."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from aqar.plans import ingest
from aqar.sources.workbook import number_text, scan_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHEET = """
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>day</t></is></c><c r="C1" t="s"><v>0</v></c></row>
<row r="2"><c r="A2"><v>1.2E1</v></c><c r="B2" s="1"><v>45292</v></c><c r="C2" t="str"><f>A2</f><v>x</v></c><c r="E2" t="s"><v>1</v></c></row>
<row r="3"><c r="A3" s="1"/></row>
<row r="5"><c r="A5" s="2"><v>7</v></c><c r="B5" t="e"><v>#N/A</v></c><c r="C5" t="b"><v>1</v></c></row>"""


def workbook(sheet: str = SHEET) -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<R><r Id="a" Target="worksheets/sheet1.xml"/><r Id="b" Target="/xl/worksheets/sheet2.xml"/></R>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="0&quot; days&quot;"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}><si><t>id</t></si><si><r><t>a </t></r><r><t>note</t></r><rPh><t>z</t></rPh></si></sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def test_cells_of_the_first_sheet_keep_place_and_meaning(spark):
    files = [("a", workbook()), ("cut", workbook()[:500]), ("none", None), ("empty", workbook(""))]
    got = scan_workbooks(spark.createDataFrame(files, "source_file string, content binary")).collect()
    assert [tuple(r)[:3] for r in got if r["source_file"] == "a"] == [
        ("a", 0, {"id": "12", "day": "2024-01-01", "id (C)": "x", "(E)": "a note"}), ("a", 3, {"id": "7", "id (C)": "true"})]
    assert {r["source_file"]: r["cells"] for r in got if r["error"]} == {"cut": None, "none": None}
    assert len(got) == 4


@pytest.mark.parametrize("value, is_date, text", [
    ("90071992547409931", False, "90071992547409931"), ("1.50", False, "1.5"), ("-3.0", False, "-3"),
    ("1", True, "1900-01-01"), ("59", True, "1900-02-28"), ("61", True, "1900-03-01"), ("45292.75", True, "2024-01-01 18:00:00")])
def test_number_text(value, is_date, text):
    assert number_text(value, is_date) == text


def test_delivered_dates_are_those_of_the_register(spark, smoke_dir):
    dates = ["project_start_date", "project_end_date"]
    register = ingest.clean_projects(spark, smoke_dir).select("project_id", *[F.col(c).alias(f"register_{c}") for c in dates])
    both = ingest.workbook_projects(spark, smoke_dir).join(register, "project_id").dropna(
        subset=[*dates, *[f"register_{c}" for c in dates]])
    assert both.count() > 0
    assert both.filter(" OR ".join(f"{c} != register_{c}" for c in dates)).isEmpty()
