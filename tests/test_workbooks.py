import io
import zipfile

import pytest

from sensorlake.sources.workbooks import dedupe_header, parse_workbook, read_workbooks, to_station_sheet

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook():
    """A made-up workbook whose data sheet comes first in its order but lies in the second part."""
    shared = ["Rede", "Estação Norte", "Estação Sul", "Data/Hora", "PM25 (ug/m3)", "Status"]
    rows = [
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>',
        '<row r="2"><c r="B2" t="s"><v>1</v></c><c r="D2" t="s"><v>2</v></c></row>',
        '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="B3" t="s"><v>4</v></c><c r="C3" t="s"><v>5</v></c>'
        '<c r="D3" t="s"><v>4</v></c><c r="E3" t="s"><v>5</v></c></row>',
        '<row r="4"><c r="A4" t="inlineStr"><is><t>2025-01-01 00:00:00</t></is></c><c r="B4"><v>12.5</v></c>'
        '<c r="C4" t="inlineStr"><is><t>Ok</t></is></c><c r="E4" t="inlineStr"><is><t>InVld</t></is></c></row>',
        '<row r="6"><c r="A6" s="1"><v>45658.041666666664</v></c></row>',
    ]
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets><sheet name="Dados" r:id="b"/>'
                           '<sheet name="Notas" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{"".join(f"<si><t>{s}</t></si>" for s in shared)}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>',
    }
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return data.getvalue()


def test_header_suffixes():
    assert dedupe_header(["a", "b", "a", "a", None]) == ["a", "b", "a.1", "a.2", "Unnamed: 4"]


def test_first_sheet_sparse_cells_and_dates():
    header = ["Data/Hora", "PM25 (ug/m3)", "Status", "PM25 (ug/m3).1", "Status.1"]
    stations = ("Estação Norte", "Estação Sul")
    assert parse_workbook(workbook()) == [
        (4, *stations, header, ["2025-01-01 00:00:00", "12.5", "Ok", None, "InVld"]),
        (6, *stations, header, ["2025-01-01 01:00:00", None, None, None, None]),
    ]


@pytest.mark.parametrize("content", [None, b"", workbook()[:900]])
def test_missing_and_cut_off_files_have_no_rows(content):
    assert parse_workbook(content) == []


def test_read_workbooks_in_spark(spark, scratch):
    for name in ("a.xlsx", "b.xlsx"):
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(workbook())
    got = read_workbooks(spark, f"{scratch}/*.xlsx").collect()
    assert sorted((r["file_name"], r["row_no"]) for r in got) == [("a.xlsx", 4), ("a.xlsx", 6), ("b.xlsx", 4), ("b.xlsx", 6)]
    sheet = to_station_sheet(read_workbooks(spark, f"{scratch}/a.xlsx")).orderBy("row_no").first()
    assert (sheet["s1_pm25"], sheet["s1_pm25_status"], sheet["s2_pm25"], sheet["s2_pm25_status"]) == ("12.5", "Ok", None, "InVld")


def test_both_spellings_of_a_gas_header(spark):
    rows = [(["SO2_ug/m3 (ug/m3)", "Status"], ["1", "Ok"]), (["SO2 (ug/m3)", "Status SO2"], ["1", "Ok"])]
    sheet = to_station_sheet(spark.createDataFrame(rows, "header array<string>, cells array<string>"))
    assert [tuple(r) for r in sheet.select("s1_so2", "s1_so2_status", "s1_co").collect()] == [("1", "Ok", None)] * 2
