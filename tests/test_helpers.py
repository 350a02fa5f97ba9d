"""Generic readers and column helpers on small inputs built here."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F
from burdenkit.sources.tables import read_file_set, read_parquet_union
from burdenkit.sources.workbooks import index_rows, read_workbooks

# A tiny workbook, made up for the test: its first sheet is stored as the second file.
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PARTS = {
    "xl/workbook.xml": f"""<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="Table" sheetId="1" r:id="b"/>
<sheet name="Notes" sheetId="2" r:id="a"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships><Relationship Id="a" Type="{LINKS}/worksheet"
Target="worksheets/sheet1.xml"/><Relationship Id="b" Type="{LINKS}/worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>""",
    "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData><row><c><v>7</v></c></row></sheetData></worksheet>",
    "xl/worksheets/sheet2.xml": f"""<worksheet {MAIN}><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2"/></row>
<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>1234</v></c><c r="D3" t="inlineStr"><is><t></t></is></c></row>
<row r="4"><c r="A4" t="inlineStr"><is><t>.85+</t></is></c><c r="B4" t="s"><v>2</v></c></row>
</sheetData></worksheet>""",
    "xl/sharedStrings.xml": f"""<sst {MAIN}><si><t xml:space="preserve"> title </t></si>
<si><r><t>.Under </t></r><r><t>5 years</t></r><rPh><t>hint</t></rPh></si><si><t>1,000</t></si></sst>""",
}


def test_read_workbooks(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    with zipfile.ZipFile(folder / "Wenlène Shore_pop_by_sex_and_age_2010-2019.xlsx", "w") as zf:
        for name, part in PARTS.items():
            zf.writestr(name, part)
    (folder / "broken.xlsx").write_bytes(b"PK")
    rows = sorted(read_workbooks(spark, str(folder)).collect(), key=lambda r: r["row_idx"])
    assert [(r["row_idx"], r["cells"]) for r in rows] == [
        (0, [" title ", None, None]), (2, [".Under 5 years", None, "1234"]), (3, [".85+", "1,000", None])]
    assert rows[0]["source_file"] == "Wenlène Shore_pop_by_sex_and_age_2010-2019.xlsx"
    again = index_rows(read_workbooks(spark, str(folder)), "row_idx > 0").collect()
    assert sorted(r["row_idx"] for r in again) == [0, 1]



def test_read_file_set_labels(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    # File names and contents made up for the test.
    for name in ["Norvale totals.csv", "2020 report.csv", "skip_me.csv", "notes.txt"]:
        (folder / name).write_text("a,b\n1,2\n")
    df = read_file_set(spark, str(folder), "*.csv", exclude="^skip")
    got = sorted((r["source_file"], r["label"]) for r in df.select("source_file", "label").collect())
    assert got == [("2020 report.csv", "Unknown"), ("Norvale totals.csv", "Norvale totals")]


def test_read_parquet_union(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(os.path.join(tmp_path, "p1"))
    spark.createDataFrame([(2, 3.5)], "a int, c double").write.parquet(os.path.join(tmp_path, "p2"))
    df = read_parquet_union(spark, [os.path.join(tmp_path, "p1"), os.path.join(tmp_path, "p2")])
    assert sorted(df.columns) == ["a", "b", "c"] and df.count() == 2


def test_update_from_and_where(spark):
    from burdenkit.operators.update import update_from, update_where

    # Rows made up for the test.
    target = spark.createDataFrame([(1, "per 100,000"), (2, "%"), (3, None)], "LogID long, unit string")
    source = spark.createDataFrame([(1, 10), (3, 30)], "LogID long, Population long")
    filled = {r["LogID"]: r["Population"] for r in update_from(target, source, "LogID", ["Population"]).collect()}
    assert filled == {1: 10, 2: None, 3: 30}
    fixed = update_where(target, F.col("unit") == "per 100,000", {"unit": F.lit("cases per 100,000")})
    assert sorted((r["LogID"], r["unit"]) for r in fixed.collect()) == [
        (1, "cases per 100,000"), (2, "%"), (3, None)]
