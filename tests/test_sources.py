"""Raw file sources and report sinks: round trips, header drift, encodings."""

from __future__ import annotations

import os
import zipfile

import pytest

from labmu.operators import eqa, qc
from labmu.sources.writers import write_csv_per_assay


def write(path: str, text: str, encoding: str = "utf-8") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def xlsx(path: str, rows: list[list]) -> None:
    """Write a minimal one-sheet workbook (shared strings for text, numbers inline)."""
    strings: list[str] = []
    sheet_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml",
                      f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels",
                      '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml",
                      f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def test_per_assay_csv_survives_slash_in_names(spark, scratch_dir):
    df = spark.createDataFrame(
        [("Urine/Plasma screen", "B", 2, None), ("Urine/Plasma screen", "A", 1, 1.5), ("Amines µ", "C", 1, 2.0)],
        "assay string, measurand string, sort_order int, cv_pct double")
    out = os.path.join(scratch_dir, "report")
    write_csv_per_assay(df, out, ["sort_order"])
    back = spark.read.option("header", True).csv(out)
    got = sorted((r["assay"], r["measurand"], r["cv_pct"]) for r in back.collect())
    assert got == [("Amines µ", "C", "2.0"), ("Urine/Plasma screen", "A", "1.5"), ("Urine/Plasma screen", "B", None)]
    folders = [d for d in os.listdir(out) if d.startswith("assay=")]
    assert len(folders) == 2
    part = [f for f in os.listdir(os.path.join(out, "assay=Urine%2FPlasma screen")) if f.endswith(".csv")]
    assert len(part) == 1
    lines = open(os.path.join(out, "assay=Urine%2FPlasma screen", part[0]), encoding="utf-8").read().splitlines()
    assert lines == ["measurand,sort_order,cv_pct", "A,1,1.5", "B,2,"]


def test_one_file_per_assay_whatever_the_partitions(spark, scratch_dir):
    rows = [(f"Assay {i % 5}", f"m{i:04d}", i, float(i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "assay string, measurand string, sort_order int, cv_pct double")
    out = os.path.join(scratch_dir, "files")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        write_csv_per_assay(df.repartition(16), out, ["sort_order"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for i in range(5):
        folder = os.path.join(out, f"assay=Assay {i}")
        parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
        assert len(parts) == 1
        with open(os.path.join(folder, parts[0]), encoding="utf-8") as lines:
            assert [int(line.split(",")[1]) for line in list(lines)[1:]] == list(range(i, 2000, 5))


def test_column_missing_from_the_first_part_file(spark, scratch_dir):
    from labmu.sources.tables import read_table

    path = f"{scratch_dir}/eqa_results.parquet"
    columns = "scheme string, analyte string, specimen string, result string, target string"
    spark.createDataFrame([("S", "a", "1", "2", "3")], columns).coalesce(1).write.parquet(path)
    spark.createDataFrame([("S", "b", "1", "2", "3", 0.5)], columns + ", std_uncertainty double") \
        .coalesce(1).write.mode("append").parquet(path)
    got = {r["analyte"]: r["std_uncertainty"] for r in read_table(spark, scratch_dir, "eqa_results").collect()}
    assert got == {"a": None, "b": 0.5}


def test_missing_required_column_fails(spark, scratch_dir):
    from labmu.sources.tables import MissingColumnError, read_table

    folder = os.path.join(scratch_dir, "data")
    spark.createDataFrame([("t", "M1", "L1", 10)], "qc_test string, instrument string, lot string, n long") \
        .write.parquet(os.path.join(folder, "qc_lots.parquet"))
    with pytest.raises(MissingColumnError, match="mean"):
        read_table(spark, folder, "qc_lots")
    spark.createDataFrame([("t", "M1", "L1", 10, 1.0, 0.1)],
                          "qc_test string, instrument string, lot string, n long, mean double, uom double") \
        .write.mode("overwrite").parquet(os.path.join(folder, "qc_lots.parquet"))
    row = read_table(spark, folder, "qc_lots").first()
    assert row["intra"] is None and row["uom"] == 0.1


def test_absent_exclusion_list_reads_as_empty(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    from labmu.sources.tables import read_table

    empty = read_table(spark, scratch_dir, "eqa_exclusions", optional=True)
    assert empty.count() == 0 and empty.columns == ["scheme", "analyte", "specimen", "reason"]
    with pytest.raises(AnalysisException):
        read_table(spark, scratch_dir, "qc_lots")
