"""Report exports: one file per valid assay, blanks for missing values, status per assay."""

from __future__ import annotations

import glob
import os

import pytest

from labmu import schemas
from labmu.plans import eqa_jobs, qc_jobs
from tests import golden


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports-data"))
    # Assay "Q/R" maps one measurand twice, so every report must leave it out.
    mappings = golden.MAPPINGS + [("Q/R", "X", 1, False, None, None, "tA", None, None, 0.0, 9999999.0),
                                  ("Q/R", "X", 2, False, None, None, "tA", None, None, 0.0, 9999999.0)]
    tables = {
        "assay_map": spark.createDataFrame(mappings, schemas.ASSAY_MAP),
        "qc_lots": golden.qc_lots(spark),
        "eqa_results": golden.eqa_results(spark),
        "eqa_exclusions": golden.exclusions(spark),
        "perf_targets": golden.perf_targets(spark),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def csv_lines(folder: str) -> list[str]:
    parts = sorted(glob.glob(os.path.join(folder, "*.csv")))
    lines = []
    for i, part in enumerate(parts):
        text = open(part, encoding="utf-8").read().splitlines()
        lines += text if i == 0 else text[1:]
    return lines


def status(spark, out: str) -> dict:
    return {r["assay"]: (r["status"], r["reason"]) for r in spark.read.parquet(f"{out}/status").collect()}


def test_qc_summary_export(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "qc")
    rows = qc_jobs.qc_summary_export(spark, data_dir, out_dir=out)
    assert {r["assay"] for r in rows.collect()} == {"P", "U", "F"}
    folders = sorted(os.listdir(f"{out}/files"))
    assert [f for f in folders if f.startswith("assay=")] == ["assay=F", "assay=P", "assay=U"]
    lines = csv_lines(f"{out}/files/assay=P")
    assert lines[0] == "measurand,sort_order,instrument,lot,n,mean,uom,cv_pct,expanded_cv_pct"
    assert lines[1] == "A,1,AAA+,L2,10,200.0,16.0,8.0,"
    assert lines[-1] == "C,4,All instrument,All lots,,,,,"
    assert status(spark, out) == {"P": ("exported", None), "U": ("exported", None), "F": ("exported", None),
                                  "Q/R": ("failed", "duplicate measurand")}


def test_eqa_summary_export(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "eqa")
    eqa_jobs.eqa_summary_export(spark, data_dir, out_dir=out)
    lines = csv_lines(f"{out}/files/assay=P")
    assert [line.split(",")[0] for line in lines[1:]] == ["A", "B", "A/B", "C"]
    assert lines[4].startswith("C,4,0,,,")
    assert status(spark, out)["P"] == ("exported", None)
