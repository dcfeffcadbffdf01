"""Jobs without reference SQL, checked against plain Python over the odd tables."""

from __future__ import annotations

import math
import os
import re

import pandas as pd

from labmu.plans import document_jobs, qc_jobs

FIELDS = ["mu_doc_no", "mu_doc_name", "assay_name", "assay_sop_doc_no", "assay_sop_name",
          "qc_start_date", "qc_end_date"]


def _text(v):
    return "" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v)


def expected_body(template: str, row: dict) -> str:
    measurand = row["measurand"]
    if measurand is None:
        sentence = ""
    elif measurand == "multiple":
        sentence = "The measurands for the procedure are described in the following table:"
    else:
        sentence = "The measurand is the " + measurand
    values = {f"«{name}»": _text(row[name]) for name in FIELDS}
    values["«measurand»"] = sentence
    return re.sub(r"«[^«»]*»", lambda m: values.get(m.group(0), m.group(0)), template)


def test_render_documents_matches_python(spark, odd, scratch_dir):
    requests = pd.read_parquet(os.path.join(odd, "mu_doc_requests.parquet"))
    templates = pd.read_parquet(os.path.join(odd, "mu_templates.parquet"))
    template = templates.loc[templates.template_id == "standard", "body"].iloc[0]
    records = requests.astype(object).where(requests.notna(), None).to_dict("records")
    want = sorted((r["mu_doc_no"], None if r["mu_doc_name"] is None else r["mu_doc_name"] + ".docx",
                   expected_body(template, r)) for r in records)
    got = sorted(tuple(r) for r in document_jobs.render_documents(
        spark, odd, out_dir=os.path.join(scratch_dir, "docs")).collect())
    assert got == want


def test_preview_is_the_first_rows_in_order(spark, odd):
    lots = pd.read_parquet(os.path.join(odd, "qc_lots.parquet"))
    keys = sorted(((t, m) for t, m in zip(lots.qc_test, lots["mean"])),
                  key=lambda k: (k[0], math.isnan(k[1]) if k[1] is not None else True, k[1] if k[1] == k[1] else 0))
    got = qc_jobs.qc_report_preview(spark, odd, 5).collect()
    got_keys = [(r["qc_test"], r["mean"]) for r in got]
    want = [(t, None if (m is None or m != m) else m) for t, m in keys[:5]]
    assert got_keys == want


def test_one_file_per_document(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "docs")
    rows = document_jobs.render_documents(spark, odd, out_dir=out).collect()
    folders = [f for f in os.listdir(os.path.join(out, "files")) if f.startswith("document=")]
    assert len(folders) == len(rows)
    bodies = []
    for folder in folders:
        parts = [p for p in os.listdir(os.path.join(out, "files", folder)) if p.startswith("part-")]
        assert len(parts) == 1
        bodies.append(open(os.path.join(out, "files", folder, parts[0]), encoding="utf-8").read()[:-1])
    assert sorted(bodies) == sorted(r["body"] for r in rows)
