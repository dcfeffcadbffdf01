"""Documents, mapping rules, assay status and plan shape."""

from __future__ import annotations

from labmu import schemas
from labmu.operators import documents, qc
from labmu.operators.mappings import mapping_issues, mapping_problems, valid_mappings
from tests import golden

# Request rows invented for the test; one value contains a placeholder.
REQUESTS = [
    ("MU-1", "Doc «assay_name»", "Amines µ", "SOP-1", "Procédure – A", "multiple", "01/01/2025", "31/12/2025"),
    ("MU-2", "Doc «assay_name»", "Sterols", None, "SOP name", "Cortisol", "2025-01-01", None),
    ("MU-3", "Other", "Ketones", "SOP-3", "S", None, "1 Jan 2025", "31 Dec 2025"),
]
TEMPLATE = "No «mu_doc_no»: «mu_doc_name» / «assay_name» («assay_sop_doc_no») «measurand». «unknown» «qc_end_date»"


def test_render_is_literal_and_keeps_every_row(spark):
    requests = spark.createDataFrame(REQUESTS, schemas.DOC_REQUESTS)
    templates = spark.createDataFrame([("standard", TEMPLATE), ("short", "x")], schemas.TEMPLATES)
    rendered = documents.number_copies(documents.render_documents(requests, templates))
    rows = {r["mu_doc_no"]: r for r in rendered.collect()}
    assert len(rows) == 3
    assert rows["MU-1"]["body"] == (
        "No MU-1: Doc «assay_name» / Amines µ (SOP-1) The measurands for the procedure are described "
        "in the following table:. «unknown» 31/12/2025")
    assert rows["MU-2"]["body"] == "No MU-2: Doc «assay_name» / Sterols () The measurand is the Cortisol. «unknown» "
    assert rows["MU-3"]["body"].endswith(" . «unknown» 31 Dec 2025")
    assert sorted((r["file_name"], r["copy_no"]) for r in rows.values()) == [
        ("Doc «assay_name».docx", 1), ("Doc «assay_name».docx", 2), ("Other.docx", 1)]


def test_mapping_rules(spark):
    rows = list(golden.MAPPINGS) + [
        ("Q", "X", 1, False, None, None, "tX", None, None, 0.0, 1.0),
        ("Q", "X", 2, False, None, None, "tY", None, None, 0.0, 1.0),
        ("R", "Y/Z", 1, True, "Y", "Z", None, None, None, 0.0, 1.0),
        ("R", "Y", 2, False, None, None, None, None, None, 0.0, 1.0),
        ("T", "W/", 1, True, "W", None, None, None, None, 0.0, 1.0),
        ("T", "W", 2, False, None, None, "tW", None, None, 0.0, 1.0),
    ]
    m = spark.createDataFrame(rows, schemas.ASSAY_MAP)
    problems = {(r["assay"], r["measurand"]): r["problem"] for r in mapping_problems(m).collect()}
    assert problems[("Q", "X")] == "duplicate measurand"
    assert problems[("R", "Y/Z")] == "unknown operand"
    assert problems[("T", "W/")] == "missing operand"
    assert problems[("P", "A/B")] is None and problems[("P", "C")] is None
    issues = {(r["assay"], r["measurand"], r["problem"]) for r in mapping_issues(m).collect()}
    assert ("R", "Y", "unmapped measurand") in issues
    assert ("Q", "X", "duplicate measurand") in issues
    assert {r["assay"] for r in valid_mappings(m).collect()} == {"P", "U", "F"}
