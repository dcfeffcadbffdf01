"""Hand-worked expected values for imprecision, bias and graded performance."""

from __future__ import annotations

import pytest

from labmu import schemas
from labmu.operators import documents, eqa, qc
from tests import golden


def by_key(df):
    return {(r["assay"], r["measurand"]): r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def qc_data(spark):
    return qc.build_qc_data(golden.qc_lots(spark), golden.mappings(spark))


@pytest.fixture(scope="module")
def eqa_data(spark):
    return eqa.build_eqa_data(golden.eqa_results(spark), golden.exclusions(spark), golden.mappings(spark))


def test_qc_data_rows(qc_data):
    # 8 rows, 10 after routing; duplicate, count-too-low kept here, above and below range dropped.
    assert qc_data.count() == 7
    assert qc.filter_min_count(qc_data, 10).count() == 6


def test_imprecision(spark, qc_data):
    got = by_key(qc.imprecision(qc_data, golden.mappings(spark), 10))
    expected = {
        ("P", "A"): (30, 10.0, 6.0, 12.0),
        ("P", "B"): (15, 4.0, 8.0, 16.0),
        ("P", "A/B"): (None, None, 10.0, 20.0),
        ("P", "C"): (None, None, None, None),
        ("U", "A"): (12, 4.0, 10.0, 20.0),
        ("F", "A"): (22, 10.0, 9.0, 18.0),
    }
    assert set(got) == set(expected)
    for key, (n, uom, cv, exp) in expected.items():
        row = got[key]
        assert (row["n"], row["uom"], row["cv_pct"], row["expanded_cv_pct"]) == (n, uom, cv, exp), key


def test_bias_summary(spark, eqa_data):
    got = by_key(eqa.summary(eqa_data, golden.mappings(spark)))
    expected = {
        ("P", "A"): (3, 100.0, 100.0, 10.0, 3.0, 4.0, 5.0, 10.0),
        ("P", "B"): (3, 50.0, 50.0, 0.0, 12.0, 0.0, 12.0, 24.0),
        ("P", "A/B"): (0, None, None, 10.0, None, None, 13.0, 26.0),
        ("P", "C"): (0, None, None, None, None, None, None, None),
        ("U", "A"): (3, 100.0, 100.0, 10.0, 3.0, 4.0, 5.0, 10.0),
        ("F", "A"): (0, None, None, None, None, None, None, None),
    }
    cols = ["n_specimens", "target_min", "target_max", "bias_pct", "bias_sd", "target_u_pct",
            "combined_u_pct", "expanded_u_pct"]
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert tuple(got[key][c] for c in cols) == values, key


def test_document_tables(spark, qc_data, eqa_data):
    # Requests made up for the test; the last three cover nothing.
    asked = [("1", "P", "multiple"), ("1", "P", "A"), ("1", "P", "multiple"), ("2", "U", "A"),
             ("3", "P", "a"), ("4", "F", None), ("5", "p", "multiple")]
    requests = spark.createDataFrame(
        [(no, "name", assay, None, None, measurand, None, None) for no, assay, measurand in asked], schemas.DOC_REQUESTS)
    m = golden.mappings(spark)
    got = documents.document_tables(requests, qc.imprecision(qc_data, m, 10, keep_sort_order=True), eqa.summary(eqa_data, m))
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[3])) == [
        ("1", "P", "A", 1, 30, 6.0, 12.0, 3, 10.0, 10.0),
        ("1", "P", "B", 2, 15, 8.0, 16.0, 3, 0.0, 24.0),
        ("1", "P", "A/B", 3, None, 10.0, 20.0, 0, 10.0, 26.0),
        ("1", "P", "C", 4, None, None, None, 0, None, None),
        ("2", "U", "A", 1, 12, 10.0, 20.0, 3, 10.0, 10.0),
    ]


def test_unmapped_and_review_rows(spark):
    specimens = eqa.specimen_bias(golden.eqa_results(spark))
    review = eqa.review_outliers(eqa.drop_outliers(specimens)).collect()
    assert [(r["analyte"], r["bias_pct"]) for r in review] == [("z", 80.0)]
    gross = eqa.gross_outliers(specimens).collect()
    assert sorted(r["specimen"] for r in gross) == ["2020.04", "2020.12"]
    retained = eqa.drop_outliers(specimens)
    unmapped = eqa.unmapped_results(retained, golden.mappings(spark)).collect()
    assert [(r["analyte"], r["n_results"]) for r in unmapped] == [("z", 1)]


def test_specimen_ids_stay_text(spark):
    specimens = eqa.specimen_bias(golden.eqa_results(spark))
    assert "2020.10" in {r["specimen"] for r in specimens.collect()}


def test_ratio_cv_uses_operand_pools(spark, qc_data):
    rows = qc.ratio_cv(qc_data, golden.mappings(spark), 10).collect()
    assert [(r["measurand"], r["cv_num"], r["cv_den"], r["cv_pct"]) for r in rows] == [("A/B", 6.0, 8.0, 10.0)]
