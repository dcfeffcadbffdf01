"""A small hand-checkable laboratory case used by several tests.

Every number is chosen so the expected summaries can be worked out by hand:
it hits every grade, the count and range limits, urine and CSF routing, a
duplicate QC row, a non-numeric result, a bias of exactly 100 and a zero
target.  The names are invented for the test.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from labmu import schemas

BIG = 9999999.0

MAPPINGS = [
    # assay, measurand, sort_order, is_ratio, numerator, denominator, qc_test, scheme, analyte, lo, hi
    ("P", "A", 1, False, None, None, "tA", "S", "a", 1.0, 200.0),
    ("P", "B", 2, False, None, None, "tB", "S", "b", 0.0, BIG),
    ("P", "A/B", 3, True, "A", "B", None, None, None, 0.0, BIG),
    ("P", "C", 4, None, None, None, "tC", None, None, 5.0, BIG),
    ("U", "A", 1, False, None, None, "tA (Urine)", "S", "a", 0.0, BIG),
    ("F", "A", 1, False, None, None, "tA(CSF)", None, None, 0.0, BIG),
]

QC_LOTS = [
    # qc_test, instrument, lot, n, mean, uom, intra, inter, expanded
    ("tA", "M1", "L1", 20, 100.0, 4.0, None, None, None),
    ("tA", "M1", "L1", 20, 100.0, 4.0, None, None, None),
    ("tA", "AAA+", "L2", 10, 200.0, 16.0, None, None, None),
    ("tA", "M1", "L3", 9, 50.0, 10.0, None, None, None),
    ("tA", "M1", "L4", 30, 201.0, 2.0, None, None, None),
    ("tA", "AAA+", "AAU1", 12, 40.0, 4.0, None, None, None),
    ("tB", "M1", "L1", 15, 50.0, 4.0, None, None, None),
    ("tC", "M1", "L1", 25, 4.0, 1.0, None, None, None),
]

EQA = [
    # specimen, scheme, analyte, result, target, std_uncertainty
    ("2020.01", "S", "a", "107", "100", 4.0),
    ("2020.02", "S", "a", "110", "100", 4.0),
    ("2020.10", "S", "a", "113", "100", 4.0),
    ("2020.11", "S", "a", "<5", "100", 4.0),
    ("2020.12", "S", "a", "200", "100", 4.0),
    ("2020.01", "S", "b", "44", "50", None),
    ("2020.02", "S", "b", "50", "50", None),
    ("2020.03", "S", "b", "56", "50", None),
    ("2020.04", "S", "b", "3", "0", None),
    ("2020.01", "S", "z", "18", "10", 0.0),
]

TARGETS = [
    # assay, measurand, cv o/d/m, bias o/d/m, te o/d/m
    ("P", "A", 6.0, 8.0, 10.0, 4.0, 10.0, 12.0, 10.0, 15.0, 20.0),
    ("P", "B", 2.0, 4.0, 6.0, 1.0, 2.0, 3.0, None, 14.0, 20.0),
    ("P", "A/B", 2.0, 4.0, None, 2.0, 4.0, 6.0, 30.0, 40.0, 50.0),
    ("P", "D", 1.0, 2.0, 3.0, 1.0, 2.0, 3.0, 1.0, 2.0, 3.0),
]


def mappings(spark: SparkSession):
    return spark.createDataFrame(MAPPINGS, schemas.ASSAY_MAP)


def qc_lots(spark: SparkSession):
    return spark.createDataFrame(QC_LOTS, schemas.QC_LOTS)


def eqa_results(spark: SparkSession):
    rows = [(f"f{i // 5}.csv", i + 2, None, scheme, analyte, specimen, result, target, u, None, None)
            for i, (specimen, scheme, analyte, result, target, u) in enumerate(EQA)]
    return spark.createDataFrame(rows, schemas.EQA_RESULTS)


def perf_targets(spark: SparkSession):
    rows = [(a, m, None, None, *limits, "test") for a, m, *limits in TARGETS]
    return spark.createDataFrame(rows, schemas.PERF_TARGETS)


def exclusions(spark: SparkSession):
    return spark.createDataFrame([], schemas.EQA_EXCLUSIONS)
