"""Properties that must hold whatever the data: order, partitioning, duplicates, scope."""

from __future__ import annotations
from pyspark.sql import functions as F
from labmu.operators import eqa, qc
from labmu.operators.common import select_scope
from labmu.plans import qc_jobs
from labmu.sources.tables import LabTables


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_results_ignore_order_and_partitioning(spark, sf001):
    t = LabTables(spark, sf001)
    base_qc = qc.imprecision(qc.build_qc_data(t.qc_lots(), t.assay_map()), t.assay_map())
    shuffled = t.qc_lots().orderBy(F.rand(7)).repartition(5)
    again_qc = qc.imprecision(qc.build_qc_data(shuffled, t.assay_map()), t.assay_map())
    assert rows(base_qc) == rows(again_qc)
    base_eqa = eqa.summary(eqa.build_eqa_data(t.eqa_results(), t.eqa_exclusions(), t.assay_map()), t.assay_map())
    moved = t.eqa_results().orderBy(F.rand(3)).repartition(3)
    again_eqa = eqa.summary(eqa.build_eqa_data(moved, t.eqa_exclusions(), t.assay_map()), t.assay_map())
    assert rows(base_eqa) == rows(again_eqa)


def test_repeated_qc_rows_change_nothing(spark, sf001):
    t = LabTables(spark, sf001)
    once = qc.build_qc_data(t.qc_lots(), t.assay_map())
    twice = qc.build_qc_data(t.qc_lots().unionByName(t.qc_lots()), t.assay_map())
    assert rows(once) == rows(twice)


def test_all_assays_equal_one_assay_at_a_time(spark, sf001):
    t = LabTables(spark, sf001)
    data = qc.build_qc_data(t.qc_lots(), t.assay_map())
    whole = qc.imprecision(data, t.assay_map())
    for assay in ["Amine profile (Plasma)", "Amine profile (CSF)"]:
        alone = qc.imprecision(select_scope(data, assay=assay), select_scope(t.assay_map(), assay=assay))
        assert rows(alone) == rows(select_scope(whole, assay=assay))


def test_ratio_cv_at_least_either_operand(spark, sf001):
    ratios = qc_jobs.qc_ratio_cv(spark, sf001).where(F.col("cv_pct").isNotNull()).collect()
    assert ratios
    for r in ratios:
        assert r["cv_pct"] >= max(r["cv_num"], r["cv_den"]) - 1e-12


def test_fact_rows_are_never_shuffled_for_dimension_joins(spark, sf001):
    t = LabTables(spark, sf001)
    eqa_plan = eqa.build_eqa_data(t.eqa_results(), t.eqa_exclusions(), t.assay_map()) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in eqa_plan
    assert "SortMergeJoin" not in eqa_plan
    assert eqa_plan.count("BroadcastHashJoin") >= 2
    qc_plan = qc.build_qc_data(t.qc_lots(), t.assay_map())._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in qc_plan and "BroadcastHashJoin" in qc_plan
