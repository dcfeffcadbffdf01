"""Smaller operators: scoping, completion, conditional mean, pivots, unions, previews."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labmu import schemas
from labmu.functions import blank_missing, conditional_mean
from labmu.operators import qc
from labmu.operators.common import complete_measurands, order_report, preview, select_scope
from tests import golden


def test_conditional_mean(spark):
    rows = [("a", 10.0), ("a", 19.0), ("b", 10.0), ("b", 20.0), ("c", 0.0), ("c", 5.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(conditional_mean("v").alias("m")).collect()}
    assert got == {"a": 14.5, "b": None, "c": None, "d": None}


def test_select_scope_and_completion(spark):
    data = qc.build_qc_data(golden.qc_lots(spark), golden.mappings(spark))
    assert {r["assay"] for r in select_scope(data, assay="U").collect()} == {"U"}
    assert select_scope(data, assay=["P", "F"]).select("assay").distinct().count() == 2
    pooled = qc.pool_lots(qc.filter_min_count(data))
    completed = complete_measurands(pooled, golden.mappings(spark))
    assert completed.count() == len(golden.MAPPINGS)
    ordered = [(r["assay"], r["measurand"]) for r in order_report(completed).collect()]
    assert ordered[:4] == [("F", "A"), ("P", "A"), ("P", "B"), ("P", "A/B")]


def test_wide_pivot_agrees_with_long_form(spark):
    data = qc.build_qc_data(golden.qc_lots(spark), golden.mappings(spark))
    long = select_scope(qc.lot_summary_long(data, golden.mappings(spark)), assay="P")
    lots = [(r["instrument"], r["lot"]) for r in long.where(F.col("lot").isNotNull())
            .select("instrument", "lot").distinct().orderBy("instrument", "lot").collect()]
    wide = qc.pivot_lots(long, lots)
    rows = {r["measurand"]: r.asDict() for r in wide.collect()}
    assert set(rows) == {"A", "B", "A/B", "C"}
    for r in long.where(F.col("lot").isNotNull()).collect():
        label = f"{r['instrument']} | {r['lot']}"
        for stat in qc.LOT_STATISTICS:
            assert rows[r["measurand"]][f"{label}_{stat}"] == r[stat]
    assert rows["C"]["M1 | L1_n"] is None
    with pytest.raises(Exception, match="two rows for lot"):
        qc.pivot_lots(long.union(long), lots).collect()


def test_preview_and_blanks(spark):
    lots = qc.normalize_qc_report(golden.qc_lots(spark))
    first = preview(lots, ["qc_test", "mean"], 3).collect()
    assert [(r["qc_test"], r["mean"]) for r in first] == [("tA", 40.0), ("tA", 50.0), ("tA", 100.0)]
    df = spark.createDataFrame([(1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(blank_missing("x")).collect()] == ["1.5", ""]
    assert schemas.QC_LOTS.fieldNames()[:3] == ["qc_test", "instrument", "lot"]
