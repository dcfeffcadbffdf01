"""Hand-worked rows for what is easily lost: null keys, lone filters, tiny and huge values."""

from __future__ import annotations

from pyspark.sql import functions as F
from labmu.functions import decimal_mean, exact_mean, numeric_text
from labmu.operators import eqa, qc
from labmu.operators.mappings import assays_without_eqa
from labmu.plans import eqa_jobs, qc_jobs
from labmu.sources.tables import LabTables
from tests import golden


def save(spark, folder: str) -> str:
    golden.mappings(spark).write.parquet(f"{folder}/assay_map.parquet")
    golden.qc_lots(spark).write.parquet(f"{folder}/qc_lots.parquet")
    golden.eqa_results(spark).write.parquet(f"{folder}/eqa_results.parquet")
    return folder


def test_mean_of_tiny_and_huge_values(spark):
    df = spark.createDataFrame([("t", 3e-13), ("t", 4e-13), ("h", 1e27), ("h", 3e27), ("n", None), ("x", 0.1), ("x", 0.3)],
                               "g string, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(decimal_mean("v").alias("m")).collect()}
    assert abs(got["t"] - 3.5e-13) < 1e-25 and got["h"] == 2e27 and got["n"] is None and got["x"] == 0.2


def test_numbers_end_with_their_digits(spark):
    df = spark.createDataFrame([("12.5",), ("12.5\n",), ("\n12.5",), (" 12.5 ",), ("1e3",), ("1d",)], "v string")
    assert [r[0] for r in df.select(numeric_text("v")).collect()] == [True, False, False, True, True, False]


def test_drilldown_applies_each_filter_alone(spark, scratch_dir):
    folder = save(spark, f"{scratch_dir}/a")
    everything = eqa_jobs.eqa_specimen_drilldown(spark, folder).count()
    assert eqa_jobs.eqa_specimen_drilldown(spark, folder, scheme="none such").count() == 0
    one = eqa_jobs.eqa_specimen_drilldown(spark, folder, analyte="a")
    assert 0 < one.count() < everything


def test_outputs_of_two_folders_stay_apart(spark, scratch_dir):
    first = save(spark, f"{scratch_dir}/a")
    second = f"{scratch_dir}/b"
    golden.mappings(spark).write.parquet(f"{second}/assay_map.parquet")
    golden.qc_lots(spark).limit(0).write.parquet(f"{second}/qc_lots.parquet")
    a, b = qc_jobs.qc_data_build(spark, first), qc_jobs.qc_data_build(spark, second)
    assert a.count() == 7 and b.count() == 0


def test_rejected_lots(spark):
    lots = spark.createDataFrame(
        [("tA", "M1", "L1", 20, 100.0, 1.0), ("tA", "M1", "L2", 20, 5000.0, 1.0), ("tA", "M1", "L3", 20, None, 1.0),
         ("zz", "M1", "L4", 20, 1.0, 1.0)], "qc_test string, instrument string, lot string, n long, mean double, uom double")
    mapping = spark.createDataFrame(
        [("P", "A", 1, False, None, None, "tA", None, None, 1.0, 200.0)], golden.mappings(spark).schema)
    got = sorted((r["lot"], r["assay"] or "", r["reason"]) for r in qc.rejected_lots(lots, mapping).collect())
    assert got == [("L2", "P", "out of range"), ("L3", "P", "out of range"), ("L4", "", "unmapped")]


def test_every_mapped_assay_has_a_status(spark, scratch_dir):
    folder, out = save(spark, f"{scratch_dir}/a"), f"{scratch_dir}/out"
    qc_jobs.qc_summary_export(spark, folder, out_dir=out)
    named = {r["assay"] for r in spark.read.parquet(f"{out}/status").collect()}
    assert named == {r["assay"] for r in golden.mappings(spark).select("assay").distinct().collect()}


def test_lot_summary_never_shuffles_lots_for_the_mapping(spark):
    data = qc.build_qc_data(golden.qc_lots(spark), golden.mappings(spark))
    rows = qc.lot_summary_long(data, golden.mappings(spark))
    assert rows.where(F.col("lot").isNull()).count() > 0
    keys = [(r["assay"], r["measurand"]) for r in rows.select("assay", "measurand").distinct().collect()]
    assert len(keys) == len(set(keys))


def test_mean_of_values_near_zero_is_no_error(spark):
    df = spark.createDataFrame([("lot", 1e22), ("lot", 3e22), ("usual", 0.1), ("usual", 0.2), ("mixed", 1e22), ("mixed", 0.1), ("none", None)],
                               "g string, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean("v", 2).alias("m")).collect()}
    assert got["lot"] == 2e22 and got["usual"] == 0.15 and got["mixed"] == 5e21 and got["none"] is None
    lots = spark.createDataFrame([("A", "m", 10, 1e20, 1e22)], "assay string, measurand string, n long, uom double, cv_pct double")
    assert qc.pool_lots(lots).first()["cv_pct"] == 1e22


def test_hand_worked_series_and_trend(spark):
    m, specimens = golden.mappings(spark), eqa.specimen_bias(golden.eqa_results(spark))
    retained = eqa.drop_outliers(specimens)
    data = eqa.map_eqa_results(retained, m)
    of_b = [(50.0, -12.0), (50.0, 0.0), (50.0, 12.0)]
    of_a = [(100.0, 7.0), (100.0, 10.0), (100.0, 13.0)]
    by_scheme = sorted((r["analyte"], r["target"], r["bias_pct"]) for r in eqa.scheme_series(retained, "S").collect())
    assert by_scheme == [("a", *p) for p in of_a] + [("b", *p) for p in of_b] + [("z", 10.0, 80.0)]
    by_assay = sorted((r["assay"], r["measurand"], r["target"], r["bias_pct"]) for r in eqa.assay_series(data).collect())
    assert by_assay == [("P", "A", *p) for p in of_a] + [("P", "B", *p) for p in of_b] + [("U", "A", *p) for p in of_a]
    assert [r["assay"] for r in assays_without_eqa(m).collect()] == ["F"]
    refused = eqa.non_numeric_results(golden.eqa_results(spark)).collect()
    assert [(r["specimen"], r["reason"]) for r in refused] == [("2020.11", "result")]
    points = [("X", "m", 1.0, t, b) for t, b in [(1.0, 1.0), (2.0, 3.0), (3.0, 5.0)]] + [("X", "k", 1.0, 7.0, 1.0)]
    lines = eqa.bias_trend(spark.createDataFrame(points, "assay string, measurand string, result double, target double, bias_pct double"))
    got = {r["measurand"]: (r["n_points"], r["slope"], r["intercept"]) for r in lines.collect()}
    assert got["k"] == (1, None, None) and got["m"][0] == 3
    assert abs(got["m"][1] - 2.0) < 1e-12 and abs(got["m"][2] + 1.0) < 1e-12


def test_results_and_lots_are_read_once(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        t = LabTables(spark, sf001)
        matched = eqa.match_results(eqa.specimen_bias(t.eqa_results()), t.assay_map())
        plan = matched._jdf.queryExecution().executedPlan().toString()
        assert plan.count("eqa_results.parquet") == 1 and "Exchange hashpartitioning" not in plan
        pooled = qc.imprecision(qc.build_qc_data(t.qc_lots(), t.assay_map()), t.assay_map())
        assert pooled._jdf.queryExecution().executedPlan().toString().count("qc_lots.parquet") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
