"""Column expressions: rounding ties, numeric text, grades, exact means."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labmu.functions import (
    exact_mean,
    measurand_sentence,
    numeric_text,
    parse_numeric,
    percent_bias,
    percent_cv,
    rnd,
    total_error,
)


def one_column(spark, values, dtype=T.DoubleType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))


def test_round_scales_in_doubles_half_to_even(spark):
    df = one_column(spark, [1.015, 0.545, 0.125, -0.004, 2.5e-3, None])
    got = [r[0] for r in df.select(rnd("x", 2)).collect()]
    assert got[:3] == [1.01, 0.55, 0.12]
    assert got[3] == 0.0 and math.copysign(1.0, got[3]) == 1.0  # no negative zero
    assert got[4] == 0.0
    assert got[5] is None


def test_bias_rounding_drops_99_96(spark):
    df = spark.createDataFrame([(199.96, 100.0)], "r double, t double")
    assert df.select(percent_bias("r", "t")).first()[0] == 100.0


def test_zero_mean_and_zero_target_give_null(spark):
    df = spark.createDataFrame([(4.0, 0.0)], "u double, m double")
    assert df.select(percent_cv("u", "m"), percent_bias("u", "m")).first() == (None, None)


def test_numeric_text(spark):
    good = ["12.5", " 12.5", "12.5 ", "-3", "+4", ".5", "5.", "1e3", "2.5E-2"]
    # Deliberately malformed numbers, as they appear in result files.
    bad = ["<5", ">2000", "n/a", "", "NaN", "inf", "1d", "1_0", "0x1p3", "12,5", "1e", None, "- 3"]
    df = one_column(spark, good + bad, T.StringType())
    flags = [r[0] for r in df.select(numeric_text("x")).collect()]
    assert flags == [True] * len(good) + [False] * len(bad)
    values = [r[0] for r in one_column(spark, good, T.StringType()).select(parse_numeric("x")).collect()]
    assert values == [12.5, 12.5, 12.5, -3.0, 4.0, 0.5, 5.0, 1000.0, 0.025]


def test_total_error(spark):
    df = spark.createDataFrame([(6.0, -10.0), (None, 1.0)], "cv double, b double")
    assert [r[0] for r in df.select(total_error("cv", "b")).collect()] == [19.9, None]


def test_measurand_sentence(spark):
    df = one_column(spark, ["multiple", "Multiple", "Cortisol", None], T.StringType())
    got = [r[0] for r in df.select(measurand_sentence("x")).collect()]
    assert got[0].startswith("The measurands for the procedure")
    assert got[1] == "The measurand is the Multiple"
    assert got[2] == "The measurand is the Cortisol"
    assert got[3] is None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-5000, max_value=5000), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=6))
def test_exact_mean_ignores_partitioning(spark, units, parts):
    values = [u / 10.0 for u in units]
    df = one_column(spark, values).repartition(parts)
    got = df.agg(exact_mean("x", 1)).first()[0]
    assert got == (sum(units) / len(units)) / 10.0


def test_exact_mean_of_nothing_is_null(spark):
    df = one_column(spark, [None, None])
    assert df.agg(exact_mean(F.col("x"), 2)).first()[0] is None
