"""Bias statistics by month from sums that are kept for each result file.

Counts and sums of whole tenths add up exactly, so the statistics of any months follow
from the sums of their files, whatever the order in which the files arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labmu.functions import combined_uncertainty
from labmu.operators import eqa
from labmu.operators.mappings import normalize_mappings

TENTHS = 10.0
# Values with more tenths than this are summed as doubles beside the whole numbers.
LARGE = 1e9
SUMS = ["n", "bias", "bias_squares", "uncertainty", "uncertainty_large", "n_uncertainty"]


def file_sums(results: DataFrame, exclusions: DataFrame, mappings: DataFrame) -> DataFrame:
    """Sums over the retained results of each file, measurand and month of the file."""
    month = F.trunc(F.col("file_modified").cast("date"), "month")
    numeric = eqa.with_specimen_bias(eqa.numeric_results(results.withColumn("month", month), "month"))
    retained = eqa.drop_outliers(eqa.exclude_specimens(numeric, exclusions))
    keys = normalize_mappings(mappings).select("assay", "measurand", "scheme", "analyte")
    bias, uncertainty = (F.rint(F.col(c) * TENTHS) for c in ("bias_pct", "target_u_pct"))
    large = F.abs(uncertainty) >= LARGE
    return (retained.join(keys, ["scheme", "analyte"])
            .select("source_file", "assay", "measurand", "month", bias.cast("long").alias("bias"),
                    F.when(large, 0.0).otherwise(uncertainty).cast("long").alias("small"), F.when(large, uncertainty).otherwise(0.0).alias("large"))
            .groupBy("source_file", "assay", "measurand", "month")
            .agg(F.count("*").alias("n"), F.sum("bias").alias("bias"), F.sum(F.col("bias") * F.col("bias")).alias("bias_squares"),
                 F.sum("small").alias("uncertainty"), F.sum("large").alias("uncertainty_large"), F.count("small").alias("n_uncertainty")))


def monthly_bias(sums: DataFrame) -> DataFrame:
    """Bias statistics of each measurand over all results up to the end of each month."""
    months = sums.groupBy("assay", "measurand", "month").agg(*(F.sum(c).alias(c) for c in SUMS))
    so_far = Window.partitionBy("assay", "measurand").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = months.select("assay", "measurand", "month", F.col("n").alias("n_new"), *(F.sum(c).over(so_far).alias(c) for c in SUMS))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    # n times the sum of squared deviations, in whole numbers.
    spread = (exact("n") * exact("bias_squares") - exact("bias") * exact("bias")).cast("double")
    n = F.col("n").cast("double")
    uncertainty = F.try_divide(F.col("uncertainty").cast("double") + F.col("uncertainty_large"), F.col("n_uncertainty").cast("double"))
    return (total.withColumn("bias_sd", F.sqrt(F.try_divide(spread, n * (n - 1))) / TENTHS)
            .withColumn("target_u_pct", uncertainty / TENTHS)
            .select("assay", "measurand", "month", "n_new", F.col("n").alias("n_specimens"),
                    (F.col("bias").cast("double") / n / TENTHS).alias("bias_pct"), "bias_sd", "target_u_pct",
                    combined_uncertainty("bias_sd", "target_u_pct").alias("combined_u_pct")))
