"""Checks of the data behind the reports: instruments, gross errors and names."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labmu.operators.qc import DEFAULT_MIN_COUNT, filter_min_count
from labmu.session import ship_package

# Constants of the robust mean and standard deviation (ISO 13528, algorithm A).
FIRST_SPREAD, LIMIT, SPREAD = 1.483, 1.5, 1.134
SETTLED = 1e-10
# Names that differ by more edits are taken for different names.
MOST_EDITS = 2


def compare_instruments(qc_data: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Difference between two instruments over the lots that both measured, per measurand.

    It is stated in percent of the two means' average; ``instrument_a`` comes first by name.
    """
    lots = (filter_min_count(qc_data, min_count).where("mean > 0")
            .select("assay", "measurand", "qc_test", "lot", "instrument", "mean"))
    keys = ["assay", "measurand", "qc_test", "lot"]
    pairs = (lots.toDF(*keys, "instrument_a", "a").join(lots.toDF(*keys, "instrument_b", "b"), keys)
             .where("instrument_a < instrument_b")
             .withColumn("difference", 200.0 * (F.col("a") - F.col("b")) / (F.col("a") + F.col("b"))))
    return pairs.groupBy("assay", "measurand", "instrument_a", "instrument_b").agg(
        F.countDistinct("qc_test", "lot").alias("n_lots"), F.count("*").alias("n_pairs"),
        F.avg("difference").alias("difference_pct"), F.stddev_samp("difference").alias("difference_sd"))


def _median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    below, total = np.cumsum(counts[order]), counts.sum()
    return float(values[order][np.searchsorted(below, [(total + 1) // 2, total // 2 + 1])].mean())


def robust_mean(values: np.ndarray, counts: np.ndarray) -> tuple[float, float | None]:
    """Robust mean and standard deviation of values that occur ``counts`` times each."""
    total = int(counts.sum())
    mean = _median(values, counts)
    if total == 1:
        return mean, None
    spread = FIRST_SPREAD * _median(np.abs(values - mean), counts)
    while True:
        moved = np.clip(values, mean - LIMIT * spread, mean + LIMIT * spread)
        next_mean = float(moved @ counts) / total
        next_spread = SPREAD * float(np.sqrt((moved - next_mean) ** 2 @ counts / (total - 1)))
        change = max(abs(next_mean - mean), abs(next_spread - spread))
        mean, spread = next_mean, next_spread
        if change <= SETTLED * max(1.0, abs(mean), spread):
            return mean, spread


def robust_bias(specimens: DataFrame, mappings: DataFrame) -> DataFrame:
    """Robust mean and standard deviation of bias per measurand, gross errors included.

    Biases are rounded, so each measurand is reduced to counts of equal values first.
    """
    ship_package(specimens.sparkSession)
    keys = mappings.select("assay", "measurand", "scheme", "analyte").distinct()
    counts = (specimens.where("bias_pct is not null").join(keys, ["scheme", "analyte"])
              .groupBy("assay", "measurand", "bias_pct").agg(F.count("*").alias("n")))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        mean, spread = robust_mean(rows["bias_pct"].to_numpy(), rows["n"].to_numpy())
        return pd.DataFrame({"assay": rows["assay"][:1], "measurand": rows["measurand"][:1], "n_results": rows["n"].sum(),
                             "bias_pct": mean, "bias_sd": pd.Series([spread], rows.index[:1], float)})

    return counts.groupBy("assay", "measurand").applyInPandas(
        settle, "assay string, measurand string, n_results long, bias_pct double, bias_sd double")


def suggest_names(names: DataFrame, mapped: DataFrame, keys: list[str]) -> DataFrame:
    """The mapped names nearest to each name that isn't mapped, or NULL where none is near.

    ``mapped`` is the small mapping; ``names`` has the same columns and ``n_rows``.
    Names are compared within equal ``keys``, without outer blanks and in lower case.
    """
    unmapped = names.join(mapped, [*keys, "name"], "left_anti")
    edits = F.levenshtein(*(F.lower(F.trim(name)) for name in ("name", "suggestion")), MOST_EDITS)
    near = (unmapped.join(mapped.distinct().withColumnRenamed("name", "suggestion"), keys)
            .withColumn("distance", edits).where("distance >= 0")
            .withColumn("least", F.min("distance").over(Window.partitionBy(*keys, "name"))).where("distance = least"))
    return unmapped.join(near.select(*keys, "name", "suggestion", "distance"), [*keys, "name"], "left")
