"""Assay mapping: normalisation, rule checks and the set of valid assays.

The mapping is a small fixed dimension table (one row per assay and
measurand).  Every check here is a window or aggregate over it; nothing is
collected to the driver.  Spark broadcasts it in joins with fact tables
because its scan is far below the broadcast size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DUPLICATE_MEASURAND = "duplicate measurand"
UNKNOWN_OPERAND = "unknown operand"
MISSING_OPERAND = "missing operand"
UNMAPPED_MEASURAND = "unmapped measurand"

MAPPING_COLUMNS = ["assay", "measurand", "sort_order", "is_ratio", "ratio_numerator",
                   "ratio_denominator", "qc_test", "scheme", "analyte",
                   "range_lower", "range_upper"]


def normalize_mappings(mappings: DataFrame) -> DataFrame:
    """A blank ratio flag means 'not a ratio'; text is kept exactly."""
    return mappings.withColumn("is_ratio", F.coalesce(F.col("is_ratio"), F.lit(False)))


def _rule_flags(mappings: DataFrame) -> DataFrame:
    """Add boolean columns for each rule a mapping row breaks.

    One window over the assay gathers its measurand names (a list bounded by
    the mapping, not by the data), so every rule is checked in a single pass
    with one shuffle of the small mapping table.
    """
    m = normalize_mappings(mappings)
    names = F.collect_list("measurand").over(Window.partitionBy("assay"))
    flagged = m.withColumn("_names", names)
    same_name = F.size(F.filter(F.col("_names"), lambda x: x == F.col("measurand")))
    is_ratio = F.col("is_ratio")
    num, den = F.col("ratio_numerator"), F.col("ratio_denominator")
    num_unknown = num.isNotNull() & ~F.array_contains(F.col("_names"), num)
    den_unknown = den.isNotNull() & ~F.array_contains(F.col("_names"), den)
    return (flagged
            .withColumn("_duplicate", same_name > 1)
            .withColumn("_unknown", is_ratio & (num_unknown | den_unknown))
            .withColumn("_missing", is_ratio & (num.isNull() | den.isNull()))
            .withColumn("_unmapped", ~is_ratio & F.col("qc_test").isNull() & F.col("analyte").isNull())
            .drop("_names"))


def mapping_problems(mappings: DataFrame) -> DataFrame:
    """Every mapping row with ``problem``: the first rule it breaks, else NULL."""
    flagged = _rule_flags(mappings)
    problem = (F.when(F.col("_duplicate"), F.lit(DUPLICATE_MEASURAND))
                .when(F.col("_unknown"), F.lit(UNKNOWN_OPERAND))
                .when(F.col("_missing"), F.lit(MISSING_OPERAND)))
    return flagged.select(*MAPPING_COLUMNS, problem.alias("problem"))


def mapping_issues(mappings: DataFrame) -> DataFrame:
    """One row per distinct (assay, measurand, problem) found in the mapping."""
    flagged = _rule_flags(mappings)
    problems = F.array(
        F.when(F.col("_duplicate"), F.lit(DUPLICATE_MEASURAND)),
        F.when(F.col("_unknown"), F.lit(UNKNOWN_OPERAND)),
        F.when(F.col("_missing"), F.lit(MISSING_OPERAND)),
        F.when(F.col("_unmapped"), F.lit(UNMAPPED_MEASURAND)),
    )
    return (flagged.select("assay", "measurand", F.explode(problems).alias("problem"))
                   .where(F.col("problem").isNotNull())
                   .distinct())


def assay_mapping_failures(mappings: DataFrame) -> DataFrame:
    """Assays whose mapping makes their reports fail, with the first reason.

    Reasons in order: a measurand mapped twice, then a ratio row whose
    numerator or denominator is unknown to the assay or missing.
    """
    flagged = _rule_flags(mappings)
    rank = (F.when(F.col("_duplicate"), F.lit(1))
             .when(F.col("_unknown") | F.col("_missing"), F.lit(2)))
    return (flagged.select("assay", rank.alias("_rank"))
                   .where(F.col("_rank").isNotNull())
                   .groupBy("assay").agg(F.min("_rank").alias("_rank")))


def valid_mappings(mappings: DataFrame) -> DataFrame:
    """Mapping rows of assays whose mapping breaks no rule, ratio flag normalised.

    The assay-wide outcome is a second window on the same partitioning as the
    rule checks, so it adds no shuffle.
    """
    flagged = _rule_flags(mappings)
    broken = F.col("_duplicate") | F.col("_unknown") | F.col("_missing")
    assay_broken = F.max(broken).over(Window.partitionBy("assay"))
    return (flagged.withColumn("_assay_broken", assay_broken)
                   .where(~F.col("_assay_broken"))
                   .select(*MAPPING_COLUMNS))


def assays_without_eqa(mappings: DataFrame) -> DataFrame:
    """Assays in which no measurand names an EQA analyte."""
    return (mappings.groupBy("assay")
                    .agg(F.count("analyte").alias("_with_analyte"))
                    .where(F.col("_with_analyte") == 0)
                    .select("assay"))
