"""External quality assessment (EQA): from result rows to bias per measurand.

Specimen-level steps are narrow (parse, percent bias, filters).  Exclusions
and the mapping are small dimension tables, joined by broadcast so the result
rows are never shuffled for them.  The full outer join with the mapping is
written as a left join of the results with the broadcast mapping plus an
anti join of the mapping with the distinct keys seen (result-less mapping
rows): a shuffled full outer join would send every row of a popular scheme
and analyte to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmu.functions import (
    combined_uncertainty,
    exact_mean,
    expanded_uncertainty,
    nan_to_null,
    numeric_text,
    percent_bias,
    percent_target_uncertainty,
    ratio_bias,
    rnd,
)
from labmu.operators.mappings import normalize_mappings, valid_mappings
from labmu.operators.ratios import with_operand_values

# Results with an absolute bias at or above this are gross errors and dropped;
# kept results at or above the review limit are listed for a second look.
GROSS_LIMIT = 100.0
REVIEW_LIMIT = 75.0

RAW_COLUMNS = ["source_file", "line_no", "scheme", "analyte", "specimen", "result", "target",
               "std_uncertainty"]
SPECIMEN_COLUMNS = ["source_file", "line_no", "scheme", "analyte", "specimen", "result", "target",
                    "std_uncertainty", "bias_pct", "target_u_pct"]
EQA_DATA_COLUMNS = ["assay", "measurand", "scheme", "analyte", "source_file", "line_no",
                    "specimen", "result", "target", "bias_pct", "target_u_pct"]
KEY = ["scheme", "analyte", "specimen"]


def normalize_eqa_results(eqa: DataFrame, *more: str) -> DataFrame:
    """Lineage, keys and raw result text; missing (NULL or NaN) target uncertainty is 0."""
    return eqa.select("source_file", "line_no", "scheme", "analyte", "specimen", "result", "target",
                      F.coalesce(nan_to_null("std_uncertainty"), F.lit(0.0)).alias("std_uncertainty"), *more)


def numeric_results(eqa: DataFrame, *more: str) -> DataFrame:
    """Rows whose result and target both read as plain numbers, converted to doubles.

    The pattern test is the filter; the conversion after it is a plain cast,
    so each text is matched against the pattern once.
    """
    raw = normalize_eqa_results(eqa, *more)
    kept = raw.where(numeric_text("result") & numeric_text("target"))
    return (kept.withColumn("result", F.trim(F.col("result")).cast("double"))
                .withColumn("target", F.trim(F.col("target")).cast("double")))


def non_numeric_results(eqa: DataFrame) -> DataFrame:
    """Rows dropped because result or target is not a number, with which one failed."""
    r_ok, t_ok = numeric_text("result"), numeric_text("target")
    reason = (F.when(~r_ok & t_ok, F.lit("result"))
               .when(r_ok & ~t_ok, F.lit("target"))
               .otherwise(F.lit("both")))
    return (eqa.where(~(r_ok & t_ok))
               .select("source_file", "line_no", "scheme", "analyte", "specimen", "result", "target",
                       reason.alias("reason")))


def with_specimen_bias(numeric: DataFrame) -> DataFrame:
    """Add percent bias (1 place) and percent target uncertainty (1 place)."""
    return (numeric.withColumn("bias_pct", percent_bias("result", "target"))
                   .withColumn("target_u_pct", percent_target_uncertainty("std_uncertainty", "target")))


def specimen_bias(eqa: DataFrame) -> DataFrame:
    """Numeric EQA rows with their percent bias and percent target uncertainty."""
    return with_specimen_bias(numeric_results(eqa)).select(*SPECIMEN_COLUMNS)


def exclude_specimens(specimens: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop results whose (scheme, analyte, specimen) is listed as invalid.

    Exact text match; repeated or unmatched exclusion rows change nothing.
    """
    kept = specimens.join(exclusions.select(*KEY).dropDuplicates(), KEY, "left_anti")
    return kept.select(*specimens.columns)


def gross_outliers(specimens: DataFrame, limit: float = GROSS_LIMIT) -> DataFrame:
    """Results with a zero target or an absolute rounded bias of ``limit`` or more."""
    return specimens.where((F.col("target") == 0) | (F.abs(F.col("bias_pct")) >= F.lit(limit)))


def drop_outliers(specimens: DataFrame, limit: float = GROSS_LIMIT) -> DataFrame:
    """Keep results whose rounded bias is defined and below ``limit`` in magnitude."""
    return specimens.where(F.col("bias_pct").isNotNull() & (F.abs(F.col("bias_pct")) < F.lit(limit)))


def review_outliers(specimens: DataFrame, low: float = REVIEW_LIMIT,
                    high: float = GROSS_LIMIT) -> DataFrame:
    """Kept results with ``low`` <= abs(bias) < ``high``: they stay but merit review."""
    b = F.abs(F.col("bias_pct"))
    return specimens.where((b >= F.lit(low)) & (b < F.lit(high)))


def retained_results(eqa: DataFrame, exclusions: DataFrame, limit: float = GROSS_LIMIT) -> DataFrame:
    """Numeric results with bias, exclusions and gross outliers removed."""
    return drop_outliers(exclude_specimens(specimen_bias(eqa), exclusions), limit)


def map_eqa_results(specimens: DataFrame, mappings: DataFrame) -> DataFrame:
    """Full outer join of results with the mapping on exact (scheme, analyte).

    A result matching k mapping rows appears k times; an unmatched result
    once with NULL assay and measurand; a mapping row without results once
    with NULL result columns.  NULL keys never match.
    """
    return match_results(specimens, mappings).unionByName(resultless_measurands(specimens, mappings))


def match_results(specimens: DataFrame, mappings: DataFrame) -> DataFrame:
    """Results with their mapping rows, or one row with NULL assay where none matches.

    A left join that streams the results past the small mapping.
    """
    m = normalize_mappings(mappings).select("assay", "measurand", "scheme", "analyte")
    return specimens.join(m, ["scheme", "analyte"], "left").select(*EQA_DATA_COLUMNS)


def resultless_measurands(results: DataFrame, mappings: DataFrame) -> DataFrame:
    """Mapping rows whose scheme and analyte no result has, with NULL result columns."""
    m = normalize_mappings(mappings).select("assay", "measurand", "scheme", "analyte")
    keys = ["scheme", "analyte"]
    resultless = m.join(results.select(*keys).distinct(), keys, "left_anti")
    for c, t in [("source_file", "string"), ("line_no", "bigint"), ("specimen", "string"),
                 ("result", "double"), ("target", "double"), ("bias_pct", "double"),
                 ("target_u_pct", "double")]:
        resultless = resultless.withColumn(c, F.lit(None).cast(t))
    return resultless.select(*EQA_DATA_COLUMNS)


def build_eqa_data(eqa: DataFrame, exclusions: DataFrame, mappings: DataFrame,
                   limit: float = GROSS_LIMIT) -> DataFrame:
    """EQA data: retained results mapped to measurands (full outer join)."""
    return map_eqa_results(retained_results(eqa, exclusions, limit), mappings)


def unmapped_results(retained: DataFrame, mappings: DataFrame) -> DataFrame:
    """(scheme, analyte) of retained results that no mapping row names, with counts."""
    m = mappings.select("scheme", "analyte").where(F.col("scheme").isNotNull() & F.col("analyte").isNotNull())
    return (retained.join(m.distinct(), ["scheme", "analyte"], "left_anti")
                    .groupBy("scheme", "analyte").agg(F.count(F.lit(1)).alias("n_results")))


def bias_stats(eqa_data: DataFrame) -> DataFrame:
    """Per (assay, measurand) with results: count, target range, bias mean and SD,
    mean target uncertainty and their combination.

    Means of the 1-place values are taken exactly in tenths.  The SD is the
    sample SD (NULL for one result) and is not divided by a root of n.
    Partial aggregation keeps a popular measurand from loading one task.
    """
    rows = eqa_data.where(F.col("assay").isNotNull() & F.col("result").isNotNull())
    agg = rows.groupBy("assay", "measurand").agg(
        F.count("specimen").alias("n_specimens"),
        F.min("target").alias("target_min"),
        F.max("target").alias("target_max"),
        exact_mean("bias_pct", 1).alias("bias_pct"),
        F.stddev_samp("bias_pct").alias("bias_sd"),
        exact_mean("target_u_pct", 1).alias("target_u_pct"),
    )
    return agg.withColumn("combined_u_pct", combined_uncertainty("bias_sd", "target_u_pct"))


BIAS_STAT_COLUMNS = ["n_specimens", "target_min", "target_max", "bias_pct", "bias_sd",
                     "target_u_pct", "combined_u_pct"]


def _summary_unrounded(eqa_data: DataFrame, mappings: DataFrame) -> DataFrame:
    rows = (valid_mappings(mappings)
            .select("assay", "measurand", "sort_order", "is_ratio", "ratio_numerator", "ratio_denominator")
            .join(bias_stats(eqa_data), ["assay", "measurand"], "left")
            .withColumn("n_specimens", F.coalesce(F.col("n_specimens"), F.lit(0).cast("bigint"))))
    return with_operand_values(rows, ["bias_pct", "combined_u_pct"])


def ratio_bias_stats(eqa_data: DataFrame, mappings: DataFrame) -> DataFrame:
    """Bias and combined uncertainty of each ratio measurand of valid assays."""
    rows = _summary_unrounded(eqa_data, mappings)
    return (rows.where(F.col("is_ratio"))
                .select("assay", "measurand",
                        F.col("bias_pct_num").alias("bias_num"), F.col("bias_pct_den").alias("bias_den"),
                        ratio_bias("bias_pct_num", "bias_pct_den").alias("bias_pct"),
                        F.col("combined_u_pct_num").alias("u_num"),
                        F.col("combined_u_pct_den").alias("u_den"),
                        combined_uncertainty("combined_u_pct_num", "combined_u_pct_den")
                        .alias("combined_u_pct")))


def summary(eqa_data: DataFrame, mappings: DataFrame, keep_sort_order: bool = False) -> DataFrame:
    """Bias summary per mapping row of every valid assay, ratios derived.

    Ratio rows take their bias and combined uncertainty from the operands'
    unrounded values; the expanded uncertainty uses a coverage factor of 2;
    all doubles are rounded to 2 places last.
    """
    rows = _summary_unrounded(eqa_data, mappings)
    is_ratio = F.col("is_ratio")
    out = (rows.withColumn("bias_pct", F.when(is_ratio, ratio_bias("bias_pct_num", "bias_pct_den"))
                           .otherwise(F.col("bias_pct")))
               .withColumn("combined_u_pct",
                           F.when(is_ratio, combined_uncertainty("combined_u_pct_num", "combined_u_pct_den"))
                           .otherwise(F.col("combined_u_pct")))
               .withColumn("expanded_u_pct", expanded_uncertainty("combined_u_pct")))
    doubles = ["target_min", "target_max", "bias_pct", "bias_sd", "target_u_pct",
               "combined_u_pct", "expanded_u_pct"]
    cols = ["assay", "measurand"] + (["sort_order"] if keep_sort_order else []) + ["n_specimens"]
    return out.select(*cols, *[rnd(c, 2).alias(c) for c in doubles])


def bias_trend(eqa_data: DataFrame) -> DataFrame:
    """Least-squares line bias_pct = intercept + slope * target per measurand.

    Built from mergeable moments (count, means, population covariance and
    variance), so it aggregates partially like any sum.  Slope and intercept
    are NULL when all targets are equal.
    """
    rows = eqa_data.where(F.col("assay").isNotNull() & F.col("result").isNotNull())
    agg = rows.groupBy("assay", "measurand").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.covar_pop("target", "bias_pct").alias("_cov"),
        F.var_pop("target").alias("_var"),
        F.avg("target").alias("_mx"),
        F.avg("bias_pct").alias("_my"),
        F.min("target").alias("_lo"),
        F.max("target").alias("_hi"),
    )
    slope = F.when(F.col("_hi") > F.col("_lo"), F.try_divide(F.col("_cov"), F.col("_var")))
    return (agg.withColumn("slope", slope)
               .withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
               .select("assay", "measurand", "n_points", "slope", "intercept"))


def scheme_series(retained: DataFrame, scheme: str | None = None) -> DataFrame:
    """(target, bias) points per analyte of one scheme, or of all when None."""
    rows = retained if scheme is None else retained.where(F.col("scheme") == F.lit(scheme))
    return rows.select("scheme", "analyte", "source_file", "line_no", "target", "bias_pct")


def assay_series(eqa_data: DataFrame, assay: str | None = None) -> DataFrame:
    """(target, bias) points per measurand of one assay, or of all when None.

    Rows without an EQA analyte or without a result are left out.
    """
    rows = eqa_data.where(F.col("assay").isNotNull() & F.col("analyte").isNotNull()
                          & F.col("result").isNotNull())
    if assay is not None:
        rows = rows.where(F.col("assay") == F.lit(assay))
    return rows.select("assay", "measurand", "source_file", "line_no", "target", "bias_pct")


def specimen_drilldown(eqa: DataFrame, scheme: str, analyte: str) -> DataFrame:
    """All numeric results of one scheme and analyte, in specimen order."""
    rows = specimen_bias(eqa.where((F.col("scheme") == F.lit(scheme)) & (F.col("analyte") == F.lit(analyte))))
    return (rows.select("source_file", "line_no", "specimen", "result", "target", "std_uncertainty",
                        "bias_pct", "target_u_pct")
                .orderBy("specimen", "source_file", "line_no"))


# Row content that identifies a copied file: everything but the file's own name and time.
CONTENT_COLUMNS = ["line_no", "scheme", "analyte", "specimen", "result", "target", "std_uncertainty",
                   "units", "comment"]


def duplicate_files(eqa: DataFrame) -> DataFrame:
    """Result files whose rows equal another file's, line for line.

    Each file is reduced to a fingerprint (row count and two order-free sums
    of row hashes, summed exactly as decimals), so files are compared by a
    grouping on the fingerprint, never pairwise.  Each file of a group is
    listed with the group's size and its original: the earliest modified,
    then shortest, then first by name.
    """
    content = [F.col(c) for c in CONTENT_COLUMNS]
    per_file = eqa.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.xxhash64(*content).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash(*content).cast("decimal(38,0)")).alias("_h2"),
        F.max("file_modified").alias("_modified"),
    )
    fingerprint = ["n_rows", "_h1", "_h2"]
    rank = F.struct(F.col("_modified"), F.length("source_file"), F.col("source_file"))
    groups = (per_file.groupBy(*fingerprint)
              .agg(F.count(F.lit(1)).alias("n_copies"), F.min(rank).alias("_first"))
              .where(F.col("n_copies") > 1))
    return (per_file.join(groups, fingerprint, "inner")
                    .select("source_file", "n_rows", F.col("_first.source_file").alias("original_file"),
                            "n_copies"))
