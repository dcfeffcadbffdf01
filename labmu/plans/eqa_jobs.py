"""EQA jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labmu.operators import analyte_info, eqa
from labmu.operators.common import select_scope
from labmu.operators.mappings import assays_without_eqa as mapping_assays_without_eqa
from labmu.operators.status import assay_failures
from labmu.plans.common import build_eqa_table, eqa_data, inputs, output_path, status_rows, write_mapped_results
from labmu.sources.writers import write_and_reload, write_csv_per_assay, write_table


def eqa_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """EQA result rows with lineage; missing target uncertainty becomes 0."""
    return eqa.normalize_eqa_results(inputs(spark, data_dir).eqa_results())


def eqa_numeric_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """EQA rows whose result and target are numbers, converted to doubles."""
    return eqa.numeric_results(inputs(spark, data_dir).eqa_results())


def eqa_non_numeric_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of EQA rows with a non-numeric result or target, written as a table."""
    rows = eqa.non_numeric_results(inputs(spark, data_dir).eqa_results())
    return write_and_reload(rows, output_path(spark, data_dir, "eqa_non_numeric_results"))


def eqa_specimen_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent bias and percent target uncertainty of every numeric EQA result."""
    return eqa.specimen_bias(inputs(spark, data_dir).eqa_results())


def eqa_exclude_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric results without those listed as known interferences or errors."""
    t = inputs(spark, data_dir)
    return eqa.exclude_specimens(eqa.specimen_bias(t.eqa_results()), t.eqa_exclusions())


def eqa_gross_outliers(spark: SparkSession, data_dir: str, limit: float = eqa.GROSS_LIMIT) -> DataFrame:
    """Results with a zero target or an absolute bias of ``limit``% or more."""
    return eqa.gross_outliers(eqa_exclude_specimens(spark, data_dir), limit)


def eqa_drop_outliers(spark: SparkSession, data_dir: str, limit: float = eqa.GROSS_LIMIT) -> DataFrame:
    """Numeric results whose rounded bias is defined and below ``limit``% in magnitude."""
    return eqa.drop_outliers(eqa_specimen_bias(spark, data_dir), limit)


def eqa_review_outliers(spark: SparkSession, data_dir: str, low: float = eqa.REVIEW_LIMIT,
                        high: float = eqa.GROSS_LIMIT) -> DataFrame:
    """Kept results with a bias between ``low`` and ``high`` percent, for review."""
    return eqa.review_outliers(eqa_exclude_specimens(spark, data_dir), low, high)


def eqa_map_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric results joined to measurands by scheme and analyte (full outer join)."""
    t = inputs(spark, data_dir)
    return write_mapped_results(eqa.specimen_bias(t.eqa_results()), t.assay_map(), output_path(spark, data_dir, "eqa_mapped_results"))


def eqa_data_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the EQA data table (retained results mapped to measurands) and write it."""
    return build_eqa_table(inputs(spark, data_dir), output_path(spark, data_dir, "eqa_data"))


def eqa_unmapped_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained results whose scheme and analyte no mapping row names, counted."""
    t = inputs(spark, data_dir)
    retained = eqa.retained_results(t.eqa_results(), t.eqa_exclusions())
    return eqa.unmapped_results(retained, t.assay_map())


def eqa_bias_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias statistics per measurand with results, before ratios and rounding."""
    return eqa.bias_stats(eqa_data(inputs(spark, data_dir)))


def eqa_ratio_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias and combined uncertainty of ratio measurands from their operands."""
    t = inputs(spark, data_dir)
    return eqa.ratio_bias_stats(eqa_data(t), t.assay_map())


def eqa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias summary per measurand of every valid assay, written as a table."""
    t = inputs(spark, data_dir)
    return write_and_reload(eqa.summary(eqa_data(t), t.assay_map()), output_path(spark, data_dir, "eqa_summary"))


def eqa_summary_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the bias summary as one CSV per valid assay, plus a per-assay status table."""
    out_dir = out_dir or output_path(spark, data_dir, "eqa_summary_tables")
    t = inputs(spark, data_dir)
    data = build_eqa_table(t, f"{out_dir}/_eqa_data")
    report = eqa.summary(data, t.assay_map(), keep_sort_order=True)
    write_csv_per_assay(report, f"{out_dir}/files", ["sort_order"])
    write_table(status_rows(report, assay_failures(t.assay_map()), "exported"), f"{out_dir}/status")
    return report.drop("sort_order")


def scheme_bias_series(spark: SparkSession, data_dir: str, scheme: str | None = None) -> DataFrame:
    """(target, bias) points per analyte within a scheme (all schemes when None)."""
    t = inputs(spark, data_dir)
    retained = eqa.retained_results(t.eqa_results(), t.eqa_exclusions())
    return eqa.scheme_series(retained, scheme)


def assay_bias_series(spark: SparkSession, data_dir: str, assay: str | None = None) -> DataFrame:
    """(target, bias) points per measurand of an assay (all assays when None)."""
    return eqa.assay_series(eqa_data(inputs(spark, data_dir)), assay)


def assays_without_eqa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assays in which no measurand has an EQA analyte."""
    return mapping_assays_without_eqa(inputs(spark, data_dir).assay_map())


def eqa_specimen_drilldown(spark: SparkSession, data_dir: str, scheme: str | None = None,
                           analyte: str | None = None) -> DataFrame:
    """Numeric results of a scheme, an analyte or both, in specimen order.

    What isn't given is not narrowed; rows are ordered by scheme, analyte and
    specimen.
    """
    rows = eqa.specimen_bias(select_scope(inputs(spark, data_dir).eqa_results(), scheme=scheme, analyte=analyte))
    return (rows.orderBy("scheme", "analyte", "specimen", "source_file", "line_no")
                .select("source_file", "line_no", "specimen", "result", "target", "std_uncertainty",
                        "bias_pct", "target_u_pct"))


def analyte_info_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped scheme statistics as name/value pairs with their file position."""
    return inputs(spark, data_dir).analyte_info()


def standard_uncertainty_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target standard uncertainty per specimen from the scraped statistics."""
    return analyte_info.standard_uncertainty(inputs(spark, data_dir).analyte_info())


def bias_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of bias against target per measurand."""
    return eqa.bias_trend(eqa_data(inputs(spark, data_dir)))


def eqa_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result files saved more than once (same rows line for line), with their original."""
    return eqa.duplicate_files(inputs(spark, data_dir).eqa_results())
