"""QC jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs whose purpose includes an output table or report write it under the
session's output root (see ``labmu.session``) and replace it on rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmu.operators import qc
from labmu.operators.status import assay_failures
from labmu.plans.common import inputs, output_path, qc_data, status_rows
from labmu.sources.writers import write_and_reload, write_csv_per_assay, write_table

LOT_REPORT_ORDER = ["sort_order", "instrument", "lot"]


def qc_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The QC lot export with the statistics the analysis uses (NaN as NULL)."""
    return qc.normalize_qc_report(inputs(spark, data_dir).qc_lots())


def qc_lot_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lot row with its percent CV."""
    return qc.with_lot_cv(qc_report_load(spark, data_dir))


def qc_specimen_routing(spark: SparkSession, data_dir: str,
                        csf_instrument: str = qc.CSF_INSTRUMENT,
                        urine_prefix: str = qc.URINE_LOT_PREFIX) -> DataFrame:
    """Lots routed to specimen types: CSF copies and urine tags, with the route."""
    return qc.route_specimens(qc_report_load(spark, data_dir), csf_instrument, urine_prefix)


def qc_test_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots joined to the measurands their QC test feeds, with the reportable range."""
    t = inputs(spark, data_dir)
    mapped = qc.map_qc_tests(qc.normalize_qc_report(t.qc_lots()), t.assay_map())
    return mapped.select("assay", "measurand", "qc_test", "instrument", "lot", "n", "mean", "uom",
                         "range_lower", "range_upper")


def qc_reportable_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped lots whose mean lies within the measurand's reportable range."""
    return qc.filter_reportable(qc_test_mapping(spark, data_dir)).drop("range_lower", "range_upper")


def qc_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lot export without rows exported more than once."""
    return qc.dedupe(inputs(spark, data_dir).qc_lots())


def qc_data_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the QC data table (routed, mapped, in range, de-duplicated) and write it."""
    return write_and_reload(qc_data(inputs(spark, data_dir)), output_path(spark, data_dir, "qc_data"))


def qc_rejected_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of routed lots that do not reach the QC data, written as a table."""
    t = inputs(spark, data_dir)
    return write_and_reload(qc.rejected_lots(t.qc_lots(), t.assay_map()),
                            output_path(spark, data_dir, "qc_rejected_lots"))


def qc_min_count_filter(spark: SparkSession, data_dir: str,
                        min_count: int = qc.DEFAULT_MIN_COUNT) -> DataFrame:
    """QC data lots with at least ``min_count`` accepted results."""
    return qc.filter_min_count(qc_data(inputs(spark, data_dir)), min_count)


def qc_lot_pool(spark: SparkSession, data_dir: str, min_count: int = qc.DEFAULT_MIN_COUNT) -> DataFrame:
    """Pooled count, uncertainty and CV per measurand, before ratios and rounding."""
    return qc.pool_lots(qc_min_count_filter(spark, data_dir, min_count))


def qc_lot_conditional_mean(spark: SparkSession, data_dir: str,
                            min_count: int = qc.DEFAULT_MIN_COUNT) -> DataFrame:
    """Mean lot CV per measurand when the lots agree within a factor of two."""
    return qc.conditional_mean_cv(qc_min_count_filter(spark, data_dir, min_count))


def qc_duplicate_cells(spark: SparkSession, data_dir: str,
                       min_count: int = qc.DEFAULT_MIN_COUNT) -> DataFrame:
    """Lot cells holding two different QC rows (they fail the assay's lot report)."""
    return qc.duplicate_lot_cells(qc_min_count_filter(spark, data_dir, min_count))


def qc_ratio_cv(spark: SparkSession, data_dir: str, min_count: int = qc.DEFAULT_MIN_COUNT) -> DataFrame:
    """CV of ratio measurands from their operands' pooled CVs."""
    t = inputs(spark, data_dir)
    return qc.ratio_cv(qc_data(t), t.assay_map(), min_count)


def qc_imprecision(spark: SparkSession, data_dir: str, min_count: int = qc.DEFAULT_MIN_COUNT) -> DataFrame:
    """Imprecision per measurand of every valid assay, written as a table."""
    t = inputs(spark, data_dir)
    return write_and_reload(qc.imprecision(qc_data(t), t.assay_map(), min_count),
                            output_path(spark, data_dir, "qc_imprecision"))


def qc_lot_summary_long(spark: SparkSession, data_dir: str,
                        min_count: int = qc.DEFAULT_MIN_COUNT) -> DataFrame:
    """Per-lot statistics of every mapped measurand in long form, from the written QC data."""
    data = write_and_reload(qc_data(t := inputs(spark, data_dir)), output_path(spark, data_dir, "qc_lot_summary_data"))
    return qc.lot_summary_long(data, t.assay_map(), min_count)


def qc_lot_report(spark: SparkSession, data_dir: str, min_count: int = qc.DEFAULT_MIN_COUNT) -> DataFrame:
    """Lot statistics beside the pooled all-instrument, all-lot row per measurand.

    The QC data is written first, as the report reads it several times.
    """
    data = write_and_reload(qc_data(t := inputs(spark, data_dir)), output_path(spark, data_dir, "qc_lot_report_data"))
    return qc.lot_report(data, t.assay_map(), min_count)


def qc_summary_export(spark: SparkSession, data_dir: str, min_count: int = qc.DEFAULT_MIN_COUNT,
                      out_dir: str | None = None) -> DataFrame:
    """Write the lot report as one CSV per valid assay, plus a per-assay status table.

    Returns the report rows.  ``<out_dir>/files`` holds the CSVs (one
    ``assay=<name>`` folder each) and ``<out_dir>/status`` says for each
    mapped assay whether it was exported or failed, and why.
    """
    out_dir = out_dir or output_path(spark, data_dir, "qc_summary_tables")
    t = inputs(spark, data_dir)
    data = write_and_reload(qc_data(t), f"{out_dir}/_qc_data")
    return export_lot_report(data, t.assay_map(), out_dir, min_count)


def export_lot_report(data: DataFrame, mappings: DataFrame, out_dir: str, min_count: int) -> DataFrame:
    """Write the lot report as a table, and from it the CSV files and the status."""
    report = write_and_reload(qc.lot_report(data, mappings, min_count), f"{out_dir}/_report")
    write_csv_per_assay(report, f"{out_dir}/files", LOT_REPORT_ORDER)
    write_table(status_rows(report, assay_failures(mappings, data, None, min_count), "exported"), f"{out_dir}/status")
    return report


def qc_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assays that have QC data, with their number of QC data rows."""
    data = qc_data(inputs(spark, data_dir))
    return data.distinct().groupBy("assay").agg(F.count(F.lit(1)).alias("n_lot_rows"))


def qc_report_preview(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """First ``k`` lot rows in QC test, then mean order (a top-k, not a full sort)."""
    rows = qc_report_load(spark, data_dir)
    return rows.orderBy(F.col("qc_test").asc(), F.col("mean").asc_nulls_last()).limit(k)
