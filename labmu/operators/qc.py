"""Quality control (QC) lots: from the lot export to imprecision per measurand.

The steps are narrow transformations (projection, routing by ``explode``,
broadcast join with the mapping, range filter) followed by one shuffle for
de-duplication and one partial/final aggregate per measurand.  All assays
are processed at once; ``assay`` is part of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmu.functions import (
    combined_uncertainty,
    conditional_mean,
    decimal_mean,
    exact_mean,
    expanded_uncertainty,
    nan_to_null,
    percent_cv,
    rnd,
)
from labmu.operators.mappings import normalize_mappings, valid_mappings
from labmu.operators.ratios import with_operand_values

# The amine analyser's QC lots also serve CSF; its copies get this suffix.
CSF_INSTRUMENT = "AAA+"
CSF_SUFFIX = "(CSF)"
# Lots whose name starts with this prefix are urine material.
URINE_LOT_PREFIX = "AAU"
URINE_SUFFIX = " (Urine)"
# Lots with fewer accepted QC results than this are left out of summaries.
DEFAULT_MIN_COUNT = 10

# Labels of the pooled row in the lot report.
ALL_INSTRUMENTS = "All instrument"
ALL_LOTS = "All lots"

QC_COLUMNS = ["qc_test", "instrument", "lot", "n", "mean", "uom"]
QC_DATA_COLUMNS = ["assay", "measurand", "qc_test", "instrument", "lot", "n", "mean", "uom", "cv_pct"]


def normalize_qc_report(qc_lots: DataFrame) -> DataFrame:
    """Keep the columns the analysis uses; NaN mean or uncertainty becomes NULL."""
    return qc_lots.select("qc_test", "instrument", "lot", "n",
                          nan_to_null("mean").alias("mean"), nan_to_null("uom").alias("uom"))


def with_lot_cv(lots: DataFrame) -> DataFrame:
    """Add each lot's percent CV, rounded to 2 places."""
    return lots.withColumn("cv_pct", percent_cv("uom", "mean"))


def route_specimens(lots: DataFrame, csf_instrument: str = CSF_INSTRUMENT,
                    urine_prefix: str = URINE_LOT_PREFIX) -> DataFrame:
    """Route lots to specimen types in a single scan.

    Every row yields itself; a row of ``csf_instrument`` also yields a copy
    whose ``qc_test`` gets '(CSF)' appended.  Originals whose lot starts with
    ``urine_prefix`` get ' (Urine)'; copies never get both suffixes.
    ``route`` tells which: 'plain', 'urine' or 'csf'.
    """
    own_route = F.when(F.col("lot").startswith(urine_prefix), F.lit("urine")).otherwise(F.lit("plain"))
    routes = (F.when(F.col("instrument") == F.lit(csf_instrument), F.array(own_route, F.lit("csf")))
               .otherwise(F.array(own_route)))
    routed = lots.withColumn("route", F.explode(routes))
    test = (F.when(F.col("route") == "csf", F.concat(F.col("qc_test"), F.lit(CSF_SUFFIX)))
             .when(F.col("route") == "urine", F.concat(F.col("qc_test"), F.lit(URINE_SUFFIX)))
             .otherwise(F.col("qc_test")))
    return routed.withColumn("qc_test", test)


def map_qc_tests(lots: DataFrame, mappings: DataFrame) -> DataFrame:
    """Inner join with the mapping on the exact QC test name.

    One test may feed several measurands; a NULL name never matches.  The
    mapping is a small dimension, so Spark plans a broadcast hash join and
    the lot export is never shuffled for it.
    """
    return lots.join(normalize_mappings(mappings), "qc_test", "inner")


def filter_reportable(mapped: DataFrame) -> DataFrame:
    """Keep lots whose mean lies in the reportable range (NULL mean or limit fails)."""
    return mapped.where(F.col("mean").between(F.col("range_lower"), F.col("range_upper")))


def dedupe(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (NULLs equal, NaN equals NaN)."""
    return df.dropDuplicates()


def build_qc_data(qc_lots: DataFrame, mappings: DataFrame,
                  csf_instrument: str = CSF_INSTRUMENT,
                  urine_prefix: str = URINE_LOT_PREFIX) -> DataFrame:
    """QC data: routed lots mapped to measurands, in range, de-duplicated.

    Rows are distinct over all columns of the mapped lot (mapping row
    included, as one lot may serve several mapping rows), then projected.
    For an equi-join, the distinct rows of the join are the join of the
    distinct rows of each side, so the routed lots are de-duplicated on
    their six columns before the join (a narrow shuffle, with repeated rows
    collapsed map-side) and the small mapping on its own.
    """
    lots = normalize_qc_report(qc_lots)
    routed = dedupe(route_specimens(lots, csf_instrument, urine_prefix).drop("route"))
    mapped = filter_reportable(map_qc_tests(routed, dedupe(normalize_mappings(mappings))))
    return with_lot_cv(mapped).select(*QC_DATA_COLUMNS)


def rejected_lots(qc_lots: DataFrame, mappings: DataFrame,
                  csf_instrument: str = CSF_INSTRUMENT,
                  urine_prefix: str = URINE_LOT_PREFIX) -> DataFrame:
    """Routed lot rows that do not reach the QC data, with the reason.

    'unmapped' rows match no mapping test (NULL assay and measurand); for
    each mapping a row matches, a mean outside that range (or NULL) gives an
    'out of range' row for that assay and measurand.
    """
    routed = route_specimens(normalize_qc_report(qc_lots), csf_instrument, urine_prefix).drop("route")
    m = normalize_mappings(mappings).select("qc_test", "assay", "measurand", "range_lower", "range_upper",
                                            F.lit(True).alias("_mapped"))
    in_range = F.coalesce(F.col("mean").between(F.col("range_lower"), F.col("range_upper")), F.lit(False))
    return (routed.join(m, "qc_test", "left").where(F.col("_mapped").isNull() | ~in_range)
            .select("assay", "measurand", "qc_test", "instrument", "lot", "n", "mean",
                    F.when(F.col("_mapped"), "out of range").otherwise("unmapped").alias("reason")))


def filter_min_count(qc_data: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Keep lots with at least ``min_count`` accepted results (NULL count drops)."""
    return qc_data.where(F.col("n") >= F.lit(min_count))


def pool_lots(lots: DataFrame) -> DataFrame:
    """Per measurand: total count, unweighted mean of lot uncertainty and of lot CV.

    The CV mean is taken in whole hundredths and the uncertainty mean over an
    exact decimal sum, so both are independent of partitioning.  Aggregation is partial on the map side, so a measurand
    holding a large share of the lots does not overload one task.
    """
    return lots.groupBy("assay", "measurand").agg(
        F.sum("n").alias("n"),
        decimal_mean("uom").alias("uom"),
        exact_mean("cv_pct", 2).alias("cv_pct"),
    )


def conditional_mean_cv(lots: DataFrame) -> DataFrame:
    """Mean lot CV per measurand only when max / min < 2, otherwise NULL."""
    return lots.groupBy("assay", "measurand").agg(
        F.min("cv_pct").alias("cv_min"),
        F.max("cv_pct").alias("cv_max"),
        conditional_mean("cv_pct", 2).alias("cv_pct_conditional"),
    )


def duplicate_lot_cells(lots: DataFrame) -> DataFrame:
    """(assay, measurand, instrument, lot) cells holding two or more lot rows."""
    return (lots.groupBy("assay", "measurand", "instrument", "lot")
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1))


def _imprecision_unrounded(qc_data: DataFrame, mappings: DataFrame, min_count: int) -> DataFrame:
    pooled = pool_lots(filter_min_count(qc_data, min_count))
    rows = (valid_mappings(mappings)
            .select("assay", "measurand", "sort_order", "is_ratio", "ratio_numerator", "ratio_denominator")
            .join(pooled, ["assay", "measurand"], "left"))
    return with_operand_values(rows, ["cv_pct"])


def ratio_cv(qc_data: DataFrame, mappings: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """CV of each ratio measurand of valid assays from its operands' pooled CVs."""
    rows = _imprecision_unrounded(qc_data, mappings, min_count)
    return (rows.where(F.col("is_ratio"))
                .select("assay", "measurand",
                        F.col("cv_pct_num").alias("cv_num"), F.col("cv_pct_den").alias("cv_den"),
                        combined_uncertainty("cv_pct_num", "cv_pct_den").alias("cv_pct")))


def imprecision(qc_data: DataFrame, mappings: DataFrame,
                min_count: int = DEFAULT_MIN_COUNT, keep_sort_order: bool = False) -> DataFrame:
    """Imprecision per mapping row of every valid assay.

    n is the total lot count, uom and cv_pct the pooled means; a ratio's CV is
    the root sum of squares of its operands' pooled CVs.  The expanded CV uses
    a coverage factor of 2.  uom, cv_pct and expanded_cv_pct are rounded to 2
    places last.
    """
    rows = _imprecision_unrounded(qc_data, mappings, min_count)
    ratio = combined_uncertainty("cv_pct_num", "cv_pct_den")
    cv = F.when(F.col("is_ratio"), ratio).otherwise(F.col("cv_pct"))
    out = (rows.withColumn("cv_pct", cv)
               .withColumn("expanded_cv_pct", expanded_uncertainty("cv_pct")))
    cols = ["assay", "measurand"] + (["sort_order"] if keep_sort_order else []) + [
        "n", rnd("uom", 2).alias("uom"), rnd("cv_pct", 2).alias("cv_pct"),
        rnd("expanded_cv_pct", 2).alias("expanded_cv_pct")]
    return out.select(*cols)


def lot_report_mappings(qc_data: DataFrame, mappings: DataFrame, min_count: int) -> DataFrame:
    """Valid mapping rows of assays whose lot table has no doubled cell."""
    lots = filter_min_count(qc_data, min_count)
    doubled = duplicate_lot_cells(lots).select("assay").distinct()
    return valid_mappings(mappings).join(doubled, "assay", "left_anti")


def _lot_rows(qc_data: DataFrame, min_count: int) -> DataFrame:
    return filter_min_count(qc_data, min_count).select(
        "assay", "measurand", "instrument", "lot", "n",
        rnd("mean", 2).alias("mean"), rnd("uom", 2).alias("uom"), rnd("cv_pct", 2).alias("cv_pct"))


def lot_summary_long(qc_data: DataFrame, mappings: DataFrame,
                     min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Per-lot statistics (rounded to 2 places) for every mapped measurand.

    Valid assays only, and not those where one lot cell holds two rows.  A
    measurand without lots gets one row with NULL instrument, lot and values.
    """
    keys = ["assay", "measurand"]
    keep = lot_report_mappings(qc_data, mappings, min_count).select(*keys, "sort_order")
    lots = _lot_rows(qc_data, min_count)
    # Lots pass the small mapping; measurands without lots are added by their keys.
    empty = keep.join(lots.select(*keys).distinct(), keys, "left_anti")
    return (lots.join(keep, keys).unionByName(empty, allowMissingColumns=True)
            .select(*keys, "sort_order", "instrument", "lot", "n", "mean", "uom", "cv_pct"))


def lot_report(qc_data: DataFrame, mappings: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Lot rows beside one pooled 'All instrument' / 'All lots' row per measurand.

    The pooled row carries the measurand's imprecision (count, uncertainty,
    CV, expanded CV); lot rows have no expanded CV and the pooled row no mean.
    """
    keep = lot_report_mappings(qc_data, mappings, min_count).select("assay", "measurand", "sort_order")
    lot_rows = (keep.join(_lot_rows(qc_data, min_count), ["assay", "measurand"], "inner")
                    .withColumn("expanded_cv_pct", F.lit(None).cast("double")))
    totals = (keep.join(imprecision(qc_data, mappings, min_count), ["assay", "measurand"], "inner")
                  .select("assay", "measurand", "sort_order",
                          F.lit(ALL_INSTRUMENTS).alias("instrument"), F.lit(ALL_LOTS).alias("lot"),
                          "n", F.lit(None).cast("double").alias("mean"), "uom", "cv_pct",
                          "expanded_cv_pct"))
    return lot_rows.unionByName(totals)


LOT_STATISTICS = ["n", "mean", "uom", "cv_pct"]


def pivot_lots(lot_rows: DataFrame, lots: list[tuple[str, str]]) -> DataFrame:
    """Wide lot table: one row per measurand, a column per instrument, lot and statistic.

    ``lot_rows`` is long form (``lot_summary_long`` or ``lot_report``),
    usually narrowed to one assay.  The lot columns are given explicitly, in
    the wanted order: their number grows with the number of lots, so the long
    form is what scales, and this is for presentation of a chosen set.  A cell
    that two rows claim is an error.
    """
    keys = ["assay", "measurand", "sort_order", "_label"]
    label = F.concat_ws(" | ", F.col("instrument"), F.col("lot"))
    doubled = F.raise_error(F.concat(F.lit("two rows for lot "), F.col("_label"), F.lit(" of "), F.col("measurand")))
    values = [f"{instrument} | {lot}" for instrument, lot in lots]
    cells = (lot_rows.withColumn("_label", label).where(F.col("_label").isin(values) | F.col("lot").isNull())
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *(F.first(c).alias(c) for c in LOT_STATISTICS))
             .withColumn("n", F.when(F.col("_rows") > 1, doubled.cast("long")).otherwise(F.col("n"))))
    wide = (cells.groupBy("assay", "measurand", "sort_order").pivot("_label", values)
                 .agg(*(F.first(c, ignorenulls=True).alias(c) for c in LOT_STATISTICS)))
    return wide.orderBy("assay", F.asc_nulls_last("sort_order"))
