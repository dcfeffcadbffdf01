"""Declared schemas of the inputs and of the tables the jobs write.

Every reader selects columns by name and casts them to these types, so a file
with extra columns, reordered columns or looser types still reads the same.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One row per assay and measurand: order, ratio definition, QC material,
# EQA scheme and analyte, reportable range (0 and 9999999 mean unspecified).
ASSAY_MAP = struct(
    ("assay", S), ("measurand", S), ("sort_order", I), ("is_ratio", B),
    ("ratio_numerator", S), ("ratio_denominator", S), ("qc_test", S),
    ("scheme", S), ("analyte", S), ("range_lower", D), ("range_upper", D),
)

# QC software export: one row per QC test, instrument and lot.
QC_LOTS = struct(
    ("qc_test", S), ("instrument", S), ("lot", S), ("n", L), ("mean", D),
    ("uom", D), ("intra", D), ("inter", D), ("expanded_uom", D),
)

# Rows of the EQA result files of one folder, with their lineage.
EQA_RESULTS = struct(
    ("source_file", S), ("line_no", L), ("file_modified", T.TimestampType()),
    ("scheme", S), ("analyte", S), ("specimen", S), ("result", S), ("target", S),
    ("std_uncertainty", D), ("units", S), ("comment", S),
)

# Scraped scheme statistics as name/value pairs in file order.
ANALYTE_INFO = struct(
    ("seq", L), ("analyte", S), ("distribution", S), ("name", S), ("value", S),
)

# Performance targets per assay and measurand (percent limits).
PERF_TARGETS = struct(
    ("assay", S), ("measurand", S), ("biol_cvi", D), ("biol_cvg", D),
    ("cv_optimal", D), ("cv_desirable", D), ("cv_minimal", D),
    ("bias_optimal", D), ("bias_desirable", D), ("bias_minimal", D),
    ("te_optimal", D), ("te_desirable", D), ("te_minimal", D), ("target_source", S),
)

DOC_FIELDS = ["mu_doc_no", "mu_doc_name", "assay_name", "assay_sop_doc_no",
              "assay_sop_name", "measurand", "qc_start_date", "qc_end_date"]

# One row per uncertainty document to produce.
DOC_REQUESTS = struct(*[(name, S) for name in DOC_FIELDS])

# Document templates; placeholders are field names in guillemets.
TEMPLATES = struct(("template_id", S), ("body", S))

# EQA results known to be invalid.
EQA_EXCLUSIONS = struct(("scheme", S), ("analyte", S), ("specimen", S), ("reason", S))

TABLES = {
    "assay_map": ASSAY_MAP,
    "qc_lots": QC_LOTS,
    "eqa_results": EQA_RESULTS,
    "analyte_info": ANALYTE_INFO,
    "specimen_scrape": ANALYTE_INFO,
    "perf_targets": PERF_TARGETS,
    "mu_doc_requests": DOC_REQUESTS,
    "mu_templates": TEMPLATES,
    "eqa_exclusions": EQA_EXCLUSIONS,
}

# Columns a source must carry; the others may be absent and read as NULL.
REQUIRED = {
    "assay_map": ["assay", "measurand", "sort_order", "qc_test", "scheme", "analyte",
                  "range_lower", "range_upper"],
    "qc_lots": ["qc_test", "instrument", "lot", "n", "mean", "uom"],
    "eqa_results": ["scheme", "analyte", "specimen", "result", "target"],
    "analyte_info": ["analyte", "distribution", "name", "value"],
    "specimen_scrape": ["seq", "analyte", "distribution", "name", "value"],
    "perf_targets": ["assay", "measurand"],
    "mu_doc_requests": ["mu_doc_no", "mu_doc_name"],
    "mu_templates": ["template_id", "body"],
    "eqa_exclusions": ["scheme", "analyte", "specimen"],
}
