"""Reference SQL for DuckDB, an independent statement of what the jobs return.

Each constant is one SELECT over the input tables registered as views under
their own names (``assay_map``, ``qc_lots``, ``eqa_results``, ...).  They are
written the plain relational way (FULL OUTER JOIN, correlated self-joins,
NOT EXISTS) rather than the way the Spark jobs are planned, so agreement
between the two is a real check.  The tests run both and compare.
"""

from __future__ import annotations

NUMERIC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def rnd(expr: str, digits: int) -> str:
    """Scale, round half to even, unscale (see ``labmu.functions.rnd``)."""
    scale = f"{10 ** digits}.0"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def exact_mean(expr: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return (f"(sum(CAST(round_even(({expr}) * {scale}, 0) AS HUGEINT))::DOUBLE"
            f" / nullif(count({expr}), 0) / {scale})")


def decimal_mean(expr: str) -> str:
    return f"(CAST(sum(CAST({expr} AS DECIMAL(38, 12))) AS DOUBLE) / nullif(count({expr}), 0))"


def grade(v: str, o: str, d: str, m: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN 'Not evaluated' WHEN abs({v}) <= {o} THEN 'Optimal' "
            f"WHEN abs({v}) <= {d} THEN 'Desirable' WHEN abs({v}) <= {m} THEN 'Minimal' "
            f"WHEN abs({v}) > {m} THEN 'Not met' ELSE 'Not evaluated' END")


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


MAPPING = """
m AS (SELECT assay, measurand, sort_order, coalesce(is_ratio, false) AS is_ratio,
             ratio_numerator, ratio_denominator, qc_test, scheme, analyte, range_lower, range_upper
      FROM assay_map),
bad_mapping AS (
  SELECT assay FROM m GROUP BY assay, measurand HAVING count(*) > 1
  UNION
  SELECT r.assay FROM m r WHERE r.is_ratio AND (
      r.ratio_numerator IS NULL OR r.ratio_denominator IS NULL
      OR NOT EXISTS (SELECT 1 FROM m k WHERE k.assay = r.assay AND k.measurand = r.ratio_numerator)
      OR NOT EXISTS (SELECT 1 FROM m k WHERE k.assay = r.assay AND k.measurand = r.ratio_denominator))),
valid AS (SELECT * FROM m WHERE assay NOT IN (SELECT assay FROM bad_mapping))"""

QC_DATA = f"""
lots AS (SELECT qc_test, instrument, lot, n, {nan_null('mean')} AS mean, {nan_null('uom')} AS uom
         FROM qc_lots),
routed AS (
  SELECT CASE WHEN starts_with(lot, 'AAU') THEN qc_test || ' (Urine)' ELSE qc_test END AS qc_test,
         instrument, lot, n, mean, uom FROM lots
  UNION ALL
  SELECT qc_test || '(CSF)', instrument, lot, n, mean, uom FROM lots WHERE instrument = 'AAA+'),
mapped AS (
  SELECT DISTINCT m.*, r.instrument, r.lot, r.n, r.mean, r.uom,
         {rnd('r.uom / nullif(r.mean, 0) * 100.0', 2)} AS cv_pct
  FROM routed r JOIN m ON r.qc_test = m.qc_test
  WHERE r.mean >= m.range_lower AND r.mean <= m.range_upper),
qc_data AS (SELECT assay, measurand, qc_test, instrument, lot, n, mean, uom, cv_pct FROM mapped)"""

IMPRECISION = f"""
pooled AS (SELECT assay, measurand, sum(n) AS n, {decimal_mean('uom')} AS uom, {exact_mean('cv_pct', 2)} AS cv
           FROM qc_data WHERE n >= 10 GROUP BY assay, measurand),
imp_rows AS (SELECT v.assay, v.measurand, v.sort_order, v.is_ratio, v.ratio_numerator,
                    v.ratio_denominator, p.n, p.uom, p.cv
             FROM valid v LEFT JOIN pooled p ON p.assay = v.assay AND p.measurand = v.measurand),
imp_ratio AS (
  SELECT r.assay, r.measurand, r.n, r.uom,
         CASE WHEN r.is_ratio THEN sqrt(a.cv * a.cv + b.cv * b.cv) ELSE r.cv END AS cv
  FROM imp_rows r
  LEFT JOIN imp_rows a ON a.assay = r.assay AND a.measurand = r.ratio_numerator
  LEFT JOIN imp_rows b ON b.assay = r.assay AND b.measurand = r.ratio_denominator),
imprecision AS (SELECT assay, measurand, n, {rnd('uom', 2)} AS uom, {rnd('cv', 2)} AS cv_pct,
                       {rnd('cv * 2.0', 2)} AS expanded_cv_pct FROM imp_ratio)"""

SPECIMENS = f"""
raw AS (SELECT source_file, line_no, scheme, analyte, specimen, result, target,
               coalesce({nan_null('std_uncertainty')}, 0.0) AS u FROM eqa_results),
num AS (SELECT *, CAST(trim(result) AS DOUBLE) AS r, CAST(trim(target) AS DOUBLE) AS t FROM raw
        WHERE regexp_full_match(trim(result), '{NUMERIC}') AND regexp_full_match(trim(target), '{NUMERIC}')),
spec AS (SELECT source_file, line_no, scheme, analyte, specimen, r AS result, t AS target,
                u AS std_uncertainty,
                {rnd('100.0 * (r - t) / nullif(t, 0)', 1)} AS bias_pct,
                {rnd('100.0 * u / nullif(t, 0)', 1)} AS target_u_pct
         FROM num)"""

RETAINED = """
not_excluded AS (SELECT * FROM spec s WHERE NOT EXISTS (
    SELECT 1 FROM eqa_exclusions e
    WHERE e.scheme = s.scheme AND e.analyte = s.analyte AND e.specimen = s.specimen)),
retained AS (SELECT * FROM not_excluded WHERE bias_pct IS NOT NULL AND abs(bias_pct) < 100)"""

EQA_DATA = """
eqa_data AS (
  SELECT m.assay, m.measurand, coalesce(r.scheme, m.scheme) AS scheme,
         coalesce(r.analyte, m.analyte) AS analyte, r.source_file, r.line_no, r.specimen,
         r.result, r.target, r.bias_pct, r.target_u_pct
  FROM retained r FULL OUTER JOIN m ON r.scheme = m.scheme AND r.analyte = m.analyte)"""

BIAS_STATS = f"""
stats AS (
  SELECT assay, measurand, count(specimen) AS n_specimens, min(target) AS target_min,
         max(target) AS target_max, {exact_mean('bias_pct', 1)} AS bias_pct,
         stddev_samp(bias_pct) AS bias_sd, {exact_mean('target_u_pct', 1)} AS target_u_pct
  FROM eqa_data WHERE assay IS NOT NULL AND result IS NOT NULL GROUP BY assay, measurand),
bias_stats AS (SELECT *, sqrt(bias_sd * bias_sd + target_u_pct * target_u_pct) AS combined_u_pct
               FROM stats)"""

SUMMARY = f"""
sum_rows AS (SELECT v.assay, v.measurand, v.is_ratio, v.ratio_numerator, v.ratio_denominator,
                    coalesce(s.n_specimens, 0) AS n_specimens, s.target_min, s.target_max,
                    s.bias_pct, s.bias_sd, s.target_u_pct, s.combined_u_pct
             FROM valid v LEFT JOIN bias_stats s ON s.assay = v.assay AND s.measurand = v.measurand),
sum_ratio AS (
  SELECT r.assay, r.measurand, r.n_specimens, r.target_min, r.target_max, r.bias_sd, r.target_u_pct,
         CASE WHEN r.is_ratio THEN ((100.0 + a.bias_pct) / nullif(100.0 + b.bias_pct, 0) - 1.0) * 100.0
              ELSE r.bias_pct END AS bias_pct,
         CASE WHEN r.is_ratio THEN sqrt(a.combined_u_pct * a.combined_u_pct
                                        + b.combined_u_pct * b.combined_u_pct)
              ELSE r.combined_u_pct END AS combined_u_pct
  FROM sum_rows r
  LEFT JOIN sum_rows a ON a.assay = r.assay AND a.measurand = r.ratio_numerator
  LEFT JOIN sum_rows b ON b.assay = r.assay AND b.measurand = r.ratio_denominator),
eqa_summary AS (
  SELECT assay, measurand, n_specimens, {rnd('target_min', 2)} AS target_min,
         {rnd('target_max', 2)} AS target_max, {rnd('bias_pct', 2)} AS bias_pct,
         {rnd('bias_sd', 2)} AS bias_sd, {rnd('target_u_pct', 2)} AS target_u_pct,
         {rnd('combined_u_pct', 2)} AS combined_u_pct, {rnd('combined_u_pct * 2.0', 2)} AS expanded_u_pct
  FROM sum_ratio)"""

LIMITS = ["cv_optimal", "cv_desirable", "cv_minimal", "bias_optimal", "bias_desirable",
          "bias_minimal", "te_optimal", "te_desirable", "te_minimal"]

TARGETS = ("targets AS (SELECT assay, measurand, "
           + ", ".join(f"{rnd(c, 1)} AS {c}" for c in LIMITS) + " FROM perf_targets)")

PERFORMANCE = f"""
{TARGETS},
dup_targets AS (SELECT assay FROM targets GROUP BY assay, measurand HAVING count(*) > 1),
vals AS (SELECT coalesce(i.assay, e.assay) AS assay, coalesce(i.measurand, e.measurand) AS measurand,
                i.cv_pct, e.bias_pct
         FROM imprecision i FULL OUTER JOIN eqa_summary e
           ON i.assay = e.assay AND i.measurand = e.measurand),
joined AS (
  SELECT coalesce(v.assay, t.assay) AS assay, coalesce(v.measurand, t.measurand) AS measurand,
         v.cv_pct, v.bias_pct, {rnd('abs(v.bias_pct) + 1.65 * v.cv_pct', 1)} AS total_error,
         {", ".join("t." + c for c in LIMITS)}
  FROM vals v FULL OUTER JOIN targets t ON v.assay = t.assay AND v.measurand = t.measurand),
targets_join AS (SELECT * FROM joined
                 WHERE assay NOT IN (SELECT assay FROM dup_targets)
                   AND assay NOT IN (SELECT assay FROM bad_mapping)),
performance AS (
  SELECT assay, measurand,
         cv_pct, {grade('cv_pct', 'cv_optimal', 'cv_desirable', 'cv_minimal')} AS cv_grade,
         bias_pct, {grade('bias_pct', 'bias_optimal', 'bias_desirable', 'bias_minimal')} AS bias_grade,
         total_error, {grade('total_error', 'te_optimal', 'te_desirable', 'te_minimal')} AS te_grade
  FROM targets_join)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


QC_LOT_CV_SQL = f"""
SELECT qc_test, instrument, lot, n, {nan_null('mean')} AS mean, {nan_null('uom')} AS uom,
       {rnd(f"{nan_null('uom')} / nullif({nan_null('mean')}, 0) * 100.0", 2)} AS cv_pct
FROM qc_lots"""

QC_DATA_BUILD_SQL = _with(MAPPING, QC_DATA) + "SELECT * FROM qc_data"

QC_LOT_POOL_SQL = _with(MAPPING, QC_DATA) + f"""
SELECT assay, measurand, sum(n) AS n, {decimal_mean('uom')} AS uom, {exact_mean('cv_pct', 2)} AS cv_pct
FROM qc_data WHERE n >= 10 GROUP BY assay, measurand"""

QC_IMPRECISION_SQL = _with(MAPPING, QC_DATA, IMPRECISION) + "SELECT * FROM imprecision"

QC_ASSAYS_SQL = _with(MAPPING, QC_DATA) + """
SELECT assay, count(*) AS n_lot_rows FROM (SELECT DISTINCT * FROM qc_data) GROUP BY assay"""

EQA_SPECIMEN_BIAS_SQL = _with(SPECIMENS) + "SELECT * FROM spec"

EQA_NON_NUMERIC_RESULTS_SQL = f"""
SELECT source_file, line_no, scheme, analyte, specimen, result, target,
       CASE WHEN r_ok AND NOT t_ok THEN 'target' WHEN t_ok AND NOT r_ok THEN 'result' ELSE 'both' END AS reason
FROM (SELECT *, coalesce(regexp_full_match(trim(result), '{NUMERIC}'), false) AS r_ok,
                coalesce(regexp_full_match(trim(target), '{NUMERIC}'), false) AS t_ok
      FROM eqa_results)
WHERE NOT (r_ok AND t_ok)"""

EQA_GROSS_OUTLIERS_SQL = _with(SPECIMENS, RETAINED) + """
SELECT * FROM not_excluded WHERE target = 0 OR abs(bias_pct) >= 100"""

EQA_REVIEW_OUTLIERS_SQL = _with(SPECIMENS, RETAINED) + """
SELECT * FROM not_excluded WHERE abs(bias_pct) >= 75 AND abs(bias_pct) < 100"""

EQA_DATA_BUILD_SQL = _with(MAPPING, SPECIMENS, RETAINED, EQA_DATA) + "SELECT * FROM eqa_data"

EQA_BIAS_STATS_SQL = _with(MAPPING, SPECIMENS, RETAINED, EQA_DATA, BIAS_STATS) + "SELECT * FROM bias_stats"

EQA_SUMMARY_SQL = (_with(MAPPING, SPECIMENS, RETAINED, EQA_DATA, BIAS_STATS, SUMMARY)
                   + "SELECT * FROM eqa_summary")

EQA_UNMAPPED_RESULTS_SQL = _with(SPECIMENS, RETAINED) + """
SELECT scheme, analyte, count(*) AS n_results FROM retained r
WHERE NOT EXISTS (SELECT 1 FROM assay_map m WHERE m.scheme = r.scheme AND m.analyte = r.analyte)
GROUP BY scheme, analyte"""

PERFORMANCE_TABLE_SQL = (_with(MAPPING, QC_DATA, IMPRECISION, SPECIMENS, RETAINED, EQA_DATA,
                               BIAS_STATS, SUMMARY, PERFORMANCE)
                         + "SELECT * FROM performance")

PERFORMANCE_EXPORT_COMBINED_SQL = (_with(MAPPING, QC_DATA, IMPRECISION, SPECIMENS, RETAINED, EQA_DATA,
                                         BIAS_STATS, SUMMARY, PERFORMANCE)
                                   + "SELECT * FROM performance WHERE assay IN (SELECT assay FROM qc_data)")

TARGETS_LOAD_SQL = _with(TARGETS) + "SELECT * FROM targets"

ASSAYS_WITHOUT_EQA_SQL = "SELECT assay FROM assay_map GROUP BY assay HAVING count(analyte) = 0"

DOCUMENT_FIELDS_SQL = """
SELECT *, CASE WHEN measurand IS NULL THEN NULL
               WHEN measurand = 'multiple'
               THEN 'The measurands for the procedure are described in the following table:'
               ELSE 'The measurand is the ' || measurand END AS measurand_text,
       mu_doc_name || '.docx' AS file_name
FROM mu_doc_requests"""

LOTS_ONLY = f"""
lots AS (SELECT qc_test, instrument, lot, n, {nan_null('mean')} AS mean, {nan_null('uom')} AS uom
         FROM qc_lots)"""

QC_REPORT_LOAD_SQL = _with(LOTS_ONLY) + "SELECT * FROM lots"

QC_SPECIMEN_ROUTING_SQL = _with(LOTS_ONLY) + """
SELECT CASE WHEN starts_with(lot, 'AAU') THEN qc_test || ' (Urine)' ELSE qc_test END AS qc_test,
       instrument, lot, n, mean, uom,
       CASE WHEN starts_with(lot, 'AAU') THEN 'urine' ELSE 'plain' END AS route
FROM lots
UNION ALL
SELECT qc_test || '(CSF)', instrument, lot, n, mean, uom, 'csf' FROM lots WHERE instrument = 'AAA+'"""

QC_TEST_MAPPING_SQL = _with(MAPPING, LOTS_ONLY) + """
SELECT m.assay, m.measurand, l.qc_test, l.instrument, l.lot, l.n, l.mean, l.uom, m.range_lower, m.range_upper
FROM lots l JOIN m ON l.qc_test = m.qc_test"""

QC_REPORTABLE_FILTER_SQL = _with(MAPPING, LOTS_ONLY) + """
SELECT m.assay, m.measurand, l.qc_test, l.instrument, l.lot, l.n, l.mean, l.uom
FROM lots l JOIN m ON l.qc_test = m.qc_test
WHERE l.mean >= m.range_lower AND l.mean <= m.range_upper"""

QC_DEDUPE_SQL = "SELECT DISTINCT * FROM qc_lots"

QC_MIN_COUNT_FILTER_SQL = _with(MAPPING, QC_DATA) + "SELECT * FROM qc_data WHERE n >= 10"

QC_DUPLICATE_CELLS_SQL = _with(MAPPING, QC_DATA) + """
SELECT assay, measurand, instrument, lot, count(*) AS n_rows FROM qc_data WHERE n >= 10
GROUP BY assay, measurand, instrument, lot HAVING count(*) > 1"""

QC_LOT_CONDITIONAL_MEAN_SQL = _with(MAPPING, QC_DATA) + f"""
SELECT assay, measurand, min(cv_pct) AS cv_min, max(cv_pct) AS cv_max,
       CASE WHEN max(cv_pct) / nullif(min(cv_pct), 0) < 2 THEN {exact_mean('cv_pct', 2)} END
         AS cv_pct_conditional
FROM qc_data WHERE n >= 10 GROUP BY assay, measurand"""

QC_RATIO_CV_SQL = _with(MAPPING, QC_DATA, IMPRECISION) + """
SELECT r.assay, r.measurand, a.cv AS cv_num, b.cv AS cv_den, sqrt(a.cv * a.cv + b.cv * b.cv) AS cv_pct
FROM imp_rows r
LEFT JOIN imp_rows a ON a.assay = r.assay AND a.measurand = r.ratio_numerator
LEFT JOIN imp_rows b ON b.assay = r.assay AND b.measurand = r.ratio_denominator
WHERE r.is_ratio"""

LOT_TABLES = f"""
dup_cell_assays AS (SELECT DISTINCT assay FROM qc_data WHERE n >= 10
                    GROUP BY assay, measurand, instrument, lot HAVING count(*) > 1),
keep AS (SELECT assay, measurand, sort_order FROM valid
         WHERE assay NOT IN (SELECT assay FROM dup_cell_assays)),
lot_rows AS (SELECT assay, measurand, instrument, lot, n, {rnd('mean', 2)} AS mean,
                    {rnd('uom', 2)} AS uom, {rnd('cv_pct', 2)} AS cv_pct
             FROM qc_data WHERE n >= 10)"""

QC_LOT_SUMMARY_LONG_SQL = _with(MAPPING, QC_DATA, LOT_TABLES) + """
SELECT k.assay, k.measurand, k.sort_order, l.instrument, l.lot, l.n, l.mean, l.uom, l.cv_pct
FROM keep k LEFT JOIN lot_rows l ON l.assay = k.assay AND l.measurand = k.measurand"""

QC_LOT_REPORT_SQL = _with(MAPPING, QC_DATA, IMPRECISION, LOT_TABLES) + """
SELECT k.assay, k.measurand, k.sort_order, l.instrument, l.lot, l.n, l.mean, l.uom, l.cv_pct,
       CAST(NULL AS DOUBLE) AS expanded_cv_pct
FROM keep k JOIN lot_rows l ON l.assay = k.assay AND l.measurand = k.measurand
UNION ALL
SELECT k.assay, k.measurand, k.sort_order, 'All instrument', 'All lots', i.n, CAST(NULL AS DOUBLE),
       i.uom, i.cv_pct, i.expanded_cv_pct
FROM keep k JOIN imprecision i ON i.assay = k.assay AND i.measurand = k.measurand"""

EQA_RESULTS_LOAD_SQL = _with(SPECIMENS) + """
SELECT source_file, line_no, scheme, analyte, specimen, result, target, u AS std_uncertainty FROM raw"""

EQA_NUMERIC_RESULTS_SQL = _with(SPECIMENS) + """
SELECT source_file, line_no, scheme, analyte, specimen, r AS result, t AS target, u AS std_uncertainty
FROM num"""

EQA_EXCLUDE_SPECIMENS_SQL = _with(SPECIMENS, RETAINED) + "SELECT * FROM not_excluded"

EQA_DROP_OUTLIERS_SQL = _with(SPECIMENS) + """
SELECT * FROM spec WHERE bias_pct IS NOT NULL AND abs(bias_pct) < 100"""

EQA_MAP_RESULTS_SQL = _with(MAPPING, SPECIMENS) + """
SELECT m.assay, m.measurand, coalesce(s.scheme, m.scheme) AS scheme, coalesce(s.analyte, m.analyte) AS analyte,
       s.source_file, s.line_no, s.specimen, s.result, s.target, s.bias_pct, s.target_u_pct
FROM spec s FULL OUTER JOIN m ON s.scheme = m.scheme AND s.analyte = m.analyte"""

EQA_RATIO_BIAS_SQL = _with(MAPPING, SPECIMENS, RETAINED, EQA_DATA, BIAS_STATS, SUMMARY) + """
SELECT r.assay, r.measurand, a.bias_pct AS bias_num, b.bias_pct AS bias_den,
       ((100.0 + a.bias_pct) / nullif(100.0 + b.bias_pct, 0) - 1.0) * 100.0 AS bias_pct,
       a.combined_u_pct AS u_num, b.combined_u_pct AS u_den,
       sqrt(a.combined_u_pct * a.combined_u_pct + b.combined_u_pct * b.combined_u_pct) AS combined_u_pct
FROM sum_rows r
LEFT JOIN sum_rows a ON a.assay = r.assay AND a.measurand = r.ratio_numerator
LEFT JOIN sum_rows b ON b.assay = r.assay AND b.measurand = r.ratio_denominator
WHERE r.is_ratio"""

SCHEME_BIAS_SERIES_SQL = _with(SPECIMENS, RETAINED) + """
SELECT scheme, analyte, source_file, line_no, target, bias_pct FROM retained"""

ASSAY_BIAS_SERIES_SQL = _with(MAPPING, SPECIMENS, RETAINED, EQA_DATA) + """
SELECT assay, measurand, source_file, line_no, target, bias_pct FROM eqa_data
WHERE assay IS NOT NULL AND analyte IS NOT NULL AND result IS NOT NULL"""

BIAS_TREND_FIT_SQL = _with(MAPPING, SPECIMENS, RETAINED, EQA_DATA) + """
SELECT assay, measurand, count(*) AS n_points,
       CASE WHEN max(target) > min(target) THEN regr_slope(bias_pct, target) END AS slope,
       CASE WHEN max(target) > min(target) THEN regr_intercept(bias_pct, target) END AS intercept
FROM eqa_data WHERE assay IS NOT NULL AND result IS NOT NULL GROUP BY assay, measurand"""

ANALYTE_INFO_LOAD_SQL = "SELECT seq, analyte, distribution, name, value FROM analyte_info"

STANDARD_UNCERTAINTY_EXTRACT_SQL = f"""
SELECT seq, analyte,
       distribution || ['A', 'B', 'C'][((row_number() OVER (PARTITION BY analyte, distribution ORDER BY seq) - 1) % 3) + 1]
         AS specimen,
       CASE WHEN regexp_full_match(trim(value), '{NUMERIC}') THEN CAST(trim(value) AS DOUBLE) END AS std_uncertainty
FROM analyte_info WHERE name = 'Standard Uncertainty'"""

RULE_FLAGS = """
flags AS (
  SELECT m.*,
         (SELECT count(*) FROM m k WHERE k.assay = m.assay AND k.measurand = m.measurand) > 1 AS dup,
         m.is_ratio AND (
           (m.ratio_numerator IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM m k WHERE k.assay = m.assay AND k.measurand = m.ratio_numerator))
           OR (m.ratio_denominator IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM m k WHERE k.assay = m.assay AND k.measurand = m.ratio_denominator))) AS unknown,
         m.is_ratio AND (m.ratio_numerator IS NULL OR m.ratio_denominator IS NULL) AS missing,
         NOT m.is_ratio AND m.qc_test IS NULL AND m.analyte IS NULL AS unmapped
  FROM m)"""

MAPPINGS_LOAD_SQL = _with(MAPPING, RULE_FLAGS) + """
SELECT assay, measurand, sort_order, is_ratio, ratio_numerator, ratio_denominator, qc_test, scheme,
       analyte, range_lower, range_upper,
       CASE WHEN dup THEN 'duplicate measurand' WHEN unknown THEN 'unknown operand'
            WHEN missing THEN 'missing operand' END AS problem
FROM flags"""

MAPPINGS_ISSUES_SQL = _with(MAPPING, RULE_FLAGS) + """
SELECT DISTINCT assay, measurand, 'duplicate measurand' AS problem FROM flags WHERE dup
UNION SELECT assay, measurand, 'unknown operand' FROM flags WHERE unknown
UNION SELECT assay, measurand, 'missing operand' FROM flags WHERE missing
UNION SELECT assay, measurand, 'unmapped measurand' FROM flags WHERE unmapped"""

ASSAY_STATUS_SQL = _with(MAPPING, QC_DATA, TARGETS) + """
SELECT a.assay,
       CASE WHEN f.r IS NULL THEN 'ok' ELSE 'failed' END AS status,
       CASE f.r WHEN 1 THEN 'duplicate measurand' WHEN 2 THEN 'unknown ratio operand'
                WHEN 3 THEN 'duplicate lot cell' WHEN 4 THEN 'duplicate targets' END AS reason,
       a.assay IN (SELECT assay FROM qc_data) AS has_qc_data
FROM (SELECT DISTINCT assay FROM m) a
LEFT JOIN (
  SELECT assay, min(r) AS r FROM (
    SELECT assay, 1 AS r FROM m GROUP BY assay, measurand HAVING count(*) > 1
    UNION ALL
    SELECT k.assay, 2 FROM m k WHERE k.is_ratio AND (
        k.ratio_numerator IS NULL OR k.ratio_denominator IS NULL
        OR NOT EXISTS (SELECT 1 FROM m j WHERE j.assay = k.assay AND j.measurand = k.ratio_numerator)
        OR NOT EXISTS (SELECT 1 FROM m j WHERE j.assay = k.assay AND j.measurand = k.ratio_denominator))
    UNION ALL
    SELECT assay, 3 FROM qc_data WHERE n >= 10 GROUP BY assay, measurand, instrument, lot HAVING count(*) > 1
    UNION ALL
    SELECT assay, 4 FROM targets GROUP BY assay, measurand HAVING count(*) > 1) x
  GROUP BY assay) f ON f.assay = a.assay"""

ALL_SUMMARIES = (MAPPING, QC_DATA, IMPRECISION, SPECIMENS, RETAINED, EQA_DATA, BIAS_STATS, SUMMARY, PERFORMANCE)

IMPRECISION_BIAS_JOIN_SQL = _with(*ALL_SUMMARIES) + f"""
SELECT assay, measurand, cv_pct, bias_pct, {rnd('abs(bias_pct) + 1.65 * cv_pct', 1)} AS total_error FROM vals"""

TARGETS_JOIN_SQL = _with(*ALL_SUMMARIES) + "SELECT * FROM targets_join"

GRADE_COUNTS_SQL = _with(*ALL_SUMMARIES) + """
SELECT assay, metric, grade, count(*) AS n_measurands FROM (
  SELECT assay, 'cv' AS metric, cv_grade AS grade FROM performance
  UNION ALL SELECT assay, 'bias', bias_grade FROM performance
  UNION ALL SELECT assay, 'te', te_grade FROM performance) g
GROUP BY assay, metric, grade"""

TARGETS_NOT_MET_SQL = _with(*ALL_SUMMARIES) + """
SELECT * FROM performance WHERE cv_grade = 'Not met' OR bias_grade = 'Not met' OR te_grade = 'Not met'"""

EQA_SUMMARY_STREAM_SQL = _with(SPECIMENS, RETAINED) + f"""
SELECT scheme, analyte, count(*) AS n_specimens, {exact_mean('bias_pct', 1)} AS bias_pct,
       stddev_samp(bias_pct) AS bias_sd, {exact_mean('target_u_pct', 1)} AS target_u_pct
FROM retained GROUP BY scheme, analyte"""

DOC_REQUESTS_LOAD_SQL = "SELECT * FROM mu_doc_requests"

MU_DOCUMENT_TABLES_SQL = _with(*ALL_SUMMARIES) + """
SELECT DISTINCT d.mu_doc_no, v.assay, v.measurand, v.sort_order, i.n, i.cv_pct, i.expanded_cv_pct,
       e.n_specimens, e.bias_pct, e.expanded_u_pct
FROM mu_doc_requests d
JOIN valid v ON v.assay = d.assay_name AND (d.measurand = 'multiple' OR d.measurand = v.measurand)
JOIN imprecision i ON i.assay = v.assay AND i.measurand = v.measurand
JOIN eqa_summary e ON e.assay = v.assay AND e.measurand = v.measurand"""

EQA_DUPLICATE_FILES_SQL = """
WITH f AS (
  SELECT source_file, count(*) AS n_rows, max(file_modified) AS modified,
         string_agg(concat_ws(chr(31), line_no, coalesce(scheme, chr(0)), coalesce(analyte, chr(0)),
                              coalesce(specimen, chr(0)), coalesce(result, chr(0)), coalesce(target, chr(0)),
                              coalesce(CAST(std_uncertainty AS VARCHAR), chr(0)), coalesce(units, chr(0)),
                              coalesce(comment, chr(0))), chr(30) ORDER BY line_no) AS body
  FROM eqa_results GROUP BY source_file),
g AS (SELECT body, count(*) AS n_copies,
             arg_min(source_file, (modified, length(source_file), source_file)) AS original_file
      FROM f GROUP BY body HAVING count(*) > 1)
SELECT f.source_file, f.n_rows, g.original_file, g.n_copies FROM f JOIN g ON f.body = g.body"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "qc_lot_cv": QC_LOT_CV_SQL,
    "qc_data_build": QC_DATA_BUILD_SQL,
    "qc_lot_pool": QC_LOT_POOL_SQL,
    "qc_imprecision": QC_IMPRECISION_SQL,
    "qc_assays": QC_ASSAYS_SQL,
    "eqa_specimen_bias": EQA_SPECIMEN_BIAS_SQL,
    "eqa_non_numeric_results": EQA_NON_NUMERIC_RESULTS_SQL,
    "eqa_gross_outliers": EQA_GROSS_OUTLIERS_SQL,
    "eqa_review_outliers": EQA_REVIEW_OUTLIERS_SQL,
    "eqa_data_build": EQA_DATA_BUILD_SQL,
    "eqa_bias_stats": EQA_BIAS_STATS_SQL,
    "eqa_summary": EQA_SUMMARY_SQL,
    "eqa_unmapped_results": EQA_UNMAPPED_RESULTS_SQL,
    "assays_without_eqa": ASSAYS_WITHOUT_EQA_SQL,
    "document_fields": DOCUMENT_FIELDS_SQL,
    "qc_report_load": QC_REPORT_LOAD_SQL,
    "qc_specimen_routing": QC_SPECIMEN_ROUTING_SQL,
    "qc_test_mapping": QC_TEST_MAPPING_SQL,
    "qc_reportable_filter": QC_REPORTABLE_FILTER_SQL,
    "qc_dedupe": QC_DEDUPE_SQL,
    "qc_min_count_filter": QC_MIN_COUNT_FILTER_SQL,
    "qc_duplicate_cells": QC_DUPLICATE_CELLS_SQL,
    "qc_lot_conditional_mean": QC_LOT_CONDITIONAL_MEAN_SQL,
    "qc_ratio_cv": QC_RATIO_CV_SQL,
    "qc_lot_summary_long": QC_LOT_SUMMARY_LONG_SQL,
    "qc_lot_report": QC_LOT_REPORT_SQL,
    "qc_summary_export": QC_LOT_REPORT_SQL,
    "qc_ingest_stream": QC_DATA_BUILD_SQL,
    "eqa_results_load": EQA_RESULTS_LOAD_SQL,
    "eqa_numeric_results": EQA_NUMERIC_RESULTS_SQL,
    "eqa_exclude_specimens": EQA_EXCLUDE_SPECIMENS_SQL,
    "eqa_drop_outliers": EQA_DROP_OUTLIERS_SQL,
    "eqa_map_results": EQA_MAP_RESULTS_SQL,
    "eqa_ratio_bias": EQA_RATIO_BIAS_SQL,
    "eqa_summary_export": EQA_SUMMARY_SQL,
    "scheme_bias_series": SCHEME_BIAS_SERIES_SQL,
    "assay_bias_series": ASSAY_BIAS_SERIES_SQL,
    "bias_trend_fit": BIAS_TREND_FIT_SQL,
    "analyte_info_load": ANALYTE_INFO_LOAD_SQL,
    "standard_uncertainty_extract": STANDARD_UNCERTAINTY_EXTRACT_SQL,
    "mappings_load": MAPPINGS_LOAD_SQL,
    "mappings_issues": MAPPINGS_ISSUES_SQL,
    "doc_requests_load": DOC_REQUESTS_LOAD_SQL,
    "mu_document_tables": MU_DOCUMENT_TABLES_SQL,
    "eqa_duplicate_files": EQA_DUPLICATE_FILES_SQL,
}
