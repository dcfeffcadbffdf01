"""Column expressions: rounding, percentages, uncertainty arithmetic, grading, text."""
from labmu.functions.numeric import (
    blank_missing,
    combined_uncertainty,
    conditional_mean,
    decimal_mean,
    exact_mean,
    expanded_uncertainty,
    nan_to_null,
    numeric_text,
    parse_numeric,
    percent_bias,
    percent_cv,
    percent_target_uncertainty,
    ratio_bias,
    rnd,
    total_error,
)
from labmu.functions.text import MULTIPLE_SENTENCE, measurand_sentence

__all__ = [
    "MULTIPLE_SENTENCE", "blank_missing", "combined_uncertainty", "conditional_mean", "decimal_mean", "exact_mean",
    "expanded_uncertainty", "measurand_sentence", "nan_to_null",
    "numeric_text", "parse_numeric", "percent_bias", "percent_cv",
    "percent_target_uncertainty", "ratio_bias", "rnd", "total_error",
]
