"""Numeric column expressions.

All of them stay inside whole-stage codegen (no Python UDFs).  Divisions use
``try_divide`` so a zero mean or target gives NULL instead of failing the job
under ANSI mode; NaN is turned into NULL at ingest so that comparisons behave
as "unknown" rather than as "larger than every number".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A result or target is a number when, after trimming blanks, it is an optional
# sign, digits with an optional fraction (or a bare fraction), then an optional
# exponent.  Text such as NaN, inf, 1d, 1_0, 0x1p3 or 12,5 is not a number.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Coverage factor of the expanded uncertainty, and the z value that turns an
# imprecision into its share of total analytical error.
COVERAGE_FACTOR = 2.0
TOTAL_ERROR_Z = 1.65


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, digits: int) -> Column:
    """Scale by 10^digits, round half to even, scale back.

    This is not Spark's ``round`` (half up) nor ``bround`` on the decimal
    value: both round 1.015 to 1.02, while scaling in doubles gives 101.49999
    and so 1.01.  Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def numeric_text(c: Column | str) -> Column:
    """True when the text reads as a plain decimal number (see NUMERIC_PATTERN)."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMERIC_PATTERN), F.lit(False))


def parse_numeric(c: Column | str) -> Column:
    """The text's value as a double, NULL when it is not a plain number."""
    text = F.trim(_col(c))
    return F.when(numeric_text(c), text.cast("double"))


def percent_cv(uom: Column | str, mean: Column | str) -> Column:
    """Lot CV in percent, rounded to 2 places; NULL for a zero or missing mean."""
    return rnd(F.try_divide(_col(uom), _col(mean)) * F.lit(100.0), 2)


def percent_bias(result: Column | str, target: Column | str) -> Column:
    """Specimen bias in percent of target, rounded to 1 place; NULL for target 0."""
    return rnd(F.try_divide(F.lit(100.0) * (_col(result) - _col(target)), _col(target)), 1)


def percent_target_uncertainty(u: Column | str, target: Column | str) -> Column:
    """Standard uncertainty of the target in percent of it, rounded to 1 place."""
    return rnd(F.try_divide(F.lit(100.0) * _col(u), _col(target)), 1)


def combined_uncertainty(a: Column | str, b: Column | str) -> Column:
    """Root sum of squares of two standard uncertainties (NULL if either is)."""
    a, b = _col(a), _col(b)
    return F.sqrt(a * a + b * b)


def expanded_uncertainty(u: Column | str, k: float = COVERAGE_FACTOR) -> Column:
    """Standard uncertainty times the coverage factor."""
    return _col(u) * F.lit(float(k))


def total_error(cv: Column | str, bias: Column | str, z: float = TOTAL_ERROR_Z) -> Column:
    """Total analytical error: abs(bias) + z * CV, rounded to 1 place."""
    return rnd(F.abs(_col(bias)) + F.lit(float(z)) * _col(cv), 1)


def ratio_bias(b_num: Column | str, b_den: Column | str) -> Column:
    """Percent bias of a ratio from the percent biases of its two operands."""
    quotient = F.try_divide(F.lit(100.0) + _col(b_num), F.lit(100.0) + _col(b_den))
    return (quotient - F.lit(1.0)) * F.lit(100.0)


# Exact decimal type for sums of measured values: 26 integer and 12 fractional digits.
EXACT_SUM_TYPE = "decimal(38,12)"


def decimal_mean(c: Column | str) -> Column:
    """Aggregate: mean whose sum is exact, so it does not depend on partitioning.

    Each double is converted to a 12-place decimal and summed exactly.  What the
    decimal can't hold (digits past the twelfth place, values from 1e15 on) is
    summed beside it in doubles.  A plain
    double ``avg`` can land either side of a rounding tie depending on the
    order in which partitions are merged.
    """
    value = _col(c)
    exact = F.when(F.abs(value) < F.lit(1e15), value).otherwise(F.lit(0.0)).cast(EXACT_SUM_TYPE)
    total = F.sum(F.when(value.isNotNull(), exact)).cast("double") + F.sum(value - exact.cast("double"))
    return F.try_divide(total, F.count(value).cast("double"))


def exact_mean(c: Column | str, digits: int) -> Column:
    """Aggregate: mean of values already rounded to ``digits`` places.

    The values are summed as whole units of 10^-digits (exact integers), so
    the mean does not depend on the order in which partitions are combined.
    Values of a billion units or more, as from a mean near zero, are summed
    beside them in doubles.  NULLs are ignored; no values gives NULL.
    """
    scale = float(10 ** digits)
    units = F.rint(_col(c) * F.lit(scale))
    small = F.abs(units) < F.lit(1e9)
    whole = F.sum(F.when(small, units).otherwise(F.lit(0.0)).cast("long")).cast("double")
    total = whole + F.sum(F.when(small, F.lit(0.0)).otherwise(units))
    return F.try_divide(total, F.count(units).cast("double")) / F.lit(scale)


def conditional_mean(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: mean of values rounded to ``digits`` places, only when they
    agree within a factor of two (max / min < 2); NULL otherwise, when the
    minimum is 0, or when there are no values."""
    ratio = F.try_divide(F.max(_col(c)), F.min(_col(c)))
    return F.when(ratio < F.lit(2.0), exact_mean(c, digits))


def blank_missing(c: Column | str) -> Column:
    """The value as text, with a missing value shown as empty text."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))
