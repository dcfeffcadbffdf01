"""Generic steps shared by the QC and EQA reports: scoping, completion, ordering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmu.operators.mappings import valid_mappings


def select_scope(df: DataFrame, assay: str | list[str] | None = None, scheme: str | None = None,
                 analyte: str | None = None) -> DataFrame:
    """Narrow to one or more assays, and/or one scheme and analyte (exact match).

    The filters are plain predicates, so Spark pushes them into the scan.
    """
    if assay is not None:
        assays = [assay] if isinstance(assay, str) else list(assay)
        df = df.where(F.col("assay").isin(assays))
    if scheme is not None:
        df = df.where(F.col("scheme") == F.lit(scheme))
    if analyte is not None:
        df = df.where(F.col("analyte") == F.lit(analyte))
    return df


def complete_measurands(summary: DataFrame, mappings: DataFrame) -> DataFrame:
    """One row per mapping row of each valid assay, with the summary's columns or NULLs.

    The mapping side is small and drives the join, so measurands without data
    appear with NULL values.
    """
    keep = valid_mappings(mappings).select("assay", "measurand", "sort_order")
    return keep.join(summary, ["assay", "measurand"], "left")


def order_report(df: DataFrame, *then: str) -> DataFrame:
    """Rows in report order: assay, mapping sort order (missing last), then ``then``."""
    return df.orderBy("assay", F.asc_nulls_last("sort_order"), *[F.asc_nulls_last(c) for c in then])


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, not a full sort)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame reads as NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
