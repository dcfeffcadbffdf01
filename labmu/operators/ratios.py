"""Ratio measurands: look up the operands' values within the same assay.

A ratio row names its numerator and denominator, measurands of the same
assay.  The per-measurand summaries hold one row per mapping row, so an
assay's rows form a small group bounded by the mapping table: a window over
the assay collects them into a map keyed by measurand, and each ratio row
reads its operands from that map.  This is a single pass over the summary,
with no self-join that would recompute the underlying aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_operand_values(rows: DataFrame, value_cols: list[str]) -> DataFrame:
    """Add ``<col>_num`` and ``<col>_den`` for every value column.

    ``rows`` holds one row per measurand of each assay (measurands unique
    within an assay) with ``is_ratio``, ``ratio_numerator`` and
    ``ratio_denominator``.  Operand values are the rows' own values, so a
    ratio whose operand is itself a ratio gets that operand's pre-ratio value.
    Non-ratio rows and unknown operands get NULL.
    """
    by_assay = Window.partitionBy("assay")
    values = F.map_from_entries(
        F.collect_list(F.struct(F.col("measurand"), F.struct(*value_cols))).over(by_assay))
    out = rows.withColumn("_values", values)
    num = F.try_element_at(F.col("_values"), F.col("ratio_numerator"))
    den = F.try_element_at(F.col("_values"), F.col("ratio_denominator"))
    for c in value_cols:
        out = (out.withColumn(f"{c}_num", F.when(F.col("is_ratio"), num.getField(c)))
                  .withColumn(f"{c}_den", F.when(F.col("is_ratio"), den.getField(c))))
    return out.drop("_values")
