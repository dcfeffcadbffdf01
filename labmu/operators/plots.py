"""Plots of bias against target, drawn from counts of points.

Each measurand has a panel of 50 by 50 cells, so a plot's size doesn't grow with the
number of results, and a single outlier still has a cell of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 50
BIAS_STEP = 4  # percent; every retained bias lies between -100 and 100
PANEL = ["assay", "measurand"]
CELL_WIDTH, CELL_HEIGHT, PANEL_HEIGHT, MARGIN = 10, 4, 250, 40


def bias_cells(points: DataFrame) -> DataFrame:
    """Points of each cell that has any, with the panel's range of targets."""
    ranges = points.groupBy(*PANEL).agg(F.min("target").alias("target_min"), F.max("target").alias("target_max"))
    low, high = F.col("target_min"), F.col("target_max")
    place = F.floor((F.col("target") - low) / (high - low) * float(CELLS))
    target_cell = F.when(low == high, 0).otherwise(F.least(place, F.lit(CELLS - 1)))
    bias_cell = F.floor((F.col("bias_pct") + 100.0) / float(BIAS_STEP))
    return (points.join(ranges, PANEL)
            .groupBy(*PANEL, "target_min", "target_max", target_cell.cast("int").alias("target_cell"), bias_cell.cast("int").alias("bias_cell"))
            .agg(F.count("*").alias("n_points")))


def _escaped(text: Column) -> Column:
    for sign, code in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(sign), F.lit(code))
    return text


def svg_lines(cells: DataFrame) -> DataFrame:
    """``assay``, ``panel``, ``part`` and ``line``: an SVG drawing for each assay, line by line."""
    panels = (cells.groupBy(*PANEL, "target_min", "target_max").agg(F.sum("n_points").alias("n"))
              .withColumn("panel", F.row_number().over(Window.partitionBy("assay").orderBy("measurand"))))
    width, height = CELLS * CELL_WIDTH, CELLS * CELL_HEIGHT
    heads = panels.groupBy("assay").agg(F.max("panel").alias("last"))
    first = F.format_string(f'<svg xmlns="http://www.w3.org/2000/svg" width="{width + 2 * MARGIN}" height="%d" font-family="sans-serif" '
                            'font-size="12">', F.col("last") * PANEL_HEIGHT + MARGIN)
    frame = F.format_string(
        f'<g transform="translate({MARGIN},%d)"><text y="-6">%s: bias from -100 to 100 %%, target from %s to %s, %d results</text>'
        f'<rect width="{width}" height="{height}" fill="none" stroke="gray"/><path d="M0 {height // 2}H{width}" stroke="silver"/>',
        (F.col("panel") - 1) * PANEL_HEIGHT + MARGIN, _escaped(F.col("measurand")), F.col("target_min").cast("string"), F.col("target_max").cast("string"), F.col("n"))
    # A single point is visible, and very full cells are dark.
    shade = F.least(F.lit(1.0), F.lit(0.35) + F.log10(F.col("n_points").cast("double")) / 5)
    mark = F.format_string(
        f'<rect x="%d" y="%d" width="{CELL_WIDTH}" height="{CELL_HEIGHT}" fill="navy" fill-opacity="%.2f"><title>%d</title></rect>',
        F.col("target_cell") * CELL_WIDTH, (CELLS - 1 - F.col("bias_cell")) * CELL_HEIGHT, shade, F.col("n_points"))
    marks = cells.join(panels.select(*PANEL, "panel"), PANEL)

    def lines(rows: DataFrame, panel: Column, part: Column, line: Column) -> DataFrame:
        return rows.select("assay", panel.cast("long").alias("panel"), part.cast("long").alias("part"), line.alias("line"))

    own = F.col("panel")
    return (lines(heads, F.lit(0), F.lit(0), first).union(lines(panels, own, F.lit(-1), frame))
            .union(lines(marks, own, F.col("target_cell") * CELLS + F.col("bias_cell"), mark))
            .union(lines(panels, own, F.lit(CELLS * CELLS), F.lit("</g>"))).union(lines(heads, F.col("last") + 1, F.lit(0), F.lit("</svg>"))))
