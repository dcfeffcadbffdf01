"""Sinks: tables and report files.

Every writer replaces its target folder (``overwrite``), so rerunning a job
after a stop leaves the same output as one uninterrupted run, never doubled
rows.  Spark commits a write job's files only when all its tasks succeed, so
a lost executor makes tasks retry rather than leaving partial files behind.

Per-assay reports use ``partitionBy("assay")``: one folder per assay whose
name Spark escapes (``/`` becomes ``%2F``), so any assay name survives as a
folder name and reads back unchanged.  Missing values are written blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """Write (replace) a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return a DataFrame reading it back.

    Later steps then start from the written table: the lineage is cut, and a
    lost executor costs a re-read instead of a recomputation from raw input.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def write_csv_per_assay(df: DataFrame, path: str, order_by: list[str]) -> None:
    """One file per assay holding its rows in ``order_by`` order, header, blanks for NULL.

    Each assay's finished rows go to one task, which writes them as one file.
    """
    (df.repartition("assay")
       .sortWithinPartitions("assay", *[F.asc_nulls_last(c) for c in order_by])
       .write.mode("overwrite")
       .partitionBy("assay")
       .option("header", True)
       .option("nullValue", "")
       .csv(path))


def write_csv_single(df: DataFrame, path: str, order_by: list[str]) -> None:
    """One CSV file holding all rows in ``order_by`` order (a small report)."""
    (df.orderBy(*[F.asc_nulls_last(c) for c in order_by])
       .coalesce(1)
       .write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .csv(path))


def write_documents(numbered: DataFrame, path: str) -> None:
    """One text file per rendered document, in a folder named after it.

    ``numbered`` has ``file_name``, ``copy_no`` and ``body``; the folder is
    ``document=<file name>`` for the first copy and ``<file name> (n)`` for
    later ones, so documents with equal names are all kept.
    """
    name = F.when(F.col("copy_no") > 1,
                  F.concat(F.col("file_name"), F.lit(" ("), F.col("copy_no").cast("string"), F.lit(")")))
    (numbered.select(F.coalesce(name, F.col("file_name")).alias("document"), "body")
             .write.mode("overwrite").partitionBy("document").text(path))
