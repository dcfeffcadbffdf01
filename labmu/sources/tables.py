"""Parquet inputs read with their declared schemas.

A data folder holds one ``<name>.parquet`` per input (see ``labmu.schemas``).
Columns are selected by name and cast, so Parquet files written by other tools
with wider types or extra columns read the same.  A missing required column is
an error; a missing optional column reads as NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labmu import schemas


class MissingColumnError(ValueError):
    """An input lacks a column the jobs cannot do without."""


def check_headings(present: Iterable[str], required: Iterable[str], source: str) -> None:
    """Stop, naming the source, if it lacks a column the jobs cannot do without."""
    missing = [c for c in required if c not in set(present)]
    if missing:
        raise MissingColumnError(f"{source} lacks required column(s): {', '.join(missing)}")


def column_places(header: Sequence[str | None], headings: dict[str, str]) -> dict[str, int]:
    """Where each column stands, by our name for it.

    ``headings`` gives our names of the export's headings.  A heading that is
    itself one of our names counts only if the export's own is absent.
    """
    own = {name: place for place, name in enumerate(header) if name is not None}
    return own | {headings[name]: place for name, place in own.items() if name in headings}


def conform(df: DataFrame, schema: T.StructType, required: list[str] | tuple[str, ...] = (),
            source: str = "input") -> DataFrame:
    """Select ``schema``'s columns by name with its types; absent optional ones are NULL."""
    present = set(df.columns)
    check_headings(present, required, source)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, optional: bool = False) -> DataFrame:
    """Read input ``name`` from ``data_dir`` with its declared schema.

    With ``optional``, a missing input reads as an empty table instead of
    failing (an absent exclusion list means nothing is excluded).
    """
    try:
        df = spark.read.parquet(table_path(data_dir, name))
        # The schema comes from one file; where that lacks a column, others may have it.
        if set(schemas.TABLES[name].names) - set(df.columns):
            df = spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if optional and "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], schemas.TABLES[name])
        raise
    return conform(df, schemas.TABLES[name], schemas.REQUIRED.get(name, ()), name)


class LabTables:
    """The inputs of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def assay_map(self) -> DataFrame:
        return self._read("assay_map")

    def qc_lots(self) -> DataFrame:
        return self._read("qc_lots")

    def eqa_results(self) -> DataFrame:
        return self._read("eqa_results")

    def analyte_info(self) -> DataFrame:
        return self._read("analyte_info")

    def specimen_scrape(self) -> DataFrame:
        return self._read("specimen_scrape")

    def perf_targets(self) -> DataFrame:
        return self._read("perf_targets")

    def doc_requests(self) -> DataFrame:
        return self._read("mu_doc_requests")

    def templates(self) -> DataFrame:
        return self._read("mu_templates")

    def eqa_exclusions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "eqa_exclusions", optional=True)
