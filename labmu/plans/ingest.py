"""Turn the laboratory's raw files into the Parquet data folder the jobs read.

Every raw input is optional; those given are read with their sources (CSV by
heading, EQA folders aligned by name with line lineage, workbooks decoded on
the executors) and written as ``<out_dir>/<name>.parquet``, replacing an
earlier ingest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from labmu.sources import files, workbooks
from labmu.sources.writers import write_table


@dataclass
class RawInputs:
    """Where the raw inputs are; leave out what is not there."""

    mappings_csv: str | None = None
    qc_workbooks: str | None = None
    eqa_folder: str | None = None
    exclusions_csv: str | None = None
    analyte_info_csv: str | None = None
    targets_workbook: str | None = None
    doc_requests_csv: str | None = None
    templates: str | None = None


def read_raw(spark: SparkSession, raw: RawInputs) -> dict[str, DataFrame]:
    """Each given raw input as a DataFrame with its declared schema, by table name."""
    readers = {
        "assay_map": (raw.mappings_csv, files.read_mappings_csv),
        "qc_lots": (raw.qc_workbooks, workbooks.read_qc_workbooks),
        "eqa_results": (raw.eqa_folder, files.read_eqa_folder),
        "eqa_exclusions": (raw.exclusions_csv, files.read_exclusions_csv),
        "analyte_info": (raw.analyte_info_csv, files.read_analyte_info_csv),
        "perf_targets": (raw.targets_workbook,
                         lambda s, p: workbooks.read_targets_workbook(s, p, rounded=False)),
        "mu_doc_requests": (raw.doc_requests_csv, files.read_doc_requests_csv),
        "mu_templates": (raw.templates, files.read_templates),
    }
    return {name: read(spark, path) for name, (path, read) in readers.items() if path}


def ingest_raw_inputs(spark: SparkSession, raw: RawInputs, out_dir: str) -> list[str]:
    """Write every given raw input into ``out_dir`` as Parquet; returns the table names."""
    tables = read_raw(spark, raw)
    for name, df in tables.items():
        write_table(df, f"{out_dir.rstrip('/')}/{name}.parquet")
    return sorted(tables)
