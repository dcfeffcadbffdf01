"""Shared building blocks of the jobs: inputs of a data folder and output places."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmu.operators import eqa, qc
from labmu.session import job_dir, source_key
from labmu.sources.tables import LabTables
from labmu.sources.writers import write_and_reload


def inputs(spark: SparkSession, data_dir: str) -> LabTables:
    """The input tables of a data folder."""
    return LabTables(spark, data_dir)


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of one job's output for one data folder, under the session's output root."""
    return job_dir(spark, name, source_key(data_dir))


def write_mapped_results(specimens: DataFrame, mappings: DataFrame, path: str) -> DataFrame:
    """Write results joined to measurands (full outer join) and read them back.

    The results are read once: the measurands without results follow from the
    keys in the written rows, and are added to them.
    """
    written = write_and_reload(eqa.match_results(specimens, mappings), path)
    eqa.resultless_measurands(written, mappings).write.mode("append").parquet(path)
    return specimens.sparkSession.read.parquet(path)


def build_eqa_table(t: LabTables, path: str) -> DataFrame:
    """Write the EQA data of the folder and read it back."""
    return write_mapped_results(eqa.retained_results(t.eqa_results(), t.eqa_exclusions()), t.assay_map(), path)


def build_tables(t: LabTables, qc_path: str, eqa_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the QC and the EQA data side by side and read both back."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        building = pool.submit(build_eqa_table, t, eqa_path)
        qc_rows = write_and_reload(qc_data(t), qc_path)
        return qc_rows, building.result()


def qc_data(t: LabTables) -> DataFrame:
    """QC data of the folder: routed, mapped, in-range, de-duplicated lots."""
    return qc.build_qc_data(t.qc_lots(), t.assay_map())


def eqa_data(t: LabTables) -> DataFrame:
    """EQA data of the folder: retained results joined to the mapping."""
    return eqa.build_eqa_data(t.eqa_results(), t.eqa_exclusions(), t.assay_map())


def status_rows(included: DataFrame, failures: DataFrame, ok_label: str) -> DataFrame:
    """Per-assay report status: ``ok_label`` for included assays, 'failed' with a reason."""
    ok = included.select("assay").distinct().select(
        "assay", F.lit(ok_label).alias("status"), F.lit(None).cast("string").alias("reason"))
    bad = failures.select("assay", F.lit("failed").alias("status"), "reason")
    return ok.unionByName(bad)
