"""Mapping jobs: load the assay mapping with rule checks, and list rule breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labmu.operators.mappings import mapping_issues, mapping_problems
from labmu.plans.common import inputs


def mappings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapping row, ratio flag normalised, with the first rule it breaks."""
    return mapping_problems(inputs(spark, data_dir).assay_map())


def mappings_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct rule break of the mapping, to fix before reports run."""
    return mapping_issues(inputs(spark, data_dir).assay_map())
