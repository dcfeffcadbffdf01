"""labmu: laboratory measurement uncertainty on Spark.

From quality-control lot statistics and external quality assessment (EQA)
results, compute imprecision, bias, combined and expanded uncertainty and
total error for every assay at once, derive ratio measurands, grade them
against tiered performance targets and export report tables.

Layout:

- ``labmu.functions``  column expressions (rounding, percentages, grading, text)
- ``labmu.sources``    readers and writers (Parquet, CSV folders, workbooks, reports)
- ``labmu.operators``  DataFrame -> DataFrame steps (QC, EQA, ratios, targets, documents)
- ``labmu.plans``      whole jobs over a data folder, each ``(spark, data_dir)``
- ``labmu.streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
