"""Continuous QC ingest: arriving lot rows become mapped, range-checked QC data.

The stream applies the same routing, mapping join (the mapping is static and
broadcast) and range filter as the batch job.  Rows already seen are dropped
before the join by a streaming de-duplication over the six lot columns, so a row
arriving twice or late is written once and the state stays narrow.  The file sink and the checkpoint make the output
exactly-once: a stopped query restarts from its last committed batch without
losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labmu import schemas
from labmu.operators import qc
from labmu.sources.tables import read_table
from labmu.streaming.common import state_dir, stream_table


def qc_data_stream(lots: DataFrame, mappings: DataFrame) -> DataFrame:
    """Streaming QC data rows from a stream of lot rows and a static mapping."""
    routed = qc.route_specimens(qc.normalize_qc_report(lots)).drop("route").dropDuplicates()
    mapped = qc.filter_reportable(qc.map_qc_tests(routed, qc.dedupe(qc.normalize_mappings(mappings))))
    return qc.with_lot_cv(mapped).select(*qc.QC_DATA_COLUMNS)


def run_qc_ingest(spark: SparkSession, data_dir: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every lot file that has landed, append to ``out_dir/qc_data``, return it."""
    lots = stream_table(spark, data_dir, "qc_lots", schemas.QC_LOTS, max_files_per_trigger)
    rows = qc_data_stream(lots, read_table(spark, data_dir, "assay_map"))
    query = (rows.writeStream.format("parquet")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .outputMode("append")
             .trigger(availableNow=True)
             .start(f"{out_dir}/qc_data"))
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/qc_data")


def qc_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's QC lot files into the QC data table and return the table."""
    return run_qc_ingest(spark, data_dir, state_dir(spark, "qc_ingest", data_dir))
