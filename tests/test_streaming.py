"""Streaming jobs: files landing in batches, late and repeated rows, restarts.

Each test lands QC or EQA rows as Parquet files in a fresh folder, runs the
stream, lands more (a repeat and a late file), runs it again from its
checkpoint, and compares the final table with the batch job over all rows.
"""

from __future__ import annotations

import os

from labmu.operators import eqa, qc
from labmu.streaming.qc_stream import run_qc_ingest
from tests import golden
from tests.compare import assert_same_rows


def land(df, folder: str, name: str) -> None:
    tmp = os.path.join(folder, f"_{name}")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_qc_stream_restart_no_loss_no_repeat(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    lots = golden.qc_lots(spark)
    land(golden.mappings(spark), src, "assay_map")
    first, second = lots.limit(4), lots.subtract(lots.limit(4))
    land(first, src, "qc_lots_1")
    run_qc_ingest(spark, src, out, max_files_per_trigger=1)
    land(second, src, "qc_lots_2")
    land(first, src, "qc_lots_3")  # the same rows exported again
    result = run_qc_ingest(spark, src, out, max_files_per_trigger=1)
    expected = qc.build_qc_data(lots, golden.mappings(spark)).toPandas()
    assert_same_rows(result, expected)
    again = run_qc_ingest(spark, src, out)
    assert again.count() == len(expected)
