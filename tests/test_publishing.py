"""Report files under their own names, complete versions, and reports that keep growing inputs small."""

from __future__ import annotations

import csv
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from labmu.operators import plots
from labmu.sources.named_files import write_files
from labmu.sources.publishing import Version, published, write_named_files
from tests import golden


def contents(folder: str) -> dict[str, str]:
    found = {}
    for name in os.listdir(folder):
        if not name.startswith((".", "_")):
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as file:
                found[name] = file.read()
    return found


def save(spark, folder: str) -> str:
    for name, rows in {"assay_map": golden.mappings, "qc_lots": golden.qc_lots, "eqa_results": golden.eqa_results,
                       "perf_targets": golden.perf_targets}.items():
        rows(spark).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_name_is_one_file_after_a_repeated_write(spark, scratch_dir):
    rows = spark.createDataFrame([(f"{k % 3}.csv", k, None if k == 3 else "é,x") for k in range(9)], "file string, k int, t string")
    for _ in range(2):
        write_named_files(rows.repartition(5), f"{scratch_dir}/out", "file", ["k"])
    got = contents(f"{scratch_dir}/out")
    assert sorted(got) == ["0.csv", "1.csv", "2.csv"] and not [n for n in os.listdir(f"{scratch_dir}/out") if n.startswith("_")]
    assert got["0.csv"] == 'k,t\n0,"é,x"\n3,\n6,"é,x"\n'


def test_files_of_failed_tasks_are_not_kept(spark, scratch_dir):
    made = spark.createDataFrame([("a/b.bin", b"\x00\xff"), ("c.bin", b"")], "name string, content binary")
    write_files(made, f"{scratch_dir}/out")
    with open(f"{scratch_dir}/out/a/b.bin", "rb") as file:
        assert file.read() == b"\x00\xff"
    broken = made.withColumn("content", F.when(F.col("name") == "c.bin", F.raise_error(F.lit("stop")).cast("binary")).otherwise(b"new"))
    with pytest.raises(Exception, match="stop"):
        write_files(broken.coalesce(1), f"{scratch_dir}/out")
    assert sorted(os.listdir(f"{scratch_dir}/out")) == ["a", "c.bin"]
    with open(f"{scratch_dir}/out/a/b.bin", "rb") as file:
        assert file.read() == b"\x00\xff"


def test_a_stopped_run_leaves_the_old_version_and_goes_on(spark, scratch_dir):
    root, built = f"{scratch_dir}/reports", []

    def step(version, name, fails=False):
        def build():
            built.append(name)
            if fails:
                raise RuntimeError("stopped")
            return spark.createDataFrame([(name,)], "step string")
        return version.table(name, build)

    old = Version(spark, root, [], "old")
    step(old, "first")
    old.publish()
    with pytest.raises(RuntimeError):
        new = Version(spark, root, [], "new")
        step(new, "first")
        step(new, "second", fails=True)
    assert published(spark, root) == old.folder
    built.clear()
    new = Version(spark, root, [], "new")
    step(new, "first")
    step(new, "second")
    new.publish()
    assert built == ["second"] and published(spark, root) == new.folder


def test_plot_cells_keep_every_point(spark):
    points = spark.createDataFrame([("A", "m<", 1.0, -99.9), ("A", "m<", 3.0, 99.9), ("A", "m<", 3.0, 99.9), ("A", "k", 5.0, 0.0)],
                                   "assay string, measurand string, target double, bias_pct double")
    cells = plots.bias_cells(points)
    assert sorted(tuple(r)[1:] for r in cells.collect()) == [("k", 5.0, 5.0, 0, 25, 1), ("m<", 1.0, 3.0, 0, 0, 1), ("m<", 1.0, 3.0, 49, 49, 2)]
    drawn = "".join(r["line"] for r in plots.svg_lines(cells).orderBy("panel", "part").collect())
    assert drawn.startswith("<svg") and drawn.endswith("</g></svg>") and drawn.count("<title>") == 3 and "m&lt;" in drawn
