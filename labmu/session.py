"""Spark session settings and shared output locations.

Jobs that write tables or files need a folder every executor can reach.  The
library never invents one on a cluster: it uses ``spark.labmu.outputDir`` when
set, otherwise a ``labmu`` folder under the cluster's ``spark.checkpoint.dir``.
Only a local-mode session without either setting gets a fresh scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.labmu.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces shuffle
# partitions at run time; skew-join splitting guards against hot keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming de-duplication and aggregation state lives in RocksDB, which
    # keeps large state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "labmu",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    The folder named by ``spark.checkpoint.dir`` is used as is.  When it is
    unset, a local-mode session gets a new scratch folder; a cluster session
    raises, because a machine-local folder would lose data with an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="labmu-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and report files."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if base:
        return base.rstrip("/") + "/labmu"
    if not _is_local(spark):
        raise RuntimeError(f"set {OUTPUT_DIR_CONF} or {CHECKPOINT_CONF} to a shared folder")
    # Local mode only: make one scratch folder and remember it on the session,
    # so later jobs and stream restarts in this session find the same place.
    scratch = tempfile.mkdtemp(prefix="labmu-out-")
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    return scratch


def job_dir(spark: SparkSession, *parts: str) -> str:
    """Stable output folder for one job, so a rerun replaces the same output."""
    return "/".join([output_root(spark), *parts])


def source_key(source: str) -> str:
    """Short folder name for a source path, so outputs of different sources stay apart."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Functions that run on the executors import it there, and a worker's
    import path need not hold the folder that the driver imported it from.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="labmu-package-"), "labmu.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
