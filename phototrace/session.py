"""Session settings and the shared work folder used for commits and lineage cuts."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job here relies on. AQE re-plans joins at run time (it is what turns a
# small side into a broadcast after measuring it), splits skewed join partitions, and
# the runtime bloom filter prunes the stored-bytes scan to the keys a run needs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Images travel to Python workers in Arrow batches; bound the rows per batch so a
    # batch of large photos cannot exhaust a worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "phototrace", **conf) -> SparkSession:
    """Create or reuse a session with the settings above plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must see this folder; it holds commit folders, intermediate tables
    written to cut lineage, and streaming checkpoints. It is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{work_root(spark)}/phototrace/{label}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def store_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file into a new folder of the shared work folder and return its path."""
    sc = spark.sparkContext
    target = f"{work_root(spark)}/phototrace/code-{uuid.uuid4().hex[:12]}/{name}"
    hpath = sc._jvm.org.apache.hadoop.fs.Path(target)
    out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath, False)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    return target


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Python closures that run on executors refer to this package's modules, so the
    package is zipped once per application into the shared work folder and
    distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*.py")):
            zf.write(f, f"{pkg.name}/{f.relative_to(pkg)}")
    target = store_file(spark, "phototrace.zip", buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
