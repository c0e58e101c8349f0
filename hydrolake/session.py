"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution (runtime
# coalescing, skew-join splitting, broadcast of sides measured small), UTC
# session time, Arrow transfer for the grouped pandas functions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of DataFrames no longer referenced are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hydrolake") -> SparkSession:
    """A session with the recommended settings; for local runs and tests."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.ui.enabled", "false")
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster the setting is required: a machine-local temporary folder is
    invisible to other executors and lost with its machine.  Only a
    ``local[...]`` session without the setting gets a scratch folder of its
    own, which is then registered as its checkpoint folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not d:
        d = sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hydrolake-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/hydrolake/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``hydrolake`` importable by the Python workers of this application.

    Grouped pandas functions run in worker processes that import this package;
    when it was not installed on the executors or passed with ``--py-files``,
    a zip of it is added with ``SparkContext.addPyFile`` once per application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if "hydrolake" in (spark.conf.get("spark.submit.pyFiles", "") or ""):
        _SHIPPED.add(app)
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="hydrolake-code-")
    archive = os.path.join(folder, "hydrolake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
