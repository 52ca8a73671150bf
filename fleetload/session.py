"""Session helpers: a sensibly configured session for local runs and the shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(master: str | None = None, app_name: str = "fleetload", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on, the UI off and UTC as session time zone.

    On a cluster call it without ``master`` and let ``spark-submit`` decide; ``shuffle_partitions`` should then
    be sized so that one shuffle partition holds roughly 128-256 MB.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # a union of hash-partitioned inputs joined again can fail under adaptive coalescing
        "spark.sql.unionOutputPartitioning": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the directory already set on the context). Only when
    neither is set, as in a local session, a fresh local folder is created and registered as checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="fleetload-ckpt-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s (suitable for local mode only)", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared work folder, for one run of one job."""
    base = work_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the running application (once per application).

    Python functions that run on executors (``mapInPandas``, UDFs) refer to library code by module name. When
    the package is not installed on the executors, it is zipped on the driver and distributed with
    ``addPyFile``, the same mechanism as ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    zpath = os.path.join(tempfile.mkdtemp(prefix="fleetload-pyfiles-"), "fleetload.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table ``<data_dir>/<table>.parquet``."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))
