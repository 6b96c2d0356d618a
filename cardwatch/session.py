"""Session settings for the pipeline, and where its tables and checkpoints live."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# measured sizes (broadcasting only sides under the threshold), splits skewed
# partitions of hot keys, and coalesces small shuffle partitions. Broadcasts
# chosen from file-size estimates at planning time are switched off, so a side
# is broadcast only after its shuffle output has been measured.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # a busy card's transactions become few sessions before the shuffle
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cardwatch", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; keyword settings override it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession, name: str = "cardwatch") -> str:
    """A fresh folder for this run's tables and stream checkpoints.

    It lies under the shared folder the cluster names in ``spark.checkpoint.dir``.
    Only in a local session without that setting is a new temporary folder made and
    registered as the checkpoint folder. On a cluster each executor would write to
    its own disk there, so the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix=f"{name}-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``'s executors.

    Python UDFs and ``mapInPandas`` functions defined here are pickled by
    module path; the workers import this package to run them. The package is
    zipped once per Spark context and distributed with ``addPyFile`` (the same
    mechanism as ``spark-submit --py-files``).
    """
    import zipfile

    try:
        context = spark.sparkContext
        key = id(context._jsc)
    except Exception:  # Spark Connect: artifacts are added to the session instead
        context, key = None, id(spark)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    package_name = os.path.basename(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{package_name}-code-"), f"{package_name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for file in files:
                if file.endswith(".py") or file.endswith(".sql"):
                    full = os.path.join(folder, file)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    if context is not None:
        context.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(key)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (on any Hadoop-supported file system) holds at least one data file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False
