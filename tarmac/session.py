"""Session and shared-location helpers.

Jobs write their tables below the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, so tests run anywhere while cluster jobs never
write to a machine-local path. Spark refuses to change that setting in a
running session, so the private folder is remembered here, not there.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_local_folders: dict[str, str] = {}


def build_session(app_name: str = "tarmac", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Times are read and shown in UTC, adaptive execution re-plans shuffles at
    run time and splits skewed join partitions, and the web UI stays off.
    Whole-stage code generation is skipped for a stage whose generated method
    would exceed 8000 bytecodes, the size above which the JVM never compiles
    a method to native code; the wide typing projections would otherwise run
    interpreted. Timestamps are stored as plain numbers, with the bounds
    that let a scan pass over files of other times.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.codegen.hugeMethodLimit", "8000")
               .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset on a
    local master, each application gets one private temporary folder; on a
    cluster an unset value is an error.
    """
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not value:
        master = spark.sparkContext.master or ""
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        application = spark.sparkContext.applicationId
        if application not in _local_folders:
            _local_folders[application] = tempfile.mkdtemp(prefix="tarmac-")
        value = _local_folders[application]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value.rstrip("/") + "/rdd")
    return value.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
