"""Session settings and the shared work folder used for lineage cuts and layers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


LOCAL_DRIVER_MEMORY = "12g"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "latetrack",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions or master.startswith("local"):  # a cluster keeps its own setting
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    if master.startswith("local"):
        # In local mode the driver JVM also runs every task, so it needs the executors' heap.
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory). When
    neither is set and the session runs in local mode, a fresh folder under the
    system temporary directory is created and registered; on a cluster an unset
    checkpoint folder is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="latetrack-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run's layers and reports."""
    root = checkpoint_root(spark)
    path = f"{root}/runs/{label}-{uuid.uuid4().hex[:12]}"
    # The folder's own file system makes it, so it also exists where tasks will look for it.
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a frame as Parquet in the shared run folder and read it back.

    Cuts the lineage: a lost executor costs a reread of the files and never a second run of what
    made them, and every later pass sees the same rows in the same files.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
