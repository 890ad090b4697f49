"""Session construction and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target bytes per shuffle partition and per scan split on a cluster.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings sized to the input: enough shuffle partitions that each holds about 256 MB.

    Adaptive execution starts from that many partitions and coalesces small
    ones, splits skewed join partitions, and broadcasts a side only when its
    measured size is below the threshold.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes) // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def build_session(master: str | None = None, app_name: str = "viewloom",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  input_bytes: int | None = None, total_cores: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC is required: every timestamp in the data model is UTC.  With
    ``input_bytes`` and ``total_cores`` the shuffle and scan sizes follow
    ``scale_conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if input_bytes and total_cores:
        conf.update(scale_conf(input_bytes, total_cores))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder for job outputs and intermediate tables, shared by all executors.

    It is named by the session setting ``spark.checkpoint.dir``, or given with
    ``spark.sparkContext.setCheckpointDir(folder)``.  There is no default: a
    folder of one machine would be invisible to the others.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        raise ValueError("No shared folder: start the session with spark.checkpoint.dir set to "
                         "storage that every executor reaches, or call "
                         "spark.sparkContext.setCheckpointDir(folder).")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/viewloom-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once, store it as Parquet in the shared folder and read it back.

    For tables read more than once: their plan is not rerun, a lost executor
    re-reads files instead of recomputing, and the optimizer learns the real
    size.  The folder is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    _filesystem(spark, path).deleteOnExit(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))
    return spark.read.schema(df.schema).parquet(path)


def _filesystem(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    return bool(_filesystem(spark, path).exists(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, through the Hadoop file system of the session."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return exists(spark, path) and bool(_filesystem(spark, path).getFileStatus(jpath).isDirectory())
