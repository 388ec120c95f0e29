"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Returns the session's checkpoint folder, setting one only when none is set.

    `spark.checkpoint.dir` names a folder shared by all executors and is used as it is;
    without it, a folder in the warehouse is, which they share as well. Spark adds a
    fresh subfolder whenever the folder is set, so it is set at most once.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


# Session settings the jobs are tuned for. Joins are broadcast only when a side's size
# is known: lookups counted by the jobs carry an explicit hint, and AQE broadcasts a
# side whose materialised size at run time is under its own threshold. Estimates from
# compressed file sizes never trigger a broadcast.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
}


# The part of RECOMMENDED_SETTINGS that shapes join and shuffle plans.
JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def apply_recommended_settings(spark: SparkSession, keys=None) -> SparkSession:
    """Applies RECOMMENDED_SETTINGS (or only `keys` of them) to a session."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if keys is None or key in keys:
            spark.conf.set(key, value)
    return spark


def local_session(app: str = "thermaudit", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = apply_recommended_settings(builder.getOrCreate())
    ensure_checkpoint_dir(spark)
    return spark


def materialize(df):
    """`df` computed once and kept in the shared checkpoint folder: the lineage is cut, and
    every reader sees the same rows however often it reads and whichever executors are lost.

    Spark removes the files when the frame is no longer referenced, provided that
    `spark.cleaner.referenceTracking.cleanCheckpoints` was set when the session began.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in `path`; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
