"""Session helpers: the settings every job relies on, and shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library needs for correct results, whatever the cluster sets.
REQUIRED_CONF = {
    # Raw timestamps carry no zone; reading and writing them in UTC keeps the
    # wall-clock value unchanged end to end.
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only affect speed; applied when the session has none.
DEFAULT_TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session and return it."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_TUNING.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "aularisk",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``checkpoint_dir`` is for sessions on one machine; a cluster names its
    shared folder in ``spark.checkpoint.dir`` itself.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in {**DEFAULT_TUNING, **REQUIRED_CONF}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Warehouses created without an explicit location, stream checkpoints and
    lineage cuts live below it, so every executor can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can read and write")
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds, in any storage Spark reads; nothing when it doesn't exist."""
    storage, folder = _folder(spark, path)
    return [f.getPath().getName() for f in storage.listStatus(folder)] if storage.exists(folder) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below a folder."""
    storage, folder = _folder(spark, path)
    return storage.getContentSummary(folder).getLength()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs a reread and not the whole lineage.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
