"""Spark session settings and the shared work folder.

Jobs that cut lineage write to the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC instants, ANSI casts that fail on
# overflow, adaptive execution with skew splitting for joins on hot keys.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}

# Set unless the session has values of its own.  Rows of the extracts take about twenty
# times as much memory in a task as in shuffle files, so larger partitions would spill.
PARTITION_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def build_session(
    master: str | None = None,
    app: str = "contrail",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(BASE_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs need on an existing session."""
    for k, v in BASE_CONF.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)
    for k, v in PARTITION_SIZES.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used path under the shared work folder."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """The rows written to the work folder and read back: Spark then knows their size in bytes when it plans a join."""
    path = new_work_path(df.sparkSession, "written")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
