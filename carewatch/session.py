"""Session settings the jobs rely on.

All times are UTC. Strict JSON decoding keeps the last value of a repeated
field, which needs the variant parser to accept repeated keys. Adaptive query
execution re-plans joins and coalesces shuffle partitions from runtime sizes,
and splits skewed sort-merge join partitions.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Keyed streaming state lives in RocksDB, which spills to local disk and
# checkpoints changes incrementally; set before a query first starts.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs to an existing session.

    They are read when a DataFrame is analysed, so call this before building
    any plan. Every plan function in ``carewatch.plans`` calls it.
    """
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "carewatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session for local runs and tests, with the Spark UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_SETTINGS, **STREAM_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. A local session without one
    gets a fresh folder. On a cluster that would scatter files over the
    executors' own disks, so there it is an error.
    """
    current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="carewatch-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder, for one run's output."""
    import uuid
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
