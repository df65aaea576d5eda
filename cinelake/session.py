"""SparkSession setup for command-line jobs, and the settings that jobs rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Iterative and streaming jobs run the same plans repeatedly. These settings reduce planning
# overhead and let Spark reuse generated code. They must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state grows with the number of movies, so use RocksDB to keep it on disk, not on heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def job_session(app_name: str) -> SparkSession:
    """Get or create a job's session. `spark-submit` sets master, memory and partition counts."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=STARTUP_SETTINGS).getOrCreate()
    defaults = {"spark.sql.session.timeZone": "UTC"}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(default_parallelism(spark))
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for the config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def default_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, the number of tasks needed to fully utilize the cluster."""
    return spark.sparkContext.defaultParallelism
