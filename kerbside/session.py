"""SparkSession setup tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams keep one state row per rider, order or parcel, so store state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Boards rebuild the same query plans every minute: cache generated code and reduce plan-building overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, the driver and tasks share one JVM, where throughput matters more than short GC pauses.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages"


def build_session(
    app_name: str = "kerbside",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, in local mode if `local_cores` is set and on spark-submit's master otherwise."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if local_cores:
        local_settings = {
            "spark.sql.shuffle.partitions": local_cores,
            "spark.driver.defaultJavaOptions": LOCAL_JVM_OPTIONS,
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()
