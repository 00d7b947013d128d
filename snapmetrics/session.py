"""Spark session settings the library is tuned for.

Applications on a cluster normally receive a session from their launcher;
:func:`build_session` exists for local runs, tests and the command line. The
settings that matter at scale are adaptive query execution (runtime join
choice, partition coalescing and skew-join splitting), a session time zone of
UTC so that wall-clock timestamps are never shifted, and the RocksDB state
store for the streaming jobs, whose state grows with the number of distinct
keys rather than with memory. Checkpoint files of iterative jobs are removed
by Spark once nothing references them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "snapmetrics",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 100-200 MB at the target scale; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
