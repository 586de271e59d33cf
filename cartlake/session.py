"""Spark session settings that the jobs depend on."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# Applied while a job writes, and for the lifetime of sessions started by this library.
JOIN_DEFAULTS = {
    # Size estimates use compressed file sizes, which badly underestimate millions of similar IDs.
    BROADCAST_THRESHOLD_KEY: "-1",
    # Split skewed join partitions even if the next step then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied while a job copies rows already grouped by time partition, and for the lifetime of
# sessions started by this library. Each task keeps one writer open per partition, enough for two
# years of months, and sorts only the rows past that limit. Otherwise it sorts all rows up front.
STREAMED_WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "24"}

# Applied only to sessions started by this library, since they affect what other code writes.
STORAGE_DEFAULTS = {
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state off-heap, and checkpoint only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single refresh generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Number of running jobs that rely on each temporary default, keyed by (session, config key).
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()


@contextmanager
def job_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily force skew join optimization and base auto-broadcasts on runtime sizes only.

    Settings made by the caller are preserved. Concurrent jobs share the defaults through
    reference counting, and the last job to finish unsets them.
    """
    with _conf_ref_counts_lock:
        acquired_refs = []
        for key, value in {**_get_join_defaults(spark), **(more or {})}.items():
            if (spark, key) in _conf_ref_counts:
                acquired_refs.append((spark, key))
            elif spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                acquired_refs.append((spark, key))
        _conf_ref_counts.update(acquired_refs)
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            _conf_ref_counts.subtract(acquired_refs)
            for _, key in acquired_refs:
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def set_utc_timezone(spark: SparkSession) -> None:
    """Set the session time zone to UTC for week and month boundaries and naive timestamps."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def start_session(
    app_name: str = "cartlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session; master and resources come from ``spark-submit`` or settings."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_utc_timezone(spark)
    for key, value in (
        STORAGE_DEFAULTS | STREAMED_WRITE_DEFAULTS | _get_join_defaults(spark)
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _get_join_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        AQE_BROADCAST_THRESHOLD_KEY: spark.conf.get(BROADCAST_THRESHOLD_KEY),
        **JOIN_DEFAULTS,
    }
