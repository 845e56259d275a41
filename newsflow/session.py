"""SparkSession setup with the recommended configuration for the jobs.

Results don't depend on these settings: every job also runs in a caller-provided session,
regardless of its time zone.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Deduplication keeps state for every article it has seen, which would not fit on the heap.
    STATE_STORE_SETTING: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` extends or overrides them."""
    conf = SparkConf().setAppName("newsflow")
    conf.setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to the session and restore the previous values on exit.

    A setting that already has the requested value is neither set nor restored, because another
    thread may have set it.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous[key] != settings[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])
