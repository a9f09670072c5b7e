"""Spark session configuration, and a helper that runs independent Spark actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Applied to any session that the library uses, unless the user has already set a value.
RUNTIME_DEFAULTS = {
    # Data can be heavily skewed toward one station: split its join partition even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A document with duplicate keys is still valid JSON; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only to sessions that the library starts itself.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Status rows compress about 30x, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Tables are partitioned by day or hour, and listing one partition is too cheap to justify its own task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Jobs produce the same query plans on every run; a larger cache avoids recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task that writes to fewer partition directories than this keeps a file open in each.
MAX_OPEN_FILES = 32
# Scan partition size that is small enough for a task to hold its rows in memory.
SMALL_SCAN_PARTITION_BYTES = 16 * 2**20

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = Lock()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults for any settings that the user has not configured."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one given to spark-submit is used."""
    builder = SparkSession.builder.appName("fleetmart").config(
        map=STARTUP_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet timestamps as 64-bit microseconds, unless the user configured otherwise.

    Spark's default encoding is slower and has no statistics, which prevents data skipping on time filters. There
    is no write option for this, so the session config stays set until the last such context exits.
    """
    return _temporary_conf(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def get_compression_codec(spark: SparkSession) -> str:
    """Return the user's Parquet codec, falling back to zstd, which unlike Spark's default compresses random ids."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def use_unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output file writers, unless the user configured otherwise.

    By default each task sorts its rows by partition before writing, which can spill to disk. With this setting
    it only falls back to sorting once it reaches `MAX_OPEN_FILES` partitions.
    """
    return _temporary_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    )


def use_small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap scan partitions at `SMALL_SCAN_PARTITION_BYTES`, unless the user configured otherwise.

    Before a shuffle into many partitions, a task buffers all its rows and spills to disk if they do not fit in memory.
    """
    return _temporary_conf(
        spark, "spark.sql.files.maxPartitionBytes", str(SMALL_SCAN_PARTITION_BYTES)
    )


@contextmanager
def _temporary_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    with _conf_ref_counts_lock:
        is_managed = (
            _conf_ref_counts[spark, setting] > 0
            or spark.conf.get(setting, None) is None
        )
        if is_managed:
            _conf_ref_counts[spark, setting] += 1
            spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            if _conf_ref_counts[spark, setting] > 1:
                _conf_ref_counts[spark, setting] -= 1
            elif is_managed:
                del _conf_ref_counts[spark, setting]
                spark.conf.unset(setting)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small jobs use the cores that large ones leave idle.

    Results are returned in input order. All actions finish before the first failure is raised.
    They inherit the caller's job group and context variables.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
