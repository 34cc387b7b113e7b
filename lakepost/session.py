"""Spark session creation, tuning and execution helpers."""

from __future__ import annotations

import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# A single task can handle this many rows, so smaller inputs need no key splitting.
SMALL_INPUT_SETTING = "spark.lakepost.smallInputRows"
SMALL_INPUT_ROWS = 50_000

_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, use the session configured by ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Records are wide, so their generated classes are expensive to recompile.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the Python call site costs several JVM calls per column operation.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Checksum files would double the many small files written for panes and windows.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("lakepost")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_small_input(spark: SparkSession, n_rows: float) -> bool:
    """Return whether ``n_rows`` is small enough to process in a single task."""
    return n_rows <= int(spark.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_tuning_settings(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    return {
        # With more columns, whole-stage codegen emits a method too large for the JVM to compile.
        "spark.sql.codegen.maxFields": "50",
        # Opening a file has a fixed cost regardless of row count, so keep all cores busy.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Split skewed join partitions even if that requires an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # List a directory tree in one job, instead of a job per subtree with a task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Keep streaming state off-heap and checkpoint only the changelog.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@dataclass
class _TuningState:
    """A session's count of active ``tuned`` blocks, and the settings to unset when the last exits."""

    open_blocks: int = 0
    applied: list[str] = field(default_factory=list)


_tuned_sessions: WeakKeyDictionary[SparkSession, _TuningState] = WeakKeyDictionary()
_tuning_lock = threading.Lock()


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the library's tuning settings, without overriding the caller's.

    The settings only affect performance. Blocks may overlap, including across threads.
    """
    with _tuning_lock:
        state = _tuned_sessions.setdefault(spark, _TuningState())
        state.open_blocks += 1
        for name, value in _get_tuning_settings(spark).items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                state.applied.append(name)
    try:
        yield
    finally:
        with _tuning_lock:
            state.open_blocks -= 1
            while state.applied and not state.open_blocks:
                spark.conf.unset(state.applied.pop())


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an under-partitioned scan across all cores before expensive per-row work.

    A scan that already has enough partitions, as any large one does, is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, in the caller's job group."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
