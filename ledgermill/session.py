"""Spark session configuration, and helpers for storing intermediate results in the shared checkpoint directory."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

RUNTIME_SETTINGS = {
    # Optimize skewed joins even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution resize the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Results are only cached for one transaction, so compression isn't worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # JSON objects may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Limit the Arrow batch size: each batch sent to a Python worker has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7500k",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_users: Counter[SparkSession] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgermill").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on, without overriding any that are already set."""
    _set_active_session(spark)
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def _set_active_session(spark: SparkSession) -> None:
    """Set this thread's active session. New threads have none, which causes cache misses on anything they cache."""
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder, reachable by every executor, that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder that goes with the process.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgermill-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` to the shared directory and compute the aggregate ``measures`` in the same pass."""
    get_checkpoint_dir(rows.sparkSession)
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows, get_metrics = observe(rows.select("*"), measures)
        return rows.checkpoint(), get_metrics()


def checkpoint_iteration(
    rows: DataFrame, iteration: int, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, for the result of a loop iteration. ``iteration`` is 1-based.

    A checkpoint inherits its plan's size estimate, which each self-join squares until query planning stalls.
    Every fourth iteration is therefore written to Parquet, which resets the estimate to the actual size.
    """
    return (
        checkpoint(rows, **measures)
        if iteration % 4
        else materialize(rows, "pass", **measures)
    )


def materialize(
    rows: DataFrame, label: str, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to Parquet in the checkpoint directory and compute the aggregate ``measures`` in the same pass.

    Unlike a checkpoint, the result supports column pruning and has a known size. Both delete their shuffle
    files immediately.
    """
    spark = rows.sparkSession
    path = new_checkpoint_path(spark, label)
    rows, get_metrics = observe(rows, measures)
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), get_metrics()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for queries planned in this context, unless the user has set it explicitly."""
    with _cleanup_lock:
        is_managed = (
            spark in _cleanup_users or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if is_managed:
            _cleanup_users[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if is_managed:
            with _cleanup_lock:
                _cleanup_users[spark] -= 1
                if not _cleanup_users[spark]:
                    del _cleanup_users[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)


def observe(
    rows: DataFrame, measures: Mapping[str, Column]
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Attach observed metrics to ``rows``; the returned function gets their values after the first action."""
    if not measures:
        return rows, dict
    observation = Observation()
    observed_df = rows.observe(
        observation, *(value.alias(name) for name, value in measures.items())
    )
    return observed_df, lambda: observation.get


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""

    def run_action(action: Callable[[], T]) -> T:
        _set_active_session(spark)
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        return [future.result() for future in futures]
