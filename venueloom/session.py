"""Spark session setup, scratch directory management and concurrent execution of actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from venueloom.sources.files import Location

T = TypeVar("T")

_scoped_temp_dirs: ContextVar[list[Location]] = ContextVar("passing_folders")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One hotel can hold a third of all rows, so splitting its skewed partition is worth a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state holds every enquiry ID, which is too large for an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A table has at most 1,200 month partitions, and listing one is too cheap for its own task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs have many stages and streams rerun theirs; these settings avoid recompiling generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session with the recommended settings, using the cluster's master by default."""
    builder = SparkSession.builder.appName("venueloom").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    Only a local session falls back to a temporary directory: on a cluster, its files would be lost
    if the node failed.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="venueloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/venueloom-{label}-{uuid.uuid4().hex}"


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the scratch directory, so that the result survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_stats(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Like `checkpoint_to_scratch`, but write Parquet so the planner has accurate size statistics.

    Spark then broadcasts the table if it is under the session's threshold, avoiding a shuffle of
    the other side, and otherwise uses a regular join. Unless `lasting` is true, the table is
    deleted when an enclosing `passing_steps` scope exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    if not lasting:
        _scoped_temp_dirs.get([]).append(Location(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_steps() -> Iterator[None]:
    """On exit, delete the temporary tables that `materialize_with_stats` wrote in this scope.

    Can be used as a context manager or a decorator.
    """
    token = _scoped_temp_dirs.set(temp_dirs := [])
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
