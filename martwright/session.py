"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import Folder

# Favor batch throughput over short GC pauses, and pre-size the heap to avoid incremental growth.
JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:InitialRAMPercentage=15",
    "-XX:ReservedCodeCacheSize=512m",
)

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.defaultJavaOptions": " ".join(JVM_OPTIONS),
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every sort, aggregation and broadcast zeroes a memory page first, even for small loads.
    "spark.buffer.pageSize": "4m",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE sends the full plan description to its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Every refresh uses the same few hundred generated classes, so compile each once and cache them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# For tables of mostly high-cardinality IDs, which compress poorly with Parquet's default codec.
DENSE_CODEC = "zstd"

Item = TypeVar("Item")
Result = TypeVar("Result")

_job_scratch: ContextVar[str | None] = ContextVar("job_scratch", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with tuned defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("martwright").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def _scratch_root(spark: SparkSession) -> str:
    return _job_scratch.get() or _shared_root(spark).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, inside the shared folder named by `spark.checkpoint.dir`."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch paths in a temporary directory that is deleted on exit.

    Use for jobs that persist their results elsewhere: DataFrames materialized in the block are unreadable afterwards.
    """
    root = _scratch_root(spark)
    with Folder(spark, root).temporary("job") as name:
        token = _job_scratch.set(f"{root}/{name}")
        try:
            yield
        finally:
            _job_scratch.reset(token)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(
    df: DataFrame,
    prefix: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write `df` to shared scratch storage as Parquet and read it back, so it is computed only once.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run one Spark job per item concurrently, so that small tables do not leave the cluster idle.

    Waits for all jobs to finish before returning or raising.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run `jobs` concurrently and return their results in argument order."""
    return list(
        map_concurrently(spark, range(len(jobs)), lambda index: jobs[index]()).values()
    )


class SharedResultCache:
    """Thread-safe result cache. The first caller for a key computes the value while the others block."""

    def __init__(self):
        self._locks: dict[Hashable, Lock] = {}
        self._results: dict[Hashable, object] = {}

    def __call__(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]
