"""Spark session setup, shared scratch storage and concurrent job execution."""

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single load generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("balcao").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_unless_configured(spark: SparkSession, key: str, value: str) -> None:
    """Set a Spark config value unless it has already been set explicitly."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="balcao-"))
        return sc.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared scratch directory."""
    return f"{parent or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and can be reused even after executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` with :func:`materialize` and compute numeric aggregates in the same pass."""
    # Avoid `Observation`: in Spark 4.1 it leaves the session unserialisable, which breaks
    # scoring with any fitted MLlib regression model in that session.
    name = f"observed_{uuid.uuid4().hex}"
    observed = df.observe(name, *(expr.alias(key) for key, expr in aggregates.items()))
    checkpointed = materialize(observed)
    return checkpointed, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply(name).json()
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before returning or raising.
    """
    jobs = list(jobs)
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
