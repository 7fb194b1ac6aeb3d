"""Spark session configuration, and helpers for caching and checkpointing intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millrace.settings import require
from millrace.storage import ScratchSpace, Storage

# Required for correct results: dates use UTC, duplicate keys keep the last value, and any charset can be decoded,
# with invalid bytes replaced by U+FFFD.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# Applied unless already set on the session.
DEFAULT_SETTINGS = {
    # HotSpot won't JIT-compile larger methods, which whole-stage codegen would produce for parsers with many fields.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if the downstream aggregation then needs an extra (small) shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow small cached results to be coalesced to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Limit the memory used by Arrow batches of long strings, in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Keep streaming state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Additional defaults for local mode, where these fixed overheads would dominate small jobs.
LOCAL_DEFAULT_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Applied to new local sessions and cannot be changed after startup. Clusters keep their own configuration.
LOCAL_STARTUP_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m "
        "-Duser.timezone=UTC"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_batch_scratch: ContextVar[ScratchSpace | None] = ContextVar(
    "batch_scratch", default=None
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("millrace")
    if master:
        builder = builder.master(master)
        if _is_local(master):
            builder = builder.config(map=LOCAL_STARTUP_SETTINGS)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the operators rely on to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    sc = spark.sparkContext
    defaults = dict(DEFAULT_SETTINGS)
    if _is_local(sc.master):
        defaults |= LOCAL_DEFAULT_SETTINGS | {
            "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
        }
    for name, value in defaults.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        require(
            checkpoint_dir or _is_local(sc.master),
            "set spark.checkpoint.dir to a folder on shared storage",
        )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_coalesced(
    df: DataFrame, partition_bytes: int = 4 * 1024 * 1024
) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` and coalesce small partitions, since every sink writes one file per partition."""
    with cached(df):
        df.write.format("noop").mode("append").save()
        size_bytes = (
            df.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        yield df.coalesce(min(size_bytes // partition_bytes + 1, 2**31 - 1))


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    path = new_work_dir(df.sparkSession, "held")
    if (scratch := _batch_scratch.get()) is None:
        return df.checkpoint()
    scratch.publish(Storage(spark), path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def checkpoint_cleanup() -> Iterator[None]:
    """On exit, delete the data written by :func:`truncate_lineage` in this context. Wraps every micro-batch."""
    scratch = ScratchSpace()
    token = _batch_scratch.set(scratch)
    try:
        yield
    finally:
        _batch_scratch.reset(token)
        scratch.release()


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")
