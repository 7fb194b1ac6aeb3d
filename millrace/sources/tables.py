"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import configure
from millrace.settings import Schema, require

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# Spark skips late files more than maxFileAge older than the newest file seen. This value effectively disables that.
_UNLIMITED_FILE_AGE = "100000000d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files found recursively under ``path``, oldest first, up to ``max_bytes`` per micro-batch."""
    schema = schema or spark.read.parquet(path, recursiveFileLookup=True).schema
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": _UNLIMITED_FILE_AGE,
        "maxBytesPerTrigger": get_max_batch_bytes(spark, max_bytes),
    }
    return configure(spark).readStream.schema(schema).options(**options).parquet(path)


def get_max_batch_bytes(spark: SparkSession, max_bytes: int | None) -> int:
    """Return the input size limit per micro-batch. The default scales with the number of cores."""
    require(max_bytes is None or max_bytes > 0, "max_bytes must be positive")
    return max_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
