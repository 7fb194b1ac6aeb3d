"""Batched delivery from executors to an external service, with retries and dead-letter handling."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    regexp_extract,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from millrace.session import override_setting
from millrace.settings import require
from millrace.storage import ScratchSpace, Storage

PAYLOAD = "payload"
REASON = "delivery_error"

_SLOT = "_slot"
# Read one whole outbox file per task, with chunk sizes that are independent of the session configuration.
_OUTBOX_READ_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1p",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.minPartitionNum": str(2**31 - 1),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


@dataclass(frozen=True)
class Batch:
    """A batch of rows to send. The same rows get the same ``id`` across task retries."""

    id: str
    rows: pa.RecordBatch


class BatchRejectedError(Exception):
    """Non-retryable error raised by a sender when a batch contains invalid data."""


class Undeliverable(Exception):
    """Raised when rows cannot be delivered and no dead-letter table is configured."""


# Writes a batch and optionally returns its failures as a mapping of row index to error message.
# A sender that is also a context manager is entered once per task, for example to reuse a connection.
Sender = Callable[[Batch], Mapping[int, str] | None]


@dataclass(frozen=True)
class DeliveryConfig:
    """Batching, retry and dead-letter settings for a delivery.

    ``max_bytes`` limits a batch's total ``payload`` size, including one separator per row; a single-row
    batch may exceed it. Each delivery needs a unique ``dead_letters`` path.
    """

    dead_letters: str | None = None
    max_rows: int = 1000
    max_bytes: int = 2 * 1024 * 1024
    tries: int = 3
    pause_seconds: float = 1.0

    def __post_init__(self) -> None:
        require(
            min(self.max_rows, self.max_bytes, self.tries) > 0,
            "batch limits and tries must be positive",
        )


def deliver(
    df: DataFrame, sender: Sender, config: DeliveryConfig = DeliveryConfig()
) -> None:
    """Send all rows through ``sender`` in batches.

    Only failed rows are retried. A rejected batch is bisected to isolate the invalid rows. Invalid rows
    and rows that exhaust their retries are written to the dead-letter table with their ``delivery_error``,
    or fail the job if no such table is configured. No row is dropped.

    A dead-letter table makes the delivery resumable. Rows are first staged in an outbox next to the table, so a
    restarted job sends the same rows with the same batch IDs, even on another cluster. The table also acts as the
    completion marker: if it exists, nothing is sent. The outbox is deleted by the call that wrote it.
    """
    # Batch IDs are unique per delivery, and stable across attempts when a dead-letter table is configured.
    delivery_id = (
        uuid.uuid5(uuid.NAMESPACE_URL, config.dead_letters)
        if config.dead_letters
        else uuid.uuid4()
    ).hex[:16]

    def send_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (
            rows for chunk in chunks for rows in _split_into_batches(chunk, config)
        )
        with sender if isinstance(sender, AbstractContextManager) else nullcontext():
            for index, rows in enumerate(batches):
                batch = Batch(
                    f"{delivery_id}-{rows[_SLOT][0].as_py():06d}-{index:06d}",
                    rows.drop_columns(_SLOT),
                )
                for failed_rows in _send_with_retries(
                    sender, batch, config, config.tries
                ):
                    if config.dead_letters is None:
                        raise Undeliverable(failed_rows.columns[-1][0].as_py())
                    yield failed_rows

    spark = df.sparkSession
    failure_schema = StructType(
        [*df.schema, StructField(REASON, StringType())]
    ).toNullable()
    if config.dead_letters is None:
        # Row order after a shuffle is nondeterministic; sort so that a retried task builds the same batches.
        content = col(PAYLOAD) if PAYLOAD in df.columns else to_json(struct("*"))
        ordered = (
            df.withColumn("_order", xxhash64(content))
            .sortWithinPartitions("_order")
            .drop("_order")
        )
        with_partition_id = ordered.withColumn(_SLOT, spark_partition_id())
        with_partition_id.mapInArrow(send_partition, failure_schema).write.format(
            "noop"
        ).mode("append").save()
        return

    storage = Storage(spark)
    outbox = posixpath.join(
        posixpath.dirname(config.dead_letters), "_outbox", delivery_id
    )
    if storage.exists(config.dead_letters):
        return
    scratch = ScratchSpace()
    scratch.publish(storage, outbox, df.write.option("maxRecordsPerFile", 0).parquet)
    with ExitStack() as stack:
        for setting in _OUTBOX_READ_SETTINGS.items():
            stack.enter_context(override_setting(spark, *setting))
        file_number = regexp_extract("_metadata.file_name", r"\d+", 0).cast("int")
        with_partition_id = (
            spark.read.schema(df.schema).parquet(outbox).withColumn(_SLOT, file_number)
        )
        storage.publish(
            config.dead_letters,
            with_partition_id.mapInArrow(send_partition, failure_schema).write.parquet,
        )
    scratch.release()


def _split_into_batches(
    rows: pa.RecordBatch, config: DeliveryConfig
) -> Iterator[pa.RecordBatch]:
    has_payload = PAYLOAD in rows.schema.names
    sizes = (
        pc.binary_length(rows[PAYLOAD]).fill_null(0).to_numpy() + 1
        if has_payload
        else np.zeros(len(rows))
    )
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(rows):
        byte_limit_stop = (
            int(
                np.searchsorted(
                    offsets, offsets[start] + config.max_bytes, side="right"
                )
            )
            - 1
        )
        stop = max(start + 1, min(byte_limit_stop, start + config.max_rows))
        yield rows.slice(start, stop - start)
        start = stop


def _send_with_retries(
    sender: Sender, batch: Batch, config: DeliveryConfig, attempts_left: int
) -> Iterator[pa.RecordBatch]:
    """Send ``batch`` with retries, and yield permanently failed rows with their errors."""
    rows = batch.rows
    try:
        failures = sender(batch) or {}
    except BatchRejectedError as error:
        if len(rows) > 1:
            mid = len(rows) // 2
            yield from _send_with_retries(
                sender, Batch(f"{batch.id}a", rows.slice(0, mid)), config, attempts_left
            )
            yield from _send_with_retries(
                sender, Batch(f"{batch.id}b", rows.slice(mid)), config, attempts_left
            )
            return
        failures, attempts_left = {0: str(error)}, 1
    except OSError as error:
        failures = dict.fromkeys(range(len(rows)), str(error))
        if attempts_left > 1:
            time.sleep(config.pause_seconds * 2 ** (config.tries - attempts_left))
    if not failures:
        return
    failed_rows = rows.take(list(failures))
    if attempts_left > 1:
        yield from _send_with_retries(
            sender, Batch(f"{batch.id}r", failed_rows), config, attempts_left - 1
        )
    else:
        yield failed_rows.append_column(
            REASON, pa.array(failures.values(), pa.string())
        )
