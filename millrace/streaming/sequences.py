"""Stateful sinks for order-dependent streams: multi-line records and counter rates.

A stateful function would process all of a key's rows in a batch in a single Python task. These sinks
instead store one row per key in a small state table, prepend it to the next batch, and run the regular
batch operators, which split a skewed file or series into blocks. Like the output, the state is committed
under the batch ID, so a replayed batch starts from the same state and writes no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    max_by,
    struct,
    when,
)

from millrace.functions.columns import is_true
from millrace.operators.lookups import join_lookup
from millrace.operators.multiline import MAX_RECORD_BYTES, assemble_multiline
from millrace.operators.ordered import BLOCK, Ordering, with_preceding_max
from millrace.session import cached_coalesced
from millrace.sinks.tables import BatchTable, empty_table
from millrace.streaming.runner import create_trigger_stream

RECORD_SCHEMA = (
    "file_path string, first_line_no bigint, line_count bigint, record_text string"
)
_OPEN_RECORD_SCHEMA = f"{RECORD_SCHEMA}, last_line_no bigint, heard_at timestamp"
_RECORD_COLUMNS = ("file_path", "first_line_no", "line_count", "record_text")


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add the batch timestamp as ``heard_at``, plus null heartbeat rows that trigger batches while input is idle."""
    heartbeat_stream = stream.unionByName(
        create_trigger_stream(stream.sparkSession), allowMissingColumns=True
    )
    return heartbeat_stream.withColumn("heard_at", current_timestamp())


@dataclass(frozen=True)
class RecordAssembler:
    """A sink that assembles batches of ``file_path``, ``line_no`` and ``line_text`` into multi-line records.

    A record is appended to ``records`` when the next line matching ``head`` arrives. Each file's open
    record and last line number are stored in ``state``, so lines are deduplicated across batches. A line
    must not arrive in an earlier batch than a lower-numbered line of the same file.

    Open records are also emitted by :meth:`flush` at the end of the input and, for streams that use
    :func:`with_heartbeat`, once their file has been idle for the ``quiet`` timeout.
    """

    head: str
    records: BatchTable
    state: BatchTable
    quiet: timedelta | None = None
    max_bytes: int | None = MAX_RECORD_BYTES

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_time = lit(
            batch_df.agg(F.max("heard_at")).first()[0] if self.quiet else None
        ).cast("timestamp")
        state_df = self._carried(spark, self.state.batch_before(spark, batch_id))
        lines_df = (
            batch_df.select("file_path", "line_no", "line_text").dropna().distinct()
        )
        new_lines_df = join_lookup(
            lines_df, state_df.select("file_path", "last_line_no"), ["file_path"]
        )
        new_lines_df = new_lines_df.filter(
            "last_line_no is null or line_no > last_line_no"
        )
        fragments_df = state_df.dropna(subset="record_text").union(
            new_lines_df.select(
                "file_path", "line_no", lit(1), "line_text", "line_no", batch_time
            )
        )

        with cached_coalesced(self._assemble(fragments_df)) as records_df:
            is_expired = is_true(
                col("heard_at") <= batch_time - lit(self.quiet or timedelta())
            )
            is_open = col("is_last") & ~is_expired
            self.records.append(
                records_df.filter(~is_open).select(*_RECORD_COLUMNS), batch_id
            )
            latest_df = records_df.filter("is_last").withColumn(
                "record_text", when(is_open, col("record_text"))
            )
            unchanged_state_df = state_df.join(latest_df, "file_path", "left_anti")
            self.state.append(
                unchanged_state_df.unionByName(latest_df.drop("is_last")), batch_id
            )

    def flush(self, spark: SparkSession) -> None:
        """Emit all open records. Call only while the stream is stopped; later lines start new records."""
        if batch_ids := self.state.batch_ids(spark):
            last_batch_id = max(map(int, batch_ids))
            open_records_df = self.state.read_batch(
                spark, last_batch_id, _OPEN_RECORD_SCHEMA
            ).dropna(subset="record_text")
            self.records.append(
                open_records_df.select(*_RECORD_COLUMNS), f"{last_batch_id}-flush"
            )

    def _carried(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return empty_table(spark, _OPEN_RECORD_SCHEMA)
        state_df = self.state.read_batch(spark, batch_id, _OPEN_RECORD_SCHEMA)
        is_flushed = self.records.has_batch(spark, f"{batch_id}-flush")
        return (
            state_df.withColumn("record_text", lit(None).cast("string"))
            if is_flushed
            else state_df
        )

    def _assemble(self, fragments_df: DataFrame) -> DataFrame:
        """Merge fragments (new lines or open records from state) into records and flag each file's last one."""
        aggregate_exprs = (
            "min(first_line_no) as first_line_no",
            "sum(line_count) as lines",
            "max(last_line_no) as last_line_no",
            "max(heard_at) as heard_at",
        )
        ordering = Ordering.by_number(["file_path"], "first_line_no")
        aggregates = [F.expr(expr) for expr in aggregate_exprs]
        records_df = assemble_multiline(
            fragments_df,
            self.head,
            ordering,
            column="record_text",
            max_bytes=self.max_bytes,
            aggregates=aggregates,
        )
        last_lines_df = fragments_df.groupBy("file_path").agg(
            F.max("last_line_no").alias("last_line_no"), lit(True).alias("is_last")
        )
        flagged_df = records_df.join(
            last_lines_df, ["file_path", "last_line_no"], "left"
        ).fillna({"is_last": False})
        return flagged_df.drop("record_no", "line_count").withColumnRenamed(
            "lines", "line_count"
        )


@dataclass(frozen=True)
class CounterSampleSink:
    """A sink that applies an operator from :mod:`millrace.operators.counters` to batches of samples.

    ``compare`` receives the samples, each paired with its ``previous`` sample, and their ordering; its
    output is appended to ``results``. The latest sample of each series is stored in ``state``, so no
    interval is lost between batches. Batches must be ordered by ``arrival``. Duplicates and out-of-order
    samples, which arrive after a later sample of the same series, are ignored. Samples that must not
    serve as a predecessor should be filtered out upstream.
    """

    keys: Sequence[str]
    compare: Callable[[DataFrame, Ordering], DataFrame]
    results: BatchTable
    state: BatchTable
    time: str = "sampled_at"
    arrival: str = "arrived_at"
    block_rows: int = 100_000

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous_batch_id = self.state.batch_before(spark, batch_id)
        # Samples in state have no arrival time, so they sort before the current batch.
        state_df = (
            batch_df.limit(0)
            if previous_batch_id is None
            else self.state.read_batch(spark, previous_batch_id, batch_df.schema)
        )
        value_columns = [
            self.time,
            *(
                name
                for name in batch_df.columns
                if name not in (*self.keys, self.time, self.arrival)
            ),
        ]
        samples_df = batch_df.distinct().unionByName(state_df)

        # The latest sample among earlier arrivals is both the predecessor and the cutoff for stale samples.
        arrival_ordering = Ordering.by_time(self.keys, self.arrival, self.time)
        paired_df = with_preceding_max(
            self._in_blocks(samples_df, arrival_ordering),
            arrival_ordering,
            struct(*value_columns),
            "previous",
        )
        in_order_df = paired_df.filter(
            f"{self.arrival} is not null and (previous is null or {self.time} > previous.{self.time})"
        )
        self.results.append(
            self.compare(in_order_df, replace(arrival_ordering, by=[self.time])),
            batch_id,
        )

        latest_values = (max_by(name, self.time).alias(name) for name in value_columns)
        self.state.append(
            batch_df.unionByName(state_df).groupBy(*self.keys).agg(*latest_values),
            batch_id,
        )

    def _in_blocks(
        self, samples_df: DataFrame, arrival_ordering: Ordering
    ) -> DataFrame:
        """Assign blocks, splitting oversized ones by exact arrival and sample time, as a backfill arrives all at once."""
        labelled_df = arrival_ordering.label(samples_df)
        oversized_blocks_df = (
            labelled_df.groupBy(BLOCK)
            .agg((count("*") > self.block_rows).alias("_crowded"))
            .filter("_crowded")
        )
        sub_block_expr = f"if(_crowded, struct({self.arrival}, {Ordering.by_time(self.keys, self.time).block}), null)"
        flagged_df = join_lookup(labelled_df, oversized_blocks_df, [BLOCK]).drop(BLOCK)
        return (
            replace(
                arrival_ordering,
                block=f"struct({arrival_ordering.block}, {sub_block_expr})",
            )
            .place(flagged_df)
            .drop("_crowded")
        )
