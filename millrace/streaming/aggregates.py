"""Running totals, windowed statistics and streaming deduplication, backed by Spark's state store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    max_by,
    timestamp_add,
    when,
    window,
)
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.columns import timestamp_or_now
from millrace.functions.times import period_start
from millrace.operators.aggregates import Measures, accumulate
from millrace.settings import Schema, as_struct
from millrace.sinks.tables import BatchTable, StateTable
from millrace.streaming.ledger import first_in_chunk
from millrace.streaming.runner import ingest


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], arrival: str, delay: str = "10 minutes"
) -> DataFrame:
    """Deduplicate a stream by ``keys``, evicting state with a watermark of ``delay`` on the ``arrival`` column.

    Rows may be out of ``arrival`` order by at most ``delay``; older rows are dropped as replays. If that cannot be
    guaranteed, or keys must never expire, use a ledger from :mod:`millrace.streaming.ledger`.
    """
    prefiltered_df = stream.filter(first_in_chunk(keys))
    # The watermark starts at the epoch, so a null or zero timestamp would immediately be treated as late.
    seen_at = greatest(arrival, timestamp_or_now("1970-01-02"))
    timestamped_df = prefiltered_df.withColumn("_seen_at", seen_at)
    return (
        timestamped_df.withWatermark("_seen_at", delay)
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("_seen_at")
    )


def accumulate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    changelog: BatchTable,
    checkpoint: str,
    *,
    count: str | None = None,
    interval: str | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Maintain running totals by key and append each batch's updates to ``changelog``. Late data is never dropped.

    A full snapshot is written every ``compact_every`` batches, so readers can skip older changes.
    """
    snapshots = _get_snapshot_table(changelog)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        spark = updates_df.sparkSession
        changelog.append(updates_df, batch_id)
        if batch_id - (snapshots.batch_before(spark, batch_id) or 0) >= compact_every:
            snapshots.append(
                read_latest_totals(spark, changelog, keys, updates_df.schema), batch_id
            )

    totals_df = accumulate(stream, keys, measures, count=count)
    return ingest(
        totals_df, write_batch, checkpoint, interval=interval, output_mode="update"
    )


def read_latest_totals(
    spark: SparkSession, changelog: BatchTable, keys: Sequence[str], schema: Schema
) -> DataFrame:
    """Read the latest totals written by :func:`accumulate_stream` for each key."""
    totals_schema = as_struct(schema)
    batch_col = changelog.batch_column
    versions_df = changelog.read(
        spark, StructType([*totals_schema, StructField(batch_col, LongType())])
    )
    if snapshot_ids := _get_snapshot_table(changelog).batch_ids(spark):
        latest_id = max(map(int, snapshot_ids))
        snapshot_df = (
            _get_snapshot_table(changelog)
            .read_batch(spark, latest_id, totals_schema)
            .withColumn(batch_col, lit(latest_id))
        )
        versions_df = versions_df.filter(col(batch_col) > latest_id).union(snapshot_df)
    latest_exprs = (
        max_by(name, batch_col).alias(name)
        for name in totals_schema.names
        if name not in keys
    )
    return versions_df.groupBy(*keys).agg(*latest_exprs)


def _get_snapshot_table(changelog: BatchTable) -> StateTable:
    return StateTable(f"{changelog.path}/_snapshots")


def period_stats_stream(
    stream: DataFrame,
    keys: Sequence[str],
    *,
    time: str = "measured_at",
    arrival: str = "arrived_at",
    value: str = "reading",
    period_seconds: int = 300,
    delay_seconds: int = 300,
) -> DataFrame:
    """Compute statistics per key and tumbling window, emitted once, ``delay_seconds`` after the window ends.

    Only data points that arrive before then are included, so for a stream in ``arrival`` order the result
    does not depend on batch boundaries. A row with a null value is a heartbeat that only advances the
    watermark; send one to flush the last windows of a stream that has ended.

    The watermark is driven by arrival times, which are unioned with the data points as null-valued rows.
    If it used event time, a single skewed clock could close every window early.
    """
    closes_at = timestamp_add(
        "SECOND",
        lit(period_seconds + delay_seconds),
        period_start(time, period_seconds),
    )
    on_time_value = when(col(arrival) < closes_at, col(value)).alias(value)
    points_df = stream.select(*keys, time, on_time_value)
    watermark_df = stream.select(col(arrival).alias(time)).withWatermark(
        time, f"{delay_seconds} seconds"
    )
    windowed = watermark_df.unionByName(points_df, allowMissingColumns=True).groupBy(
        *keys, window(time, f"{period_seconds} seconds")
    )
    stats_df = windowed.agg(
        avg(value).alias("average"),
        F.max(value).alias("maximum"),
        F.min(value).alias("minimum"),
        F.sum(value).alias("total"),
        F.count(value).alias("sample_count"),
    )
    non_empty_df = stats_df.filter("sample_count > 0").withColumnRenamed(
        "window", "period_start"
    )
    return non_empty_df.withColumn("period_start", col("period_start.start"))
