"""Run streaming queries against sinks. Spark commits source offsets only after a batch is written.

Without an ``interval``, a query processes all available input, blocks until it is written and stops;
the next run with the same checkpoint resumes from there. With an ``interval``, such as
``"60 seconds"``, the query is returned immediately and keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, octet_length, struct, to_json
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.functions import jsons
from millrace.functions.columns import quote_identifier
from millrace.operators.errors import ERRORS, observe_error_counts, track_errors
from millrace.operators.routing import ROUTE, Router, route
from millrace.session import cached_coalesced, checkpoint_cleanup, override_setting
from millrace.sources.intake import SOURCE_NAME

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Takes a micro-batch and its ID. Must be idempotent, because the batch is replayed after a failure.
Sink = Callable[[DataFrame, int], object]


def ingest(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each non-empty micro-batch to ``sink``.

    The batch is materialized and cached first, so the stream's state advances whether the sink reads
    it several times or skips it as already written. Intermediate data is released afterwards.
    """
    # Spark disables adaptive query execution for stateful streams, but the sink's joins rely on it.
    aqe_enabled = stream.sparkSession.conf.get(_AQE_ENABLED_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached_coalesced(batch_df) as cached_df, override_setting(
            batch_df.sparkSession, _AQE_ENABLED_KEY, aqe_enabled
        ), checkpoint_cleanup():
            if not cached_df.isEmpty():
                sink(cached_df, batch_id)

    return _start_query(
        stream,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def ingest_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Append ``stream`` to the table at ``path`` exactly once, using Spark's built-in file sink."""
    options = jsons.JSON_OPTIONS if format == "json" else {}
    writer = (
        stream.writeStream.format(format)
        .options(path=path, **options)
        .partitionBy(*partition_by)
    )
    return _start_query(stream, writer, checkpoint, interval)


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with no columns that emits one row per trigger."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .select()
    )


def ingest_every_trigger(
    stream: DataFrame, sink: Sink, checkpoint: str, *, interval: str | None
) -> StreamingQuery:
    """Like :func:`ingest`, but call ``sink`` with an empty batch when a trigger has no new input."""
    heartbeat_stream = stream.unionByName(
        create_trigger_stream(stream.sparkSession).withColumn("_tick", lit(True)),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(batch_df.filter("_tick is null").drop("_tick"), batch_id)

    return ingest(heartbeat_stream, process_batch, checkpoint, interval=interval)


def run_on_trigger(
    spark: SparkSession,
    action: Callable[[], object],
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``action`` on every trigger, for sources that Spark cannot stream natively."""
    stream = create_trigger_stream(spark)
    return _start_query(
        stream,
        stream.writeStream.foreachBatch(lambda *_: action()),
        checkpoint,
        interval,
    )


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        return writer.trigger(processingTime=interval).start()
    if (
        SOURCE_NAME
        not in stream._jdf.queryExecution().analyzed().collectLeaves().toString()
    ):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    # With a Python data source, the availableNow trigger would process only the first batch.
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def fan_out(sinks: Mapping[str, Sink], router: Router | None = None) -> Sink:
    """Return a sink that routes each row with ``router``, or writes to all sinks if there is no router.

    If any sink fails, offsets are not committed and the batch is replayed to all of them.
    """
    if router:
        router.check_sinks(sinks)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_df = route(batch_df, router) if router else batch_df
        for name, sink in sinks.items():
            sink(
                (
                    routed_df.filter(col(ROUTE) == name).drop(ROUTE)
                    if router
                    else batch_df
                ),
                batch_id,
            )

    return write_batch


def null_sink(df: DataFrame, *report_columns: str) -> DataFrame:
    """Serialize every record to JSON and discard the output.

    Returns each row's ``report_columns``, its errors and a ``sent`` flag.
    """
    record_json = to_json(
        struct(*(quote_identifier(name) for name in df.columns if name != ERRORS)),
        jsons.JSON_OPTIONS,
    )
    return track_errors(df).select(
        *report_columns, ERRORS, (octet_length(record_json) > 0).alias("sent")
    )


def dry_run(df: DataFrame) -> dict[str, int]:
    """Run a batch through :func:`null_sink` and return the ``rows`` and ``errors`` counts."""
    observation = Observation()
    observe_error_counts(null_sink(df), observation).write.format("noop").mode(
        "append"
    ).save()
    return observation.get
