"""Resumable streaming jobs that ingest messages, log lines, payloads or metric samples.

Input streams may contain duplicates. Jobs that need exactly-once processing track offsets in their ``ledger``
directory, and jobs that track errors write them to their ``errors`` table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    size,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from millrace.functions import casts, json_text, jsons
from millrace.functions.columns import (
    Instant,
    timestamp_or_now,
    with_column_evaluated_once,
)
from millrace.operators.aggregates import dim_set
from millrace.operators.counters import counter_changes, cpu_usage, union_metrics
from millrace.operators.errors import ERRORS, has_stage_error, list_errors, track_errors
from millrace.operators.expand import url_params
from millrace.operators.json_keys import clean_json_keys
from millrace.operators.log_formats import APP_LOG_HEAD, parse_rest_proxy_log
from millrace.operators.lookups import enrich_ip, enrich_user_agent
from millrace.operators.parsers import (
    DROP,
    LINE,
    ParsePolicy,
    parse_json_lines,
    split_json_events,
    split_rejects,
)
from millrace.operators.routing import Router
from millrace.plans.inputs import LINE_KEY, MESSAGE_KEY, parse_access, parse_usage
from millrace.plans.output import Output
from millrace.session import cached
from millrace.sinks.delivery import PAYLOAD, deliver
from millrace.sinks.evolving import EvolvingTable
from millrace.sinks.files import with_time_folder
from millrace.sinks.points import line_protocol
from millrace.sinks.transports import BodySender, Spool, Transport
from millrace.sources.archives import unpack_lines
from millrace.sources.tables import stream_table
from millrace.storage import Storage
from millrace.streaming import aggregates
from millrace.streaming.ledger import KeyLedger, OffsetLedger, first_sightings
from millrace.streaming.polling import FollowedTable, follow_database
from millrace.streaming.runner import Sink, fan_out, ingest, ingest_to_files
from millrace.streaming.sequences import (
    RecordAssembler,
    CounterSampleSink,
    with_heartbeat,
)

SAMPLE_KEY = ("host_name", "sampled_at", "collector", "device")
_MAX_DATE = "9999-12-30"


def _ingest_exactly_once(
    stream: DataFrame,
    keys: Sequence[str],
    sink: Sink,
    output: Output,
    interval: str | None,
) -> StreamingQuery:
    """Ingest ``stream``, deduplicating by ``keys``. The last key is the offset; the others identify the source."""
    return ingest(
        stream,
        _create_offset_ledger(stream, keys, output).guard(sink),
        output.checkpoint,
        interval=interval,
    )


def _create_offset_ledger(
    stream: DataFrame, keys: Sequence[str], output: Output
) -> OffsetLedger:
    ledger = OffsetLedger(output.path("ledger"), keys[:-1], keys[-1])
    ledger.check(stream.schema)
    return ledger


def _ingest_messages(
    messages: DataFrame, sink: Sink, output: Output, interval: str | None
) -> StreamingQuery:
    return _ingest_exactly_once(messages, MESSAGE_KEY, sink, output, interval)


# --- broker messages ---


def store_messages_once(
    messages: DataFrame, output: Output, *, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated messages to the ``messages`` table. Input must arrive in ``fetched_at`` order."""
    selected = messages.select(*MESSAGE_KEY, "msg_key", "msg_text", "fetched_at")
    deduplicated = aggregates.deduplicate_stream(selected, MESSAGE_KEY, "fetched_at")
    return ingest_to_files(
        deduplicated, output.path("messages"), output.checkpoint, interval=interval
    )


def archive_usage_events(
    messages: DataFrame,
    output: Output,
    *,
    topics: Sequence[str],
    machine: str = "collector-1",
    now: Instant | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Write events from ``topics`` to ``events`` as JSON lines, partitioned by day.

    Events without a timestamp are partitioned by ``now``. Unparseable messages and empty arrays are recorded as errors.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tracked = track_errors(batch.select(*MESSAGE_KEY, "msg_text"))
        with cached(
            parse_usage(tracked, ParsePolicy(labels={"machine": machine}))
        ) as parsed:
            output.table("errors").append(list_errors(parsed, *MESSAGE_KEY), batch_id)
            events = with_time_folder(
                parsed.filter("event_no is not null").drop(ERRORS),
                "event_time",
                "day",
                now,
            )
            output.table("events", "json", ["day"]).append(events, batch_id)

    return _ingest_messages(
        messages.filter(col("topic").isin(*topics)), write_batch, output, interval
    )


def ingest_evolving_events(
    messages: DataFrame, output: Output, *, interval: str | None = None
) -> StreamingQuery:
    """Append events to the ``events`` table with schema evolution, and rejected messages to ``quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_json_lines(batch, column="msg_text")) as parsed:
            events, rejected = split_rejects(parsed)
            output.table("quarantine").append(
                rejected.select(*MESSAGE_KEY, "unparsed"), batch_id
            )
            EvolvingTable(output.path("events")).append(
                events, batch_id, ["fetched_at", *MESSAGE_KEY, "event_no"]
            )

    return _ingest_messages(messages, write_batch, output, interval)


def route_events(
    messages: DataFrame,
    output: Output,
    sinks: Sequence[str],
    router: Router | None = None,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each event to the table selected by ``router``, or to all ``sinks`` if no router is given.

    Routing key values are matched as text: a string's contents, or a number exactly as written in the JSON.
    Output rows contain the ``event_id`` and the full ``event``.
    """
    write_to_sinks = fan_out(
        {name: output.table(name).append for name in sinks}, router
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        raw_messages = batch.select(*MESSAGE_KEY, "msg_text", "fetched_at")
        keys = [router.key] if router else []
        events = parse_json_lines(
            raw_messages, as_written=keys, column="msg_text", policy=DROP
        )
        events = events.withColumn(
            "event_id",
            jsons.cast_strict(jsons.get_field(col("event"), "id"), LongType()),
        )
        if router:
            is_routable = jsons.is_string_or_number(
                jsons.get_field(col("event"), router.key)
            )
            events = events.withColumn(router.key, when(is_routable, col(router.key)))
        with cached(events):
            write_to_sinks(events, batch_id)

    return _ingest_messages(messages, route_batch, output, interval)


def relay_events(
    messages: DataFrame,
    output: Output,
    *,
    id_key: str = "id",
    transport: Transport | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate events by integer ID and forward them with sanitized keys and values preserved verbatim.

    The earliest fetched event is kept for each ID; events without an ID are always forwarded. Requests are sent as
    JSON lines, or spooled to ``requests`` if no ``transport`` is given. Messages without an event go to ``quarantine``.
    """
    sender = BodySender(
        transport or Spool(output.path("requests")), "application/x-ndjson"
    )
    id_ledger = KeyLedger("event_id", order=["fetched_at", *MESSAGE_KEY, "event_no"])
    raw_messages = messages.select(*MESSAGE_KEY, "msg_text", "fetched_at")
    event_id = casts.to_long(col("event_id"))

    def extract_events(df: DataFrame) -> DataFrame:
        events = split_json_events(df, column="msg_text")
        with_raw_id = with_column_evaluated_once(
            events, "event_id", json_text.members(col("event_text"))[id_key]
        )
        return with_raw_id.withColumn("event_id", event_id)

    def relay_batch(
        batch: DataFrame, batch_id: int, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        with cached(extract_events(track_errors(batch))) as parsed:
            rejected = list_errors(parsed, *MESSAGE_KEY).selectExpr(
                *MESSAGE_KEY, "message as reason", "input unparsed"
            )
            output.table("quarantine").append(rejected, batch_id)
            events = clean_json_keys(deduplicate(split_rejects(parsed)[0].drop(ERRORS)))
            payload = to_json(
                struct(*MESSAGE_KEY, "event_no", "event_id", "event_text")
            )
            deliver(
                events.select(payload.alias(PAYLOAD)), sender, output.delivery(batch_id)
            )

    sink = id_ledger.guard(
        _create_offset_ledger(raw_messages, MESSAGE_KEY, output).guard(relay_batch)
    )
    return ingest(
        id_ledger.watch(raw_messages, extract_events(raw_messages)),
        sink,
        output.checkpoint,
        interval=interval,
    )


def enrich_access_messages(
    messages: DataFrame,
    ip_ranges: DataFrame,
    agent_rules: DataFrame,
    output: Output,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse access log messages, add geolocation, user agent and URL fields, and append them to ``requests``.

    Each message key is JSON that identifies the source line by ``file_path`` and ``line_no``. A failed enrichment
    is recorded as an error for that stage, without affecting the other stages or dropping the row.
    """
    keyed = messages.withColumn(
        "line", from_json("msg_key", "file_path string, line_no bigint")
    )
    lines = keyed.select("line.*", col("msg_text").alias(LINE))
    geo_lookup = ip_ranges.select("ip_end", "country", "city", "isp")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        request_parts = split("request", " ")
        with cached(parse_access(track_errors(batch))) as parsed:
            enriched = (
                parsed.withColumn(
                    "url", when(size(request_parts) == 3, get(request_parts, 1))
                )
                .transform(
                    enrich_user_agent, "http_user_agent", agent_rules, details=False
                )
                .transform(enrich_ip, "remote_addr", geo_lookup)
                .transform(url_params, "url")
                # Keep only the parse error for unparseable lines, since the later stages had no valid input.
                .withColumn(
                    ERRORS,
                    when(has_stage_error("parse"), F.slice(ERRORS, 1, 1)).otherwise(
                        col(ERRORS)
                    ),
                )
            )
            with cached(enriched):
                output.table("errors").append(
                    list_errors(enriched, *LINE_KEY), batch_id
                )
                output.table("requests").append(enriched.drop(ERRORS), batch_id)

    return _ingest_exactly_once(lines, LINE_KEY, write_batch, output, interval)


# --- database tables ---


def copy_inserted_rows(
    spark: SparkSession,
    source: FollowedTable,
    output: Output,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Poll a database table and append each newly inserted row to the ``rows`` table exactly once."""
    return follow_database(
        spark, source, output.table("rows").append, output.checkpoint, interval=interval
    )


# --- lines and payloads ---


def ship_proxy_points(
    lines: DataFrame,
    output: Output,
    *,
    host: str = "collector-1",
    interval: str | None = None,
) -> StreamingQuery:
    """Convert REST proxy log lines to line protocol and write them to ``points``.

    The ``sent`` table records the source line of each point. Lines that are too short are recorded as errors.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tracked = track_errors(batch.select(*LINE_KEY, LINE))
        with cached(
            parse_rest_proxy_log(tracked, policy=ParsePolicy(labels={"host": host}))
        ) as parsed:
            output.table("errors").append(list_errors(parsed, *LINE_KEY), batch_id)
            events, _ = split_rejects(parsed)
            point = line_protocol(
                events,
                "restproxy",
                tags=["code", "host", "method", "source_ip", "topic"],
                fields=[
                    "code",
                    "duration",
                    "error",
                    "log_time",
                    "method",
                    "resp_len",
                    "source_ip",
                    "topic",
                    "warn",
                ],
                time="log_time",
                precision=1_000_000,
            ).alias("point")
            output.table("points", "text").append(events.select(point), batch_id)
            output.table("sent").append(
                events.select(*LINE_KEY, "log_time", point), batch_id
            )

    return _ingest_exactly_once(lines, LINE_KEY, write_batch, output, interval)


def ingest_pushed_bodies(
    bodies: DataFrame, output: Output, *, interval: str | None = None
) -> StreamingQuery:
    """Append the non-empty lines of pushed request bodies to ``lines``, and corrupt bodies to ``quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.filter("not damaged").selectExpr(
            "payload_id", "int(line_position) as line_no", "origin", LINE
        )
        output.table("lines").append(lines.withColumnRenamed(LINE, "raw"), batch_id)
        output.table("quarantine").append(
            batch.filter("damaged").select("payload_id", "origin", "body_bytes"),
            batch_id,
        )

    payloads = bodies.select("payload_id", "origin", "content_encoding", "body_bytes")
    unpacked = unpack_lines(
        payloads,
        "body_bytes",
        when(col("content_encoding") == "gzip", "gzip"),
        skip_empty=True,
    )
    return ingest(unpacked, write_batch, output.checkpoint, interval=interval)


def assemble_app_records(
    lines: DataFrame,
    output: Output,
    *,
    final: bool = False,
    interval: str | None = None,
    idle_timeout: timedelta = timedelta(minutes=1),
) -> StreamingQuery:
    """Assemble multi-line application log records and append them to the ``records`` table.

    A long-running stream flushes a file's pending record after ``idle_timeout`` without new lines. A one-off
    run keeps pending records in state for the next run, unless ``final`` is set.
    """
    assembler = RecordAssembler(
        APP_LOG_HEAD,
        output.table("records"),
        output.state("open"),
        idle_timeout if interval else None,
    )
    query = ingest(
        with_heartbeat(lines) if interval else lines,
        assembler,
        output.checkpoint,
        interval=interval,
    )
    if final and not interval:
        assembler.flush(lines.sparkSession)
    return query


def track_client_totals(
    lines: DataFrame, output: Output, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain running request, byte and time totals per client, and write each batch's updates to ``totals``."""
    requests = parse_access(
        lines.select(LINE), ["remote_addr", "bytes_sent", "request_time"], DROP
    )
    measures = {"total_bytes": "bytes_sent", "total_seconds": "request_time"}
    return aggregates.accumulate_stream(
        requests,
        ["remote_addr"],
        measures,
        output.table("totals"),
        output.checkpoint,
        count="requests",
        interval=interval,
    )


# --- metric samples ---


def ingest_host_metrics(
    samples: DataFrame,
    output: Output,
    *,
    collectors: Sequence[str],
    disabled: Mapping[str, Sequence[str]] | None = None,
    tags: Mapping[str, str] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated samples from ``collectors`` to the wide ``metrics`` table. Late data is never dropped."""
    metrics = union_metrics(
        samples, SAMPLE_KEY, collectors, disabled=disabled, tags=tags
    )
    deduplicated = first_sightings(metrics, SAMPLE_KEY)
    return ingest(
        deduplicated,
        output.table("metrics").append,
        output.checkpoint,
        interval=interval,
    )


def track_counter_rates(
    samples: DataFrame,
    output: Output,
    *,
    collectors: Sequence[str] = ("cpu", "net", "diskio"),
    interval: str | None = None,
) -> StreamingQuery:
    """Append the delta and rate of every counter from ``collectors`` to the ``rates`` table."""
    series_keys = ["host_name", "collector", "device"]
    collector_by_counter = {
        name: collector
        for collector in collectors
        for name in samples.schema[collector].dataType.names
    }
    counter_exprs = (
        f"if(collector = '{collector}', {collector}.{name}, null) as {name}"
        for name, collector in collector_by_counter.items()
    )
    flattened = samples.filter(col("collector").isin(*collectors)).selectExpr(
        *series_keys, "sampled_at", "arrived_at", *counter_exprs
    )
    compute_changes = partial(counter_changes, counters=list(collector_by_counter))
    sink = CounterSampleSink(
        series_keys,
        compute_changes,
        output.table("rates"),
        output.state("last_samples"),
    )
    return ingest(flattened, sink, output.checkpoint, interval=interval)


def track_cpu_usage(
    samples: DataFrame, output: Output, *, interval: str | None = None
) -> StreamingQuery:
    """Append each CPU's usage per mode and interval to the ``usage`` table. Incomplete samples are ignored."""
    series_keys = ["host_name", "device"]
    cpu_samples = (
        samples.filter("collector = 'cpu'")
        .select(*series_keys, "sampled_at", "arrived_at", "cpu.*")
        .dropna()
    )
    sink = CounterSampleSink(
        series_keys, cpu_usage, output.table("usage"), output.state("last_samples")
    )
    return ingest(cpu_samples, sink, output.checkpoint, interval=interval)


def track_period_stats(
    points: DataFrame,
    output: Output,
    *,
    final: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate cloud metrics in five-minute windows, appending each to ``statistics`` five minutes after it ends.

    A ``final`` run marks the permanent end of the input and also flushes the windows that are still open.
    """
    spark = points.sparkSession
    series_keys = ["metric_space", "metric_name", "dim_set"]
    sentinel_table = output.table("end")
    sentinel = spark.range(1).select(timestamp_or_now(_MAX_DATE).alias("arrived_at"))
    Storage(spark).make_folder(sentinel_table.path)
    stream = points.unionByName(
        stream_table(spark, sentinel_table.path, sentinel.schema),
        allowMissingColumns=True,
    )
    statistics = aggregates.period_stats_stream(
        stream.withColumn("dim_set", dim_set()), series_keys
    )
    run_query = partial(
        ingest_to_files,
        statistics,
        output.path("statistics"),
        output.checkpoint,
        interval=interval,
    )
    query = run_query()
    if final and not interval:
        sentinel_table.append(sentinel, 0)
        return run_query()
    return query
