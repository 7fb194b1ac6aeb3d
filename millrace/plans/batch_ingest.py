"""Incremental batch ingestion jobs that process only new input on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, min_by, struct, to_date

from millrace.functions import jsons
from millrace.functions.text import has_text
from millrace.operators.aggregates import accumulate
from millrace.operators.expand import explode_records
from millrace.operators.lookups import skip_ingested
from millrace.operators.parsers import DROP, LINE
from millrace.plans.inputs import MESSAGE_KEY, parse_usage
from millrace.plans.output import Output
from millrace.session import cached
from millrace.settings import as_struct
from millrace.sinks.totals import TotalsTable
from millrace.sources.archives import packing_of, unpack_lines

AUDIT_RECORD_SCHEMA = (
    "eventID string, eventTime timestamp, eventName string, userIdentity struct<userName:string>, errorCode string, "
    "zone string, trail string"
)


def load_audit_trails(objects_df: DataFrame, output: Output) -> None:
    """Append audit-trail records to ``events``, loading only the first upload per ``origin``, exactly once.

    Corrupt objects and malformed documents go to ``quarantine``. Each run records its objects in the
    ``ledger`` first and then loads exactly those, so the next run can complete an interrupted one.
    """
    spark = objects_df.sparkSession
    ledger = output.table("ledger")
    ledger_schema = objects_df.select("origin", "payload_id").schema
    last_run_id = len(ledger.batch_ids(spark))
    if last_run_id and not output.table("events").has_batch(spark, last_run_id):
        _load_listed_objects(
            objects_df,
            ledger.read_batch(spark, last_run_id, ledger_schema),
            output,
            last_run_id,
        )

    first_upload = min_by("payload_id", struct("received_at", "payload_id")).alias(
        "payload_id"
    )
    first_uploads_df = objects_df.groupBy("origin").agg(first_upload)
    with cached(
        skip_ingested(first_uploads_df, ledger.read(spark, ledger_schema), ["origin"])
    ) as manifest_df:
        if manifest_df.count():
            ledger.append(manifest_df, last_run_id + 1)
            _load_listed_objects(
                objects_df,
                ledger.read_batch(spark, last_run_id + 1, ledger_schema),
                output,
                last_run_id + 1,
            )


def _load_listed_objects(
    objects_df: DataFrame, manifest_df: DataFrame, output: Output, run_id: int
) -> None:
    selected_df = objects_df.join(manifest_df, "payload_id", "left_semi")
    lines_df = unpack_lines(
        selected_df.select("payload_id", "origin", "body_bytes"),
        "body_bytes",
        packing_of(col("origin")),
    )
    documents_df = lines_df.filter(col("damaged") | has_text(LINE)).select(
        "payload_id", "damaged", LINE
    )
    records_df = explode_records(documents_df, LINE).withColumn(
        "record", jsons.cast_strict(col("record"), as_struct(AUDIT_RECORD_SCHEMA))
    )
    with cached(records_df):
        output.table("quarantine").append(
            records_df.filter("record is null").select(
                "payload_id", "damaged", "unparsed"
            ),
            run_id,
        )
        events_df = records_df.filter("record is not null").selectExpr(
            "payload_id",
            "record.eventID as event_id",
            "record.eventTime as event_time",
            "record.eventName as event_name",
            "record.userIdentity.userName as user_name",
            "record.errorCode as error_code",
            "record.zone",
            "record.trail",
        )
        output.table("events").append(events_df, run_id)


def get_usage_totals_table(output: Output) -> TotalsTable:
    """Return the ``totals`` table of event count, bytes and cost per account and service."""
    sum_columns = {name: name for name in ("events", "total_bytes", "total_cost")}
    return TotalsTable(output.path("totals"), ("account_name", "service"), sum_columns)


def merge_daily_usage(messages_df: DataFrame, output: Output) -> list[str]:
    """Merge new messages into :func:`get_usage_totals_table`, one batch per fetch date, and return the merged dates.

    Each run stages its events in the ``counted`` table, which is also the message ledger, and then merges exactly
    those. This counts late-arriving messages for an already merged day and lets the next run complete an interrupted one.
    """
    spark = messages_df.sparkSession
    counted_table = output.table("counted", partition_by=["day"])
    daily_df = messages_df.select(
        *MESSAGE_KEY, "msg_text", to_date("fetched_at").alias("day")
    )

    def parse_events(df: DataFrame) -> DataFrame:
        return parse_usage(df, DROP).select(
            *MESSAGE_KEY, "account_name", "service", "bytes", "cost", "day"
        )

    schema = parse_events(daily_df).schema
    last_run_id = len(counted_table.batch_ids(spark))
    recovered_days = (
        _merge_days(
            counted_table.read_batch(spark, last_run_id, schema), output, last_run_id
        )
        if last_run_id
        else []
    )
    ledger_df = counted_table.read(spark, schema).filter(
        col("day").isin(daily_df.agg(collect_set("day")).first()[0])
    )
    counted_table.append(
        parse_events(skip_ingested(daily_df.distinct(), ledger_df, MESSAGE_KEY)),
        last_run_id + 1,
    )
    return recovered_days + _merge_days(
        counted_table.read_batch(spark, last_run_id + 1, schema),
        output,
        last_run_id + 1,
    )


def _merge_days(events_df: DataFrame, output: Output, run_id: int) -> list[str]:
    totals_table = get_usage_totals_table(output)
    measures = {"total_bytes": "bytes", "total_cost": "cost"}
    with cached(
        accumulate(events_df, ["day", *totals_table.keys], measures, count="events")
    ) as daily_totals_df:
        days = sorted(
            day.isoformat()
            for day in daily_totals_df.agg(collect_set("day")).first()[0]
        )
        return [
            day
            for day in days
            if totals_table.upsert(
                daily_totals_df.filter(col("day") == day), f"{day}.{run_id}"
            )
        ]
