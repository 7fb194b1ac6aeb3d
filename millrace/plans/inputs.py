"""Readers, schemas and log formats for the fleet's input tables, shared across jobs.

Log shippers deliver at least once, so the tables contain duplicate rows. These are exact copies, so a
job can deduplicate with ``distinct`` on just the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.columns import with_column_evaluated_once
from millrace.functions.times import TimestampParser
from millrace.operators.parsers import (
    DROP,
    KEEP_ON_ERROR,
    LINE,
    ParsePolicy,
    parse_access_log,
    parse_json_lines,
)
from millrace.sources.tables import read_table

LINE_KEY = ("file_path", "line_no")
MESSAGE_KEY = ("topic", "partition_no", "msg_offset")

ACCESS_FORMAT = (
    '$remote_addr - $remote_user [$time_local] "$request" $status $bytes_sent $body_bytes_sent "$http_referer" '
    '"$http_user_agent" "$http_x_forwarded_for" $upstream_addr $host $request_id $request_time'
)
ACCESS_SCHEMA = "time_local timestamp, status bigint, bytes_sent bigint, body_bytes_sent bigint, request_time double"
ACCESS_TIME_READER = TimestampParser("dd/MMM/yyyy:HH:mm:ss Z")

REQUEST_LOG_SCHEMA = (
    "logtype string, service string, ticks bigint, method string, path string, reqheader string, bucket string, "
    "httpcode bigint, respheader string, respbody string, resp_bytes bigint, elapsed bigint, client string, "
    "machine string"
)
USAGE_EVENT_SCHEMA = (
    "id bigint, time timestamp, service string, level string, account struct<name:string>, bytes bigint, "
    "cost double, ok boolean, machine string"
)


def access_lines(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines").select(
        *LINE_KEY, LINE, *extra_columns
    )


def service_lines(
    spark: SparkSession, data_dir: str, kind: str | None = None, *extra_columns: str
) -> DataFrame:
    lines_df = read_table(spark, data_dir, "service_lines")
    return (lines_df.filter(col("log_kind") == kind) if kind else lines_df).select(
        *LINE_KEY, LINE, *extra_columns
    )


def read_messages(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read and deduplicate broker messages."""
    return (
        read_table(spark, data_dir, "topic_messages")
        .select(*MESSAGE_KEY, "msg_text", *extra_columns)
        .distinct()
    )


def parse_access(
    lines_df: DataFrame,
    only: Sequence[str] | None = None,
    policy: ParsePolicy = KEEP_ON_ERROR,
) -> DataFrame:
    return parse_access_log(
        lines_df,
        ACCESS_FORMAT,
        ACCESS_SCHEMA,
        only=only,
        times=ACCESS_TIME_READER,
        policy=policy,
    )


def read_timestamped_requests(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    """Return the line key, ``time_local`` and ``fields`` for parsed access log lines with a valid timestamp.

    Parsing happens before any shuffle, so only these few columns are shuffled.
    """
    requests_df = parse_access(
        access_lines(spark, data_dir), ["time_local", *fields], DROP
    )
    return with_column_evaluated_once(
        requests_df, "time_local", col("time_local")
    ).filter("time_local is not null")


def parse_usage(
    messages_df: DataFrame, policy: ParsePolicy = KEEP_ON_ERROR
) -> DataFrame:
    """Parse ``msg_text`` into one row per usage event, with typed fields."""
    events_df = parse_json_lines(
        messages_df, USAGE_EVENT_SCHEMA, column="msg_text", policy=policy
    )
    column_renames = {"id": "event_id", "time": "event_time", "account": "account_name"}
    return events_df.withColumn("account", col("account.name")).withColumnsRenamed(
        column_renames
    )
