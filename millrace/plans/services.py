"""Jobs that parse service logs into typed tables and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    elt,
    explode,
    expr,
    lit,
    split,
    try_sum,
    xxhash64,
    zeroifnull,
)

from millrace.functions import logfmt
from millrace.functions.columns import with_column_evaluated_once
from millrace.functions.text import has_text
from millrace.functions.times import TimestampParser, from_epoch
from millrace.operators import grok, log_formats
from millrace.operators.aggregates import accumulate_by_time
from millrace.operators.errors import has_stage_error, track_errors
from millrace.operators.expand import expand_array, expand_json, flatten_json_cell
from millrace.operators.fields import sanitize_names
from millrace.operators.multiline import assemble_multiline
from millrace.operators.parsers import (
    DROP,
    LINE,
    ParsePolicy,
    parse_delimited,
    parse_json_lines,
    parse_logfmt,
    parse_regex,
    split_rejects,
)
from millrace.operators.templates import mine_templates, statement_shape
from millrace.operators.values import k8s_tags, trim
from millrace.plans.inputs import LINE_KEY, REQUEST_LOG_SCHEMA, service_lines
from millrace.plans.output import Output
from millrace.session import cached
from millrace.sinks.wide import WideTable
from millrace.sources.files import is_log_file
from millrace.sources.tables import read_table

DATABASE_PATTERN = (
    r"^(?P<logged_at>\S+ \S+) UTC \[(?P<pid>[^\]]*)\] (?P<db_user>[^@ ]*)@(?P<db_name>\S*) "
    r"(?P<level>[A-Z]+):(?P<message>.*)$"
)
# Built-in grok formats for each log type written by standard products.
STOCK_FORMATS = {
    "web": ("web_combined", "web_common"),
    "web_error": ("httpd_error", "httpd_error_uncoded"),
    "balancer": ("haproxy_http", "haproxy_tcp"),
    "cache": ("redis",),
    "database": ("postgresql",),
    "java": ("tomcat", "catalina", "java_frame"),
    "syslog": ("syslog",),
}
PRODUCT_FORMATS = {
    "firewall": ("cisco_asa",),
    "web_proxy": ("squid",),
    "cloud_balancer": ("elb",),
    "mail": ("exim",),
    "dns": ("bind",),
    "docstore": ("mongodb",),
    "ruby": ("ruby",),
    "backup": ("bacula",),
    "monitor": ("nagios",),
}
REQUEST_HEADERS_SCHEMA = (
    "struct<Host:string, `Content-Length`:bigint, `X-Try`:bigint, `Keep-Alive`:boolean>"
)
GATEWAY_GROK_DEFINITIONS = {
    "HEAD": r"\[%{HTTPDATE:logged_at:date}\] %{WORD:action}",
    "WAIT": "%{NUMBER:wait_us:float}µs",
}
GATEWAY_GROK_PATTERNS = (
    "%{HEAD} %{IPV4:client} %{QS:rule} %{NUMBER:size:long} %{WAIT} %{WORD:token:drop}",
    "%{HEAD} %{GREEDYDATA:detail}",
)


def lenient_delimited_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse request logs without rejecting rows: missing or invalid fields become null and extra fields are kept."""
    lines_df = service_lines(spark, data_dir, "request")
    parsed_df = parse_delimited(
        lines_df,
        REQUEST_LOG_SCHEMA,
        allow_mismatch=True,
        ignore_invalid=True,
        extra_name="extra",
    )
    output_columns = [
        "service",
        "ticks",
        "path",
        "httpcode",
        "resp_bytes",
        "elapsed",
        "machine",
        "extra0",
        "extra1",
    ]
    return expand_array(parsed_df, "extra", 2).selectExpr(
        *LINE_KEY, *output_columns, "slice(extra, 3, size(extra)) as more_extras"
    )


def json_cell_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON header field of request logs into typed columns, listing undeclared headers in ``rest``."""
    lines_df = with_column_evaluated_once(
        service_lines(spark, data_dir, "request").filter(has_text(LINE)),
        "cells",
        split(LINE, "\t"),
    )
    headers_df = track_errors(
        lines_df.filter("size(cells) = 14").selectExpr(
            *LINE_KEY, "cells[5] as reqheader"
        )
    )
    flattened_df = flatten_json_cell(
        headers_df,
        "reqheader",
        "Host string, `Content-Length` bigint",
        rest="rest",
        auto_rename=True,
    )
    return flattened_df.select(
        *LINE_KEY,
        col("reqheader_Host").alias("reqheader_host"),
        col("reqheader_Content_Length").alias("reqheader_content_length"),
        expr(
            "sort_array(transform(rest, header -> concat(header.key, '=', header.value))) as rest"
        ),
        has_stage_error("flatten_json_cell").alias("rejected"),
    )


def request_header_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request and response headers of request logs into nested columns with sanitized names."""
    parsed_df = parse_delimited(
        service_lines(spark, data_dir, "request"), REQUEST_LOG_SCHEMA, policy=DROP
    )
    headers_df = expand_json(
        parsed_df.select(*LINE_KEY, "reqheader", "respheader"),
        "reqheader",
        REQUEST_HEADERS_SCHEMA,
    )
    return sanitize_names(expand_json(headers_df, "respheader", "map<string,string>"))


def bucket_traffic_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, failures and bytes per storage bucket over five-minute and one-day windows."""
    lines_df = service_lines(spark, data_dir, "request").filter(
        is_log_file("file_path")
    )
    parsed_df = parse_delimited(lines_df, REQUEST_LOG_SCHEMA, policy=DROP).filter(
        "ticks > 0"
    )
    requests_df = parsed_df.select(
        *LINE_KEY, "ticks", "bucket", "httpcode", "resp_bytes"
    ).distinct()
    measures = {"failures": expr("int(httpcode >= 400)"), "total_bytes": "resp_bytes"}
    event_time = from_epoch(col("ticks"), "ticks")
    return accumulate_by_time(
        requests_df, event_time, [300, 86_400], ["bucket"], measures, count="requests"
    )


def logfmt_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse logfmt lines into one row per key, inferring value types. Lines without pairs go to ``quarantine``."""
    job_output = Output.at(spark, output)
    lines_df = service_lines(spark, data_dir, "logfmt").distinct()
    parsed_df, rejected_df = split_rejects(
        job_output.save(parse_logfmt(lines_df), "parsed")
    )
    job_output.save(rejected_df.drop("pairs"), "quarantine")
    fields_df = parsed_df.select(
        *LINE_KEY, explode("pairs").alias("field_name", "field_text")
    )
    return fields_df.withColumns(logfmt.guess_type(col("field_text")))


def key_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write logfmt lines and task options to the wide tables ``lines`` and ``options``, and return them unpivoted.

    Records that yield no key-value pairs are written to ``quarantine``.
    """
    job_output = Output.at(spark, output)
    lines_df = (
        service_lines(spark, data_dir, "logfmt")
        .distinct()
        .select(concat_ws(":", *LINE_KEY), LINE)
    )
    options_df = read_table(spark, data_dir, "transfer_tasks").selectExpr(
        "string(task_id)", "options_kv"
    )

    def write_wide_table(table_name: str, raw_df: DataFrame) -> DataFrame:
        table = WideTable(job_output.path(table_name))
        records_df = raw_df.toDF("record_id", "unparsed").filter(has_text("unparsed"))
        with cached(
            records_df.withColumn("pairs", logfmt.pairs(col("unparsed")))
        ) as parsed_df:
            job_output.table("quarantine").append(
                parsed_df.filter("pairs is null").drop("pairs"), table_name
            )
            table.write(parsed_df.filter("pairs is not null").drop("unparsed"), "pairs")
        return table.cells(spark).select(lit(table_name).alias("table_name"), "*")

    return write_wide_table("lines", lines_df).union(
        write_wide_table("options", options_df)
    )


def container_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse container runtime JSON logs into typed events tagged with their pod, namespace and container."""
    lines_df = service_lines(spark, data_dir, "container").distinct()
    events_df = parse_json_lines(lines_df, "time timestamp, stream string, log string")
    return k8s_tags(trim(events_df, "log", "\r\n", place="suffix")).withColumnRenamed(
        "time", "logged_at"
    )


def named_group_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse database server logs with a named-group regex, keeping the raw text and adding a cluster label."""
    return parse_regex(
        service_lines(spark, data_dir, "database"),
        DATABASE_PATTERN,
        "logged_at timestamp, pid bigint",
        times=TimestampParser("yyyy-MM-dd HH:mm:ss"),
        policy=ParsePolicy(keep_raw=True, labels={"cluster": "main"}),
    )


def cache_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Redis logs into process, role, timestamp, level and message columns."""
    return log_formats.parse_redis_log(service_lines(spark, data_dir, "cache")).drop(
        "unparsed"
    )


def colon_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse colon-delimited server logs into eight string columns."""
    return log_formats.parse_colon_log(service_lines(spark, data_dir, "colon")).drop(
        "unparsed"
    )


def custom_pattern_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse gateway decisions with custom grok patterns. Other gateway events keep their text in ``detail``."""
    return grok.parse_grok(
        service_lines(spark, data_dir, "gate"),
        GATEWAY_GROK_PATTERNS,
        custom=GATEWAY_GROK_DEFINITIONS,
    )


def _with_pattern_name(
    parsed_df: DataFrame, output_column: str, *pattern_names: str
) -> DataFrame:
    named_df = parsed_df.withColumn(
        "pattern_no", elt("pattern_no", *map(lit, pattern_names))
    )
    return named_df.withColumnRenamed("pattern_no", output_column)


def web_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse web server logs in the Combined or Common Log Format."""
    parsed_df = grok.parse_known_format(
        service_lines(spark, data_dir, "web"), ["web_combined", "web_common"]
    )
    return _with_pattern_name(parsed_df, "log_format", "combined", "common")


def web_error_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse web server error logs in the httpd 2.0 and 2.4 formats."""
    parsed_df = grok.parse_known_format(
        service_lines(spark, data_dir, "web_error"), "httpd_error"
    )
    output_columns = [
        "logged_at",
        "module",
        "level",
        "pid",
        "tid",
        "client_ip",
        "client_port",
        "error_code",
        "message",
    ]
    return _with_pattern_name(parsed_df, "layout", "2.0", "2.4").select(
        *LINE_KEY, "layout", *output_columns, "unparsed"
    )


def balancer_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse HAProxy HTTP logs into route, timing and outcome columns."""
    route_columns = ["client_ip", "accepted_at", "frontend", "backend", "server"]
    timing_columns = [
        "time_request",
        "time_queue",
        "time_connect",
        "time_response",
        "time_total",
    ]
    outcome_columns = ["status", "bytes_read", "termination_state", "verb", "uri"]
    parsed_df = grok.parse_known_format(
        service_lines(spark, data_dir, "balancer"), "haproxy_http"
    )
    return parsed_df.select(
        *LINE_KEY, *route_columns, *timing_columns, *outcome_columns, "unparsed"
    )


def java_trace_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Java logs, merging each entry and its stack trace into one record. A new record starts after 20 MiB."""
    lines_df = service_lines(spark, data_dir, "java").distinct()
    records_df = assemble_multiline(lines_df, r"^\d{4}-\d\d-\d\d ", separator=" ")
    return grok.parse_known_format(
        records_df, "tomcat", column="record_text", skip_blank=False
    ).drop("pattern_no")


def stock_pattern_catalog(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[str, Sequence[str]] = STOCK_FORMATS,
) -> DataFrame:
    """Parse standard product logs into typed fields, using the built-in grok formats listed for each log type."""
    return grok.parse_by_kind(
        service_lines(spark, data_dir, None, "log_kind").distinct(), "log_kind", formats
    )


def product_log_parse(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[str, Sequence[str]] = PRODUCT_FORMATS,
) -> DataFrame:
    """Parse firewall, proxy, load balancer, mail, DNS and other product logs with their built-in grok formats."""
    lines_df = read_table(spark, data_dir, "product_lines").select(
        *LINE_KEY, LINE, "log_kind"
    )
    return grok.parse_by_kind(
        lines_df.distinct(), "log_kind", formats, mixed_as_text=True
    )


def slow_query_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate slow queries by fingerprint: call count, query time, rows examined and distinct users."""
    queries_df = log_formats.parse_slow_log(
        service_lines(spark, data_dir, "slow").distinct()
    )
    return (
        queries_df.dropna(subset=["statement", "query_time"])
        .groupBy(statement_shape("statement").alias("shape"))
        .agg(
            count("*").alias("calls"),
            F.sum("query_time").alias("total_seconds"),
            F.max("query_time").alias("max_seconds"),
            try_sum(zeroifnull("rows_examined")).alias("rows_examined"),
            count_distinct("db_user").alias("user_count"),
        )
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mined template and template ID for each non-blank service log line."""
    mined_df = mine_templates(
        service_lines(spark, data_dir, None, "log_kind").distinct(), ["log_kind"]
    )
    return mined_df.select(
        *LINE_KEY,
        "log_kind",
        xxhash64("log_kind", "template").alias("template_id"),
        "template",
    )
