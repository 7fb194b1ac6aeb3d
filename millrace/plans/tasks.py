"""Jobs that clean, cast and reshape the loosely typed rows of the transfer task table.

Jobs that take ``errors`` report their error count through that ``Observation`` or observation name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession

from millrace.functions.times import COMMON_FORMATS, TimestampParser
from millrace.operators import expand, fields, fitting, values
from millrace.operators.errors import (
    ERRORS,
    observe_error_counts,
    has_stage_error,
    list_errors,
    track_errors,
)
from millrace.operators.lookups import lookup_replace
from millrace.operators.user_code import apply_function
from millrace.plans.output import Output
from millrace.sources.tables import read_table


def _read_tasks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "transfer_tasks").select("task_id", *columns)


def record_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move ``mail`` to the top level and ``service`` to ``requester.tier``, and fill in a default ``desk``."""
    output_fields = [
        "mail",
        "requester.login",
        "requester.tier",
        "requester.contact.desk",
    ]
    return (
        _read_tasks(spark, data_dir, "service", "requester")
        .transform(fields.rename, "requester.contact.mail", "mail")
        .transform(fields.rename, "service", "requester.tier")
        .transform(fields.drop_fields, ["requester.login", "requester.fax"])
        .transform(fields.select_fields, output_fields, carry=["task_id"])
        .transform(fields.label, "requester.contact.desk", "unassigned")
    )


def record_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return done or failed tasks that have a login or account ID, excluding test tasks."""
    return (
        _read_tasks(spark, data_dir, "account_id", "task_state", "title", "requester")
        .transform(
            fields.filter_records, ["requester.login", "account_id"], mode="keep"
        )
        .transform(
            fields.filter_records, ["title", "requester.contact.mail"], "test[./]"
        )
        .transform(fields.filter_records, ["task_state"], "^(done|failed)", mode="keep")
        .select("task_id", "task_state", "title", "requester.contact.mail")
    )


def text_field_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim titles, derive their uppercase, lowercase, substring and split forms, and uppercase the login."""
    return (
        _read_tasks(spark, data_dir, "title", "requester")
        .transform(values.trim, "title", " #*", new="trimmed")
        .transform(values.change_case, "trimmed", "upper", new="upper_title")
        .transform(values.change_case, "trimmed", "lower", new="lower_title")
        .transform(values.substring, "trimmed", 2, 10, new="slice")
        .transform(values.split, "trimmed", "/", new="parts")
        .transform(values.change_case, "requester.login", "upper", new="login_upper")
        .drop("title", "requester")
    )


def url_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-encode titles for use in a query string, and decode target URLs."""
    return (
        track_errors(_read_tasks(spark, data_dir, "title", "target_url"))
        .transform(values.url_convert, "title", "encode", new="encoded")
        .transform(values.url_convert, "target_url", "decode", new="decoded")
        .select(
            "task_id",
            "encoded",
            "decoded",
            has_stage_error("url_convert").alias("failed"),
        )
    )


def url_params(
    spark: SparkSession, data_dir: str, errors: Observation | str = "malformed_urls"
) -> DataFrame:
    """Explode each target URL into separate rows for its host, path and query parameters."""
    expanded = expand.url_params(
        track_errors(_read_tasks(spark, data_dir, "target_url")), "target_url"
    )

    def build_struct(kind: str, name: str, value: str) -> str:
        return f"struct('{kind}' as part, {name} as param_name, {value} as param_value)"

    host_and_path = ", ".join(
        build_struct(kind, "''", f"target_url_{kind}") for kind in ("host", "path")
    )
    params = f"transform(map_entries(target_url_params), param -> {build_struct('param', 'param.key', 'param.value')})"
    url_parts = observe_error_counts(expanded, errors).selectExpr(
        "task_id", f"inline(concat(array({host_and_path}), {params}))"
    )
    return url_parts.filter("param_value is not null")


def key_value_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each task's key-value options into typed columns."""
    tasks = track_errors(_read_tasks(spark, data_dir, "options_kv"))
    options = expand.expand_key_values(
        tasks, "options_kv", "mode string, tries double, verify boolean, note string"
    )
    return options.select(
        "task_id",
        "mode",
        "tries",
        "verify",
        "note",
        has_stage_error("expand_key_values").alias("failed"),
    )


def json_and_array_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each task's JSON parameters into typed columns, and expand its first four chunk sizes into columns."""
    return (
        track_errors(_read_tasks(spark, data_dir, "params_json", "chunk_sizes"))
        .transform(
            expand.expand_json,
            "params_json",
            "priority bigint, target struct<copies:bigint, zone:string>",
        )
        .transform(expand.expand_array, "chunk_sizes", 4)
        .select(
            "task_id",
            "params_json.priority",
            "params_json.target.*",
            has_stage_error("expand_json").alias("bad_json"),
            *(f"chunk_sizes{index}" for index in range(4)),
            "chunk_sizes",
        )
    )


def xml_field_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each task's XML manifest into typed columns."""
    schema = "manifest struct<_version:double, name:string, size:double, dest:struct<zone:string>>"
    tasks = track_errors(_read_tasks(spark, data_dir, "manifest_xml"))
    flattened = expand.expand_xml(
        tasks, "manifest_xml", schema, flatten=True, root_name="root_name"
    )
    return flattened.select(
        "task_id",
        "root_name",
        "version",
        "name",
        "size",
        "zone",
        has_stage_error("expand_xml").alias("bad_xml"),
    )


def xml_leaf_discovery(
    spark: SparkSession, data_dir: str, errors: Observation | str = "malformed_xml"
) -> DataFrame:
    """Return the path and typed value of every leaf in each task's XML manifest, without requiring a schema."""
    manifests = _read_tasks(spark, data_dir, "manifest_xml")
    return expand.explode_xml_leaves(
        manifests, "manifest_xml", ["task_id"], errors=errors
    )


def type_convert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast text fields to their declared types, writing each failure and its input to the ``errors`` table."""
    target_types = {
        "size": "bigint",
        "price": "double",
        "urgent": "boolean",
        "ports": "array<bigint>",
        "chunks_json": "string",
    }
    raw_tasks = _read_tasks(
        spark,
        data_dir,
        "size_text",
        "price_text",
        "urgent_text",
        "params_json",
        "chunk_sizes",
    )
    converted = (
        track_errors(
            raw_tasks.toDF(
                "task_id", "size", "price", "urgent", "params", "chunks_json"
            )
        )
        .transform(expand.expand_json, "params", "ports variant")
        .transform(fields.rename, "params.ports", "ports")
        .transform(values.convert, target_types, defaults={"size": -1})
    )
    job_output = Output.at(spark, output)
    saved = job_output.save(
        converted.select("task_id", *target_types, ERRORS), "converted"
    )
    job_output.save(list_errors(saved, "task_id"), "errors")
    return saved.drop(ERRORS)


def time_normalize(
    spark: SparkSession, data_dir: str, errors: Observation | str = "unreadable_times"
) -> DataFrame:
    """Parse mixed-format due times into timestamps, and also format them as UTC+8 strings."""
    parser = TimestampParser((*COMMON_FORMATS, "twelve_hour"), year=2024)
    return (
        track_errors(_read_tasks(spark, data_dir, "due_text"))
        .transform(values.normalize_time, "due_text", times=parser, new="due_at")
        .transform(observe_error_counts, errors)
        .transform(
            values.normalize_time,
            "due_at",
            offset_hours=8,
            out_format="yyyy/MM/dd HH:mm:ss",
            new="shifted_text",
        )
        .drop("due_text")
    )


def oversized_record_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks with their logs, splitting logs of 2 MiB or more into numbered chunks."""
    chunks = fitting.split_oversized(
        _read_tasks(spark, data_dir, "title", "task_log"), "task_id", ["task_log"]
    )
    return chunks.selectExpr(
        "task_id", "piece_no", "title", "piece_tag", "task_log as piece_text"
    )


def quota_key(login: str, size: str) -> str:
    """Build a key from the reversed login and the size rounded up to KiB. An example user-defined function."""
    if not re.fullmatch("[0-9]{1,18}", size):
        raise ValueError("bad size")
    return f"{login[::-1]}:{(int(size) + 1023) // 1024}"


def user_function_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`quota_key` to each task and return its result or error."""
    tasks = _read_tasks(spark, data_dir, "requester", "size_text")
    return apply_function(
        tasks, quota_key, ["requester.login", "size_text"], "result"
    ).drop("requester", "size_text")


def coded_field_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up nation names by code, and convert numeric client IPs to dotted-decimal notation."""
    nations = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    return (
        _read_tasks(spark, data_dir, "nation_code", "client_ip_num")
        .transform(lookup_replace, "nation_code", nations, new="nation_name")
        .transform(values.number_to_ip, "client_ip_num", new="client_ip")
        .selectExpr(
            "task_id",
            "nation_name",
            "coalesce(nation_name, nation_code) as nation_or_code",
            "client_ip",
        )
    )


def spread_equal_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each task update a nanosecond timestamp that is unique within its service."""
    tasks = _read_tasks(spark, data_dir, "service", "updated_at")
    return fitting.spread_timestamps(tasks, ["service"], "updated_at", "task_id")
