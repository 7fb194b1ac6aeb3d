"""Reference models of the jobs that read log lines."""

from __future__ import annotations

import re
from datetime import timedelta

from tests.models.basics import (
    EPOCH,
    BOOLEAN_LITERALS,
    ascii_lower,
    parse_decimal,
    floor_time,
    group_by,
    parse_integer,
    is_ignored,
    json_number,
    json_string,
    json_text,
    load_json,
    get_log_rows,
    match,
    parse_timestamp,
    parse_json_objects,
    parse_key_value_pairs,
    select_values,
    parse_rfc3339,
    sanitize_key,
    trim,
)

LINE_KEY = "file_path line_no"
HTTP_TIME_FORMAT = "%d/%b/%Y:%H:%M:%S%f %z"
ACCESS_FIELD_NAMES = (
    "remote_addr remote_user time_local request status bytes_sent body_bytes_sent http_referer http_user_agent "
    "http_x_forwarded_for upstream_addr host request_id request_time"
)


def parse_access_line(text):
    unquoted, quoted = "([^ ]*)", '"([^"]*)"'
    field_patterns = [
        unquoted,
        "-",
        unquoted,
        r"\[([^\]]*)\]",
        quoted,
        *[unquoted] * 3,
        *[quoted] * 3,
        *[unquoted] * 4,
    ]
    if not (matched := match(" ".join(field_patterns), trim(text))):
        return None
    fields = dict(zip(ACCESS_FIELD_NAMES.split(), map(trim, matched.groups())))
    for name, parser in dict(
        status=parse_integer,
        bytes_sent=parse_integer,
        body_bytes_sent=parse_integer,
        request_time=parse_decimal,
    ).items():
        fields[name] = parser("0" if fields[name] == "-" else fields[name])
    return fields | {
        "time_local": parse_timestamp(
            fields["time_local"], HTTP_TIME_FORMAT.replace("%f", "")
        )
    }


def parse_access_requests(tables, distinct=True):
    return [
        row | fields
        for row in get_log_rows(tables, "access", distinct)
        if (fields := parse_access_line(row["line_text"]))
    ]


def job_preview(tables):
    for row_no, row in enumerate(get_log_rows(tables, "access")[:10], 1):
        raw = row["line_text"].encode()[:16384].decode(errors="ignore")
        fields = parse_access_line(raw)
        preview_values = [None] * 5
        if fields:
            preview_values = *select_values(
                fields, "remote_addr time_local request status"
            ), fields["request"].split(" ")
        yield row_no, *select_values(row, LINE_KEY), raw, bool(fields), *preview_values


def parse_request_fields(text):
    """Parse a tab-delimited request line into typed fields without validating the field count."""
    fields = [trim(field) for field in text.split("\t")]
    return [
        parse_integer(field or "0") if index in (2, 7, 10, 11) else field
        for index, field in enumerate(fields)
    ]


def validate_requests(tables):
    for row in get_log_rows(tables, "request"):
        if not is_ignored(row["file_path"]):
            fields = parse_request_fields(row["line_text"])
            yield row, fields if len(fields) == 14 and None not in fields else None


def lenient_delimited_parse(tables):
    for row in get_log_rows(tables, "request", distinct=False):
        fields = parse_request_fields(row["line_text"])
        yield *select_values(row, LINE_KEY), *(
            (fields + [None] * 16)[index] for index in (1, 2, 4, 7, 10, 11, 13, 14, 15)
        ), fields[16:]


def json_cell_flatten(tables):
    for row in get_log_rows(tables, "request", distinct=False):
        if len(fields := parse_request_fields(row["line_text"])) != 14:
            continue
        headers = load_json(fields[5] or "{}")
        if isinstance(headers, dict):
            header_values = {
                key: json_text(value)
                for key, value in headers.items()
                if value is not None
            }
            host = header_values.pop("Host", None)
            length = header_values.pop("Content-Length", None)
            if length is None or parse_integer(length) is not None:
                extra_headers = sorted(
                    f"reqheader_{key.replace('-', '_')}={text}"
                    for key, text in header_values.items()
                )
                yield *select_values(row, LINE_KEY), host, parse_integer(
                    length
                ), extra_headers, False
                continue
        yield *select_values(row, LINE_KEY), None, None, None, True


def request_header_table(tables):
    for row in get_log_rows(tables, "request", distinct=False):
        if (
            len(fields := parse_request_fields(row["line_text"])) == 14
            and None not in fields
        ):
            request_headers, response_headers = (
                value if isinstance(value, dict) else None
                for value in map(load_json, fields[5:9:3])
            )
            if request_headers is not None:
                request_headers = {
                    "Host": json_string(request_headers.get("Host")),
                    "Content_Length": json_number(
                        request_headers.get("Content-Length")
                    ),
                    "X_Try": json_number(request_headers.get("X-Try")),
                    "Keep_Alive": (
                        request_headers["Keep-Alive"]
                        if isinstance(request_headers.get("Keep-Alive"), bool)
                        else None
                    ),
                }
            yield *select_values(row, LINE_KEY), request_headers, response_headers and {
                sanitize_key(k): json_string(v) for k, v in response_headers.items()
            }


def bucket_traffic_periods(tables):
    valid_requests = [
        fields for _, fields in validate_requests(tables) if fields and fields[2] > 0
    ]
    for window_seconds in (300, 86400):
        windows = group_by(
            valid_requests,
            lambda fields: (
                floor_time(
                    EPOCH + timedelta(microseconds=fields[2] // 10), window_seconds
                ),
                fields[6],
            ),
        )
        for key, rows in windows:
            yield window_seconds, *key, len(rows), sum(
                fields[7] >= 400 for fields in rows
            ), sum(fields[10] for fields in rows)


def infer_typed_values(text):
    value_type = (
        "float"
        if parse_decimal(text) is not None
        else "bool" if text in BOOLEAN_LITERALS else "string"
    )
    return value_type, parse_decimal(text), BOOLEAN_LITERALS.get(text)


def key_discovery(tables):
    inputs = {
        "lines": [
            (f"{row['file_path']}:{row['line_no']}", row["line_text"])
            for row in get_log_rows(tables, "logfmt")
        ],
        "options": [
            (str(row["task_id"]), row["options_kv"]) for row in tables["transfer_tasks"]
        ],
    }
    for name, texts in inputs.items():
        entries = [
            (record_id, *pair)
            for record_id, text in texts
            for pair in (parse_key_value_pairs(text or "") or {}).items()
        ]
        for key, key_entries in group_by(entries, lambda entry: entry[1]):
            is_float_or_bool = {
                infer_typed_values(text)[0] for _, _, text in key_entries
            } in ({"float"}, {"bool"})
            for record_id, _, text in key_entries:
                yield name, record_id, key, *(
                    (*infer_typed_values(text), None)
                    if is_float_or_bool
                    else ("string", None, None, text)
                )


def rejected_line_replay(tables):
    for row in get_log_rows(tables, "access"):
        text = trim(row["line_text"])
        outcome = "loaded"
        retry_upstream = None
        fields = parse_access_line(text)
        if not fields and (
            matched := match('(.*" [^,"]*), ([^ ]*)((?: [^ ]*){3})', text)
        ):
            fields = parse_access_line(matched[1] + matched[3])
            outcome = "recovered"
            retry_upstream = matched[2]
        if fields:
            output_values = select_values(
                fields, "remote_addr time_local status upstream_addr"
            )
            yield *select_values(
                row, LINE_KEY
            ), outcome, *output_values, retry_upstream, fields["request_id"], None
        else:
            yield *select_values(row, LINE_KEY), "rejected", *[None] * 6, text


def logfmt_parse(tables):
    for row in get_log_rows(tables, "logfmt"):
        for key, text in (parse_key_value_pairs(row["line_text"]) or {}).items():
            yield *select_values(row, LINE_KEY), key, text, *infer_typed_values(text)


def parse_container_tags(path):
    parts = path.rsplit("/", 1)[-1].removesuffix(".log").split("_", 2)
    return (
        (*parts[:2], *parts[2].rpartition("-")[::2]) if len(parts) == 3 else [None] * 4
    )


def container_event_parse(tables):
    for row in get_log_rows(tables, "container"):
        events = parse_json_objects(row["line_text"])
        tags = parse_container_tags(row["file_path"])
        if events is None:
            yield *select_values(row, LINE_KEY), 0, None, None, None, row[
                "line_text"
            ], *tags
        for event_no, event in enumerate(events or ()):
            stream = json_string(event.get("stream"))
            log = json_string(event.get("log"))
            yield *select_values(row, LINE_KEY), event_no, parse_rfc3339(
                event.get("time")
            ), stream, log and log.rstrip("\r\n"), None, *tags


def _get_trimmed_lines(tables, log_kind):
    return [
        (select_values(row, LINE_KEY), trim(row["line_text"]))
        for row in get_log_rows(tables, log_kind, distinct=False)
    ]


def named_group_parse(tables):
    for key, text in _get_trimmed_lines(tables, "database"):
        if matched := match(
            r"(\S+ \S+) UTC \[([^\]]*)\] ([^@ ]*)@(\S*) ([A-Z]+):(.*)", text
        ):
            time, pid, *string_fields = map(trim, matched.groups())
            yield *key, parse_timestamp(time, "%Y-%m-%d %H:%M:%S"), (
                0 if pid == "-" else parse_integer(pid)
            ), *string_fields, "main", None, text
        else:
            yield *key, *[None] * 7, text, text


def cache_log_parse(tables):
    roles = {"x": "sentinel", "c": "RDB/AOF writing child", "s": "slave", "m": "master"}
    levels = {".": "debug", "-": "verbose", "*": "notice", "#": "warning"}
    for key, text in _get_trimmed_lines(tables, "cache"):
        if matched := match(
            r"(?:\[(\d+)\]|(\d+):(\S+)) (\S+ \S+ \S+) (\S+) (.+)", text
        ):
            legacy_pid, pid, role, timestamp, level_symbol, message = matched.groups()
            role = role and roles.get(ascii_lower(role), "unknown")
            yield *key, legacy_pid or pid, role, timestamp, levels.get(
                level_symbol, "unknown"
            ), message
        else:
            yield *key, *[None] * 5


def colon_log_parse(tables):
    for key, text in _get_trimmed_lines(tables, "colon"):
        if matched := match(
            r"\[([^\]]*)\]([^:]*):([^:]*):([^:]*):([^:]*):\[([^\]]*)\](.*)", text
        ):
            *header_fields, location, remainder = matched.groups()
            source = location.split(":", 1) if ":" in location else ["unknown"] * 2
            yield *key, *header_fields, *source, trim(
                remainder.partition(":")[2]
            ) or "unknown"
        else:
            yield *key, *[None] * 8


def custom_pattern_parse(tables):
    octet = r"(?:25[0-5]|2[0-4]\d|[01]?\d\d?)"
    number = r"([+-]?(?:\d+(?:\.\d+)?|\.\d+))"
    date_pattern = r"(?:3[01]|[12]\d|0?[1-9])/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(?:\d\d){1,2}"
    prefix_pattern = rf"\[({date_pattern}:(?:2[0-3]|[01]?\d):[0-5]\d:(?:60|[0-5]?\d)(?:[.,:]\d+)? [+-]?\d+)\] (\w+) "
    decision_pattern = rf'{prefix_pattern}({octet}(?:\.{octet}){{3}}) ("(?:[^"\\]|\\.)*") {number} {number}µs \w'

    def clean_capture(capture):
        return trim(capture.strip('"')) if capture else None

    for key, text in _get_trimmed_lines(tables, "gate"):
        if matched := re.search(decision_pattern, text, re.ASCII):
            time, action, client, rule, size, wait_micros = matched.groups()
            metrics = parse_integer(size), parse_decimal(wait_micros)
            yield *key, 1, parse_timestamp(
                time, HTTP_TIME_FORMAT
            ), action, client, clean_capture(rule), *metrics, None, None
        elif matched := re.search(prefix_pattern + "(.*)", text, re.ASCII):
            yield *key, 2, parse_timestamp(matched[1], HTTP_TIME_FORMAT), matched[2], *[
                None
            ] * 4, clean_capture(matched[3]), None
        else:
            yield *key, *[None] * 8, text


def web_log_parse(tables):
    common_pattern = r'(\S+) (\S+) (\S+) \[([^\]]*)\] "(.*?)" (\d+) (\d+|-)(?!\S)'
    quoted = r' "((?:[^"\\]|\\.)*)"'
    for key, text in _get_trimmed_lines(tables, "web"):
        if matched := match(common_pattern + quoted * 2 + ".*", text) or match(
            common_pattern + ".*", text
        ):
            client, ident, auth, time, request, status, size, *combined_fields = (
                matched.groups()
            )
            request_match = match(
                r"(\w+) (\S+)(?: HTTP/([+-]?(?:\d*\.)?\d+))?", request
            )
            request_fields = (
                (request_match[1], request_match[2], parse_decimal(request_match[3]))
                if request_match
                else [None] * 3
            )
            prefix_fields = client, ident, auth, parse_timestamp(time, HTTP_TIME_FORMAT)
            log_format = "combined" if combined_fields else "common"
            yield *key, log_format, *prefix_fields, *request_fields, status, parse_integer(
                size
            ), *(
                combined_fields or [None] * 2
            ), None
        else:
            yield *key, *[None] * 12, text


def web_error_log_parse(tables):
    time_pattern = (
        r"\[([A-Za-z]{3} [A-Za-z]{3} [ \d]?\d \d\d:\d\d:\d\d(?:[.,]\d+)? \d{4})\]"
    )
    for key, text in _get_trimmed_lines(tables, "web_error"):
        if matched := match(
            time_pattern + r" \[(\w+)\](?: \[client ([^\]]*)\])?( .*)?", text
        ):
            log_format = "2.0"
            fields = (None, matched[2], None, None, matched[3] or None, None, None)
        elif matched := match(
            time_pattern
            + r" \[(\w*):(\w+)\] \[pid (\d+):tid (\d+)\](?: \[client ([^\]]*):(\d+)\])? (\w+):( .*)?",
            text,
        ):
            _, module, level, pid, tid, client, port, error_code, _ = matched.groups()
            log_format = "2.4"
            fields = (
                module or None,
                level,
                parse_integer(pid),
                parse_integer(tid),
                client or None,
                parse_integer(port),
                error_code,
            )
        else:
            yield *key, *[None] * 10, text
            continue
        yield *key, log_format, parse_timestamp(
            matched[1], "%a %b %e %H:%M:%S%f %Y"
        ), *fields, trim(matched.groups()[-1]) or None, None


def balancer_log_parse(tables):
    integer = r"([+-]?\d+)"
    pattern = (
        rf"(\S+):\d+ \[([^\]]*)\] (\S+) ([^\s/]+)/(\S+) {integer}/{integer}/{integer}/{integer}/{integer} {integer} {integer} \S+ \S+ (\S+) "
        r'(?:[+-]?\d+/){4}[+-]?\d+ [+-]?\d+/[+-]?\d+ (?:\{[^}]*\} ){0,2}"(.*)"'
    )
    for key, text in _get_trimmed_lines(tables, "balancer"):
        if matched := match(pattern, text.partition("]: ")[2]):
            client, time, frontend, backend, server, *numeric_fields, state, request = (
                matched.groups()
            )
            request_match = match(r"(\S+) (\S+) HTTP/\S+", request)
            routing_fields = (
                client,
                parse_timestamp(time, "%d/%b/%Y:%H:%M:%S%f"),
                frontend,
                backend,
                server,
            )
            yield *key, *routing_fields, *map(parse_integer, numeric_fields), state, *(
                request_match.groups() if request_match else [None] * 2
            ), None
        else:
            yield *key, *[None] * 15, text


def records(tables, log_kind, is_record_start, blank=True):
    """Group log lines into multiline records and yield ``(file_path, record_no, rows)``.

    ``is_record_start(text, current_record)`` returns whether a line starts a new record.
    """
    for path, rows in group_by(
        get_log_rows(tables, log_kind, blank=blank), lambda row: row["file_path"]
    ):
        file_records = []
        for row in rows:
            if not file_records or is_record_start(row["line_text"], file_records[-1]):
                file_records.append([])
            file_records[-1].append(row)
        yield from (
            (path, record_no, record)
            for record_no, record in enumerate(file_records, 1)
        )


def join_record_lines(record, separator="\n"):
    return separator.join(row["line_text"] for row in record)


def java_trace_parse(tables):
    for path, record_no, record in records(
        tables, "java", lambda text, _: match(r"\d{4}-\d\d-\d\d .*", text)
    ):
        text = trim(join_record_lines(record, " "))
        if matched := match(
            r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:[.,]\d+)? [+-]\d{4}) \| (\S+) \| (\S+) - (.*)",
            text,
        ):
            yield path, record_no, len(record), parse_timestamp(
                matched[1], "%Y-%m-%d %H:%M:%S%f %z"
            ), *matched.groups()[1:], None
        else:
            yield path, record_no, len(record), None, None, None, None, text


APP_TIME_PATTERN = r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d(?:\.\d{6})?"


def assemble_app_records(tables):
    record_bytes = 0

    def is_record_start(text, record):
        nonlocal record_bytes
        record_bytes = len(record[-1]["line_text"].encode()) + (
            record_bytes + 1 if len(record) > 1 else 0
        )
        return record_bytes > 20 * 2**20 or match(APP_TIME_PATTERN + r" \[.*", text)

    return records(tables, "app", is_record_start)


def parse_app_records(tables):
    bracketed = r"\[([^\]\n]*)\]"
    for path, record_no, record in assemble_app_records(tables):
        text = join_record_lines(record)
        if matched := match(
            rf"({APP_TIME_PATTERN}) (?:{bracketed})?{bracketed} (?:{bracketed} )?(\S*:\d+:)(\s.*|)",
            text,
        ):
            yield path, record_no, parse_timestamp(
                matched[1], "%Y/%m/%d %H:%M:%S%f"
            ), *matched.groups()[1:5], trim(matched[6]), None
        else:
            yield path, record_no, *[None] * 6, text


def app_log_to_index(tables):
    for (
        path,
        record_no,
        time,
        request_id,
        level,
        _,
        _,
        message,
        unparsed,
    ) in parse_app_records(tables):
        yield path, record_no, "applog-2024.03.05", 1709582400000, time, request_id, level, message, unparsed


def request_trace_join(tables):
    records_by_request_id = dict(
        group_by(parse_app_records(tables), lambda record: record[3])
    )
    for row in parse_access_requests(tables):
        if 500 <= (row["status"] or 0) <= 599:
            matched_records = (
                []
                if row["request_id"] in ("", "-")
                else records_by_request_id.get(row["request_id"], [])
            )
            latest = max(
                matched_records,
                key=lambda record: (
                    record[2] is not None,
                    record[2] or EPOCH,
                    record[:2],
                ),
                default=[None] * 8,
            )
            error_count = sum(
                record[4] in ("ERROR", "PANIC", "FATAL") for record in matched_records
            )
            yield *select_values(row, LINE_KEY + " request_id status"), len(
                matched_records
            ), error_count, latest[6], latest[7]


def parse_slow_query_blocks(tables):
    def is_record_start(text, record):
        return text.startswith("#") and not record[-1]["line_text"].startswith("#")

    blocks = [
        (path, record)
        for path, _, record in records(tables, "slow", is_record_start)
        if join_record_lines(record).startswith("#")
    ]
    for path, file_blocks in group_by(blocks, lambda block: block[0]):
        for block_no, (_, record) in enumerate(file_blocks, 1):
            user_and_host, database, metrics, time, statement_lines = (
                [None] * 2,
                None,
                {},
                None,
                [],
            )
            for text in join_record_lines(record).split("\n"):
                if text.startswith("# User@Host:"):
                    matched = match(
                        r"# User@Host: ([^\[]*)\[[^\]]*\] @ ([^\s\[]*) ?\[[^\]]*\].*",
                        text,
                    )
                    user_and_host = [
                        matched and matched[index] or None for index in (1, 2)
                    ]
                elif match(r"#\s*Query_time:.*", text):
                    parts = re.split(
                        "(Query_time|Lock_time|Rows_sent|Rows_examined):", text
                    )
                    metrics = {
                        name: match(r"\s*(\S*).*", value)[1]
                        for name, value in zip(parts[1::2], parts[2::2])
                    }
                elif matched := match(r"use ([^\s;]+);", text):
                    database = matched[1]
                elif matched := match("SET timestamp=([^;]*);", text):
                    seconds = parse_integer(matched[1])
                    time = (
                        EPOCH + timedelta(seconds=seconds)
                        if seconds is not None and 0 <= seconds < 2.5e11
                        else None
                    )
                elif not text.startswith("#"):
                    statement_lines.append(text)
            durations = [
                parse_decimal(metrics.get(name)) for name in ("Query_time", "Lock_time")
            ]
            row_counts = [
                parse_integer(metrics.get(name))
                for name in ("Rows_sent", "Rows_examined")
            ]
            yield path, block_no, *user_and_host, database, *durations, *row_counts, time, trim(
                "\n".join(statement_lines)
            ) or None


def slow_query_digest(tables):
    def fingerprint_query(block):
        text = re.sub("'(?:[^']|'')*'", "?", block[10])
        text = re.sub(r"\b\d+(\.\d+)?\b", "?", text, flags=re.ASCII)
        return ascii_lower(re.sub(r"\s+", " ", text, flags=re.ASCII))

    for fingerprint, blocks in group_by(
        (
            block
            for block in parse_slow_query_blocks(tables)
            if block[10] and block[5] is not None
        ),
        fingerprint_query,
    ):
        query_times = [block[5] for block in blocks]
        users = {block[2] for block in blocks} - {None}
        yield fingerprint, len(blocks), sum(query_times), max(query_times), sum(
            block[8] or 0 for block in blocks
        ), len(users)


def parse_syslog_records(tables):
    def is_record_start(text, record):
        first_token, separator, _ = text.partition(" ")
        return len(record) > 100 or (
            separator
            and (
                parse_integer(first_token) is not None or match(r"<\d+>.*", first_token)
            )
        )

    prefix_pattern = r"(?:[+-]?\d+ )?<(\d+)>"
    message_pattern = r"(?:[ \n](.*))?"
    structured_data_pattern = r'(-|(?:\[(?:"(?:[^"\\]|\\.)*"|\\.|[^\]\\])*+\])+)'
    for path, record_no, record in records(
        tables, "syslog", is_record_start, blank=False
    ):
        text, valid_time = join_record_lines(record), False
        if matched := match(
            rf"{prefix_pattern}1 (\S+) (\S+) (\S+) (\S+) (\S+) {structured_data_pattern}{message_pattern}",
            text,
        ):
            time = parse_timestamp(matched[2], "%Y-%m-%d[Tt]%H:%M:%S%f%X")
            rfc = 5424
            valid_time = time or matched[2] == "-"
            fields = [
                None if field == "-" else field for field in matched.groups()[2:7]
            ]
        elif matched := match(
            rf"{prefix_pattern}(\w{{3}} [ \d]?\d \S{{8}}) (\S+) ([^\s\[:]+)(?:\[([^\]\n]*)\])?:{message_pattern}",
            text,
        ):
            time = parse_timestamp(matched[2], "%b %e %H:%M:%S")
            rfc = 3164
            valid_time = time
            fields = [matched[3], matched[4], matched[5] or None, None, None]
        if valid_time and (priority := int(matched[1])) <= 191:
            yield path, record_no, rfc, priority, *divmod(
                priority, 8
            ), time, *fields, matched.groups()[-1] or None, None
        else:
            yield path, record_no, *[None] * 11, text


def custom_parser_job(tables):
    for row in get_log_rows(tables):
        if row["line_text"].startswith("#"):
            yield *select_values(row, LINE_KEY), 0, None, row["line_text"]
        else:
            fields = [
                field
                for field in row["line_text"].split("\t")
                if match(".*[A-Za-z].*", field)
            ]
            yield from (
                (*select_values(row, LINE_KEY), field_no, trim(field)[:50], None)
                for field_no, field in enumerate(fields, 1)
            )


def delivery_with_dead_letters(tables):
    for row in get_log_rows(tables, "access", blank=True):
        size_bytes = len(row["line_text"].encode())
        yield *select_values(row, LINE_KEY), (
            "dead_letter" if size_bytes > 1024 else "delivered"
        ), 1, size_bytes


def http_batch_export(tables):
    for row in get_log_rows(tables, "container"):
        yield "raw", None, None, row["line_text"]
        yield from (
            (protocol, *select_values(row, "host_name line_no line_text"))
            for protocol in ("json", "body_json", "csv")
        )
