"""DuckDB SQL fragments shared by the jobs' reference queries. Tests compare each job's output with its query."""

_WHITESPACE = r"[\s\x0b\x85\pZ]"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def parse_integer(text: str) -> str:
    return (
        rf"if(regexp_full_match({text}, '[+-]?\d+'), try_cast({text} as bigint), null)"
    )


def parse_decimal(text: str) -> str:
    is_numeric = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"if({is_numeric} and isfinite(try_cast({text} as double)), try_cast({text} as double), null)"


def period_start(timestamp: str, seconds: int) -> str:
    period_us = seconds * 1_000_000
    return f"make_timestamptz(epoch_us({timestamp}) - (epoch_us({timestamp}) % {period_us} + {period_us}) % {period_us})"


def _numeric_field(field: str) -> str:
    return f"regexp_replace({trim('m.' + field)}, '^-$', '0')"


# CTEs that parse every non-blank access log line. Extracted fields are null unless "parsed" is true.
ACCESS_REQUESTS = rf"""
    trimmed as (select *, {trim("line_text")} as text from access_lines),
    matched as (
        select *, regexp_extract(
            text,
            '^([^ ]*) (-) [^ ]* \[([^\]]*)\] "([^"]*)" ([^ ]*) ([^ ]*) ([^ ]*) "[^"]*" "([^"]*)" "[^"]*" '
            || '[^ ]* ([^ ]*) ([^ ]*) ([^ ]*)$',
            ['addr', 'dash', 'time', 'request', 'status', 'sent', 'body', 'agent', 'host', 'id', 'seconds']
        ) as m
        from trimmed where text <> ''
    ),
    requests as (
        select host_name, file_path, line_no, line_text, read_at, text, m.dash = '-' as parsed,
            if(parsed, {trim("m.addr")}, null) as remote_addr,
            if(regexp_full_match({trim("m.time")}, '\d\d/\w{{3}}/\d{{4}}(:\d\d){{3}} [+-](0\d|1[0-7])[0-5]\d'),
               try_strptime({trim("m.time")}, '%d/%b/%Y:%H:%M:%S %z'), null) as time_local,
            make_timestamp(epoch_us(time_local))::date as day,
            if(parsed, {trim("m.request")}, null) as request,
            {parse_integer(_numeric_field("status"))} as status,
            {parse_integer(_numeric_field("sent"))} as bytes_sent,
            {parse_integer(_numeric_field("body"))} as body_bytes_sent,
            if(parsed, {trim("m.agent")}, null) as agent,
            {parse_decimal(_numeric_field("seconds"))} as request_time
        from matched
    )"""


def join_ip_ranges(source: str) -> str:
    """Return CTEs that left-join each row of ``source`` to the IP range containing its ``remote_addr``."""
    return rf"""
    numbered as (
        select *, try_cast(string_split(remote_addr, '.') as bigint[]) as octets,
            if(regexp_full_match(remote_addr, '\d{{1,3}}(\.\d{{1,3}}){{3}}') and list_max(octets) < 256,
               ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4], null) as address
        from {source}
    ),
    located as (select * from numbered asof left join ip_ranges on address <= ip_end)"""
