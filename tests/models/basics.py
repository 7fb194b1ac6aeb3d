"""Scalar parsing, JSON and row access helpers for the reference models."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

WHITESPACE_CHARS = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MARCH_START = datetime(2024, 3, 1, tzinfo=timezone.utc)
BOOLEAN_LITERALS = dict.fromkeys("t T true True TRUE".split(), True) | dict.fromkeys(
    "f F false False FALSE".split(), False
)
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()

_TIME_PARTS = {
    "Y": r"(?P<Y>\d{4})",
    "y": r"(?P<y>\d\d)",
    "m": r"(?P<m>\d\d)",
    "b": r"(?P<b>[A-Za-z]{3})",
    "d": r"(?P<d>\d\d)",
    "e": r" ?(?P<d>\d\d?)",
    "a": r"(?i:mon|tue|wed|thu|fri|sat|sun)",
    "H": r"(?P<H>\d\d)",
    "M": r"(?P<M>\d\d)",
    "S": r"(?P<S>\d\d)",
    "f": r"(?:[.,](?P<f>\d+))?",
    "h": r"(?P<z>[+-]\d\d)",
    "z": r"(?P<z>[+-]\d\d[0-5]\d)",
    "Z": r"(?:(?P<z>[+-]\d\d[0-5]\d)|GMT|UTC)",
    "X": r"(?:(?P<z>[+-]\d\d:[0-5]\d)|[Zz])",
}


def trim(text):
    return text and text.strip(WHITESPACE_CHARS)


def match(pattern, text):
    return None if text is None else re.fullmatch(pattern, text, re.ASCII | re.DOTALL)


def parse_integer(text):
    return (
        int(text)
        if match(r"[+-]?\d+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_decimal(text):
    return (
        float(text)
        if match(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
        and math.isfinite(float(text))
        else None
    )


def ascii_lower(text):
    return text.encode().lower().decode()


def parse_timestamp(text, *formats):
    """Parse ``text`` as a UTC timestamp using the first matching strftime-like format in ``formats``."""
    for fmt in formats:
        if matched := match(
            re.sub("%(.)", lambda directive: _TIME_PARTS[directive[1]], fmt), text
        ):
            parts = defaultdict(str, matched.groupdict(""))
            year = (
                int(parts["y"]) + (1900 if parts["y"] >= "69" else 2000)
                if parts["y"]
                else int(parts["Y"] or 2024)
            )
            zone = parts["z"].replace(":", "").ljust(5, "0")
            offset = timedelta(hours=int(zone[1:3]), minutes=int(zone[3:])) * (
                -1 if zone[0] == "-" else 1
            )
            try:
                month = (
                    int(parts["m"])
                    if parts["m"]
                    else MONTHS.index(parts["b"].lower()) + 1
                )
                day_and_time = [int(parts[name] or 0) for name in "dHMS"]
                local_time = datetime(
                    year,
                    month,
                    *day_and_time,
                    int(parts["f"][:6].ljust(6, "0")),
                    timezone.utc,
                )
            except ValueError:
                return None
            return local_time - offset if abs(offset) <= timedelta(hours=18) else None
    return None


def parse_rfc3339(text):
    return (
        parse_timestamp(text, "%Y-%m-%d[Tt]%H:%M:%S%f%X") if type(text) is str else None
    )


def parse_epoch_digits(text):
    return (
        EPOCH + timedelta(microseconds=int(text[:16].ljust(16, "0")))
        if match(r"\d+", text)
        else None
    )


def floor_time(time, seconds):
    return time - (time - EPOCH) % timedelta(seconds=seconds)


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def select_values(row, columns):
    return tuple(row[name] for name in columns.split())


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups.items()


def deduplicate_rows(rows, key_columns):
    """Deduplicate and sort rows by the space-separated ``key_columns``, keeping the last row for each key."""
    return [
        row
        for _, row in sorted(
            {select_values(row, key_columns): row for row in rows}.items()
        )
    ]


def get_log_rows(tables, log_kind=None, distinct=True, blank=False):
    if log_kind == "access":
        rows = tables["access_lines"]
    else:
        rows = [
            row
            for row in tables["service_lines"]
            if log_kind in (None, row["log_kind"])
        ]
    rows = deduplicate_rows(rows, "file_path line_no") if distinct else rows
    return [row for row in rows if blank or trim(row["line_text"])]


def is_ignored(path):
    name = path.rsplit("/", 1)[-1]
    return name.startswith(".") or name.endswith(
        tuple(".pid .swap .go .conf .tar.gz .tar .zip .a .o .so".split())
    )


class JsonNumber(str):
    """A JSON number stored as its original source text."""


INVALID_JSON = object()


def load_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (ValueError, TypeError):
        return INVALID_JSON


def to_compact_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{to_compact_json(key)}:{to_compact_json(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(to_compact_json, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def json_text(value):
    return value if value is None or type(value) is str else to_compact_json(value)


def json_string(value):
    return value if type(value) is str else None


def json_number(value, parser=parse_integer):
    return parser(value) if isinstance(value, JsonNumber) else None


def parse_json_objects(text):
    """Parse a message into a list of events. Return ``None`` unless it is a JSON object or an array of objects."""
    value = load_json(text)
    items = value if isinstance(value, list) else [value]
    return items if all(isinstance(item, dict) for item in items) else None


def iter_events(tables):
    """Yield ``(message key + event number, message row, event)`` for every event."""
    for row in deduplicate_rows(
        tables["topic_messages"], "topic partition_no msg_offset"
    ):
        for event_no, event in enumerate(parse_json_objects(row["msg_text"]) or ()):
            yield (
                *select_values(row, "topic partition_no msg_offset"),
                event_no,
            ), row, event


def tokenize_json(text):
    return re.findall(r'"(?:[^"\\]++|\\.)*+"|[^\s"]', text)


def split_event_texts(text):
    """Return the minified source text of each event in a message that :func:`parse_json_objects` accepts."""
    tokens, events, depth = tokenize_json(text), [], 0
    for token in tokens[1:-1] if tokens[0] == "[" else tokens:
        events += [[]] if token == "{" and not depth else []
        events[-1] += [token] if depth or token != "," else []
        depth += (token in ("{", "[")) - (token in ("}", "]"))
    return ["".join(event_tokens) for event_tokens in events]


def sanitize_key(key):
    name = re.sub("[^A-Za-z0-9]", "_", trim(key)).lstrip("_")
    return name if name[:1].isalpha() else f"K{name}"


def sanitize_event_keys(event_json):
    tokens, array_depth = tokenize_json(event_json), 0
    for index, token in enumerate(tokens):
        array_depth += (token == "[") - (token == "]")
        if token == ":" and not array_depth:
            tokens[index - 1] = f'"{sanitize_key(json.loads(tokens[index - 1]))}"'
    return "".join(tokens)


def parse_key_value_pairs(text):
    """Parse key-value text into a dict. Return ``None`` if any pair is malformed."""
    unquoted_char = f'[^{WHITESPACE_CHARS}="]'
    pair_pattern = re.compile(
        rf'({unquoted_char}+)(?:=("(?:[^"\\]|\\.)*"|{unquoted_char}*))?(?:[ \t]+|\Z)'
    )
    pairs = {}
    for line in re.split(r"\r?\n", text):
        remaining = line.lstrip(" \t")
        while remaining:
            if not (matched := pair_pattern.match(remaining)):
                return None
            key = matched[1]
            value = matched[2] or ""
            remaining = remaining[matched.end() :]
            try:
                value = (
                    json.loads(value, strict=False) if value.startswith('"') else value
                )
            except ValueError:
                return None
            if value:
                pairs[key] = value
    return pairs
