"""Reference implementations of the jobs that read transfer tasks, topic messages, payloads and SNMP walks."""

from __future__ import annotations

import ipaddress
import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from urllib.parse import quote_plus, unquote, unquote_plus
from xml.dom import expatbuilder, minidom
from xml.etree import ElementTree
from xml.parsers.expat import ExpatError

from tests.models.basics import (
    INVALID_JSON,
    WHITESPACE_CHARS,
    BOOLEAN_LITERALS,
    JsonNumber,
    to_compact_json,
    parse_decimal,
    get_nested,
    iter_events,
    parse_epoch_digits,
    group_by,
    parse_integer,
    json_number,
    json_string,
    json_text,
    load_json,
    match,
    parse_timestamp,
    parse_key_value_pairs,
    select_values,
    parse_rfc3339,
    trim,
)
from tests.models.logs import infer_typed_values

INVALID_ESCAPE_PATTERN = re.compile("%(?![0-9a-fA-F]{2})")


def _select_task_columns(tables, columns):
    return [
        select_values(row, "task_id " + columns) for row in tables["transfer_tasks"]
    ]


def text_field_cleanup(tables):
    for task_id, title, requester in _select_task_columns(tables, "title requester"):
        text, login = title and title.strip(" #*"), get_nested(requester, "login")
        variants = (
            [None] * 5
            if title is None
            else (text, text.upper(), text.lower(), text[2:10], text.split("/"))
        )
        yield task_id, *variants, login and login.upper()


def url_recode(tables):
    for task_id, title, url in _select_task_columns(tables, "title target_url"):
        decode_failed = bool(INVALID_ESCAPE_PATTERN.search(url or ""))
        yield task_id, title and quote_plus(title), (
            url if decode_failed else url and unquote_plus(url)
        ), decode_failed


def parse_url(url):
    if url is None or INVALID_ESCAPE_PATTERN.search(url):
        return None
    base_url, separator, query = url.partition("?")
    if not separator and "&" in url and not url.startswith("/"):
        base_url, query = "", url
    host, path = match(r"(?:[A-Za-z][A-Za-z0-9+.-]*://([^/]*))?(.*)", base_url).groups()
    parts = [
        (part, "", text)
        for part, text in (("host", host), ("path", unquote(path)))
        if text
    ]
    params = [param.partition("=") for param in query.split("&") if param]
    for name, occurrences in group_by(params, lambda param: unquote_plus(param[0])):
        if value := "&".join(unquote_plus(param[2]) for param in occurrences):
            parts.append(("param", name, value))
    return parts


def url_params(tables):
    return [
        (task_id, *part)
        for task_id, url in _select_task_columns(tables, "target_url")
        for part in parse_url(url) or ()
    ]


def xml_leaf_discovery(tables):
    def iter_leaves(element, path):
        children = [
            node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE
        ]
        direct_text = trim(
            "".join(
                node.data
                for node in element.childNodes
                if isinstance(node, minidom.Text)
            )
        )
        yield from [(path, direct_text)] if direct_text or not children else []
        yield from (
            (f"{path}/-{name}", trim(value))
            for name, value in element.attributes.items()
        )
        names = [child.tagName for child in children]
        for index, (name, child) in enumerate(zip(names, children)):
            yield from iter_leaves(
                child,
                f"{path}/{name}"
                + f"[{names[:index].count(name)}]" * (names.count(name) > 1),
            )

    for task_id, text in _select_task_columns(tables, "manifest_xml"):
        try:
            root = expatbuilder.parseString(
                trim(text) or "", namespaces=False
            ).documentElement
        except ExpatError:
            continue
        leaves = [
            (path, path.rpartition("/")[2], text)
            for path, text in iter_leaves(root, root.tagName)
        ]
        last_path_by_name = {name: path for path, name, _ in leaves}
        yield from (
            (
                task_id,
                path,
                name,
                text,
                *infer_typed_values(text),
                last_path_by_name[name] == path,
            )
            for path, name, text in leaves
        )


def key_value_expand(tables):
    for task_id, text in _select_task_columns(tables, "options_kv"):
        options = parse_key_value_pairs(text or "") or {}
        values = (
            options.get("mode"),
            parse_decimal(options.get("tries")),
            BOOLEAN_LITERALS.get(options.get("verify")),
            options.get("note"),
        )
        yield task_id, *values, text is not None and not options


def json_and_array_expand(tables):
    for task_id, text, chunk_sizes in _select_task_columns(
        tables, "params_json chunk_sizes"
    ):
        params = load_json(text)
        numbers = json_number(get_nested(params, "priority")), json_number(
            get_nested(params, "target", "copies")
        )
        is_malformed = bool(trim(text)) and params is INVALID_JSON
        first_four = ((chunk_sizes or []) + [None] * 4)[:4]
        yield task_id, *numbers, json_string(
            get_nested(params, "target", "zone")
        ), is_malformed, *first_four, chunk_sizes


def xml_field_expand(tables):
    def find_text(element, *names):
        for name in names:
            element = (element.findall(name) or [ElementTree.Element(name)])[-1]
        return (
            trim((element.text or "") + "".join(child.tail or "" for child in element))
            or None
        )

    for task_id, text in _select_task_columns(tables, "manifest_xml"):
        try:
            root = ElementTree.fromstring(text or "")
        except ElementTree.ParseError:
            yield task_id, *[None] * 5, bool(trim(text))
            continue
        version = parse_decimal(trim(root.get("version")))
        size = parse_decimal(find_text(root, "size"))
        fields = version, find_text(root, "name"), size, find_text(root, "dest", "zone")
        yield task_id, root.tag, *(
            fields if root.tag == "manifest" else [None] * 4
        ), False


def type_convert(tables):
    def truncate_to_long(text):
        return (
            None
            if parse_decimal(trim(text)) is None
            else parse_integer(str(int(Decimal(trim(text)))))
        )

    for task_id, size, price, urgent, params, chunk_sizes in _select_task_columns(
        tables, "size_text price_text urgent_text params_json chunk_sizes"
    ):
        raw_ports = get_nested(load_json(params), "ports")
        items = raw_ports if isinstance(raw_ports, list) else [None]
        ports = [
            truncate_to_long(item) if isinstance(item, str) else None for item in items
        ]
        yield (
            task_id,
            (
                -1
                if size is not None and truncate_to_long(size) is None
                else truncate_to_long(size)
            ),
            parse_decimal(trim(price)),
            (BOOLEAN_LITERALS | {"1": True, "0": False}).get(urgent),
            None if None in ports else ports,
            None if chunk_sizes is None else to_compact_json(chunk_sizes),
        )


def time_normalize(tables):
    time_format = "%H:%M:%S%f"
    formats = [
        *(
            f"%Y{sep}%m{sep}%d(?: {time_format})?(?: %z(?: [A-Z][A-Za-z]{{1,4}})?)?"
            for sep in "-/"
        ),
        f"%Y-%m-%d[Tt]{time_format}%X",
        f"%d/%b/%Y:{time_format} %z",
        "%Y%m%dT%H%M%S%f%h",
        f"%d/%m/%Y--{time_format}",
        "%d %b %y %H:%M(?: %Z)?",
        f"%a %b %e {time_format}(?: %Z)? %Y",
        f"%a, %d %b %Y {time_format} %Z",
        f"%b %e {time_format}",
        f"%a[a-z]*day, %d-%b-%y {time_format} (?:GMT|UTC)",
    ]
    for task_id, text in _select_task_columns(tables, "due_text"):
        if am_pm_match := match(r"(0?[1-9]|1[0-2]):(\d\d)([AP])M", text):
            text = f"2024-01-01 {int(am_pm_match[1]) % 12 + 12 * (am_pm_match[3] == 'P'):02}:{am_pm_match[2]}:00"
        due_at = parse_epoch_digits(text) or parse_timestamp(text, *formats)
        local_time = due_at and (due_at + timedelta(hours=8)).isoformat(" ")[
            :19
        ].replace("-", "/")
        yield task_id, due_at, local_time


def split_by_byte_limit(text, max_bytes):
    data = text.encode()
    while len(data) > max_bytes:
        chunk_size = data.rfind(b"\n", 0, max_bytes) + 1 or len(
            data[:max_bytes].decode(errors="ignore").encode()
        )
        yield data[:chunk_size].decode()
        data = data[chunk_size:]
    yield data.decode()


def oversized_record_split(tables):
    for task_id, title, log in _select_task_columns(tables, "title task_log"):
        is_oversized = len((log or "").encode()) >= 2**21
        yield task_id, 0, title, None, None if is_oversized else log
        for index, chunk in enumerate(
            split_by_byte_limit(log, 2**21) if is_oversized else ()
        ):
            yield task_id, index + 1, None, f"{task_id}_task_log_{index}", chunk


def csv_export(tables):
    for task_id, account_id, title, chunk_sizes, requester in _select_task_columns(
        tables, "account_id title chunk_sizes requester"
    ):
        yield task_id, *(
            json_text(cell) or ""
            for cell in (account_id, title, chunk_sizes, get_nested(requester, "login"))
        )


def sql_dump_export(tables):
    escapes = str.maketrans(
        {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r", "\t": r"\t"}
    )

    def to_sql_literal(value):
        if value is None:
            return "NULL"
        return (
            str(value)
            if isinstance(value, int)
            else f'"{json_text(value).translate(escapes)}"'
        )

    for task_id, *values in _select_task_columns(
        tables, "account_id chunk_sizes task_id title"
    ):
        values_sql = ",".join(map(to_sql_literal, values))
        yield task_id, f"INSERT INTO tasks(account_id,chunk_sizes,task_id,title) VALUES ({values_sql});"


def topic_publish(tables):
    for task_id, service, title, requester in _select_task_columns(
        tables, "service title requester"
    ):
        yield task_id, service or "tasks-default", title, get_nested(requester, "login")


def field_name_sanitize(tables):
    def iter_field_paths(value, parent_path=()):
        for key, item in value.items() if isinstance(value, dict) else ():
            yield (*parent_path, key)
            yield from iter_field_paths(item, (*parent_path, key))

    def sanitize_key(key):
        name = "".join(
            char if char.isascii() and char.isalnum() else "_" for char in trim(key)
        ).lstrip("_")
        return "K" + name if not name or name[0].isdigit() else name

    for path, count in Counter(
        path for _, _, event in iter_events(tables) for path in iter_field_paths(event)
    ).items():
        yield path, ".".join(map(sanitize_key, path)), count


def schema_conform(tables):
    for key, _, event in iter_events(tables):
        size = event.get("bytes", "0")
        price = event.get("cost", "0")
        time = event.get("time")
        yield (
            *key,
            parse_integer(size) if isinstance(size, str) else None,
            parse_decimal(price) if isinstance(price, str) else None,
            json_text(event.get("service")),
            (
                parse_epoch_digits(time)
                if isinstance(time, JsonNumber)
                else parse_rfc3339(time)
            ),
        )


def filter_payloads(tables, channel):
    return [row for row in tables["payloads"] if row["channel"] == channel]


def charset_decode(tables):
    for row in filter_payloads(tables, "file"):
        charset = (row["charset_name"] or "").upper()
        text = (row["body_bytes"] or b"").decode(
            charset if charset in ("GBK", "GB18030", "ISO-8859-1") else "utf-8",
            "replace",
        )
        numbered_lines = enumerate(text.split("\n"), 1)
        yield from (
            (row["payload_id"], line_no, row["origin"], line)
            for line_no, line in numbered_lines
            if trim(line)
        )


def socket_json_frames(tables):
    for row in filter_payloads(tables, "socket"):
        buffer, frame_no = trim((row["body_bytes"] or b"").decode(errors="replace")), 1
        while buffer:
            candidate_ends = (
                bracket.end()
                for bracket in re.finditer(r"[}\]]", buffer)
                if buffer[0] in "{["
            )
            end = next(
                (
                    end
                    for end in candidate_ends
                    if load_json(buffer[:end]) is not INVALID_JSON
                ),
                None,
            )
            yield row["payload_id"], frame_no, row["origin"], buffer[
                :end
            ], end is not None
            buffer, frame_no = (
                buffer[end:].lstrip(WHITESPACE_CHARS) if end else ""
            ), frame_no + 1


def snmp_port_table(tables):
    def decode_text(varbind, decoder=lambda data: data.decode(errors="replace")):
        return (
            decoder(varbind["octet_value"])
            if varbind and varbind["octet_value"]
            else None
        )

    def decode_number(varbind, parser):
        if (
            not varbind
            or varbind["int_value"] is not None
            or varbind["octet_value"] is None
        ):
            return varbind and varbind["int_value"]
        return parser(decode_text(varbind)) or 0

    def format_ip_address(data):
        address = ipaddress.ip_address(data) if len(data) in (4, 16) else None
        ipv4_mapped = getattr(address, "ipv4_mapped", None)
        return f"::ffff:{ipv4_mapped}" if ipv4_mapped else address and str(address)

    root_oid = ".1.3.6.1.4.1.32473"
    for poll_key, rows in group_by(
        tables["snmp_walks"], lambda row: select_values(row, "agent_host polled_at")
    ):
        varbinds = {row["oid_text"]: row for row in rows}
        oid_matches = (
            match(re.escape(root_oid) + r"\.2\.1\.(?:[1-4]|1[01])\.(.+)", oid)
            for oid in varbinds
        )
        for index in {oid_match[1] for oid_match in oid_matches if oid_match}:
            name, mac, ip, temperature, *octet_counters = (
                varbinds.get(f"{root_oid}.2.1.{column}.{index}")
                for column in (1, 2, 3, 4, 10, 11)
            )
            tags = [decode_text(varbinds.get(f"{root_oid}.1.{n}.0")) for n in (1, 2)]
            temp_tenths = decode_number(temperature, parse_decimal)
            text_fields = (
                decode_text(name),
                decode_text(mac, lambda data: data.hex(":")),
                decode_text(ip, format_ip_address),
            )
            counts = [
                decode_number(counter, parse_integer) for counter in octet_counters
            ]
            yield *poll_key, index, *tags, *text_fields, (
                None if temp_tenths is None else temp_tenths / 10
            ), *counts
