"""Build a small copy of the tables with edge-case rows. All added text is synthetic or deliberately corrupted."""

from __future__ import annotations

import gzip
import io
import ipaddress
import random
import zipfile
from collections.abc import Iterator
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc

FUZZ_TOKENS = [
    *' \t"\\[]{}:,=-+./%&#<>;9x',
    "\x01",
    "\xa0",
    "\u2028",
    "é",
    "📦",
    "  ",
    "99",
    '""',
]
EDGE_CASE_FILE_NAMES = [
    "_under score",
    "100%25 ü+x",
    "a:b[1]*{x}",
    ".hidden",
    "web.one",
    "p_n_c-x_y-9",
    "p_n_id",
    "__",
]

SERVICE_LINES = {
    "request": [
        "\t" * 13,
        'R\ts\t\tG\t/p\t{"A-b":1.50,"A_b":{"z": [1e3, "|é"], "a":null},"Host":7,"Host":"h","host":true}'
        + "\t" * 8,
        'R\ts\t+17089058955310000\tG\t/p\t{"Content-Length":"12","n":-0,"t":"x|"}\tb\t404\t\t\t-5\t0\tc\tm',
        "R\ts\t-1\tG\t/p\t{} x\tb\t200\t\t\t1\t1\tc\tm\te0\te1\t e2 \t",
        'R\ts\t9223372036854775808\tG\t/p\t{"Content-Length":1.0}\tb\t200\t\t\t1\t1\tc\tm',
    ],
    "logfmt": [
        'a=1 a="" b= c d="x=1 e=2" f=\\g A=T',
        'a="\\u00e9\\t" b=1e400 c=.5\td=NaN',
        'a="\\q"',
        "a=b=c",
        'a="x"y',
        "=1",
    ],
    "app": [
        "orphan before any head",
        "2024/02/30 13:05:09 [][] [] a.go:1:",
        "",
        "2024/02/29 13:05:09.123456 [shared][ERROR] [m] a.go:2: first",
        "2024/02/30 13:05:09 [shared][PANIC] a.go:3:",
        "  goes on",
        "2024/02/29 13:05:09 [-][INFO] a.go:4:glued",
    ],
    "syslog": [
        '<34>1 2003-10-11T22:14:15.003Z h a - - [x k="a\\]b"][y] -',
        *(f" continuation {index}" for index in range(205)),
        "<192>Feb  5 01:02:03 h a: too high",
        "<0>Feb 30 01:02:03 h a[1]: no such day",
        "12 <1>Feb 5 01:02:03 - -:",
    ],
    "slow": [
        "",
        "# Query_time:1.5 Lock_time:x Rows_sent:  3",
        "use a;",
        "use b;",
        "SET timestamp=x;",
        " 'it''s' 1.5x a1 2 ",
        "#",
    ],
    "java": [
        "",
        "2024-02-30 13:05:09,123 -0500 | WARN | a.B -  two  spaces",
        "",
        "\tat x",
    ],
    "gate": [
        'x [29/Feb/2024:13:05:09 +0100] DENY 1.2.3.4 "" 12.5 .5µs t',
        '[31/Feb/2024:13:05:09 +0100] A "b"',
    ],
    "web": ['h - - [32/Feb/2024:25:05:09 +0100] "GET /" 200 - " a " "b \\"c\\""'],
    "proxy": [
        '[2024-02-26 00:00:56,770] INFO a,b - - [x y] "P\\"=T /t HTTP/1.1" x 1  -2 (r)',
        "[2024-02-30 00:00:56,770] WARN x",
    ],
    "meter": ["", "a,b,", "a,b,1,", "a,b,1.0"],
    "container": ["\ufeffstarts with a byte order mark", "tab\tinside\t", " "],
}
MESSAGES = [
    '{"id":1,"id":2,"service":"load","service":1.70,"bytes":1.0,"cost":"1e2","time":1708924109123456789012}',
    '{"id":9223372036854775808,"service":{"b": 7, "a":[1e3]},"bytes":null,"cost":null,"time":-5,"machine":7}',
    '[{"service":10e6,"time":"2024-02-29T23:59:59.123456789+05:30"},{"service":true,"time":1708924109.0},{}]',
    '{"":{"  ":{"a.b":{"9":[{"in side":1}]}}},"a.b":1,"a_b":"x","A_B":[],"batch":2,"q\\"?":3,"event":4}',
    '{"a.b":"12","a_b":{"x":1},"A_B":{},"batch":2.5,"account":{"name":5}}',
    *(
        "[]",
        " ",
        "[{},1]",
        "[[{}]]",
        "null",
        '{"id":1}}',
        '{"id":1} {"id":2}',
        '{"id":NaN}',
        "{'id':1}",
        '{"id":01}',
        "{}]",
    ),
]
TASK_TEXTS = {
    "title": ["İß ǆ ΑΣ", "a;b\r\nc\rd", '"', "\\", " * ~", "\ttab\t", "#", '\\";\\'],
    "size_text": [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.9",
        "1e-999",
        "\u30002.\u3000",
        "+7",
    ],
    "price_text": ["1e999", "Infinity", "0x10", "1f", "-.5E+1"],
    "urgent_text": ["T", "yes", " true", "FALSE"],
    "due_text": [
        *(
            "01 Jan 69 00:00 UTC",
            "31 Dec 68 23:59 -0330",
            "Thu Feb 29 13:05:09,5 GMT 2024",
            "2023-02-29",
            "7",
            "2024/02-29",
        ),
        *(
            "2024-02-29 13:05:09.1234567891 +0530 IST",
            "Feb 30 00:00:00",
            "2024-02-29T24:00:00Z",
            "12345678901234567890",
        ),
    ],
    "target_url": [
        "a&b",
        "/a&b",
        "=1&&=2&x",
        "ftp://",
        "h://a/%ff+%41?%61=1&a=2&A=&+=%2B",
        "%+1",
        "x?a=?",
    ],
    "options_kv": ["", "mode=a\r\nmode=b\n\n", 'note="a\nb"', "verify=1 tries=2."],
    "params_json": [
        '{"ports":[1e3,"-2.7"],"priority":1.0}',
        '{"ports":[true]}',
        '{"ports":"[1]"}',
        '"text"',
        "{} x",
        "null",
    ],
    "manifest_xml": [
        "<manifest version=' 2.5 '><name>a</name><name>b <![CDATA[ c]]></name><Name>d</Name>"
        "<size>1e3</size></manifest>",
        *(
            "<manifest/><x/>",
            "<!-- c --><Manifest/>",
            "<manifest><name>&nope;</name></manifest>",
        ),
    ],
    "task_log": ["é" * 2**20, "x" + "📦" * 1_100_000, "\n" + "y" * 2**21 + "\nz"],
}


def _build_zip(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{index}.json", member)
    return buffer.getvalue()


_AUDIT_TRAIL_JSON = (
    b'{"zone":null,"trail":"t","Records":[{"eventID":"a","zone":"z","trail":"own"},7,{"eventID":5}]}\n'
    b'{"Records":{}}\n[]'
)
PAYLOADS = [
    (
        "bucket",
        "two.zip",
        None,
        None,
        _build_zip(_AUDIT_TRAIL_JSON, b"", _AUDIT_TRAIL_JSON),
    ),
    ("bucket", "cut.zip", None, None, _build_zip(_AUDIT_TRAIL_JSON)[:-9]),
    ("bucket", "members.txt", None, None, gzip.compress(_AUDIT_TRAIL_JSON + b"\n") * 2),
    ("bucket", "twice", None, None, None),
    ("bucket", "twice", None, None, _AUDIT_TRAIL_JSON),
    ("http", "/p", None, "gzip", gzip.compress(b"a\r\n\r\n \nb\r")),
    ("http", "/p", None, "gzip", b"not packed"),
    ("http", "/p", None, "GZIP", b"a\r\r\n\xed\xa0\x80\xe4\xb8"),
    ("socket", "s", None, None, b'{"a":"}\\""}\xc2\xa0[\n]{"b":NaN} '),
    ("socket", "s", None, None, b"{} 12 {}"),
    ("file", "f", "gb18030", None, b"\x82\x31\x89\x38\r\n\n\xff\x81"),
    ("file", "f", "utf-16", None, b"\xff\xfea"),
]


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    for name, (generate_rows, allow_duplicates) in _TABLE_GENERATORS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        rows += list(generate_rows(rows, rng)) if generate_rows else []
        rows += rng.sample(rows, len(rows) // 10) if allow_duplicates else []
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return target_dir


def _corrupt_text(text: str | None, rng: random.Random) -> str | None:
    """Truncate the text, insert a fuzz token, or replace or delete one character, at a random position."""
    if text is None:
        return None
    pos = rng.randint(0, len(text))
    token = rng.choice(FUZZ_TOKENS)
    return text[:pos] + rng.choice(
        ["", token + text[pos:], token + text[pos + 1 :], text[pos + 1 :]]
    )


def _generate_corrupted_files(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    """Yield a partly corrupted copy of each file's rows, with an edge-case file name and sparse line numbers."""
    new_paths = {
        path: f"{path}.d/{rng.choice(EDGE_CASE_FILE_NAMES)}.log"
        for path in sorted({row["file_path"] for row in rows})
    }
    for row in {(row["file_path"], row["line_no"]): row for row in rows}.values():
        text = (
            _corrupt_text(row["line_text"], rng)
            if rng.random() < 0.7
            else row["line_text"]
        )
        yield row | {
            "file_path": new_paths[row["file_path"]],
            "line_no": row["line_no"] * 3001,
            "line_text": text,
        }


def _generate_access_lines(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    yield from _generate_corrupted_files(rows, rng)
    template = '{} - - [29/Feb/2024:{} +0000] "GET /a?id=1 HTTP/1.1" 503 - 7 "-" "" "-" - Site.Example {} -'
    lines = [
        "x" + "é" * 9000,
        template.format("010.001.002.003", "23:30:00", "shared"),
        template.format("010.001.002.003", "23:00:00", "shared"),
        template.format("010.001.002.003", "23:59:59", "-"),
        template.format("255.255.255.255", "24:00:00", ""),
        template.format("0.0.0.0", "00:00:00", "x"),
    ]
    yield from (
        rows[0] | {"file_path": "a/own.log", "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    )


def _generate_service_lines(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    yield from _generate_corrupted_files(rows, rng)
    for kind, lines in SERVICE_LINES.items():
        file_metadata = {
            "host_name": "_odd/host",
            "log_kind": kind,
            "file_path": f"/own//{kind}.gz" if kind == "meter" else f"/own//{kind}.log",
            "read_at": utc(2024, 3, 3, 18),
        }
        yield from (
            file_metadata | {"line_no": index * 701, "line_text": text}
            for index, text in enumerate(lines, 1)
        )


def _generate_topic_messages(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    messages = MESSAGES + [_corrupt_text(row["msg_text"], rng) for row in rows]
    for offset, text in enumerate(messages):
        yield rng.choice(rows) | {
            "topic": "usage",
            "partition_no": 99,
            "msg_offset": offset,
            "msg_text": text,
        }


def _generate_payloads(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    columns = ("channel", "origin", "charset_name", "content_encoding", "body_bytes")
    for index, values in enumerate(PAYLOADS):
        yield dict(
            zip(columns, values),
            payload_id=index,
            received_at=utc(2024, 2, 29, 20) + timedelta(hours=index),
        )


def _generate_transfer_tasks(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    overrides = [{name: text} for name, texts in TASK_TEXTS.items() for text in texts]
    overrides += [
        {
            name: _corrupt_text(row[name], rng)
            for name in TASK_TEXTS
            if name != "task_log"
        }
        for row in rows * 2
    ]
    overrides += [
        {"updated_at": time}
        for time in (utc(1969, 12, 31, 23, 59, 59, 5), utc(2300, 1, 1), utc(2024, 3, 1))
    ]
    overrides.append(dict.fromkeys(rows[0].keys() - {"task_id", "created_at"}))
    for index, override in enumerate(overrides, 1):
        yield rng.choice(rows) | {"task_log": None} | override | {
            "task_id": -index * 400_000
        }


def _generate_host_samples(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    """Yield multi-day time series with long gaps and counters that occasionally stall, decrease or are null."""
    errors = [
        None,
        "Échec",
        "échec",
        "a ErrorMessage=E1: x",
        "b ErrorMessage=e1",
        "B errormessage=e1",
    ]
    for template in {
        row["collector"]: row for row in rows if row[row["collector"]]
    }.values():
        collector = template["collector"]
        sampled_at = utc(2024, 2, 28)
        counters = dict.fromkeys(template[collector], 2**54)
        for _ in range(400 if collector == "shipper" else 60):
            sampled_at += timedelta(
                microseconds=rng.choice([1, 29_999_999, 30_000_000, 9_000_000_000])
            )
            counters = {
                name: value + rng.choices([0, -99, 7, 10**9], [20, 1, 20, 20])[0]
                for name, value in counters.items()
            }
            reading = {
                name: None if rng.random() < 0.02 else value
                for name, value in counters.items()
            }
            arrived_at = sampled_at + timedelta(seconds=rng.choice([1, 1, 100]))
            timestamps = {"sampled_at": sampled_at, "arrived_at": arrived_at}
            yield template | timestamps | {
                "host_name": "odd",
                collector: reading,
                "send_error": rng.choice(errors),
            }


def _generate_process_samples(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    """Yield process snapshots with random parent PIDs, producing cycles and dangling parent references."""
    for host in ("loop-a", "loop-b"):
        for pid in range(40):
            parent_pid = rng.choice([None, pid, *range(44)])
            yield rng.choice(rows) | {
                "host_name": host,
                "sampled_at": utc(2024, 3, 1),
                "pid": pid,
                "parent_pid": parent_pid,
            }
    yield dict.fromkeys(rows[0]) | {
        "host_name": "bare",
        "sampled_at": utc(2024, 3, 1),
        "pid": 1,
        "sockets": [None],
    }


def _generate_snmp_walks(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    addresses = [
        "::",
        "::1",
        "1::",
        "1:0:0:2:0:0:0:3",
        "1:0:0:2:3:0:0:4",
        "1:0:2:3:4:5:6:a0",
        "::ffff:1.2.3.4",
        "10:0:0:10::",
    ]
    values = [ipaddress.ip_address(text).packed for text in addresses] + [
        b"",
        b"-2.5",
        b"12",
        b"\xff",
        None,
    ]
    for index, value in enumerate(values):
        for column in (1, 2, 3, 4, 10, 12):
            oid = f".1.3.6.1.4.1.32473.2.1.{column}.7.{index}"
            yield rows[0] | {
                "agent_host": "untagged",
                "oid_text": oid,
                "int_value": None,
                "octet_value": value,
            }


def _generate_cloud_points(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    instance_dim = {"dim_name": "Instance", "dim_value": "i"}
    for dims in (
        None,
        [],
        [None, instance_dim, instance_dim],
        [instance_dim | {"dim_value": None}],
    ):
        yield from (row | {"dims": dims} for row in rows[:40])
    earliest_row = min(rows, key=lambda row: row["arrived_at"])
    yield earliest_row | {
        "measured_at": earliest_row["measured_at"] + timedelta(days=1),
        "reading": 1.0,
    }


def _generate_probe_steps(rows: list[dict], rng: random.Random) -> Iterator[dict]:
    for index in range(40):
        null_fields = dict.fromkeys(
            rng.sample(
                ["expect_text", "status_code", "body_text", "elapsed_ms"],
                rng.randint(0, 2),
            )
        )
        started_at = utc(2024, 3, 1, 6) + timedelta(hours=index, microseconds=index)
        yield rng.choice(rows) | null_fields | {
            "run_id": -(index // 4),
            "step_no": 100 - index,
            "started_at": started_at,
        }


# Table name -> (generator of extra rows, whether duplicate rows are allowed).
_TABLE_GENERATORS = {
    "access_lines": (_generate_access_lines, True),
    "service_lines": (_generate_service_lines, True),
    "topic_messages": (_generate_topic_messages, True),
    "payloads": (_generate_payloads, False),
    "transfer_tasks": (_generate_transfer_tasks, False),
    "host_samples": (_generate_host_samples, True),
    "process_samples": (_generate_process_samples, True),
    "snmp_walks": (_generate_snmp_walks, True),
    "cloud_points": (_generate_cloud_points, True),
    "probe_steps": (_generate_probe_steps, True),
    "ip_ranges": (None, False),
    "agent_rules": (None, False),
    "nation": (None, False),
}
