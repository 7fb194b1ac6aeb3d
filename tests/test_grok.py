"""All log lines are synthetic test data that follow each product's documented format."""

from collections import Counter

import pytest
from pyspark.sql.functions import count
from millrace.plans.services import (
    STOCK_FORMATS,
    product_log_parse,
    stock_pattern_catalog,
)
from tests.models.basics import get_log_rows, deduplicate_rows, trim
from tests.support import ParquetTables, create_lines_df, collect_rows, utc

NOON = utc(2024, 2, 29, 12)
FLOW_LINE_PREFIX = "1709208000.5\tCx1\t192.0.2.1\t5353\t198.51.100.2\t53\t"
SAMPLES = [
    (
        "web_combined",
        '::1 - ann [29/Feb/2024:13:00:00 +0100] "GET /a HTTP/2.0" 200 7 "" "x \\"y\\""',
        {"referrer": "", "agent": 'x \\"y\\"'},
    ),
    (
        "web_common",
        '192.0.2.1 - - [29/Feb/2024:12:00:00 +0000] "-" 408 -',
        {"logged_at": NOON, "resp_bytes": None},
    ),
    (
        "httpd_error",
        "[Thu Feb 29 12:00:00.0 2024] [:error] [pid 1:tid 2] [client ::1:80] AH01: no",
        {"client_ip": "::1", "tid": 2},
    ),
    (
        "nginx_error",
        "2024/02/29 12:00:00 [warn] 31#32: *9 upstream timed out",
        {"logged_at": NOON, "connection": 9},
    ),
    (
        "haproxy_http",
        "Feb 29 12:00:00 lb haproxy[1]: 192.0.2.1:9 [29/Feb/2024:12:00:00.000] in be/s1 1/2/-1/4/+5 "
        '200 +6 - - ---- 1/1/1/1/0 0/0 {a b} "GET / HTTP/1.1"',
        {"accepted_at": NOON, "time_connect": -1, "request_headers": "a b", "uri": "/"},
    ),
    (
        "haproxy_tcp",
        "Feb 29 12:00:00 lb haproxy[1]: 192.0.2.1:9 [29/Feb/2024:12:00:00.000] in be/s1 0/0/50 212 -- 0/0/0/0/3 0/0",
        {"retries": 3},
    ),
    (
        "squid",
        "1709208000.250    19 192.0.2.1 TCP_MISS/200 507 GET http://a.example/ - HIER_DIRECT/198.51.100.2 text/html",
        {"elapsed_ms": 19},
    ),
    (
        "elb",
        '2024-02-29T12:00:00.000000Z lb 192.0.2.1:28 - -1 -1 -1 503 0 0 0 "GET http://a.example:80/ HTTP/1.1"',
        {"logged_at": NOON, "status": 503},
    ),
    (
        "s3",
        'ab12 pics [29/Feb/2024:12:00:00 +0000] 192.0.2.1 - 3E57 REST.GET.OBJECT a.png "GET /a.png '
        'HTTP/1.1" 200 - 11 - 7 6 "-" "cli/1" -',
        {"key": "a.png", "object_size": None},
    ),
    (
        "cloudfront",
        "2024-02-29\t12:00:00\tFRA2\t182\t192.0.2.1\tGET\td1.example\t/a\t200\t-\tcli\t-\t-\tHit\tid==",
        {"logged_at": NOON, "result": "Hit"},
    ),
    (
        "cisco_asa",
        "Feb 29 12:00:00 fw %ASA-6-302013: Built inbound TCP connection 7 for outside:192.0.2.1/80 "
        "(192.0.2.1/80) to inside:10.0.0.2/443 (10.0.0.2/443)",
        {
            "message_id": "302013",
            "src_interface": "outside",
            "dst_ip": "10.0.0.2",
            "dst_port": 443,
        },
    ),
    (
        "cisco_asa",
        "%ASA-6-305011: Built dynamic UDP translation from inside:10.0.0.2/5 to outside:192.0.2.1/6",
        {"translation": "dynamic"},
    ),
    (
        "cisco_asa",
        "%ASA-4-106023: Deny icmp src outside:192.0.2.1 dst inside:10.0.0.2 (type 8, code 0) by "
        'access-group "edge" [0x0, 0x0]',
        {"policy": "edge"},
    ),
    (
        "cisco_asa",
        "%ASA-6-106100: access-list edge permitted tcp outside/192.0.2.1(5) -> inside/10.0.0.2(22) hit-cnt 3 first hit",
        {"hits": 3, "dst_port": 22},
    ),
    (
        "cisco_asa",
        "%ASA-2-106006: Deny inbound UDP from 192.0.2.1/137 to 10.0.0.2/138 on interface outside",
        {"action": "Deny inbound UDP"},
    ),
    ("cisco_asa", "%ASA-1-104001: (Primary) Switching to ACTIVE", {"severity": 1}),
    (
        "netfilter",
        "Feb 29 12:00:00 gw kernel: [ 12.5] net2fw:DROP:IN=eth0 OUT= MAC=00:11 SRC=192.0.2.1 "
        "DST=10.0.0.2 LEN=60 TTL=5 PROTO=TCP SPT=9 DPT=22",
        {"rule": "net2fw:DROP:", "out_interface": None, "dst_port": 22},
    ),
    (
        "netscreen",
        "ns: NetScreen device_id=ns1 [Root]system-notification-00257(traffic): "
        'start_time="2024-02-29 12:00:00" duration=2 policy_id=4 service=dns '
        "proto=17 src zone=Trust dst zone=Untrust action=Permit sent=8 rcvd=9 src=10.0.0.2 "
        "dst=192.0.2.1 src_port=5 dst_port=53",
        {"action": "Permit", "received_bytes": 9},
    ),
    (
        "junos",
        "RT_FLOW: RT_FLOW_SESSION_CLOSE: session closed TCP FIN: 10.0.0.2/5->192.0.2.1/80 junos-http rest",
        {"reason": "TCP FIN"},
    ),
    (
        "zeek",
        FLOW_LINE_PREFIX + "udp\tdns\t0.25\t40\t-\tSF",
        {"duration": 0.25, "received_bytes": None},
    ),
    (
        "zeek",
        FLOW_LINE_PREFIX + "udp\t77\ta.example\t1\tC_INTERNET\t28\tAAAA\t0\tNOERROR",
        {"query_type": "AAAA"},
    ),
    (
        "zeek",
        FLOW_LINE_PREFIX + "1\tGET\ta.example\t/\t-\tcli/1\t0\t12\t200",
        {"status": 200},
    ),
    (
        "zeek",
        "1709208000.5\tFx1\t192.0.2.1\t10.0.0.2\tCx1\tHTTP\t0\tMD5\ttext/plain\t-",
        {"mime_type": "text/plain"},
    ),
    (
        "exim",
        '2024-02-29 12:00:00 1aBcDe-0001Xy-2z <= ann@a.example H=mx.a.example [192.0.2.1] P=esmtp S=512 T="hi there"',
        {"size": 512, "subject": "hi there"},
    ),
    (
        "bind",
        "29-Feb-2024 12:00:00.000 queries: info: client 2001:db8::1#53 (a.example): query: a.example IN A + (10.0.0.2)",
        {"client_ip": "2001:db8::1"},
    ),
    (
        "postgresql",
        "2024-02-29 12:00:00.000 UTC [7] ann@shop LOG:  checkpoint",
        {"logged_at": NOON, "message": "checkpoint"},
    ),
    ("redis", "7:M 29 Feb 2024 12:00:00.000 * Ready", {"role": "M", "pid": 7}),
    ("redis", '1709208000.5 [0 192.0.2.1:5] "get" "k"', {"command": "get"}),
    (
        "mongodb",
        "2024-02-29T13:00:00.000+0100 I COMMAND  [conn1] command shop.items 120ms",
        {"logged_at": NOON, "elapsed_ms": 120},
    ),
    ("mongodb", "Thu Feb 29 12:00:00 [conn1] end connection", {"context": "conn1"}),
    (
        "tomcat",
        "2024-02-29 07:00:00,000 -0500 | WARN | a.B - slow",
        {"logged_at": NOON},
    ),
    (
        "catalina",
        "29-Feb-2024 12:00:00.000 INFO [main] a.B.start Server up",
        {"thread": "main"},
    ),
    (
        "java_frame",
        "\tat a.b.C$1.<init>(C.java:30)",
        {"class_name": "a.b.C$1", "line": 30},
    ),
    (
        "ruby",
        "I, [2024-02-29T12:00:00.000000 #41]  INFO -- : started",
        {"logged_at": NOON, "program": None},
    ),
    (
        "rails",
        'Started GET "/a" for 192.0.2.1 at 2024-02-29 12:00:00 +0000',
        {"request": "/a"},
    ),
    (
        "rails",
        "Completed 404 Not Found in 12ms (Views: 1.5ms | ActiveRecord: 2.0ms)",
        {"status": 404, "database_ms": 2.0},
    ),
    (
        "bacula",
        '29-Feb 12:00 vault-sd JobId 5: Labeled new Volume "v1" on device "disk" (/b).',
        {"volume": "v1", "device": "disk"},
    ),
    (
        "nagios",
        "[1709208000] SERVICE ALERT: web;HTTP;CRITICAL;HARD;3;refused",
        {"logged_at": NOON, "attempt": 3},
    ),
    (
        "nagios",
        "[1709208000] HOST NOTIFICATION: ops;web;DOWN;mail;no route",
        {"host": "web", "service": None},
    ),
    (
        "mcollective",
        "2024-02-29T12:00:00Z: reqid=ab1: reqtime=1709208000 caller=uid=0@a agent=rpc action=ping data={}",
        {"requested_at": NOON},
    ),
    (
        "cron",
        "Feb 29 12:00:00 box CRON[9]: (root) CMD (run (all))",
        {"command": "run (all)"},
    ),
    (
        "pam",
        "Feb 29 12:00:00 box sshd[9]: pam_unix(sshd:session): session opened for user ann by (uid=0)",
        {"user": "ann"},
    ),
    (
        "httpd_error_uncoded",
        "[Thu Feb 29 12:00:00 2024] [core:warn] [pid 1:tid 2] it broke",
        {"message": "it broke"},
    ),
    (
        "postgresql",
        "2024-02-29 13:00:00 CET [7] ann@shop LOG:  ready",
        {"logged_at": NOON, "zone": "CET"},
    ),
    (
        "postgresql",
        "02/29/2024 07:00:00 EST ann 65e0.1f 7",
        {"logged_at": NOON, "db_user": "ann", "pid": 7},
    ),
    (
        "catalina",
        "Feb 29, 2024 12:00:00 PM org.example.Server start",
        {"logged_at": NOON, "message": "start"},
    ),
    (
        "syslog",
        "2024-02-29T13:00:00.000+01:00 box app[3]: hello",
        {"logged_at": NOON, "pid": 3},
    ),
    (
        "syslog",
        "<13>1 2024-02-29T12:00:00Z box app - - - hello",
        {"priority": 13, "logged_at": NOON},
    ),
    ("syslog", "Feb  9 12:00:00 box app: hello", {"program": "app"}),
]


def test_catalog_recognises_standard_log_formats(spark, tables):
    result = stock_pattern_catalog(spark, tables.folder).toArrow().to_pylist()
    assert len(result) == sum(len(get_log_rows(tables, kind)) for kind in STOCK_FORMATS)
    assert all(
        (row["log_format"] is None) != (row["unparsed"] is None) for row in result
    )
    for kind, formats in STOCK_FORMATS.items():
        assert (
            {formats[0]}
            <= {row["log_format"] for row in result if row["log_kind"] == kind}
            <= {None, *formats}
        )
    assert {
        type(row["time_total"]) for row in result if row["log_format"] == "haproxy_http"
    } <= {int, type(None)}


def test_stock_formats_parse_third_party_logs(spark, data_root):
    tables = ParquetTables(data_root / "sf0.01")
    parsed_df = product_log_parse(spark, tables.folder)
    counts_df = parsed_df.groupBy("log_kind").agg(
        count("*"), count("log_format"), count("unparsed")
    )
    counts = collect_rows(counts_df)
    distinct_rows = deduplicate_rows(tables["product_lines"], "file_path line_no")
    expected_totals = Counter(
        row["log_kind"] for row in distinct_rows if trim(row["line_text"])
    )
    assert {kind: total for kind, total, *_ in counts} == expected_totals
    assert all(
        parsed + unparsed == total and parsed > 0.85 * total
        for _, total, parsed, unparsed in counts
    ), counts
