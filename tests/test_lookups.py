import ipaddress
import random
from bisect import bisect_left

import pytest
from pyspark.sql.functions import expr, lit

from millrace import configure
from millrace.operators import lookups
from millrace.streaming.runner import ingest_to_files
from tests.support import (
    FileStreamSource,
    assert_same_rows,
    create_df,
    get_physical_plan,
)

RULE_SCHEMA = "rule_id bigint, rule_kind string, regex_text string, family_name string, brand string"


@pytest.fixture
def no_broadcast(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_range_lookup_matches_binary_search_with_and_without_broadcast(
    no_broadcast, broadcast_bytes
):
    rng, dense_start = random.Random(2), 10 << 24
    ends = sorted(
        {
            -5,
            0,
            dense_start - 1,
            *rng.sample(range(dense_start, dense_start + 70_000), 900),
            *rng.sample(range(2**30), 50),
        }
    )
    probes = [
        2**32 - 1,
        *(end + step for end in ends[1:] for step in (0, 1)),
        *rng.sample(range(2**30), 200),
    ]
    ranges_df = create_df(
        no_broadcast, "ip_end bigint, city string", [(end, str(end)) for end in ends]
    )
    df = create_df(
        no_broadcast,
        "ip string, city bigint",
        [(str(ipaddress.IPv4Address(probe)), probe) for probe in probes],
    )
    enriched_df = lookups.enrich_ip(
        df, "ip", ranges_df, broadcast_bytes=broadcast_bytes
    ).select("city", "ip_city")
    assert_same_rows(
        enriched_df,
        [
            (probe, str(ends[bisect_left(ends, probe)]) if probe <= ends[-1] else None)
            for probe in probes
        ],
    )
    assert ("BroadcastHashJoin" in get_physical_plan(enriched_df)) == bool(
        broadcast_bytes
    )


def test_large_index_of_small_range_table_is_not_broadcast(no_broadcast):
    ranges_df = no_broadcast.range(0, 2**28, 2**11).selectExpr(
        "id as ip_end", "1 as zone"
    )
    df = create_df(no_broadcast, "ip string", ["1.2.3.4"])
    enriched_df = lookups.enrich_ip(
        df, "ip", ranges_df, broadcast_bytes=8 * 1024 * 1024
    )
    assert get_physical_plan(enriched_df).count("BroadcastHashJoin") == 1


def test_invalid_ipv4_addresses_match_no_range(spark):
    addresses = [
        "256.0.0.1",
        "1.256.0.0",
        "1.0.300.0",
        "1.0.0.999",
        "1.0.0.0255",
        "1.2.3",
        "1.2.3.4.5",
        "+1.2.3.4",
    ]
    ranges_df = create_df(spark, "ip_end bigint, city string", [(2**40, "any")])
    enriched_df = lookups.enrich_ip(
        create_df(spark, "ip string", [*addresses, "001.255.010.0"]), "ip", ranges_df
    )
    assert_same_rows(
        enriched_df,
        [*((address, None) for address in addresses), ("001.255.010.0", "any")],
    )


def test_range_end_may_exceed_max_ipv4_address(spark):
    ranges_df = create_df(
        spark,
        "ip_end bigint, city string",
        [(5, "low"), (2**33, ""), (2**34, "unreachable")],
    )
    enriched_df = lookups.enrich_ip(
        create_df(spark, "ip string", ["0.0.0.0", "255.255.255.255", "::1"]),
        "ip",
        ranges_df,
    )
    assert_same_rows(
        enriched_df, [("0.0.0.0", "low"), ("255.255.255.255", "N/A"), ("::1", None)]
    )


def test_lookup_uses_skew_join_when_broadcast_is_disabled(no_broadcast):
    no_broadcast.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    no_broadcast.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    no_broadcast.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = no_broadcast.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) as key", "id"
    )
    joined_df = lookups.join_lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)
    aggregated_df = joined_df.groupBy("key").agg(expr("sum(id * count)"))
    assert len(aggregated_df.collect()) == 5000
    assert "skew=true" in get_physical_plan(aggregated_df)


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_lookup_replace_preserves_unmatched_values(spark, broadcast_bytes):
    df = create_df(spark, "s struct<code:double>", [{"code": 3.0}, {"code": 3.5}, None])
    replaced_df = lookups.lookup_replace(
        df, "s.code", {"3": "three"}, broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(replaced_df.select("s.code"), [("three",), ("3.5",), (None,)])


def test_user_agent_rules_apply_in_order_in_batches_and_streams(spark, tmp_path):
    rules_df = create_df(
        spark,
        RULE_SCHEMA,
        [
            (2, "agent", r"(\w+)/(\d+)", None, None),
            (1, "agent", r"Silk'?(x)?", "${a} $1\\", None),
        ],
    )
    agents = ["Glint/7 Silk'", "Glint/7", "nothing", None]
    expected = [
        (agents[0], "${a} \\", None, "Other"),
        (agents[1], "Glint", "7", "Other"),
        ("nothing", "Other", None, "Other"),
        (None,) * 4,
    ]
    columns = ["ua", "ua_family", "ua_major", "os_family"]
    assert_same_rows(
        lookups.enrich_user_agent(
            create_df(spark, "ua string", agents), "ua", rules_df
        ).select(columns),
        expected,
    )

    stream_df = lookups.enrich_user_agent(
        FileStreamSource(spark, tmp_path, "ua string").add(*agents), "ua", rules_df
    )
    ingest_to_files(
        stream_df.select(columns), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_boundary_deduplication_uses_null_safe_full_row_comparison(spark):
    df = create_df(
        spark, "t int, v string", [(5, None), (5, "new"), (6, None), (None, None)]
    )
    seen_df = create_df(spark, "t int, v string", [(5, None), (6, None)])
    assert_same_rows(
        lookups.drop_boundary_duplicates(df, seen_df, "t", lit(5)),
        [(5, "new"), (6, None), (None, None)],
    )
