"""Enrichment and filtering by lookup: dictionaries, IP ranges, user-agent rules and ingestion ledgers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    struct,
    to_json,
    when,
)

from millrace.functions import jsons, network
from millrace.functions.columns import (
    quote_identifier,
    sql_string_literal,
    with_column_evaluated_once,
)
from millrace.functions.rule_index import LOOKED_UP, RuleIndex
from millrace.functions.text import empty_to_null
from millrace.operators import paths
from millrace.operators.errors import record_error
from millrace.settings import require, require_one_of

BROADCAST_BYTES = 32 * 1024 * 1024


def _estimate_row_bytes() -> Column:
    """Conservatively estimate a row's size in bytes from its JSON encoding."""
    return octet_length(to_json(struct("*")))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a computed lookup table with one row per key.

    Adaptive query execution broadcasts the lookup if it is small and otherwise splits the skewed
    partition. Skew handling applies only to a join that reads two plain shuffles, not one fused with
    the lookup's own aggregation, so the lookup is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), list(on), how)


# --- dictionary lookups ---


def lookup_replace(
    df: DataFrame,
    path: str,
    mapping: DataFrame | Mapping[str, str],
    *,
    new: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace a field by exact string lookup in ``mapping``, a dict or a key-value DataFrame.

    If no key matches, the field (or ``new``) is unchanged. Duplicate keys resolve to their maximum value.
    """
    if not isinstance(mapping, DataFrame):
        mapping = df.sparkSession.createDataFrame(
            list(mapping.items()), "key string, value string"
        )
    lookup = mapping.toDF("_key", "_value").groupBy(
        col("_key").cast("string").alias("_key")
    )
    lookup = lookup.agg(F.max("_value").cast("string").alias("_value"))
    keyed_df = df.withColumn("_key", paths.get_text(df, path))
    if (
        mapping.select(F.sum(_estimate_row_bytes())).first()[0] or 0
    ) <= broadcast_bytes:
        joined_df = keyed_df.join(broadcast(lookup), "_key", "left")
    else:
        joined_df = join_lookup(keyed_df, lookup, ["_key"])
    return paths.set_field(
        joined_df, new or path, coalesce("_value", paths.get_text(df, new or path))
    ).drop("_key", "_value")


# --- IP ranges ---

_LOCATION_COLUMNS = ("country", "province", "city", "isp")
_CLAMPED_IP_END = f"least(ip_end, {2**32 - 1})"
_RANGES_PER_NETWORK = 16
_INDEX_ROW_BYTES = 40


def enrich_ip(
    df: DataFrame,
    path: str,
    ranges: DataFrame,
    *,
    prefix: str | None = None,
    found: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the columns of the range with the lowest ``ip_end`` at or above each row's IPv4 address.

    An empty country, province, city or ISP becomes "N/A". Unmatched rows get nulls and an error;
    ``found`` names an optional boolean match column. If any new column name collides with an existing
    one, all new columns get the prefix ``<field>_``.

    A range condition alone would cause a nested loop join, so this uses an equi-join on address buckets:
    /16 networks, or their /24s where more than 16 ranges end. Each row is compared with at most 256 ranges.
    One job sizes ``ranges`` first; the table and its index are each broadcast if small and shuffled otherwise.
    """
    attribute_names = [name for name in ranges.columns if name != "ip_end"]
    if prefix is None:
        collisions = {name.lower() for name in attribute_names} & {
            name.lower() for name in df.columns
        }
        prefix = paths.split(path)[-1] + "_" if collisions else ""

    def build_attribute_column(name: str) -> Column:
        value = col(quote_identifier(name))
        return (
            coalesce(empty_to_null(value), lit("N/A"))
            if name in _LOCATION_COLUMNS
            else value
        ).alias(prefix + name)

    def broadcast_if_small(table_df: DataFrame, size_bytes: int) -> DataFrame:
        return broadcast(table_df) if size_bytes <= broadcast_bytes else table_df

    stats = _collect_range_stats(ranges)
    index_df = broadcast_if_small(
        _index_ranges(ranges, stats.crowded, stats.highest_ends), stats.index_bytes
    )
    locations_df = broadcast_if_small(
        ranges.select(
            expr("ip_end as _place"), *map(build_attribute_column, attribute_names)
        ),
        stats.table_bytes,
    )

    address = paths.get_text(df, path)
    bucket_sql = (
        f"if(_address >> 16 in {stats.crowded}, _address >> 8, _address >> 16 << 8)"
    )
    enriched_df = (
        with_column_evaluated_once(df, "_address", network.ip_to_number(address))
        .join(
            index_df,
            expr(f"_cell = {bucket_sql} and _address between _first and _last"),
            "left",
        )
        .join(locations_df, expr("_place = _last"), "left")
    )
    enriched_df = record_error(
        enriched_df, "locate", isnull("_place"), "address has no range", address
    )
    if found:
        enriched_df = enriched_df.withColumn(found, isnotnull("_place"))
    return enriched_df.drop("_address", "_cell", "_first", "_last", "_place")


class _RangeStats(NamedTuple):
    """Estimated table and index sizes, dense /16 networks as a SQL list, and the maximum range end in each /8."""

    table_bytes: int
    index_bytes: int
    crowded: str
    highest_ends: list[int]


def _collect_range_stats(ranges: DataFrame) -> _RangeStats:
    """Collect range statistics to the driver. The result size is bounded by the address space, not the table size."""
    sized_df = ranges.select(
        expr(f"{_CLAMPED_IP_END} as end"),
        _estimate_row_bytes().alias("size"),
        lit(1).alias("ranges"),
    )
    aggregates = [
        expr(sql)
        for sql in ("sum(size) as size", "sum(ranges) as ranges", "max(end) as end")
    ]
    networks_df = (
        sized_df.filter("end >= 0")
        .groupBy(expr("end >> 16 as network"))
        .agg(*aggregates)
    )
    dense_networks_agg = expr(
        f"collect_list(if(ranges > {_RANGES_PER_NETWORK}, network, null)) as crowded"
    )
    rows = (
        networks_df.groupBy(expr("network >> 8"))
        .agg(*aggregates, dense_networks_agg)
        .collect()
    )
    dense_networks = sorted(network for row in rows for network in row.crowded)
    return _RangeStats(
        table_bytes=sum(row.size for row in rows),
        index_bytes=(
            sum(row.ranges for row in rows) + 2**16 + 255 * len(dense_networks)
        )
        * _INDEX_ROW_BYTES,
        crowded=f"({', '.join(map(str, dense_networks or [-1]))})",
        highest_ends=[row.end for row in rows],
    )


def _index_ranges(
    ranges: DataFrame, dense_networks_sql: str, highest_ends: Sequence[int]
) -> DataFrame:
    """Return each range's ``_first`` and ``_last`` address for every bucket (``_cell``) it overlaps.

    A bucket is identified by its first /24. Ranges are disjoint, so the index has at most one extra row per bucket.
    """
    preceding_ends = (
        max((end for end in highest_ends if end >> 24 < octet), default=-1)
        for octet in range(256)
    )
    preceding_ends_sql = ", ".join(map(str, preceding_ends))
    previous_end_sql = f"coalesce(lag(_last) over (partition by octet order by _last), array({preceding_ends_sql})[octet])"
    ends_df = ranges.filter("ip_end >= 0").selectExpr(
        "ip_end as _last",
        f"{_CLAMPED_IP_END} as top",
        f"int({_CLAMPED_IP_END} >> 24) as octet",
    )
    bounds_df = ends_df.selectExpr(f"{previous_end_sql} + 1 as _first", "*")
    networks_df = bounds_df.filter("_first <= top").selectExpr(
        "*", "explode(sequence(_first >> 16, top >> 16)) as network"
    )
    subnets_sql = "sequence(greatest(_first >> 8, network << 8), least(top >> 8, (network << 8) + 255))"
    buckets_sql = f"explode(if(network in {dense_networks_sql}, {subnets_sql}, array(network << 8))) as _cell"
    return networks_df.selectExpr(buckets_sql, "_first", "_last")


# --- user agents ---

# Per rule kind: the column prefix and the capture group for each column other than the family.
_AGENT_KINDS = {
    "agent": ("ua", {"major": 2, "minor": 3, "patch": 4}),
    "os": ("os", {"major": 2, "minor": 3, "patch": 4, "patch_minor": 5}),
    "device": ("device", {"model": 1}),
}


def enrich_user_agent(
    df: DataFrame,
    path: str,
    rules: DataFrame,
    *,
    kinds: Sequence[str] = tuple(_AGENT_KINDS),
    details: bool = True,
    max_rules: int = 100_000,
) -> DataFrame:
    """Add browser, operating system and device columns from the first matching rule of each kind.

    ``rules`` has ``rule_id`` (the match order), ``rule_kind``, ``regex_text``, ``family_name`` and ``brand``.
    If no rule matches, the family is "Other". If ``details`` is false, only the family columns are added.

    Rules are embedded in the query plan, and exceeding ``max_rules`` raises an error. Each row is tested only against
    rules whose required literals it contains, so both batches and streams are enriched in one pass without a shuffle.
    """
    for kind in kinds:
        require_one_of("rule kind", kind, _AGENT_KINDS)
    rule_rows = (
        rules.filter(col("rule_kind").isin(*kinds))
        .orderBy("rule_id")
        .limit(max_rules + 1)
        .collect()
    )
    require(
        len(rule_rows) <= max_rules,
        f"more than max_rules = {max_rules} user-agent rules",
    )
    rules_by_kind = {
        kind: [rule for rule in rule_rows if rule.rule_kind == kind] for kind in kinds
    }
    index = RuleIndex(
        [
            rule.regex_text
            for kind_rules in rules_by_kind.values()
            for rule in kind_rules
        ],
        groups=5 if details else 1,
    )

    enriched_df = index.look_up(df, paths.get_text(df, path))
    offset = 0
    for kind, kind_rules in rules_by_kind.items():
        matched_df = with_column_evaluated_once(
            enriched_df,
            "_match",
            index.first_match(range(offset, offset + len(kind_rules))),
        )
        enriched_df = matched_df.withColumns(
            _agent_columns(kind, kind_rules, offset, details)
        )
        offset = offset + len(kind_rules)
    return enriched_df.drop(*LOOKED_UP, "_match")


def _agent_columns(
    kind: str, rules: Sequence[Row], offset: int, details: bool
) -> dict[str, Column]:
    def get_rule_value(values: Iterable[str | None]) -> Column:
        return expr(
            f"get(cast(array({', '.join(map(sql_string_literal, values))}) as array<string>), _match.rule - {offset})"
        )

    def get_group(number: int) -> Column:
        return get("_match.groups", number)

    prefix, groups = _AGENT_KINDS[kind]
    template = get_rule_value(
        "$1" if rule.family_name is None else rule.family_name for rule in rules
    )
    family = empty_to_null(replace(template, lit("$1"), get_group(1)))
    columns = {
        "family": when(
            expr("_match is null and _subject is not null"), "Other"
        ).otherwise(family)
    }
    if details:
        if kind == "device":
            columns["brand"] = get_rule_value(rule.brand or None for rule in rules)
        columns |= {
            name: empty_to_null(get_group(number)) for name, number in groups.items()
        }
    return {f"{prefix}_{name}": value for name, value in columns.items()}


# --- deduplication and tag inheritance ---


def skip_ingested(df: DataFrame, ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose ``keys`` are already in the ingestion ledger."""
    return df.join(ledger.select(*keys), list(keys), "left_anti")


def drop_boundary_duplicates(
    df: DataFrame, seen: DataFrame, time_column: str, cursor: Column
) -> DataFrame:
    """Drop rows at the ``cursor`` timestamp that exactly match a row in ``seen``. Rows at other times are not shuffled."""
    at_cursor = col(time_column).eqNullSafe(cursor)
    row_json = to_json(struct(*map(quote_identifier, df.columns)), jsons.JSON_OPTIONS)
    boundary_df = df.filter(at_cursor).withColumn("_content", row_json)
    unseen_df = boundary_df.join(
        seen.select(row_json.alias("_content")), "_content", "left_anti"
    ).drop("_content")
    return df.filter(~at_cursor).unionByName(unseen_df)


def inherit_tags(
    df: DataFrame, parents: DataFrame, keys: Sequence[str], tags: Sequence[str]
) -> DataFrame:
    """Copy ``tags`` from the unique row of ``parents`` with the same ``keys``, e.g. from a device to its ports."""
    return join_lookup(df, parents.select(*keys, *tags), keys)
