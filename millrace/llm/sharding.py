"""Partition a corpus into shards of bounded size using extendible hashing.

A shard holds the rows whose hash starts with its ``shard_prefix``. Starting from a single bucket, only buckets
over the size limit are split on their next bit, so most shards stay unchanged as the corpus grows.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm.frames import MaterializedTable, row_key, materialize, text_or_empty
from millrace.operators.ordered import preceding_window
from millrace.settings import require
from millrace.storage import Storage

SHARD_COLUMNS = ("shard_id", "shard_prefix", "shard_bytes")
MAX_BROADCAST_SLOTS = 2_000_000

_HASH_BITS = 62
# Extra bits the first directory page covers beyond the depth at which evenly filled buckets would fit.
_SPARE_BITS = 2
_DEEPER_PAGE_BITS = 12


class _DirectoryPage(NamedTuple):
    """One page of the hash directory: ``(slot, shard_id, shard_bytes)`` for each occupied ``depth``-bit prefix."""

    depth: int
    slots: MaterializedTable


def assign_shards(
    docs: DataFrame,
    max_bytes: int = 64 * 1024 * 1024,
    *,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``shard_id``, ``shard_prefix`` and ``shard_bytes``, and co-locate each shard's rows in pseudorandom order.

    A row's size is the UTF-8 byte length of its text plus one for a separator, so empty and null texts also count.
    ``shard_id`` is the prefix with a leading 1, read as a binary number. Every shard fits within ``max_bytes``,
    except that a single oversized row gets its own shard. Rows with the same id and text share a shard,
    unless together they exceed the limit. The result does not depend on the input's order or partitioning.
    """
    require(max_bytes > 0, "max_bytes must be positive")
    payload = docs.drop(*SHARD_COLUMNS)
    rows = payload.select(
        struct("*").alias("row"),
        _hash(lit(seed), row_key(key, text)).alias("hash"),
        (octet_length(text_or_empty(text)).cast("long") + 1).alias("bytes"),
    )
    rows, bytes_by_hash = _salt_skewed_hashes(rows, max_bytes)
    pages = _build_directory(bytes_by_hash, max_bytes)

    num_partitions = max(
        sum(page.slots.table.select("shard_id").distinct().count() for page in pages), 1
    )
    assigned = _lookup_shards(rows, pages).withColumn(
        "task", (col("shard_id") % num_partitions).cast("int")
    )
    partitioned = assigned.repartitionById(num_partitions, "task")
    # Include ``task`` in the window's partition keys to avoid another shuffle.
    occurrence = row_number().over(Window.partitionBy("task", "hash").orderBy("hash"))
    ordered = partitioned.withColumn(
        "order", xxhash64("hash", occurrence)
    ).sortWithinPartitions("shard_id", "order")
    prefix = substring(F.bin("shard_id"), 2, _HASH_BITS)
    return ordered.select(
        "row.*", "shard_id", prefix.alias("shard_prefix"), "shard_bytes"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`assign_shards` as one Parquet file per shard, and read it back.

    The output directory is published only once the write completes. An existing directory is left unchanged.
    """
    spark = sharded.sparkSession
    Storage(spark).publish(output_dir, sharded.write.partitionBy("shard_id").parquet)
    return spark.read.schema(sharded.schema).parquet(output_dir)


def _hash(*cols: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 64 - _HASH_BITS)


def _prefix_slot(depth: int) -> Column:
    """Return the first ``depth`` hash bits with a leading 1, so prefixes of different lengths never collide."""
    return shiftright(col("hash") + (1 << _HASH_BITS), _HASH_BITS - depth)


def _broadcast_if_small(materialized: MaterializedTable) -> DataFrame:
    return (
        broadcast(materialized.table)
        if materialized.rows <= MAX_BROADCAST_SLOTS
        else materialized.table
    )


def _salt_skewed_hashes(rows: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with skewed hashes salted, and ``(hash, bytes)`` totals with one row per hash.

    Bucket splits cannot separate rows with the same hash. When such rows exceed the limit, they are numbered
    within each input partition, offset by the counts of earlier partitions, and rehashed with that number as a salt.
    """
    totals = rows.groupBy("hash").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("repeats")
    )
    bytes_by_hash = materialize(totals, "shard-loads").table
    is_skewed = (col("bytes") > max_bytes) & (col("repeats") > 1)
    hot_keys = materialize(
        bytes_by_hash.filter(is_skewed).select("hash"), "shard-repeats"
    )
    if not hot_keys.rows:
        return rows, bytes_by_hash
    tagged = rows.withColumn("origin", spark_partition_id())
    skewed = materialize(
        tagged.join(_broadcast_if_small(hot_keys), "hash", "left_semi"),
        "shard-repeated-rows",
    ).table
    offset = zeroifnull(
        F.sum("count").over(
            preceding_window(Window.partitionBy("hash").orderBy("origin"))
        )
    )
    offsets = skewed.groupBy("hash", "origin").count().withColumn("earlier", offset)
    salt = col("earlier") + row_number().over(
        Window.partitionBy("hash", "origin").orderBy("hash")
    )
    salted = skewed.join(offsets, ["hash", "origin"]).select(
        "row", _hash("hash", salt).alias("hash"), "bytes"
    )
    return (
        rows.join(_broadcast_if_small(hot_keys), "hash", "left_anti").unionByName(
            salted
        ),
        bytes_by_hash.filter(~is_skewed)
        .drop("repeats")
        .unionByName(salted.drop("row")),
    )


def _build_directory(bytes_by_hash: DataFrame, max_bytes: int) -> list[_DirectoryPage]:
    """Build the hash directory. One page is usually enough; only slots still over the limit get a deeper page."""
    total_bytes = bytes_by_hash.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    depth = math.ceil(math.log2(max(total_bytes / max_bytes, 1))) + _SPARE_BITS
    pages = []
    while True:
        slotted = bytes_by_hash.withColumn("slot", _prefix_slot(depth))
        slots = materialize(
            _split_buckets(slotted, depth - min_depth, max_bytes, depth == _HASH_BITS),
            "shard-directory",
        )
        pages.append(_DirectoryPage(depth, slots))
        oversized = _broadcast_if_small(slots).filter(col("shard_id").isNull())
        if oversized.isEmpty():
            return pages
        bytes_by_hash = slotted.join(oversized, "slot", "left_semi").drop("slot")
        min_depth = depth + 1
        depth = min(depth + _DEEPER_PAGE_BITS, _HASH_BITS)


def _split_buckets(
    slotted: DataFrame, levels: int, max_bytes: int, at_max_depth: bool
) -> DataFrame:
    """Map each slot to its shortest prefix whose bucket needs no further split, if there is one."""
    size_aggs = F.sum("bytes").alias("bytes"), F.sum("hashes").alias("hashes")
    slots = slotted.withColumn("hashes", lit(1)).groupBy("slot").agg(*size_aggs)
    exploded = slots.withColumn("up", explode(sequence(lit(0), lit(levels))))
    ancestors = exploded.withColumn("bucket", call_function("shiftright", "slot", "up"))
    buckets = ancestors.groupBy("bucket").agg(*size_aggs)
    is_final = (
        (col("bytes") <= max_bytes)
        | (col("hashes") == 1)
        | (lit(at_max_depth) & (col("up") == 0))
    )
    shard_id = F.min(when(is_final, col("bucket"))).alias("shard_id")
    shard_bytes = F.max(when(is_final, col("bytes"))).alias("shard_bytes")
    return (
        ancestors.select("slot", "up", "bucket")
        .join(buckets, "bucket")
        .groupBy("slot")
        .agg(shard_id, shard_bytes)
    )


def _lookup_shards(rows: DataFrame, pages: list[_DirectoryPage]) -> DataFrame:
    def join_page(df: DataFrame, page: _DirectoryPage) -> DataFrame:
        entries = _broadcast_if_small(page.slots).filter(col("shard_id").isNotNull())
        entry = struct("shard_id", "shard_bytes").alias(f"at_{page.depth}")
        return df.join(
            entries.select("slot", entry),
            _prefix_slot(page.depth) == col("slot"),
            "left",
        ).drop("slot")

    shard = coalesce(*(f"at_{page.depth}" for page in pages)).alias("shard")
    return (
        reduce(join_page, pages, rows)
        .select("row", "hash", shard)
        .select("row", "hash", "shard.*")
    )
