"""Build a prefix trie over conversation turns to measure how much text prefix sharing would save.

Each conversation is encoded as the 128-bit hashes of its prefixes, and identical conversations are merged. They are
then inserted into a z-fast trie in batches. Conversations that exit the trie at the same node with the same turn form
a *branch*, which is independent of all other conversations:

- A branch that fits in one task is inserted as a single batch.
- For an oversized branch, only a random sample is inserted. The other paths look up their exit depths in that batch,
  across as many tasks as needed, which splits them into smaller branches. The number of passes is logarithmic in the
  size of the largest branch.

Tasks return compacted edges with their subtree counts, and Spark expands those into one node per turn.
Only the *trunk*, the nodes shared by several tasks, is aggregated across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    expr,
    get,
    least,
    lit,
    make_valid_utf8,
    nvl,
    octet_length,
    pmod,
    posexplode,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.functions.columns import apply_udf
from millrace.llm.frames import top_level_column, materialize, summarize, text_or_empty
from millrace.llm.z_fast_trie import Path, ZFastTrie
from millrace.settings import Schema, as_struct, require

MAX_BATCH_TURNS = 200_000
_MIN_BATCH_TURNS = 1_000
# An oversized branch's sampled batch is replicated to all its tasks, so it is sized at 1/N of a task's load.
_BATCHES_PER_LOAD = 4
_ROOT_HASH = bytes(16)
_EDGE_SCHEMA = (
    "conv_id {0}, parent_conv_id {0}, top long, bottom long, n_convs long, children long, n_leaves long, "
    "saved_below long, is_stem boolean, on_stem boolean, steps array<struct<node:binary, parent:binary, bytes:long>>"
)
_NODE_COLUMNS = ("node", "parent", "conv_id", "depth", "parent_conv_id")
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


@dataclass(frozen=True)
class ConversationTrie:
    """A trie's ``nodes``, the terminal ``node`` of each conversation (``ends``), and the source ``turns``.

    A node is a distinct prefix of turns, and its members are the conversations that start with that prefix. Its
    columns are its hash ``node``, the ``parent`` hash, ``depth``, the smallest member ids of the node (``conv_id``)
    and of its parent (``parent_conv_id``), ``n_convs`` and ``n_children``. Two more columns aggregate over the
    subtree, including the node itself: ``n_leaves`` counts the leaves, and ``saved_tokens`` counts the UTF-8 bytes
    of text that all but one member of each node would duplicate.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn. Only this step shuffles text."""
        turns = self.turns.select("conv_id", posexplode("turns")).selectExpr(
            "conv_id", "pos + 1L as depth", "col.*"
        )
        join_key = struct("conv_id", "depth").alias("place")
        return (
            self.nodes.select("*", join_key)
            .join(turns.select(join_key, "role", "text"), "place", "left")
            .drop("place")
        )

    def with_ends_digest(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated integer ids that end there.

        SHA-256 needs its input in order, so id ranges are concatenated in parallel and then hashed sequentially.
        """
        ranges = self.ends.dropna().groupBy(
            "node", shiftright("conv_id", 10).alias("range")
        )
        id_lists = ranges.agg(
            expr(
                "array_join(cast(sort_array(collect_list(conv_id)) as array<string>), ',') as ids"
            )
        )
        digests = _map_groups(
            id_lists,
            ["node"],
            col("range"),
            _digest_ids,
            "node binary, ends_sha256 string",
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def collect_turns(
    rows: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    *,
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Group one row per turn into one row per conversation, with its ``keys`` and a ``turns`` array.

    Like a document, a conversation must fit in a single row. Turns are sorted by ``turn``, nulls first, then by role
    and text, with null treated as empty. Duplicate rows are kept as duplicate turns, and null is a valid key.
    """
    turn_struct = struct(
        top_level_column(turn).alias("turn"),
        text_or_empty(role).alias("role"),
        text_or_empty(text).alias("text"),
    )
    sorted_turns = transform(
        sort_array(collect_list(turn_struct)), lambda x: x.dropFields("turn")
    )
    return rows.groupBy(*map(top_level_column, keys)).agg(sorted_turns.alias("turns"))


def build_conversation_trie(
    conversations: DataFrame,
    *,
    key: str = "conv_id",
    turns: str = "turns",
    max_batch_turns: int = MAX_BATCH_TURNS,
) -> ConversationTrie:
    """Build the trie from one row per conversation, where ``turns`` is an array of ``(role, text)`` structs.

    Null roles, texts and arrays are treated as empty, and texts are compared in full. A conversation with no turns
    belongs only to the root. Every row counts as a member, including duplicates, and null ids sort last.
    An empty input produces no nodes, not even a root. ``max_batch_turns`` only limits per-task memory.
    """
    require(max_batch_turns > 0, "max_batch_turns must be positive")
    cleaned = conversations.select(
        top_level_column(key).alias("conv_id"),
        _clean_turns(top_level_column(turns)).alias("turns"),
    )
    paths = materialize(
        cleaned.select(
            "conv_id", _compute_prefix_path(col("turns")).alias("path")
        ).select("conv_id", "path.*"),
        "paths",
    )
    end_node = element_at("hashes", -1).alias("node")
    unique_paths = paths.table.groupBy(end_node).agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("hashes", "sizes")),
    )
    batches = _plan_batches(
        _store_with_branches(unique_paths.withColumn("exit", lit(0))), max_batch_turns
    )
    schema = _EDGE_SCHEMA.format(cleaned.schema["conv_id"].dataType.simpleString())
    edges = _map_groups(
        batches, ["branch"], asc_nulls_last("conv_id"), _insert_batch, schema
    )
    return ConversationTrie(
        _expand_edges(materialize(edges, "edges").table),
        paths.table.select("conv_id", end_node),
        cleaned,
    )


def _clean_turns(turns: Column) -> Column:
    def clean_turn(turn: Column) -> Column:
        return struct(
            *(
                make_valid_utf8(nvl(turn[name], lit(""))).alias(name)
                for name in ("role", "text")
            )
        )

    return coalesce(transform(turns, clean_turn), array())


def _compute_prefix_path(turns: Column) -> Column:
    """Compute the ``hashes`` and ``sizes`` of all prefixes. Turns are hashed first, so no text leaves the JVM."""

    def hash_turn(turn: Column) -> Column:
        return sha2(
            concat_ws(":", octet_length(turn["role"]), turn["role"], turn["text"]), 256
        )

    def accumulate_prefixes(
        digests: list[str], sizes: list[int]
    ) -> tuple[list[bytes], list[int]]:
        hashes = accumulate(
            digests,
            lambda acc, digest: hashlib.sha256(acc + digest.encode()).digest()[:16],
            initial=_ROOT_HASH,
        )
        return list(hashes), list(accumulate(sizes, initial=0))

    sizes = transform(turns, lambda turn: octet_length(turn["text"]))
    return apply_udf(
        accumulate_prefixes,
        "struct<hashes:array<binary>, sizes:array<long>>",
        transform(turns, hash_turn),
        sizes,
    )


def _store_with_branches(paths: DataFrame) -> DataFrame:
    """Add ``branch`` and ``load`` to the paths and materialize them.

    ``exit`` is the depth at which a path leaves the trie built so far. A path that ends there forms its own branch.
    """
    branch = struct(
        "exit", coalesce(get("hashes", col("exit") + 1), "node").alias("node")
    )
    return materialize(
        paths.withColumns({"branch": branch, "load": size("hashes")}), "branches"
    ).table


def _plan_batches(pending: DataFrame, max_batch_turns: int) -> DataFrame:
    """Return the paths keyed by ``branch``, splitting branches that exceed the per-task load limit.

    Paths with ``copies = 0`` are placeholders that only define the structure of the trunk.
    """
    num_partitions = int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    avg_load = pending.agg(zeroifnull(F.sum("load"))).first()[0] // num_partitions
    max_load = min(max(avg_load, _MIN_BATCH_TURNS), max_batch_turns)
    batches = []
    num_shards = least(ceil(F.sum("load") / max_load), count("*")).alias("shards")
    # Always include this path in the sample, so that every pass advances by at least one turn.
    pivot_hash = F.min(when(col("load") > col("exit") + 2, xxhash64("node"))).alias(
        "guide"
    )
    while (
        oversized := materialize(
            summarize(pending, "branch", num_shards, pivot_hash).where("shards > 1"),
            "crowded",
        )
    ).rows:
        oversized_paths = pending.join(oversized.table, "branch")
        sampled = oversized_paths.where(
            f"xxhash64(node) = guide or xxhash64(node, exit) % (shards * {_BATCHES_PER_LOAD}) = 0"
        )
        # Drop the last turn so that a sampled path never ends in a leaf, whatever later batches attach to it.
        truncated_cols = {
            name: F.slice(name, 1, col("load") - 1) for name in ("hashes", "sizes")
        }
        batch = materialize(
            sampled.withColumns(truncated_cols | {"copies": lit(0).cast("long")}),
            "batch",
        ).table
        batches += [
            pending.join(oversized.table, "branch", "left_anti"),
            batch.select(pending.columns),
        ]

        sharded = oversized_paths.withColumn(
            "shard", pmod(xxhash64("node"), "shards")
        ).unionByName(
            batch.withColumn("shard", expr("explode(sequence(0, shards - 1))"))
        )
        schema = pending.drop("branch", "load").schema
        pending = _store_with_branches(
            _map_groups(
                sharded, ["branch", "shard"], col("copies"), _find_exit_depths, schema
            )
        )
    return reduce(DataFrame.unionByName, batches, pending)


def _row_to_path(row: dict) -> Path:
    return Path(row["hashes"], row["sizes"], row["conv_id"], row["copies"])


def _find_exit_depths(rows: Iterable[dict]) -> Iterator[dict]:
    """Build a trie from the sampled batch, which sorts first, then look up the exit depth of every other path."""
    trie = None
    for row in rows:
        trie = trie or ZFastTrie(_row_to_path(row), row["exit"])
        if row["copies"]:
            yield row | {"exit": trie.find_exit(_row_to_path(row))[1]}
        else:
            trie.insert(_row_to_path(row))


def _insert_batch(rows: Iterable[dict]) -> Iterator[dict]:
    """Yield the edges of one branch. Paths are sorted by id, so the first path on an edge is its smallest member."""
    trie = None
    for row in rows:
        trie = trie or ZFastTrie(_row_to_path(row), row["exit"])
        trie.insert(_row_to_path(row))
    for node in trie.tallied_nodes():
        hashes, depths = node.path.hashes, range(node.top + 1, node.depth + 1)
        yield {
            "conv_id": node.path.id,
            "parent_conv_id": node.parent and node.parent.path.id,
            "top": node.top,
            "bottom": node.depth,
            "n_convs": node.members,
            "children": node.children,
            "n_leaves": node.leaves,
            "saved_below": node.saved_below,
            "is_stem": node is trie.stem,
            "on_stem": node.parent is trie.stem,
            "steps": [
                (
                    hashes[depth],
                    hashes[depth - 1] if depth else None,
                    node.bytes_from(depth),
                )
                for depth in depths
            ],
        }


def _expand_edges(edges: DataFrame) -> DataFrame:
    """Explode edges into one node per turn. A stem repeats nodes from an earlier batch and only adds to their counts."""
    is_new_sql = "int(not is_stem)"
    nodes = edges.select("*", posexplode("steps").alias("place", "step")).selectExpr(
        *("step.node", "step.parent", "conv_id", "n_convs", "n_leaves"),
        "top + 1 + place as depth",
        "if(place = 0, parent_conv_id, conv_id) as parent_conv_id",
        f"if(top + 1 + place = bottom, children, {is_new_sql}) as n_children",
        f"saved_below + (n_convs - {is_new_sql}) * step.bytes as saved_tokens",
        "is_stem or n_convs = 0 as in_trunk",
        "on_stem and place = 0 as on_trunk",
    )
    trunk_groups = nodes.where("in_trunk").groupBy("node", "parent", "depth")
    trunk = materialize(
        trunk_groups.agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(n).alias(n) for n in _COUNT_COLUMNS),
        ),
        "trunk",
    ).table
    parents = trunk.selectExpr("node as parent", "conv_id as parent_conv_id")
    upper_nodes = trunk.union(
        nodes.where("on_trunk and not in_trunk").select(trunk.columns)
    ).join(parents, "parent", "left")
    lower_nodes = nodes.where("not on_trunk and not in_trunk")
    return upper_nodes.select(*_NODE_COLUMNS, *_COUNT_COLUMNS).union(
        lower_nodes.select(*_NODE_COLUMNS, *_COUNT_COLUMNS)
    )


def _digest_ids(ranges: Iterator[dict]) -> Iterator[dict]:
    first_range = next(ranges)
    digest = hashlib.sha256(first_range["ids"].encode())
    for id_range in ranges:
        digest.update(f",{id_range['ids']}".encode())
    yield {"node": first_range["node"], "ends_sha256": digest.hexdigest()}


def _map_groups(
    df: DataFrame, keys: list[str], order: Column, func: Callable, schema: Schema
) -> DataFrame:
    """Stream each group's rows, sorted by ``order``, through ``func``. Most groups are tiny and share Arrow batches."""
    spark_schema = as_struct(schema).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            result
            for _, group in groupby(rows, itemgetter(*keys))
            for result in func(group)
        )
        while chunk := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, order)
        .mapInArrow(process_partition, spark_schema)
    )
