"""An exact Jaccard similarity self-join on word shingles, using prefix trees over globally ordered sets.

Texts with identical shingle sets are deduplicated into one *node*. Each step prunes only provable non-matches:

1. Drop nodes with too many shingles that occur in no other node. Sampling the hash space is enough to prove this.
2. Order the remaining shingles by document frequency. Shingles with identical posting lists are adjacent in that
   order and are collapsed into one weighted *token*.
3. Apply prefix filtering: matching sets must share one of their rarest tokens. Nodes with such a token are grouped
   under the most representative one, the *leader*, and each group is self-joined using a
   :class:`~millrace.llm.prefix_tree.PrefixTree`.
4. Split groups that are too large for one task into blocks and replicate the leader to each, which connects a large
   cluster of near-duplicates in linear time. Compare across blocks only for tokens that still span several components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    max_by,
    struct,
)

from millrace.llm.components import connected_components
from millrace.llm.frames import (
    BloomFilter,
    top_level_column,
    row_key,
    materialize,
    summarize,
    text_or_empty,
)
from millrace.llm.minhash import MinHash
from millrace.llm.prefix_tree import PrefixTree
from millrace.llm.tokens import sizes_to_offsets, ranges, iter_slices, with_text_fields
from millrace.settings import require

# A set's weight is its shingle count plus this overhead, which bounds both the bytes and the number of sets per block.
_SET_WEIGHT = 2000
BLOCK_WEIGHT = 500_000

_Shingler = Callable[[pa.Array], list[np.ndarray]]


@dataclass(frozen=True)
class SimilarTexts:
    """The result of a similarity join.

    ``members`` has one row per input row: its id, ``n_shingles``, ``component_id`` and ``class_id``. ``class_id`` is
    the smallest id with an identical shingle set, and ``component_id`` is the smallest id in the row's connected
    component, including its own.

    ``links (class_id, other_class_id, common, similarity)`` contains enough verified pairs to connect every
    component. It is not exhaustive, because the pair count is quadratic in the size of a near-duplicate cluster.
    """

    members: DataFrame
    links: DataFrame


def join_similar_texts(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> SimilarTexts:
    """Link texts whose shingle sets have a Jaccard similarity of at least ``percent`` (inclusive).

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle; null or blank texts never match. Duplicate rows are preserved, and null ids sort last.
    Shingles and sets are identified by 64-bit hashes, so the result is exact barring hash collisions.
    ``block_weight`` only limits the work per task.
    """
    require(block_weight > 0, "block_weight must be positive")
    shingler = MinHash(shingle_words, percent).shingle_sets

    def compute_fingerprints(texts: pa.Array) -> list:
        sets = shingler(texts)
        return [[len(shingle_set) for shingle_set in sets], _hash_to_node_ids(sets)]

    rows = docs.select(
        top_level_column(key).alias("id"),
        row_key(key, text).alias("row_key"),
        text_or_empty(text).alias("text"),
    )
    fingerprints = materialize(
        with_text_fields(
            rows, col("text"), "size long, node long", compute_fingerprints
        ).drop("text"),
        "sizes",
    )
    by_node = fingerprints.table.filter("size > 0").groupBy("node", "size")
    nodes = materialize(
        by_node.agg(F.min("id").alias("class_id"), F.min("row_key").alias("row_key")),
        "nodes",
    ).table

    sets = _build_ordered_sets(
        _filter_candidate_texts(rows, nodes, shingler, percent),
        nodes,
        shingler,
        percent,
    )
    links = _link_sets(sets, percent, block_weight)

    components = connected_components(links.select("node", "other")).join(
        nodes.select("node", "class_id"), "node"
    )
    component_ids = summarize(
        components, "root", F.min("class_id").alias("component_id")
    )
    classes = nodes.select("node", "class_id").join(
        components.drop("class_id").join(component_ids, "root"), "node", "left"
    )
    members = fingerprints.table.join(
        materialize(classes, "classes").table, "node", "left"
    ).select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        coalesce("component_id", "class_id", "id").alias("component_id"),
        coalesce("class_id", "id").alias("class_id"),
    )
    other_nodes = nodes.selectExpr(
        "node as other", "class_id as other_class_id", "size as other_size"
    )
    pairs = links.distinct().join(nodes, "node").join(other_nodes, "other")
    similarity = expr("common / (size + other_size - common) as similarity")
    return SimilarTexts(
        members, pairs.select("class_id", "other_class_id", "common", similarity)
    )


def _hash_to_node_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64, len(sets)).view(
        np.int64
    )


def _build_postings(
    texts: DataFrame, shingler: _Shingler, sample_percent: int = 100
) -> DataFrame:
    """Return ``(node, shingle)`` postings for the shingles in a fixed ``sample_percent`` of the hash space."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                sets = shingler(batch["text"][chunk])
                shingles = np.concatenate(sets)
                nodes = np.repeat(
                    _hash_to_node_ids(sets), [len(shingle_set) for shingle_set in sets]
                )
                is_sampled = shingles % 100 < sample_percent
                yield pa.record_batch(
                    {"node": nodes[is_sampled], "shingle": shingles[is_sampled]}
                )

    return texts.select("text").mapInArrow(emit_postings, "node long, shingle long")


def _filter_candidate_texts(
    rows: DataFrame, nodes: DataFrame, shingler: _Shingler, percent: int
) -> DataFrame:
    """Return one text for each node that could share at least ``percent`` of its shingles.

    The sampling rate is slightly above the largest fraction of unshared shingles a matching set can have.
    Unsampled shingles are assumed to be shared, so the filter has no false negatives.
    """
    by_shingle = _build_postings(rows, shingler, 110 - percent).groupBy("shingle")
    unshared_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).filter("node = last")
    unshared_counts = nodes.join(
        unshared_shingles.groupBy("node").agg(count("*").alias("own")), "node", "left"
    )
    candidates = materialize(
        unshared_counts.filter(
            f"100 * (size - zeroifnull(own)) >= {percent} * size"
        ).select("row_key"),
        "hopeful",
    )
    bloom_matches, _ = BloomFilter(candidates, "row_key").split(rows, "row_key")
    texts = bloom_matches.groupBy("row_key").agg(any_value("text").alias("text"))
    return materialize(
        texts.join(candidates.table, "row_key", "left_semi"), "hopeful-texts"
    ).table


def _build_ordered_sets(
    texts: DataFrame, nodes: DataFrame, shingler: _Shingler, percent: int
) -> DataFrame:
    """Return ``node``, ``size``, ``typicality`` and the shared ``tokens`` for each candidate set.

    A token's ``rest`` is its suffix weight: the shingle count from that token onward, in rarest-first order.
    """
    postings = _build_postings(texts, shingler)
    shingle_stats = summarize(
        postings, "shingle", count("*").alias("holders"), bit_xor("node").alias("token")
    )
    shared_postings = postings.join(shingle_stats.filter("holders > 1"), "shingle")
    tokens = shared_postings.groupBy("node", "holders", "token").agg(
        count("*").alias("weight")
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("token")
    )
    sets = (
        tokens.withColumn("rest", F.sum("weight").over(frequency_desc_window))
        .groupBy("node")
        .agg(
            collect_list(struct("holders", "token", "weight", "rest")).alias("tokens"),
            F.sum("weight").alias("shared"),
            F.sum(col("weight") * col("holders").cast("double")).alias("company"),
        )
        .join(nodes, "node")
        .filter(f"100 * shared >= {percent} * size")
    )
    return materialize(
        sets.selectExpr("node", "size", "company / sqrt(size) as typicality", "tokens"),
        "sets",
    ).table


def _link_sets(sets: DataFrame, percent: int, block_weight: int) -> DataFrame:
    """Return enough ``(node, other, common)`` links to connect every component."""
    prefix_tokens = materialize(
        _select_prefix_tokens(sets, percent), "rare-tokens"
    ).table
    group_members = materialize(
        prefix_tokens.select("leader", "node", "size").distinct(), "followers"
    ).table
    group_sizes = summarize(
        group_members,
        "leader",
        _blocks(block_weight).alias("blocks"),
        count("*").alias("nodes"),
    )
    groups = materialize(group_sizes.filter("nodes > 1"), "followings").table
    block_ids = expr(
        "explode(if(node = leader, sequence(0, blocks - 1), array(pmod(node, blocks))))"
    )
    assignments = group_members.join(groups, "leader").withColumn("block", block_ids)
    links = _link_tiles(assignments, struct("leader", "block"), sets, percent)
    if (oversized_groups := groups.filter("blocks > 1")).isEmpty():
        return links

    roots = connected_components(links.select("node", "other"))
    unresolved = materialize(
        _find_unresolved_candidates(
            prefix_tokens.join(oversized_groups, "leader", "left_semi"), roots
        ),
        "unsettled",
    )
    if not unresolved.rows:
        return links
    tile_key = expr(
        "struct(leader, least(block, partner) as low, greatest(block, partner) as high)"
    )
    return links.union(
        _link_tiles(
            _assign_block_pairs(unresolved.table, block_weight), tile_key, sets, percent
        )
    )


def _select_prefix_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(token, leader, node, size, reach)`` for tokens that could be the rarest a node shares with a match.

    The suffix starting at that token must contain the entire overlap, so a match has at most ``reach`` shingles.
    """
    prefix = expr(
        f"inline(filter(tokens, each -> 100 * each.rest >= {percent} * size))"
    )
    max_match_size = expr(f"({100 + percent} * rest) div {percent} - size as reach")
    postings = sets.select("node", "size", "typicality", prefix).select(
        "token", "node", "size", "typicality", max_match_size
    )
    leader = max_by("node", struct("typicality", "node")).alias("leader")
    aggregations = map(
        expr, ("min(size) as smallest", "max(reach) as farthest", "count(*) as nodes")
    )
    with_leaders = postings.join(
        summarize(postings, "token", leader, *aggregations).filter("nodes > 1"), "token"
    )
    candidates = with_leaders.filter(
        "node = leader or (smallest <= reach and size <= farthest)"
    )
    return candidates.select("token", "leader", "node", "size", "reach")


def _find_unresolved_candidates(
    prefix_tokens: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``(leader, node, size, root)`` for nodes that may have a match in another component via a prefix token."""
    with_roots = prefix_tokens.join(roots, "node", "left").join(
        roots.toDF("leader", "leader_root"), "leader", "left"
    )
    root_mismatch = "coalesce(root, node) <> coalesce(leader_root, leader) as strays"
    postings = materialize(
        with_roots.selectExpr(
            *prefix_tokens.columns, "coalesce(root, node) as root", root_mismatch
        ),
        "placed",
    ).table
    aggregations = (
        "min(root) < max(root) as is_split",
        "min(if(strays, size, null)) as smallest",
        "max(if(strays, reach, null)) as farthest",
    )
    cross_component = postings.join(
        summarize(postings, "token", *map(expr, aggregations)).filter("is_split"),
        "token",
    )
    candidates = cross_component.filter(
        "strays or (smallest <= reach and size <= farthest)"
    )
    return candidates.select("leader", "node", "size", "root").distinct()


def _assign_block_pairs(group_members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each node to a ``block`` and emit one row per ``partner`` block it must be compared with.

    Each large component forms its own ``side``, whose blocks are never compared with each other. Small components
    share one side.
    """
    keyed_members = group_members.withColumn("part", struct("leader", "root"))
    size_flags = summarize(
        keyed_members, "part", (_blocks(block_weight) > 1).alias("is_large")
    )
    with_sides = keyed_members.join(size_flags, "part").withColumn(
        "side", expr("struct(leader, if(is_large, root, null) as root)")
    )
    group_window = Window.partitionBy("side.leader")
    sides = summarize(
        with_sides, "side", _blocks(block_weight).alias("blocks")
    ).withColumns(
        {
            "end": F.sum("blocks").over(group_window.orderBy("side.root")),
            "total": F.sum("blocks").over(group_window),
        }
    )
    partner_count = expr("if(side.root is null, total, total - blocks)")
    block_ranges = materialize(
        sides.withColumn("partners", partner_count).filter("partners > 0"), "sides"
    ).table
    return with_sides.join(block_ranges, "side").selectExpr(
        *("side.leader", "node", "end - 1 - pmod(node, blocks) as block"),
        "explode(transform(sequence(end, end + partners - 1), each -> each % total)) as partner",
    )


def _blocks(block_weight: int) -> Column:
    """Return an aggregate expression for the number of blocks a group of nodes needs."""
    return least(ceil(F.sum(col("size") + _SET_WEIGHT) / block_weight), count("*"))


def _link_tiles(
    assignments: DataFrame, tile_key: Column, sets: DataFrame, percent: int
) -> DataFrame:
    def find_links(members: pa.Table) -> pa.Table:
        tree = PrefixTree(
            _to_bitsets(members["tokens"].combine_chunks()),
            members["size"].to_pylist(),
            percent,
        )
        links = np.array(list(tree.links()), np.int64).reshape(-1, 3)
        endpoints = np.sort(members["node"].to_numpy()[links[:, :2]])
        return pa.table(
            {"node": endpoints[:, 0], "other": endpoints[:, 1], "common": links[:, 2]}
        )

    tiled_sets = assignments.select(tile_key.alias("tile"), "node").join(
        sets.drop("typicality"), "node"
    )
    return materialize(
        tiled_sets.groupBy("tile").applyInArrow(
            find_links, "node long, other long, common long"
        ),
        "links",
    ).table


def _to_bitsets(sets: pa.ListArray) -> list[int]:
    """Encode each set with one bit per shingle, placing the most frequent shingles in the highest bits.

    Shingles that occur in only one set of the tile are omitted.
    """
    frequencies, tokens, weights = (
        sets.flatten().field(name).to_numpy() for name in ("holders", "token", "weight")
    )
    _, first_indices, token_ids, counts = np.unique(
        tokens, return_index=True, return_inverse=True, return_counts=True
    )
    widths = np.where(counts > 1, weights[first_indices], 0)
    frequency_order = np.argsort(frequencies[first_indices], kind="stable")
    bit_offsets = sizes_to_offsets(widths[frequency_order])
    starts = bit_offsets[np.argsort(frequency_order)]

    def pack_bits(ids: np.ndarray) -> int:
        bits = np.zeros(bit_offsets[-1], bool)
        bits[ranges(starts[ids], widths[ids])] = True
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    return [
        pack_bits(ids)
        for ids in np.split(token_ids, np.cumsum(sets.value_lengths().to_numpy())[:-1])
    ]
