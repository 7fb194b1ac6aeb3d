"""Exact verification of near-duplicate candidate groups, in tiles of bounded size.

A tile is a set of texts that one task compares pairwise. It emits one edge per text rather than every matching pair.
A group that fits in one tile is verified directly. Oversized groups go through three exact steps:

1. Prefix filtering splits the group into cells, since two sets can only match if their rarest shingles overlap.
   This separates documents that only share a common passage.
2. Each cell is partitioned into blocks, and each block is compared with itself and with a pivot, the cell's most
   representative text. This links a dense cluster of near-duplicates in linear time. Texts that are not linked
   to the pivot get new pivots, to find any remaining dense clusters.
3. A text is compared with another block only if that block contains a text from a different cluster that shares
   one of its rarest shingles and passes the size filter.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from millrace.llm.components import EDGE_SCHEMA, connected_components
from millrace.llm.frames import MaterializedTable, materialize, summarize
from millrace.llm.minhash import MinHash
from millrace.llm.tokens import with_text_fields

# A text's weight is its shingle count plus this overhead, which bounds both the bytes and the texts per block.
_TEXT_WEIGHT = 1000
BLOCK_WEIGHT = 1_000_000
# Minimum fraction of its texts that a pivot round must resolve to justify another round.
_MIN_RESOLVED_FRACTION = 0.2


def verify_candidate_groups(
    candidates: DataFrame, minhash: MinHash, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return ``(node, root)``, one root per cluster, from a materialized table ``(node, group, n_shingles, text)``."""
    block_counts = summarize(candidates, "group", _blocks(block_weight).alias("blocks"))
    oversized_groups = materialize(
        block_counts.filter(col("blocks") > 1), "crowded-groups"
    )
    if not oversized_groups.rows:
        return _link_tiles(candidates, minhash, "group")
    small_group_edges = _link_tiles(
        candidates.join(oversized_groups.table, "group", "left_anti"), minhash, "group"
    )

    cells = _split_into_cells(
        candidates.join(oversized_groups.table, "group", "left_semi"), minhash
    )
    clusters = connected_components(_link_dense_clusters(cells, minhash, block_weight))
    block_pairs = materialize(
        _candidate_block_pairs(cells.table, clusters, minhash, block_weight), "meetings"
    )
    if not block_pairs.rows:
        return small_group_edges.union(clusters)
    cross_block_edges = _link_tiles(
        cells.table.join(block_pairs.table, "node"), minhash, "cell", "low", "high"
    )
    return small_group_edges.union(
        connected_components(clusters.union(cross_block_edges))
    )


def build_star_edges(members: DataFrame, bucket: str) -> DataFrame:
    """Return an edge from every ``node`` to the smallest node in its ``bucket``, instead of all pairs."""
    bucket_roots = summarize(
        members, bucket, F.min("node").alias("root"), F.max("node").alias("last")
    )
    multi_node_buckets = bucket_roots.filter(col("root") < col("last")).drop("last")
    return (
        members.join(multi_node_buckets, bucket)
        .groupBy("node")
        .agg(explode(collect_set("root")).alias("root"))
    )


def _blocks(block_weight: int, condition: Column | bool = True) -> Column:
    """Return an aggregate for the number of blocks needed by the group members that satisfy ``condition``."""
    weight = when(lit(condition), col("n_shingles") + _TEXT_WEIGHT)
    return least(ceil(F.sum(weight) / block_weight), count(weight))


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col))


def _link_tiles(rows: DataFrame, minhash: MinHash, *tile: str) -> DataFrame:
    """Return ``(node, root)`` for every row of every tile. A row marked ``is_pivot`` is the root of its cluster."""
    pivot_sort_keys = [("is_pivot", "descending")] if "is_pivot" in rows.columns else []

    def link_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by([*pivot_sort_keys, ("node", "ascending")])
        roots = minhash.link(members["text"].combine_chunks())
        return pa.table({"node": members["node"], "root": members["node"].take(roots)})

    # Group by a struct to force a shuffle: with separate keys, rows already partitioned by cell would stay in one task.
    tiled = rows.select(
        struct(*tile).alias("tile"), *dict(pivot_sort_keys), "node", "text"
    )
    return tiled.groupBy("tile").applyInArrow(link_tile, EDGE_SCHEMA)


def _split_into_cells(members: DataFrame, minhash: MinHash) -> MaterializedTable:
    """Return the members that pass the prefix filter, with their ``cell``, its ``pivot``, and their own ``prefix``.

    With shingles ordered rarest first, two matching sets share one among the first ``n - ceil(t * n) + 1`` of each.
    The pivot is the member with the highest cosine similarity to the sum of the group's sets.
    """
    shingle_sets = with_text_fields(
        members,
        col("text"),
        "shingles array<long>",
        lambda texts: [minhash.shingle_sets(texts)],
    )
    exploded = shingle_sets.select(
        "node", "group", "n_shingles", explode("shingles").alias("shingle")
    )
    postings = exploded.select(
        "node", "n_shingles", xxhash64("group", "shingle").alias("shingle")
    )
    shared_shingles = summarize(
        postings, "shingle", count("*").alias("holders")
    ).filter(col("holders") > 1)

    # Shingles unique to a member sort first and count toward its prefix length.
    prefix_length = (
        count("*") - expr(f"(n_shingles * {minhash.percent} + 99) div 100") + 1
    )
    by_rarity = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    prefix = F.slice(by_rarity, 1, greatest(prefix_length, lit(0)).cast("int")).alias(
        "prefix"
    )
    centroid_similarity = (F.sum("holders") / sqrt("n_shingles")).alias("typicality")
    n_shared = count("*").alias("n_shared")
    node_stats = (
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "n_shingles")
        .agg(prefix, n_shared, centroid_similarity)
    )
    candidates = materialize(node_stats.filter(size("prefix") > 0), "prefixes").table

    cells = connected_components(
        build_star_edges(
            candidates.select("node", explode("prefix").alias("rare")), "rare"
        )
    )
    cell_members = cells.toDF("node", "cell").join(
        candidates.drop("n_shingles"), "node"
    )
    pivots = summarize(
        cell_members,
        "cell",
        max_by("node", struct("typicality", "node")).alias("pivot"),
    )
    return materialize(
        members.select("node", "n_shingles", "text").join(
            cell_members.join(pivots, "cell"), "node"
        ),
        "cells",
    )


def _link_to_pivots(
    members: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    is_pivot = col("node") == col("pivot")
    block_ids = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(_block_id("blocks"))
    )
    block_counts = summarize(members, "cell", _blocks(block_weight).alias("blocks"))
    with_block_counts = members.join(block_counts, "cell").withColumn(
        "is_pivot", is_pivot
    )
    return _link_tiles(
        with_block_counts.withColumn("block", explode(block_ids)),
        minhash,
        "cell",
        "block",
    ).distinct()


def _link_dense_clusters(
    cells: MaterializedTable, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Return the edges from successive rounds of pivot comparisons.

    Each new pivot comes from the largest within-block cluster of texts not linked to the previous pivot.
    Iteration stops when any round after the first resolves too few texts, which keeps the total work linear.
    """
    round_edges, members = [], cells
    while True:
        round_edges.append(
            materialize(
                _link_to_pivots(members.table, minhash, block_weight), "pivot-links"
            ).table
        )
        unmatched = members.table.join(round_edges[-1], "node").filter(
            col("root") != col("pivot")
        )
        with_cluster_sizes = unmatched.join(
            summarize(unmatched, "root", count("*").alias("company")), "root"
        )
        best_candidate = F.max(struct("company", "typicality", "node")).alias("best")
        cell_stats = summarize(
            with_cluster_sizes,
            "cell",
            best_candidate,
            _blocks(block_weight).alias("blocks"),
        )
        pivots = materialize(
            cell_stats.filter("blocks > 1 and best.company > 1").selectExpr(
                "cell", "best.node as pivot"
            ),
            "pivots",
        )
        if not pivots.rows:
            break
        previous_members = members
        members = materialize(
            unmatched.drop("pivot", "root").join(pivots.table, "cell"), "strays"
        )
        if (
            len(round_edges) > 1
            and members.rows > (1 - _MIN_RESOLVED_FRACTION) * previous_members.rows
        ):
            break
    return reduce(DataFrame.union, round_edges)


def _candidate_block_pairs(
    members: DataFrame, clusters: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Return ``(node, low, high)``: the block pairs in whose tile a text may still match another cluster.

    Two matching sets have their rarest common shingle in both prefixes, and all other shared shingles sort after
    it. This gives a positional filter, ``reach``: the size of the largest set that can match with its first
    overlap at that shingle. Texts are joined to one aggregate row per shingle and block, never to each other, and
    members of a shingle's largest cluster are joined only to the aggregates of the other clusters.
    """
    block_counts = summarize(
        members, "cell", _blocks(block_weight).alias("blocks")
    ).filter(col("blocks") > 1)
    clustered = members.join(block_counts, "cell").join(clusters, "node", "left")
    exploded = clustered.select("*", posexplode("prefix").alias("at", "rare")).select(
        *("node", "n_shingles", "rare"),
        coalesce("root", "node").alias("cluster"),
        _block_id("blocks").alias("block"),
        expr(
            f"(n_shared - at) * {100 + minhash.percent} div {minhash.percent} - n_shingles"
        ).alias("reach"),
    )
    posting_counts = exploded.groupBy("rare", "cluster").count()
    main_clusters = summarize(
        posting_counts,
        "rare",
        F.max(struct("count", "cluster")).alias("main"),
        count("*").alias("clusters"),
    )
    multi_cluster_postings = exploded.join(main_clusters.filter("clusters > 1"), "rare")
    postings = materialize(
        multi_cluster_postings.select(
            *exploded.columns, expr("cluster = main.cluster as in_main")
        ),
        "postings",
    ).table

    def find_candidate_blocks(
        probe_postings: DataFrame, index_postings: DataFrame
    ) -> DataFrame:
        bounds = (
            "min(n_shingles) as smallest",
            "max(reach) as farthest",
            "min(cluster) as one",
            "max(cluster) as other",
        )
        block_stats = index_postings.groupBy("rare", col("block").alias("partner")).agg(
            *map(expr, bounds)
        )
        can_match = "smallest <= reach and n_shingles <= farthest and (cluster != one or cluster != other)"
        return probe_postings.join(block_stats, "rare").filter(
            f"block != partner and {can_match}"
        )

    main_postings = postings.filter("in_main")
    other_postings = postings.filter("not in_main")
    pairs = find_candidate_blocks(main_postings, other_postings).union(
        find_candidate_blocks(other_postings, postings)
    )
    return pairs.selectExpr(
        "node", "least(block, partner) as low", "greatest(block, partner) as high"
    ).distinct()
