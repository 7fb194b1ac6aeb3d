"""Near-duplicate detection using MinHash LSH with tensored banding, verified against the full shingle sets.

Documents with identical shingle sets collapse into one node, so exact duplicates add no further work. Nodes that
collide in an LSH table form a candidate group, and :mod:`millrace.llm.verification` finds the true matches in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from millrace.llm.components import connected_components
from millrace.llm.frames import (
    BloomFilter,
    top_level_column,
    build_removals,
    remove_rows,
    row_key,
    materialize,
    summarize,
    text_or_empty,
)
from millrace.llm.minhash import MinHash
from millrace.llm.tokens import with_text_fields
from millrace.llm.verification import (
    BLOCK_WEIGHT,
    build_star_edges,
    verify_candidate_groups,
)


def mark_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in the row's
    connected component (nulls last), and ``kept`` is true if that is the row's own id. Null texts and texts
    without words never match.

    Every match is verified, and none is dropped because a group is large; ``block_weight`` only bounds the work per
    task. A match is missed only if its texts collide in no LSH table: see :meth:`MinHash.candidate_probability`.
    """
    marked = _mark_duplicates(docs, minhash, key, text, block_weight)
    component_id = col("keeper.id")
    is_kept = col("id").eqNullSafe(component_id).alias("kept")
    return marked.select(
        col("id").alias(key), "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Keep exactly one row per component, even with duplicate ids. Rows without words are always kept."""
    duplicates = _mark_duplicates(docs, minhash, key, text, block_weight).filter(
        "has_copies"
    )
    is_canonical = col("id").eqNullSafe(col("keeper.id")) & (
        col("row_key") == col("keeper.row_key")
    )
    return remove_rows(
        docs,
        build_removals(duplicates.withColumn("kept", is_canonical)),
        key=key,
        text=text,
    )


def _mark_duplicates(
    docs: DataFrame, minhash: MinHash, key: str, text: str, block_weight: int
) -> DataFrame:
    """Return each row's ``id, row_key, n_shingles, has_copies`` and its component's canonical row (``keeper``)."""
    rows = docs.select(
        top_level_column(key).alias("id"),
        row_key(key, text).alias("row_key"),
        text_or_empty(text).alias("text"),
    )
    schema = "n_shingles long, digest binary, halves array<long>"
    sketches = materialize(
        with_text_fields(rows, col("text"), schema, minhash.sketch).drop("text"),
        "sketches",
    ).table

    row_ref = struct(col("id").isNull().alias("no_id"), "id", "row_key")
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    deduped = by_digest.agg(
        F.min(row_ref).alias("first"),
        count("*").alias("rows"),
        *(any_value(name).alias(name) for name in ("n_shingles", "halves")),
    )
    shingle_sets = materialize(
        deduped.withColumn("node", monotonically_increasing_id()), "shingle-sets"
    ).table

    groups = connected_components(
        build_star_edges(_build_lsh_keys(shingle_sets), "table_key")
    ).toDF("node", "group")
    candidates = _join_candidate_texts(
        shingle_sets.select("node", "n_shingles", "first.*").join(groups, "node"), rows
    )
    clusters = materialize(
        verify_candidate_groups(candidates, minhash, block_weight), "clusters"
    ).table

    members = clusters.join(shingle_sets.select("node", "first"), "node")
    canonical = clusters.join(
        summarize(members, "root", F.min("first").alias("keeper")), "root"
    )
    duplicates = shingle_sets.join(canonical, "node", "left").filter(
        col("keeper").isNotNull() | (col("rows") > 1)
    )
    marked = sketches.join(
        duplicates.select("digest", coalesce("keeper", "first").alias("keeper")),
        "digest",
        "left",
    )
    return marked.withColumns(
        {"has_copies": col("keeper").isNotNull(), "keeper": coalesce("keeper", row_ref)}
    )


def _build_lsh_keys(shingle_sets: DataFrame) -> DataFrame:
    """Return ``(node, table_key)`` for each pair of a node's half keys.

    Two keys can only collide if both halves match, so half keys unique to one node are dropped first.
    This leaves most documents with no key at all.
    """
    halves = shingle_sets.select("node", explode("halves").alias("half"))
    shared = summarize(halves, "half", count("*").alias("holders")).filter(
        col("holders") > 1
    )
    node_halves = (
        halves.join(shared, "half", "left_semi")
        .groupBy("node")
        .agg(collect_list("half").alias("halves"))
    )
    pairs = node_halves.withColumn("low", explode("halves")).withColumn(
        "high", explode("halves")
    )
    return pairs.filter(col("low") < col("high")).select(
        "node", xxhash64("low", "high").alias("table_key")
    )


def _join_candidate_texts(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Fetch one text per candidate node, using a Bloom filter to avoid shuffling the text of other rows."""
    join_key = struct("id", "row_key").alias("which")
    candidates = materialize(
        nodes.select("node", "group", "n_shingles", "row_key", join_key), "candidates"
    )
    prefiltered, _ = BloomFilter(candidates, "row_key").split(rows, "row_key")
    texts = prefiltered.groupBy(join_key).agg(any_value("text").alias("text"))
    return materialize(
        texts.join(candidates.table, "which").drop("which", "row_key"),
        "candidate-texts",
    ).table
