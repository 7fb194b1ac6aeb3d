"""Mix the sources of a corpus to target weights, with a cap on the number of epochs per source.

Target sizes are computed by capped water-filling. Each document is repeated once per full epoch of its source,
and a seeded sample of documents gets one extra copy for the fractional epoch. Only DataFrame functions are used,
and text is not shuffled unless there are too many sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    shiftright,
    spark_partition_id,
    struct,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.functions.columns import first_match
from millrace.llm.frames import (
    top_level_column,
    row_key,
    materialize,
    text_or_empty,
    unique_column_name,
)
from millrace.operators.ordered import (
    BLOCK,
    Ordering,
    preceding_window,
    with_running_sum,
)
from millrace.settings import require

# Takes one row per source, ``(source, source_size)``, and adds a ``weight`` column.
Weights = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_PLAN_ROW_BYTES = 96
# Number of leading bits of the sampling hash (``draw``) used to group a source's documents into blocks.
_BLOCK_BITS = 12


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    require(
        all(weight >= 0 for weight in (*weights.values(), default)),
        "weights must not be negative",
    )

    def add_weights(sources: DataFrame) -> DataFrame:
        matched = first_match(
            (col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(matched, lit(float(default))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    require(
        weights and all(weight >= 0 for weight in weights),
        "give at least one weight, and no negative one",
    )

    def add_weights(sources: DataFrame) -> DataFrame:
        partitioned = sources.withColumn(
            "last", col("source").isNull()
        ).repartitionByRange("last", "source")
        materialized = materialize(
            partitioned.withColumn("range", spark_partition_id()), "source-ranges"
        ).table
        ranked = with_running_sum(
            materialized, Ordering((), ("last", "source"), "range"), lit(1), "rank"
        )
        weight = get(
            lit([float(w) for w in weights]),
            ((col("rank") - 1) % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("last", "range", "rank", BLOCK)

    return add_weights


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines how many copies of each document the mix contains."""

    _docs: DataFrame
    _group: Column
    _draw: Column
    _measured: DataFrame
    _plan: DataFrame

    def sources(self) -> DataFrame:
        """Return each source's ``source_size``, ``weight``, ``target`` and resulting ``epochs``."""
        return self._plan.select(
            "group.source", "source_size", "weight", "target", "epochs"
        )

    def report(self) -> DataFrame:
        """Return each document's ``id, source, size, source_size, target, copies`` and sampled size (``taken``)."""
        copies = _num_copies(col("draw"), col("epochs"), col("last_draw"))
        joined = self._measured.join(self._plan, "group").withColumn("copies", copies)
        sampled_size = (col("copies") * col("size")).alias("taken")
        return joined.select(
            "id",
            "group.source",
            "size",
            "source_size",
            "target",
            "copies",
            sampled_size,
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, repeated according to the plan."""
        group_col, plan_col, copy_col = (
            unique_column_name(self._docs, stem) for stem in ("group", "share", "copy")
        )
        plan = self._plan.select(
            col("group").alias(group_col), struct("epochs", "last_draw").alias(plan_col)
        )
        copies = _num_copies(
            self._draw, col(plan_col)["epochs"], col(plan_col)["last_draw"]
        )
        joined = self._docs.withColumn(group_col, self._group).join(plan, group_col)
        return joined.withColumn(copy_col, explode(array_repeat(lit(0), copies))).drop(
            group_col, plan_col, copy_col
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    max_epochs: float = 3.0,
    total_share: float = 1.0,
    size: Callable[[Column], Column] = word_count,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Allocate a budget of ``total_share`` times the corpus size across sources by weight.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources by weight. If every source is capped, the mix is smaller than requested. Documents are sampled in seeded
    order while that brings the source closer to its target, so the error is at most half a document.

    Null is treated as a separate source. Sources with size 0 or without a positive weight are excluded. Rows with
    the same id and text are sampled together and count as one large document. The result does not depend on
    the order or partitioning of the input.
    """
    require(
        max_epochs > 0 and total_share >= 0,
        "max_epochs must be positive, and total_share not negative",
    )
    # Wrap the source in a struct to make the join key null-safe.
    group = struct(top_level_column(source).alias("source"))
    draw = xxhash64(lit(seed), row_key(key, text))
    fields = {
        "id": top_level_column(key),
        "group": group,
        "size": size(text_or_empty(text)).cast("long"),
        "draw": draw,
    }
    doc_sizes = materialize(
        docs.select(*(value.alias(name) for name, value in fields.items())), "mix-sizes"
    ).table

    source_sizes = doc_sizes.groupBy("group.source").agg(
        F.sum("size").alias("source_size")
    )
    weighted = materialize(
        weights(source_sizes).select("source", "source_size", "weight"), "mix-sources"
    ).table
    row_bytes = zeroifnull(octet_length(col("source").cast("string"))) + _PLAN_ROW_BYTES
    total, plan_bytes = weighted.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(row_bytes))
    ).first()
    join_hint = broadcast if plan_bytes <= MAX_BROADCAST_BYTES else lambda df: df

    targets = _allocate_budget(
        weighted, total * total_share, float(max_epochs)
    ).withColumn("group", struct("source"))
    plan = targets.drop("source").join(
        _compute_draw_thresholds(doc_sizes, targets, join_hint), "group", "left"
    )
    return MixPlan(
        docs, group, draw, doc_sizes, join_hint(materialize(plan, "mix-plan").table)
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` and ``epochs``. Each pass clamps sources to their cap and redistributes the remaining budget."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    size = col("source_size")
    cap, level = size * max_epochs, 0.0
    while True:
        is_capped = cap <= weight * level
        allocated, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (allocated or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = least(cap, weight * level)
    epochs = when(size == 0, 0.0).when(is_capped, max_epochs).otherwise(target / size)
    return sources.withColumns({"target": target, "epochs": epochs})


def _compute_draw_thresholds(
    doc_sizes: DataFrame,
    targets: DataFrame,
    join_hint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return, for each source, the highest ``draw`` included in the fractional epoch.

    Block totals identify the block in which the cumulative size reaches the remainder of the target, so only one
    block per source needs to be sorted.
    """
    bucketed = doc_sizes.withColumn("block", shiftright("draw", 64 - _BLOCK_BITS))
    remainders = targets.select(
        "group", (col("epochs") % 1 * col("source_size")).alias("wanted")
    )
    blocks = (
        bucketed.groupBy("group", "block")
        .agg(F.sum("size").alias("size"))
        .join(join_hint(remainders), "group")
    )
    cutoff_blocks = _subtract_running_total(blocks, "block").filter(
        (col("wanted") > 0) & (col("wanted") <= col("size"))
    )

    cutoff_docs = bucketed.join(
        join_hint(cutoff_blocks.drop("size")), ["group", "block"]
    )
    draws = cutoff_docs.groupBy("group", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    accepted_draw = when(2 * col("wanted") >= col("size"), col("draw"))
    threshold = coalesce(F.max(accepted_draw), try_subtract(F.min("draw"), lit(1)))
    return (
        _subtract_running_total(draws, "draw")
        .groupBy("group")
        .agg(threshold.alias("last_draw"))
    )


def _subtract_running_total(rows: DataFrame, order: str) -> DataFrame:
    """Subtract the total size of the source's preceding rows from ``wanted``."""
    preceding_size = F.sum("size").over(
        preceding_window(Window.partitionBy("group").orderBy(order))
    )
    return rows.withColumn("wanted", col("wanted") - zeroifnull(preceding_size))


def _num_copies(draw: Column, epochs: Column, draw_threshold: Column) -> Column:
    return (floor(epochs) + when(draw <= draw_threshold, 1).otherwise(0)).cast("int")
