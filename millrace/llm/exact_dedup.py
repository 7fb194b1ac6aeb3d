"""Sort-based exact deduplication. Full content is compared, so hash collisions cannot cause false matches."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    length,
    lit,
    replace,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from millrace.llm.frames import (
    top_level_column,
    build_removals,
    remove_rows,
    row_key,
    materialize,
    summarize,
    text_or_empty,
)

Normalizer = Callable[[Column], Column]

_SPLITTER_BYTES = 16


def remove_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return reduce(lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", text)


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: Normalizer = remove_whitespace,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows are duplicates if their texts are identical after ``normalize``; the digest covers the normalized text.
    Exactly one row per group is kept, even if rows are fully identical: the one with the longest original text,
    with ties broken by smallest id, nulls last. Null, empty and blank texts form one group.
    """
    marked_df = _mark_duplicates(docs, normalize, key, text)
    return marked_df.select(
        col("id").alias(key), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: Normalizer = remove_whitespace,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all their columns."""
    duplicates_df = _mark_duplicates(docs, normalize, key, text).filter(
        col("group_size") > 1
    )
    return remove_rows(docs, build_removals(duplicates_df), key=key, text=text)


def _mark_duplicates(
    docs: DataFrame, normalize: Normalizer, key: str, text: str
) -> DataFrame:
    normalized_df = docs.select(
        top_level_column(key).alias("id"),
        row_key(key, text).alias("row_key"),
        length(text_or_empty(text)).alias("length"),
        normalize(text_or_empty(text)).cast("binary").alias("content"),
    )
    id_type = normalized_df.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, row_key long, length int, keep_id {id_type}, group_size long, kept boolean, "
        "text_sha256 string, open_run long, content binary"
    )
    return _merge_boundary_runs(
        materialize(
            _range_partition_and_sort(normalized_df).mapInArrow(
                _find_duplicate_runs, schema
            ),
            "exact-runs",
        ).table
    )


def _range_partition_and_sort(df: DataFrame) -> DataFrame:
    """Range-partition the rows, then sort each partition so duplicates are adjacent, with the preferred row first.

    Range boundaries are sampled from a content prefix and the content hash, which keeps the sample small regardless
    of text length. The id and input partition id come next, so a skewed group spreads over adjacent partitions.
    """
    prefix = substring("content", 1, _SPLITTER_BYTES)
    keyed_df = df.withColumns(
        {"hash": xxhash64("content"), "origin": spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange(prefix, "hash", "id", "origin").drop(
        "origin"
    )
    return partitioned_df.sortWithinPartitions(
        prefix, "hash", "content", desc("length"), asc_nulls_last("id"), "row_key"
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the runs of equal content in each sorted batch.

    Runs at either batch boundary may continue in another batch or partition. Each gets a unique ``open_run`` id,
    and its first row retains its content for comparison with other boundary runs.
    """
    row_offset = TaskContext.get().partitionId() << 33
    for batch in filter(len, batches):
        content, hashes = batch["content"], batch["hash"].to_numpy()
        is_first = np.concatenate(
            (
                [True],
                pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False),
            )
        )
        run_ids, run_starts = np.cumsum(is_first) - 1, np.flatnonzero(is_first)
        is_boundary = (hashes == hashes[0]) | (hashes == hashes[-1])
        digests = pa.array(
            [hashlib.sha256(content[row].as_buffer()).hexdigest() for row in run_starts]
        )
        yield pa.record_batch(
            {name: batch[name] for name in ("id", "row_key", "length")}
            | {
                "keep_id": batch["id"].take(run_starts[run_ids]),
                "group_size": np.bincount(run_ids)[run_ids],
                "kept": is_first,
                "text_sha256": digests.take(run_ids),
                "open_run": pa.array(
                    row_offset + run_starts[run_ids], pa.int64(), mask=~is_boundary
                ),
                "content": content.take(
                    pa.array(np.arange(len(run_ids)), mask=~(is_boundary & is_first))
                ),
            }
        )
        row_offset += len(batch)


def _merge_boundary_runs(marked_df: DataFrame) -> DataFrame:
    """Merge boundary runs with equal content. Only one row per run is compared, and no run is larger than a batch."""
    run_heads_df = marked_df.filter(col("content").isNotNull())
    sort_key = struct(-col("length"), col("id").isNull(), "id", "row_key", "open_run")
    groups_df = summarize(
        run_heads_df,
        "content",
        F.sum("group_size").alias("whole_size"),
        F.min(sort_key).alias("best"),
    )
    merged_runs_df = (
        run_heads_df.select("open_run", "content")
        .join(groups_df, "content")
        .drop("content")
    )
    rows_df = marked_df.drop("content", "length")
    updated_df = rows_df.join(merged_runs_df, "open_run").withColumns(
        {
            "keep_id": col("best.id"),
            "group_size": col("whole_size"),
            "kept": col("kept") & (col("open_run") == col("best.open_run")),
        }
    )
    return rows_df.filter(col("open_run").isNull()).union(
        updated_df.select(rows_df.columns)
    )
