"""Batch and streaming readers for log files in shared storage.

Both readers build a DataFrame of byte ranges, with one partition per task, and read the ranges with Arrow.
As in Spark, a file deleted after listing fails the job unless ``spark.sql.files.ignoreMissingFiles`` is set.
"""

from __future__ import annotations

import fnmatch
import json
import posixpath
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from datetime import timedelta
from urllib.parse import unquote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, substring_index, zeroifnull
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.functions import regex
from millrace.functions.columns import Instant, as_datetime
from millrace.functions.text import has_text
from millrace.functions.urls import decode_path
from millrace.operators.ordered import preceding_window
from millrace.operators.parsers import LINE
from millrace.session import configure
from millrace.settings import as_struct, require, require_one_of
from millrace.sources.byte_ranges import (
    RANGE_SCHEMA,
    ByteRange,
    TaskSizes,
    deal,
    read_stretches,
    split_lines,
)
from millrace.sources.intake import SOURCE_NAME, ReadLimits, RangeSource
from millrace.sources.listing import (
    IGNORED_SUFFIXES,
    ORDER_COLUMNS,
    LogFiles,
    SourceRoot,
    list_files,
)
from millrace.sources.payloads import decode_charset
from millrace.sources.tables import get_max_batch_bytes
from millrace.storage import Storage, resolve_filesystem

# Flags the marker row (with a null line) that an ordered stream emits when a multi-file log becomes idle.
QUIET = "_quiet"

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def is_log_file(
    path: Column | str,
    glob: str = "*",
    ignore_glob: str | None = None,
    ignore_hidden: bool = True,
    ignore_suffixes: Sequence[str] = IGNORED_SUFFIXES,
) -> Column:
    """Return whether the base name of ``path`` matches ``glob`` and none of the ignore rules."""
    base_name = substring_index(path, "/", -1)
    rules = [
        f"(?!{fnmatch.translate(pattern)})"
        for pattern in (ignore_glob, ignore_hidden and ".*")
        if pattern
    ]
    if glob != "*":
        rules.append(f"(?={fnmatch.translate(glob)})")
    if ignore_suffixes:
        rules.append(rf"(?s:.*+)(?<!{'|'.join(map(regex.escape, ignore_suffixes))})")
    return base_name.rlike("^" + "".join(rules)) if rules else lit(True)


def read_logs(
    spark: SparkSession,
    files: LogFiles,
    *,
    ordered: bool = False,
    numbered: bool = False,
    skip_first_line: bool = False,
) -> DataFrame:
    """Read the non-blank lines of ``files`` as ``line_text``, along with ``file_path`` and the folder columns.

    Large files are read in parallel, and gzip, bzip2, zstd and lz4 files are decompressed. ``ordered`` keeps blank
    lines and adds the columns of ``files.ordering``. ``numbered`` adds each line's 1-based ``line_position`` within
    its log and its ``byte_offset`` within its file. To avoid shuffling lines, numbering first counts the lines in
    every range except the last of each log.
    """
    root = SourceRoot.of(configure(spark), files)
    ranges_df = list_ranges(spark, root, files, numbered=numbered)
    lines_df = _read_ranges(
        ranges_df, root, files, placed=ordered or numbered or skip_first_line
    )
    if skip_first_line:
        lines_df = lines_df.where("_part > 0 or _offset > 0")
    if numbered:
        lines_df = lines_df.withColumn("byte_offset", col("_offset"))
    return lines_df if ordered else lines_df.where(has_text(LINE)).drop(*ORDER_COLUMNS)


def stream_logs(
    spark: SparkSession,
    files: LogFiles,
    state: str,
    *,
    ordered: bool = False,
    read_from: str = "oldest",
    started_at: Instant | None = None,
    max_age: timedelta | None = None,
    max_bytes: int | None = None,
    once: bool = False,
    final: bool = False,
    quiet_seconds: float | None = 60,
    gap_seconds: float | None = None,
) -> DataFrame:
    """Continuously discover files and stream their non-blank lines in the same format as :func:`read_logs`.

    The ``state`` directory tracks read progress and is part of the query's checkpoint. ``read_from="newest"`` reads
    only files modified at or after ``started_at``; ``"oldest"`` also reads earlier files, up to ``max_age`` before
    that time. ``started_at`` is the job's initial start time and must not change across restarts. ``max_bytes``
    limits the input per micro-batch and defers the rest. ``once`` reads only the files present at startup.

    Line order within a log is preserved across batches. A numbered piece waits up to ``gap_seconds`` for its
    predecessor. With ``ordered``, blank lines are kept and a single-file log is never split across batches. A
    multi-file log instead emits a :data:`QUIET` marker row after ``quiet_seconds`` without new files, or after its
    last line if the input is ``final``.
    """
    require_one_of("read_from", read_from, ("oldest", "newest"))
    require(
        once or not final,
        "a stream that keeps running has no final input; its quiet logs are closed instead",
    )
    limits = ReadLimits(
        get_max_batch_bytes(spark, max_bytes),
        ordered and not files.continued,
        gap_seconds=gap_seconds,
        final=final,
    )
    if ordered and not once:
        limits = replace(limits, quiet_seconds=quiet_seconds)
    if read_from == "newest" or max_age is not None:
        require(
            started_at, "choosing files by age needs the time of the job's first start"
        )
        cutoff = as_datetime(started_at) - (
            max_age if read_from == "oldest" else timedelta()
        )
        limits = replace(limits, earliest=cutoff.timestamp())
    root = SourceRoot.of(configure(spark), files)
    lines_df = _read_ranges(
        stream_ranges(spark, root, files, state, limits, once=once),
        root,
        files,
        placed=ordered,
    )
    if not ordered:
        return lines_df.where(has_text(LINE))
    return (
        lines_df.withColumn(QUIET, isnull("_offset")) if files.continued else lines_df
    )


def with_source_file(df: DataFrame, name: str = "log_source") -> DataFrame:
    """Add a column with each row's source file path. Works with any built-in Spark file source."""
    return df.withColumn(name, decode_path(col("_metadata.file_path")))


def list_ranges(
    spark: SparkSession,
    root: SourceRoot,
    files: LogFiles,
    *,
    split: bool = True,
    numbered: bool = False,
) -> DataFrame:
    """Return the byte ranges of all files, with one partition per task.

    ``numbered`` adds ``lines_before``, the number of lines preceding each range in its log.
    """
    part_counts, file_ranges = Counter(), []
    for file in list_files(root, files):
        file_ranges.append(
            ByteRange(file.name, file.log, part_counts[file.log], 0, file.size)
        )
        part_counts[file.log] += file.size > 0
    tasks = deal(file_ranges, TaskSizes.of(spark), split)
    schema = as_struct(f"{RANGE_SCHEMA}, task int, is_last boolean")
    last_range_by_log = {
        byte_range.log: byte_range for task in tasks for byte_range in task
    }
    rows = [
        byte_range._asdict()
        | {"task": task_id, "is_last": byte_range == last_range_by_log[byte_range.log]}
        for task_id, task in enumerate(tasks)
        for byte_range in task
    ]

    def repartition_by_task(df: DataFrame) -> DataFrame:
        return df.repartitionById(len(tasks) or 1, "task")

    ranges_df = repartition_by_task(
        spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )
    )
    return (
        repartition_by_task(_with_preceding_line_counts(ranges_df, root))
        if numbered
        else ranges_df
    )


def stream_ranges(
    spark: SparkSession,
    root: SourceRoot,
    files: LogFiles,
    state: str,
    pace: ReadLimits,
    *,
    split: bool = True,
    once: bool,
) -> DataFrame:
    """Stream the byte ranges of files as they arrive, with one partition per task."""
    if spark not in _registered_sessions:
        spark.dataSource.register(RangeSource)
        _registered_sessions.add(spark)
    settings = {
        "root": root,
        "files": asdict(files),
        "pace": asdict(pace),
        "sizes": TaskSizes.of(spark),
    }
    settings |= {"state": Storage(spark).qualified(state), "split": split, "once": once}
    return spark.readStream.load(format=SOURCE_NAME, settings=json.dumps(settings))


def _with_preceding_line_counts(ranges_df: DataFrame, root: SourceRoot) -> DataFrame:
    def add_line_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = resolve_filesystem(root.folder)

        def count_lines(row: dict) -> int:
            chunks = read_stretches(
                fs, f"{root_path}/{row['name']}", row["start"], row["stop"]
            )
            return (
                0 if row["is_last"] else sum(chunk.count(b"\n") for _, chunk in chunks)
            )

        for batch in batches:
            yield batch.append_column(
                "lines", pa.array(map(count_lines, batch.to_pylist()), pa.int64())
            )

    counts_df = ranges_df.mapInArrow(
        add_line_counts,
        StructType([*ranges_df.schema, StructField("lines", LongType())]),
    )
    window = preceding_window(Window.partitionBy("log").orderBy("part", "start"))
    return counts_df.withColumn("lines_before", zeroifnull(F.sum("lines").over(window)))


def _read_ranges(
    ranges_df: DataFrame, root: SourceRoot, files: LogFiles, placed: bool
) -> DataFrame:
    string_cols = [*files.keys, *["file_name"] * files.rotated]
    long_cols = [
        *ORDER_COLUMNS * placed,
        *["line_position"] * ("lines_before" in ranges_df.columns),
    ]
    types = (
        dict.fromkeys(string_cols, StringType())
        | dict.fromkeys(long_cols, LongType())
        | {LINE: BinaryType()}
    )
    schema = StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
    arrow_schema = to_arrow_schema(schema)
    keys = files.keys
    keep_bom = files.keep_byte_order_mark
    decode = unquote if files.encoded_names else str
    ignore_missing_files = (
        ranges_df.sparkSession.conf.get("spark.sql.files.ignoreMissingFiles") == "true"
    )

    def build_record_batch(
        row: dict, num_rows: int, arrays: dict[str, pa.Array]
    ) -> pa.RecordBatch:
        constants = dict(
            zip(keys, row["log"]),
            _part=row["part"],
            file_name=decode(posixpath.basename(row["name"] or "")),
        )
        constant_fields = (field for field in arrow_schema if field.name not in arrays)
        arrays |= {
            field.name: pa.repeat(
                pa.scalar(constants.get(field.name), field.type), num_rows
            )
            for field in constant_fields
        }
        return pa.RecordBatch.from_pydict(arrays, arrow_schema)

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = resolve_filesystem(root.folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["name"] is None:
                yield build_record_batch(row, 1, {})
                continue
            path = f"{root_path}/{row['name']}"
            position = row.get("lines_before", 0) + 1
            if ignore_missing_files and not fs.get_file_info(path).is_file:
                continue
            for offset, chunk in read_stretches(fs, path, row["start"], row["stop"]):
                starts, lines = split_lines(
                    chunk, drop_byte_order_mark=offset == 0 and not keep_bom
                )
                positions = position + np.arange(len(lines))
                yield build_record_batch(
                    row,
                    len(lines),
                    {
                        "_offset": offset + starts,
                        "line_position": positions,
                        LINE: lines,
                    },
                )
                position += len(lines)

    return ranges_df.mapInArrow(read_lines, schema).withColumn(
        LINE, decode_charset(col(LINE), files.charset)
    )
