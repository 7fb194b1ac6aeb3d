"""All file contents are synthetic test data, and some are intentionally corrupt."""

import bz2
import gzip
import io
import os
import tracemalloc
import zipfile
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from millrace import SettingError, configure
from millrace.session import override_setting
from millrace.sources import payloads
from millrace.sources.files import read_logs, stream_logs, with_source_file
from millrace.sources.listing import LogFiles
from millrace.streaming.runner import ingest_to_files
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    utc,
    collect_values,
    write_text,
)


def test_read_logs_handles_name_filters_directory_columns_and_compression(
    spark, tmp_path
):
    root = tmp_path / "my logs+%"
    for name in (
        "h1/a b.log",
        "h1/.hidden.log",
        "h1/run.pid",
        "h1/web.log",
        "h2/deep/c%41.log",
    ):
        write_text(root / name, "one\n \r\ntwo")
    write_text(root / "h2/old.log.gz", gzip.compress(b"packed\n"))
    lines_df = read_logs(spark, LogFiles(str(root), ["host"], ignore_glob="web*"))
    uncompressed_rows = [
        (*source, text)
        for source in (("h1", "a b.log"), ("h2", "deep/c%41.log"))
        for text in ("one", "two")
    ]
    assert_same_rows(lines_df, [*uncompressed_rows, ("h2", "old.log.gz", "packed")])
    tagged_df = with_source_file(spark.read.text(str(root / "h1/web.log")))
    assert collect_values(tagged_df, "log_source")[0].endswith("my logs+%/h1/web.log")


@pytest.mark.parametrize("charset, expected", [("GBK", "日志"), ("no such set", "��־")])
def test_decodes_non_utf8_files(spark, tmp_path, charset, expected):
    write_text(tmp_path / "a.log", "日志".encode("gbk"))
    assert collect_values(
        read_logs(spark, LogFiles(str(tmp_path), charset=charset)), "line_text"
    ) == [expected]


@pytest.mark.parametrize(
    "read_from, expected", [("oldest", ["recent", "new"]), ("newest", ["new"])]
)
def test_streams_filter_files_by_age_and_read_each_once(
    spark, tmp_path, read_from, expected
):
    start = utc(2024, 3, 1)
    files = LogFiles(str(tmp_path / "logs"))
    # The expired file is a truncated gzip, so opening it would fail the stream.
    for new_files in ({"expired.gz": -25, "recent": -24}, {"later/new": 0}):
        for name, hours in new_files.items():
            mtime = (start + timedelta(hours=hours)).timestamp()
            content = (
                gzip.compress(b"old")[:-9]
                if name.endswith(".gz")
                else os.path.basename(name)
            )
            os.utime(write_text(tmp_path / "logs" / name, content), (mtime, mtime))
        age_options = {
            "read_from": read_from,
            "started_at": start,
            "max_age": timedelta(hours=24),
        }
        stream_df = stream_logs(spark, files, str(tmp_path / "state"), **age_options)
        ingest_to_files(stream_df, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("line_text"), zip(expected)
    )


@pytest.mark.parametrize(
    "root, rules, expected",
    [
        ("", {}, ["a.log", "_deep/_b.log", "12:00/_b.log"]),
        ("", {"ignore_glob": "_*", "ignore_hidden": False}, ["a.log", ".c.log"]),
        ("_deep/_b.log", {}, ["_b.log"]),
        ("*:*", {}, ["12:00/_b.log"]),
        ("*/_?.log", {}, ["_deep/_b.log", "12:00/_b.log"]),
        ("none*", {}, []),
    ],
)
def test_files_with_special_names_are_found_by_path_directory_or_glob(
    spark, tmp_path, root, rules, expected
):
    for name in (
        "a.log",
        ".c.log",
        ".a.log.crc",
        "_SUCCESS",
        "_temporary/d.log",
        "_deep/_b.log",
        "12:00/_b.log",
    ):
        write_text(tmp_path / name, "text")
    assert_same_rows(
        read_logs(spark, LogFiles(str(tmp_path / root), **rules)).select("file_path"),
        zip(expected),
    )
    with pytest.raises(SettingError):
        read_logs(spark, LogFiles(str(tmp_path / "missing" / root)))


def test_line_positions_and_byte_offsets_are_independent_of_file_splits(
    spark, tmp_path
):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    lines = ["é" * (index % 7) * (400 if index == 50 else 1) for index in range(300)]
    content = "\ufeff" + "".join(f"{text}\r\n" for text in lines)
    write_text(tmp_path / "plain.gz", content)
    write_text(tmp_path / "large.log", content)
    write_text(tmp_path / "packed.bz2", bz2.compress(content.encode()))
    lines_df = read_logs(session, LogFiles(str(tmp_path)), numbered=True)
    offsets = [
        3 + len("".join(lines[:count]).encode()) + 2 * count
        for count in range(len(lines))
    ]
    expected = [
        (line_no, offset, text)
        for line_no, (offset, text) in enumerate(zip(offsets, lines), 1)
        if text
    ]
    assert_same_rows(
        lines_df.select("line_position", "byte_offset", "line_text"), expected * 3
    )
    assert (
        lines_df.filter("file_path = 'large.log'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_ignore_missing_files_skips_file_deleted_after_listing(spark, tmp_path):
    file_to_delete, _ = (
        write_text(tmp_path / name, name) for name in ("gone", "there")
    )
    with override_setting(spark, "spark.sql.files.ignoreMissingFiles", "true"):
        lines_df = read_logs(spark, LogFiles(str(tmp_path)))
    file_to_delete.unlink()
    assert collect_values(lines_df, "line_text") == ["there"]


def test_stream_reads_late_files_of_any_age_and_limits_batch_size(spark, tmp_path):
    for new_files in ({"a": 2024, "b": 2024}, {"c": 1973}):
        for name, year in new_files.items():
            os.utime(
                write_text(tmp_path / "logs" / name, name),
                (utc(year, 1, 1).timestamp(),) * 2,
            )
        stream_df = stream_logs(
            spark,
            LogFiles(str(tmp_path / "logs")),
            str(tmp_path / "state"),
            max_bytes=1,
        )
        query = ingest_to_files(
            stream_df, str(tmp_path / "out"), str(tmp_path / "checkpoint")
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("line_text"), zip("abc")
    )
    assert query.lastProgress.batchId == 2


@pytest.mark.parametrize(
    "rule, expected",
    [
        ("packet", ['{"a":\n1}\n \nx']),
        ("line", ['{"a":', "1}", "x"]),
        ("json", ['{"a":\n1}', "x"]),
    ],
)
def test_framing_rules(spark, rule, expected):
    frames_df = payloads.split_into_frames(
        create_df(spark, "body string", ['{"a":\n1}\n \nx', " ", None]),
        col("body"),
        rule,
    )
    assert collect_rows(frames_df.select("frame_no", "frame_text")) == list(
        enumerate(expected, 1)
    )
