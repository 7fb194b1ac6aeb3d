"""Each run simulates a restart: the stream is rebuilt and recovers only from its checkpoint."""

import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from millrace.plans.output import Output
from millrace.streaming import aggregates
from millrace.streaming.runner import ingest, ingest_to_files
from millrace.streaming.sequences import RECORD_SCHEMA, RecordAssembler, with_heartbeat
from tests.support import (
    FileStreamSource,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    utc,
)

LINES_SCHEMA = "file_path string, line_no bigint, line_text string"


@pytest.fixture
def output(tmp_path):
    return Output(str(tmp_path / "job"))


def at(minute: float):
    return utc(2024, 3, 1) + timedelta(minutes=minute)


def fail_after_write(sink):
    """Wrap a sink so that it fails after writing a batch, before the batch is committed to the checkpoint."""

    def write_then_fail(batch_df, batch_id):
        sink(batch_df, batch_id)
        raise InterruptedError

    return write_then_fail


def test_deduplicates_across_batches_and_evicts_expired_state(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, "id int, arrived timestamp")
    for rows in ([(1, at(0)), (1, at(0))], [(1, at(0)), (2, at(0))], [(3, at(60))]):
        query = ingest_to_files(
            aggregates.deduplicate_stream(source.add(*rows), ["id"], "arrived"),
            output.path("t"),
            output.checkpoint,
        )
    assert_same_rows(output.table("t").read(spark, "id int"), [(1,), (2,), (3,)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_stateful_stream_sinks_use_adaptive_query_execution(spark, tmp_path, output):
    plans = []
    stream_df = FileStreamSource(spark, tmp_path, "id int, arrived timestamp").add(
        (1, at(0))
    )
    deduplicated_df = aggregates.deduplicate_stream(stream_df, ["id"], "arrived")
    ingest(
        deduplicated_df,
        lambda batch_df, _: plans.append(get_physical_plan(batch_df.repartition(2))),
        output.checkpoint,
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_running_totals_count_a_replayed_batch_once(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, "k string, v bigint")
    changelog = output.table("totals")

    def run(stream_df):
        aggregates.accumulate_stream(
            stream_df,
            ["k"],
            {"total": "v"},
            changelog,
            output.checkpoint,
            compact_every=2,
        )

    run(source.add(("a", 1), ("b", None)))
    with pytest.raises(StreamingQueryException):
        totals_df = aggregates.accumulate(source.add(("a", 2)), ["k"], {"total": "v"})
        ingest(
            totals_df,
            fail_after_write(changelog.append),
            output.checkpoint,
            output_mode="update",
        )
    run(source.add(("a", 4)))
    assert_same_rows(
        aggregates.read_latest_totals(
            spark, changelog, ["k"], "k string, total bigint"
        ),
        [("a", 7), ("b", None)],
    )
    assert collect_rows(changelog.read_batch(spark, 1)) == [("a", 3)]
    assert output.table("totals/_snapshots").batch_ids(spark) == ["2"]


def test_periods_close_by_arrival_time_despite_clock_skew(spark, tmp_path, output):
    source = FileStreamSource(
        spark,
        tmp_path,
        "k string, measured_at timestamp, arrived_at timestamp, reading double",
    )
    batches = [
        ([("a", at(1), at(1), 1.0), ("ahead", at(900), at(2), 9.0)], []),
        (
            [("a", at(4), at(9.9), 3.0), ("a", at(4), at(10), 100.0)],
            [("a", at(0), 2.0, 2)],
        ),
    ]
    for rows, expected in batches:
        ingest_to_files(
            aggregates.period_stats_stream(source.add(*rows), ["k"]),
            output.path("t"),
            output.checkpoint,
        )
        result_df = output.table("t").read(
            spark,
            "k string, period_start timestamp, average double, sample_count bigint",
        )
        assert collect_rows(result_df) == expected


def test_open_records_survive_restarts_failures_and_duplicate_lines(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, LINES_SCHEMA)
    assembler = RecordAssembler("^H", output.table("records"), output.table("open"))
    ingest(
        source.add(("a", 2, "H1"), ("a", 1, "orphan"), ("b", 1, "H9")),
        assembler,
        output.checkpoint,
    )
    assert collect_rows(assembler.records.read(spark, RECORD_SCHEMA)) == [
        ("a", 1, 1, "orphan")
    ]
    with pytest.raises(StreamingQueryException):
        ingest(
            source.add(("a", 1, "orphan"), ("a", 3, ""), ("a", 3, "")),
            fail_after_write(assembler),
            output.checkpoint,
        )
    ingest(source.add(("a", 4, "x"), ("a", 5, "H2")), assembler, output.checkpoint)
    for _ in range(2):
        assembler.flush(spark)
    ingest(source.add(("a", 5, "H2"), ("a", 6, "late")), assembler, output.checkpoint)
    assembler.flush(spark)
    assert_same_rows(
        assembler.records.read(spark, RECORD_SCHEMA),
        [
            ("a", 1, 1, "orphan"),
            ("a", 2, 3, "H1\n\nx"),
            ("a", 5, 1, "H2"),
            ("a", 6, 1, "late"),
            ("b", 1, 1, "H9"),
        ],
    )


def test_running_stream_flushes_open_records_after_idle_timeout(
    spark, tmp_path, output
):
    assembler = RecordAssembler(
        "^H",
        output.table("records"),
        output.table("open"),
        quiet=timedelta(milliseconds=100),
    )
    stream_df = with_heartbeat(
        FileStreamSource(spark, tmp_path, LINES_SCHEMA).add(
            ("a", 1, "H1"), ("a", 2, "x")
        )
    )
    query = ingest(stream_df, assembler, output.checkpoint, interval="1 second")
    deadline = time.monotonic() + 120
    try:
        while (
            query.isActive
            and not assembler.state.has_batch(spark, 2)
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    assert collect_rows(assembler.records.read(spark, RECORD_SCHEMA)) == [
        ("a", 1, 2, "H1\nx")
    ]
