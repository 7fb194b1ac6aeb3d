"""Tests for file stream admission control. Listings and the clock are simulated, so Spark is not required."""

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from millrace.sources import intake as intake_module
from millrace.sources.intake import ReadPlanner, ReadLimits, RangeReader
from millrace.sources.listing import ListedFile, LogFiles
from tests.support import write_text

NUMBERED_LOG_FILES = LogFiles("logs", ["piece"], piece_names="numbers")


def make_listed_file(rank, size=10, log="a", modified=0.0):
    return ListedFile(f"{rank}/{log}", size, modified, (log,), rank)


def names(batch):
    return [file_range.name for file_range in batch]


def save_and_restore(planner):
    return ReadPlanner.restore(
        planner.files, planner.pace, json.loads(json.dumps(planner.save()))
    )


def make_reader(base_dir, **limits):
    file_options = {"root": "unused", "rotated": True}
    root = [f"file:{base_dir}/logs", []]
    state_dir = f"file:{base_dir}/state"
    return RangeReader(
        root,
        file_options,
        {"max_bytes": 100} | limits,
        [1, 2**30],
        state_dir,
        split=True,
        once=False,
    )


def get_batch_file_names(reader, start, end):
    return [
        file_range.name
        for partition in reader.partitions(start, end)
        for file_range in partition.value
    ]


@pytest.mark.parametrize("naming", ["numbers", "offsets"])
@given(st.randoms(use_true_random=False), st.integers(1, 40))
def test_segments_are_read_in_order_for_any_arrival_order_and_batch_size(
    naming, rng, max_bytes
):
    sizes = [rng.randint(1, 30) for _ in range(6)]
    ranks = (
        range(6) if naming == "numbers" else [sum(sizes[:count]) for count in range(6)]
    )
    files = [
        make_listed_file(*segment, log, rng.random())
        for log in "ab"
        for segment in zip(ranks, sizes)
    ]
    planner = ReadPlanner(
        LogFiles("logs", ["piece"], piece_names=naming), ReadLimits(max_bytes)
    )
    listing = []
    actual = []
    for file in random.Random(rng.random()).sample(files, len(files)):
        listing = sorted([*listing, file], key=lambda f: f.rank)
        while batch := planner.admit(listing, 0):
            assert sum(r.stop - r.start for r in batch) <= max_bytes
            actual += [
                (r.log, r.name, r.part, offset)
                for r in batch
                for offset in range(r.start, r.stop)
            ]
            planner = save_and_restore(planner)
    expected = [
        (f.log, f.name, index % 6, offset)
        for index, f in enumerate(files)
        for offset in range(f.size)
    ]
    assert sorted(actual, key=lambda entry: entry[0]) == expected


def test_missing_segment_is_skipped_after_gap_timeout_and_read_on_late_arrival():
    planner = ReadPlanner(
        NUMBERED_LOG_FILES, ReadLimits(100, quiet_seconds=5, gap_seconds=60)
    )
    assert names(
        planner.admit(
            [make_listed_file(0), make_listed_file(2), make_listed_file(3)], 0
        )
    ) == ["0/a"]
    assert (
        names(
            planner.admit(
                [make_listed_file(0), make_listed_file(2), make_listed_file(3)], 59
            )
        )
        == []
    )
    assert names(
        planner.admit(
            [make_listed_file(0), make_listed_file(2), make_listed_file(3)], 60
        )
    ) == ["2/a", "3/a"]
    assert names(planner.admit([make_listed_file(rank) for rank in range(5)], 61)) == [
        "1/a",
        "4/a",
    ]
    assert names(
        ReadPlanner(NUMBERED_LOG_FILES, ReadLimits(100, final=True)).admit(
            [make_listed_file(0), make_listed_file(2)], 0
        )
    ) == ["0/a", "2/a", None]


def test_idle_marker_is_emitted_once_and_only_when_log_has_no_backlog():
    planner = ReadPlanner(NUMBERED_LOG_FILES, ReadLimits(10, quiet_seconds=5))
    listing = [
        make_listed_file(0),
        make_listed_file(0, 30, "busy", modified=1),
        make_listed_file(1, modified=2),
    ]
    batches = [
        [(r.name, *r.log) for r in planner.admit(listing, now)]
        for now in range(0, 700, 100)
    ]
    assert batches == [
        [("0/a", "a")],
        *[[("0/busy", "busy")]] * 3,
        [("1/a", "a"), (None, "busy")],
        [(None, "a")],
        [],
    ]


def test_oversized_unsplittable_file_gets_its_own_batch():
    planner = ReadPlanner(LogFiles("logs"), ReadLimits(15, whole=True))
    listing = [
        make_listed_file(0),
        make_listed_file(0, 99, "b"),
        make_listed_file(0, 1, "c"),
    ]
    assert [
        [file_range.stop for file_range in planner.admit(listing, 0)] for _ in range(3)
    ] == [[10, 1], [99], []]


def test_file_order_is_preserved_after_incomplete_listing(tmp_path, monkeypatch):
    earlier = make_listed_file(1)
    later = make_listed_file(2)
    listings = iter([[later], *[[earlier, later]] * 3])
    monkeypatch.setattr(intake_module, "list_files", lambda *_: next(listings))
    reader = make_reader(tmp_path)
    assert reader.latestOffset() == reader.initialOffset()
    assert get_batch_file_names(
        reader, reader.initialOffset(), reader.latestOffset()
    ) == ["1/a", "2/a"]


def test_journal_retains_only_entries_needed_for_restart(tmp_path):
    reader = make_reader(tmp_path)
    last_offset = {"entry": 0}
    for index in range(100):
        write_text(tmp_path / f"logs/{index:03d}", "text")
        start, end = last_offset, reader.latestOffset()
        reader.commit(start)
        last_offset = end
    assert [path.name for path in (tmp_path / "state").iterdir()] == ["100"]

    reader = make_reader(tmp_path)
    assert (
        get_batch_file_names(reader, start, end) == ["099"]
        and reader.latestOffset() == end
    )
    write_text(tmp_path / "logs/late", "text")
    reader.commit(reader.latestOffset())
    assert (tmp_path / "state/100").exists()


def test_undelivered_idle_marker_is_dropped_when_new_data_arrives(tmp_path):
    write_text(tmp_path / "logs/1", "text")
    reader = make_reader(tmp_path, final=True)
    assert get_batch_file_names(
        reader, reader.initialOffset(), reader.latestOffset()
    ) == ["1", None]
    write_text(tmp_path / "logs/2", "more")
    reader = make_reader(tmp_path)
    assert get_batch_file_names(
        reader, reader.initialOffset(), reader.latestOffset()
    ) == ["1", "2"]
