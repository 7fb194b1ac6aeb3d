"""Spark streaming source that emits the byte ranges of new files, preserving order within each log.

Piece ordering and idle detection are handled here because only the source knows which files are still unread, so
a backlog is never mistaken for an idle log. Each batch is written to a write-ahead journal before its offset is
reported to Spark, so a replayed batch has the same ranges and idle markers.
"""

from __future__ import annotations

import json
import math
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, field
from functools import cached_property

from pyarrow.fs import FileSelector
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from millrace.sources.byte_ranges import (
    RANGE_SCHEMA,
    ByteRange,
    TaskSizes,
    deal,
    is_splittable,
)
from millrace.sources.listing import (
    ListedFile,
    LogKey,
    LogFiles,
    SourceRoot,
    list_files,
)
from millrace.storage import open_atomic_file, resolve_filesystem

SOURCE_NAME = "millrace_byte_ranges"


@dataclass(frozen=True)
class ReadLimits:
    """Size limits and timeouts for planning micro-batches.

    A batch holds up to ``max_bytes``, or a single larger file if files must be read ``whole``. Files modified before
    ``earliest`` are skipped. A log is idle after ``quiet_seconds`` without new files, and a missing piece is skipped
    after ``gap_seconds``; None means no timeout. If the input is ``final``, all waits expire immediately.
    """

    max_bytes: int
    whole: bool = False
    earliest: float = -math.inf
    quiet_seconds: float | None = None
    gap_seconds: float | None = None
    final: bool = False


@dataclass
class _LogProgress:
    """Read progress of a multi-file log.

    Tracks the number of files read, the next expected piece, and whether data was read since the last idle marker.
    """

    parts: int = 0
    due_piece: int = 0
    is_open: bool = False


@dataclass
class ReadPlanner:
    """Plans micro-batches from successive file listings. A processed file is tracked until it is no longer listed."""

    files: LogFiles
    pace: ReadLimits
    done: set[str] = field(default_factory=set)
    begun: dict[str, int] = field(default_factory=dict)
    logs: dict[LogKey, _LogProgress] = field(default_factory=dict)
    _heard_at: dict[LogKey, float] = field(default_factory=dict)
    _held_since: dict[str, float] = field(default_factory=dict)

    @classmethod
    def restore(
        cls, files: LogFiles, pace: ReadLimits, saved_state: dict
    ) -> ReadPlanner:
        logs = {
            tuple(log): _LogProgress(*progress) for log, progress in saved_state["logs"]
        }
        return cls(files, pace, set(saved_state["done"]), saved_state["begun"], logs)

    def save(self) -> dict:
        logs = [(log, astuple(progress)) for log, progress in self.logs.items()]
        return {"done": list(self.done), "begun": self.begun, "logs": logs}

    def admit(self, listing: Sequence[ListedFile], now: float) -> list[ByteRange]:
        """Select the byte ranges for the next batch, starting with the log whose next pending file is oldest."""
        self.done &= {file.name for file in listing}
        pending_by_log = defaultdict(list)
        for file in listing:
            if file.name not in self.done:
                pending_by_log[file.log].append(file)

        batch, remaining_bytes = [], self.pace.max_bytes
        for pending_files in sorted(
            pending_by_log.values(), key=lambda files: files[0].modified
        ):
            for file in pending_files:
                if remaining_bytes <= 0 or not self._is_due(file, now):
                    break
                start = self.begun.get(file.name, 0)
                can_split = not self.pace.whole and is_splittable(file.name)
                stop = (
                    min(file.size, start + remaining_bytes) if can_split else file.size
                )
                if file.modified >= self.pace.earliest:
                    if batch and stop - start > remaining_bytes:
                        break
                    batch.append(
                        ByteRange(
                            file.name,
                            file.log,
                            self._progress(file.log).parts,
                            start,
                            stop,
                        )
                    )
                    self._progress(file.log).is_open, self.begun[file.name] = True, stop
                    remaining_bytes -= stop - start
                if stop == file.size or file.modified < self.pace.earliest:
                    self._finish(file)
        return batch + list(self._pauses(pending_by_log, now))

    def _progress(self, log: LogKey) -> _LogProgress:
        initial_progress = _LogProgress(due_piece=self.files.first_piece)
        return (
            self.logs.setdefault(log, initial_progress)
            if self.files.continued
            else initial_progress
        )

    def _is_due(self, file: ListedFile, now: float) -> bool:
        if self.files.piece_names == "sorted":
            return file.settled or self.pace.final
        if file.rank <= self._progress(file.log).due_piece or file.name in self.begun:
            return True
        return self._has_passed(
            self.pace.gap_seconds, now - self._held_since.setdefault(file.name, now)
        )

    def _finish(self, file: ListedFile) -> None:
        self.done.add(file.name)
        self.begun.pop(file.name, None)
        self._held_since.pop(file.name, None)
        progress = self._progress(file.log)
        progress.parts += 1
        if self.files.piece_names != "sorted":
            step = file.size if self.files.piece_names == "offsets" else 1
            progress.due_piece = max(progress.due_piece, file.rank + step)

    def _pauses(
        self, pending_by_log: dict[LogKey, list[ListedFile]], now: float
    ) -> Iterator[ByteRange]:
        for log, progress in self.logs.items():
            if log in pending_by_log:
                self._heard_at[log] = now
            if progress.is_open and all(
                file.name in self.done for file in pending_by_log.get(log, ())
            ):
                if self._has_passed(
                    self.pace.quiet_seconds, now - self._heard_at.setdefault(log, now)
                ):
                    progress.is_open = False
                    yield ByteRange(None, log, progress.parts)

    def _has_passed(self, timeout: float | None, elapsed: float) -> bool:
        return self.pace.final or timeout is not None and elapsed >= timeout


class BatchJournal:
    """Write-ahead journal of each batch's ranges and resulting planner state, as numbered files in ``folder``."""

    def __init__(self, folder: str):
        self._folder, self._written = folder, []
        self._system, self._path = resolve_filesystem(folder)
        file_infos = self._system.get_file_info(
            FileSelector(self._path, allow_not_found=True)
        )
        self.latest = max(
            (int(info.base_name) for info in file_infos if info.base_name.isdecimal()),
            default=0,
        )

    def read(self, entry_id: int) -> dict:
        with self._system.open_input_stream(f"{self._path}/{entry_id}") as file:
            return json.loads(file.read())

    def add(self, entry: dict) -> None:
        with open_atomic_file(self._folder, str(self.latest + 1)) as file:
            file.write(json.dumps(entry).encode())
        self.latest += 1
        self._written.append(self.latest)

    def release(self, committed_id: int) -> None:
        """Delete entries written by this run that are no longer needed for recovery."""
        while self._written and self._written[0] <= min(committed_id, self.latest - 1):
            self._system.delete_file(f"{self._path}/{self._written.pop(0)}")


class RangeSource(DataSource):
    """Byte range data source. Its only option, ``settings``, holds the :class:`RangeReader` arguments as JSON."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return RANGE_SCHEMA

    def streamReader(self, schema: StructType) -> RangeReader:
        return RangeReader(**json.loads(self.options["settings"]))


class RangeReader(DataSourceStreamReader):
    """Stream reader that uses journal entry IDs as offsets. With ``once``, files are listed only at startup."""

    def __init__(
        self,
        root: list,
        files: dict,
        pace: dict,
        sizes: list,
        state: str,
        split: bool,
        once: bool,
    ):
        self._root = SourceRoot(*root)
        self._files = LogFiles(**files)
        self._pace = ReadLimits(**pace)
        self._sizes = TaskSizes(*sizes)
        self._state = state
        self._split = split
        self._once = once
        self._listing: list[ListedFile] | None = None

    @cached_property
    def _journal(self) -> BatchJournal:
        return BatchJournal(self._state)

    @cached_property
    def _intake(self) -> ReadPlanner:
        if not self._journal.latest:
            return ReadPlanner(self._files, self._pace)
        return ReadPlanner.restore(
            self._files, self._pace, self._journal.read(self._journal.latest)
        )

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        now = time.monotonic()
        if self._listing is None or not self._once:
            self._listing = self._list()
        if ranges := self._intake.admit(self._listing, now):
            self._journal.add({"ranges": ranges, **self._intake.save()})
        return {"entry": self._journal.latest}

    def _list(self) -> list[ListedFile]:
        """List the source files, with a second pass if a multi-file log has unread files.

        Listing is not atomic, so it may include a file but miss one that arrived just before it. The second pass
        picks up the missed file.
        """
        first_listing = list_files(self._root, self._files)
        names = {file.name for file in first_listing}
        if not self._files.continued or names <= self._intake.done:
            return first_listing
        return [
            file._replace(settled=file.name in names)
            for file in list_files(self._root, self._files)
        ]

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        ranges = []
        for entry_id in range(start["entry"] + 1, end["entry"] + 1):
            new_ranges = [
                ByteRange(name, tuple(log), *rest)
                for name, log, *rest in self._journal.read(entry_id)["ranges"]
            ]
            # After a failure, a batch may span two entries. Drop idle markers for logs that resume within the batch.
            resumed_logs = {byte_range.log for byte_range in new_ranges}
            ranges = [
                byte_range
                for byte_range in ranges
                if byte_range.name or byte_range.log not in resumed_logs
            ] + new_ranges
        return list(map(InputPartition, deal(ranges, self._sizes, self._split)))

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return (
            (byte_range.name, list(byte_range.log), *byte_range[2:])
            for byte_range in partition.value
        )

    def commit(self, end: dict) -> None:
        self._journal.release(end["entry"])
