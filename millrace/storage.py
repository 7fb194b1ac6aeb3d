"""Shared storage utilities for listing files, persisting job state and publishing directories atomically.

Tables are never overwritten. Output is written to a staging path next to the target and then renamed, so readers
never see partial output and retries after a failure are idempotent.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from millrace.settings import require


class Storage:
    """Wrapper around the Hadoop FileSystem API for any file system the session can access."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def _resolve(self, location: str) -> tuple[Any, Any]:
        path = self._path(location)
        return path.getFileSystem(self._conf), path

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def qualified(self, location: str) -> str:
        """Qualify ``location`` with its scheme and host, so executors resolve it the same way as the driver."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def set_modified(self, location: str, millis: int) -> None:
        fs, path = self._resolve(location)
        fs.setTimes(path, millis, -1)

    def names(self, folder: str, hidden: bool = False) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist.

        Names starting with ``_`` or ``.`` are included only if ``hidden`` is set.
        """
        fs, path = self._resolve(folder)
        if not fs.exists(path):
            return []
        entry_names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(
            name for name in entry_names if hidden or not name.startswith(("_", "."))
        )

    def make_folder(self, folder: str) -> None:
        fs, path = self._resolve(folder)
        fs.mkdirs(path)

    def rename(self, source: str, target: str) -> None:
        fs, path = self._resolve(target)
        if fs.exists(path):
            raise FileExistsError(target)
        fs.mkdirs(path.getParent())
        if not fs.rename(self._path(source), path):
            raise OSError(f"could not rename {source} to {target}")

    def publish(self, target: str, write: Callable[[str], None]) -> bool:
        """Call ``write`` on a hidden staging path and rename it to ``target``. Return False if ``target`` exists."""
        if self.exists(target):
            logging.getLogger(__name__).warning(
                "%s exists already and is left as it is", target
            )
            return False
        staging_path = f"{posixpath.dirname(target)}/_draft-{uuid.uuid4().hex}"
        write(staging_path)
        self.rename(staging_path, target)
        return True

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def read_json(self, location: str) -> Any:
        return json.loads(self.read_text(location))

    def write_json(self, location: str, value: Any) -> None:
        fs, path = self._resolve(location)
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()


class ScratchSpace:
    """Tracks a run's intermediate data so it can be deleted when no longer needed.

    Only paths written by this instance can be deleted through it. Pre-existing data, such as the final state of a
    previous run, can be read but is never deleted.
    """

    def __init__(self) -> None:
        self._made: dict[str, Storage] = {}

    def publish(
        self, storage: Storage, target: str, write: Callable[[str], None]
    ) -> bool:
        if published := storage.publish(target, write):
            self._made[target] = storage
        return published

    def release(self, keep: Iterable[str] = ()) -> None:
        for target in self._made.keys() - set(keep):
            self._remove(self._made.pop(target), target)

    def release_part(self, target: str, name: str) -> None:
        if target in self._made:
            self._remove(self._made[target], f"{target}/{name}")

    @staticmethod
    def _remove(storage: Storage, location: str) -> None:
        fs, path = storage._resolve(location)
        fs.delete(path, True)


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``uri`` from :meth:`Storage.qualified`, for use on executors."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    require(
        "://" in uri,
        f"{uri} names no file system, and would be a different place on each executor",
    )
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@=")
    )


@contextmanager
def open_atomic_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a file for writing from a task. It becomes visible only when complete, and a task retry overwrites it."""
    fs, root = resolve_filesystem(folder)
    parent = posixpath.dirname(f"{root}/{name}")
    staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(staging_path, compression=None) as stream:
        yield stream
    fs.move(staging_path, f"{root}/{name}")
