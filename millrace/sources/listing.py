"""Discover log files under a path, group them by log and order the files within each log.

Spark's built-in listing skips names that start with ``_`` or ``.`` and can only order by modification time.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import unquote

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import SparkSession

from millrace.operators.ordered import Ordering
from millrace.settings import require, require_one_of
from millrace.storage import Storage, resolve_filesystem

# Suffixes of non-log files commonly found in log directories.
IGNORED_SUFFIXES = (
    ".pid",
    ".swap",
    ".go",
    ".conf",
    ".tar.gz",
    ".tar",
    ".zip",
    ".a",
    ".o",
    ".so",
)
PIECE = "piece"
PIECE_NAMES = ("sorted", "numbers", "offsets")
# Sort columns for lines within a log: the file's index in the log, then the byte offset in that file.
ORDER_COLUMNS = ("_part", "_offset")
_BLOCK_BYTES = 2 * 1024 * 1024
# Matches writer metadata and in-progress files.
_METADATA_PATH_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|_draft-\w{32}|[^/]*\._COPYING_|\.[^/]*\.crc)"
    r"(/|\Z)"
)

LogKey = tuple[str | None, ...]


@dataclass(frozen=True)
class LogFiles:
    """Configuration of a log file source.

    ``root`` is a file, a directory (read recursively), or a glob matching either, such as ``logs/*/web``.
    ``folders`` maps the leading directory levels to columns; the rest of the path becomes ``file_path``. Name
    filters apply to base names, and excluded files are never opened. ``encoded_names`` decodes names that the
    uploader percent-encoded. Files must be complete when they appear. A log can span multiple files in two ways:

    - A level named ``piece`` holds successive uploads, and files with the same path across pieces form one log.
      ``piece_names`` sets the order: ``sorted`` (lexicographic), ``numbers`` (consecutive from ``first_piece``) or
      ``offsets`` (each piece's starting byte offset). Only the last two let a stream detect a missing piece.
    - With ``rotated``, each directory is one log, with files ordered by modification time and then by name.
      ``file_path`` then holds the directory, and a ``file_name`` column is added.
    """

    root: str
    folders: Sequence[str] = ()
    glob: str = "*"
    ignore_glob: str | None = None
    ignore_hidden: bool = True
    ignore_suffixes: Sequence[str] = IGNORED_SUFFIXES
    encoded_names: bool = False
    charset: str = "UTF-8"
    keep_byte_order_mark: bool = False
    piece_names: str = "sorted"
    first_piece: int = 0
    rotated: bool = False

    def __post_init__(self) -> None:
        require_one_of("piece_names", self.piece_names, PIECE_NAMES)
        require(
            PIECE in self.folders or self.piece_names == "sorted",
            "piece_names needs a folder level named piece",
        )
        require(
            PIECE not in self.folders or not self.rotated,
            "a log goes on in pieces or by rotation, not both",
        )

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a log."""
        return [*(name for name in self.folders if name != PIECE), "file_path"]

    @property
    def continued(self) -> bool:
        return self.rotated or PIECE in self.folders

    @property
    def ordering(self) -> Ordering:
        """The order of the lines within each log, for the output of ``read_logs(ordered=True)``."""
        return Ordering(
            self.keys, ORDER_COLUMNS, f"struct(_part, _offset div {_BLOCK_BYTES})"
        )

    def wants(self, base_name: str) -> bool:
        ignored = (
            base_name.endswith(tuple(self.ignore_suffixes))
            or self.ignore_hidden
            and base_name.startswith(".")
        )
        excluded = self.ignore_glob and fnmatchcase(base_name, self.ignore_glob)
        return fnmatchcase(base_name, self.glob) and not ignored and not excluded


class SourceRoot(NamedTuple):
    """A fully qualified base directory and the glob patterns for the levels below it."""

    folder: str
    patterns: Sequence[str]

    @classmethod
    def of(cls, spark: SparkSession, files: LogFiles) -> SourceRoot:
        location = Storage(spark).qualified(files.root)
        if _get_file_type(location) == FileType.Directory:
            return cls(location, ())
        if _get_file_type(location) == FileType.File:
            folder, name = posixpath.split(location)
            return cls(folder, [re.sub(r"[*?[]", r"[\g<0>]", name)])
        levels = location.split("/")
        literal_prefix = list(
            takewhile(lambda level: not re.search(r"[*?[]", level), levels)
        )
        require(
            _get_file_type("/".join(literal_prefix)) == FileType.Directory,
            f"there is no {files.root}",
        )
        return cls("/".join(literal_prefix), levels[len(literal_prefix) :])


class ListedFile(NamedTuple):
    """Metadata of a discovered file.

    ``name`` is relative to the source root, ``modified`` is in epoch seconds, and ``rank`` is the file's sort key
    within its ``log``.
    """

    name: str
    size: int
    modified: float
    log: LogKey
    rank: int | str | tuple
    settled: bool = True


def list_files(root: SourceRoot, files: LogFiles) -> list[ListedFile]:
    """List the matching files, in read order within each log."""
    fs, root_path = resolve_filesystem(root.folder)
    file_infos = fs.get_file_info(FileSelector(root_path, recursive=not root.patterns))
    for level, pattern in enumerate(root.patterns, 1):
        matches, is_last = [
            info for info in file_infos if fnmatchcase(info.base_name, pattern)
        ], level == len(root.patterns)
        selectors = (
            FileSelector(info.path, True, is_last)
            for info in matches
            if info.type == FileType.Directory
        )
        file_infos = [
            info for selector in selectors for info in fs.get_file_info(selector)
        ] + (matches if is_last else [])

    decode = unquote if files.encoded_names else str
    listing = []
    for info in file_infos:
        name = info.path[len(root_path) :].lstrip("/")
        if (
            info.is_file
            and not _METADATA_PATH_PATTERN.search(name)
            and files.wants(posixpath.basename(decode(name)))
        ):
            parts = map(decode, name.split("/", len(files.folders)))
            levels = dict(zip([*files.folders, "file_path"], parts))
            rank = levels.get(PIECE, "")
            if files.rotated:
                levels["file_path"], base_name = levels.get("file_path", "").rpartition(
                    "/"
                )[::2]
                rank = info.mtime_ns, base_name
            elif files.piece_names != "sorted":
                require(rank.isdecimal(), f"the piece of {name} is not a number")
                rank = int(rank)
            listing.append(
                ListedFile(
                    name,
                    info.size,
                    info.mtime_ns / 10**9,
                    tuple(map(levels.get, files.keys)),
                    rank,
                )
            )
    return sorted(listing, key=lambda file: (file.rank, file.name))


def _get_file_type(location: str) -> FileType:
    fs, path = resolve_filesystem(location)
    return fs.get_file_info(path).type
