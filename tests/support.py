"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.settings import as_struct
from millrace.sources.tables import stream_table


class ParquetTables(dict):
    """A directory's Parquet tables, keyed by name and lazily loaded as lists of dicts."""

    def __init__(self, folder: Path):
        super().__init__()
        self.folder = str(folder)

    def __missing__(self, name: str) -> list[dict]:
        return self.setdefault(
            name, pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        )

    def __repr__(self) -> str:
        return f"Tables({self.folder!r})"

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.execute(
                    f"create view {path.stem} as select * from read_parquet('{path}')"
                )
            return connection.sql(statement).to_arrow_table()


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    struct = as_struct(schema)
    records = [
        dict(zip(struct.names, row if len(struct) > 1 else [row])) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_lines_df(
    spark: SparkSession, *lines: str, path: str = "a.log", start: int = 1
) -> DataFrame:
    rows = [(path, line_no, text) for line_no, text in enumerate(lines, start)]
    return create_df(spark, "file_path string, line_no bigint, line_text string", rows)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(column.to_pylist(maps_as_pydicts="strict") for column in table.columns))
    )


def collect_values(df: DataFrame, column: str | None = None) -> list:
    return [row[0] for row in collect_rows(df.select(column) if column else df)]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9.

    If ``expected`` is an Arrow table, column names and types must also match.
    """
    if isinstance(expected, pa.Table):
        assert _normalize_column_types(
            to_arrow_schema(actual.schema)
        ) == _normalize_column_types(expected.schema)
        expected = collect_rows(expected)
    actual_counts = Counter(
        map(
            _to_hashable,
            collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if len(unexpected) == len(missing):
        mismatches = [pair for pair in zip(unexpected, missing) if not _close(*pair)]
        unexpected, missing = ([pair[side] for pair in mismatches] for side in (0, 1))
    if unexpected or missing:
        diff = [
            f"{sign} {repr(row)[:700]}"
            for sign, rows in (("+", unexpected), ("-", missing))
            for row in rows[:3]
        ]
        raise AssertionError(
            "\n".join(
                [f"{len(unexpected)} unexpected and {len(missing)} missing rows", *diff]
            )
        )


def _normalize_column_types(schema: pa.Schema) -> list[tuple[str, str]]:
    """Return (name, type) pairs, ignoring type width, unit and time zone.

    DuckDB returns integer sums as decimal128(38, 0), so that type is treated as int.
    """
    return [
        (
            field.name,
            re.match("[a-z]+", str(field.type).replace("decimal128(38, 0)", "int"))[0],
        )
        for field in schema
    ]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return (
        value.astimezone(timezone.utc).isoformat()
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        value for value in row if isinstance(value, float)
    ]


def _close(left: tuple, right: tuple) -> bool:
    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    return len(left) == len(right) and all(map(values_match, left, right))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df`` itself, this is the final executed plan."""
    output = io.StringIO()
    with redirect_stdout(output):
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def write_text(path: Path, content: str | bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


class FileStreamSource:
    """A streaming source that tests append rows to, one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        self._spark = spark
        self._path = str(folder / "inbox")
        self._schema = schema

    def add(self, *rows: tuple) -> DataFrame:
        create_df(self._spark, self._schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self._path)
        return stream_table(self._spark, self._path, self._schema)
