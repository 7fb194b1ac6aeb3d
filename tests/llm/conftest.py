from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import ParquetTables

CORPUS_TABLES = ("documents", "pages", "labels", "benchmark")


@pytest.fixture(scope="session")
def corpus(data_root) -> ParquetTables:
    return ParquetTables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(data_root, tmp_path_factory) -> ParquetTables:
    """The smallest corpus tables, with nulls injected into every column and some rows duplicated."""
    output_dir = tmp_path_factory.mktemp("odd-corpus")
    for name in CORPUS_TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        rows = table.to_pylist()
        for index, column in enumerate(table.column_names):
            for row in rows[index::11]:
                row[column] = None
        pq.write_table(
            pa.Table.from_pylist(rows + rows[::7] + [{}], table.schema),
            output_dir / f"{name}.parquet",
        )
    return ParquetTables(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(data_root, tmp_path_factory) -> ParquetTables:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in CORPUS_TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return ParquetTables(output_dir)
