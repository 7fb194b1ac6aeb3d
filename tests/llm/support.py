"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_physical_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "row_key",
        "which",
        "hash",
        "bytes",
        "group",
        "size",
        "draw",
        "node",
        "root",
        "content",
        "seed",
    ),
    *(
        "kept",
        "copies",
        "slot",
        "_fields",
        "_word",
        "_bits",
        "_which",
        "_found",
        "_group",
        "_share",
        "_copy",
        "a.b",
    ),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def documents_from_texts(spark: SparkSession, *texts: str | None) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.toArrow().to_pylist()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
