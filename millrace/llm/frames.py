"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from millrace.functions.columns import quote_identifier, with_column_evaluated_once
from millrace.session import configure, new_work_dir

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_FILTER_WORD = 2


@dataclass(frozen=True)
class MaterializedTable:
    """A table stored as Parquet in the shared work directory."""

    table: DataFrame

    @cached_property
    def rows(self) -> int:
        """The row count, read from the Parquet footers."""
        return self.table.count()


def materialize(df: DataFrame, name: str) -> MaterializedTable:
    """Write ``df`` to the shared work directory and read it back, truncating its lineage and snapshotting its rows."""
    spark = configure(df.sparkSession)
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return MaterializedTable(spark.read.schema(df.schema).parquet(path))


def top_level_column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots."""
    return col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(top_level_column(name).cast("string"), lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate an expensive struct once per row and add the fields in ``field_names`` as columns."""
    temp_col = unique_column_name(df, "fields")
    return (
        with_column_evaluated_once(df, temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def row_key(key: str, text: str) -> Column:
    """Hash the id and text to distinguish rows that have the same id, or a null id, but different texts."""
    return xxhash64(top_level_column(key), text_or_empty(text))


def summarize(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``key``, in a form suitable for joining back on a skewed key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Returning the key
    as an aggregate hides the result's existing partitioning from the planner, which forces that shuffle.
    """
    return (
        df.groupBy(col(key).alias("_key"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("_key")
    )


class BloomFilter:
    """A Bloom filter of bounded size over 64-bit hashes, built and probed with DataFrame operations only.

    It keeps most rows of a large table out of the shuffle of a selective join. There are no false negatives;
    too many keys only raise the false positive rate, and the join filters those out.
    """

    def __init__(self, keys: MaterializedTable, name: str):
        self._words = min(
            MAX_FILTER_WORDS, math.ceil(keys.rows / _KEYS_PER_FILTER_WORD) + 1
        )
        key = col(name)
        self._table = keys.table.groupBy(self._word(key)).agg(bit_or(self._bits(key)))

    def _word(self, key: Column) -> Column:
        return shiftrightunsigned(key, 30) % self._words

    @staticmethod
    def _bits(key: Column) -> Column:
        positions = (
            shiftright(key, shift).bitwiseAND(63).cast("int")
            for shift in range(0, 30, 6)
        )
        return reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
        )

    def split(self, df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose column ``name`` may be in the filter and rows where it definitely is not."""
        key = col(name)
        word_col = unique_column_name(df, "word")
        bits_col = unique_column_name(df, "bits")
        probed_df = df.join(
            broadcast(self._table.toDF(word_col, bits_col)),
            self._word(key) == col(word_col),
            "left",
        )
        is_absent = self._bits(key).bitwiseAND(bitwise_not(zeroifnull(bits_col))) != 0
        return probed_df.filter(~is_absent).drop(word_col, bits_col), probed_df.filter(
            is_absent
        ).drop(word_col, bits_col)


def remove_rows(
    docs: DataFrame, removals_df: DataFrame, *, key: str, text: str
) -> DataFrame:
    """Drop the rows of ``docs`` listed in ``removals_df (id, row_key, keep_one)``, which must list each at most once.

    If ``keep_one`` is true, one row with that id and text is kept, chosen deterministically. Only rows
    that pass the Bloom filter are shuffled.
    """
    removals = materialize(
        removals_df.select(
            struct("id", "row_key").alias("which"), "row_key", "keep_one"
        ),
        "removals",
    )
    if not removals.rows:
        return docs
    keyed_df = docs.select(
        struct("*").alias("row"),
        top_level_column(key).alias("id"),
        row_key(key, text).alias("row_key"),
    )
    candidates_df, passthrough_df = BloomFilter(removals, "row_key").split(
        keyed_df, "row_key"
    )
    keyed_candidates_df = candidates_df.select(
        "row", struct("id", "row_key").alias("which")
    )
    joined_df = keyed_candidates_df.join(
        removals.table.drop("row_key"), "which", "left"
    )
    row_to_keep = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    unmatched_df = joined_df.filter(col("keep_one").isNull()).select("row")
    deduplicated_df = (
        joined_df.filter("keep_one").groupBy("which").agg(row_to_keep).select("row")
    )
    return (
        passthrough_df.select("row")
        .union(unmatched_df)
        .union(deduplicated_df)
        .select("row.*")
    )


def build_removals(marked_df: DataFrame) -> DataFrame:
    """Build the removals for :func:`remove_rows` from one ``(id, row_key, kept)`` row per corpus row."""
    grouped_df = marked_df.groupBy("id", "row_key").agg(
        bool_or("kept").alias("keep_one"), count("*").alias("repeats")
    )
    return grouped_df.filter(~col("keep_one") | (col("repeats") > 1))
