"""Order-dependent operations that stay parallel under key skew.

A plain ``Window.partitionBy(key)`` sends a whole file or series to one task. Here each key's rows are
split into blocks of consecutive rows. Blocks are windowed independently, and only a one-row summary of
each block is shuffled by key, to carry state from earlier blocks into later ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    max_by,
    struct,
    zeroifnull,
)

from millrace.functions.columns import quote_identifier

BLOCK = "_block"


@dataclass(frozen=True)
class Ordering:
    """A row ordering, partitioned by ``keys`` and sorted by the ``by`` columns.

    ``block`` is a SQL expression that is non-decreasing in sort order and has a bounded number of rows
    per value. It controls parallelism and never affects results. Null is treated as a regular key value.
    """

    keys: Sequence[str]
    by: Sequence[str]
    block: str

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        column: str,
        *tiebreakers: str,
        block_seconds: int = 900,
    ) -> Ordering:
        return cls(
            keys, (column, *tiebreakers), f"unix_seconds({column}) div {block_seconds}"
        )

    @classmethod
    def by_number(
        cls, keys: Sequence[str], column: str, block_rows: int = 10_000
    ) -> Ordering:
        return cls(keys, (column,), f"{column} div {block_rows}")

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``_block``, a struct of the keys and block number that serves as a null-safe join key."""
        return df.withColumn(
            BLOCK, struct(*self.keys, expr(self.block).alias("_number"))
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition by block once, so windows, aggregations and joins on ``_block`` reuse the partitioning.

        The keys are shuffled only inside ``_block``, so summaries and rows require the same columns.
        """
        if BLOCK in df.columns:
            return df
        original_columns = (
            (
                f"{BLOCK}.{quote_identifier(name)}"
                if name in self.keys
                else quote_identifier(name)
            )
            for name in df.columns
        )
        return (
            self.label(df)
            .drop(*self.keys)
            .repartition(BLOCK)
            .selectExpr(*original_columns, BLOCK)
        )

    def within_block(self) -> WindowSpec:
        return Window.partitionBy(BLOCK).orderBy(*self.by)

    def summarize(self, labelled_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row of ``aggregates`` per block, for use with the :meth:`across_blocks` window."""
        return labelled_df.groupBy(BLOCK).agg(*aggregates).select("*", f"{BLOCK}.*")

    def across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_number")

    def position(self) -> Column:
        """Return the sort key as a single column."""
        return col(self.by[0]) if len(self.by) == 1 else struct(*self.by)


def preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_previous_row(
    df: DataFrame, ordering: Ordering, columns: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add a struct of the previous row's ``columns``, regardless of gaps; null for each key's first row.

    Like the other window operations here, this keeps ``_block`` so that a subsequent step with the
    same ordering avoids another shuffle.
    """
    partitioned_df = ordering.place(df)
    values = struct(*columns)
    last_rows_df = ordering.summarize(
        partitioned_df, max_by(values, ordering.position()).alias("_last")
    )
    carryover_df = last_rows_df.select(
        BLOCK, lag("_last").over(ordering.across_blocks()).alias("_carried")
    )
    previous_row = coalesce(lag(values).over(ordering.within_block()), "_carried")
    return (
        partitioned_df.join(carryover_df, BLOCK)
        .withColumn(name, previous_row)
        .drop("_carried")
    )


def with_running_sum(
    df: DataFrame, ordering: Ordering, value: Column, name: str
) -> DataFrame:
    """Add the running sum of ``value``, including the current row. ``value`` must not be null."""
    partitioned_df = ordering.place(df)
    block_totals_df = ordering.summarize(partitioned_df, F.sum(value).alias("_total"))
    carryover_df = block_totals_df.select(
        BLOCK,
        F.sum("_total")
        .over(preceding_window(ordering.across_blocks()))
        .alias("_carried"),
    )
    running_sum = F.sum(value).over(
        cumulative_window(ordering.within_block())
    ) + zeroifnull("_carried")
    return (
        partitioned_df.join(carryover_df, BLOCK)
        .withColumn(name, running_sum)
        .drop("_carried")
    )


def with_preceding_max(
    df: DataFrame, ordering: Ordering, value: Column | str, name: str
) -> DataFrame:
    """Add the running maximum of ``value``, excluding the current row."""
    partitioned_df = ordering.place(df)
    block_max_df = ordering.summarize(partitioned_df, F.max(value).alias("_peak"))
    carryover_df = block_max_df.select(
        BLOCK,
        F.max("_peak")
        .over(preceding_window(ordering.across_blocks()))
        .alias("_carried"),
    )
    preceding_max = greatest(
        F.max(value).over(preceding_window(ordering.within_block())), "_carried"
    )
    return (
        partitioned_df.join(carryover_df, BLOCK)
        .withColumn(name, preceding_max)
        .drop("_carried")
    )


def drop_first_row(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Drop each key's first row, such as the header of every file."""
    positioned_df = df.withColumn("_position", ordering.position())
    first_positions_df = positioned_df.groupBy(*ordering.keys).agg(
        F.min("_position").alias("_position")
    )
    return positioned_df.join(
        first_positions_df, [*ordering.keys, "_position"], "left_anti"
    ).drop("_position")
