"""Helpers for composing column expressions."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrow_udf,
    coalesce,
    create_map,
    current_timestamp,
    element_at,
    expr,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Instant = datetime | str


def quote_identifier(name: str) -> str:
    """Quote ``name`` with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str | None) -> str:
    """Build a SQL string literal. ``$`` is also escaped to prevent ``${...}`` variable substitution."""
    return (
        "null"
        if value is None
        else "'"
        + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value)
        + "'"
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [lit(True)])


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first ``(condition, value)`` pair whose condition is true, or null if none is."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(None) if case_expr is None else case_expr


def translate(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small constant mapping."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return get(transform(F.array(value), lambda bound: body(bound)), 0)


def scan_array(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return the accumulator after each element of ``items`` (a prefix scan). ``items`` must be cheap to re-evaluate.

    Appending to an array copies it, so long arrays are processed in chunks of about sqrt(n) elements.
    """
    chunk_size = greatest(sqrt(size(items)).cast("int"), lit(64))

    def scan(
        elements: Column, seed: Column, merge: Callable[[Column, Column], Column]
    ) -> Column:
        def append_state(states: Column, item: Column) -> Column:
            return array_append(states, merge(element_at(states, -1), item))

        # Slicing off a null makes the initial array's elements nullable, matching the type of the later arrays.
        return aggregate(
            elements, F.slice(F.array(seed, lit(None)), 1, 1), append_state
        )

    def scan_chunks(chunks: Column) -> Column:
        leading_chunks = F.slice(chunks, 1, size(chunks) - 1)
        seeds = scan(
            leading_chunks, initial, lambda state, chunk: aggregate(chunk, state, step)
        )
        return flatten(
            zip_with(
                chunks,
                seeds,
                lambda chunk, seed: F.slice(scan(chunk, seed, step), 2, chunk_size),
            )
        )

    offsets = sequence(lit(1), greatest(size(items), lit(1)), chunk_size)
    return let(
        transform(offsets, lambda offset: F.slice(items, offset, chunk_size)),
        scan_chunks,
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Catalyst inlines a regular column's expression into every downstream filter that references it,
    which would repeat a full parse for each condition. A generator blocks that inlining. The value
    is computed in a preceding projection, since projections always use codegen and generators do not.
    """
    return df.withColumn(name, value).withColumn(
        name, expr(f"explode(array({quote_identifier(name)}))")
    )


def apply_udf(function: Callable, result_type: str, *inputs: Column) -> Column:
    """Apply a small Python function to each row's values using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(array.to_pylist() for array in arrays)), arrow_type
        )

    return arrow_udf(apply, spark_type)(*inputs)


def apply_udf_if_not_null(
    function: Callable, result_type: DataType | str, *inputs: Column
) -> Column:
    """Like :func:`apply_udf`, but only for rows whose first input is not null.

    Intended for sparse inputs: the other rows return null and are never converted to Python objects.
    """
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        mask = arrays[0].is_valid().to_numpy(zero_copy_only=False)
        results = pa.array(
            [
                None,
                *map(function, *(array.filter(mask).to_pylist() for array in arrays)),
            ],
            arrow_type,
        )
        return results.take(mask.cumsum() * mask)

    return arrow_udf(apply, spark_type)(*inputs)


def as_datetime(instant: Instant) -> datetime:
    """Convert a timestamp setting to a timezone-aware datetime. Naive values are UTC, never system local time."""
    value = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def timestamp_or_now(instant: Instant | None) -> Column:
    """Return ``instant`` as a timestamp column, or the current timestamp if it is ``None``."""
    return (
        current_timestamp()
        if instant is None
        else lit(as_datetime(instant).isoformat()).cast("timestamp")
    )
