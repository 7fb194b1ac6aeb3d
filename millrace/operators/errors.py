"""Row-level error tracking. Invalid rows are passed through, annotated with the error message and failing stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

ERRORS = "_errors"
_EMPTY_ERRORS = (
    "cast(array() as array<struct<stage:string, message:string, input:string>>)"
)


def track_errors(df: DataFrame) -> DataFrame:
    """Add the ``_errors`` column. Operators record failures only when this column is present."""
    return df if ERRORS in df.columns else df.withColumn(ERRORS, expr(_EMPTY_ERRORS))


def record_error(
    df: DataFrame, stage: str, failed: Column, message: Column | str, bad_input: Column
) -> DataFrame:
    """Append an error to the rows where ``failed`` is true, if error tracking is enabled."""
    if ERRORS not in df.columns:
        return df
    error = struct(
        lit(stage).alias("stage"),
        lit(message).alias("message"),
        bad_input.cast("string").alias("input"),
    )
    return df.withColumn(
        ERRORS, when(failed, concat(ERRORS, array(error))).otherwise(col(ERRORS))
    )


def has_stage_error(stage: str) -> Column:
    """Return whether a row has an error from ``stage``. Requires error tracking."""
    return array_contains(f"{ERRORS}.stage", stage)


def list_errors(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per error, with the ``keys`` columns, ``stage``, ``message`` and ``input``."""
    return df.select(*keys, inline(ERRORS))


def observe_error_counts(df: DataFrame, observation: Observation | str) -> DataFrame:
    """Report ``rows`` and ``errors`` as observed metrics without an extra pass, and drop the ``_errors`` column.

    Pass an ``Observation`` to read the metrics after a batch action, or a name to expose them in streaming
    query progress and query listeners.
    """
    error_count = coalesce(F.sum(size(ERRORS)), lit(0))
    return df.observe(
        observation, count("*").alias("rows"), error_count.alias("errors")
    ).drop(ERRORS)
