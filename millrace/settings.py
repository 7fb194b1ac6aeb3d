"""Validation of job settings. Invalid settings raise while the plan is built; invalid rows never do."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import ParseException
from pyspark.sql.types import DataType, StructType

Schema = StructType | str


class SettingError(ValueError):
    """Raised when a job setting is invalid regardless of the input data."""


def require(condition: object, message: str) -> None:
    if not condition:
        raise SettingError(message)


def require_one_of(name: str, value: object, allowed: Collection) -> None:
    require(
        value in allowed, f"unknown {name} {value!r}; expected one of {sorted(allowed)}"
    )


def as_type(ddl: str) -> DataType:
    try:
        return DataType.fromDDL(ddl)
    except ParseException as error:
        raise SettingError(f"bad type or schema {ddl!r}: {error}") from None


def as_struct(schema: Schema | None) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing DDL strings such as ``"status bigint, path string"``."""
    if not schema:
        return StructType()
    if isinstance(schema, StructType):
        return schema
    parsed = as_type(schema)
    require(isinstance(parsed, StructType), f"{schema!r} is not a list of named fields")
    return parsed
