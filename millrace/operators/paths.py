"""Read and write nested fields by dotted path. A null field is treated as missing.

Quote names that contain a dot with backticks, as in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    map_concat,
    map_filter,
    struct,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType, VariantType

from millrace.functions import casts, jsons
from millrace.functions.columns import quote_identifier
from millrace.settings import require


def split(path: str) -> list[str]:
    names = [
        quoted or unquoted
        for quoted, unquoted in re.findall(r"`([^`]+)`|([^.`\s]+)", path)
    ]
    require(names, f"{path!r} names no field")
    return names


def join(names: Sequence[str]) -> str:
    return ".".join(map(quote_identifier, names))


def get_field_type(df: DataFrame, path: str) -> DataType | None:
    """Return the field's data type, or ``None`` if it is not in the schema."""
    data_type: DataType = df.schema
    for name in split(path):
        if isinstance(data_type, StructType) and name in data_type.names:
            data_type = data_type[name].dataType
        elif isinstance(data_type, MapType):
            data_type = data_type.valueType
        elif not isinstance(data_type, VariantType):
            return None
    return data_type


def get(df: DataFrame, path: str) -> Column:
    """Resolve ``path`` through structs, maps and variants. Return a null column if it is not in the schema."""
    if get_field_type(df, path) is None:
        return lit(None).cast("string")
    names = split(path)
    for depth in range(1, len(names)):
        if isinstance(get_field_type(df, join(names[:depth])), VariantType):
            return jsons.get_field(col(join(names[:depth])), *names[depth:])
    return col(join(names))


def get_text(df: DataFrame, path: str) -> Column:
    data_type = get_field_type(df, path)
    return (
        get(df, path) if data_type is None else casts.to_text(get(df, path), data_type)
    )


def set_field(df: DataFrame, path: str, value: Column) -> DataFrame:
    """Set the field. Missing parents are created wherever ``value`` is not null."""
    root, *subpath = split(path)
    return df.withColumn(
        root,
        _with_child(
            col(quote_identifier(root)),
            get_field_type(df, quote_identifier(root)),
            subpath,
            value,
        ),
    )


def update(
    df: DataFrame,
    path: str,
    transform: Callable[[Column], Column],
    new: str | None = None,
) -> DataFrame:
    """Apply ``transform`` to the field's string value and store the result in place, or under ``new``."""
    return set_field(df, new or path, transform(get_text(df, path)))


def drop_field(df: DataFrame, path: str) -> DataFrame:
    """Drop the field if it exists. Dropping a struct's only field also drops the struct."""
    if get_field_type(df, path) is None:
        return df
    *parent_names, name = split(path)
    if not parent_names:
        return df.drop(name)
    parent_path = join(parent_names)
    parent_type = get_field_type(df, parent_path)
    if isinstance(parent_type, MapType):
        return set_field(
            df, parent_path, map_filter(parent_path, lambda key, _: key != name)
        )
    require(
        isinstance(parent_type, StructType),
        f"expand the variant {parent_path} before removing fields from it",
    )
    if len(parent_type) == 1:
        return drop_field(df, parent_path)
    return set_field(
        df, parent_path, col(parent_path).dropFields(quote_identifier(name))
    )


def _with_child(
    parent: Column, parent_type: DataType | None, names: Sequence[str], value: Column
) -> Column:
    if not names:
        return value
    name, *subpath = names
    if parent_type is None:
        return when(
            value.isNotNull(),
            struct(_with_child(parent, None, subpath, value).alias(name)),
        )
    if isinstance(parent_type, MapType):
        entry = create_map(
            lit(name), _with_child(parent[name], parent_type.valueType, subpath, value)
        )
        other_entries = map_filter(parent, lambda key, _: key != name)
        return when(entry[name].isNull(), other_entries).otherwise(
            coalesce(map_concat(other_entries, entry), entry)
        )
    require(
        isinstance(parent_type, StructType),
        f"cannot put {name!r} inside a {parent_type.simpleString()}",
    )
    child_type = parent_type[name].dataType if name in parent_type.names else None
    children = {child_name: parent[child_name] for child_name in parent_type.names}
    children[name] = _with_child(parent[name], child_type, subpath, value)
    updated_struct = struct(
        *(child.alias(child_name) for child_name, child in children.items())
    )
    return when(parent.isNotNull() | value.isNotNull(), updated_struct)
