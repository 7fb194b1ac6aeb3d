"""Select, move, rename and filter fields. All paths may be nested, and a null field is treated as missing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_filter,
    struct,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import DataType, MapType, StructField, StructType, VariantType

from millrace.functions import casts, jsons, regex
from millrace.functions.columns import (
    Instant,
    any_of,
    timestamp_or_now,
    is_true,
    quote_identifier,
)
from millrace.functions.text import clean_key, clean_name
from millrace.operators import paths
from millrace.operators.errors import ERRORS, record_error
from millrace.operators.parsers import LINE
from millrace.settings import Schema, as_struct, require, require_one_of


def select_fields(
    df: DataFrame, fields: Sequence[str], *, carry: Sequence[str] = ()
) -> DataFrame:
    """Select ``fields``, preserving their nesting, and drop the rows in which all of them are null.

    The ``carry`` columns, such as ids, are passed through but do not affect which rows are kept.
    """
    selected_paths = [
        paths.split(path)
        for path in fields
        if paths.get_field_type(df, path) is not None
    ]
    has_any_field = any_of(
        paths.get(df, paths.join(segments)).isNotNull() for segments in selected_paths
    )

    def project(
        value: Column, data_type: DataType, subpaths: list[list[str]]
    ) -> Column:
        if [] in subpaths or isinstance(data_type, VariantType):
            return value
        children = _group_by_top_level_field(subpaths)
        if isinstance(data_type, MapType):
            return map_filter(value, lambda key, _: key.isin(*children))
        projected = {
            name: project(value[name], data_type[name].dataType, child_paths)
            for name, child_paths in children.items()
        }
        has_any_child = any_of(child.isNotNull() for child in projected.values())
        return when(
            has_any_child,
            struct(*(child.alias(name) for name, child in projected.items())),
        )

    selected_columns = [
        project(col(quote_identifier(name)), df.schema[name].dataType, subpaths).alias(
            name
        )
        for name, subpaths in _group_by_top_level_field(selected_paths).items()
        if name not in carry
    ]
    return df.filter(has_any_field).select(
        *carry, *selected_columns, *({ERRORS} & set(df.columns))
    )


def _group_by_top_level_field(
    split_paths: Iterable[list[str]],
) -> dict[str, list[list[str]]]:
    grouped: dict[str, list[list[str]]] = {}
    for first, *rest in split_paths:
        grouped.setdefault(first, []).append(rest)
    return grouped


def drop_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop ``fields``, ignoring any that do not exist."""
    for path in fields:
        df = paths.drop_field(df, path)
    return df


def rename(df: DataFrame, path: str, new: str) -> DataFrame:
    """Rename a field, possibly across nesting levels.

    A non-null value overwrites the target; a null value leaves a target of the same type unchanged.
    """
    source_type = paths.get_field_type(df, path)
    target_type = paths.get_field_type(df, new)
    if source_type is None or paths.split(path) == paths.split(new):
        return df
    value = paths.get(df, path)
    if (
        target_type is not None
        and target_type.simpleString() == source_type.simpleString()
    ):
        value = coalesce(value, paths.get(df, new))
    without_source = paths.drop_field(df.withColumn("_moved", value), path)
    return paths.set_field(without_source, new, col("_moved")).drop("_moved")


def label(
    df: DataFrame, path: str, value: object, *, override: bool = False
) -> DataFrame:
    """Set a field to a constant. Without ``override``, an existing value is kept and an error is recorded."""
    if override or paths.get_field_type(df, path) is None:
        return paths.set_field(df, path, lit(value))
    current = (
        paths.get_text(df, path) if isinstance(value, str) else paths.get(df, path)
    )
    with_errors = record_error(
        df, "label", current.isNotNull(), f"{path} is already set", current
    )
    return paths.set_field(with_errors, path, coalesce(current, lit(value)))


def add_tags(
    df: DataFrame,
    tags: Mapping[str, object],
    *,
    time_tag: str | None = None,
    now: Instant | None = None,
) -> DataFrame:
    """Add constants or columns as tags, and the ingestion time as ``time_tag``. Existing values are never overwritten."""
    values = {name: lit(value) for name, value in tags.items()} | (
        {time_tag: timestamp_or_now(now)} if time_tag else {}
    )
    for name in values.keys() & set(df.columns):
        values[name] = coalesce(
            quote_identifier(name), values[name].try_cast(df.schema[name].dataType)
        )
    return df.withColumns(values)


def filter_records(
    df: DataFrame,
    fields: Sequence[str],
    pattern: str | None = None,
    *,
    mode: str = "remove",
) -> DataFrame:
    """Keep or remove the rows in which any of ``fields`` is non-null and contains a match for ``pattern``, if given."""
    require_one_of("filter mode", mode, ("keep", "remove"))
    require(fields, "a filter needs at least one field")
    texts = [paths.get_text(df, path) for path in fields]
    expression = regex.validate_pattern(pattern).text if pattern else None
    matches = any_of(
        is_true(text.rlike(expression)) if expression else text.isNotNull()
        for text in texts
    )
    return df.filter(matches if mode == "keep" else ~matches)


def filter_lines(
    df: DataFrame, text: str, *, keep: bool, column: str = LINE
) -> DataFrame:
    """Keep or drop lines that contain the literal ``text``. Apply before a parser to avoid parsing dropped lines."""
    contains_text = col(column).contains(text)
    return df.filter(contains_text if keep else ~is_true(contains_text))


def sanitize_names(df: DataFrame) -> DataFrame:
    """Recursively sanitize column names, struct field names and map keys so that they are valid in any table.

    Fields whose sanitized names would collide, ignoring case, get a numeric suffix.
    """

    def sanitize_value(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return when(
                value.isNotNull(), struct(*sanitize_fields(data_type, value.getField))
            )
        if isinstance(data_type, MapType):
            rekeyed = transform_keys(
                value, lambda key, _: clean_key(key.cast("string"))
            )
            return transform_values(
                rekeyed, lambda _, item: sanitize_value(item, data_type.valueType)
            )
        return value

    def sanitize_fields(fields: Iterable[StructField], get_column) -> list[Column]:
        columns, used_names = [], set()
        for field in fields:
            name = (
                field.name
                if field.name == ERRORS
                else make_unique_name(clean_name(field.name), used_names)
            )
            used_names.add(name)
            columns.append(
                sanitize_value(get_column(field.name), field.dataType).alias(name)
            )
        return columns

    return df.select(
        sanitize_fields(df.schema, lambda name: col(quote_identifier(name)))
    )


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return the first of ``name``, ``name_1``, ``name_2``... that is not in ``existing_names``, ignoring case."""
    used_names = {existing.lower() for existing in existing_names}
    candidates = (
        f"{name}_{suffix}" if suffix else name for suffix in range(len(used_names) + 1)
    )
    return next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    *,
    sources: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
    carry: Sequence[str] = (),
    keep_rest: bool = False,
) -> DataFrame:
    """Cast loosely typed rows to a sink's fixed ``schema``.

    Each field is read from its path in ``sources``, or from the column of the same name. A missing field takes
    its entry in ``defaults``; a value that cannot be cast becomes null and the row is kept. Columns outside
    the schema are dropped, except for ``carry`` and ``_errors``, unless ``keep_rest`` is set.
    """
    target_schema = as_struct(schema)
    sources = sources or {}
    defaults = defaults or {}
    unknown = {*sources, *defaults} - set(target_schema.names)
    require(not unknown, f"the schema has no fields {sorted(unknown)}")
    typed_columns = {}
    for field in target_schema:
        path = sources.get(field.name, quote_identifier(field.name))
        value = paths.get(df, path)
        source_type = paths.get_field_type(df, path)
        if source_type == field.dataType:
            typed = value
        elif isinstance(source_type, VariantType):
            typed = jsons.coerce(value, field.dataType)
        else:
            typed = casts.from_text(paths.get_text(df, path), field.dataType)
        if field.name in defaults:
            typed = when(
                value.isNull(), lit(defaults[field.name]).cast(field.dataType)
            ).otherwise(typed)
        typed_columns[field.name] = typed
    conformed = df.withColumns(typed_columns)
    return (
        conformed
        if keep_rest
        else conformed.select(
            *carry, *map(quote_identifier, typed_columns), *({ERRORS} & set(df.columns))
        )
    )
