"""Parse JSON once into a variant, then extract fields individually.

Unlike ``from_json``, this distinguishes the string ``"52"`` from the number ``52`` and a missing key from a
null value, rejects trailing content, and keeps one malformed field from affecting the others. A variant preserves
values but not their formatting; to preserve the original text, use :mod:`millrace.functions.json_text`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    expr,
    forall,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    least,
    length,
    lit,
    map_from_arrays,
    octet_length,
    parse_json,
    regexp_extract_all,
    replace,
    right,
    rtrim,
    schema_of_variant,
    struct,
    substring,
    to_variant_object,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from millrace.functions import casts, json_text
from millrace.functions.columns import any_of, is_true, let
from millrace.functions.json_text import (
    CORRUPT,
    JSON_OPTIONS,
    SEAL,
    STRICT_READ_OPTIONS,
    STRING_PATTERN,
)
from millrace.functions.times import RFC3339_PARSER, from_epoch_digits

# Spark traverses variants recursively, so deeper nesting could overflow an executor's stack.
MAX_DEPTH = 400
# A variant is limited to 128 MiB and is at most four times the size of its JSON text.
SAFE_VARIANT_BYTES = 32 * 1024 * 1024
TOO_LARGE_MESSAGE = "valid JSON is too large for a variant"

_AMBIGUOUS_STRING_PATTERN = (
    r'^(?:[{\[]|(?:true|false|-?\d+(?:\.\d+(?:E-?\d+)?)?|"-?Infinity")\z)'
)
_NUMERIC_TYPE_PATTERN = "^(?:BIGINT|DECIMAL|DOUBLE)"
_INTEGER_TYPE_PATTERN = r"^(?:BIGINT|DECIMAL\((?:19|[23]\d),0\))"


def parse(text: Column) -> Column:
    """Parse ``text`` as a variant if it is exactly one JSON value.

    Spark stops parsing after the first value, so this parses ``[text, hash of text]`` and checks that the hash is
    the second element, which rules out trailing content. Long input that fails this check, or that may be deeply
    nested, falls back to parsing without limits; anything nested deeper than ``MAX_DEPTH`` is then kept as a JSON
    string. Valid JSON returns null only if it exceeds the variant size limit (see :func:`is_too_large`).
    """
    checksum = xxhash64(text)
    size = octet_length(text)
    fast_result = let(
        try_parse_json(
            concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
        ),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "long") == checksum,
            variant_get(pair, "$[0]", "variant"),
        ),
    )
    is_long = size > 2 * MAX_DEPTH
    may_be_deep = is_long & (
        size - octet_length(replace(replace(text, lit("{")), lit("["))) > MAX_DEPTH
    )

    def parse_fallback(shallow_text: Column) -> Column:
        return coalesce(
            _read_variant(shallow_text),
            when(size <= SAFE_VARIANT_BYTES, _build_variant(shallow_text)),
        )

    fallback_result = when(
        is_long & json_text.is_valid(text),
        let(_stringify_beyond_max_depth(text), parse_fallback),
    )
    return coalesce(when(~may_be_deep, fast_result), fallback_result)


def is_too_large(text: Column) -> Column:
    """Check whether text rejected by :func:`parse` is valid JSON that is too large for a variant."""
    return (octet_length(text) > SAFE_VARIANT_BYTES) & json_text.is_valid(text)


def _read_variant(text: Column) -> Column:
    return get(
        from_json(concat(lit("["), text, lit("]")), "array<variant>", JSON_OPTIONS), 0
    )


def _build_variant(text: Column) -> Column:
    """Build a variant from valid JSON token by token, to support keys that are too long for Spark's parsers."""
    tokens = regexp_extract_all(
        json_text.minify(text), lit(rf"{STRING_PATTERN}:?|[\[\]{{}}]|[^,\[\]{{}}]++"), 0
    )
    new_level = expr(
        "cast(array(struct(array(), array())) as array<struct<keys:array<string>, items:array<variant>>>)"
    )

    def append_to_top(stack: Column, field: str, value: Column) -> Column:
        top = stack[0].withField(field, array_append(stack[0][field], value))
        return concat(array(top), F.slice(stack, 2, MAX_DEPTH))

    def consume_token(stack: Column, token: Column) -> Column:
        keys, items = stack[0]["keys"], stack[0]["items"]
        closed_object = when(
            token == "}", to_variant_object(map_from_arrays(keys, items))
        )
        value = closed_object.when(token == "]", to_variant_object(items)).otherwise(
            _read_variant(token)
        )
        parent_stack = when(
            token.isin("}", "]"), F.slice(stack, 2, MAX_DEPTH)
        ).otherwise(stack)
        return (
            when(token.isin("{", "["), concat(new_level, stack))
            .when(
                token.endswith(":"),
                append_to_top(stack, "keys", json_text.unquote(rtrim(token, lit(":")))),
            )
            .otherwise(
                append_to_top(
                    parent_stack, "items", coalesce(value, parse_json(lit("null")))
                )
            )
        )

    return aggregate(tokens, new_level, consume_token)[0]["items"][0]


def _stringify_beyond_max_depth(text: Column) -> Column:
    """Replace each object or array nested deeper than ``MAX_DEPTH`` in valid JSON with a string of its text."""
    bracket_chunks = regexp_extract_all(
        text, lit(rf'\G(?:[^"\[\]{{}}]++|{STRING_PATTERN})*+[\[\]{{}}]'), 0
    )

    def track_offsets(state: Column, chunk: Column) -> Column:
        is_open = right(chunk, lit(1)).isin("{", "[")
        end = state["end"] + length(chunk)
        depth = state["depth"] + when(is_open, 1).otherwise(-1)
        at_limit = least(depth, state["depth"]) == MAX_DEPTH
        offsets = when(
            at_limit, array_append(state["cuts"], end - is_open.cast("int"))
        ).otherwise(state["cuts"])
        return struct(depth.alias("depth"), end.alias("end"), offsets.alias("cuts"))

    def join_segments(state: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            segment = substring(
                text,
                start + 1,
                coalesce(get(state["cuts"], index + 1), length(text)) - start,
            )
            return when(index % 2 == 0, segment).otherwise(json_text.quote(segment))

        return array_join(transform(state["cuts"], render_segment), "")

    return aggregate(
        bracket_chunks,
        expr("struct(0 as depth, 0 as end, array(0) as cuts)"),
        track_offsets,
        join_segments,
    )


def get_field(value: Column, *keys: str) -> Column:
    """Return the variant at a path of object keys: SQL null if missing, variant null for an explicit JSON null."""
    if all(key and '"' not in key and "?" not in key for key in keys):
        return try_variant_get(
            value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
        )
    for key in keys:
        value = members(value)[key]
    return value


def members(value: Column) -> Column:
    """Convert an object to a map of variants. Return null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def elements(value: Column) -> Column:
    """Convert an array to an array of variants. Return null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def has_value(value: Column) -> Column:
    """Check that ``value`` is neither missing nor a JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_object(value: Column) -> Column:
    return isnotnull(try_variant_get(value, "$", "struct<>"))


def is_string_or_number(value: Column) -> Column:
    return schema_of_variant(value).rlike(f"^STRING|{_NUMERIC_TYPE_PATTERN}")


def cast_strict(value: Column, data_type: DataType) -> Column:
    """Cast ``value`` to ``data_type`` if it has the corresponding JSON type, otherwise return null."""
    if isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, StructType):
        fields = (
            cast_strict(get_field(value, field.name), field.dataType).alias(field.name)
            for field in data_type
        )
        return when(is_object(value), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            elements(value), lambda element: cast_strict(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            members(value), lambda _, item: cast_strict(item, data_type.valueType)
        )
    if isinstance(data_type, TimestampType):
        return RFC3339_PARSER(try_variant_get(value, "$", "string"))
    actual_type = schema_of_variant(value)
    converted = try_variant_get(value, "$", data_type.simpleString())
    if isinstance(data_type, FractionalType):
        return when(
            actual_type.rlike(_NUMERIC_TYPE_PATTERN), casts.finite_or_null(converted)
        )
    if isinstance(data_type, IntegralType):
        return when(actual_type == "BIGINT", converted)
    return when(
        actual_type == ("BOOLEAN" if isinstance(data_type, BooleanType) else "STRING"),
        converted,
    )


def coerce(value: Column, data_type: DataType) -> Column:
    """Like :func:`cast_strict`, but also accept numeric strings, epoch timestamps, and any value as a string."""
    text = try_variant_get(value, "$", "string")
    if isinstance(data_type, StringType):
        return text
    actual_type = schema_of_variant(value)
    if isinstance(data_type, NumericType):
        return when(
            actual_type == "STRING", casts.from_text(text, data_type)
        ).otherwise(cast_strict(value, data_type))
    if isinstance(data_type, TimestampType):
        return when(
            actual_type.rlike(_INTEGER_TYPE_PATTERN), from_epoch_digits(text)
        ).otherwise(RFC3339_PARSER(text))
    return cast_strict(value, data_type)


def parse_objects(text: Column) -> Column:
    """Parse an object or an array of objects into an array of variants. Return null for any other value."""

    def to_object_array(value: Column) -> Column:
        candidates = coalesce(elements(value), array(value))
        return let(candidates, lambda items: when(forall(items, is_object), items))

    return let(parse(text), to_object_array)


def parse_fast_path(text: Column, schema: StructType) -> Column:
    """Parse a single object with ``from_json``, as the fast path for :func:`parse_typed_objects`.

    As in :func:`parse`, the text is wrapped in an array with checksum sentinels to detect trailing content.
    """
    sentinel = concat(lit(f'{{"{SEAL}":'), xxhash64(text).cast("string"), lit("}"))
    wrapped = concat(
        lit('{"sealed":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    read_schema = (
        StructType()
        .add("sealed", ArrayType(_get_read_type(schema).add(SEAL, "long")))
        .add(CORRUPT, "string")
    )
    return when(
        text.startswith("{") & text.endswith("}"),
        from_json(wrapped, read_schema, STRICT_READ_OPTIONS),
    )


def parse_typed_objects(
    text: Column, schema: StructType, fast_result: Column | None = None
) -> Column:
    """Parse ``text`` with :func:`parse_objects` and cast each object to ``schema`` with :func:`cast_strict`.

    Most lines are a single object with the expected types, which ``from_json`` parses three times faster than
    the variant path. If ``fast_result`` (from :func:`parse_fast_path`) is given, it is used wherever it is
    guaranteed to match the strict result.
    """
    strict_result = transform(
        parse_objects(text), lambda value: cast_strict(value, schema)
    )
    if fast_result is None or not _is_primitive(schema):
        return strict_result
    header, record, trailer = (get(fast_result["sealed"], index) for index in range(3))
    is_valid = (
        fast_result[CORRUPT].isNull()
        & (header[SEAL] == xxhash64(text))
        & (trailer[SEAL] == header[SEAL])
    )
    return when(
        is_valid & ~is_true(any_of(_type_mismatch_conditions(record, schema))),
        array(_finish(record, schema)),
    ).otherwise(strict_result)


def _is_primitive(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_primitive(field.dataType) for field in data_type)
    return isinstance(
        data_type, (StringType, LongType, DoubleType, BooleanType, TimestampType)
    )


def _get_read_type(data_type: DataType) -> DataType:
    """Return the type to pass to ``from_json``. Its timestamp parsing is too lenient, so those are read as strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _get_read_type(field.dataType))
                for field in data_type
            ]
        )
    return StringType() if isinstance(data_type, TimestampType) else data_type


def _type_mismatch_conditions(value: Column, data_type: DataType) -> list[Column]:
    """Return conditions that flag string fields whose JSON value may have had another type.

    ``from_json`` reports every type mismatch except in string fields, which accept any value.
    """
    if isinstance(data_type, StructType):
        return [
            check
            for field in data_type
            for check in _type_mismatch_conditions(value[field.name], field.dataType)
        ]
    return (
        [value.rlike(_AMBIGUOUS_STRING_PATTERN)]
        if isinstance(data_type, StringType)
        else []
    )


def _finish(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _finish(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, TimestampType):
        return RFC3339_PARSER(value)
    return casts.finite_or_null(value) if isinstance(data_type, DoubleType) else value


def parse_raw_fields(source: Column) -> Column:
    """Parse a valid JSON object or array of objects into one map of keys to string values per object.

    Strings are unquoted and JSON null becomes null. Other values are returned as minified JSON with key
    order and number formatting preserved, both of which a variant loses (``1.50`` becomes ``1.5``).
    """

    def to_field_map(object_text: Column) -> Column:
        return transform_values(
            json_text.members(object_text),
            lambda _, value: json_text.decode_value(value),
        )

    return transform(json_text.split_objects(source), to_field_map)
