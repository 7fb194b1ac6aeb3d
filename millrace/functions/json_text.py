"""Token-level operations on raw JSON text, such as splitting values and renaming keys, that run in the JVM.

Values are decoded only when necessary, so number formatting, escapes, member order and duplicate keys are
preserved, and there is no size or depth limit. All functions except :func:`is_valid` and :func:`split_frames`
expect valid JSON.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    arrays_overlap,
    btrim,
    concat,
    forall,
    format_string,
    from_json,
    get,
    left,
    length,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millrace.functions.columns import let, scan_array
from millrace.functions.text import trim

# By default, Spark writes timestamps with millisecond precision and limits string length, number length and nesting.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
SEAL, CORRUPT = "_seal_of_text", "_corrupt_record"
STRICT_READ_OPTIONS = JSON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}
# Spark's parsers reject keys of roughly this many bytes, and the limit is not configurable.
LONG_KEY_BYTES = 40_000

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# This character never appears unescaped in valid JSON.
_SPLIT_MARKER = "\x01"


def _container_pattern(string_pattern: str, max_depth: int) -> str:
    """Build a regex for an object or array of up to ``max_depth`` levels.

    Matching these as single tokens leaves fewer brackets to count.
    """
    nested_pattern = (
        f"|{_container_pattern(string_pattern, max_depth - 1)}" if max_depth > 1 else ""
    )
    return rf'[\[{{](?:[^"\[\]{{}}]++|{string_pattern}{nested_pattern})*+[\]}}]'


def is_valid(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, of any size and depth.

    Only a single value parses as both an object member's value and an array element.
    """
    blanked = regexp_replace(text, rf'\G([^"]*+){_VALID_STRING_PATTERN}', '$1""')
    checksum = xxhash64(text)
    payload = when(octet_length(text) > LONG_KEY_BYTES, blanked).otherwise(text)
    wrapped = format_string(
        f'{{"member":%1$s,"element":[%1$s],"{SEAL}":%2$d}}', payload, checksum
    )
    parsed = from_json(wrapped, f"{SEAL} long, {CORRUPT} string", STRICT_READ_OPTIONS)
    return text.isNotNull() & let(
        parsed,
        lambda record: record[CORRUPT].isNull() & record[SEAL].eqNullSafe(checksum),
    )


def minify(text: Column) -> Column:
    """Remove whitespace outside string literals."""
    return regexp_replace(text, rf'\G((?:[^"\s]++|{STRING_PATTERN})*+)\s++', "$1")


def unquote(literal: Column) -> Column:
    """Decode a double-quoted string literal with JSON escapes."""
    wrapped = concat(lit("["), literal, lit("]"))
    unescaped = get(
        from_json(
            wrapped,
            "array<string>",
            JSON_OPTIONS | {"allowUnquotedControlChars": "true"},
        ),
        0,
    )
    return when(literal.contains("\\"), unescaped).otherwise(btrim(literal, lit('"')))


def quote(content: Column) -> Column:
    """Encode ``content`` as a JSON string literal with minimal escaping."""
    return btrim(to_json(array(content)), lit("[]"))


def parts(container: Column) -> Column:
    """Split a minified array into its elements, or a minified object into its ``"key":value`` members."""
    body = substr(container, lit(2), length(container) - 2)

    def split_top_level(tokens: Column) -> Column:
        def mark_boundary(token: Column, depth: Column) -> Column:
            return when((token == ",") & (depth == 0), _SPLIT_MARKER).otherwise(token)

        return array_remove(
            split(
                array_join(
                    zip_with(tokens, _nesting_depths(tokens), mark_boundary), ""
                ),
                _SPLIT_MARKER,
            ),
            "",
        )

    return let(
        _tokenize(
            body,
            rf'(?:[^"\[\]{{}},]++|{STRING_PATTERN}|{_container_pattern(STRING_PATTERN, 3)})++',
        ),
        split_top_level,
    )


def split_objects(text: Column) -> Column:
    """Split an object or an array of objects into an array of minified objects. Return null for any other value."""

    def to_object_array(value: Column) -> Column:
        items = when(value.startswith("["), parts(value)).otherwise(array(value))
        return let(
            items,
            lambda elements: when(
                forall(elements, lambda item: item.startswith("{")), elements
            ),
        )

    return let(minify(text), to_object_array)


def members(value: Column) -> Column:
    """Convert a minified object to a map of decoded keys to raw JSON values. Duplicate keys keep the last value."""

    def to_entry(member: Column) -> Column:
        key = regexp_extract(member, STRING_PATTERN, 0)
        return let(
            key,
            lambda literal: struct(
                unquote(literal), substr(member, length(literal) + 2)
            ),
        )

    return map_from_entries(transform(parts(value), to_entry))


def decode_value(value: Column) -> Column:
    """Decode a minified value: unquote strings, map JSON null to null, and keep the rest as minimally escaped JSON."""
    tokens = _tokenize(value, rf'{STRING_PATTERN}|[^"]++')
    normalized = transform(
        tokens,
        lambda token: when(token.contains("\\"), quote(unquote(token))).otherwise(
            token
        ),
    )
    decoded = when(value.startswith('"'), unquote(value)).when(
        value.contains("\\"), array_join(normalized, "")
    )
    return decoded.when(value != "null", value)


def rename_keys(
    value: Column, rename: Callable[[Column], Column], skip_pattern: str = "(?!)"
) -> Column:
    """Apply ``rename`` to each decoded key of a minified object, at any depth except inside arrays.

    Keys whose raw text matches ``skip_pattern`` are assumed not to change and are skipped.
    """
    flat_array = rf'\[(?:[^"\[\]]++|{STRING_PATTERN})*+\]'
    token_pattern = rf'(?:[^"\[\]]++|{STRING_PATTERN}(?!:)|"(?:{skip_pattern})":|{flat_array})++|{STRING_PATTERN}:'

    def rename_token(token: Column, array_depth: Column) -> Column:
        new_key = concat(
            quote(let(unquote(left(token, length(token) - 1)), rename)), lit(":")
        )
        return when(
            (array_depth == 0) & token.rlike(rf"^{STRING_PATTERN}:\z"), new_key
        ).otherwise(token)

    def rebuild_object(tokens: Column) -> Column:
        return array_join(
            zip_with(tokens, _nesting_depths(tokens, "[", "]"), rename_token), ""
        )

    return let(_tokenize(value, token_pattern), rebuild_object)


def key_paths(value: Column) -> Column:
    """Return the path from the root to each key of a minified object, in order, excluding keys inside arrays."""
    flat_array = rf'\[(?:[^"\[\]]++|{STRING_PATTERN})*+\]'
    skip_pattern = rf'(?:[^"\[\]{{}}]++|{STRING_PATTERN}(?!:)|{flat_array})*+'
    all_tokens = regexp_extract_all(
        value, lit(rf"\G{skip_pattern}({STRING_PATTERN}|.)"), 1
    )

    def drop_array_tokens(tokens: Column) -> Column:
        masked = zip_with(
            tokens,
            _nesting_depths(tokens, "[", "]"),
            lambda token, depth: when(depth == 0, token),
        )
        return F.filter(masked, lambda token: token != "]")

    def update_path(path: Column, token: Column) -> Column:
        parent_path = F.slice(path, 1, size(path) - 1)
        child_path = when(token == "{", array_append(path, lit("")))
        return child_path.when(token == "}", parent_path).otherwise(
            array_append(parent_path, unquote(token))
        )

    def collect_key_paths(tokens: Column) -> Column:
        paths = scan_array(tokens, array().cast("array<string>"), update_path)
        return array_compact(
            zip_with(
                tokens, paths, lambda token, path: when(token.startswith('"'), path)
            )
        )

    return let(let(all_tokens, drop_array_tokens), collect_key_paths)


def split_frames(text: Column) -> Column:
    """Split concatenated JSON objects or arrays into structs of the verbatim ``frame_text`` and a ``valid`` flag.

    Any remaining text that does not start with a valid frame is returned as one final, invalid frame.
    """
    string_pattern = f"{STRING_PATTERN}?"

    def split_top_level(tokens: Column) -> Column:
        def mark_boundary(token: Column, depth: Column) -> Column:
            ends_value = (depth == 0) & (token.endswith("}") | token.endswith("]"))
            return when(ends_value, concat(token, lit(_SPLIT_MARKER))).otherwise(token)

        return split(
            array_join(zip_with(tokens, _nesting_depths(tokens), mark_boundary), ""),
            _SPLIT_MARKER,
        )

    def validate_spans(spans: Column) -> Column:
        is_frame = transform(
            transform(spans, trim), lambda span: span.rlike(r"^[\[{]") & is_valid(span)
        )
        valid_prefix = F.slice(
            spans,
            1,
            array_position(array_append(is_frame, False), False).cast("int") - 1,
        )
        return let(
            valid_prefix,
            lambda prefix: concat(
                transform(prefix, lambda span: to_frame(span, True)),
                get_remainder(prefix),
            ),
        )

    def get_remainder(valid_spans: Column) -> Column:
        remainder = array(
            to_frame(substr(text, length(array_join(valid_spans, "")) + 1), False)
        )
        return F.filter(remainder, lambda frame: frame["frame_text"] != "")

    def to_frame(span: Column, valid: bool) -> Column:
        return struct(trim(span).alias("frame_text"), lit(valid).alias("valid"))

    return let(
        let(
            _tokenize(
                text,
                rf'{_container_pattern(string_pattern, 3)}|(?:[^"\[\]{{}}]++|{string_pattern})++',
            ),
            split_top_level,
        ),
        validate_spans,
    )


def _tokenize(text: Column, pattern: str) -> Column:
    """Split ``text`` into matches of ``pattern``, with each unmatched character as its own token."""
    return regexp_extract_all(text, lit(f"(?s){pattern}|."), 0)


def _nesting_depths(tokens: Column, opening: str = "[{", closing: str = "]}") -> Column:
    """Return the nesting depth after each token, counting only tokens that are a single bracket."""

    def update_depth(depth: Column, token: Column) -> Column:
        return (
            depth + token.isin(*opening).cast("int") - token.isin(*closing).cast("int")
        )

    depths = when(
        arrays_overlap(tokens, lit(list(opening))),
        scan_array(tokens, lit(0), update_depth),
    )
    return depths.otherwise(array_repeat(lit(0), size(tokens)))
