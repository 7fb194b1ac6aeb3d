"""General-purpose parsers that convert batch or streaming text lines into typed columns.

Every parser skips blank lines, replaces the line column with its fields and keeps all other columns.
A :class:`ParsePolicy` controls how malformed lines are handled.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from millrace.functions import casts, json_text, jsons, logfmt, regex
from millrace.functions.columns import (
    Instant,
    all_of,
    timestamp_or_now,
    is_true,
    with_column_evaluated_once,
)
from millrace.functions.text import has_text, has_only_plain_spaces, split_literal, trim
from millrace.functions.times import DEFAULT_TIMESTAMP_PARSER, TimestampParser
from millrace.operators.errors import ERRORS, record_error
from millrace.settings import Schema, as_struct, require, require_one_of

LINE = "line_text"
UNPARSED = "unparsed"
PARTS = "_parts"

_FORMAT_MISMATCH_MESSAGE = "line does not fit the format"
_VARIABLE_PATTERN = re.compile(r"\$(?:\{(\w+)\}|(\w+))")


@dataclass(frozen=True)
class ParsePolicy:
    """Error handling and output options shared by all parsers.

    ``on_error="keep"`` keeps a malformed line as a row with null fields and its text in ``unparsed``;
    ``"drop"`` discards it. ``keep_raw`` adds the text of every line as ``raw_data`` and keeps malformed
    lines in either mode. ``labels`` are constant columns added to successfully parsed lines.
    """

    on_error: str = "keep"
    keep_raw: bool = False
    labels: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_one_of("on_error", self.on_error, ("keep", "drop"))

    def apply(
        self,
        df: DataFrame,
        column: str,
        text: Column,
        is_valid: Column,
        fields: Mapping[str, Column],
        labels_win: bool = False,
        reason: Column | str = _FORMAT_MISMATCH_MESSAGE,
    ) -> DataFrame:
        """Replace ``column`` with ``fields``, which must be null wherever ``is_valid`` is false."""
        is_invalid, new_columns = ~is_valid, dict(fields)
        for name, value in self.labels.items():
            label = when(is_valid, lit(value))
            new_columns[name] = (
                label
                if labels_win or name not in new_columns
                else coalesce(new_columns[name], label)
            )
        if self.on_error == "keep":
            new_columns[UNPARSED] = when(is_invalid, text)
        if self.keep_raw:
            new_columns["raw_data"] = text
        elif self.on_error == "drop":
            df = df.filter(is_valid)
        parsed_df = record_error(df, "parse", is_invalid, reason, text).withColumns(
            new_columns
        )
        return parsed_df.drop(*({PARTS, column} - new_columns.keys()))


KEEP_ON_ERROR = ParsePolicy()
DROP = ParsePolicy(on_error="drop")


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into parsed rows (without the ``unparsed`` column) and rejected rows."""
    return df.filter(isnull(UNPARSED)).drop(UNPARSED), df.filter(isnotnull(UNPARSED))


def match_groups(
    df: DataFrame,
    text: Column,
    pattern: regex.Pattern,
    only: Collection[str] | None = None,
    trimmed: bool = False,
) -> tuple[DataFrame, Column, dict[str, Column]]:
    """Match ``pattern`` once per row and return the DataFrame, a match flag and the named groups (null if unmatched).

    With ``trimmed``, both the text and the groups are trimmed.
    """
    names = [name for name in pattern.groups if only is None or name in only]
    extract_groups = partial(
        regex.extract_groups,
        pattern=pattern.text,
        groups=[pattern.groups[name][0] for name in names],
    )
    parts = col(PARTS)
    groups = {name: get(parts, index) for index, name in enumerate(names, 1)}
    if trimmed:
        parts_expr = when(
            has_only_plain_spaces(text), extract_groups(F.trim(text))
        ).otherwise(transform(extract_groups(trim(text)), trim))
        groups = {name: F.trim(group) for name, group in groups.items()}
    else:
        parts_expr = extract_groups(text)
    return with_column_evaluated_once(df, PARTS, parts_expr), size(parts) > 1, groups


def parse_raw(
    df: DataFrame,
    *,
    timestamp: bool = True,
    now: Instant | None = None,
    column: str = LINE,
    policy: ParsePolicy = DROP,
) -> DataFrame:
    """Return each line unchanged as ``raw``, optionally with the ingestion time as ``timestamp``."""
    fields = {"raw": col(column)} | (
        {"timestamp": timestamp_or_now(now)} if timestamp else {}
    )
    return policy.apply(
        df.filter(has_text(column)), column, col(column), lit(True), fields
    )


def parse_delimited(
    df: DataFrame,
    schema: Schema,
    *,
    sep: str = "\t",
    allow_mismatch: bool = False,
    ignore_invalid: bool = False,
    extra_name: str | None = None,
    times: TimestampParser = DEFAULT_TIMESTAMP_PARSER,
    now: Instant | None = None,
    column: str = LINE,
    policy: ParsePolicy = KEEP_ON_ERROR,
) -> DataFrame:
    """Split each line on ``sep``, then trim the values and cast them to ``schema``. Quoting is not supported.

    Empty numbers default to 0 and empty timestamps to ``now``. A line with the wrong field count is rejected
    unless ``allow_mismatch`` is set, in which case missing fields are null and extra ones go into the array
    ``extra_name``. A line with an invalid value is rejected unless ``ignore_invalid`` is set, which nulls the value.
    """
    struct_type = as_struct(schema)
    require(sep and struct_type.names, "a separator and at least one field are needed")
    require(len(set(struct_type.names)) == len(struct_type), "field names must differ")
    parts = col(PARTS)
    checks = [] if allow_mismatch else [size(parts) == len(struct_type)]
    values = {}
    for index, struct_field in enumerate(struct_type):
        name, data_type = struct_field.name, struct_field.dataType
        values[name] = raw_value = F.trim(get(parts, index))
        if not isinstance(data_type, StringType):
            typed_value = casts.from_text(raw_value, data_type, times)
            is_empty = raw_value == ""
            values[name] = when(
                is_empty, _empty_cell_default(data_type, now)
            ).otherwise(typed_value)
            if not ignore_invalid:
                checks.append(typed_value.isNotNull() | raw_value.isNull() | is_empty)
    if extra_name:
        values[extra_name] = transform(
            F.slice(parts, len(struct_type) + 1, size(parts)), trim
        )
    tokens = split_literal(column, sep)
    only_plain_spaces = has_only_plain_spaces(
        column, besides=sep if len(sep) == 1 else ""
    )
    split_df = with_column_evaluated_once(
        df.filter(has_text(column)),
        PARTS,
        when(only_plain_spaces, tokens).otherwise(transform(tokens, trim)),
    )
    is_valid = col("_fits")
    fields = {name: when(is_valid, value) for name, value in values.items()}
    return policy.apply(
        with_column_evaluated_once(split_df, "_fits", all_of(checks)),
        column,
        col(column),
        is_valid,
        fields,
    ).drop("_fits")


def _empty_cell_default(data_type: DataType, now: Instant | None) -> Column:
    if isinstance(data_type, TimestampType):
        return timestamp_or_now(now)
    return lit(0 if isinstance(data_type, NumericType) else None).cast(data_type)


def parse_regex(
    df: DataFrame,
    pattern: str,
    schema: Schema | None = None,
    *,
    only: Collection[str] | None = None,
    times: TimestampParser = DEFAULT_TIMESTAMP_PARSER,
    column: str = LINE,
    policy: ParsePolicy = KEEP_ON_ERROR,
) -> DataFrame:
    """Search each trimmed line for ``pattern`` and extract its named groups as columns.

    Groups are trimmed strings unless ``schema`` specifies a type. A numeric ``-`` parses as 0, and an
    invalid value nulls only its own field. ``only`` restricts extraction to the given fields.
    """
    validated_pattern = regex.validate_pattern(pattern)
    field_types = {
        struct_field.name: struct_field.dataType for struct_field in as_struct(schema)
    }
    require(validated_pattern.groups, "the pattern names no field")
    require(
        all(len(numbers) == 1 for numbers in validated_pattern.groups.values()),
        "field names must differ",
    )
    unknown_fields = {*field_types, *(only or ())} - validated_pattern.groups.keys()
    require(not unknown_fields, f"the format has no fields {sorted(unknown_fields)}")

    matched_df, is_match, groups = match_groups(
        df.filter(has_text(column)), col(column), validated_pattern, only, trimmed=True
    )
    fields = {}
    for name, value in groups.items():
        data_type = field_types.get(name, StringType())
        if isinstance(data_type, NumericType):
            value = when(value == "-", "0").otherwise(value)
        fields[name] = casts.from_text(value, data_type, times)
    return policy.apply(
        matched_df, column, trim(column), is_match, fields, labels_win=True
    )


def build_access_log_pattern(log_format: str) -> str:
    """Build a regex from a web server log format. Each ``$variable`` matches up to the next literal character."""
    variables = list(_VARIABLE_PATTERN.finditer(log_format))
    require(variables, f"the log format {log_format!r} has no variables")
    fragments = ["^", regex.escape(log_format[: variables[0].start()])]
    for variable, next_variable in zip(variables, [*variables[1:], None]):
        literal = log_format[
            variable.end() : next_variable.start() if next_variable else None
        ]
        require(
            literal or not next_variable,
            f"nothing separates {variable[0]} from the next variable",
        )
        fragments += [
            f"(?P<{variable[1] or variable[2]}>[^{regex.escape(literal[:1] or ' ')}]*)",
            regex.escape(literal),
        ]
    return "".join([*fragments, "$"])


def find_log_format(server_config: str, name: str) -> str:
    """Extract the format string of the ``log_format`` directive called ``name`` from nginx configuration text."""
    quoted_pattern = r"""'([^']*)'|"((?:[^"\\]|\\.)*)\""""
    directive_pattern = rf"^[^#\n]*\blog_format\s+{re.escape(name)}\s+(?:escape=\w+\s+)?((?:(?:{quoted_pattern})\s*)+);"
    match = re.search(directive_pattern, server_config, re.MULTILINE)
    require(match, f"the configuration has no log_format {name!r}")
    return "".join(
        single_quoted or double_quoted.replace('\\"', '"')
        for single_quoted, double_quoted in re.findall(quoted_pattern, match[1])
    )


def parse_access_log(
    df: DataFrame,
    log_format: str,
    schema: Schema | None = None,
    *,
    format_name: str | None = None,
    **options,
) -> DataFrame:
    """Parse lines that fully match a format such as ``$remote_addr [$time_local] "$request"``.

    If ``format_name`` is set, ``log_format`` is a full server configuration in which that format is looked
    up. Accepts the same options as :func:`parse_regex`.
    """
    log_format = find_log_format(log_format, format_name) if format_name else log_format
    return parse_regex(df, build_access_log_pattern(log_format), schema, **options)


def parse_json_lines(
    df: DataFrame,
    schema: Schema | None = None,
    *,
    as_written: Sequence[str] = (),
    column: str = LINE,
    policy: ParsePolicy = KEEP_ON_ERROR,
) -> DataFrame:
    """Parse JSON lines into one row per object, exploding arrays that contain only objects.

    Adds ``event_no``, the zero-based index within the line, and the fields of ``schema``, which are null
    on a JSON type mismatch. Without a schema, the whole object is stored in the variant column ``event``,
    and keys in ``as_written`` are also extracted as raw strings, whatever their type. An empty array
    produces no rows, unless errors are tracked; then one row with a null ``event_no`` is kept for counting.
    """
    require(not (schema and as_written), "as_written serves events that stay whole")
    struct_type = as_struct(schema)
    text = col(column)
    parts = col(PARTS)
    event = col("event")
    lines_df = df.filter(has_text(text))
    if schema:
        lines_df = lines_df.withColumn(PARTS, jsons.parse_fast_path(text, struct_type))
    lines_df = with_column_evaluated_once(
        lines_df,
        PARTS,
        (
            jsons.parse_typed_objects(text, struct_type, parts)
            if schema
            else jsons.parse_objects(text)
        ),
    )
    is_empty = is_true(size(parts) == 0)
    lines_df = (
        record_error(lines_df, "parse", is_empty, "empty array", text)
        if ERRORS in df.columns
        else lines_df.filter(~is_empty)
    )

    is_valid = isnull("_failed")
    fields = {"event_no": when(is_valid, col("event_no")).otherwise(0)} | {
        name: event[name] for name in struct_type.names
    }
    if as_written:
        lines_df = lines_df.withColumn(
            "_texts",
            when(
                _has_non_string_values(parts, as_written), jsons.parse_raw_fields(text)
            ),
        )
        raw_fields = get("_texts", "event_no")
        fields |= {
            key: coalesce(raw_fields[key], jsons.get_field(event, key).cast("string"))
            for key in as_written
        }
    events_df = lines_df.withColumn("_failed", when(parts.isNull(), text))
    events_df = events_df.select(
        "*", posexplode_outer(parts).alias("event_no", "event")
    )
    reason = when(
        jsons.is_too_large(col("_failed")), jsons.TOO_LARGE_MESSAGE
    ).otherwise(_FORMAT_MISMATCH_MESSAGE)
    parsed_df = policy.apply(
        events_df,
        column,
        text if policy.keep_raw else col("_failed"),
        is_valid,
        fields,
        reason=reason,
    )
    return parsed_df.drop(
        "_failed", "_texts", *({"event"} - fields.keys() if schema else ())
    )


def split_json_events(
    df: DataFrame, *, column: str = LINE, policy: ParsePolicy = KEEP_ON_ERROR
) -> DataFrame:
    """Split lines like :func:`parse_json_lines`, but keep each object as minified source text.

    Adds ``event_no`` and ``event_text``, with no limit on length or nesting depth. A line with no events
    (invalid JSON, an empty array or any other value) is rejected with an error stating the reason.
    """
    text, parts = col(column), col(PARTS)
    lines_df = with_column_evaluated_once(
        df.filter(has_text(text)), "_valid", json_text.is_valid(text)
    )
    lines_df = with_column_evaluated_once(
        lines_df, PARTS, when(col("_valid"), json_text.split_objects(text))
    )
    reject_reason = when(~col("_valid"), "invalid JSON").when(
        parts.isNull(), "neither an object nor an array of them"
    )
    lines_df = lines_df.withColumn(
        "_reason", reject_reason.when(size(parts) == 0, "empty array")
    )
    # Null out unneeded source text before exploding, so a long array is not copied for every event.
    lines_df = lines_df.withColumn(
        column, when(isnotnull("_reason") | policy.keep_raw, text)
    )
    events_df = lines_df.select(
        "*", posexplode_outer(parts).alias("event_no", "event_text")
    )
    parsed_df = policy.apply(
        events_df, column, text, isnull("_reason"), {}, reason=col("_reason")
    )
    return parsed_df.drop("_valid", "_reason")


def _has_non_string_values(events: Column, keys: Sequence[str]) -> Column:
    """Check for non-string values, which need the slower raw parse. Variants already preserve strings."""

    def has_non_string_value(event: Column) -> Column:
        types = array(*(schema_of_variant(jsons.get_field(event, key)) for key in keys))
        return exists(types, lambda type_name: ~type_name.isin("STRING", "VOID"))

    return exists(events, has_non_string_value)


def parse_logfmt(
    df: DataFrame,
    schema: Schema | None = None,
    *,
    splitter: str = "=",
    times: TimestampParser = DEFAULT_TIMESTAMP_PARSER,
    column: str = LINE,
    policy: ParsePolicy = KEEP_ON_ERROR,
) -> DataFrame:
    """Parse ``key=value`` pairs into the fields of ``schema``, or into the map ``pairs`` if no schema is given.

    Multiline text produces one row per line. A line with a malformed item or no pairs is rejected.
    """
    text, pairs = col(column), col(PARTS)
    split_lines = when(text.contains("\n"), split(text, r"\r?\n")).otherwise(
        array(text)
    )
    lines_df = df.withColumn(column, explode(split_lines)).filter(has_text(text))
    fields = {
        struct_field.name: casts.from_text(
            pairs[struct_field.name], struct_field.dataType, times
        )
        for struct_field in as_struct(schema)
    }
    parsed_df = with_column_evaluated_once(
        lines_df, PARTS, logfmt.pairs(text, splitter)
    )
    return policy.apply(
        parsed_df, column, text, pairs.isNotNull(), fields or {"pairs": pairs}
    )
