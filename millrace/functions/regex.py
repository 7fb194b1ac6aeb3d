"""Regular expressions with named groups, and extraction of multiple groups from a single match."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    md5,
    regexp_replace,
    replace,
    split,
    when,
)

from millrace.settings import SettingError

_SYNTAX_PATTERN = re.compile(
    r"""\\Q.*?\\E | \\.
      | (?P<set> \[\^?\]? (?: \\. | \[:\w+:\] | [^\]\\] )* \] )
      | \(\?P?< (?P<name> [^>=!][^>]* ) >
      | (?P<plain> \( (?!\?) )
      | (?P<end> \$ )""",
    re.VERBOSE | re.DOTALL,
)
_MULTILINE_FLAG = re.compile(r"\(\?[a-zA-Z]*m")
_POSIX_CLASS = re.compile(r"\[:(\w+):\]")
_SPECIAL_POSIX_CLASSES = {"word": r"\w", "xdigit": r"\p{XDigit}", "ascii": r"\p{ASCII}"}
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class Pattern:
    """A Spark-compatible regex and the mapping from its group names to group numbers."""

    text: str
    groups: dict[str, list[int]]


def escape(literal: str) -> str:
    return re.sub(r"[\\.^$|?*+()\[\]{}&-]", r"\\\g<0>", literal)


def to_java_pattern(expression: str) -> Pattern:
    """Translate an RE2 or Python regex into an equivalent Java regex.

    Named groups become numbered groups, since Java rejects ``(?P<name>``, underscores and duplicate
    names. Line feed is the only line terminator, ``$`` matches only at the end of input unless multiline
    mode is on, and POSIX classes such as ``[:alpha:]`` are supported.
    """
    groups: dict[str, list[int]] = {}
    group_count = 0
    end_anchor = "$" if _MULTILINE_FLAG.search(expression) else r"\z"

    def rewrite_token(token: re.Match) -> str:
        nonlocal group_count
        if token["name"] or token["plain"]:
            group_count += 1
            if token["name"]:
                groups.setdefault(token["name"], []).append(group_count)
            return "("
        if token["set"]:
            return "[" + _POSIX_CLASS.sub(_to_java_class, token["set"][1:])
        return end_anchor if token["end"] else token[0]

    return Pattern("(?d)" + _SYNTAX_PATTERN.sub(rewrite_token, expression), groups)


def validate_pattern(expression: str) -> Pattern:
    """Translate a user's regex with :func:`to_java_pattern`, failing fast on the driver rather than in a task."""
    pattern = to_java_pattern(expression)
    try:
        getattr(SparkSession.active()._jvm, "java.util.regex.Pattern").compile(
            pattern.text
        )
    except IllegalArgumentException as error:
        raise SettingError(f"bad pattern {expression!r}: {error}") from None
    return pattern


def extract_groups(text: Column, pattern: str, groups: Sequence[int]) -> Column:
    """Return an array with the requested groups of the first match, starting at index 1.

    Without a match those indexes do not exist, so ``get`` returns null. The groups are joined by a
    single ``regexp_replace`` and then split, whereas ``regexp_extract`` would match once per group.
    If the text contains the default separator, its MD5 hash is added to the separator to avoid collisions.
    """
    separator, template = capture_template(text, groups)
    return split(regexp_replace(text, pattern, template), separator)


def capture_template(text: Column, groups: Sequence[int]) -> tuple[Column, Column]:
    """Return a separator not found in ``text`` and a replacement template that surrounds each group with it."""
    default_sep = lit(_SEPARATOR)
    separator = when(
        contains(text, default_sep), concat(default_sep, md5(text))
    ).otherwise(default_sep)
    template = _SEPARATOR.join(["", *(f"${group}" for group in groups), ""])
    return separator, replace(lit(template), default_sep, separator)


def _to_java_class(match: re.Match) -> str:
    return _SPECIAL_POSIX_CLASSES.get(match[1], rf"\p{{{match[1].title()}}}")
