"""Unicode-aware string expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    lower,
    ltrim,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_like,
    regexp_replace,
    split,
    substring,
    translate,
    upper,
    when,
)

from millrace.functions import regex
from millrace.functions.columns import let

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Matches column names that are valid in any table.
CLEAN_NAME_PATTERN = r"[A-Za-z]\w*+"
_NON_WHITESPACE = r"\P{IsWhite_Space}"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_extract(text, rf"(?s){_NON_WHITESPACE}(?:.*{_NON_WHITESPACE})?", 0)


def has_text(text: Column | str) -> Column:
    """Check whether ``text`` contains a non-whitespace character. Return null for null input."""
    return regexp_like(text, lit(_NON_WHITESPACE))


def has_only_plain_spaces(text: Column | str, besides: str = "") -> Column:
    """Check whether the ASCII space is the only whitespace in ``text``, ignoring the characters in ``besides``.

    If so, Spark's built-in ``trim`` is equivalent to :func:`trim` and much cheaper.
    """
    return regexp_like(
        text, lit(rf"^(?:[ -~]+|[{_NON_WHITESPACE}{regex.escape(besides)}])*+\z")
    )


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def split_literal(text: Column | str, separator: str) -> Column:
    """Split at every occurrence of ``separator``, keeping empty parts."""
    return split(text, regex.escape(separator))


def ascii_lower(text: Column | str) -> Column:
    return translate(text, _LOWER.upper(), _LOWER)


def ascii_upper(text: Column | str) -> Column:
    return translate(text, _LOWER, _LOWER.upper())


def fold_case(text: Column | str) -> Column:
    """Normalize case for case-insensitive comparison. Lowercasing alone leaves the two Greek sigmas distinct."""
    # If the calls were nested directly, the optimizer would remove the inner conversion.
    return let(lower(text), upper)


def from_utf8(data: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def utf8_prefix(text: Column, max_bytes: int) -> Column:
    """Truncate ``text`` to at most ``max_bytes`` bytes without splitting a character."""
    prefix = substring(text.cast("binary"), 1, max_bytes + 1).cast("string")
    return when(
        octet_length(text) > max_bytes, left(prefix, length(prefix) - 1)
    ).otherwise(text)


def clean_name(name: str) -> str:
    """Sanitize ``name`` for use in any table: ASCII letters, digits and underscores, starting with a letter."""
    cleaned = re.sub("[^A-Za-z0-9]", "_", name.strip(WHITE_SPACE)).lstrip("_")
    return cleaned if cleaned[:1].isalpha() else "K" + cleaned


def clean_key(key: Column) -> Column:
    """Like :func:`clean_name`, but for names stored in a column, such as map keys."""
    cleaned = ltrim(regexp_replace(trim(key), "[^A-Za-z0-9]", "_"), lit("_"))
    return when(key.rlike(rf"^{CLEAN_NAME_PATTERN}\z"), key).otherwise(
        regexp_replace(cleaned, "^(?![A-Za-z])", "K")
    )
