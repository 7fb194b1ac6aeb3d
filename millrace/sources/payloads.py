"""Text decoding and framing for binary payloads: stored objects, request bodies and socket data."""

from __future__ import annotations

import codecs
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    decode,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
)

from millrace.functions import json_text
from millrace.functions.columns import first_match, apply_udf_if_not_null
from millrace.functions.text import ascii_upper, from_utf8, has_text
from millrace.settings import require_one_of

LEGACY_CHARSETS = ("GBK", "GB18030", "ISO-8859-1")


def decode_charset(
    data: Column,
    charset: Column | str,
    allowed_charsets: Collection[str] = LEGACY_CHARSETS,
) -> Column:
    """Decode bytes to text, replacing invalid sequences with U+FFFD.

    ``charset`` is a charset name, or a column of names matched case-insensitively against ``allowed_charsets``.
    Unrecognised names fall back to UTF-8. Decoding runs in the JVM, which may drop the bytes following an invalid
    byte, including line feeds, so only malformed values are decoded again in Python.
    """
    if isinstance(charset, str):
        if not _is_legacy_codec(charset):
            return from_utf8(data)
        charset, allowed_charsets = lit(charset), [charset]
    charset_upper = ascii_upper(charset)
    jvm_charset = SparkSession.active()._jvm.java.nio.charset.Charset
    decoded = first_match(
        (charset_upper == name.upper(), decode(data, name))
        for name in allowed_charsets
        if jvm_charset.isSupported(name)
    )
    needs_fallback = charset_upper.isin(
        *(name.upper() for name in allowed_charsets)
    ) & coalesce(decoded.contains("\ufffd"), lit(True))
    return coalesce(
        apply_udf_if_not_null(_decode, "string", when(needs_fallback, data), charset),
        decoded,
        from_utf8(data),
    )


def _is_legacy_codec(name: str) -> bool:
    try:
        return codecs.lookup(name).name != "utf-8"
    except LookupError:
        return False


def _decode(data: bytes, charset: str) -> str:
    return data.decode(charset, "replace")


def split_into_frames(
    df: DataFrame, text: Column, rule: str, *, keep_blank: bool = False
) -> DataFrame:
    """Explode each payload's ``text`` into rows of ``frame_no`` (1-based), ``frame_text`` and ``valid``.

    The ``"packet"`` rule emits the whole payload, and ``"line"`` emits each non-blank line (each non-empty
    line with ``keep_blank``). ``"json"`` emits each top-level object or array verbatim. Any unparseable
    trailing text becomes a final frame marked as invalid.
    """
    require_one_of("framing rule", rule, ("packet", "line", "json"))
    if rule == "json":
        frames = json_text.split_frames(text)
    else:
        segments = split(text, r"\r?\n") if rule == "line" else array(text)
        frame_texts = F.filter(
            segments, lambda x: x != "" if keep_blank else has_text(x)
        )
        frames = transform(
            frame_texts,
            lambda x: struct(x.alias("frame_text"), lit(True).alias("valid")),
        )
    exploded_df = df.select("*", posexplode(frames).alias("_index", "_frame"))
    return exploded_df.selectExpr("*", "_index + 1 as frame_no", "_frame.*").drop(
        "_index", "_frame"
    )
