"""URL allowlists and blocklists, matched against a broadcast trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, regexp_extract, translate

from millrace.llm.frames import text_or_empty
from millrace.llm.tokens import with_text_fields
from millrace.settings import require, require_one_of

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Sentinel keys for a host's path trie and for the rules ending at a node. They cannot collide with a label or segment.
_PATHS, _ENDINGS = 0, 1


class UrlFilterRule(NamedTuple):
    """Matches ``host`` and its subdomains when the URL path starts with ``path``. An empty host matches any host."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    df: DataFrame,
    rules: Iterable[UrlFilterRule],
    *,
    url: str = "url",
    default: str = ALLOW,
    max_rule_chars: int = 32_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path concatenated) and the ``verdict``.

    The longest matching rule takes precedence. Ties are broken by block over allow, and then by the longer
    host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, includes any port or user info, and
    has A-Z lowercased. A null URL, or one without ``://``, has an empty host and path. Rows are evaluated
    independently, without a shuffle. Each task holds all rules in memory, so a rule list longer than
    ``max_rule_chars`` raises an error.
    """
    require_one_of("default verdict", default, (ALLOW, BLOCK))
    trie = df.sparkSession.sparkContext.broadcast(_build_trie(rules, max_rule_chars))

    def match_batch(addresses: pa.Array) -> list[pa.Array]:
        encoded = pc.dictionary_encode(addresses)
        best_matches = [
            _match_best_rule(trie.value, address) or (None, default)
            for address in encoded.dictionary.to_pylist()
        ]
        return [
            pa.array(values, pa.string()).take(encoded.indices)
            for values in zip(*best_matches)
        ]

    host, path = extract_host_and_path(text_or_empty(url))
    parsed = df.withColumns({"host": host, "path": path})
    return with_text_fields(
        parsed, concat("host", "path"), "rule string, verdict string", match_batch
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return translate(host, _UPPER, _LOWER), path


def _build_trie(rules: Iterable[UrlFilterRule], max_chars: int) -> dict:
    """Build nested dicts keyed by reversed host labels, then full path segments, then the partial last segment."""
    root = {}
    total_chars = 0
    lowercase_table = str.maketrans(_UPPER, _LOWER)
    for verdict, host, path in rules:
        require_one_of("verdict", verdict, (ALLOW, BLOCK))
        require(
            isinstance(host, str) and "/" not in host,
            f"bad host in a URL rule: {host!r}",
        )
        require(
            isinstance(path, str) and path[:1] in ("", "/"),
            f"a rule's path must start with '/': {path!r}",
        )
        total_chars += len(host) + len(path)
        require(
            total_chars <= max_chars,
            f"the URL rules have more than max_rule_chars = {max_chars} characters",
        )
        host = host.translate(lowercase_table)
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".") if host else []),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        ranked_rule = (
            len(host) + len(path),
            verdict == BLOCK,
            len(host),
            host + path,
            verdict,
        )
        node[last_segment] = max(ranked_rule, node.get(last_segment, ranked_rule))
    return root


def _match_best_rule(trie: dict, address: str) -> tuple[str, str] | None:
    """Return the name and verdict of the best rule matching ``address`` (a host followed by a path), if any."""
    host, slash, rest = address.partition("/")
    segments = (slash + rest).split("/")
    matches = (
        rules_by_prefix[segment[:length]]
        for host_node in _walk(trie, reversed(host.split(".")))
        if _PATHS in host_node
        for path_node, segment in zip(_walk(host_node[_PATHS], segments), segments)
        for length, rules_by_prefix in path_node.get(_ENDINGS, {}).items()
        if segment[:length] in rules_by_prefix
    )
    best = max(matches, default=None)
    return best and best[-2:]


def _walk(node: dict, keys: Iterable[str]) -> Iterator[dict]:
    """Yield ``node`` and its descendants along ``keys``, stopping at the first missing key."""
    yield node
    for key in keys:
        if (node := node.get(key)) is None:
            return
        yield node
