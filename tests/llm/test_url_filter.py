import itertools
import random

import pytest

from millrace import SettingError
from millrace.llm.queries import URL_RULES
from millrace.llm.url_filter import ALLOW, BLOCK, UrlFilterRule, filter_urls
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_rows

CASES = [
    (
        "https://WWW.Example.COM/en/a?x=/b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
    ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com?to=/en/", "example.com", "", None, ALLOW),
    ("http://net/fr/x://y", "net", "/fr/x://y", "net/fr/", BLOCK),
    ("http://É.example.net/es/\n", "É.example.net", "/es/\n", "net/es/", BLOCK),
    (
        "http://a.net/es/" + "x/" * 100_000,
        "a.net",
        "/es/" + "x/" * 100_000,
        "net/es/",
        BLOCK,
    ),
    ("example.com/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_returns_expected_verdicts_without_shuffle(spark):
    result_df = filter_urls(
        create_df(spark, "url string", [case[0] for case in CASES]), URL_RULES
    )
    assert collect_rows(result_df) == CASES
    assert "Exchange" not in get_physical_plan(result_df)


def test_trie_matches_brute_force_rule_search(spark):
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for size in range(4)
        for labels in itertools.product(("a", "b", "ab"), repeat=size)
    ]
    paths = ["", "/", "/a", "/a/", "/ab", "/a/b", "/a/b/", "//", "/b/a"]
    rules = [
        UrlFilterRule(*map(rng.choice, ((ALLOW, BLOCK), hosts, paths)))
        for _ in range(90)
    ]

    def get_expected_row(host, path):
        matches = [
            (
                len(rule.host + rule.path),
                rule.verdict == BLOCK,
                len(rule.host),
                rule.host + rule.path,
                rule.verdict,
            )
            for rule in rules
            if (not rule.host or f".{host}".endswith(f".{rule.host}"))
            and path.startswith(rule.path)
        ]
        return (
            f"x://{host}{path}",
            host,
            path,
            *(max(matches)[3:] if matches else (None, BLOCK)),
        )

    expected = [get_expected_row(host, path) for host in hosts for path in paths]
    assert (
        collect_rows(
            filter_urls(
                create_df(spark, "url string", [row[0] for row in expected]),
                rules,
                default=BLOCK,
            )
        )
        == expected
    )


def test_overwrites_output_columns_and_preserves_other_columns(spark):
    pages_df = create_df(spark, "path string, verdict int", [("http://a.net/es/", 1)])
    result_df = filter_urls(with_conflicting_columns(pages_df), URL_RULES, url="path")
    assert collect_rows(result_df.select("host", "path", "verdict")) == [
        ("a.net", "/es/", BLOCK)
    ]
    assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize(
    "rules",
    [[("deny", "a", "/")], [(BLOCK, "a", "b")], [(BLOCK, None, "/")], URL_RULES],
)
def test_rejects_invalid_or_oversized_rule_sets(spark, rules):
    with pytest.raises(SettingError):
        filter_urls(create_df(spark, "url string", []), rules, max_rule_chars=20)
