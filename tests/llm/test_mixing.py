import random
from collections import Counter, defaultdict

import pytest

from millrace.llm import mixing
from millrace.llm.mixing import round_robin_weights, mix_sources, named_weights
from millrace.llm.queries import source_mix
from tests.llm.support import (
    split_on_ascii_whitespace,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows, collect_values

SCHEMA = "doc_id bigint, text string, source string"


def water_fill(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped_weights
            if allocations[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(2)
    sources = (
        ["hot"] * 3000
        + ["Z"] * 600
        + ["é"] * 250
        + ["😀"] * 40
        + ["\uffff"] * 5
        + [None] * 90
        + [""] * 400
    )
    rows = [
        (doc_id, "w " * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]
    return rows + [
        (None, None, "blank"),
        (None, " \t", "blank"),
        (None, "one\u00a0word", "Z"),
    ]


def test_targets_follow_water_filling_and_are_met_within_half_a_document(spark):
    rows = make_skewed_rows()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_ascii_whitespace(text))
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    targets = water_fill(
        sizes, {name: index % 3 + 1 for index, name in enumerate(source_names)}
    )

    mix = mix_sources(create_df(spark, SCHEMA, rows), round_robin_weights((1, 2, 3)))
    report = mix.report().toArrow().to_pylist()
    sampled_sizes = Counter()
    copy_counts = defaultdict(set)
    for row in report:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        sampled_sizes[row["source"]] += row["taken"]
        copy_counts[row["source"]].add(row["copies"])
    assert len(report) == len(rows)
    assert all(abs(sampled_sizes[name] - targets[name]) <= 20 for name in source_names)
    assert all(
        max(counts) <= min(min(counts) + 1, 3) for counts in copy_counts.values()
    )
    assert Counter(collect_values(mix.documents(), "doc_id")) == Counter(
        r["id"] for r in report for _ in range(r["copies"])
    )
    assert_no_python_udfs(mix.documents())


def test_sample_depends_on_seed_not_partitioning_or_join_strategy(spark, monkeypatch):
    docs_df = create_df(spark, SCHEMA, make_skewed_rows())
    weights = named_weights({"hot": 1, None: 1, "Z": 2}, default=0.5)
    baseline_rows = collect_rows(mix_sources(docs_df, weights).documents())
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        mix_sources(docs_df.repartition(7), weights).documents(), baseline_rows
    )
    assert Counter(
        collect_rows(mix_sources(docs_df, weights, seed=1).documents())
    ) != Counter(baseline_rows)


def test_caps_sources_at_max_epochs_and_excludes_unweighted_sources(spark):
    docs_df = create_df(
        spark, SCHEMA, [(1, "a b", "x"), (1, "a b", "x"), (2, "w " * 200_000, "y")]
    )
    mix = mix_sources(
        with_conflicting_columns(docs_df), named_weights({"x": 1}), max_epochs=2
    )
    assert_same_rows(
        mix.sources(), [("x", 4, 1.0, 8.0, 2.0), ("y", 200_000, 0.0, 0.0, 0.0)]
    )
    assert collect_values(mix.documents(), "doc_id") == [1] * 4
    assert_conflicting_columns_preserved(mix.documents())


def test_job_reports_word_count_for_every_document(spark, odd_corpus):
    expected_sizes = [
        (row["doc_id"], len(split_on_ascii_whitespace(row["text"])))
        for row in odd_corpus["documents"]
    ]
    assert_same_rows(
        source_mix(spark, odd_corpus.folder).select("doc_id", "size"), expected_sizes
    )
