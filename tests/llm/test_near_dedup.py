import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import verification
from millrace.llm.components import connected_components
from millrace.llm.minhash import MinHash
from millrace.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from millrace.llm.queries import near_copies
from tests.llm.support import (
    split_on_ascii_whitespace,
    assert_conflicting_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df


def components(size: int, edges) -> list[set[int]]:
    component_by_node = [{node} for node in range(size)]
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def brute_force_near_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets, inverted_index, edges = [], defaultdict(list), []
    for index, (_, text) in enumerate(rows):
        words = split_on_ascii_whitespace((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
        overlap_counts = Counter(
            other
            for shingle in shingle_sets[index]
            for other in inverted_index[shingle]
        )
        edges += [
            (index, other)
            for other, n in overlap_counts.items()
            if 100 * n >= 80 * (len(shingle_sets[index]) + len(shingle_sets[other]) - n)
        ]
        for shingle in shingle_sets[index]:
            inverted_index[shingle].append(index)
    canonical_ids = [
        min({rows[node][0] for node in component} - {None}, default=None)
        for component in components(len(rows), edges)
    ]
    return [
        (doc_id, len(shingles), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingles, canonical_id in zip(
            rows, shingle_sets, canonical_ids
        )
    ]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(4)
    base_words = random_words(rng, 60)
    long_doc = random_words(rng, 150_000)
    ten_shingle_doc = random_words(rng, 14)
    texts = [
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        " ".join(long_doc),
        " ".join(long_doc[:-9000]),
    ]
    texts += [
        " ".join(long_doc[:75_000]),
        " ".join(ten_shingle_doc),
        " ".join(ten_shingle_doc[:12]),
        " ".join(ten_shingle_doc[3:]),
        "x " * 50,
        "x " * 5,
    ]
    base_text = " ".join(base_words)
    return [
        *enumerate(texts),
        (None, base_text),
        (30, base_text + " end"),
        (30, base_text + " end"),
        (30, "alone"),
        (None, None),
    ]


def test_job_matches_brute_force(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in corpus["documents"]]
    assert_same_rows(near_copies(spark, corpus.folder), brute_force_near_dedup(rows, 4))


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    rows = make_edge_case_rows()
    assert_same_rows(
        mark_near_duplicates(with_conflicting_columns(documents(spark, rows))),
        brute_force_near_dedup(rows, 5),
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = make_edge_case_rows()
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    dropped_indices = (4, 9, 12, 15, 16, 17)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [row for index, row in enumerate(rows) if index not in dropped_indices],
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_groups_spanning_many_tiles_match_brute_force(spark):
    rng = random.Random(10)
    base_words, shared_prefix, word_sequence = (
        random_words(rng, size) for size in (120, 80, 700)
    )

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"e{rng.randrange(3)}" if index in positions else word
            for index, word in enumerate(words)
        ]

    variants = [replace_random_words(base_words, rng.randrange(8)) for _ in range(250)]
    texts = (
        variants
        + [replace_random_words(variant, 1) for variant in variants[:60]]
        + [base_words] * 100
    )
    texts += [
        shared_prefix + random_words(rng, rng.randrange(5, 40)) for _ in range(80)
    ]
    texts += [word_sequence[start : start + 100] for start in range(0, 600, 7)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    assert_same_rows(
        mark_near_duplicates(documents(spark, rows), block_weight=25_000),
        brute_force_near_dedup(rows, 5),
    )


def make_overlapping_texts(size: int) -> list[list[str]]:
    word_sequence = random_words(random.Random(11), 7 * size + 100)
    return [word_sequence[start : start + 100] for start in range(0, 7 * size, 7)]


def make_two_dense_clusters(size: int) -> list[list[str]]:
    """Return a short chain of overlapping texts plus near-duplicates of both ends; the chain keeps them in one cell."""
    chain = make_overlapping_texts(8)
    return chain + [[*chain[-(index % 2)], f"own{index}"] for index in range(size)]


@pytest.mark.parametrize(
    "shape, fewer", [(make_overlapping_texts, 600), (make_two_dense_clusters, 200)]
)
def test_tiled_row_count_scales_roughly_linearly(spark, monkeypatch, shape, fewer):
    """Each text is compared with at most one block per neighbour, so the chain needs more blocks than a text has neighbours."""
    original_link_tiles = verification._link_tiles
    tiled_row_counts = Counter()

    def link_tiles_spy(tiled_df, *args):
        tiled_row_counts[size] += tiled_df.count()
        return original_link_tiles(tiled_df, *args)

    monkeypatch.setattr(verification, "_link_tiles", link_tiles_spy)
    for size in (fewer, 2 * fewer):
        rows = list(enumerate(map(" ".join, shape(size))))
        assert_same_rows(
            mark_near_duplicates(documents(spark, rows), block_weight=11_000),
            brute_force_near_dedup(rows, 5),
        )
    assert tiled_row_counts[2 * fewer] < 2.5 * tiled_row_counts[fewer]


def test_half_key_collision_rate_matches_candidate_probability():
    minhash = MinHash(shingle_words=1)
    rng = random.Random(5)
    word_lists = [random_words(rng, 100, 10**9) for _ in range(600)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:75], words[25:])
    ]
    half_keys = np.array(minhash.sketch(pa.array(texts))[2].to_pylist())
    candidate_rate = ((half_keys[::2] == half_keys[1::2]).sum(axis=1) >= 2).mean()
    assert candidate_rate == pytest.approx(minhash.candidate_probability(0.5), abs=0.06)
    assert minhash.candidate_probability(0.8) > 0.9998


@pytest.mark.parametrize("max_task_edges", [20, 10_000])
def test_connected_components_of_chains_stars_and_random_edges(spark, max_task_edges):
    rng = random.Random(6)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = [
        (node, min(component))
        for node, component in enumerate(components(400, edges))
        if len(component) > 1
    ]
    edges_df = create_df(spark, "a bigint, b bigint", edges).repartition(4)
    assert_same_rows(connected_components(edges_df, max_task_edges), expected)
