import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from millrace.llm.frames import materialize
from millrace.llm.sharding import SHARD_COLUMNS
from millrace.sources.tables import read_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    split_on_ascii_whitespace,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.support import create_df, collect_rows, collect_values

LONG_WORDS = random_words(random.Random(5), 60_000)
LONG_TEXT = " ".join(LONG_WORDS)


def get_retained_ids(spark, stage, rows: list[tuple], folder: str) -> list[int]:
    return sorted(
        collect_values(stage(spark, documents(spark, rows), folder), "doc_id")
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = source_df = with_conflicting_columns(
        read_table(spark, corpus.folder, "documents")
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        docs = materialize(stage(spark, docs, corpus.folder), name).table
        outputs[name] = collect_rows(docs.select("doc_id", "text"))
    assert docs.columns == [*source_df.columns, *SHARD_COLUMNS]

    retained = dict(outputs["toxicity"])
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained) for row in corpus["labels"]
    )
    assert (
        outcomes[1, False] > 9 * outcomes[1, True]
        and outcomes[0, True] > 99 * outcomes[0, False]
    )

    expected_ids = [
        doc_id
        for doc_id, _, _, is_kept in brute_force_near_dedup(outputs["toxicity"], 5)
        if is_kept
    ]
    assert sorted(dict(outputs["near_dedup"])) == sorted(expected_ids) and len(
        expected_ids
    ) < len(retained)

    contaminated = {
        row
        for row in outputs["near_dedup"]
        if any(item["text"] in row[1] for item in corpus["benchmark"])
    }
    assert (
        contaminated
        and set(outputs["decontamination"]) == set(outputs["near_dedup"]) - contaminated
    )

    word_counts = {
        name: sum(len(split_on_ascii_whitespace(text)) for _, text in rows)
        for name, rows in outputs.items()
    }
    assert (
        set(outputs["mixing"]) < set(outputs["decontamination"])
        and 1 < max(Counter(outputs["mixing"]).values()) <= 3
    )
    assert word_counts["mixing"] == pytest.approx(
        word_counts["decontamination"], rel=0.02
    )
    assert Counter(outputs["sharding"]) == Counter(outputs["mixing"])


@pytest.mark.parametrize("kind", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, kind):
    tables = request.getfixturevalue(kind)
    result = collect_rows(
        corpus_pipeline.run(spark, tables.folder).drop(*SHARD_COLUMNS)
    )
    assert set(result) <= {tuple(row.values()) for row in tables["documents"]}
    assert len(result) >= len(tables["documents"]) // 2


def test_toxicity_filter_scans_full_text_and_treats_duplicates_consistently(
    spark, corpus
):
    toxic_ids = {row["doc_id"] for row in corpus["labels"] if row["toxic"]}
    toxic_text = " ".join(
        row["text"] for row in corpus["documents"] if row["doc_id"] in toxic_ids
    )
    clean_text = "the river runs past the garden " * 100_000
    rows = [
        (1, clean_text),
        (2, clean_text + toxic_text),
        (3, toxic_text),
        (3, toxic_text),
        (4, "the garden"),
        (4, "the garden"),
    ]
    assert get_retained_ids(
        spark, corpus_pipeline.remove_toxic, rows, corpus.folder
    ) == [1, 4, 4]


def test_near_dedup_compares_full_text_with_inclusive_threshold(spark, corpus):
    other_ending = " ".join(LONG_WORDS[:40_000] + LONG_WORDS[:39_999:-1])
    long_rows = [(2, LONG_TEXT), (1, LONG_TEXT + " more"), (3, other_ending)]
    eight_of_ten_shingles = [
        (5, " ".join("abcdefghijkl")),
        (4, " ".join("abcdefghijklmn")),
    ]
    duplicate_id_rows = [
        (6, "one and the same"),
        (6, "One and the same"),
        (6, "one and the same"),
    ]
    rows = long_rows + eight_of_ten_shingles + duplicate_id_rows
    assert get_retained_ids(
        spark, corpus_pipeline.remove_near_duplicates, rows, corpus.folder
    ) == [1, 3, 4, 6]


def test_decontamination_detects_13_gram_overlap_at_end_of_long_text(spark, corpus):
    benchmark_words = max(
        (re.findall(r"\w+", row["text"]) for row in corpus["benchmark"]), key=len
    )
    rows = [
        (count, " ".join(LONG_WORDS + benchmark_words[:count])) for count in (0, 12, 13)
    ]
    assert get_retained_ids(
        spark, corpus_pipeline.remove_contaminated, rows, corpus.folder
    ) == [0, 12]


def test_mixing_and_sharding_preserve_long_text_and_ignore_input_order(spark, corpus):
    long_row = (99, LONG_TEXT, "b")
    rows = [(doc_id, "word " * 2000, "a") for doc_id in range(30)] + [long_row]
    forward_df, reversed_df = (
        corpus_pipeline.mix(
            spark,
            create_df(spark, f"{DOCUMENT_SCHEMA}, source string", input_rows),
            corpus.folder,
        )
        for input_rows in (rows, rows[::-1])
    )
    row_counts = Counter(collect_rows(forward_df))
    assert row_counts[long_row] == 1 and row_counts.total() == len(row_counts) == 21
    sharded_df = corpus_pipeline.shard_documents(
        spark, materialize(reversed_df, "mixed").table, corpus.folder
    )
    assert Counter(collect_rows(sharded_df.drop(*SHARD_COLUMNS))) == row_counts
