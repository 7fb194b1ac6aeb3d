import math
import random
from collections import Counter
from statistics import fmean

import pytest

from millrace import SettingError
from millrace.llm.language_id import identify_language, train_language_model
from millrace.llm.queries import document_languages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows, collect_values

TRAINING_ROWS = [
    ("the weather is nothing without the thinking", "en"),
    ("die zeitung schreibt über die schöne wohnung", "de"),
    ("the the the the zeitung", None),
    (None, "en"),
    ("123", "fr"),
]


@pytest.fixture(scope="module")
def labelled(spark):
    return create_df(spark, "text string, lang string", TRAINING_ROWS)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_classifies_held_out_documents_accurately(spark, corpus):
    labels = {row["doc_id"]: row["lang"] for row in corpus["documents"]}
    rows = collect_rows(document_languages(spark, corpus.folder))
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, _ in rows
        if held_out
    ]
    assert len(rows) == len(labels) and 0.25 < len(is_correct) / len(rows) < 0.4
    assert sum(is_correct) / len(is_correct) >= 0.97
    assert all(0 <= score <= 1 for *_, score in rows)


def test_unknown_words_back_off_to_shorter_ngrams(spark, model):
    predictions_df = identify_language(
        documents_from_texts(
            spark, "THE,", "Zeitung", "everything", "leitung", "xxöxx"
        ),
        model,
    )
    assert collect_values(predictions_df, "lang_pred") == ["en", "de", "en", "de", "de"]


def test_long_text_is_not_truncated(spark, model):
    assert collect_values(
        identify_language(
            documents_from_texts(spark, "the " * 600_000 + "die " * 900_000), model
        ),
        "lang_pred",
    ) == ["de"]


def test_mixed_language_text_scores_lower(spark, model):
    monolingual_score, mixed_score = collect_values(
        identify_language(documents_from_texts(spark, "the weather", "the die"), model),
        "score",
    )
    assert monolingual_score > 0.99 and mixed_score == pytest.approx(0.5)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_language(
        with_conflicting_columns(
            documents_from_texts(spark, None, "", " \n", "12 + 3 😀", "\u0301")
        ),
        model,
    )
    assert (
        collect_rows(predictions_df.select("lang_pred", "score")) == [("und", 0.0)] * 5
    )
    assert_conflicting_columns_preserved(predictions_df)


def test_empty_model_predicts_undetermined(spark, labelled):
    empty_model = train_language_model(labelled.filter("lang is null"))
    assert collect_values(
        identify_language(documents_from_texts(spark, "the weather"), empty_model),
        "lang_pred",
    ) == ["und"]


def test_sample_and_model_sizes_are_bounded(spark, labelled):
    words = [
        "".join(chr(ord("a") + int(digit)) for digit in str(number))
        for number in range(2000)
    ]
    training_df = create_df(
        spark, "text string, lang string", [(word, "xx") for word in words]
    )
    entries = train_language_model(
        training_df, rows_per_language=100
    ).entries.to_pylist()
    assert 60 < sum(entry["size"] == 0 for entry in entries) < 140
    with pytest.raises(SettingError):
        train_language_model(labelled, max_entries=5)


def test_rare_word_in_large_sample_stays_in_vocabulary(spark):
    training_df = create_df(
        spark,
        "text string, lang string",
        [("the " * 200_000 + "zeitung", "en"), ("leitung zeit", "de")],
    )
    assert collect_values(
        identify_language(
            documents_from_texts(spark, "zeitung"), train_language_model(training_df)
        ),
        "lang_pred",
    ) == ["en"]


def test_breaks_ties_alphabetically(spark, model):
    assert collect_values(
        identify_language(documents_from_texts(spark, "the die", "die the"), model),
        "lang_pred",
    ) == ["de", "de"]


def test_matches_reference_scorer(spark, model):
    def extract_features(word, ngram_size):
        return (
            [
                f" {word} "[start : start + ngram_size]
                for start in range(len(word) + 3 - ngram_size)
            ]
            if ngram_size
            else [word]
        )

    def score_word(word, lang):
        for ngram_size in (0, 5, 4, 3, 2, 1):
            lang_counts, all_counts = (
                counts[lang, ngram_size],
                counts["de", ngram_size] + counts["en", ngram_size],
            )
            if known_features := [
                feature
                for feature in extract_features(word, ngram_size)
                if feature in all_counts
            ]:
                return fmean(
                    (
                        math.log(lang_counts[feature] / lang_counts.total() * 1e6)
                        if lang_counts[feature]
                        else 0
                    )
                    for feature in known_features
                )

    counts = {
        (lang, ngram_size): Counter(
            feature
            for word in text.split()
            for feature in extract_features(word, ngram_size)
        )
        for text, lang in TRAINING_ROWS[:2]
        for ngram_size in range(6)
    }
    rng = random.Random(3)
    fragments = ["the", "die", "ung", "thing", "sch", "x", "ö", " ", " ", " "]
    samples = ["w " + "".join(rng.choices(fragments, k=12)) for _ in range(100)]
    for _, text, predicted, score in collect_rows(
        identify_language(documents_from_texts(spark, *samples), model)
    ):
        likelihoods = {
            lang: math.exp(fmean(score_word(word, lang) for word in text.split()))
            for lang in ("de", "en")
        }
        assert predicted == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[predicted] / sum(likelihoods.values())
        )
