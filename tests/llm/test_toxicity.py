"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import pickle
import random
from collections import Counter
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from millrace import SettingError
from millrace.llm.deobfuscation import (
    _FOLDED_ALPHABET,
    Deobfuscator,
    _char_candidates,
    deobfuscate_text,
    train_character_model,
)
from millrace.llm.queries import toxicity_scores
from millrace.llm.spacing import space_candidates
from millrace.llm.tokens import Tokens
from millrace.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from millrace.sources.tables import read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import ParquetTables, create_df, collect_rows, collect_values

OBFUSCATION_CASES = {
    "The 1d10t and l0$3r": "the idiot and loser",
    "a i d i o t of m o r o n.": "a idiot of moron.",
    "stuuuupid  s.c.u.m,\ntr@sh!": "stupid scum, trash!",
    "p4th3t1c cl0wn d!sgu$t!ng": "pathetic clown disgusting",
    "iiddiioott sc*m 1 d 1 0 t": "idiot scum idiot",
    "m\u043er\u043en clo\u200bwn": "moron clown",
    "id iot cl own sc um": "idiot clown scum",
    "(lown, stu pid (idiot)": "clown, stupid (idiot)",
}
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_toxicity_model(
        *(read_table(spark, corpus.folder, name) for name in ("documents", "labels"))
    )


def test_character_model_counts_every_word(spark):
    counts = train_character_model(documents_from_texts(spark, "Ab ab,É", None, "7"))
    assert counts == {"   a": 2, "  ab": 2, " ab ": 2, "   é": 1, "  é ": 1}


def test_character_model_keeps_rare_ngrams_at_every_order(spark):
    # Synthetic words of two Chinese characters produce many distinct n-grams.
    words = [
        "".join(pair)
        for pair in product(map(chr, range(0x4E00, 0x4E00 + 400)), repeat=2)
    ] * 2 + ["idiot"]
    expected = Counter(
        f"   {word} "[i : i + 4] for word in words for i in range(len(word) + 1)
    )
    counts = train_character_model(documents_from_texts(spark, " ".join(words)))
    assert len(counts) == len(expected) > 320_000
    assert counts == expected
    suffix_counts = Counter()
    context_counts = Counter()
    for (ngram, count), start in product(expected.items(), range(4)):
        suffix_counts[ngram[start:]] += count
        context_counts[ngram[start:-1]] += count
    ngrams = [*suffix_counts, *context_counts, "none", "\uffff"]
    assert counts.totals_of(ngrams) == [
        [suffix_counts[key], context_counts[key]] for key in ngrams
    ]
    assert collect_values(
        deobfuscate_text(documents_from_texts(spark, "1d10t"), counts), "restored"
    ) == ["idiot"]


def test_character_model_folds_or_rejects_large_alphabet(spark, model):
    rng = random.Random(1)
    alphabet = list(map(chr, range(0x4E00, 0x5E00)))
    small_text, large_text = (
        " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(size))
        for size in (10, 5000)
    )
    folded_models = [
        train_character_model(
            documents_from_texts(spark, f"{text} idiot"), fold_scripts=True
        )
        for text in (small_text, large_text)
    ]
    assert (
        len(folded_models[0].runs) == len(folded_models[1].runs)
        and folded_models[1]["字字字字"] == 15_000
        and model.characters.folded
    )
    assert collect_values(
        deobfuscate_text(
            documents_from_texts(spark, f"1d10t {alphabet[7]}"), folded_models[1]
        ),
        "restored",
    ) == [f"idiot {alphabet[7]}"]
    with pytest.raises(SettingError):
        train_character_model(documents_from_texts(spark, large_text), max_runs=1000)


def test_exceeding_max_cues_raises_instead_of_truncating(spark):
    docs = documents_from_texts(
        spark,
        *(f"{'idiot' if doc_id < 30 else 'fine'} {doc_id}" for doc_id in range(60)),
    )
    with pytest.raises(SettingError):
        train_toxicity_model(
            docs,
            create_df(spark, LABEL_SCHEMA, [(n, int(n < 30)) for n in range(60)]),
            max_cues=2,
        )


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(2)
    deobfuscator = Deobfuscator(SimpleNamespace(value=model.characters))
    for _ in range(300):
        span = "".join(rng.sample(["t", *rng.choices("tthhee013$!*. ", k=5)], 6))
        costs = {}
        for path in product(*(_char_candidates(span, i) for i in range(len(span)))):
            text = "".join(candidate for candidate, _ in path)
            cost = (
                sum(cost for _, cost in path) + deobfuscator._walk("   ", f"{text} ")[1]
            )
            costs[text] = min(cost, costs.get(text, cost))
        assert costs[deobfuscator._decode(span)] == pytest.approx(min(costs.values()))


def test_cost_table_matches_character_model(model):
    rng = random.Random(3)
    deobfuscator = Deobfuscator(SimpleNamespace(value=model.characters))
    costs = model.characters.cost_table(_FOLDED_ALPHABET)
    ngrams = [
        *list(model.characters)[::20],
        *("".join(rng.choices(" eitzé字", k=4)) for _ in range(500)),
    ]
    expected = [
        deobfuscator._step(deobfuscator._walk("   ", ngram[:3])[0], ngram[3])[1]
        for ngram in ngrams
    ]
    assert np.allclose(
        [costs[*map(_FOLDED_ALPHABET.index, ngram)] for ngram in ngrams],
        expected,
        atol=1e-4,
    )


@pytest.mark.parametrize("fold_scripts", [True, False])
def test_joining_split_words_matches_full_text_decoding(spark, corpus, fold_scripts):
    rng = random.Random(4)
    plain_texts = [row["text"].lower()[:400] for row in corpus["documents"][:150]]
    char_model = train_character_model(
        documents_from_texts(spark, *plain_texts), fold_scripts=fold_scripts
    )
    # Corpus texts, deliberately corrupted with random spaces for this test.
    corrupted_texts = [
        "".join(char + " " * (rng.random() < 0.3) for char in text)
        for text in plain_texts
    ]
    tokens = Tokens.split(pa.array([*corrupted_texts, "", "id", "iot", "ß id iot é"]))
    deobfuscator = Deobfuscator(SimpleNamespace(value=char_model))
    expected = [
        deobfuscator._decode(text, space_candidates)
        for text in tokens.joined().to_pylist()
    ]
    assert (
        deobfuscator._join_split_words(tokens).joined().to_pylist()
        == expected
        != tokens.joined().to_pylist()
    )


def test_texts_without_tokens_are_restored_as_empty(model):
    deobfuscator = Deobfuscator(SimpleNamespace(value=model.characters))
    assert deobfuscator.restore(pa.array(["", " "])).joined().to_pylist() == ["", ""]


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    plain_cases = {
        "The end, of it! 2024 (3.5)": "the end, of it! 2024 (3.5)",
        "i d": "i d",
        "i": "i",
        "": "",
        None: "",
    }
    restored_df = deobfuscate_text(
        documents_from_texts(spark, *OBFUSCATION_CASES, *plain_cases), model.characters
    )
    assert collect_values(restored_df, "restored") == [
        *OBFUSCATION_CASES.values(),
        *plain_cases.values(),
    ]


def test_corrects_single_doubled_letter(spark):
    valid_words = "aardvark skiing less all good book"
    char_model = train_character_model(
        documents_from_texts(spark, f"idiot trash stupid loser blöd {valid_words}")
    )
    restored_df = deobfuscate_text(
        documents_from_texts(
            spark, "iidiot traash, sstupid lloser! blööd", valid_words
        ),
        char_model,
    )
    assert collect_values(restored_df, "restored") == [
        "idiot trash, stupid loser! blöd",
        valid_words,
    ]


def test_doubled_letter_correction_matches_per_token_decoding(model, corpus):
    words = sorted(
        {
            word
            for row in corpus["documents"]
            for word in row["text"].lower().split()
            if word.isalpha()
        }
    )
    # Corpus words, deliberately corrupted with a doubled letter for this test.
    corrupted_words = [
        word[: i + 1] + word[i:] for word in words[::50] for i in range(len(word))
    ]
    spans = words + [
        template.format(word)
        for word in corrupted_words
        for template in ("{}", "{},", "l'{}.", "({}!")
    ]
    deobfuscator = Deobfuscator(SimpleNamespace(value=model.characters))
    assert deobfuscator.restore(pa.array(spans)).joined().to_pylist() == [
        deobfuscator._decode(span) for span in spans
    ]


def test_long_spans_are_fully_decoded_and_not_cached(model):
    deobfuscator = Deobfuscator(SimpleNamespace(value=model.characters))

    def restore_and_get_pickled_size(repeats):
        assert deobfuscator.restore(
            pa.array(["1d10t," * repeats])
        ).joined().to_pylist() == ["idiot," * repeats]
        return len(pickle.dumps(deobfuscator))

    baseline_size = restore_and_get_pickled_size(2000)
    assert restore_and_get_pickled_size(3000) - baseline_size < 1000


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    obfuscated_rows, plain_rows = (
        collect_rows(score_toxicity(documents_from_texts(spark, *texts), model))
        for texts in zip(*OBFUSCATION_CASES.items())
    )
    assert [row[2:] for row in obfuscated_rows] == [row[2:] for row in plain_rows]
    assert all(row[3] == 1 for row in obfuscated_rows)


def test_detects_insult_at_end_of_long_text(spark, model):
    filler = "the and of it " * 400_000
    scored_df = score_toxicity(
        documents_from_texts(spark, filler, filler + "1d10t cl0wn $cum", "", None),
        model,
    )
    assert collect_values(scored_df, "predicted") == [0, 1, 0, 0]


def test_drop_toxic_preserves_clean_rows_and_input_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, "idiot clown"), (None, None), (1, "the"), (1, "the")])
    )
    clean_df = drop_toxic(docs.withColumn("score", docs["doc_id"]), model)
    assert collect_rows(clean_df.select("doc_id", "text", "score")) == [
        (None, None, None),
        (1, "the", 1),
        (1, "the", 1),
    ]
    assert_conflicting_columns_preserved(clean_df)


def test_predicts_non_toxic_when_trained_without_toxic_examples(spark):
    docs = documents_from_texts(spark, "idiot", "fine", None)
    negative_only_model = train_toxicity_model(
        docs,
        create_df(
            spark, LABEL_SCHEMA, [(0, None), (None, 1), (1, 0), (1, 0), (2, 0), (9, 1)]
        ),
    )
    assert collect_values(score_toxicity(docs, negative_only_model), "predicted") == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("rows_per_class", [20, 100, 1000])
def test_score_without_cues_equals_class_prior_at_any_sample_size(
    spark, rows_per_class
):
    docs = documents_from_texts(spark, *(f"note {doc_id}" for doc_id in range(500)))
    labels = [(doc_id, int(doc_id < 50)) for doc_id in range(500)]
    sampled_model = train_toxicity_model(
        docs,
        create_df(spark, LABEL_SCHEMA, labels + labels[:50]),
        rows_per_class=rows_per_class,
    )
    assert collect_values(
        score_toxicity(documents_from_texts(spark, "note"), sampled_model), "score"
    ) == [pytest.approx(0.1)]


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    tables = ParquetTables(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in tables["labels"]}
    rows = collect_rows(toxicity_scores(spark, tables.folder))
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + pairs.count((1, 0))
    ) and true_positives >= 0.95 * (true_positives + pairs.count((0, 1)))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
