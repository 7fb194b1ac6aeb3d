"""Toxicity scoring on deobfuscated text, so that obfuscated spellings do not evade detection.

Texts are first normalized by :mod:`millrace.llm.deobfuscation`. Words and word prefixes associated with toxic
examples become the features (cues) of a logistic regression. Weights are non-negative, so benign words never
offset toxic ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    log,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm.deobfuscation import (
    CHARACTER_SLICE_BYTES,
    CharacterModel,
    Deobfuscator,
    deobfuscate_text,
    train_character_model,
)
from millrace.llm.frames import top_level_column, materialize, text_or_empty
from millrace.llm.tokens import Tokens, iter_slices, with_text_fields
from millrace.settings import require

_STEM_LENGTHS = range(3, 9)
# A stem is frequent in a text if it occurs at least twice, and on average at least once per this many words.
_FREQUENCY_WINDOW_WORDS = 200
# Minimum ratio of a feature's rate in toxic examples to its rate in clean examples.
_MIN_LIFT = 16.0
# Features must also pass a log-likelihood ratio threshold, which grows with the number of examples because spurious
# correlations do too. Far fewer stems are frequent than present, so frequent-stem features get a lower threshold.
_MIN_EVIDENCE = 8.0
_EVIDENCE_GROWTH = 2.2
_FREQUENT_RELIEF = 4.0
_MAX_TRAINING_CELLS = 5_000_000
_L1_PENALTY = 0.05
_L2_PENALTY = 0.05
_FIT_STEPS = 300


class StemFeature(NamedTuple):
    """A binary feature: a stem (a word prefix, or a whole word plus a space) is present, or frequent, in a text."""

    stem: str
    frequent: bool


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    weights: dict[StemFeature, float]
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    rows_per_class: int = 20_000,
    max_cues: int = 10_000,
) -> ToxicityModel:
    """Train the character model on all ``docs``, and fit the classifier on those labeled 0 or 1 in ``labels``.

    The classifier is trained on at most ``rows_per_class`` ids per class, sampled by a hash of the id.
    Samples are reweighted to the number of ids in their class, so that sampling does not bias the scores.
    Null labels and ids are ignored, an id with both labels is treated as toxic, and texts are deduplicated.
    Without toxic examples, no text is classified as toxic. Exceeding ``max_cues`` features raises an error
    rather than truncating the feature set.
    """
    require(
        rows_per_class > 0 and max_cues > 0,
        "rows_per_class and max_cues must be positive",
    )
    character_model = train_character_model(docs, text=text, fold_scripts=True)
    texts = docs.select(
        top_level_column(key).alias("id"), text_or_empty(text).alias("text")
    )
    valid_labels = labels.select(
        top_level_column(key).alias("id"),
        (top_level_column(label).cast("int") > 0).alias("toxic"),
    ).dropna()
    labels_by_id = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    deobfuscated = deobfuscate_text(
        _sample_per_class(texts, labels_by_id, rows_per_class), character_model
    )
    examples = materialize(
        deobfuscated.select("toxic", "restored"), "toxicity-examples"
    ).table
    features = _select_features(examples, max_cues)
    class_weights = {
        toxic: max(id_count / rows_per_class, 1.0)
        for toxic, id_count in labels_by_id.groupBy("toxic").count().collect()
    }
    patterns = [
        (feature_ids, toxic, count * class_weights[toxic])
        for feature_ids, toxic, count in _count_feature_patterns(examples, features)
    ]
    weights, bias = _fit_logistic_regression(patterns, len(features))
    return ToxicityModel(
        character_model,
        {
            feature: weight
            for feature, weight in zip(features, weights.tolist())
            if weight
        },
        bias,
    )


def score_toxicity(
    df: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, between 0 and 1, and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

    The score depends only on the text, which is never truncated, and requires no shuffle. Null and empty
    texts get the minimum score, like any other text that matches no feature.
    """
    deobfuscator = Deobfuscator(
        df.sparkSession.sparkContext.broadcast(model.characters)
    )
    extractor = _FeatureExtractor(list(model.weights))
    weights = np.fromiter(model.weights.values(), float)
    bias = model.bias

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        text_ids, feature_ids = extractor.find(deobfuscator.restore(texts).words())
        scores = _sigmoid(
            bias + np.bincount(text_ids, weights[feature_ids], len(texts))
        )
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_text_fields(
        df,
        text_or_empty(text),
        "score double, predicted int",
        score_batch,
        CHARACTER_SLICE_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with only their original columns."""
    packed = docs.select(struct("*").alias("row"), top_level_column(text).alias("text"))
    return (
        score_toxicity(packed, model, threshold=threshold)
        .filter(col("predicted") == 0)
        .select("row.*")
    )


class _FeatureExtractor:
    def __init__(self, features: list[StemFeature]):
        stem_to_id = {
            stem: stem_id
            for stem_id, stem in enumerate({feature.stem: None for feature in features})
        }
        self._stems = pa.array(list(stem_to_id), pa.string())
        self._numbers = np.full((len(stem_to_id), 2), -1)
        for feature_id, feature in enumerate(features):
            self._numbers[stem_to_id[feature.stem], int(feature.frequent)] = feature_id

    def find(self, words: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and feature index of every match as parallel arrays, ordered by text."""
        text_ids, stem_ids, is_frequent = _find_stem_occurrences(
            words, _stems(words), self._stems
        )
        feature_ids = self._numbers[stem_ids]
        feature_ids[~is_frequent, 1] = -1
        return text_ids[np.nonzero(feature_ids >= 0)[0]], feature_ids[feature_ids >= 0]


def _stems(words: Tokens) -> pa.Array:
    """Return the vocabulary as whole words, then truncated to each stem length (null where a word is shorter)."""
    string_type = words.vocabulary.type
    lengths = pc.utf8_length(words.vocabulary)
    whole_words = pc.binary_join_element_wise(
        words.vocabulary, pa.scalar("", string_type), pa.scalar(" ", string_type)
    )
    eligible_words = (
        pc.if_else(
            pc.greater_equal(lengths, size), whole_words, pa.scalar(None, string_type)
        )
        for size in _STEM_LENGTHS
    )
    prefixes = (
        pc.utf8_slice_codeunits(terms, 0, size)
        for terms, size in zip(eligible_words, _STEM_LENGTHS)
    )
    return pa.concat_arrays([whole_words, *prefixes])


def _find_stem_occurrences(
    words: Tokens, stems: pa.Array, target_stems: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, ``target_stems`` index and is-frequent flag of each distinct (text, stem) match."""
    stem_ids = (
        pc.index_in(stems, target_stems)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_LENGTHS) + 1, -1)
    )
    positions = np.flatnonzero((stem_ids >= 0).any(axis=0)[words.ids])
    matches = stem_ids[:, words.ids[positions]]
    n_stems = max(len(target_stems), 1)
    pair_keys, counts = np.unique(
        (words.owners()[positions] * n_stems + matches)[matches >= 0],
        return_counts=True,
    )
    text_ids, stem_ids = np.divmod(pair_keys, n_stems)
    return (
        text_ids,
        stem_ids,
        (counts > 1)
        & (counts * _FREQUENCY_WINDOW_WORDS >= np.diff(words.offsets)[text_ids]),
    )


def _sample_per_class(
    texts: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    toxic_sample, clean_sample = (
        labels.filter(col("toxic") == is_toxic)
        .orderBy(xxhash64("id"), "id")
        .limit(rows_per_class)
        for is_toxic in (True, False)
    )
    sampled = texts.join(broadcast(toxic_sample.union(clean_sample)), "id")
    return sampled.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["restored"])
    ):
        words = Tokens.split(examples["restored"]).words()
        stems = _stems(words)
        unique_stems = pc.unique(stems).drop_null()
        text_ids, stem_ids, is_frequent = _find_stem_occurrences(
            words, stems, unique_stems
        )
        is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        for frequent_only, mask in (
            (False, np.ones_like(is_frequent)),
            (True, is_frequent),
        ):
            toxic_counts, clean_counts = (
                np.bincount(stem_ids[mask & class_mask], minlength=len(unique_stems))
                for class_mask in (is_toxic, ~is_toxic)
            )
            counts = {
                "stem": unique_stems,
                "frequent": np.full(len(unique_stems), frequent_only),
                "toxic": toxic_counts,
                "clean": clean_counts,
            }
            yield pa.record_batch(counts).filter(toxic_counts + clean_counts > 0)


def _select_features(examples: DataFrame, max_cues: int) -> list[StemFeature]:
    """Return all qualifying features, most significant first.

    Raises an error instead of truncating if the feature count or the training matrix exceeds its limit.
    """
    total_toxic, total_clean = examples.agg(
        count_if("toxic") + 1, count_if(~col("toxic")) + 1
    ).first()
    partial_counts = examples.mapInArrow(
        _count_stems, "stem string, frequent boolean, toxic long, clean long"
    )
    counts = partial_counts.groupBy("stem", "frequent").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = toxic * log(toxic / total_toxic / pooled_rate) + zeroifnull(
        clean * log(clean / total_clean / pooled_rate)
    )
    frequent_bonus = when(col("frequent"), _FREQUENT_RELIEF).otherwise(0)
    is_significant = log_likelihood_ratio + frequent_bonus >= max(
        _MIN_EVIDENCE, _EVIDENCE_GROWTH * math.log(total_toxic)
    )
    selected = counts.filter(
        is_significant
        & (toxic > 1)
        & (toxic / total_toxic >= _MIN_LIFT * (clean + 0.5) / total_clean)
    )
    ranked = (
        selected.orderBy(desc(log_likelihood_ratio), "stem", "frequent")
        .limit(max_cues + 1)
        .collect()
    )
    require(
        len(ranked) <= max_cues,
        f"the examples give more than {max_cues} cues; raise max_cues",
    )
    n_nonzero = sum(row.toxic + row.clean for row in ranked)
    require(
        n_nonzero <= _MAX_TRAINING_CELLS,
        "the examples hold too many cues to be fitted; lower rows_per_class",
    )
    return [StemFeature(row.stem, row.frequent) for row in ranked]


def _count_feature_patterns(
    examples: DataFrame, features: list[StemFeature]
) -> list[tuple[list[int], bool, int]]:
    """Count the examples per distinct combination of feature indices and label, in deterministic order."""
    extractor = _FeatureExtractor(features)

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        text_ids, feature_ids = extractor.find(Tokens.split(texts).words())
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(text_ids, np.arange(len(texts) + 1)), feature_ids
            )
        ]

    featurized = with_text_fields(
        examples, col("restored"), "cues array<long>", extract_features
    )
    return sorted(map(tuple, featurized.groupBy("cues", "toxic").count().collect()))


def _fit_logistic_regression(
    patterns: list[tuple[list[int], bool, float]], n_features: int
) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic-net logistic regression with projected, sign-based gradient steps (Rprop).

    The bias is constrained to be negative, so a text must match a feature to be classified as toxic.
    """
    rows = np.repeat(
        np.arange(len(patterns)), [len(feature_ids) for feature_ids, _, _ in patterns]
    )
    columns = np.array(
        [feature_id for feature_ids, _, _ in patterns for feature_id in feature_ids],
        np.int64,
    )
    labels, sample_weights = (
        np.array([pattern[1:] for pattern in patterns], float).reshape(-1, 2).T
    )
    lower_bounds = np.append(np.zeros(n_features), -12.0)
    upper_bounds = np.append(np.full(n_features, np.inf), -0.1)
    params = np.clip(0, lower_bounds, upper_bounds)
    step_sizes = np.full(n_features + 1, 0.05)
    last_signs = np.zeros(n_features + 1)
    for _ in range(_FIT_STEPS):
        weights, bias = params[:-1], params[-1]
        residuals = sample_weights * (
            _sigmoid(bias + np.bincount(rows, weights[columns], len(patterns))) - labels
        )
        gradients = (
            np.bincount(columns, residuals[rows], n_features)
            + _L1_PENALTY
            + _L2_PENALTY * weights
        )
        signs = np.sign(np.append(gradients, residuals.sum()))
        signs[(params <= lower_bounds) & (signs > 0)] = 0
        sign_agreement = signs * last_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        last_signs = np.where(sign_agreement < 0, 0, signs)
        params = np.clip(params - last_signs * step_sizes, lower_bounds, upper_bounds)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
