"""Language identification by word frequencies, backing off to character n-grams for out-of-vocabulary words.

The method follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from millrace.functions.columns import translate
from millrace.llm.frames import top_level_column, materialize, text_or_empty
from millrace.llm.tokens import (
    Tokens,
    sizes_to_offsets,
    ranges,
    iter_slices,
    with_text_fields,
)
from millrace.settings import require

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Features of size 0 are whole words; the others are n-grams of a word padded with a space at each end.
_WORD_FEATURE_SIZE = 0
# Smoothing: a feature unseen in a language is treated as _ABSENCE_FACTOR times rarer than one seen once in the
# largest language sample, which is assumed to contain at least _LEAST_SAMPLE features.
_ABSENCE_FACTOR, _LEAST_SAMPLE = 10, 100_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained model whose ``entries`` has one ``(size, feature, lang, gain)`` row per feature seen in a language.

    The gain is the feature's log frequency in that language minus the log frequency assigned to unseen features.
    """

    entries: pa.Table


def train_language_model(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 10_000,
    longest_gram: int = 5,
    min_frequency: float = 0.0,
    max_entries: int = 5_000_000,
) -> LanguageModel:
    """Train a model from per-language word and character n-gram counts. Rows with a null label are ignored.

    Languages with more than ``rows_per_language`` rows are downsampled to roughly that many by hashing the text.
    All sampled features are kept by default; ``min_frequency`` sets a minimum relative frequency within each
    language and feature size. A model exceeding ``max_entries`` is rejected before it is collected to the driver.
    """
    require(
        rows_per_language > 0 and longest_gram > 0 and 0 <= min_frequency < 1,
        "bad language model settings",
    )
    rows = labelled_df.select(
        top_level_column(label).cast("string").alias("lang"),
        text_or_empty(text).alias("text"),
    )
    partial_counts = _sample_per_language(rows, rows_per_language).mapInArrow(
        _count_words, "lang string, feature string, n long"
    )
    word_counts = partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))

    padded = word_counts.withColumn("padded", concat(lit(" "), "feature", lit(" ")))
    with_sizes = padded.withColumn(
        "size", explode(sequence(lit(0), least(length("padded"), lit(longest_gram))))
    )
    is_word = col("size") == _WORD_FEATURE_SIZE
    starts = sequence(
        lit(1), when(is_word, 1).otherwise(length("padded") - col("size") + 1)
    )
    feature = when(is_word, col("feature")).otherwise(
        substring("padded", col("start"), col("size"))
    )
    features = with_sizes.withColumn("start", explode(starts)).withColumn(
        "feature", feature
    )
    counts = materialize(
        features.groupBy("lang", "size", "feature").agg(F.sum("n").alias("n")),
        "language-counts",
    ).table

    max_total = greatest(
        F.max("total").over(Window.partitionBy("size")), lit(_LEAST_SAMPLE)
    )
    totals = (
        counts.groupBy("lang", "size")
        .agg(F.sum("n").alias("total"))
        .withColumn("largest", max_total)
    )
    frequency = col("n") / col("total")
    frequent_features = counts.join(broadcast(totals), ["lang", "size"]).filter(
        frequency >= min_frequency
    )
    gain = log(frequency * col("largest") * _ABSENCE_FACTOR)
    entries = frequent_features.select("size", "feature", "lang", gain.alias("gain"))
    require(
        entries.count() <= max_entries,
        f"more than {max_entries} entries; raise min_frequency or max_entries",
    )
    return LanguageModel(entries.toArrow())


def identify_language(
    df: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` between 0 and 1, using only the text and without a shuffle.

    All words are weighted equally. Words in the model are scored by their own frequency; out-of-vocabulary words
    use the mean over their longest n-grams in the model. The score is the predicted language's mean per-word
    likelihood, normalised across languages, so an even mix of two languages scores about 0.5. Ties are broken by
    language label in code point order. A text with no letters, or an empty model, yields ``und`` with a score
    of 0.
    """
    languages = sorted(pc.unique(model.entries["lang"]).to_pylist())
    broadcast_index = df.sparkSession.sparkContext.broadcast(
        _build_feature_index(model.entries, languages)
    )

    def predict(texts: pa.Array) -> list:
        if not languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        words = Tokens.split(texts).lower().words()
        lengths = np.diff(words.offsets)
        mean_gains = _sum_gains(
            words, len(languages), *broadcast_index.value
        ) / np.maximum(lengths, 1)
        scores = 1 / np.exp(mean_gains - mean_gains.max(axis=0)).sum(axis=0)
        predicted_ids = np.where(lengths > 0, mean_gains.argmax(axis=0), len(languages))
        return [
            pa.array([*languages, UNDETERMINED]).take(predicted_ids),
            np.where(lengths > 0, scores, 0.0),
        ]

    return with_text_fields(
        df, text_or_empty(text), "lang_pred string, score double", predict
    )


def _sample_per_language(df: DataFrame, rows_per_language: int) -> DataFrame:
    row_counts = (
        df.filter(col("lang").isNotNull())
        .groupBy("lang")
        .count()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    require(
        len(row_counts) <= MAX_LANGUAGES,
        f"the labels name more than {MAX_LANGUAGES} languages",
    )
    fraction = (
        translate(
            col("lang"), {lang: rows_per_language / count for lang, count in row_counts}
        )
        if row_counts
        else lit(0)
    )
    return df.filter(shiftrightunsigned(xxhash64("text"), 11) / 2**53 < fraction)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_slices(texts):
                words = Tokens.split(texts[chunk]).lower().words()
                counts = words.counts()
                counts_batch = pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "feature": words.vocabulary,
                        "n": counts,
                    }
                )
                yield counts_batch.filter(counts > 0)


def _build_feature_index(
    entries: pa.Table, languages: list[str]
) -> tuple[list[dict[str, int]], np.ndarray, np.ndarray, np.ndarray]:
    """Return feature ids keyed by size and text, and a CSR gain matrix as row offsets, language ids and values."""
    entries = entries.sort_by(
        [(name, "ascending") for name in ("size", "feature", "lang")]
    )
    features = entries.group_by(["size", "feature"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    features = features.sort_by([("size", "ascending"), ("feature", "ascending")])
    sizes = features["size"].to_pylist()
    feature_index: list[dict[str, int]] = [{} for _ in range(max(sizes, default=0) + 1)]
    for feature_id, (size, feature) in enumerate(
        zip(sizes, features["feature"].to_pylist())
    ):
        feature_index[size][feature] = feature_id
    language_ids = pc.index_in(
        entries["lang"], pa.array(languages, entries["lang"].type)
    ).to_numpy()
    return (
        feature_index,
        sizes_to_offsets(features["count_all"].to_numpy()),
        language_ids,
        entries["gain"].to_numpy(),
    )


def _get_features_with_backoff(
    word: str, feature_index: list[dict[str, int]]
) -> list[int]:
    """Return the feature ids for ``word``: its own id if known, otherwise those of its longest known n-grams."""
    if word in feature_index[_WORD_FEATURE_SIZE]:
        return [feature_index[_WORD_FEATURE_SIZE][word]]
    padded = f" {word} "
    for size in range(len(feature_index) - 1, 0, -1):
        ngrams = feature_index[size]
        if known_ids := [
            ngrams[ngram]
            for i in range(len(padded) - size + 1)
            if (ngram := padded[i : i + size]) in ngrams
        ]:
            return known_ids
    return []


def _sum_gains(
    words: Tokens,
    num_languages: int,
    feature_index: list[dict],
    offsets: np.ndarray,
    language_ids: np.ndarray,
    gains: np.ndarray,
) -> np.ndarray:
    """Return a matrix of summed word gains with one row per language and one column per text."""
    word_features = [
        _get_features_with_backoff(word, feature_index)
        for word in words.vocabulary.to_pylist()
    ]
    feature_counts = np.fromiter(map(len, word_features), np.int64, len(word_features))
    feature_ids = np.fromiter(
        chain.from_iterable(word_features), np.int64, feature_counts.sum()
    )
    row_lengths = offsets[feature_ids + 1] - offsets[feature_ids]
    entry_indices = ranges(offsets[feature_ids], row_lengths)
    entry_words = np.repeat(
        np.repeat(np.arange(len(word_features)), feature_counts), row_lengths
    )
    entry_languages = language_ids[entry_indices]
    entry_gains = gains[entry_indices] / feature_counts[entry_words]
    text_indices = words.owners()
    totals = np.empty((num_languages, len(words)))
    for language_id in range(num_languages):
        language_mask = entry_languages == language_id
        word_gains = np.bincount(
            entry_words[language_mask], entry_gains[language_mask], len(word_features)
        )
        totals[language_id] = np.bincount(
            text_indices, word_gains[words.ids], len(words)
        )
    return totals
