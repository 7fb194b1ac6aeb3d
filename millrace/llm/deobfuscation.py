"""Undo disguised spelling with a noisy channel: "1d10t", "i d i o t", "id iot" and "idioooot" all become "idiot".

Each character of a doubtful span has a few readings, each at a cost. Viterbi decoding finds the path through
that lattice which is cheapest together with a character language model counted from the corpus itself.
A second lattice, over the text so restored, then decides for every space whether it splits a word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, rpad, struct, substring

from millrace.llm.frames import materialize, text_or_empty
from millrace.llm.spacing import SpacePruner, space_candidates
from millrace.llm.tokens import (
    Tokens,
    sizes_to_offsets,
    ranges,
    iter_slices,
    with_text_fields,
)
from millrace.settings import require

_NGRAM_ORDER = 4
_WORD_START_PADDING = " " * (_NGRAM_ORDER - 1)
_BACKOFF_WEIGHT = 0.15
_UNSEEN_CHAR_PROBABILITY = 0.01

# Signs that stand in for Latin letters, and the letters they may mean. The last row is Cyrillic.
_HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "@": "a",
        "$": "s",
        "€": "e",
        "!": "il",
        "|": "il",
        "+": "t",
        "(": "c",
        "*": "aeiou",
    },
    **{"а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x"},
}
_PUNCTUATION = "!|+(*"
_SEPARATOR_CHARS = " .-_*~/\u00ad\u200b\u200c\u200d"
# In a folded model, letters beyond the channel's own stand for their kind: Latin up to the first of these code
# points, Cyrillic between the other two, or any other.
_SCRIPT_BOUNDS = (0x250, 0x400, 0x530)
_SCRIPT_LETTERS = "é字ж字"
_FOLDED_ALPHABET = " " + "".join(
    sorted({*ascii_lowercase, *_SCRIPT_LETTERS, *filter(str.isalpha, _HOMOGLYPHS)})
)
MAX_MODEL_NGRAMS = 3_000_000
# Work on single characters takes some forty times the memory of the text, so it gets smaller slices than words do.
CHARACTER_SLICE_BYTES = 512 * 1024

# Costs of the channel, as negative log probabilities.
_DISGUISED = 1.5
_SPACED = 1.0
_STRETCHED = 0.5
_DOUBLED = 6.0
_SIGN_AT_EDGE = 7.0
_SIGN_IN_WORD = 9.0
_BREAK_IN_WORD = 1.0
_OPENING_BRACKET = 1.0

# Tokens, and runs of lone characters, whose lattice has more than one path worth trying. So has any token with
# a double letter that the decoder might undo. All others stay as they are.
_OBFUSCATION_PATTERNS = (
    r"[ 0-9@$€]",
    r"[-._*~/!|+(\x{ad}\x{200b}-\x{200d}]\pL",
    r"[a-z]\p{Cyrillic}|\p{Cyrillic}[a-z]",
    f"(?:{'|'.join(letter * 2 for letter in ascii_lowercase)}){{2}}",
    *(letter * 3 for letter in ascii_lowercase),
)
_DOUBLE_LETTER = re.compile(r"([^\W\d_])(?=\1)")
# Arrow's patterns cannot refer back, so this one also takes any two characters beyond ASCII.
_MAYBE_DOUBLE_LETTER = "|".join(
    [*(letter * 2 for letter in ascii_lowercase), r"[^\x00-\x7f]{2}"]
)
_SINGLE_CHAR_TOKEN = r"""^["'(]?[\pL0-9@$€!][.,;:!?"')]*$"""
_MIN_SPACED_RUN_LENGTH = 3
# Long spans, such as encoded blobs, seldom recur and would let the cache grow to any size.
_CACHE_ENTRIES = 200_000
_LONGEST_CACHED_SPAN = 100

# Gives the readings of the character at a place of a span, each with its cost.
Lattice = Callable[[str, int], list[tuple[str, float]]]


@dataclass(frozen=True, eq=False)
class CharacterModel(Mapping[str, int]):
    """Counts of the runs of four characters in words, with three spaces before each word and one after it.

    ``runs`` is sorted, and also holds the shorter runs to back off to. A row of ``totals`` says how often its run
    ends a gram, and how often it stands before a gram's last character. Together they take 32 bytes a run.
    """

    runs: np.ndarray
    totals: np.ndarray
    folded: bool = False

    def totals_of(self, runs: Sequence[str]) -> list[list[int]]:
        """Each run's count as a gram and as a history; zeros for one that was never seen."""
        places = zip(self.runs.searchsorted(runs).tolist(), runs)
        size = len(self.runs)
        return [
            (
                self.totals[at].tolist()
                if at < size and self.runs.item(at) == run
                else [0, 0]
            )
            for at, run in places
        ]

    def symbol_of(self, sign: str) -> str:
        """What a character counts as. Anything but a letter ends a word, like a space."""
        if not sign.isalpha():
            return " "
        return (
            chr(_fold_scripts(np.array([ord(sign)]))[0])
            if self.folded and not sign.isascii()
            else sign
        )

    def cost_table(self, alphabet: str) -> np.ndarray:
        """The cost of every gram of a small, sorted ``alphabet``, as :class:`SpaceScreen` takes it."""
        signs = self.runs.view(np.uint32).reshape(-1, _NGRAM_ORDER)
        known = np.array(list(map(ord, alphabet)))
        lengths = np.where(
            (np.isin(signs, known) | (signs == 0)).all(axis=1),
            np.count_nonzero(signs, axis=1),
            -1,
        )
        codes = known.searchsorted(signs)
        width = len(alphabet) + 1
        table = np.float32(_UNSEEN_CHAR_PROBABILITY)
        for size in range(1, _NGRAM_ORDER + 1):
            histories = lengths == size - 1
            grams = (lengths == size) & (self.totals[:, 0] > 0)
            places = width ** np.arange(size - 1)[::-1]
            seen = np.bincount(
                codes[histories, : size - 1] @ places,
                self.totals[histories, 1],
                width ** (size - 1),
            )
            table = np.resize(table, (len(seen), width))
            table[seen > 0] *= _BACKOFF_WEIGHT
            rows = codes[grams, : size - 1] @ places
            table[rows, codes[grams, size - 1]] += (
                (1 - _BACKOFF_WEIGHT) * self.totals[grams, 0] / seen[rows]
            )
        costs = np.negative(np.log(table, out=table), out=table).reshape(
            (width,) * _NGRAM_ORDER
        )
        costs[-1] = costs[:, -1] = costs[:, :, -1] = costs[..., -1] = np.nan
        costs[0, 0, 0, 0] = 0
        costs[:, 0], costs[:, :, 0] = costs[0, 0].copy(), costs[0, 0, 0].copy()
        return costs

    def __getitem__(self, gram: str) -> int:
        if len(gram) == _NGRAM_ORDER and (count := self.totals_of([gram])[0][0]):
            return count
        raise KeyError(gram)

    def __iter__(self) -> Iterator[str]:
        return (str(run) for run in self.runs if len(run) == _NGRAM_ORDER)

    def __len__(self) -> int:
        return int(np.count_nonzero(np.char.str_len(self.runs) == _NGRAM_ORDER))


def train_character_model(
    docs: DataFrame,
    *,
    text: str = "text",
    fold_scripts: bool = False,
    max_runs: int = MAX_MODEL_NGRAMS,
) -> CharacterModel:
    """Count every gram of every text of ``docs``. A model of more than ``max_runs`` runs is refused, not cut.

    With ``fold_scripts``, each letter that no disguise involves counts as one of three kinds. That leaves 38
    symbols, so the model of any corpus stays within the default bound.
    """
    texts = docs.select(text_or_empty(text).alias("text"))
    partial = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, fold_scripts), "gram binary, n long"
    )
    counts = partial.groupBy("gram").agg(F.sum("n").alias("n"))
    # Grams are UTF-32, at four bytes a character. NumPy pads shorter strings with zeros.
    parts = (
        struct(
            rpad(
                substring("gram", 4 * start + 1, 4 * (end - start)),
                4 * _NGRAM_ORDER,
                lit(b"\0"),
            ).alias("run"),
            (col("n") if end == _NGRAM_ORDER else lit(0)).alias("as_gram"),
            (lit(0) if end == _NGRAM_ORDER else col("n")).alias("as_history"),
        )
        for end in (_NGRAM_ORDER, _NGRAM_ORDER - 1)
        for start in range(_NGRAM_ORDER)
    )
    summed = materialize(
        counts.select(inline(array(*parts)))
        .groupBy("run")
        .sum("as_gram", "as_history"),
        "grams",
    )
    require(
        summed.rows <= max_runs,
        f"the character model has over {max_runs} runs; fold scripts or raise max_runs",
    )
    table = summed.table.toArrow()
    runs = np.frombuffer(
        b"".join(b"".join(chunk.to_pylist()) for chunk in table["run"].chunks),
        f"<U{_NGRAM_ORDER}",
    )
    order = runs.argsort()
    totals = np.column_stack([total.to_numpy()[order] for total in table.columns[1:]])
    return CharacterModel(runs[order], totals, fold_scripts)


def deobfuscate_text(
    df: DataFrame, model: CharacterModel, *, text: str = "text"
) -> DataFrame:
    """Add ``restored``: the text in lower case, with single spaces and without disguises. Null gives ``""``.

    Of readings that cost the same, the one that was found first wins; a character is first tried as written.
    """
    restorer = Deobfuscator(df.sparkSession.sparkContext.broadcast(model))

    def restore(texts: pa.Array) -> list[pa.Array]:
        return [restorer.restore(texts).joined()]

    return with_text_fields(
        df, text_or_empty(text), "restored string", restore, CHARACTER_SLICE_BYTES
    )


def _fold_scripts(signs: np.ndarray) -> np.ndarray:
    kinds = np.array(list(map(ord, _SCRIPT_LETTERS)), np.uint32)[
        np.searchsorted(_SCRIPT_BOUNDS, signs, "right")
    ]
    return np.where(
        (signs < 128) | np.isin(signs, list(map(ord, _HOMOGLYPHS))), signs, kinds
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], fold_scripts: bool
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][part]
        for batch in batches
        for part in iter_slices(batch["text"], CHARACTER_SLICE_BYTES)
    ):
        words = Tokens.split(texts).lower().words()
        if not len(words.ids):
            continue
        padded = (
            _WORD_START_PADDING
            + f" {_WORD_START_PADDING}".join(
                words.vocabulary.to_numpy(zero_copy_only=False)
            )
            + " "
        )
        per_word = pc.utf8_length(words.vocabulary).to_numpy() + 1
        starts = ranges(sizes_to_offsets(per_word + _NGRAM_ORDER - 1)[:-1], per_word)
        signs = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        windows = sliding_window_view(
            _fold_scripts(signs) if fold_scripts else signs, _NGRAM_ORDER
        )[starts]
        grams = pa.Array.from_buffers(
            pa.binary(4 * _NGRAM_ORDER), len(starts), [None, pa.py_buffer(windows)]
        )
        coded = pc.dictionary_encode(grams)
        counts = np.bincount(
            coded.indices.to_numpy(), np.repeat(words.counts(), per_word)
        ).astype(np.int64)
        yield pa.record_batch(
            {"gram": coded.dictionary.cast(pa.binary()), "n": counts}
        ).filter(counts > 0)


def _char_candidates(span: str, at: int) -> list[tuple[str, float]]:
    """One column of the lattice: what the character may stand for, and at what cost."""
    sign, inside = span[at], 0 < at < len(span) - 1
    if sign.isalpha():
        readings = [(sign, 0.0)]
    elif sign in _SEPARATOR_CHARS:
        readings = [(sign, _BREAK_IN_WORD), ("", _SPACED)] if inside else [(sign, 0.0)]
    elif sign == "(" and not at:
        readings = [(sign, _OPENING_BRACKET)]
    elif sign in _HOMOGLYPHS and (
        sign not in _PUNCTUATION or span[at + 1 : at + 2].isalnum()
    ):
        readings = [(sign, _SIGN_IN_WORD if inside else _SIGN_AT_EDGE)]
    else:
        readings = [(sign, 0.0)]
    readings += [(letter, _DISGUISED) for letter in _HOMOGLYPHS.get(sign, "")]
    if at and span[at - 1] == sign:
        readings.append(
            ("", _STRETCHED if sign * 3 in span[max(at - 2, 0) : at + 2] else _DOUBLED)
        )
    return readings


class Deobfuscator:
    """Decodes texts inside a task, and remembers a bounded number of short spans and of transitions."""

    def __init__(self, model: Broadcast):
        self._model = model
        self._transitions: dict[tuple[str, str], tuple[str, float]] = {}
        self._spans: dict[tuple[str, Lattice], str] = {}

    def restore(self, texts: pa.Array) -> Tokens:
        tokens = _join_spaced_runs(Tokens.split(texts).lower())
        doubtful = self._doubtful(tokens.vocabulary)
        spans = tokens.vocabulary.filter(doubtful).to_numpy(zero_copy_only=False)
        plain = tokens.respelled(
            doubtful, pa.array(map(self._decode, spans), tokens.vocabulary.type)
        )
        whole = self._join_split_words(plain)
        for cache in (self._spans, self._transitions):
            if len(cache) > _CACHE_ENTRIES:
                cache.clear()
        return whole

    @cached_property
    def _screen(self) -> SpacePruner:
        model = self._model.value
        return SpacePruner(
            _FOLDED_ALPHABET, model.cost_table(_FOLDED_ALPHABET), model.symbol_of
        )

    def _join_split_words(self, tokens: Tokens) -> Tokens:
        """Decode each stretch between two spaces that surely stay, which is as good as decoding the whole text."""
        places = self._screen.doubtful(tokens)
        firsts = np.flatnonzero(np.diff(places, prepend=-2) > 1)
        starts = places[firsts] - 1
        lengths = np.diff(firsts, append=len(places)) + 1
        spans = _extract_spans(tokens, starts, lengths)
        decoded = pa.array(
            [self._decode(span, space_candidates) for span in spans.to_pylist()],
            spans.type,
        )
        return _replace_spans(tokens, starts, lengths, decoded)

    def _doubtful(self, vocabulary: pa.Array) -> pa.Array:
        """Which tokens to decode."""
        doubtful, doubled = (
            pc.match_substring_regex(vocabulary, pattern).to_numpy(zero_copy_only=False)
            for pattern in ("|".join(_OBFUSCATION_PATTERNS), _MAYBE_DOUBLE_LETTER)
        )
        places = np.flatnonzero(doubled & ~doubtful)
        doubtful[places] = [
            self._may_undouble(span)
            for span in vocabulary.take(places).to_numpy(zero_copy_only=False)
        ]
        return pa.array(doubtful)

    def _may_undouble(self, span: str) -> bool:
        """False only if the cheapest reading surely keeps every double letter.

        With one double letter and no look-alike there are two paths to compare. They reach the same state two
        characters after the letter, so the rest of the span costs both the same.
        """
        double = _DOUBLE_LETTER.search(span)
        if not double:
            return False
        at = double.end()
        if _DOUBLE_LETTER.search(span, at) or not _HOMOGLYPHS.keys().isdisjoint(span):
            return True
        state, _ = self._walk(_WORD_START_PADDING, span[:at][1 - _NGRAM_ORDER :])
        after = f"{span} "[at + 1 : at + _NGRAM_ORDER - 1]
        return (
            self._walk(state, span[at] + after)[1]
            >= self._walk(state, after)[1] + _DOUBLED
        )

    def _walk(self, state: str, signs: str) -> tuple[str, float]:
        total = 0.0
        for sign in signs:
            state, cost = self._transitions.get((state, sign)) or self._step(
                state, sign
            )
            total += cost
        return state, total

    def _decode(self, span: str, lattice: Lattice = _char_candidates) -> str:
        """The cheapest reading. A state is the last three letters, and a path is a chain of its readings."""
        if known := self._spans.get((span, lattice)):
            return known
        if not any(map(str.isalpha, span)):
            return span
        paths: dict[str, tuple[float, tuple | None]] = {
            _WORD_START_PADDING: (0.0, None)
        }
        for at in range(len(span)):
            longer: dict[str, tuple[float, tuple | None]] = {}
            for reading, channel_cost in lattice(span, at):
                for state, (cost, path) in paths.items():
                    following, model_cost = self._transitions.get(
                        (state, reading)
                    ) or self._step(state, reading)
                    total = cost + channel_cost + model_cost
                    if following not in longer or total < longer[following][0]:
                        longer[following] = (total, (path, reading))
            paths = longer
        path = paths[
            min(paths, key=lambda state: paths[state][0] + self._step(state, " ")[1])
        ][1]
        readings = []
        while path:
            path, reading = path
            readings.append(reading)
        restored = "".join(reversed(readings))
        if len(span) <= _LONGEST_CACHED_SPAN:
            self._spans[span, lattice] = restored
        return restored

    def _step(self, state: str, reading: str) -> tuple[str, float]:
        """The next state and the model's cost. Anything but a letter ends the word."""
        if known := self._transitions.get((state, reading)):
            return known
        symbol = self._model.value.symbol_of(reading)
        if not reading or symbol == " " and state == _WORD_START_PADDING:
            return self._transitions.setdefault((state, reading), (state, 0.0))
        probability = _UNSEEN_CHAR_PROBABILITY
        histories = [state[start:] for start in reversed(range(_NGRAM_ORDER))]
        totals = self._model.value.totals_of(
            histories + [history + symbol for history in histories]
        )
        for (_, seen), (count, _) in zip(totals[:_NGRAM_ORDER], totals[_NGRAM_ORDER:]):
            if seen:
                probability += (1 - _BACKOFF_WEIGHT) * (count / seen - probability)
        following = _WORD_START_PADDING if symbol == " " else state[1:] + symbol
        return self._transitions.setdefault(
            (state, reading), (following, -math.log(probability))
        )


def _join_spaced_runs(tokens: Tokens) -> Tokens:
    """Turn each run of lone characters into one token, spaces and all."""
    lone = pc.match_substring_regex(tokens.vocabulary, _SINGLE_CHAR_TOKEN).to_numpy(
        zero_copy_only=False
    )
    places = np.flatnonzero(lone[tokens.ids])
    # Adding the text's number leaves a gap between the last token of one text and the first of the next.
    firsts = np.flatnonzero(
        np.diff(places + np.searchsorted(tokens.offsets, places, "right"), prepend=-1)
        > 1
    )
    lengths = np.diff(firsts, append=len(places))
    starts = places[firsts[lengths >= _MIN_SPACED_RUN_LENGTH]]
    lengths = lengths[lengths >= _MIN_SPACED_RUN_LENGTH]
    return _replace_spans(
        tokens, starts, lengths, _extract_spans(tokens, starts, lengths)
    )


def _extract_spans(tokens: Tokens, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return Tokens(
        tokens.vocabulary,
        tokens.ids[ranges(starts, lengths)],
        sizes_to_offsets(lengths),
    ).joined()


def _replace_spans(
    tokens: Tokens, starts: np.ndarray, lengths: np.ndarray, spans: pa.Array
) -> Tokens:
    """Put one token of ``spans`` in the place of each of these runs of tokens."""
    vocabulary = pa.concat_arrays(
        [tokens.vocabulary, spans, pa.array([""], spans.type)]
    )
    ids = tokens.ids.copy()
    ids[ranges(starts, lengths)] = len(vocabulary) - 1
    ids[starts] = len(tokens.vocabulary) + np.arange(len(starts))
    return Tokens(vocabulary, ids, tokens.offsets).without_empty()
