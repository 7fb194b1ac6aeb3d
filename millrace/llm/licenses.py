"""Detect licences by sentence matching, using only built-in DataFrame functions.

The method follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from millrace.functions.columns import any_of, let
from millrace.llm.frames import text_or_empty, with_struct_fields
from millrace.llm.license_catalog import (
    GRANT_VERBS,
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from millrace.settings import require

# Split sentences on terminal punctuation (except the version abbreviation "v.") or a line with no letters or digits.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"

# Applied in order to a lowercased sentence: "GNU GPLv3.0 Licence," becomes "gnu gpl 3 license".
# A "License:" label becomes "license field", and negated grant verbs get an "un" prefix so they no longer match.
_NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"\blicenses?[\s\"'*]*:", " license field "),
    (r"(?<=\d)\.0\b", ""),
    (r"[^\p{L}\p{N}]+", " "),
    (r"(?<=pl)v?(?=\d)", " "),
    (r"\b(?:version|v) ?(?=\d)", ""),
    (
        rf"(?:\b(?:not|cannot|never|neither|nor|no longer)|(?<=n )t)(?: (?:be|been|yet|\w+ly))* (?={GRANT_VERBS})",
        "un",
    ),
)


def scan_licenses(
    df: DataFrame,
    *,
    text: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``license_sentences``, all detected ``licenses``, and the first match as ``license`` and ``license_kind``.

    Each sentence is normalised and mapped to the ids of the ``sentences`` patterns it matches. The ``rules`` are
    then applied in order, each consuming the ids it matches, so a sentence counts towards only one licence. With
    the default rules, the first licence is the most restrictive.

    ``stems`` is a performance prefilter: sentences with no stem are skipped, so every pattern match must contain
    one in lowercase. The default patterns use ``LEGAL_STEMS``; custom patterns without stems disable the prefilter.

    Null, empty and unmatched texts yield empty arrays and nulls. Each row's full text is scanned independently,
    without a shuffle.
    """
    require(sentences and rules, "give at least one sentence and one rule")
    require(
        all(name.split() == [name] for name in sentences),
        "a sentence identifier must be one word",
    )
    for rule in rules:
        require(
            rule.sentences.split() and set(rule.sentences.split()) <= set(sentences),
            f"bad sentences in {rule}",
        )
    if stems is None and set(sentences.values()) <= set(SENTENCE_PATTERNS.values()):
        stems = LEGAL_STEMS

    def passes_prefilter(lower_text: Column) -> Column:
        return (
            any_of(lower_text.contains(stem) for stem in stems) if stems else lit(True)
        )

    def extract_sentence_ids(lower_text: Column) -> Column:
        candidates = F.filter(split(lower_text, _SENTENCE_END), passes_prefilter)
        sentence_ids = flatten(
            transform(
                transform(candidates, _normalize),
                lambda sentence: _match_sentence_ids(sentence, sentences),
            )
        )
        return when(passes_prefilter(lower_text), sentence_ids).otherwise(array())

    result = let(
        let(lower(text_or_empty(text)), extract_sentence_ids),
        lambda sentence_ids: _apply_rules(sentence_ids, rules),
    )
    return with_struct_fields(
        df, result, ("license", "license_kind", "licenses", "license_sentences")
    )


def _normalize(sentence: Column) -> Column:
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the matching patterns, ordered by match position.

    There is usually at most one, but sentences that run together without punctuation can match several.
    """
    matches = (
        struct(
            regexp_instr(sentence, lit(pattern)).alias("at"), lit(name).alias("name")
        )
        for name, pattern in patterns.items()
    )
    return sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))["name"]


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply ``rules`` to the sentence ids in order and return a struct of the licence fields.

    Sequences are matched as substrings, with every id padded by its own space on each side.
    """
    rule_array = array(
        *(
            struct(
                lit("".join(f" {name} " for name in rule.sentences.split())).alias(
                    "sequence"
                ),
                lit(rule.license).alias("license"),
                lit(rule.kind).alias("kind"),
            )
            for rule in rules
        )
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = replace(state["rest"], rule["sequence"], lit("|"))
        next_state = struct(
            remaining.alias("rest"),
            array_append(state["matched"], rule).alias("matched"),
        )
        return when(state["rest"].contains(rule["sequence"]), next_state).otherwise(
            state
        )

    def build_result(state: Column) -> Column:
        first_match = get(state["matched"], 0)
        return struct(
            first_match["license"].alias("license"),
            first_match["kind"].alias("license_kind"),
            array_distinct(state["matched"]["license"]).alias("licenses"),
            sentence_ids.alias("license_sentences"),
        )

    sequence = concat(lit(" "), array_join(sentence_ids, "  "), lit(" "))
    empty_matches = array().cast(
        "array<struct<sequence: string, license: string, kind: string>>"
    )
    return aggregate(
        rule_array,
        struct(sequence.alias("rest"), empty_matches.alias("matched")),
        apply_rule,
        build_result,
    )
