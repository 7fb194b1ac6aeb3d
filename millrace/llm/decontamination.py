"""Detect benchmark passages in training text, even when some of their words have been substituted.

Words are hashed with spaced seeds: masks that ignore some positions (Ma, Tromp and Li, "PatternHunter",
2002). Matching seeds yield candidate alignments, and each is verified word by word around its hit. The masks are
validated to be lossless: they miss no match that verification would accept. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    nullifzero,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from millrace.functions.columns import is_true, let, with_column_evaluated_once
from millrace.llm.frames import (
    BloomFilter,
    MaterializedTable,
    top_level_column,
    remove_rows,
    row_key,
    materialize,
    summarize,
    text_or_empty,
    unique_column_name,
)
from millrace.settings import require

# Chinese and Japanese are written without spaces, so each character is tokenized as one word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"
# Seeds are extracted from overlapping chunks of this many words, which bounds row size regardless of text length.
_CHUNK_WORDS = 512


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for a leak: ``window`` aligned words, of which at most ``substitutions`` differ or are missing.

    The default is 13 matching words out of 17, which covers every exact 13-gram match. An item shorter than the
    window must match in full, with only as many substitutions as the masks are guaranteed to tolerate. Very short
    phrases occur in clean text by chance, so set ``min_item_words`` to ignore items with fewer words than that.
    """

    window: int = 17
    substitutions: int = 4
    min_item_words: int = 1
    masks: tuple[str, ...] = ("1110111", "111001011", "1101001011", "1110000001011")

    def __post_init__(self) -> None:
        require(
            0 <= self.substitutions < self.window <= 32,
            "the window must exceed substitutions, up to 32 words",
        )
        require(
            0 < self.min_item_words <= self.window,
            "min_item_words must be between 1 and the window",
        )
        is_well_formed = all(
            mask[:1] == mask[-1:] == "1" and set(mask) <= {"0", "1"}
            for mask in self.masks
        )
        require(
            self.masks and is_well_formed,
            "a mask consists of 1 and 0, and begins and ends with 1",
        )
        is_lossless = self._sees_through(self.window, self.substitutions)
        require(
            is_lossless,
            "these masks would miss some overlaps; use more or lighter masks",
        )

    def _sees_through(self, num_words: int, substitutions: int) -> bool:
        """Return whether some mask matches within ``num_words`` words for every placement of the substitutions."""
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(num_words - len(mask) + 1)
        ]
        mismatch_masks = (
            sum(1 << pos for pos in positions)
            for positions in combinations(range(num_words), substitutions)
        )
        return all(
            any(not seed & mismatches for seed in shifted_masks)
            for mismatches in mismatch_masks
        )

    @cached_property
    def matches_needed(self) -> dict[int, int]:
        """The number of matching words required, keyed by item length in words, up to the window size."""
        substitution_counts = range(self.substitutions, -1, -1)
        item_lengths = range(self.min_item_words, self.window + 1)
        return {
            n: n
            - next(
                (k for k in substitution_counts if k < n and self._sees_through(n, k)),
                0,
            )
            for n in item_lengths
        }


@dataclass(frozen=True)
class Leaks:
    """Passages found in documents, and the classes of benchmark items they match.

    ``passages`` has the columns of :func:`find_overlaps` plus ``class_id``. Its ``item_id`` is the smallest in the
    class, and its positions span words shared by the whole class. ``classes (class_id, item_id)`` lists the members.
    An item with a shared instruction and a unique question belongs to both a large class and a singleton class.
    """

    passages: DataFrame
    classes: DataFrame


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return one row per leak: ``id``, ``row_key``, ``item_id``, ``first_word``, ``last_word`` and ``matches``.

    Words are sequences of letters and digits, compared in lowercase. The two zero-based positions span the
    document's matching words, and ``matches`` is the match count in the best window. Null and empty texts on
    either side never match. Duplicate documents and duplicate items count once.

    Use this detailed output to inspect selected documents. For a whole corpus, use :func:`find_leaks`.
    """
    benchmark_seeds, mask_groups = _build_benchmark_seeds(
        benchmark, overlap, item_key, item_text
    )
    hit_dfs = (
        _find_seed_hits(docs, benchmark_seeds, overlap, masks, key, text).join(
            benchmark_seeds.table, "seed"
        )
        for masks in mask_groups
    )
    return _merge_alignments(
        reduce(
            DataFrame.union,
            (
                _filter_confirmed_hits(_with_match_bitmask(hits), overlap)
                for hits in hit_dfs
            ),
        ),
        "item_id",
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> Leaks:
    """Find the same document-item matches as :func:`find_overlaps`, without a row per item that shares a passage.

    Benchmarks repeat instructions across thousands of items, and a document that quotes one matches them all. Items
    with the same run of words around a seed are therefore verified together, on the words they share. If those are
    enough, the hit is attributed to the whole class. Items are compared individually only when their differing words
    could change the result. Null, empty and duplicate rows are handled as in :func:`find_overlaps`. The documents
    are read eagerly, once.
    """
    benchmark_seeds, mask_groups = _build_benchmark_seeds(
        benchmark, overlap, item_key, item_text
    )
    run_members = materialize(
        _with_run_hashes(benchmark_seeds.table, overlap), "benchmark-runs"
    ).table
    run_summaries = materialize(
        _aggregate_runs(run_members, overlap), "benchmark-cores"
    ).table

    def find_candidates(masks: Sequence[str]) -> DataFrame:
        compared = _with_match_bitmask(
            _find_seed_hits(docs, benchmark_seeds, overlap, masks, key, text).join(
                run_summaries, "seed"
            )
        )
        candidates = compared.filter(
            _max_window_matches(col("equal").bitwiseOR(col("varied")), overlap)
            >= col("needed")
        )
        is_ambiguous = _max_window_matches(col("equal"), overlap) < col("needed")
        return candidates.withColumn(
            "doc_words", when(is_ambiguous, col("doc_words"))
        ).drop("seed", "item_words", "varied")

    hits = materialize(
        reduce(DataFrame.union, map(find_candidates, mask_groups)), "benchmark-hits"
    ).table
    class_hits = hits.filter(col("doc_words").isNull()).drop("doc_words")
    ambiguous_hits = hits.filter(col("doc_words").isNotNull()).select(
        "id", "row_key", "position", "doc_words", "run"
    )
    item_hits = _with_match_bitmask(ambiguous_hits.join(run_members, "run")).withColumn(
        "class_id", xxhash64("item_id")
    )
    alignments = _merge_alignments(
        _filter_confirmed_hits(
            class_hits.union(item_hits.select(class_hits.columns)), overlap
        ),
        "class_id",
        "item_id",
    )
    passages = materialize(alignments, "leaks").table

    class_ids = explode(array("class_id", xxhash64("item_id"))).alias("class_id")
    classes = (
        run_members.join(run_summaries.select("run", "class_id"), "run")
        .select(class_ids, "item_id")
        .distinct()
    )
    return Leaks(
        passages, classes.join(passages.select("class_id").distinct(), "class_id")
    )


def mark_contaminated(
    docs: DataFrame, overlaps: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` found in the text, and the ``longest_overlap`` in words."""
    return _mark_contamination(docs, overlaps, key, text, item_ids="item_id")


def mark_leaks(
    docs: DataFrame, leaks: Leaks, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Like :func:`mark_contaminated`, but also add ``class_ids``; ``item_ids`` holds the smallest item of each class.

    Each class is listed in full only once, in the ``members (class_id, item_id)`` of the first matching document.
    """
    first_docs = summarize(
        leaks.passages, "class_id", F.min(struct("id", "row_key")).alias("first")
    )
    class_members = leaks.classes.join(first_docs, "class_id").select(
        "first.*", struct("class_id", "item_id").alias("member")
    )
    overlaps = leaks.passages.unionByName(class_members, allowMissingColumns=True)
    return _mark_contamination(
        docs,
        overlaps,
        key,
        text,
        item_ids="item_id",
        class_ids="class_id",
        members="member",
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove the documents listed in ``overlaps``, which may also be the ``passages`` from :func:`find_leaks`."""
    contaminated_keys = overlaps.select(
        "id", "row_key", lit(False).alias("keep_one")
    ).distinct()
    return remove_rows(docs, contaminated_keys, key=key, text=text)


def _mark_contamination(
    docs: DataFrame, overlaps: DataFrame, key: str, text: str, **array_cols: str
) -> DataFrame:
    """Add ``contaminated``, ``longest_overlap`` and one array column per entry in ``array_cols``.

    Each entry maps an output name to the ``overlaps`` column whose sorted distinct values it collects.
    """
    join_key_col = unique_column_name(docs, "which")
    summary_col = unique_column_name(docs, "found")
    summary = struct(
        *(
            sort_array(collect_set(source_col)).alias(name)
            for name, source_col in array_cols.items()
        ),
        F.max(col("last_word") - col("first_word") + 1).alias("longest_overlap"),
    )
    doc_summaries = overlaps.groupBy("id", "row_key").agg(summary.alias(summary_col))
    keyed_docs = docs.withColumn(
        join_key_col,
        struct(top_level_column(key).alias("id"), row_key(key, text).alias("row_key")),
    )
    output_cols = {
        "contaminated": col(summary_col).isNotNull(),
        **{name: coalesce(col(summary_col)[name], array()) for name in array_cols},
        "longest_overlap": zeroifnull(col(summary_col)["longest_overlap"]),
    }
    joined = keyed_docs.join(
        doc_summaries.select(struct("id", "row_key").alias(join_key_col), summary_col),
        join_key_col,
        "left",
    )
    return joined.withColumns(output_cols).drop(join_key_col, summary_col)


def _build_benchmark_seeds(
    benchmark: DataFrame, overlap: OverlapConfig, key: str, text: str
) -> tuple[MaterializedTable, list[Sequence[str]]]:
    """Return the benchmark seeds with their context words, and the masks for each pass over the documents."""
    # An item shorter than every mask gets a contiguous (all-ones) mask of its own length.
    word_count = size(_words(text))
    min_mask_length = min(map(len, overlap.masks))
    short_lengths = benchmark.agg(
        collect_set(
            when(
                word_count.between(overlap.min_item_words, min_mask_length - 1),
                word_count,
            )
        )
    ).first()[0]
    item_seeds = _extract_seeds(
        benchmark, text, overlap, overlap.masks, item_id=top_level_column(key)
    )
    contiguous_masks = ["1" * length for length in sorted(short_lengths)]
    for mask in contiguous_masks:
        item_seeds = item_seeds.union(
            _extract_seeds(
                benchmark.filter(word_count == len(mask)),
                text,
                overlap,
                [mask],
                item_id=top_level_column(key),
            )
        )
    required_matches = lit(
        [overlap.matches_needed.get(length, 0) for length in range(overlap.window + 1)]
    )
    eligible_seeds = item_seeds.filter(col("words") >= overlap.min_item_words).select(
        "seed",
        "item_id",
        col("position").alias("item_position"),
        get(required_matches, least("words", lit(overlap.window))).alias("needed"),
        _context_words(overlap).alias("item_words"),
    )
    # Contiguous masks run in a separate pass; more masks in one pass would generate code too large to compile.
    return materialize(eligible_seeds.distinct(), "benchmark-seeds"), [
        masks for masks in (overlap.masks, contiguous_masks) if masks
    ]


def _find_seed_hits(
    docs: DataFrame,
    benchmark_seeds: MaterializedTable,
    overlap: OverlapConfig,
    masks: Sequence[str],
    key: str,
    text: str,
) -> DataFrame:
    """Return the document seeds that pass a Bloom filter on ``benchmark_seeds``, with their context words."""
    doc_seeds = _extract_seeds(
        docs, text, overlap, masks, id=top_level_column(key), row_key=row_key(key, text)
    )
    candidates, _ = BloomFilter(benchmark_seeds, "seed").split(doc_seeds, "seed")
    return candidates.select(
        "id", "row_key", "seed", "position", _context_words(overlap).alias("doc_words")
    )


def _with_run_hashes(seeds: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Add ``run``, a hash of the ``needed`` consecutive words around a seed that are shared by the most items."""
    seeds_with_counts = seeds.join(
        summarize(seeds, "seed", count("*").alias("holders")), "seed"
    )
    min_start = when(col("holders") > 1, overlap.window + 1 - col("needed")).otherwise(
        overlap.window
    )
    run_words = F.slice("item_words", "start", "needed")
    starts = seeds_with_counts.withColumn(
        "start", explode(sequence(min_start, lit(overlap.window)))
    )
    runs = starts.withColumn("run", xxhash64("seed", "needed", "start", run_words))
    runs_with_counts = runs.join(
        summarize(runs, "run", count("*").alias("sharers")), "run"
    )
    best_run = F.max(struct(size(array_compact(run_words)), "sharers", "run"))["run"]
    return runs_with_counts.groupBy(*seeds.columns).agg(best_run.alias("run"))


def _aggregate_runs(run_members: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return each run's class, first item, shared ``item_words``, and ``varied`` bitmask of differing positions."""
    words = [
        zeroifnull(get("item_words", pos)) for pos in range(2 * overlap.window - 1)
    ]
    shared_words = array(
        *(when(F.min(word) == F.max(word), nullifzero(F.min(word))) for word in words)
    )
    varied_bits = sum(
        when(F.min(word) < F.max(word), 1 << pos).otherwise(0).cast("long")
        for pos, word in enumerate(words)
    )
    first_item = F.min(struct("item_id", "item_position")).alias("first")
    run_summaries = run_members.groupBy("run", "seed", "needed").agg(
        first_item, shared_words.alias("item_words"), varied_bits.alias("varied")
    )
    run_items = run_members.select("run", "item_id").distinct()
    classes = run_items.groupBy("run").agg(
        bit_xor(xxhash64("item_id")).alias("class_id")
    )
    return run_summaries.join(classes, "run").select("*", "first.*").drop("first")


def _words(text: str) -> Column:
    return regexp_extract_all(lower(text_or_empty(text)), lit(_WORD_PATTERN), 0)


def _extract_seeds(
    df: DataFrame,
    text: str,
    overlap: OverlapConfig,
    masks: Sequence[str],
    **passthrough_cols: Column,
) -> DataFrame:
    """Return a ``seed`` for each mask and each ``position`` where it fits, with its word-hash chunk (``stretch``)."""
    margin = overlap.window - 1
    padding = array_repeat(lit(None).cast("long"), margin)
    padded_hashes = concat(
        padding, transform(_words(text), lambda word: xxhash64(word)), padding
    )

    def split_into_chunks(hashes: Column) -> Column:
        word_count = size(hashes) - 2 * margin
        starts = sequence(lit(0), greatest(word_count - 1, lit(0)), lit(_CHUNK_WORDS))
        return transform(
            starts,
            lambda start: struct(
                word_count.alias("words"),
                start.alias("start"),
                F.slice(hashes, start + 1, _CHUNK_WORDS + 2 * margin).alias("stretch"),
            ),
        )

    def compute_seed(mask: str) -> Column:
        selected_words = (
            get("stretch", col("offset") + margin + pos)
            for pos, bit in enumerate(mask)
            if bit == "1"
        )
        return when(
            col("position") + len(mask) <= col("words"),
            xxhash64(lit(int(mask, 2)), *selected_words),
        )

    chunks = df.select(
        *(value.alias(name) for name, value in passthrough_cols.items()),
        inline(let(padded_hashes, split_into_chunks)),
    )
    last_offset = greatest(
        least(col("words") - col("start"), lit(_CHUNK_WORDS)) - 1, lit(0)
    )
    with_offsets = chunks.withColumn("offset", explode(sequence(lit(0), last_offset)))
    with_positions = with_offsets.withColumn("position", col("start") + col("offset"))
    seeds = array(*map(compute_seed, masks))
    return with_positions.withColumn("seed", explode(seeds)).filter(
        col("seed").isNotNull()
    )


def _context_words(overlap: OverlapConfig) -> Column:
    """Return the words covered by all windows that contain ``position``, null-padded beyond the ends of the text."""
    return F.slice("stretch", col("offset") + 1, 2 * overlap.window - 1)


def _with_match_bitmask(hits: DataFrame) -> DataFrame:
    """Add ``equal``, a bitmask whose bit ``n`` is set if the document and item match at context word ``n``.

    Whole-stage codegen does not cross a higher-order function, so this comparison also separates verification from
    seeding. Together they are too large to compile, and without codegen seeding copies a whole chunk for every seed.
    """
    match_flags = zip_with(
        "doc_words",
        "item_words",
        lambda doc_word, item_word: is_true(doc_word == item_word).cast("long"),
    )
    bitmask = aggregate(
        reverse(match_flags),
        lit(0).cast("long"),
        lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit),
    )
    return with_column_evaluated_once(hits, "equal", bitmask)


def _window_bitmasks(bits: Column, overlap: OverlapConfig) -> list[Column]:
    return [
        bits.bitwiseAND(((1 << overlap.window) - 1) << start)
        for start in range(overlap.window)
    ]


def _max_window_matches(bits: Column, overlap: OverlapConfig) -> Column:
    return greatest(lit(0), *map(bit_count, _window_bitmasks(bits, overlap)))


def _filter_confirmed_hits(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Keep the hits that fall in a window with enough matching words."""
    windows = _window_bitmasks(col("equal"), overlap)
    max_matches = _max_window_matches(col("equal"), overlap)
    passing_windows = (
        when(bit_count(window) >= col("needed"), window).otherwise(0)
        for window in windows
    )
    confirmed = hits.withColumn("matches", max_matches).filter(
        col("matches") >= col("needed")
    )
    covered = col("covered")
    base_position = col("position") - overlap.window
    return confirmed.withColumn(
        "covered", reduce(Column.bitwiseOR, passing_windows)
    ).withColumns(
        {
            "first_word": base_position + bit_count(covered.bitwiseXOR(covered - 1)),
            "last_word": base_position + F.length(F.bin(covered)),
        }
    )


def _merge_alignments(confirmed: DataFrame, *item_cols: str) -> DataFrame:
    """Merge the hits that align the same item with the same document at the same offset."""
    shift = (col("position") - col("item_position")).alias("shift")
    span_aggs = F.min("first_word").alias("first_word"), F.max("last_word").alias(
        "last_word"
    )
    alignments = confirmed.groupBy("id", "row_key", *item_cols, shift)
    return alignments.agg(*span_aggs, F.max("matches").alias("matches")).drop("shift")
