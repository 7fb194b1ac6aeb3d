"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill (Bavarian et al., 2022).

Two seeded random draws select the unit indices at which to split each text. A skip list converts those to character
offsets within the task that reads the text, and Spark splits and concatenates the parts. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from millrace.functions.columns import any_of, with_column_evaluated_once
from millrace.llm.frames import top_level_column, text_or_empty, unique_column_name
from millrace.llm.skip_list import SkipList
from millrace.llm.tokens import sizes_to_offsets, iter_slices
from millrace.settings import require, require_one_of

PLAIN, PSM, SPM = "plain", "psm", "spm"
# A token is a run of the letters A-Z and a-z, or any other single character. A line includes its line feed.
UNITS = ("token", "character", "line")


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: split ``percent`` of texts at ``unit`` boundaries; ``spm_percent`` of those go suffix-first."""

    percent: int = 90
    spm_percent: int = 20
    unit: str = "token"
    seed: int = 1
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"

    def __post_init__(self) -> None:
        require_one_of("unit", self.unit, UNITS)
        require(
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100,
            "shares are percentages",
        )
        require(
            not any(left in right for left, right in permutations(self.marks, 2)),
            "a mark is part of another",
        )
        pairs = product(self.marks, repeat=2)
        has_overlap = any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        )
        require(
            not has_overlap,
            "a mark ends as one begins, so the text beside it could complete a false mark",
        )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.middle_mark, self.suffix_mark


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the FIM-formatted ``output``, its ``form``, the unit count ``n``, ``prefix_chars`` and ``middle_chars``.

    The ``psm`` form is prefix, suffix, middle, each preceded by its sentinel; ``spm`` puts the suffix first. A text
    stays ``plain``, with null lengths, if it is not sampled, is null or empty, or contains a sentinel. Any part may
    be empty; the middle is empty when the split points are equal. The random draws are the first four 32-bit words
    of the SHA-256 of ``<seed>:<id>``, with a null id treated as empty, so reruns and duplicate rows split identically.
    """
    content = text_or_empty(text)
    temp_col = unique_column_name(docs, "cuts")
    digest = sha2(concat(lit(f"{config.seed}:"), text_or_empty(key)), 256)
    draws = [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    start = top_level_column(temp_col)["start"]
    end = top_level_column(temp_col)["end"]

    apply_fim = (
        (content != "")
        & (draws[2] % 100 < config.percent)
        & ~any_of(map(content.contains, config.marks))
    )
    is_spm = draws[3] % 100 < config.spm_percent
    parts = (
        F.left(content, start),
        substr(content, start + 1, end - start),
        substr(content, end + 1),
    )
    prefix, middle, suffix = (
        concat(lit(sentinel), part) for sentinel, part in zip(config.marks, parts)
    )
    fim_text = when(is_spm, concat(suffix, prefix, middle)).otherwise(
        concat(prefix, suffix, middle)
    )
    new_columns = {
        "n": top_level_column(temp_col)["units"].cast("long"),
        "form": when(~apply_fim, PLAIN).when(is_spm, SPM).otherwise(PSM),
        "prefix_chars": when(apply_fim, start).cast("long"),
        "middle_chars": when(apply_fim, end - start).cast("long"),
        "output": when(apply_fim, fim_text).otherwise(content),
    }
    return (
        with_column_evaluated_once(
            docs, temp_col, _compute_split_points(content, *draws[:2], config.unit)
        )
        .withColumns(new_columns)
        .drop(temp_col)
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of :func:`fill_in_middle`."""

    def extract_part(sentinel: str) -> Column:
        tail = substring_index(output, sentinel, -1)
        other_sentinels = (other for other in config.marks if other != sentinel)
        return reduce(
            lambda acc, other: substring_index(acc, other, 1), other_sentinels, tail
        )

    return when(form == PLAIN, output).otherwise(
        concat(*map(extract_part, config.marks))
    )


def _compute_split_points(
    text: Column, first_draw: Column, second_draw: Column, unit: str
) -> Column:
    """Return a struct with the number of ``units`` and the middle's ``start`` and ``end`` code point offsets."""

    def locate_batch(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draws, second_draws])
        result = np.empty((3, len(texts)), np.int32)
        for rows in iter_slices(texts):
            result[:, rows] = _locate_split_points(texts[rows], draws[:, rows], unit)
        return pa.StructArray.from_arrays(list(result), ["units", "start", "end"])

    return arrow_udf(locate_batch, "struct<units:int, start:int, end:int>")(
        text, first_draw, second_draw
    )


def _locate_split_points(texts: pa.Array, draws: np.ndarray, unit: str) -> np.ndarray:
    """Return unit counts and split offsets, using a single skip list over the concatenated ``texts``."""
    text_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    is_unit_start = np.append(_find_unit_starts(_first_bytes(texts), unit), True)
    is_unit_start[text_starts] = True
    unit_starts = np.flatnonzero(is_unit_start)
    first_ranks = np.searchsorted(unit_starts, text_starts)
    unit_counts = np.diff(first_ranks)
    ranks = first_ranks[:-1] + np.sort(draws % (unit_counts + 1), axis=0)
    offsets = SkipList(np.diff(unit_starts)).code_points_before(ranks.ravel())
    return np.vstack([unit_counts, offsets.reshape(ranks.shape) - text_starts[:-1]])


def _first_bytes(texts: pa.Array) -> np.ndarray:
    """Return the leading UTF-8 byte of each code point, which is enough to identify ASCII characters."""
    num_bytes = pc.sum(pc.binary_length(texts)).as_py()
    data = np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, num_bytes)
    return data[data & 0xC0 != 0x80]


def _find_unit_starts(lead_bytes: np.ndarray, unit: str) -> np.ndarray:
    is_start = np.ones(len(lead_bytes), bool)
    if unit == "token":
        lowercased = lead_bytes | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        is_start[1:] = ~(is_letter[1:] & is_letter[:-1])
    elif unit == "line":
        is_start[1:] = lead_bytes[:-1] == ord("\n")
    return is_start
