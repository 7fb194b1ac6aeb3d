"""Dictionary-encode tokenized texts within a task, so each distinct token is processed only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from millrace.llm.frames import with_struct_fields
from millrace.settings import as_struct

# Texts are tokenized this many bytes at a time to bound memory usage per task.
SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenized texts. Text ``i`` consists of the vocabulary entries ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Tokens:
        """Tokenize texts on ASCII whitespace. Texts must not be null."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(token_lists.flatten())
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        ).without_empty()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each vocabulary entry."""
        return np.bincount(self.ids, minlength=len(self.vocabulary))

    def without_empty(self) -> Tokens:
        empty = np.flatnonzero(
            (pc.binary_length(self.vocabulary).to_numpy() == 0)[self.ids]
        )
        return Tokens(
            self.vocabulary,
            np.delete(self.ids, empty),
            self.offsets - np.searchsorted(empty, self.offsets),
        )

    def lower(self) -> Tokens:
        return Tokens(pc.utf8_lower(self.vocabulary), self.ids, self.offsets)

    def words(self) -> Tokens:
        """Extract runs of letters, including their combining marks, from the tokens."""
        has_non_alpha = pc.invert(pc.utf8_is_alpha(self.vocabulary))
        cleaned = pc.replace_substring_regex(
            self.vocabulary.filter(has_non_alpha), r"(?:^\pM|[^\pL\pM])\PL*", " "
        )
        return self.respelled(has_non_alpha, cleaned)

    def respelled(self, mask: pa.Array, replacements: pa.Array) -> Tokens:
        """Replace the vocabulary entries selected by ``mask``. Each replacement may contain any number of tokens."""
        subtokens = Tokens.split(
            pc.replace_with_mask(self.vocabulary, mask, replacements)
        )
        sizes = np.diff(subtokens.offsets)[self.ids]
        ids = subtokens.ids[ranges(subtokens.offsets[self.ids], sizes)]
        return Tokens(subtokens.vocabulary, ids, sizes_to_offsets(sizes)[self.offsets])

    def joined(self) -> pa.Array:
        """Join each text's tokens with single spaces."""
        token_lists = pa.LargeListArray.from_arrays(
            self.offsets.astype(np.int64), self.vocabulary.take(self.ids)
        )
        return pc.binary_join(token_lists, pa.scalar(" ", self.vocabulary.type))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_slices(texts: pa.Array, slice_bytes: int | None = None) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``slice_bytes`` in size plus at most one text."""
    slice_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // (
        slice_bytes or SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])
    # Executors keep idle Python workers alive, so release the memory used by the last batch.
    pa.default_memory_pool().release_unused()


def with_text_fields(
    df: DataFrame,
    text: Column,
    schema: str,
    compute_fields: Callable[[pa.Array], list],
    slice_bytes: int | None = None,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute_fields`` takes a slice of texts and returns one array per column."""
    struct = as_struct(schema)
    arrow_type = to_arrow_type(struct)

    def process_slice(texts: pa.Array) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(compute_fields(texts), arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            process_slice(texts[text_slice])
            for text_slice in iter_slices(texts, slice_bytes)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    return with_struct_fields(df, arrow_udf(process_batch, struct)(text), struct.names)
