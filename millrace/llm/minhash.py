"""Shingling, MinHash LSH half keys, and exact Jaccard comparison within a bounded tile of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.components import find_component_roots
from millrace.llm.tokens import Tokens, sizes_to_offsets
from millrace.settings import require

_PRODUCT_COLUMNS = 1024


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold and LSH candidate generation scheme for near-duplicate detection.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. Each text has ``half_keys`` short signatures of ``hashes_per_half`` minhashes, and every pair of
    signatures forms the key for one hash table (Andoni and Indyk, 2006). With the defaults, 48 minhashes cover
    120 tables, where standard banding would need 720.
    """

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 16
    hashes_per_half: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            self.shingle_words > 0 and 0 < self.percent <= 100,
            "bad shingle length or similarity",
        )
        require(
            self.half_keys > 1 and self.hashes_per_half > 0,
            "a table key needs two half keys with hashes",
        )

    def candidate_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share a bucket (at least two half keys match)."""
        p_match = similarity**self.hashes_per_half
        return (
            1
            - (1 - p_match) ** self.half_keys
            - self.half_keys * p_match * (1 - p_match) ** (self.half_keys - 1)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        A text with fewer than ``shingle_words`` words yields one shingle; an empty text yields none.
        """
        words = Tokens.split(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[words.ids]
        # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
        pad_width = self.shingle_words - 1
        padded = np.insert(hashes, np.repeat(words.offsets[1:], pad_width), 0)
        shingles = _combine_hashes(
            [padded[i : len(padded) - pad_width + i] for i in range(self.shingle_words)]
        ).view(np.int64)
        lengths = np.diff(words.offsets)
        starts = words.offsets[:-1] + pad_width * np.arange(len(words))
        ends = starts + np.maximum(lengths - pad_width, lengths > 0)
        return [
            _distinct(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def sketch(self, texts: pa.Array) -> list:
        """Return the size, 128-bit digest and half keys of each text's shingle set."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets).view(np.uint64)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        signatures = np.empty((len(starts), self.half_keys), np.uint64)
        for key_index in range(self.half_keys):
            factors = (
                xxhash.xxh64_intdigest(f"{self.seed} {key_index} {i}") | 1
                for i in range(self.hashes_per_half)
            )
            signatures[:, key_index] = _combine_hashes(
                [
                    np.minimum.reduceat(shingles * np.uint64(factor), starts)
                    for factor in factors
                ]
            )
        keys = pa.ListArray.from_arrays(
            sizes_to_offsets((sizes > 0) * self.half_keys),
            signatures.view(np.int64).ravel(),
        )
        return [
            sizes,
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
            keys,
        ]

    def link(self, texts: pa.Array) -> np.ndarray:
        """Cluster ``texts`` by exact Jaccard similarity and return the smallest index in each text's component."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        intersections = _count_pairwise_intersections(np.concatenate(sets), sizes)
        adjacency = (intersections > 0) & (
            100 * intersections
            >= self.percent * (sizes[:, None] + sizes - intersections)
        )
        return find_component_roots(len(sets), *np.nonzero(np.triu(adjacency, 1)))


def _combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine the arrays element-wise into well-mixed, order-dependent hashes."""
    combined = np.zeros_like(hash_arrays[0])
    for hashes in hash_arrays:
        combined += hashes
        combined *= np.uint64(0x9E3779B97F4A7C15)
    combined ^= combined >> np.uint64(31)
    return combined


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def _count_pairwise_intersections(
    shingles: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of sets by multiplying the incidence matrix by its transpose.

    Shingles that occur in only one set are skipped. The rest are processed in column chunks, in order of first
    appearance, so each chunk involves few sets unless the sets are actually similar.
    """
    columns = pc.dictionary_encode(pa.array(shingles)).indices.to_numpy()
    is_shared = np.bincount(columns) > 1
    shared_indices = np.flatnonzero(is_shared[columns])
    rows = np.repeat(np.arange(len(sizes)), sizes)[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[columns[shared_indices]]
    chunk_ids, local_columns = np.divmod(columns, _PRODUCT_COLUMNS)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for chunk in np.split(
        np.argsort(chunk_ids, kind="stable"), np.cumsum(np.bincount(chunk_ids))[:-1]
    ):
        set_indices, local_rows = np.unique(rows[chunk], return_inverse=True)
        incidence = np.zeros((len(set_indices), _PRODUCT_COLUMNS), np.float32)
        incidence[local_rows, local_columns[chunk]] = 1
        intersections[np.ix_(set_indices, set_indices)] += (
            incidence @ incidence.T
        ).astype(np.int64)
    return intersections
