"""Detect spaces that may have been inserted inside a word, as in "id iot".

Every space between two letters a-z is a branch in the lattice, but decoding whole texts one character at a time
would be slow. A character 4-gram model has only three characters of context, so removing a space affects only the
nearby transitions. If the gain is less than the cost for every interpretation of the neighboring spaces, the
lowest-cost path must keep the space. This check is vectorized over all spaces, and only the few left are decoded.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.tokens import Tokens, sizes_to_offsets

# Noisy-channel cost of a space inside a word, as a negative log probability.
SPLIT_COST = 7.0
_CONTEXT_CHARS = 3
_ROUNDING_TOLERANCE = 1e-3


def space_candidates(span: str, at: int) -> list[tuple[str, float]]:
    """Return one column of the spacing lattice: the ``(replacement, cost)`` candidates for ``span[at]``."""
    neighbors = span[at - 1 : at + 2 : 2] if 0 < at < len(span) - 1 else ""
    is_removable = span[at] == " " and neighbors.isascii() and neighbors.isalpha()
    return [(span[at], 0.0), ("", SPLIT_COST)] if is_removable else [(span[at], 0.0)]


class SpacePruner:
    """Prunes candidate spaces that no lowest-cost path would remove.

    ``alphabet`` is a space, then a-z, then any additional letters, and ``to_symbol`` maps a character to its
    symbol. ``costs[a, b, c, d]`` is the cost of symbol ``d`` given the previous three, of which only those after the
    last space matter. One extra, final symbol represents letters outside the alphabet; its costs are NaN.
    """

    def __init__(
        self, alphabet: str, costs: np.ndarray, to_symbol: Callable[[str], str]
    ):
        self._codes = {symbol: code for code, symbol in enumerate(alphabet)}
        self._costs, self._symbol_of = costs, to_symbol

    def doubtful(self, tokens: Tokens) -> np.ndarray:
        """Return the sorted indices of tokens that may continue the previous word. Tokens must not contain spaces."""
        symbols, starts = self._spell(tokens)
        is_token_start = np.zeros(len(symbols), bool)
        is_token_start[starts] = True
        is_ascii_letter = (symbols > 0) & (symbols <= len(ascii_lowercase))
        candidates = np.flatnonzero(
            is_ascii_letter[starts - 1] & is_ascii_letter[starts]
        )
        spaces = starts[candidates]
        windows = np.stack(
            [symbols[spaces + step] for step in range(-_CONTEXT_CHARS, _CONTEXT_CHARS)]
        )
        # A word may begin or end at any nearby space, or extend beyond the context window.
        is_boundary = {
            step: is_token_start[spaces + step] | (abs(step) == _CONTEXT_CHARS)
            for step in (-3, -2, -1, 1, 2, 3)
        }
        is_ambiguous = np.zeros(len(candidates), bool)
        for left, right in product(range(1, _CONTEXT_CHARS + 1), repeat=2):
            indices = np.flatnonzero(is_boundary[-left] & is_boundary[right])
            context = windows.take(indices, axis=1)
            context[: _CONTEXT_CHARS - left] = context[_CONTEXT_CHARS + right :] = 0
            is_ambiguous[
                indices[~(self._gain(*context) < SPLIT_COST - _ROUNDING_TOLERANCE)]
            ] = True
        return candidates[is_ambiguous]

    def _gain(self, *context: np.ndarray) -> np.ndarray:
        """Return the model cost of ``abc xyz`` minus the cost of ``abcxyz``."""
        cost, (a, b, c, x, y, z) = self._costs, context
        cost_with_space = (
            cost[..., 0][a, b, c]
            + cost[0, 0, 0][x]
            + cost[0, 0][x, y]
            + cost[0][x, y, z]
        )
        return cost_with_space - cost[a, b, c, x] - cost[b, c, x, y] - cost[c, x, y, z]

    def _spell(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbol codes of all tokens, zero-padded around each text, and token start offsets."""
        vocab_text = "".join(tokens.vocabulary.to_numpy(zero_copy_only=False))
        chars = pc.dictionary_encode(
            np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32)
        )
        lookup = [
            self._codes.get(self._symbol_of(chr(cp)), len(self._codes))
            for cp in chars.dictionary.to_pylist()
        ]
        codes = np.array(lookup, np.uint8)[chars.indices.to_numpy()]
        entries = pa.LargeListArray.from_arrays(
            sizes_to_offsets(pc.utf8_length(tokens.vocabulary).to_numpy()), codes
        )
        encoded_tokens = entries.take(tokens.ids)
        symbols = encoded_tokens.flatten().to_numpy()
        offsets = encoded_tokens.offsets.to_numpy()
        padded = np.insert(
            symbols, np.repeat(offsets[tokens.offsets], _CONTEXT_CHARS), 0
        )
        return padded, offsets[:-1] + _CONTEXT_CHARS * (tokens.owners() + 1)
