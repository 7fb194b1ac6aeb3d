"""Similarity self-join of a bounded tile of ordered sets, by traversing their prefix tree against itself.

Each set is encoded as an integer bitmask, most frequent element first, so similar sets share long prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Subtree(NamedTuple):
    """The sets that match ``path`` in all but its last ``open_bits`` bits. ``members`` is a bitmask of their indices.

    ``longest`` is their maximum popcount, and ``smallest`` is their minimum set size.
    """

    path: int
    open_bits: int
    members: int
    longest: int
    smallest: int
    children: tuple[Subtree, ...] = ()


class PrefixTree:
    """Path-compressed trie of ``sets``. ``sizes`` holds the full set sizes, including elements unique to one set."""

    def __init__(self, sets: Sequence[int], sizes: Sequence[int], percent: int):
        self.visits = 0
        self._percent = percent
        self._leaves = [
            Subtree(bits, 0, 1 << i, bits.bit_count(), sizes[i])
            for i, bits in enumerate(sets)
        ]
        self._forks = _build_internal_nodes(sorted(self._leaves))
        self._leaders = list(range(len(sets)))
        self._clusters = [leaf.members for leaf in self._leaves]

    def links(self) -> Iterator[tuple[int, int, int]]:
        """Yield both set indices and their overlap for each edge of a spanning forest of the similarity graph."""
        if self._forks:
            # Most variants of a text match the least edited one, so joining it first avoids comparing them pairwise.
            pivot = max(self._leaves, key=lambda leaf: leaf.longest**2 / leaf.smallest)
            yield from self._join(pivot, self._forks[-1])
        for node in self._forks:
            yield from self._join(*node.children)

    def _join(self, left: Subtree, right: Subtree) -> Iterator[tuple[int, int, int]]:
        """Traverse both subtrees in lockstep. The overlap of their prefixes applies to every set below them."""
        stack = [
            (left, right, max(left.path.bit_length(), right.path.bit_length()), 0, 0, 0)
        ]
        while stack:
            left, right, parent_level, overlap, left_seen, right_seen = stack.pop()
            left_root = self._leader(left)
            if not (left.members | right.members) & ~self._clusters[left_root]:
                continue
            self.visits += 1
            level = max(left.open_bits, right.open_bits)
            edge_mask = (1 << parent_level - level) - 1
            left_edge = left.path >> level & edge_mask
            right_edge = right.path >> level & edge_mask
            overlap += (left_edge & right_edge).bit_count()
            left_seen, right_seen = (
                left_seen + left_edge.bit_count(),
                right_seen + right_edge.bit_count(),
            )

            max_overlap = overlap + min(
                left.longest - left_seen, right.longest - right_seen
            )
            if 100 * max_overlap < self._percent * (
                left.smallest + right.smallest - max_overlap
            ):
                continue
            if left.children and left.open_bits == level:
                stack += [
                    (child, right, level, overlap, left_seen, right_seen)
                    for child in left.children
                ]
            elif right.children:
                stack += [
                    (left, child, level, overlap, left_seen, right_seen)
                    for child in right.children
                ]
            else:
                right_root = self._leader(right)
                self._leaders[right_root] = left_root
                self._clusters[left_root] |= self._clusters[right_root]
                yield left.members.bit_length() - 1, right.members.bit_length() - 1, overlap

    def _leader(self, subtree: Subtree) -> int:
        """Return the union-find root of the cluster containing the subtree's last member."""
        index = subtree.members.bit_length() - 1
        parents = self._leaders
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index


def _build_internal_nodes(leaves: list[Subtree]) -> list[Subtree]:
    """Build internal nodes over sorted leaves, children first. Adjacent leaves branch at their first differing bit."""
    starting_at, ending_at = (
        [(leaf, i) for i, leaf in enumerate(leaves)] for _ in range(2)
    )
    branch_points = sorted(
        ((leaves[i].path ^ leaves[i + 1].path).bit_length(), i)
        for i in range(len(leaves) - 1)
    )
    nodes = []
    for open_bits, i in branch_points:
        (left, first), (right, last) = ending_at[i], starting_at[i + 1]
        max_popcount = max(left.longest, right.longest)
        min_size = min(left.smallest, right.smallest)
        nodes.append(
            Subtree(
                right.path,
                open_bits,
                left.members | right.members,
                max_popcount,
                min_size,
                (left, right),
            )
        )
        starting_at[first], ending_at[last] = (nodes[-1], last), (nodes[-1], first)
    return nodes
