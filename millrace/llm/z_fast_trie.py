"""A task-local subtree of a z-fast trie of conversations (Belazzougui, Boldi and Vigna, 2010)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Path(NamedTuple):
    """A conversation: the hash and text size in bytes of each prefix (empty prefix first), its id and copy count."""

    hashes: Sequence[bytes]
    sizes: Sequence[int]
    id: object
    copies: int


@dataclass(eq=False)
class Node:
    """A compacted node covering the turns at depths ``(top, depth]`` of the first ``path`` inserted through it."""

    path: Path
    top: int
    depth: int
    parent: Node | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved_below: int = 0

    def bytes_from(self, depth: int) -> int:
        return self.path.sizes[self.depth] - self.path.sizes[max(depth - 1, 0)]


def two_fattest(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class ZFastTrie:
    """The subtree rooted at ``stem``, the first ``depth`` turns of a path.

    Each node is indexed by its handle: the hash of its prefix at the two-fattest depth of its edge.
    """

    def __init__(self, path: Path, depth: int):
        self.stem = Node(path, -1, depth)
        self._by_handle: dict[bytes, Node] = {}
        self._by_first_turn: dict[bytes, Node] = {}

    def find_exit(self, path: Path) -> tuple[Node, int]:
        """Return the node and depth at which ``path`` ends or exits the trie, in about log2(turns) probes."""
        node, high = self.stem, len(path.hashes) - 1
        while node.depth < high:
            probe = two_fattest(node.depth, high)
            if found := self._by_handle.get(path.hashes[probe]):
                node = found
            else:
                high = probe - 1
        # If the path diverges from an edge above its handle, the search stops at the parent, so look up the child.
        if node.depth + 1 < len(path.hashes):
            node = self._by_first_turn.get(path.hashes[node.depth + 1], node)
        edge_depths = range(node.top + 1, min(node.depth + 1, len(path.hashes)))
        return node, node.top + bisect_left(
            edge_depths,
            True,
            key=lambda depth: path.hashes[depth] != node.path.hashes[depth],
        )

    def insert(self, path: Path) -> None:
        node, depth = self.find_exit(path)
        if depth < node.depth:
            child = node
            node = self._file(Node(node.path, node.top, depth, node.parent))
            child.top, child.parent = depth, node
            self._file(child)
        if depth + 1 < len(path.hashes):
            node = self._file(Node(path, depth, len(path.hashes) - 1, node))
        node.members += path.copies

    def _file(self, node: Node) -> Node:
        """Index ``node`` by handle and first turn. One half of a split edge inherits its handle, so none goes stale."""
        self._by_handle[node.path.hashes[two_fattest(node.top, node.depth)]] = node
        self._by_first_turn[node.path.hashes[node.top + 1]] = node
        return node

    def tallied_nodes(self) -> Iterator[Node]:
        """Aggregate subtree totals bottom-up and yield each node. Call after the last insertion.

        Paths with zero copies add edges, but no members or leaves.
        """
        for node in sorted(self._by_handle.values(), key=lambda n: -n.depth):
            node.leaves = node.leaves or min(node.members, 1)
            node.parent.members += node.members
            node.parent.children += 1
            node.parent.leaves += node.leaves
            node.parent.saved_below += node.saved_below + (
                node.members - 1
            ) * node.bytes_from(node.top + 1)
            yield node
        yield self.stem
