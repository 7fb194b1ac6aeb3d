"""An indexable skip list over text units, with vectorized lookup by rank."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# On average, one in this many nodes is promoted to the next level.
_FANOUT = 16


@dataclass(frozen=True)
class SkipListLevel:
    """Node ``i`` is node ``down[i]`` of the level below, and its link spans ``units[i]`` and ``code_points[i]``."""

    units: np.ndarray
    code_points: np.ndarray
    down: np.ndarray | None = None


class SkipList:
    """Skip list over a sequence of units with the given ``lengths`` in code points (Pugh, 1990).

    The bottom level has one link per unit, plus a sentinel that no search passes. Each higher level keeps a
    random subset of the nodes below it, and a link's width is the total width of the links it skips. ``seed``
    affects only the structure, never the lookup results.
    """

    def __init__(self, lengths: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.lanes = [
            SkipListLevel(np.ones(len(lengths) + 1, np.int64), np.append(lengths, 0))
        ]
        while (size := len(self.lanes[-1].units)) > _FANOUT:
            promoted = np.cumsum(rng.geometric(1 / _FANOUT, 2 * size // _FANOUT))
            below = self.lanes[-1]
            down = np.append(0, promoted[promoted < size])
            self.lanes.append(
                SkipListLevel(
                    np.add.reduceat(below.units, down),
                    np.add.reduceat(below.code_points, down),
                    down,
                )
            )

    def code_points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the code point offset of each rank. Ranks range from 0 to the number of units, inclusive."""
        nodes, units, code_points = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    units[active] + level.units[nodes[active]] <= ranks[active]
                ]
            ):
                units[active] += level.units[nodes[active]]
                code_points[active] += level.code_points[nodes[active]]
                nodes[active] += 1
            if level.down is not None:
                nodes = level.down[nodes]
        return code_points
