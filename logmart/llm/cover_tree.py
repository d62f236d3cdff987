"""Cover trees over blocks of whole-number points, to assign points to their nearest centres in bulk.

A tree has levels of ever smaller balls.  The centres of a level lie further
apart than its scale, every point lies within that scale of one of them, and
the scale halves from level to level.  Points are kept in an order in which
each ball's points follow one another, so running sums give the sum of a ball.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 8


@dataclass
class Level:
    """Balls by place in tree order: first point, centre and radius of each; a ball ends where the next begins."""

    starts: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def _apart(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return ((points - centre) ** 2).sum(axis=-1)


def grow(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[np.ndarray, list[Level]]:
    """The tree order of ``points`` (row numbers) and the levels, largest balls first.

    Each next centre is the point furthest from all centres so far, until balls
    hold ``leaf_rows`` points on average or only equal ones.
    """
    near = np.zeros(len(points), dtype=np.int32)
    gap = _apart(points, points[0])
    centres, nearest = [0], [near.copy()]
    scale = np.sqrt(gap.max())
    while len(centres) * leaf_rows < len(points):
        far = int(gap.argmax())
        if gap[far] == 0:
            break
        if np.sqrt(gap[far]) <= scale / 2:
            nearest.append(near.copy())
            while np.sqrt(gap[far]) <= scale / 2:
                scale /= 2
        apart = _apart(points, points[far])
        closer = apart < gap
        near[closer] = len(centres)
        gap[closer] = apart[closer]
        centres.append(far)
    nearest.append(near)
    # Every ball belongs to the ball of the level above whose centre is nearest to its own.
    places = np.array(centres)
    owners = [nearest[-1]]
    for above in reversed(nearest[:-1]):
        owners.append(above[places[owners[-1]]])
    owners.reverse()
    order = np.lexsort(owners[::-1])
    levels, edges = [], np.zeros(len(points), dtype=bool)
    edges[0] = True
    for owner in owners:
        owner = owner[order]
        edges[1:] |= owner[1:] != owner[:-1]
        starts = np.flatnonzero(edges)
        middles = points[places[owner[starts]]]
        spread = _apart(points[order], np.repeat(middles, np.diff(np.append(starts, len(points))), axis=0))
        levels.append(Level(starts, middles, np.sqrt(np.maximum.reduceat(spread, starts))))
    return order, levels


def nearest_runs(points: np.ndarray, levels: list[Level], centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Runs of points in tree order with one nearest centre each: where they start, which centre, and points compared singly.

    A ball goes whole to its centre's nearest entry when, by the triangle
    inequality, no other entry can be as near to any of its points; equal points go
    together.  Other balls are opened, and points of the smallest ones
    compared exactly.  Ties go to the lower index.
    """
    found_at, found = [], []
    open_ = np.ones(1, dtype=bool)
    above = None
    for level in levels:
        if above is not None:
            open_ = open_[np.searchsorted(above.starts, level.starts, side="right") - 1]
        at = np.flatnonzero(open_)
        squares = _apart(level.centres[at, None], centres)
        best = squares.argmin(axis=1)
        ways = np.sqrt(squares)
        nearest = ways[np.arange(len(at)), best]
        ways[np.arange(len(at)), best] = np.inf
        # The small excess makes up for rounding of the roots.
        whole = (level.radii[at] == 0) | (ways.min(axis=1) - nearest > 2 * level.radii[at] * (1 + 1e-9) + 1e-6)
        found_at.append(level.starts[at[whole]])
        found.append(best[whole])
        open_[at[whole]] = False
        above = level
    ends = np.append(above.starts[1:], len(points))
    single = np.flatnonzero(np.repeat(open_, ends - above.starts))
    found_at.append(single)
    found.append(_apart(points[single, None], centres).argmin(axis=1))
    starts, entries = np.concatenate(found_at), np.concatenate(found)
    order = np.argsort(starts)
    return starts[order], entries[order], len(single)
