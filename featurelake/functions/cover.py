"""Ground covered by polygons within one grid cell, exactly.

Between two neighbouring corners or crossings no edge bends or meets another, so what is covered there is a row of
trapezoids, and its size is the covered length in the middle times the width.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from featurelake.functions.grid import CellMembers, corners

# A member: corner of its own cell, whether that lies inside, and its edges as columns.
Member = tuple[float, float, bool, np.ndarray]


def _breaks(edges: np.ndarray, box: tuple[float, float, float, float]) -> np.ndarray:
    """The x at which edges within the box begin, end, meet each other or leave through its floor or ceiling."""
    left, bottom, right, top = box
    ax, ay, bx, by = edges
    dx, dy = bx - ax, by - ay
    with np.errstate(divide="ignore", invalid="ignore"):
        sides = [ax + (y - ay) / dy * dx for y in (bottom, top)]
        cross = dx[:, None] * dy[None] - dy[:, None] * dx[None]
        at = ((ax[None] - ax[:, None]) * dy[None] - (ay[None] - ay[:, None]) * dx[None]) / cross
        meets = (ax[:, None] + at * dx[:, None])[(at >= 0) & (at <= 1)]
    found = np.concatenate([[left, right], ax, bx, *sides, meets])
    return np.unique(found[(found >= left) & (found <= right)])


def covered(box: tuple[float, float, float, float], groups: list[list[Member]]) -> float:
    """Size of the part of the box that lies in at least one member of every group."""
    left, bottom, right, top = box
    members = [(g, *m) for g, group in enumerate(groups) for m in group]
    if not all(groups):
        return 0.0
    breaks = _breaks(np.concatenate([m[4] for m in members], axis=1), box)
    middles, widths = (breaks[1:] + breaks[:-1]) / 2, np.diff(breaks)
    sides: list[list[tuple[float, int]]] = [[] for _ in middles]
    inside = np.zeros((len(middles), len(members)), bool)
    for i, (_, qx, qy, corner, (ax, ay, bx, by)) in enumerate(members):
        with np.errstate(divide="ignore", invalid="ignore"):
            height = (by - ay) * (qx - ax) / (bx - ax) + ay
            up = ((ax > qx) != (bx > qx)) & ((height > qy) != (height > bottom))
            reach = (bx - ax) * (bottom - ay) / (by - ay) + ax
            across = ((ay > bottom) != (by > bottom))[:, None] & ((reach > qx)[:, None] != (reach[:, None] > middles))
            spans = (ax[:, None] > middles) != (bx[:, None] > middles)
            y = ay[:, None] + (middles - ax[:, None]) * ((by - ay) / (bx - ax))[:, None]
        inside[:, i] = (up.sum() + across.sum(0) + corner) % 2 == 1
        for edge, k in zip(*np.nonzero(spans & (y > bottom) & (y < top)), strict=True):
            sides[k].append((y[edge, k], i))
    total = 0.0
    for k, crossings in enumerate(sides):
        state = inside[k].tolist()
        depth = [0] * len(groups)
        for i, (g, *_) in enumerate(members):
            depth[g] += state[i]
        below, length = bottom, 0.0
        for y, i in [*sorted(crossings), (top, -1)]:
            length += (y - below) * all(depth)
            below = y
            if i >= 0:
                depth[members[i][0]] += -1 if state[i] else 1
                state[i] = not state[i]
        total += length * widths[k]
    return total


def _unpacked(members: pa.Array, left: np.ndarray, bottom: np.ndarray) -> list[list[Member]]:
    own = CellMembers.unpack(members)
    out: list[list[Member]] = [[] for _ in left]
    ends = np.searchsorted(own.of_edge, np.arange(len(own.row) + 1))
    for m, row in enumerate(own.row.tolist()):
        out[row].append((left[row], bottom[row], bool(own.corner[m]), own.edges[:, ends[m] : ends[m + 1]]))
    return out


def covered_in_cells(
    cx: pa.Array, cy: pa.Array, level: pa.Array, full: pa.Array, members: pa.Array, other_cx: pa.Array, other_cy: pa.Array, other_level: pa.Array, other_full: pa.Array, others: pa.Array
) -> pa.Array:
    """For each row, how much of a cell both the members of its own pieces and those of a piece of an equal or wider cell cover.

    A piece that is ``full`` covers its whole cell.
    """
    places = [tuple(c.to_numpy(zero_copy_only=False) for c in cell) for cell in ((cx, cy, level), (other_cx, other_cy, other_level))]
    (left, bottom, width), (wider_left, wider_bottom, _) = (corners(*p) for p in places)
    own, other = _unpacked(members, left, bottom), _unpacked(others, wider_left, wider_bottom)
    out = []
    for i, (all_own, all_other) in enumerate(zip(full.to_pylist(), other_full.to_pylist(), strict=True)):
        groups = [g for g, whole in ((own[i], all_own), (other[i], all_other)) if not whole]
        box = (left[i], bottom[i], left[i] + width[i], bottom[i] + width[i])
        out.append(covered(box, groups) if groups else width[i] ** 2)
    return pa.array(out, pa.float64())
