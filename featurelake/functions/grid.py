"""Shapes on a square grid, for whole batches at once: their edges by cell, outlines cut into pieces, and tests against pieces."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurelake.functions.flat import LINE, POINT, POLYGON, FlatShapes, ranges

# Edges that come this close to a cell, in cell widths, count as passing through it.
MARGIN = 1e-7
# Cells of level k are 2 ** -k degrees wide.
COARSEST, FINEST = -10, 16
# Coordinates beyond this are no degrees; an area that has one meets nothing.
MOST_DEGREES = 10_000
# The grid for areas is moved by this much, so that its lines do not run through stored coordinates, which are often round.
GRID_SHIFT = (0.41421356237309503, 0.7320508075688772)


def edges_of(shapes: FlatShapes) -> tuple[np.ndarray, np.ndarray]:
    """Ring and end points (ax, ay, bx, by) of every edge; rings of polygons are closed, and lone vertices are edges without length."""
    ring = shapes.ring_of_vertex
    row = shapes.row_of_ring[ring]
    if not len(row):
        return ring, np.zeros((0, 4))
    sizes = np.diff(shapes.vertices)
    first, last = shapes.vertices[:-1][sizes > 0], shapes.vertices[1:][sizes > 0] - 1
    after = np.arange(1, len(row) + 1)
    after[last] = first
    kind = np.where(shapes.kind > POLYGON, shapes.kind - POLYGON, shapes.kind)[row]
    kept = np.ones(len(row), bool)
    kept[last] = (kind[last] != LINE) | (first == last)
    after[kind == POINT] = np.flatnonzero(kind == POINT)
    ends = np.column_stack([shapes.x, shapes.y, shapes.x[after], shapes.y[after]])
    return ring[kept], ends[kept]


def cells_of_edges(edges: np.ndarray, size: np.ndarray | float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edge number, column and line of every cell that the edges (ax, ay, bx, by) pass through; cells are ``size`` wide.

    Each edge is cut at the borders of the columns that it crosses, so a slanting one takes few cells.
    """
    ax, ay, bx, by = (edges / np.reshape(size, (-1, 1))).T
    left = np.floor(np.minimum(ax, bx) - MARGIN).astype(np.int64)
    columns = np.floor(np.maximum(ax, bx) + MARGIN).astype(np.int64) - left + 1
    edge = np.repeat(np.arange(len(edges)), columns)
    column = ranges(left, columns)
    ax, ay, bx, by = ax[edge], ay[edge], bx[edge], by[edge]
    slope = np.divide(by - ay, bx - ax, out=np.zeros(len(edge)), where=bx != ax)
    low, high = np.minimum(ax, bx), np.maximum(ax, bx)
    y1 = np.where(ax == bx, ay, ay + (np.clip(column, low, high) - ax) * slope)
    y2 = np.where(ax == bx, by, ay + (np.clip(column + 1, low, high) - ax) * slope)
    margin = MARGIN * (1 + np.abs(slope))
    bottom = np.floor(np.minimum(y1, y2) - margin).astype(np.int64)
    lines = np.floor(np.maximum(y1, y2) + margin).astype(np.int64) - bottom + 1
    return np.repeat(edge, lines), np.repeat(column, lines), ranges(bottom, lines)


@dataclass
class Pieces:
    """Outlines cut at the borders of grid cells: one entry for each cell that an area covers or touches.

    ``inner`` cells lie wholly inside.  For every other cell, ``members`` says how many of the area's members have edges there,
    ``corner`` whether the cell's lower left corner lies inside each of them, and ``counts`` and ``edges`` hold those edges.
    """

    row: np.ndarray
    level: np.ndarray
    cx: np.ndarray
    cy: np.ndarray
    inner: np.ndarray
    members: np.ndarray
    corner: np.ndarray
    counts: np.ndarray
    edges: np.ndarray


def area_levels(shapes: FlatShapes, row: np.ndarray, ends: np.ndarray, coarsest: int, finest: int) -> np.ndarray:
    """For each row, the grid level on which an outline with n edges spans about sqrt(n) cells each way, but 2 to 64."""
    n = len(shapes.kind)
    low, high = np.full((n, 2), np.inf), np.full((n, 2), -np.inf)
    np.minimum.at(low, row, ends[:, :2])
    np.maximum.at(high, row, ends[:, :2])
    extent = np.maximum((high - low).max(1, initial=0), 2.0**-40)
    cells = np.clip(np.sqrt(np.bincount(row, minlength=n)), 2, 64)
    level = np.floor(np.log2(cells / extent) / 2) * 2
    return np.clip(level, coarsest, finest).astype(np.int64)


def cut_areas(shapes: FlatShapes, coarsest: int = COARSEST, finest: int = FINEST) -> Pieces:
    """Cut the outlines of a batch of polygons, each on the grid level that suits it.

    Whether a cell's corner lies inside a member is told by the edges to its right, as for any point (even-odd rule).
    """
    ring, ends = edges_of(shapes)
    row, member = shapes.row_of_ring[ring], np.repeat(np.arange(len(shapes.rings) - 1), np.diff(shapes.rings))[ring]
    broken = np.bincount(row, ~(np.abs(ends) <= MOST_DEGREES).all(1), len(shapes.kind)) > 0
    row, member, ends = (a[~broken[row]] for a in (row, member, ends))
    levels = area_levels(shapes, row, ends, coarsest, finest)
    size = 2.0 ** -levels[row]
    edge, ex, ey = cells_of_edges(ends + np.tile(GRID_SHIFT, 2), size)
    # All cells of each member's envelope, line by line.
    used, of_edge = np.unique(member, return_inverse=True)
    low, high = (np.full((len(used), 2), v) for v in (np.iinfo(np.int64).max, np.iinfo(np.int64).min))
    at = np.column_stack([ex, ey])
    np.minimum.at(low, of_edge[edge], at)
    np.maximum.at(high, of_edge[edge], at)
    wide, lines = (high - low + 1).T
    first = np.cumsum(wide * lines) - wide * lines
    of = np.repeat(np.arange(len(used)), wide * lines)
    place = np.arange(len(of)) - first[of]
    cx, cy = low[of, 0] + place % wide[of], low[of, 1] + place // wide[of]
    row_of = np.zeros(len(used), np.int64)
    row_of[of_edge] = row
    width = 2.0 ** -levels[row_of]
    # Where the edges cross the lower borders of those lines of cells.
    scaled = np.sort((ends[:, [1, 3]] + GRID_SHIFT[1]) / size[:, None], axis=1)
    bottom = np.floor(scaled[:, 0]).astype(np.int64)
    borders = np.floor(scaled[:, 1]).astype(np.int64) + 2 - bottom
    crossing, border = np.repeat(np.arange(len(ends)), borders), ranges(bottom, borders)
    ax, ay, bx, by = ends[crossing].T
    y = border * size[crossing] - GRID_SHIFT[1]
    crosses = (ay > y) != (by > y)
    ax, ay, bx, by, y, crossing, border = (a[crosses] for a in (ax, ay, bx, by, y, crossing, border))
    x = (bx - ax) * (y - ay) / (by - ay) + ax
    # Sorted along each border, corners and crossings tell how many crossings lie to the right of each corner.
    order = np.lexsort((np.append(x, cx * width[of] - GRID_SHIFT[0]), np.append(border, cy), np.append(of_edge[crossing], of)))
    is_corner = order >= len(x)
    passed = np.cumsum(~is_corner)
    line = np.column_stack([np.append(of_edge[crossing], of)[order], np.append(border, cy)[order]])
    ends_line = np.flatnonzero(np.append((line[1:] != line[:-1]).any(1), True)) if len(line) else np.zeros(0, np.int64)
    total = np.repeat(passed[ends_line], np.diff(np.append(-1, ends_line)))
    corner = np.zeros(len(of), bool)
    corner[order[is_corner] - len(x)] = (total - passed)[is_corner] % 2 == 1

    cell = first[of_edge[edge]] + (ey - low[of_edge[edge], 1]) * wide[of_edge[edge]] + ex - low[of_edge[edge], 0]
    counts = np.bincount(cell, minlength=len(of))
    starts, by_cell = np.cumsum(counts) - counts, edge[np.argsort(cell, kind="stable")]
    kept = np.flatnonzero((counts > 0) | corner)
    kept = kept[np.lexsort((of[kept], cy[kept], cx[kept], row_of[of[kept]]))]
    where = np.column_stack([row_of[of[kept]], cx[kept], cy[kept]])
    groups = np.flatnonzero(np.append(True, (where[1:] != where[:-1]).any(1))) if len(kept) else np.zeros(0, np.int64)
    inner = np.logical_or.reduceat(counts[kept] == 0, groups) if len(kept) else np.zeros(0, bool)
    sizes = np.diff(np.append(groups, len(kept)))
    bordering = ~np.repeat(inner, sizes)
    members = np.where(inner, 0, sizes)
    kept = kept[bordering]
    return Pieces(
        where[groups, 0], levels[where[groups, 0]], where[groups, 1], where[groups, 2], inner, members,
        corner[kept], counts[kept], ends[by_cell[ranges(starts[kept], counts[kept])]],
    )


# ------------------------------------------------------------- tests in one cell


def _side(ax, ay, bx, by, x, y):
    """Positive to the left of the line from a to b, negative to its right, zero on it."""
    return (bx - ax) * (y - ay) - (by - ay) * (x - ax)


def _between(v, a, b):
    return (v >= np.minimum(a, b)) & (v <= np.maximum(a, b))


@dataclass
class CellMembers:
    """Members of the areas in many rows of pieces, one piece a row, with all their edges as columns."""

    row: np.ndarray
    corner: np.ndarray
    of_edge: np.ndarray
    edges: np.ndarray

    @classmethod
    def unpack(cls, members: pa.Array) -> CellMembers:
        """From an array of ``array<struct<corner, edges: array<struct<ax, ay, bx, by>>>>``."""
        counts = members.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        structs = members.flatten()
        lists = pc.struct_field(structs, "edges")
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        ends = lists.flatten()
        columns = [pc.struct_field(ends, c).to_numpy(zero_copy_only=False) for c in ("ax", "ay", "bx", "by")]
        corner = pc.struct_field(structs, "corner").to_numpy(zero_copy_only=False).astype(bool)
        return cls(np.repeat(np.arange(len(counts)), counts), corner, np.repeat(np.arange(len(sizes)), sizes), np.array(columns))

    def hold(self, px: np.ndarray, py: np.ndarray, qx: np.ndarray, qy: np.ndarray) -> np.ndarray:
        """Whether each row's point p lies inside or on one of its members; q is the corner of the piece's cell.

        On the way from the corner, up and then to the right, every edge that is crossed changes the side.
        """
        row = self.row[self.of_edge]
        x, y, left, bottom = px[row], py[row], qx[row], qy[row]
        ax, ay, bx, by = self.edges
        with np.errstate(divide="ignore", invalid="ignore"):
            height = (by - ay) * (left - ax) / (bx - ax) + ay
            reach = (bx - ax) * (y - ay) / (by - ay) + ax
        up = ((ax > left) != (bx > left)) & ((height > bottom) != (height > y))
        right = ((ay > y) != (by > y)) & ((reach > left) != (reach > x))
        odd = np.bincount(self.of_edge, up.astype(int) + right, len(self.row)) % 2 == 1
        on = (_side(ax, ay, bx, by, x, y) == 0) & _between(x, ax, bx) & _between(y, ay, by)
        found = np.zeros(len(px), bool)
        found[self.row[odd != self.corner]] = True
        found[row[on]] = True
        return found

    def meet(self, edges: np.ndarray, rows: int) -> np.ndarray:
        """Whether each row's edge (columns ax, ay, bx, by) shares a point with an edge of one of its members."""
        row = self.row[self.of_edge]
        f, e = edges[:, row], self.edges
        sides = [_side(*f, e[0], e[1]), _side(*f, e[2], e[3]), _side(*e, f[0], f[1]), _side(*e, f[2], f[3])]
        crossing = (np.sign(sides[0]) * np.sign(sides[1]) < 0) & (np.sign(sides[2]) * np.sign(sides[3]) < 0)
        for side, (line, end) in zip(sides, ((f, e[:2]), (f, e[2:]), (e, f[:2]), (e, f[2:])), strict=True):
            crossing |= (side == 0) & _between(end[0], line[0], line[2]) & _between(end[1], line[1], line[3])
        found = np.zeros(rows, bool)
        found[row[crossing]] = True
        return found


def edges_meet_boxes(edges: np.ndarray, left: np.ndarray, bottom: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Whether each edge shares a point with its box: their envelopes overlap and the box does not lie to one side of the edge."""
    ax, ay, bx, by = edges
    overlap = (np.minimum(ax, bx) <= left + width) & (np.maximum(ax, bx) >= left) & (np.minimum(ay, by) <= bottom + width) & (np.maximum(ay, by) >= bottom)
    sides = np.array([_side(*edges, left + i * width, bottom + j * width) for i in (0, 1) for j in (0, 1)])
    return overlap & (sides.min(0) <= 0) & (sides.max(0) >= 0)


def corners(cx: np.ndarray, cy: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower left corner and width of cells."""
    width = 2.0**-level
    return cx * width - GRID_SHIFT[0], cy * width - GRID_SHIFT[1], width


def split_pieces(cx: np.ndarray, cy: np.ndarray, level: int, members: pa.Array, steps: int) -> Pieces:
    """Cut pieces that border an area again, on the grid that is ``steps`` levels finer; each member gets cells of its own."""
    own = CellMembers.unpack(members)
    fine, wide = level + steps, 2**steps
    row, n = own.row[own.of_edge], len(own.row)
    left, bottom, _ = corners(cx[row], cy[row], np.full(len(row), level))
    ax, ay, bx, by = own.edges
    # On the way from the piece's corner up and then right to a finer cell's corner, every edge that is crossed changes the side.
    corner = np.empty((n, wide, wide), bool)
    with np.errstate(divide="ignore", invalid="ignore"):
        height = (by - ay) * (left - ax) / (bx - ax) + ay
        for line in range(wide):
            y = (cy[row] * wide + line) * 2.0**-fine - GRID_SHIFT[1]
            reach = (bx - ax) * (y - ay) / (by - ay) + ax
            up = ((ax > left) != (bx > left)) & ((height > bottom) != (height > y))
            for column in range(wide):
                x = (cx[row] * wide + column) * 2.0**-fine - GRID_SHIFT[0]
                right = ((ay > y) != (by > y)) & ((reach > left) != (reach > x))
                corner[:, line, column] = np.bincount(own.of_edge, up.astype(int) + right, n) % 2 == 1
    corner = (corner != own.corner[:, None, None]).ravel()
    edge, ex, ey = cells_of_edges(own.edges.T + np.tile(GRID_SHIFT, 2), 2.0**-fine)
    column, line = ex - cx[row[edge]] * wide, ey - cy[row[edge]] * wide
    here = (column >= 0) & (column < wide) & (line >= 0) & (line < wide)
    edge, cell = edge[here], (own.of_edge[edge] * wide**2 + line * wide + column)[here]
    counts = np.bincount(cell, minlength=len(corner))
    kept = np.flatnonzero((counts > 0) | corner)
    of, place = kept // wide**2, kept % wide**2
    bordering = kept[counts[kept] > 0]
    return Pieces(
        own.row[of], np.full(len(kept), fine), cx[own.row[of]] * wide + place % wide, cy[own.row[of]] * wide + place // wide, counts[kept] == 0,
        (counts[kept] > 0).astype(np.int64), corner[bordering], counts[bordering], own.edges.T[edge[np.argsort(cell, kind="stable")]],
    )


def cells_in_pieces(cx: pa.Array, cy: pa.Array, level: pa.Array, wider_cx: pa.Array, wider_cy: pa.Array, wider_level: pa.Array, inner: pa.Array, members: pa.Array) -> pa.Array:
    """Whether each cell lies in the area of the piece in whose equal or wider cell it is: wholly, not at all, or NULL if an edge passes through."""
    places = [tuple(c.to_numpy(zero_copy_only=False) for c in cell) for cell in ((cx, cy, level), (wider_cx, wider_cy, wider_level))]
    (left, bottom, width), (wider_left, wider_bottom, _) = (corners(*p) for p in places)
    own, whole = CellMembers.unpack(members), inner.to_numpy(zero_copy_only=False).astype(bool)
    row = own.row[own.of_edge]
    passed = np.zeros(len(left), bool)
    passed[row[edges_meet_boxes(own.edges, left[row], bottom[row], width[row])]] = True
    half = width / 2
    return pa.array(whole | own.hold(left + half, bottom + half, wider_left, wider_bottom), mask=passed & ~whole)


def points_meet_pieces(px: pa.Array, py: pa.Array, cx: pa.Array, cy: pa.Array, level: pa.Array, inner: pa.Array, members: pa.Array) -> pa.Array:
    """Whether each point lies inside or on the area of the piece whose cell holds it."""
    x, y, cx, cy, level = (c.to_numpy(zero_copy_only=False) for c in (px, py, cx, cy, level))
    found = CellMembers.unpack(members).hold(x, y, *corners(cx, cy, level)[:2])
    return pa.array(found | inner.to_numpy(zero_copy_only=False).astype(bool))


def edges_meet_pieces(ax: pa.Array, ay: pa.Array, bx: pa.Array, by: pa.Array, cx: pa.Array, cy: pa.Array, level: pa.Array, inner: pa.Array, members: pa.Array) -> pa.Array:
    """Whether each edge touches the cell of its piece and there an edge of the area or its inside, as told by where the edge starts."""
    edges = np.array([c.to_numpy(zero_copy_only=False) for c in (ax, ay, bx, by)])
    cx, cy, level = (c.to_numpy(zero_copy_only=False) for c in (cx, cy, level))
    left, bottom, width = corners(cx, cy, level)
    own = CellMembers.unpack(members)
    starts_here = (np.floor((edges[0] + GRID_SHIFT[0]) / width) == cx) & (np.floor((edges[1] + GRID_SHIFT[1]) / width) == cy)
    met = own.meet(edges, len(cx)) | (starts_here & own.hold(edges[0], edges[1], left, bottom))
    return pa.array(edges_meet_boxes(edges, left, bottom, width) & (met | inner.to_numpy(zero_copy_only=False).astype(bool)))
