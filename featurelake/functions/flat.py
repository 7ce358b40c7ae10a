"""Shapes of a whole Arrow batch as flat NumPy arrays.

All vertices of a batch lie in two arrays; offsets say which belong to which ring, which rings to which member and which
members to which row.  Plain points, lines and polygons (little-endian, without Z, M or SRID) are read from the WKB buffer
for all rows at once; the rare others are parsed one by one.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

TYPES = ("Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon")
POINT, LINE, POLYGON = 1, 2, 3
_MEMBER_OF = {4: 1, 5: 2, 6: 3}


class _Bad(Exception):
    pass


def _header(buf: bytes, pos: int):
    if pos + 5 > len(buf):
        raise _Bad
    order = buf[pos]
    if order == 1:
        end = "<"
    elif order == 0:
        end = ">"
    else:
        raise _Bad
    (code,) = struct.unpack_from(end + "I", buf, pos + 1)
    pos += 5
    has_z = bool(code & 0x80000000)
    has_m = bool(code & 0x40000000)
    if code & 0x20000000:
        pos += 4  # extended SRID
        if pos > len(buf):
            raise _Bad
    code &= 0x0FFFFFFF
    base = code % 1000
    iso = code // 1000
    if iso == 1:
        has_z = True
    elif iso == 2:
        has_m = True
    elif iso == 3:
        has_z = has_m = True
    elif iso != 0:
        raise _Bad
    dims = 2 + has_z + has_m
    return end, base, dims, pos


def _coords(buf: bytes, pos: int, end: str, n: int, dims: int):
    need = n * dims * 8
    if n < 0 or pos + need > len(buf):
        raise _Bad
    arr = np.frombuffer(buf, dtype=end + "f8", count=n * dims, offset=pos).reshape(n, dims)
    return arr[:, 0], arr[:, 1], pos + need


def _count(buf: bytes, pos: int, end: str):
    if pos + 4 > len(buf):
        raise _Bad
    return struct.unpack_from(end + "I", buf, pos)[0], pos + 4


def _member(buf: bytes, pos: int, expect: int | None):
    """Parse one simple geometry; returns (base type, rings as [(xs, ys)], new pos)."""
    end, base, dims, pos = _header(buf, pos)
    if expect is not None and base != expect:
        raise _Bad
    if base == 1:
        xs, ys, pos = _coords(buf, pos, end, 1, dims)
        if np.isnan(xs[0]) and np.isnan(ys[0]):
            return base, [], pos  # empty point
        return base, [(xs, ys)], pos
    if base == 2:
        n, pos = _count(buf, pos, end)
        xs, ys, pos = _coords(buf, pos, end, n, dims)
        return base, [(xs, ys)], pos
    if base == 3:
        nr, pos = _count(buf, pos, end)
        if nr * 4 > len(buf) - pos:
            raise _Bad
        rings = []
        for _ in range(nr):
            n, pos = _count(buf, pos, end)
            xs, ys, pos = _coords(buf, pos, end, n, dims)
            rings.append((xs, ys))
        return base, rings, pos
    raise _Bad


def parse_wkb(buf: bytes):
    """Decode one WKB value to ``(type name, members)``; members are lists of (xs, ys) rings.

    Raises ``ValueError`` for truncated, unknown or unsupported input.
    """
    try:
        end, base, dims, pos = _header(buf, 0)
        if base in (1, 2, 3):
            _, rings, _ = _member(buf, 0, None)
            members = [rings] if rings else []
            if base == 1 and not rings:
                members = []
            return TYPES[base - 1], members
        if base in _MEMBER_OF:
            n, pos = _count(buf, pos, end)
            if n * 5 > len(buf) - pos:
                raise _Bad
            members = []
            for _ in range(n):
                _, rings, pos = _member(buf, pos, _MEMBER_OF[base])
                if rings:
                    members.append(rings)
            return TYPES[base - 1], members
        raise _Bad
    except (_Bad, struct.error) as exc:
        raise ValueError("undecodable WKB") from exc


@dataclass
class FlatShapes:
    """``kind`` is 0 for NULL and undecodable rows, else the WKB type; the others are offsets and coordinates."""

    kind: np.ndarray
    members: np.ndarray
    rings: np.ndarray
    vertices: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @property
    def row_of_member(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.kind)), np.diff(self.members))

    @property
    def row_of_ring(self) -> np.ndarray:
        return np.repeat(self.row_of_member, np.diff(self.rings))

    @property
    def ring_of_vertex(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.vertices) - 1), np.diff(self.vertices))


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``count`` of them, in one array."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(count.sum())


def _uint32(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return data[at[:, None] + np.arange(4)].view("<u4").ravel().astype(np.int64)


def _doubles(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Little-endian doubles that start at any bytes ``at``."""
    out = np.empty(len(at))
    for shift in range(8):
        mine = at % 8 == shift
        if mine.any():
            aligned = data[shift : shift + (len(data) - shift) // 8 * 8].view("<f8")
            out[mine] = aligned[(at[mine] - shift) // 8]
    return out


def _plain_rings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Types of the plain rows (0 for others), and their rings as (row, ring, first byte, vertices)."""
    kind = np.zeros(len(start), np.int8)
    long_enough = np.flatnonzero(size >= 9)
    if not len(long_enough):
        return kind, []
    head = data[start[long_enough][:, None] + np.arange(5)]
    plain = (head[:, 0] == 1) & (head[:, 1] >= POINT) & (head[:, 1] <= POLYGON) & (head[:, 2:] == 0).all(1)
    kind[long_enough[plain]] = head[plain, 1]
    rings = []
    points = np.flatnonzero(kind == POINT)
    exact = size[points] == 21
    kind[points[~exact]] = 0
    points = points[exact]
    rings.append((points, np.zeros(len(points), np.int64), start[points] + 5, np.ones(len(points), np.int64)))
    lines = np.flatnonzero(kind == LINE)
    count = _uint32(data, start[lines] + 5)
    exact = size[lines] == 9 + 16 * count
    kind[lines[~exact]] = 0
    rings.append((lines[exact], np.zeros(exact.sum(), np.int64), start[lines[exact]] + 9, count[exact]))
    # Polygons are read ring by ring, all first rings at once, then all second ones.
    open_ones = np.flatnonzero(kind == POLYGON)
    left, at, end = _uint32(data, start[open_ones] + 5), start[open_ones] + 9, start[open_ones] + size[open_ones]
    number = 0
    while len(open_ones):
        going = left > number
        complete = ~going & (at == end)
        kind[open_ones[~going & ~complete]] = 0
        open_ones, left, at, end = open_ones[going], left[going], at[going], end[going]
        fits = at + 4 <= end
        kind[open_ones[~fits]] = 0
        open_ones, left, at, end = open_ones[fits], left[fits], at[fits], end[fits]
        count = _uint32(data, at)
        fits = at + 4 + 16 * count <= end
        kind[open_ones[~fits]] = 0
        open_ones, left, at, end, count = open_ones[fits], left[fits], at[fits], end[fits], count[fits]
        rings.append((open_ones, np.full(len(open_ones), number), at + 4, count))
        at, number = at + 4 + 16 * count, number + 1
    return kind, rings


def flat_shapes(values: pa.Array) -> FlatShapes:
    """Decode a WKB array; NULL, truncated, unknown and unsupported values have no members."""
    values = values.cast(pa.binary()) if not pa.types.is_binary(values.type) else values
    n = len(values)
    kind, rings = np.zeros(n, np.int8), []
    data = np.zeros(0, np.uint8)
    valid = values.is_valid().to_numpy(zero_copy_only=False)
    if n and values.buffers()[2] is not None:
        data = np.frombuffer(values.buffers()[2], np.uint8)
        bounds = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + n + 1].astype(np.int64)
        kind, rings = _plain_rings(data, bounds[:-1], np.where(valid, np.diff(bounds), 0))
    # A row that turned out not to be plain may have left rings behind.
    row, ring, byte, count = (np.concatenate(c) if rings else np.zeros(0, np.int64) for c in (zip(*rings, strict=True) if rings else [()] * 4))
    kept = kind[row] > 0
    row, ring, byte, count = row[kept], ring[kept], byte[kept], count[kept]
    at = ranges(np.zeros(len(count), np.int64), count) * 16 + np.repeat(byte, count)
    x, y = _doubles(data, at), _doubles(data, at + 8)
    empty = (kind[row] == POINT) & (np.isnan(x[np.cumsum(count) - 1]) & np.isnan(y[np.cumsum(count) - 1]) if len(count) and len(x) else False)
    member = np.zeros(len(row), np.int64)

    others = np.flatnonzero((kind == 0) & valid)
    more: list[tuple] = []
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for i, buffer in zip(others.tolist(), values.take(pa.array(others)).to_pylist(), strict=True):
        try:
            name, found = parse_wkb(buffer)
        except ValueError:
            continue
        kind[i] = TYPES.index(name) + 1
        for m, own in enumerate(found):
            for r, part in enumerate(own):
                more.append((i, m, r, len(part[0])))
                parts.append(part)
    first = np.cumsum(count) - count
    row, member, ring, first, count = row[~empty], member[~empty], ring[~empty], first[~empty], count[~empty]
    if more:
        m_row, m_member, m_ring, m_count = np.array(more, np.int64).T
        first = np.concatenate([first, len(x) + np.cumsum(m_count) - m_count])
        row, member, ring, count = (np.concatenate(p) for p in ((row, m_row), (member, m_member), (ring, m_ring), (count, m_count)))
        x, y = (np.concatenate([own, *[p[k] for p in parts]]) for k, own in enumerate((x, y)))
    order = np.lexsort((ring, member, row))
    row, member, first, count = row[order], member[order], first[order], count[order]
    starts = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (member[1:] != member[:-1])])) if len(row) else np.zeros(0, np.int64)
    pick = ranges(first, count)
    return FlatShapes(
        kind,
        np.concatenate([[0], np.cumsum(np.bincount(row[starts], minlength=n))]),
        np.append(starts, len(row)),
        np.concatenate([[0], np.cumsum(count)]),
        x[pick],
        y[pick],
    )


def centroids(shapes: FlatShapes, as_lines: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """x, y and whether there is one, for the planar centroid of every row.

    Points: mean.  Lines: edge midpoints weighted by edge length (first vertex when the length is 0).  Polygons:
    area-weighted over outer rings minus holes, ring orientation ignored; a polygon without area falls back to its rings as lines.
    With ``as_lines``, all rings count as open lines.  Sums are taken relative to the first vertex to keep full precision.
    """
    n, row_of_ring, ring = len(shapes.kind), shapes.row_of_ring, shapes.ring_of_vertex
    row = row_of_ring[ring]
    first_ring = np.searchsorted(row_of_ring, np.arange(n))
    sizes = np.append(np.diff(shapes.vertices), 0)
    found = (first_ring < len(row_of_ring)) & (sizes[first_ring] > 0)
    found[found] = row_of_ring[first_ring[found]] == np.flatnonzero(found)
    origin = np.where(found, shapes.vertices[first_ring], 0)
    if not len(shapes.x):
        return np.zeros(n), np.zeros(n), found
    x0, y0 = shapes.x[origin], shapes.y[origin]
    x, y = shapes.x - x0[row], shapes.y - y0[row]
    after = np.arange(1, len(x) + 1)
    last = shapes.vertices[1:][sizes[:-1] > 0] - 1
    after[last] = shapes.vertices[:-1][sizes[:-1] > 0]
    xn, yn = x[after], y[after]

    def per(of: np.ndarray, values: np.ndarray, count: int = n) -> np.ndarray:
        return np.bincount(of, values, count)

    kind = np.where(shapes.kind > POLYGON, shapes.kind - POLYGON, shapes.kind)
    is_area = (kind == POLYGON) & (not as_lines)
    # Lengths, without the edge from the last vertex back to the first for open lines.
    length = np.hypot(xn - x, yn - y)
    length[last[~is_area[row[last]]]] = 0
    total, cx, cy = per(row, length), per(row, length * (x + xn) / 2), per(row, length * (y + yn) / 2)
    weight = np.where(total > 0, total, 1)
    cross = x * yn - xn * y
    area, mx, my = (per(ring, v, len(row_of_ring)) for v in (cross, (x + xn) * cross, (y + yn) * cross))
    hole = np.ones(len(row_of_ring), bool)
    hole[shapes.rings[:-1]] = False
    sign = np.where(hole, -1.0, 1.0)
    whole = per(row_of_ring, sign * np.abs(area))
    solid = is_area & (whole != 0)
    cx, cy = (np.where(solid, per(row_of_ring, sign * np.sign(area) * m), c) for m, c in ((mx, cx), (my, cy)))
    weight = np.where(solid, 3 * whole, weight)
    points = (kind == POINT) & (not as_lines)
    cx, cy = (np.where(points, per(row, v), c) for v, c in ((x, cx), (y, cy)))
    weight = np.where(points, np.maximum(np.bincount(row, minlength=n), 1), weight)
    return x0 + cx / weight, y0 + cy / weight, found
