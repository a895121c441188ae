"""Planar geometry as Spark SQL higher-order functions.

No geometry library is needed: shapes are nested arrays of points and every
measure is a ``transform`` / ``aggregate`` / ``exists`` over them, evaluated on
the JVM next to the data.

* Area: the shoelace formula per ring; shells minus holes.
* Edges: every ring's segments, oriented so shells run counter-clockwise and
  holes clockwise (``x1, y1 -> x2, y2``).
* Intersects: some pair of edges meets (touching included), or a vertex of
  one part of either shape lies inside or on the other (even-odd rule).
* Overlap area: for non-vertical edges ``e`` of A and ``f`` of B with
  direction signs ``s`` (+1 when both run the same way in x), the shared area
  is ``-1/2 * sum(s * integral of |e(x) - f(x)|)`` over their common x-range.
  With end gaps ``a``, ``b`` and width ``w`` the integral is
  ``w (|a| + |b|) / 2``, or ``w (a^2 + b^2) / (2 (|a| + |b|))`` when the
  edges cross.  This holds for concave shapes, holes and multipolygons.

Pair measures work on coordinates shifted to a local origin near the shapes;
the shift is exact for nearby doubles and keeps products small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ring_area2(r: str) -> str:
    """Twice the signed area of ring ``r`` (positive when counter-clockwise)."""
    return (f"IF(size({r}) < 3, 0D, aggregate(sequence(1, size({r}) - 1), 0D, (acc, i) -> acc + "
            f"(({r}[i-1].x - {r}[0].x) * ({r}[i].y - {r}[0].y) - ({r}[i].x - {r}[0].x) * ({r}[i-1].y - {r}[0].y))))")


def area(geom: str) -> Column:
    """Planar area with holes subtracted, whatever the ring directions; 0 for points."""
    return F.expr(
        f"aggregate({geom}.parts, 0D, (acc, poly) -> acc + aggregate("
        f"transform(poly, (r, k) -> IF(k = 0, 1, -1) * abs({_ring_area2('r')}) / 2), 0D, (a2, v) -> a2 + v))")


def bounds(geom: str) -> list[Column]:
    """xmin, ymin, xmax, ymax over every point of every ring of every part."""
    pts = f"flatten(flatten({geom}.parts))"
    return [F.expr(f"array_min(transform({pts}, p -> p.x))").alias("xmin"),
            F.expr(f"array_min(transform({pts}, p -> p.y))").alias("ymin"),
            F.expr(f"array_max(transform({pts}, p -> p.x))").alias("xmax"),
            F.expr(f"array_max(transform({pts}, p -> p.y))").alias("ymax")]


def edges(geom: str) -> Column:
    """All ring segments, shells counter-clockwise and holes clockwise."""
    seg = ("IF(flip, named_struct('x1', r[i+1].x, 'y1', r[i+1].y, 'x2', r[i].x, 'y2', r[i].y), "
           "named_struct('x1', r[i].x, 'y1', r[i].y, 'x2', r[i+1].x, 'y2', r[i+1].y))")
    flip = f"(k = 0 AND {_ring_area2('r')} < 0) OR (k > 0 AND {_ring_area2('r')} > 0)"
    # The direction is worked out once a ring, not once a segment.
    ring_edges = (f"transform(array({flip}), flip -> transform(filter(sequence(0, greatest(size(r) - 2, 0)), i -> i < size(r) - 1), "
                  f"i -> {seg}))[0]")
    return F.expr(f"flatten(flatten(transform({geom}.parts, poly -> transform(poly, (r, k) -> {ring_edges}))))")


def part_points(geom: str) -> Column:
    """One vertex of every part (its shell's first point)."""
    return F.expr(f"transform(filter({geom}.parts, poly -> size(poly) > 0 AND size(poly[0]) > 0), "
                  f"poly -> poly[0][0])")


def shift_edges(col: str, ox: str, oy: str) -> Column:
    """Edges moved to the local origin (ox, oy)."""
    return F.expr(f"transform({col}, e -> named_struct('x1', e.x1 - {ox}, 'y1', e.y1 - {oy}, "
                  f"'x2', e.x2 - {ox}, 'y2', e.y2 - {oy}))")


def shift_points(col: str, ox: str, oy: str) -> Column:
    """Points moved to the local origin (ox, oy)."""
    return F.expr(f"transform({col}, p -> named_struct('x', p.x - {ox}, 'y', p.y - {oy}))")


def _orient(ax, ay, bx, by, cx, cy) -> str:
    return f"(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def _on_box(s: str, px: str, py: str) -> str:
    return (f"({px} >= least({s}.x1, {s}.x2) AND {px} <= greatest({s}.x1, {s}.x2) AND "
            f"{py} >= least({s}.y1, {s}.y2) AND {py} <= greatest({s}.y1, {s}.y2))")


def _segments_meet(e: str, f: str) -> str:
    d1 = _orient(f"{f}.x1", f"{f}.y1", f"{f}.x2", f"{f}.y2", f"{e}.x1", f"{e}.y1")
    d2 = _orient(f"{f}.x1", f"{f}.y1", f"{f}.x2", f"{f}.y2", f"{e}.x2", f"{e}.y2")
    d3 = _orient(f"{e}.x1", f"{e}.y1", f"{e}.x2", f"{e}.y2", f"{f}.x1", f"{f}.y1")
    d4 = _orient(f"{e}.x1", f"{e}.y1", f"{e}.x2", f"{e}.y2", f"{f}.x2", f"{f}.y2")
    proper = f"((({d1} > 0 AND {d2} < 0) OR ({d1} < 0 AND {d2} > 0)) AND (({d3} > 0 AND {d4} < 0) OR ({d3} < 0 AND {d4} > 0)))"
    touch = (f"({d1} = 0 AND {_on_box(f, f'{e}.x1', f'{e}.y1')}) OR ({d2} = 0 AND {_on_box(f, f'{e}.x2', f'{e}.y2')}) OR "
             f"({d3} = 0 AND {_on_box(e, f'{f}.x1', f'{f}.y1')}) OR ({d4} = 0 AND {_on_box(e, f'{f}.x2', f'{f}.y2')})")
    return f"({proper} OR {touch})"


def _inside_or_on(p: str, edges_col: str) -> str:
    on = (f"exists({edges_col}, s -> {_orient('s.x1', 's.y1', 's.x2', 's.y2', f'{p}.x', f'{p}.y')} = 0 AND "
          f"{_on_box('s', f'{p}.x', f'{p}.y')})")
    crossings = (f"size(filter({edges_col}, s -> ((s.y1 > {p}.y) <> (s.y2 > {p}.y)) AND "
                 f"{p}.x < (s.x2 - s.x1) * ({p}.y - s.y1) / (s.y2 - s.y1) + s.x1))")
    return f"({on} OR {crossings} % 2 = 1)"


def holds_point(edges_col: str, point: str) -> Column:
    """Whether a point lies inside a shape or on its boundary."""
    return F.expr(_inside_or_on(point, edges_col))


def intersects(edges_a: str, points_a: str, edges_b: str, points_b: str) -> Column:
    """Whether two shapes share a point, boundaries included."""
    return F.expr(
        f"exists({edges_a}, e -> exists({edges_b}, f -> {_segments_meet('e', 'f')})) OR "
        f"exists({points_b}, p -> {_inside_or_on('p', edges_a)}) OR "
        f"exists({points_a}, p -> {_inside_or_on('p', edges_b)})")


def overlap_area(edges_a: str, edges_b: str) -> Column:
    """Planar area shared by two shapes given their oriented edges."""
    def y_at(s: str, x: str) -> str:
        return f"({s}.y1 + ({s}.y2 - {s}.y1) * ({x} - {s}.x1) / ({s}.x2 - {s}.x1))"

    lo = "greatest(least(e.x1, e.x2), least(f.x1, f.x2))"
    hi = "least(greatest(e.x1, e.x2), greatest(f.x1, f.x2))"
    a = f"({y_at('e', lo)} - {y_at('f', lo)})"
    b = f"({y_at('e', hi)} - {y_at('f', hi)})"
    width = f"({hi} - {lo})"
    integral = (f"IF({a} * {b} >= 0, {width} * (abs({a}) + abs({b})) / 2, "
                f"{width} * ({a} * {a} + {b} * {b}) / (2 * (abs({a}) + abs({b}))))")
    sign = "(signum(e.x2 - e.x1) * signum(f.x2 - f.x1))"
    term = f"IF(e.x1 <> e.x2 AND f.x1 <> f.x2 AND {hi} > {lo}, {sign} * {integral}, 0D)"
    return F.expr(f"-0.5 * aggregate({edges_a}, 0D, (acc, e) -> acc + "
                  f"aggregate({edges_b}, 0D, (acc2, f) -> acc2 + {term}))")
