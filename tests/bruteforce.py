"""Slow, exact reference implementations used only by the tests.

Geometry is evaluated with ``fractions.Fraction`` (every double converts exactly), by a
different method from the library: ray crossings through exact intersection points and
explicit on-segment tests, with no tiles and no cross-product sign tricks.
"""

from __future__ import annotations

import re
from fractions import Fraction

_NUM = r"[-+0-9.eE]+"


def parse_wkt(wkt: str):
    """WKT (multi)polygon -> list of parts, each a list of rings of (x, y) floats."""
    body = wkt.strip()
    kind = body.split("(", 1)[0].strip().upper()
    if kind not in ("POLYGON", "MULTIPOLYGON"):
        return None
    inner = body[len(body.split("(", 1)[0]):].strip()
    if kind == "POLYGON":
        inner = "(" + inner + ")"
    parts = []
    for part_text in re.findall(r"\(\s*(\(.*?\))\s*\)", inner[1:-1] if kind == "MULTIPOLYGON"
                                else inner[1:-1]):
        rings = []
        for ring_text in re.findall(r"\(([^()]*)\)", part_text):
            pts = []
            for pair in ring_text.split(","):
                xs = pair.split()
                pts.append((float(xs[0]), float(xs[1])))
            rings.append(pts)
        parts.append(rings)
    return parts


def edges_of(parts):
    out = []
    for rings in parts:
        for ring in rings:
            for i in range(len(ring)):
                a = ring[i]
                b = ring[(i + 1) % len(ring)]
                out.append(((Fraction(a[0]), Fraction(a[1])), (Fraction(b[0]), Fraction(b[1]))))
    return out


def bbox(parts):
    xs = [p[0] for rings in parts for r in rings for p in r]
    ys = [p[1] for rings in parts for r in rings for p in r]
    return min(xs), min(ys), max(xs), max(ys)


def on_segment(p, a, b) -> bool:
    (px, py), (ax, ay), (bx, by) = p, a, b
    if (bx - ax) * (py - ay) != (by - ay) * (px - ax):
        return False
    return min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def crossings(p, edges) -> int:
    px, py = p
    n = 0
    for (ax, ay), (bx, by) in edges:
        if (ay > py) != (by > py):
            x_at = ax + (py - ay) * (bx - ax) / (by - ay)
            if x_at > px:
                n += 1
    return n


def strictly_inside(p, edges) -> bool:
    p = (Fraction(p[0]), Fraction(p[1]))
    if any(on_segment(p, a, b) for a, b in edges):
        return False
    return crossings(p, edges) % 2 == 1


def inside_or_on(p, edges) -> bool:
    p = (Fraction(p[0]), Fraction(p[1]))
    if any(on_segment(p, a, b) for a, b in edges):
        return True
    return crossings(p, edges) % 2 == 1


# Far smaller than any distance between distinct coordinates of the test tables.
_NUDGE = Fraction(1, 2 ** 80)


def covers_half_open(p, edges) -> bool:
    moved = (Fraction(p[0]) + _NUDGE, Fraction(p[1]) + _NUDGE)
    if any(on_segment(moved, a, b) for a, b in edges):
        return False
    return crossings(moved, edges) % 2 == 1


def centroid(parts):
    w = wx = wy = Fraction(0)
    for rings in parts:
        for k, ring in enumerate(rings):
            pts = [(Fraction(x), Fraction(y)) for x, y in ring]
            a2 = cx = cy = Fraction(0)
            for i in range(len(pts)):
                (x1, y1), (x2, y2) = pts[i], pts[(i + 1) % len(pts)]
                cr = x1 * y2 - x2 * y1
                a2 += cr
                cx += (x1 + x2) * cr
                cy += (y1 + y2) * cr
            if a2 == 0:
                continue
            sign = 1 if k == 0 else -1
            area = abs(a2) / 2
            w += sign * area
            wx += sign * area * (cx / (3 * a2))
            wy += sign * area * (cy / (3 * a2))
    if w == 0:
        return None, None
    return float(wx / w), float(wy / w)


def segments_meet(e, f) -> bool:
    (a, b), (c, d) = e, f

    def orient(p, q, r):
        v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return (v > 0) - (v < 0)
    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    if o1 != o2 and o3 != o4 and 0 not in (o1, o2, o3, o4):
        return True
    return (on_segment(c, a, b) or on_segment(d, a, b) or on_segment(a, c, d)
            or on_segment(b, c, d))
