"""Polygon geometry as Spark column expressions.

A WKT polygon or multipolygon is parsed once into arrays that stay inside the JVM:

- ``rings``: ``array<struct<shell: boolean, pts: array<struct<x, y>>>>``; the first
  ring of every polygon part is its shell, the others are holes.
- ``edges``: ``array<struct<ax, ay, bx, by>>``, every ring's segments, closing segment
  included, flattened over all parts. Even-odd counting over all edges gives the right
  answer for holes and for several parts because parts never overlap.
- ``xmin, ymin, xmax, ymax`` as top-level doubles, so bounding-box filters stay plain
  comparisons that Catalyst can push and codegen.
- ``is_rect``: the polygon is one axis-aligned rectangle, which takes a fast path of
  four comparisons instead of an edge loop.

All predicates use cross products rather than divisions, so they are exact whenever
coordinates are binary fractions (as grid coordinates are) and agree with any other
engine evaluating the same products.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A polygon ring as WKT writes it: an optional second opening parenthesis (which marks
# the first ring of a part), then one parenthesised list of coordinate pairs.
_RING_PATTERN = r"\(?\s*\([^()]*\)"
_TYPE_PATTERN = r"^\s*([A-Za-z]+)"
# The first pair of decimal numbers that both have a decimal point, separated by one
# whitespace character (the vertex the original wind term used).
FIRST_DECIMAL_PAIR = r"(-?[0-9]+\.[0-9]+)\s(-?[0-9]+\.[0-9]+)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` worked out a single time, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), 0)


def geometry_type(wkt) -> Column:
    """Upper-cased WKT keyword (``POLYGON``, ``MULTIPOLYGON``, ...)."""
    return F.upper(F.regexp_extract(_c(wkt), _TYPE_PATTERN, 1))


def _try_number(parts: Column, i: int) -> Column:
    return F.get(parts, i).try_cast("double")


def parse_rings(wkt) -> Column:
    """WKT text -> ``array<struct<shell, pts>>``; unparsable numbers become null.

    Each vertex also carries ``n``, how many numbers it had, so that text with a third
    coordinate or a missing one can be flagged as unparsable.
    """
    ring_texts = F.regexp_extract_all(_c(wkt), F.lit(_RING_PATTERN), 0)

    def vertex(v):
        parts = F.split(F.trim(v), r"\s+")
        return F.struct(_try_number(parts, 0).alias("x"),
                        _try_number(parts, 1).alias("y"),
                        F.size(parts).alias("n"))

    return F.transform(ring_texts, lambda r: F.struct(
        F.startswith(F.regexp_replace(r, r"\s", ""), F.lit("((")).alias("shell"),
        F.transform(
            F.split(F.trim(F.regexp_replace(r, r"[()]", "")), r"\s*,\s*"), vertex
        ).alias("pts"),
    ))


def ring_points(rings) -> Column:
    """Flatten rings into one vertex array (closing vertices included)."""
    return F.flatten(F.transform(_c(rings), lambda r: r["pts"]))


def ring_edges(rings) -> Column:
    """All ring segments as ``struct<ax, ay, bx, by>``, with a closing segment."""
    def edges_of(r):
        pts = r["pts"]
        n = F.size(pts)
        return F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(
                F.get(pts, i)["x"].alias("ax"), F.get(pts, i)["y"].alias("ay"),
                F.get(pts, (i + 1) % n)["x"].alias("bx"),
                F.get(pts, (i + 1) % n)["y"].alias("by")))
    return F.flatten(F.transform(F.filter(_c(rings), lambda r: F.size(r["pts"]) > 0),
                                 edges_of))


def with_geometry(df, wkt: str = "wkt", prefix: str = ""):
    """Add parsed geometry columns for a WKT column.

    Adds ``rings``, ``edges``, ``xmin``, ``ymin``, ``xmax``, ``ymax``, ``is_rect`` and
    ``geom_ok`` (the text parsed as a closed polygon or multipolygon), each with
    ``prefix`` prepended.
    """
    p = prefix
    rings = parse_rings(wkt)
    df = df.withColumn(f"{p}rings", rings)
    pts = ring_points(F.col(f"{p}rings"))
    xs = F.transform(pts, lambda v: v["x"])
    ys = F.transform(pts, lambda v: v["y"])
    gtype = geometry_type(wkt)
    parsed = (gtype.isin("POLYGON", "MULTIPOLYGON")
              & (F.size(F.col(f"{p}rings")) > 0)
              & F.forall(pts, lambda v: v["x"].isNotNull() & v["y"].isNotNull()
                         & (v["n"] == 2)))
    closed = F.forall(F.col(f"{p}rings"), lambda r: (F.size(r["pts"]) >= 4) & (
        F.get(r["pts"], 0)["x"] == F.element_at(r["pts"], -1)["x"]) & (
        F.get(r["pts"], 0)["y"] == F.element_at(r["pts"], -1)["y"]))
    df = (df
          .withColumn(f"{p}geom_ok", F.coalesce(parsed & closed, F.lit(False)))
          .withColumn(f"{p}edges", F.when(F.col(f"{p}geom_ok"),
                                          ring_edges(F.col(f"{p}rings"))))
          .withColumn(f"{p}xmin", F.when(F.col(f"{p}geom_ok"), F.array_min(xs)))
          .withColumn(f"{p}ymin", F.when(F.col(f"{p}geom_ok"), F.array_min(ys)))
          .withColumn(f"{p}xmax", F.when(F.col(f"{p}geom_ok"), F.array_max(xs)))
          .withColumn(f"{p}ymax", F.when(F.col(f"{p}geom_ok"), F.array_max(ys))))
    distinct_pts = F.array_distinct(F.transform(pts, lambda v: F.struct(v["x"], v["y"])))
    is_rect = (F.col(f"{p}geom_ok")
               & (F.size(F.col(f"{p}rings")) == 1)
               & (F.size(F.array_distinct(xs)) == 2)
               & (F.size(F.array_distinct(ys)) == 2)
               & (F.size(distinct_pts) == 4)
               & F.forall(F.col(f"{p}edges"),
                          lambda e: (e["ax"] == e["bx"]) | (e["ay"] == e["by"])))
    return df.withColumn(f"{p}is_rect", F.coalesce(is_rect, F.lit(False)))


def parse_summary(df, wkt: str = "wkt"):
    """Counts, bounds and validity of a WKT polygon column (one row per input row)."""
    rings = F.col("_rings")
    pts = ring_points(rings)
    gtype = geometry_type(wkt)
    known = gtype.isin("POLYGON", "MULTIPOLYGON")
    parsed = (known & (F.size(rings) > 0)
              & F.forall(pts, lambda v: v["x"].isNotNull() & v["y"].isNotNull()
                         & (v["n"] == 2)))
    closed = F.forall(rings, lambda r: (F.size(r["pts"]) >= 4) & (
        F.get(r["pts"], 0)["x"] == F.element_at(r["pts"], -1)["x"]) & (
        F.get(r["pts"], 0)["y"] == F.element_at(r["pts"], -1)["y"]))
    xs = F.transform(pts, lambda v: v["x"])
    ys = F.transform(pts, lambda v: v["y"])
    ok = F.coalesce(parsed, F.lit(False))
    return (df.withColumn("_rings", parse_rings(wkt))
              .withColumn("_ok", ok)
              .select(
                  *[c for c in df.columns],
                  F.when(known, gtype).alias("geometry_type"),
                  F.when(F.col("_ok"), F.size(F.filter(rings, lambda r: r["shell"]))
                         ).cast("int").alias("n_parts"),
                  F.when(F.col("_ok"), F.size(rings)).cast("int").alias("n_rings"),
                  F.when(F.col("_ok"), F.size(pts)).cast("int").alias("n_vertices"),
                  F.when(F.col("_ok"), F.array_min(xs)).alias("xmin"),
                  F.when(F.col("_ok"), F.array_min(ys)).alias("ymin"),
                  F.when(F.col("_ok"), F.array_max(xs)).alias("xmax"),
                  F.when(F.col("_ok"), F.array_max(ys)).alias("ymax"),
                  F.coalesce(F.col("_ok") & closed, F.lit(False)).alias("valid"),
              ))


# ---------------------------------------------------------------------------------
# Point predicates
# ---------------------------------------------------------------------------------

def _cross(e, px: Column, py: Column) -> Column:
    """Cross product (B - A) x (P - A) for edge A -> B."""
    return (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])


def _on_segment(e, px: Column, py: Column) -> Column:
    return ((_cross(e, px, py) == 0)
            & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
            & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"])))


def on_boundary(px, py, edges) -> Column:
    """The point lies on some edge (vertex included)."""
    px, py = _c(px), _c(py)
    return F.exists(_c(edges), lambda e: _on_segment(e, px, py))


def _crossings(px: Column, py: Column, edges: Column, tie_rule: bool) -> Column:
    """Edges crossed by the ray from the point towards +x (half-open in y).

    With ``tie_rule`` the point is treated as moved by the same tiny amount towards +x
    and +y, so an edge through the point counts when it passes to the right of the
    moved point.
    """
    def counted(e):
        dy = e["by"] - e["ay"]
        s = F.signum(dy)
        cross = _cross(e, px, py)
        straddles = (e["ay"] > py) != (e["by"] > py)
        hit = s * cross > 0
        if tie_rule:
            hit = hit | ((cross == 0) & (s * ((e["bx"] - e["ax"]) - dy) > 0))
        return straddles & hit
    return F.size(F.filter(edges, counted))


def strictly_inside(px, py, edges) -> Column:
    """Point strictly inside the polygon: boundary points are outside."""
    px, py, edges = _c(px), _c(py), _c(edges)
    return (~on_boundary(px, py, edges)) & (_crossings(px, py, edges, False) % 2 == 1)


def inside_or_on(px, py, edges) -> Column:
    """Point inside the polygon or on its boundary (closed polygon)."""
    px, py, edges = _c(px), _c(py), _c(edges)
    return on_boundary(px, py, edges) | (_crossings(px, py, edges, False) % 2 == 1)


def covers_half_open(px, py, edges) -> Column:
    """Point belongs to the polygon when moving it a tiny step towards +x and +y puts
    it strictly inside: squares own their left and bottom edges, not right and top."""
    px, py, edges = _c(px), _c(py), _c(edges)

    def along_diagonal(e):
        dx = e["bx"] - e["ax"]
        dy = e["by"] - e["ay"]
        return ((dx == dy) & (dx != 0) & (_cross(e, px, py) == 0)
                & (px >= F.least(e["ax"], e["bx"])) & (px < F.greatest(e["ax"], e["bx"])))
    return (~F.exists(edges, along_diagonal)) & (_crossings(px, py, edges, True) % 2 == 1)


def point_in_rect_strict(px, py, prefix: str = "") -> Column:
    p = prefix
    px, py = _c(px), _c(py)
    return ((px > F.col(f"{p}xmin")) & (px < F.col(f"{p}xmax"))
            & (py > F.col(f"{p}ymin")) & (py < F.col(f"{p}ymax")))


def point_in_rect_half_open(px, py, prefix: str = "") -> Column:
    p = prefix
    px, py = _c(px), _c(py)
    return ((px >= F.col(f"{p}xmin")) & (px < F.col(f"{p}xmax"))
            & (py >= F.col(f"{p}ymin")) & (py < F.col(f"{p}ymax")))


# ---------------------------------------------------------------------------------
# Segment predicates and distances
# ---------------------------------------------------------------------------------

def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_meet(e, f) -> Column:
    """Closed segments share at least one point (touching and overlap included)."""
    o1 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["ax"], f["ay"])
    o2 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["bx"], f["by"])
    o3 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["ax"], e["ay"])
    o4 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["bx"], e["by"])
    boxes = ((F.least(e["ax"], e["bx"]) <= F.greatest(f["ax"], f["bx"]))
             & (F.least(f["ax"], f["bx"]) <= F.greatest(e["ax"], e["bx"]))
             & (F.least(e["ay"], e["by"]) <= F.greatest(f["ay"], f["by"]))
             & (F.least(f["ay"], f["by"]) <= F.greatest(e["ay"], e["by"])))
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & boxes


def box_edges(xmin, ymin, xmax, ymax) -> Column:
    """The four sides of a closed box as an edge array."""
    xmin, ymin, xmax, ymax = (F.lit(v) if not isinstance(v, Column) else v
                              for v in (xmin, ymin, xmax, ymax))

    def edge(ax, ay, bx, by):
        return F.struct(ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"))
    return F.array(edge(xmin, ymin, xmax, ymin), edge(xmax, ymin, xmax, ymax),
                   edge(xmax, ymax, xmin, ymax), edge(xmin, ymax, xmin, ymin))


def polygon_meets_box(edges, rings, xmin, ymin, xmax, ymax, prefix: str = "") -> Column:
    """The closed polygon and the closed box share at least one point.

    True when the bounding boxes overlap and an edge meets a box side, a polygon vertex
    lies in the box, or a box corner lies inside the polygon. A box wholly inside a hole
    meets nothing.
    """
    p = prefix
    edges, rings = _c(edges), _c(rings)
    lit = F.lit
    bbox = ((F.col(f"{p}xmin") <= lit(xmax)) & (F.col(f"{p}xmax") >= lit(xmin))
            & (F.col(f"{p}ymin") <= lit(ymax)) & (F.col(f"{p}ymax") >= lit(ymin)))
    sides = box_edges(xmin, ymin, xmax, ymax)
    crossing = F.exists(edges, lambda e: F.exists(sides, lambda s: segments_meet(e, s)))
    vertex_in = F.exists(ring_points(rings), lambda v: (v["x"] >= lit(xmin))
                         & (v["x"] <= lit(xmax)) & (v["y"] >= lit(ymin))
                         & (v["y"] <= lit(ymax)))
    corner_in = inside_or_on(lit(xmin), lit(ymin), edges)
    return bbox & (crossing | vertex_in | corner_in)


def point_segment_distance(e, px: Column, py: Column) -> Column:
    """Planar distance from a point to a closed segment."""
    dx = e["bx"] - e["ax"]
    dy = e["by"] - e["ay"]
    len2 = dx * dx + dy * dy
    t = F.coalesce(F.try_divide((px - e["ax"]) * dx + (py - e["ay"]) * dy, len2),
                   F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    qx = e["ax"] + t * dx
    qy = e["ay"] + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def distance_to_polygon(px, py, edges) -> Column:
    """Distance from a point to a closed polygon: 0 inside or on it, else the distance
    to the nearest edge."""
    px, py, edges = _c(px), _c(py), _c(edges)
    nearest = F.array_min(F.transform(edges, lambda e: point_segment_distance(e, px, py)))
    return F.when(inside_or_on(px, py, edges), F.lit(0.0)).otherwise(nearest)


# ---------------------------------------------------------------------------------
# Centroid and first vertex
# ---------------------------------------------------------------------------------

def centroid(rings) -> Column:
    """Area-weighted centroid ``struct<x, y>`` of a polygon or multipolygon.

    Each ring is shifted to its first vertex before the shoelace sums (small cells far
    from the origin would otherwise lose precision). Shells add their absolute area and
    holes subtract theirs, so ring orientation and start vertex do not matter. Zero
    total area gives nulls.
    """
    def ring_sums(r):
        pts = r["pts"]
        n = F.size(pts)
        x0 = F.get(pts, 0)["x"]
        y0 = F.get(pts, 0)["y"]
        zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"),
                        F.lit(0.0).alias("cy"))

        def step(acc, i):
            xi = F.get(pts, i)["x"] - x0
            yi = F.get(pts, i)["y"] - y0
            xj = F.get(pts, (i + 1) % n)["x"] - x0
            yj = F.get(pts, (i + 1) % n)["y"] - y0
            return _once(xi * yj - xj * yi, lambda cr: F.struct(
                (acc["a2"] + cr).alias("a2"),
                (acc["cx"] + (xi + xj) * cr).alias("cx"),
                (acc["cy"] + (yi + yj) * cr).alias("cy")))
        sign = F.when(r["shell"], F.lit(1.0)).otherwise(F.lit(-1.0))
        return _once(F.aggregate(F.sequence(F.lit(0), n - 1), zero, step), lambda s: F.struct(
            (sign * F.abs(s["a2"])).alias("w"),
            (sign * (F.abs(s["a2"]) * x0 + F.signum(s["a2"]) * s["cx"] / 3.0)).alias("wx"),
            (sign * (F.abs(s["a2"]) * y0 + F.signum(s["a2"]) * s["cy"] / 3.0)).alias("wy")))

    per_ring = F.transform(F.filter(_c(rings), lambda r: F.size(r["pts"]) > 0), ring_sums)
    total = F.aggregate(
        per_ring,
        F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy")),
        lambda acc, r: F.struct((acc["w"] + r["w"]).alias("w"),
                                (acc["wx"] + r["wx"]).alias("wx"),
                                (acc["wy"] + r["wy"]).alias("wy")))
    return _once(total, lambda t: F.struct(F.try_divide(t["wx"], t["w"]).alias("x"),
                                           F.try_divide(t["wy"], t["w"]).alias("y")))


def first_decimal_pair(wkt) -> Column:
    """``struct<lon, lat>`` of the first WKT pair whose two numbers both have a decimal
    point; null fields when none matches. Exponents are not understood."""
    wkt = _c(wkt)
    lon = F.regexp_extract(wkt, FIRST_DECIMAL_PAIR, 1)
    lat = F.regexp_extract(wkt, FIRST_DECIMAL_PAIR, 2)
    return F.struct(F.when(lon != "", lon).try_cast("double").alias("lon"),
                    F.when(lat != "", lat).try_cast("double").alias("lat"))


def planar_distance(ax, ay, bx, by) -> Column:
    """Straight-line distance in degrees between two points."""
    dx = _c(bx) - _c(ax)
    dy = _c(by) - _c(ay)
    return F.sqrt(dx * dx + dy * dy)


def point_wkt(x, y) -> Column:
    """``POINT (x y)`` text for a longitude/latitude pair."""
    return F.concat(F.lit("POINT ("), _c(x).cast("string"), F.lit(" "),
                    _c(y).cast("string"), F.lit(")"))
