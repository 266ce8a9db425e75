"""Nearest weather station per grid cell, in planar degrees.

Fixed radius: stations are bucketed on a square grid whose side equals the search
radius, and every bucket lists the stations of its 3 x 3 neighbourhood. A cell looks up
the single bucket holding its reference point, so every station within the radius is
among its candidates: one equi-join, no cross join and no pairwise scan. With a bucket
table that passes the broadcast size check the search runs in the cells' own tasks,
without a shuffle; beyond it the same join runs as a shuffle join.

Any distance: levels whose bucket side doubles each time, from one that suits how densely
stations stand. Candidates are rows joined on
the bucket key and reduced to one best station per cell; at level ``k`` a cell's best
candidate is final once its distance is at most the bucket side (minus the cell's reach
beyond its reference point), because any station outside the 3 x 3 neighbourhood is
farther than that. Each level only sees the cells still open (levels are checkpointed,
and the search stops when none is left), and the number of levels follows from the
extent of the data, so the answer is exact whatever the distances.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firegrid.functions import geometry as G
from firegrid.operators.broadcast import checked_broadcast
from firegrid.session import checkpoint_root

# The original search radius: "160 km" taken as 160/111 degrees on both axes.
RADIUS_DEGREES = 160.0 / 111.0
# Bucket sides are a hair larger than the radius they serve, so that rounding in the
# division can never push a station within the radius two buckets away.
_SLACK = 1.0 + 1e-9
_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _station_points(stations: DataFrame) -> DataFrame:
    return stations.select(F.col("id").alias("sid"), F.col("longitude").alias("sx"),
                           F.col("latitude").alias("sy")).filter(
        F.col("sx").isNotNull() & F.col("sy").isNotNull())


def _bucket_table(points: DataFrame, side: float, level: int) -> DataFrame:
    """Bucket key -> candidate stations of its 3 x 3 neighbourhood, for the fixed-radius
    search. A list holds the stations of a (3 x radius)-square window, so its length is
    bounded by station density, not by the size of any table."""
    cand = F.struct("sx", "sy", "sid")
    spread = _station_rows(points, side * _SLACK)
    table = spread.groupBy("_bx", "_by").agg(F.collect_list(cand).alias("cands"))
    return table.select(F.col("_bx").alias(f"_bx{level}"), F.col("_by").alias(f"_by{level}"),
                        F.col("cands").alias(f"_cands{level}"))


def _station_rows(points: DataFrame, size: float) -> DataFrame:
    """Each station once per bucket of its 3 x 3 neighbourhood: ``_bx, _by, sx, sy, sid``."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in _OFFSETS])
    return (points.select(F.floor(F.col("sx") / size).alias("_b0x"),
                          F.floor(F.col("sy") / size).alias("_b0y"),
                          "sx", "sy", "sid", F.explode(offsets).alias("o"))
            .select((F.col("_b0x") + F.col("o.dx")).cast("long").alias("_bx"),
                    (F.col("_b0y") + F.col("o.dy")).cast("long").alias("_by"),
                    "sx", "sy", "sid"))


def _search_radius(cells: DataFrame, stations: DataFrame, px: Column, py: Column,
                   distance, radius: float, broadcast_max_rows: int) -> DataFrame:
    """Add ``_best`` = struct(distance, sid) of the nearest station within ``radius`` of
    the reference point (null when none is in range). Every station within the radius
    lies in the 3 x 3 neighbourhood of the point's bucket, so one equi-join finds them;
    with a broadcast bucket table it runs in the cells' own tasks."""
    table = checked_broadcast(_bucket_table(_station_points(stations), radius, 0),
                              broadcast_max_rows)
    size = radius * _SLACK
    valid = px.isNotNull() & py.isNotNull()
    df = cells.withColumns({
        "_kx0": F.when(valid, F.floor(px / size).cast("long")),
        "_ky0": F.when(valid, F.floor(py / size).cast("long"))})
    df = df.join(table, (F.col("_kx0") == F.col("_bx0")) & (F.col("_ky0") == F.col("_by0")),
                 "left")
    scored = F.filter(F.transform(F.col("_cands0"), lambda c: F.struct(
        distance(c).alias("d"), c["sid"].alias("sid"))), lambda t: t["d"] <= F.lit(radius))
    return df.withColumn("_best", F.array_min(scored)).drop("_kx0", "_ky0", "_bx0", "_by0",
                                                            "_cands0")


def _first_side(points: DataFrame, most: float) -> float:
    """Side of a bucket that would hold one station if all were spread evenly, ``most`` at most.

    So a cell meets a few stations at the first level, however densely they stand."""
    n, *ends = points.agg(F.count(F.lit(1)), F.min("sx"), F.max("sx"), F.min("sy"), F.max("sy")).first()
    area = (ends[1] - ends[0]) * (ends[3] - ends[2]) if n else 0.0
    return min(math.sqrt(area / n), most) if area > 0 else most


def _level_count(points: DataFrame, refs: DataFrame, radius: float) -> int:
    """Doubling levels after which every reference point has resolved.

    The nearest station of any point is at most the diagonal of the box holding all
    points and stations (plus the cells' reach beyond their reference point), so the
    first level whose side covers that distance resolves every cell. One aggregate row
    per table comes back to the driver.
    """
    s = points.agg(F.min("sx"), F.max("sx"), F.min("sy"), F.max("sy")).first()
    c = refs.agg(F.min("_px"), F.max("_px"), F.min("_py"), F.max("_py"),
                 F.max("_slack")).first()
    if s[0] is None or c[0] is None:
        return 1
    span = math.hypot(max(s[1], c[1]) - min(s[0], c[0]), max(s[3], c[3]) - min(s[2], c[2]))
    need = span + 2 * (c[4] or 0.0)
    levels = 1
    while radius * 2 ** (levels - 1) < need:
        levels += 1
    return levels


def _search_any(cells: DataFrame, stations: DataFrame, key: str, px: Column, py: Column,
                distance, slack: Column, carry: list[str], radius: float,
                broadcast_max_rows: int) -> DataFrame:
    """Add ``_best`` = struct(distance, sid) of the nearest station at any distance.

    Level ``k`` buckets stations with side ``radius * 2**k``, where a smaller ``radius`` is taken
    if stations stand densely. Candidates are rows (a
    cell's reference point joined to the stations listed in its bucket's 3 x 3
    neighbourhood), reduced to the best per cell by a grouped ``min`` that combines on
    the map side. A cell resolves at the first level where its best candidate lies
    within the side minus its reach beyond the reference point: no station outside the
    neighbourhood can be closer. Later levels only see the cells still open. ``key``
    must identify a cell; ``carry`` lists cell columns that ``distance`` reads.
    """
    checkpoint_root(cells.sparkSession)
    points = _station_points(stations)
    small = points.limit(broadcast_max_rows + 1).count() * 9 <= broadcast_max_rows
    radius = _first_side(points, radius)
    refs = cells.select(key, px.alias("_px"), py.alias("_py"), slack.alias("_slack"),
                        *carry).filter(F.col("_px").isNotNull() & F.col("_py").isNotNull())
    # Each level's open cells and results are written to the checkpoint folder: the
    # lineage stays one level deep and a lost executor recomputes one level only.
    open_ = refs.checkpoint()
    found = []
    for level in range(_level_count(points, open_, radius)):
        side = radius * 2 ** level
        size = side * _SLACK
        rows = _station_rows(points, size)
        rows = F.broadcast(rows) if small else rows
        keyed = open_.withColumns({"_kx": F.floor(F.col("_px") / size).cast("long"),
                                   "_ky": F.floor(F.col("_py") / size).cast("long")})
        cand = keyed.join(rows, (F.col("_kx") == F.col("_bx")) & (F.col("_ky") == F.col("_by")))
        c = F.struct("sx", "sy", "sid")
        scored = cand.select(key, F.struct(distance(c).alias("d"), F.col("sid")).alias("_s"),
                             "_slack").filter(F.col("_s.d") <= F.lit(side) - F.col("_slack"))
        best = scored.groupBy(key).agg(F.min("_s").alias("_best")).checkpoint()
        found.append(best)
        open_ = open_.join(best.select(key), key, "left_anti").checkpoint()
        if open_.isEmpty():
            break
    resolved = reduce(DataFrame.unionByName, found)
    return cells.join(resolved, key, "left")


def _point_distance(px: Column, py: Column):
    def distance(c):
        return G.planar_distance(px, py, c["sx"], c["sy"])
    return distance


def with_centroids(cells: DataFrame, wkt: str = "wkt") -> DataFrame:
    """Add ``centroid_x`` and ``centroid_y`` (area-weighted) to a cell table."""
    cols = cells.columns
    parsed = G.with_geometry(cells, wkt, prefix="_g_")
    placed = parsed.select(*cols, F.when(F.col("_g_geom_ok"), G.centroid("_g_rings")).alias("_g_c"))
    return placed.select(*cols, F.col("_g_c.x").alias("centroid_x"),
                         F.col("_g_c.y").alias("centroid_y"))


def nearest_station(cells: DataFrame, stations: DataFrame,
                    radius: float | None = RADIUS_DEGREES,
                    broadcast_max_rows: int = 200_000, key: str = "fid") -> DataFrame:
    """Nearest station to each cell's centroid.

    With a ``radius`` only stations at distance <= radius (edge included) qualify and
    cells with none get nulls; with ``radius=None`` every cell gets the nearest station
    at any distance (``key`` must then identify a cell). Ties go to the smallest id.
    Adds ``centroid_x``, ``centroid_y`` (unless the cells carry them already),
    ``nearest_station_id`` and ``distance``; one row per input row.
    """
    with_c = cells if "centroid_x" in cells.columns else with_centroids(cells)
    px, py = F.col("centroid_x"), F.col("centroid_y")
    if radius is not None:
        found = _search_radius(with_c, stations, px, py, _point_distance(px, py), radius,
                               broadcast_max_rows)
    else:
        found = _search_any(with_c, stations, key, px, py,
                            _point_distance(F.col("_px"), F.col("_py")), F.lit(0.0), [],
                            RADIUS_DEGREES, broadcast_max_rows)
    return found.withColumn("nearest_station_id", F.col("_best.sid")) \
        .withColumn("distance", F.col("_best.d")).drop("_best")


def nearest_station_ties(cells: DataFrame, stations: DataFrame,
                         radius: float = RADIUS_DEGREES,
                         broadcast_max_rows: int = 200_000) -> DataFrame:
    """Cells whose nearest in-range stations tie exactly, one row per tied station,
    ``chosen`` marking the one the search selects (smallest id)."""
    with_c = with_centroids(cells)
    points = _station_points(stations)
    table = checked_broadcast(_bucket_table(points, radius, 0), broadcast_max_rows)
    size = radius * _SLACK
    px, py = F.col("centroid_x"), F.col("centroid_y")
    keyed = (with_c.filter(px.isNotNull() & py.isNotNull())
             .withColumn("_kx0", F.floor(px / size).cast("long"))
             .withColumn("_ky0", F.floor(py / size).cast("long")))
    joined = keyed.join(table, (F.col("_kx0") == F.col("_bx0"))
                        & (F.col("_ky0") == F.col("_by0")), "inner")
    dist = _point_distance(px, py)
    scored = F.filter(F.transform(F.col("_cands0"), lambda c: F.struct(
        dist(c).alias("d"), c["sid"].alias("sid"))), lambda s: s["d"] <= F.lit(radius))
    best = F.array_min(scored)
    tied = F.filter(scored, lambda s: s["d"] == best["d"])
    out = joined.withColumn("_tied", tied).withColumn("_best", best) \
        .filter(F.size("_tied") >= 2)
    return out.select("fid", F.explode("_tied").alias("t"), "_best").select(
        "fid", F.col("t.sid").alias("station_id"), F.col("t.d").alias("distance"),
        (F.col("t.sid") == F.col("_best.sid")).alias("chosen"))


def nearest_station_to_polygon(cells: DataFrame, stations: DataFrame,
                               broadcast_max_rows: int = 200_000, key: str = "fid"
                               ) -> DataFrame:
    """Nearest station to each cell polygon itself (0 inside or on it), at any
    distance; ``key`` identifies a cell. Adds ``station_id`` and ``distance``."""
    cols = cells.columns
    parsed = G.with_geometry(cells, "wkt", prefix="_g_")
    ok = F.col("_g_geom_ok")
    cx = F.when(ok, (F.col("_g_xmin") + F.col("_g_xmax")) / 2)
    cy = F.when(ok, (F.col("_g_ymin") + F.col("_g_ymax")) / 2)
    half_diag = F.when(ok, F.sqrt(
        (F.col("_g_xmax") - F.col("_g_xmin")) ** 2 + (F.col("_g_ymax") - F.col("_g_ymin")) ** 2
    ) / 2)

    def distance(c):
        return G.distance_to_polygon(c["sx"], c["sy"], F.col("_g_edges"))
    found = _search_any(parsed, stations, key, cx, cy, distance, half_diag, ["_g_edges"],
                        RADIUS_DEGREES, broadcast_max_rows)
    return found.select(*cols, F.col("_best.sid").alias("station_id"),
                        F.col("_best.d").alias("distance"))


def radius_from_km(km: float, km_per_degree: float = 111.0) -> float:
    return km / km_per_degree
