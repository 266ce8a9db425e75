"""Spatial joins and range queries as tile equi-joins.

Catalyst has no spatial join: a bare polygon predicate would become a nested loop. Here
every polygon is exploded into the square tiles its bounding box covers and every point
computes its single tile with ``floor``, so the join is an ordinary equi-join on
``(tx, ty)`` that Spark can hash-partition, broadcast or split when skewed. A point has
one tile, so no pair can appear twice and nothing needs de-duplicating.

Tiles are ``1 / tiles_per_degree`` degrees wide and ``tiles_per_degree`` must be a power
of two, so ``x * tiles_per_degree`` is exact and a tile boundary is never blurred by
rounding. Each (polygon, tile) is classified once: tiles that the polygon boundary does
not touch are wholly inside (every point matches with no geometry test) or wholly
outside (dropped); only boundary tiles test the point, with a four-comparison fast path
for axis-aligned rectangles and an edge loop otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firegrid.functions import geometry as G
from firegrid.operators.broadcast import checked_broadcast
from firegrid.session import scratch_path

DEFAULT_BROADCAST = 200_000

STRICT = "strict"          # boundary points belong to no polygon
HALF_OPEN = "half_open"    # a point belongs where a tiny +x/+y move puts it inside
CLOSED = "closed"          # boundary points belong (box and touch queries)

DEFAULT_TILES_PER_DEGREE = 256


def _check_power_of_two(n: int) -> float:
    if n <= 0 or (n & (n - 1)) != 0:
        raise ValueError(f"tiles_per_degree must be a power of two, got {n}")
    return float(n)


def tile_of(v, tiles_per_degree: int) -> Column:
    n = _check_power_of_two(tiles_per_degree)
    v = F.col(v) if isinstance(v, str) else v
    return F.floor(v * F.lit(n)).cast("long")


def _tile_range(lo: Column, hi: Column, n: float, closed_upper: bool) -> Column:
    start = F.floor(lo * F.lit(n)).cast("long")
    stop = (F.floor(hi * F.lit(n)) if closed_upper
            else F.ceil(hi * F.lit(n)) - 1).cast("long")
    return F.when(stop >= start, F.sequence(start, stop))


def polygon_tiles(polys: DataFrame, tiles_per_degree: int, mode: str) -> DataFrame:
    """Explode parsed polygons (see ``with_geometry``) into classified tiles.

    Adds ``tx``, ``ty`` and ``tile_status`` ('inside' or 'boundary'); tiles wholly
    outside the polygon are dropped. ``edges`` is kept only where a boundary tile of a
    non-rectangular polygon needs it, and then holds the edges that reach into the tile's
    row: a point's crossings depend on no others. Edges are dealt out by row before rows
    are cut into tiles, so a detailed outline isn't copied whole for every tile.
    """
    n = _check_power_of_two(tiles_per_degree)
    closed_upper = mode == CLOSED
    t0x = F.col("tx") / F.lit(n)
    t0y = F.col("ty") / F.lit(n)
    t1x = (F.col("tx") + 1) / F.lit(n)
    t1y = (F.col("ty") + 1) / F.lit(n)
    in_row = F.filter("edges", lambda e: (F.least(e["ay"], e["by"]) <= t1y)
                      & (F.greatest(e["ay"], e["by"]) >= t0y))
    tiles = (polys.filter(F.col("geom_ok"))
             .withColumn("ty", F.explode(_tile_range(F.col("ymin"), F.col("ymax"), n,
                                                     closed_upper)))
             .withColumn("edges", in_row)
             .withColumn("tx", F.explode(_tile_range(F.col("xmin"), F.col("xmax"), n,
                                                     closed_upper))))
    sides = G.box_edges(t0x, t0y, t1x, t1y)
    touches = F.exists(F.col("edges"), lambda e: (
        ((e["ax"] >= t0x) & (e["ax"] <= t1x) & (e["ay"] >= t0y) & (e["ay"] <= t1y))
        | F.exists(sides, lambda s: G.segments_meet(e, s))))
    centre_in = G.strictly_inside((t0x + t1x) / 2, (t0y + t1y) / 2, F.col("edges"))
    status = (F.when(F.col("is_rect") | touches, F.lit("boundary"))
              .when(centre_in, F.lit("inside")))
    tiles = tiles.withColumn("tile_status", status).filter(F.col("tile_status").isNotNull())
    return tiles.withColumn(
        "edges", F.when((F.col("tile_status") == "boundary") & ~F.col("is_rect"),
                        F.col("edges")))


def _membership(px: Column, py: Column, mode: str, field=F.col) -> Column:
    """Whether the point belongs to the candidate tile row whose columns ``field``
    returns (a column of the joined row, or a field of an array element)."""
    xmin, ymin, xmax, ymax = (field(c) for c in ("xmin", "ymin", "xmax", "ymax"))
    edges = field("edges")
    if mode == STRICT:
        rect = (px > xmin) & (px < xmax) & (py > ymin) & (py < ymax)
        general = G.strictly_inside(px, py, edges)
    elif mode == HALF_OPEN:
        rect = (px >= xmin) & (px < xmax) & (py >= ymin) & (py < ymax)
        general = G.covers_half_open(px, py, edges)
    elif mode == CLOSED:
        rect = (px >= xmin) & (px <= xmax) & (py >= ymin) & (py <= ymax)
        general = G.inside_or_on(px, py, edges)
    else:
        raise ValueError(f"unknown membership mode {mode!r}")
    return (F.when(field("tile_status") == "inside", F.lit(True))
            .when(field("is_rect"), rect)
            .otherwise(general))


_TILE_FIELDS = ["tile_status", "is_rect", "xmin", "ymin", "xmax", "ymax", "edges"]


def _tile_table(polygons: DataFrame, keep: dict[str, str], mode: str,
                tiles_per_degree: int, wkt: str) -> DataFrame:
    polys = G.with_geometry(polygons.select(*keep.keys(), wkt), wkt)
    return tile_table(polys, keep, mode, tiles_per_degree)


def tile_table(parsed: DataFrame, keep: dict[str, str], mode: str,
               tiles_per_degree: int = DEFAULT_TILES_PER_DEGREE) -> DataFrame:
    """Classified tiles of polygons already parsed with ``geometry.with_geometry``:
    ``tx, ty``, the tile fields the membership test reads, and the ``keep`` columns
    under their new names. Build it once and join many point tables to it."""
    return polygon_tiles(parsed, tiles_per_degree, mode).select(
        "tx", "ty", *_TILE_FIELDS, *[F.col(src).alias(dst) for src, dst in keep.items()])


def points_in_tiles(points: DataFrame, tiles: DataFrame, x: str, y: str,
                    kept: list[str], mode: str = STRICT,
                    tiles_per_degree: int = DEFAULT_TILES_PER_DEGREE,
                    broadcast_max_rows: int | None = None) -> DataFrame:
    """Join points to a tile table (see ``tile_table``) and keep the pairs whose point
    belongs to the polygon; ``kept`` names the polygon columns to output."""
    n = _check_power_of_two(tiles_per_degree)
    tiles = checked_broadcast(
        tiles, broadcast_max_rows if broadcast_max_rows is not None else DEFAULT_BROADCAST,
        hashed=True)
    point_cols = points.columns
    keyed = (points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
             .withColumns({"tx": F.floor(F.col(x) * F.lit(n)).cast("long"),
                           "ty": F.floor(F.col(y) * F.lit(n)).cast("long")}))
    joined = keyed.join(tiles, ["tx", "ty"], "inner")
    return (joined.filter(_membership(F.col(x), F.col(y), mode))
            .select(*[F.col(c) for c in point_cols], *[F.col(v) for v in kept]))


def points_in_polygons(points: DataFrame, polygons: DataFrame, x: str, y: str,
                       keep: dict[str, str], mode: str = STRICT,
                       tiles_per_degree: int = DEFAULT_TILES_PER_DEGREE,
                       wkt: str = "wkt", broadcast_max_rows: int | None = None
                       ) -> DataFrame:
    """Pair every point row with each polygon that contains it.

    ``keep`` maps polygon columns to output names (for example ``{"fid":
    "polygon_id"}``); all point columns are kept unchanged and in order. ``mode`` is
    ``strict`` (boundary belongs nowhere), ``half_open`` (squares own left and bottom
    edges) or ``closed``. Points with a null coordinate match nothing. The polygon tile
    table is broadcast when its size check passes; otherwise both sides are shuffled on
    the tile key and adaptive execution splits hot tiles.
    """
    _check_power_of_two(tiles_per_degree)
    tiles = _tile_table(polygons, keep, mode, tiles_per_degree, wkt)
    return points_in_tiles(points, tiles, x, y, list(keep.values()), mode,
                           tiles_per_degree, broadcast_max_rows)


def points_outside_polygons(points: DataFrame, polygons: DataFrame, x: str, y: str,
                            mode: str = STRICT,
                            tiles_per_degree: int = DEFAULT_TILES_PER_DEGREE,
                            wkt: str = "wkt") -> DataFrame:
    """Point rows that no polygon contains (repeats kept, columns unchanged).

    Candidates are gathered into one array per tile (bounded by how many polygons share
    a tile), so each point row meets at most one tile row in a left join and is kept
    when no candidate contains it. Rows with a null coordinate are kept: they lie in no
    polygon.
    """
    n = _check_power_of_two(tiles_per_degree)
    tiles = _tile_table(polygons, {}, mode, tiles_per_degree, wkt)
    per_tile = tiles.groupBy("tx", "ty").agg(
        F.collect_list(F.struct(*_TILE_FIELDS)).alias("_cands"))
    per_tile = checked_broadcast(per_tile, DEFAULT_BROADCAST, hashed=True)
    cols = points.columns
    keyed = (points.withColumn("tx", F.floor(F.col(x) * F.lit(n)).cast("long"))
             .withColumn("ty", F.floor(F.col(y) * F.lit(n)).cast("long")))
    px, py = F.col(x), F.col(y)
    contained = F.exists(F.col("_cands"),
                         lambda c: _membership(px, py, mode, lambda name: c[name]))
    joined = keyed.join(per_tile, ["tx", "ty"], "left")
    return joined.filter(F.col("_cands").isNull() | ~contained).select(*cols)


def in_box(df: DataFrame, x: str, y: str, xmin: float, ymin: float, xmax: float,
           ymax: float) -> DataFrame:
    """Rows whose point lies in the closed box (a plain filter Parquet can push down)."""
    return df.filter(F.col(x).between(xmin, xmax) & F.col(y).between(ymin, ymax))


def polygons_meeting_box(polygons: DataFrame, xmin: float, ymin: float, xmax: float,
                         ymax: float, wkt: str = "wkt") -> DataFrame:
    """Polygon rows that share at least one point with the closed box, unclipped."""
    cols = polygons.columns
    parsed = G.with_geometry(polygons, wkt, prefix="_g_")
    meets = G.polygon_meets_box("_g_edges", "_g_rings", xmin, ymin, xmax, ymax,
                                prefix="_g_")
    return parsed.filter(F.col("_g_geom_ok") & meets).select(*cols)


# A tile holding more polygon boxes than this is split into four, up to SPLIT_LEVELS
# times, so crowded areas do not make one tile test all pairs of its boxes. Boxes that
# still share a finest tile all come within a few metres of each other; polygons that
# meet in one point stay together there, and every pair of them is a real neighbour.
TILE_CAPACITY = 64
SPLIT_LEVELS = 8


def _split_hot_tiles(entries: DataFrame, n: float, capacity: int, levels: int
                     ) -> DataFrame:
    """Refine ``(id, xmin, ymin, xmax, ymax, lvl, tx, ty)`` box entries: an entry in a
    tile holding more than ``capacity`` boxes is replaced by the entries of the four
    sub-tiles its closed box touches. Tile sides halve at each level.

    The refinement stops at the first level without a crowded tile (for a grid of
    similar cells that is the first one). Each refined level is written below the
    checkpoint root, so the plan of the next level starts from that table.
    """
    spark = entries.sparkSession
    for _ in range(levels):
        counts = entries.groupBy("lvl", "tx", "ty").agg(F.count(F.lit(1)).alias("_k"))
        hot = counts.filter(F.col("_k") > capacity).select("lvl", "tx", "ty",
                                                           F.lit(True).alias("_hot"))
        if hot.isEmpty():
            break
        # Every hot tile holds more than ``capacity`` entries, so there are at most
        # entries / capacity of them.
        marked = entries.join(checked_broadcast(hot), ["lvl", "tx", "ty"], "left")
        calm = marked.filter(F.col("_hot").isNull()).drop("_hot")
        size = F.lit(n) * F.pow(F.lit(2.0), F.col("lvl") + 1)
        sub = marked.filter(F.col("_hot"))

        def child(lo, hi, t):
            start = F.greatest(F.floor(F.col(lo) * size), F.col(t) * 2)
            stop = F.least(F.floor(F.col(hi) * size), F.col(t) * 2 + 1)
            return F.sequence(start.cast("long"), stop.cast("long"))
        sub = (sub.withColumn("tx", F.explode(child("xmin", "xmax", "tx")))
               .withColumn("ty", F.explode(child("ymin", "ymax", "ty")))
               .withColumn("lvl", F.col("lvl") + 1).drop("_hot"))
        path = scratch_path(spark, "adjacency_tiles")
        calm.unionByName(sub).write.parquet(path)
        entries = spark.read.parquet(path)
    return entries


def derived_adjacency(cells: DataFrame, id_col: str = "fid", wkt: str = "wkt",
                      tiles_per_degree: int = DEFAULT_TILES_PER_DEGREE,
                      capacity: int = TILE_CAPACITY, levels: int = SPLIT_LEVELS
                      ) -> DataFrame:
    """Ordered pairs ``(fid, neighbour)`` of distinct cells whose polygons touch.

    Each closed bounding box is entered in every tile it meets; crowded tiles are split
    (see ``_split_hot_tiles``), so candidates are the pairs sharing a small tile. Each
    pair is tested once, in the tile holding the lower-left corner of the overlap of the
    two boxes, so no distinct is needed. Edges join in only for pairs whose boxes
    overlap, and touching means any two edges share a point (a corner is enough).
    """
    n = _check_power_of_two(tiles_per_degree)
    polys = G.with_geometry(cells.select(F.col(id_col).alias("id"), wkt), wkt)
    base = polys.filter(F.col("geom_ok")).select("id", "xmin", "ymin", "xmax", "ymax")
    entries = (base.withColumn("lvl", F.lit(0))
               .withColumn("tx", F.explode(_tile_range(F.col("xmin"), F.col("xmax"), n, True)))
               .withColumn("ty", F.explode(_tile_range(F.col("ymin"), F.col("ymax"), n, True))))
    leaves = _split_hot_tiles(entries, n, capacity, levels)
    a = leaves.select(*[F.col(c).alias(f"a_{c}") for c in leaves.columns])
    b = leaves.select(*[F.col(c).alias(f"b_{c}") for c in leaves.columns])
    pairs = a.join(b, (F.col("a_lvl") == F.col("b_lvl")) & (F.col("a_tx") == F.col("b_tx"))
                   & (F.col("a_ty") == F.col("b_ty")) & (F.col("a_id") < F.col("b_id")))
    ox = F.greatest("a_xmin", "b_xmin")
    oy = F.greatest("a_ymin", "b_ymin")
    overlap = ((ox <= F.least("a_xmax", "b_xmax")) & (oy <= F.least("a_ymax", "b_ymax")))
    size = F.lit(n) * F.pow(F.lit(2.0), F.col("a_lvl"))
    canonical = ((F.floor(ox * size) == F.col("a_tx"))
                 & (F.floor(oy * size) == F.col("a_ty")))
    candidates = pairs.filter(overlap & canonical).select(F.col("a_id").alias("fid"),
                                                          F.col("b_id").alias("neighbour"))
    edges = polys.filter(F.col("geom_ok")).select("id", "edges")
    tested = (candidates
              .join(edges.select(F.col("id").alias("fid"), F.col("edges").alias("a_edges")),
                    "fid")
              .join(edges.select(F.col("id").alias("neighbour"),
                                 F.col("edges").alias("b_edges")), "neighbour"))
    touching = F.exists(F.col("a_edges"), lambda e: F.exists(
        F.col("b_edges"), lambda f: G.segments_meet(e, f)))
    found = tested.filter(touching).select("fid", "neighbour")
    both = found.unionByName(found.select(F.col("neighbour").alias("fid"),
                                          F.col("fid").alias("neighbour")))
    return both.select(F.col("fid").alias(id_col), "neighbour")
