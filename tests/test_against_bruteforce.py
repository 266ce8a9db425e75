"""Spatial joins, statistics and nearest-station search against exact brute force on
the real test tables (the small scale and the copy with nulls and repeats)."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd
import pytest

from firegrid.operators import spatial
from firegrid.plans import queries as q
from tests import bruteforce as bf

SCALES = ["sf0.01", "odd"]


def _pd(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} missing")
    return path


@pytest.fixture(scope="module")
def grid(folder):
    cells = _pd(folder, "grid_cells")
    out = []
    for fid, wkt in zip(cells.fid, cells.wkt):
        parts = bf.parse_wkt(wkt)
        out.append((int(fid), wkt, parts, bf.edges_of(parts), bf.bbox(parts)))
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def _row(values):
    return tuple(_key(v) for v in values)


def _bands(values):
    return tuple(None if v is None or pd.isna(v) else int(v) for v in values)


def _candidates(grid, x, y, closed=True):
    for fid, _, _, edges, (x0, y0, x1, y1) in grid:
        if x0 <= x <= x1 and y0 <= y <= y1:
            yield fid, edges


def test_detections_to_cells(spark, folder, grid):
    det = _pd(folder, "fire_detections")
    cols = list(det.columns)
    want = Counter()
    for rec in det.itertuples(index=False):
        if pd.isna(rec.longitude) or pd.isna(rec.latitude):
            continue
        for fid, edges in _candidates(grid, rec.longitude, rec.latitude):
            if bf.strictly_inside((rec.longitude, rec.latitude), edges):
                want[_row(list(rec)) + (fid,)] += 1
    got_df = q.detections_to_cells(spark, folder)
    assert got_df.columns == cols + ["polygon_id"]
    got = Counter(_row(r) for r in got_df.toPandas().astype(object).itertuples(index=False))
    assert got == want
    outside = q.detections_outside_grid(spark, folder).count()
    assert outside + sum(want.values()) == len(det)


def test_pixel_membership_and_statistics(spark, folder, grid):
    px = _pd(folder, "raster_pixels")
    member = []
    for rec in px.itertuples(index=False):
        hits = [fid for fid, edges in _candidates(grid, rec.x, rec.y)
                if bf.covers_half_open((rec.x, rec.y), edges)]
        assert len(hits) <= 1
        if hits:
            member.append((hits[0], rec.x, rec.y, int(rec.vintage), list(rec.bands)))
    got = q.pixel_to_cell(spark, folder).collect()
    assert Counter((r.fid, r.x, r.y, r.vintage, _bands(r.bands)) for r in got) == \
        Counter((f, x, y, v, _bands(b)) for f, x, y, v, b in member)

    stats = {}
    for fid, _, _, vintage, bands in member:
        s = stats.setdefault((fid, vintage), [[] for _ in range(9)])
        for i, v in enumerate(bands):
            if v is not None and not pd.isna(v):
                s[i].append(int(v))
    got_stats = {(r.fid, r.vintage): r for r in
                 q.cell_zonal_statistics(spark, folder).collect()}
    assert set(got_stats) == set(stats)
    for key, vals in stats.items():
        r = got_stats[key]
        assert list(r["sum"]) == [sum(v) if v else None for v in vals]
        assert list(r["min"]) == [min(v) if v else None for v in vals]
        assert list(r["max"]) == [max(v) if v else None for v in vals]
        assert list(r["count"]) == [len(v) for v in vals]


def test_centroids(spark, folder, grid):
    got = {r.fid: (r.centroid_x, r.centroid_y) for r in q.cell_centroids(spark, folder).collect()}
    for fid, _, parts, _, _ in grid:
        cx, cy = bf.centroid(parts)
        assert got[fid][0] == pytest.approx(cx, abs=1e-12)
        assert got[fid][1] == pytest.approx(cy, abs=1e-12)


@pytest.mark.parametrize("capacity", [None, 2])
def test_derived_adjacency(spark, folder, grid, capacity):
    """With a capacity of two boxes per tile, crowded tiles are split down several
    levels; the pairs found must not change."""
    want = set()
    for i, (f1, _, _, e1, b1) in enumerate(grid):
        for f2, _, _, e2, b2 in grid[i + 1:]:
            if b1[0] > b2[2] or b2[0] > b1[2] or b1[1] > b2[3] or b2[1] > b1[3]:
                continue
            if any(bf.segments_meet(a, b) for a in e1 for b in e2):
                want |= {(f1, f2), (f2, f1)}
    if capacity is None:
        result = q.derived_cell_adjacency(spark, folder)
    else:
        result = spatial.derived_adjacency(
            spark.read.parquet(os.path.join(folder, "grid_cells.parquet")),
            capacity=capacity)
    got = [(r.fid, r.neighbour) for r in result.collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def _active_stations(folder):
    st = _pd(folder, "weather_stations")
    keep = []
    for rec in st.itertuples(index=False):
        daily = rec.inventory["daily"] if rec.inventory is not None else None
        end = daily["end"] if daily is not None else None
        if rec.country == "US" and end is not None and str(end) >= "2012-01-01":
            keep.append((rec.id, rec.location["longitude"], rec.location["latitude"]))
    return keep


def test_nearest_stations(spark, folder, grid):
    stations = _active_stations(folder)
    radius = 160.0 / 111.0
    cents = {r.fid: (r.centroid_x, r.centroid_y) for r in q.cell_centroids(spark, folder).collect()}
    within = {r.fid: r.nearest_station_id
              for r in q.nearest_station_per_cell(spark, folder).collect()}
    anywhere = {r.fid: (r.nearest_station_id, r.distance)
                for r in q.nearest_station_any_distance(spark, folder).collect()}
    to_poly = {r.fid: (r.station_id, r.distance)
               for r in q.nearest_station_to_cell_polygon(spark, folder).collect()}
    for fid, _, parts, edges, _ in grid:
        cx, cy = cents[fid]
        scored = sorted((math.sqrt((sx - cx) ** 2 + (sy - cy) ** 2), sid)
                        for sid, sx, sy in stations)
        in_range = [s for s in scored if s[0] <= radius]
        assert within[fid] == (in_range[0][1] if in_range else None)
        assert anywhere[fid][0] == (scored[0][1] if scored else None)
        poly = []
        for sid, sx, sy in stations:
            if bf.inside_or_on((sx, sy), edges):
                d = 0.0
            else:
                d = min(_seg_dist(sx, sy, a, b) for a, b in edges)
            poly.append((d, sid))
        poly.sort()
        assert to_poly[fid][0] == poly[0][1]
        assert to_poly[fid][1] == pytest.approx(poly[0][0], abs=1e-12)


def _seg_dist(px, py, a, b):
    ax, ay, bx, by = float(a[0]), float(a[1]), float(b[0]), float(b[1])
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = 0.0 if len2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / len2))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def test_points_by_region(spark, folder):
    regions = _pd(folder, "admin_regions")
    parsed = [(name, bf.edges_of(bf.parse_wkt(wkt)), bf.bbox(bf.parse_wkt(wkt)))
              for name, wkt in zip(regions.name, regions.wkt)]
    det = _pd(folder, "fire_detections")
    want = Counter()
    for rec in det.itertuples(index=False):
        for name, edges, _ in parsed:
            if bf.strictly_inside((rec.longitude, rec.latitude), edges):
                want[(rec.longitude, rec.latitude, _key(rec.frp), name)] += 1
    got = Counter((r.longitude, r.latitude, _key(r.frp), r.state)
                  for r in q.detections_tagged_with_region(spark, folder).collect())
    assert got == want
