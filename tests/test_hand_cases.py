"""Small hand-worked cases for every boundary rule and decision of the pipeline."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from firegrid import schemas
from firegrid.functions import dates as D
from firegrid.functions import geometry as G
from firegrid.functions import wind as W
from firegrid.operators import nearest, spatial, spread, stations, zonal

SQUARE_A = "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"
SQUARE_B = "POLYGON ((1 0, 2 0, 2 1, 1 1, 1 0))"


def _cells(spark, rows):
    return spark.createDataFrame(rows, "fid long, wkt string")


def _points(spark, rows):
    return spark.createDataFrame(rows, "x double, y double")


def _tag(spark, mode, tiles=1):
    cells = _cells(spark, [(1, SQUARE_A), (2, SQUARE_B)])
    pts = _points(spark, [(0.5, 0.5), (1.0, 0.5), (0.0, 0.0), (3.0, 3.0)])
    out = spatial.points_in_polygons(pts, cells, "x", "y", {"fid": "fid"}, mode, tiles)
    return sorted((r.x, r.y, r.fid) for r in out.collect())


@pytest.mark.parametrize("tiles", [1, 2, 256])
def test_strict_containment_excludes_edges(spark, tiles):
    assert _tag(spark, spatial.STRICT, tiles) == [(0.5, 0.5, 1)]


@pytest.mark.parametrize("tiles", [1, 4, 256])
def test_half_open_membership_owns_left_and_bottom(spark, tiles):
    assert _tag(spark, spatial.HALF_OPEN, tiles) == [(0.0, 0.0, 1), (0.5, 0.5, 1),
                                                       (1.0, 0.5, 2)]


def test_box_query_includes_edges(spark):
    pts = _points(spark, [(0.5, 0.5), (1.0, 0.5), (0.0, 0.0), (3.0, 3.0)])
    kept = spatial.in_box(pts, "x", "y", 0.0, 0.0, 1.0, 1.0).collect()
    assert sorted((r.x, r.y) for r in kept) == [(0.0, 0.0), (0.5, 0.5), (1.0, 0.5)]


def test_holes_multipolygons_and_diagonals(spark):
    cells = _cells(spark, [
        (3, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"),
        (4, "MULTIPOLYGON (((10 10, 11 10, 10 11, 10 10)), ((20 20, 21 20, 21 21, 20 21, 20 20)))"),
        # clockwise ring starting elsewhere: orientation must not matter
        (5, "POLYGON ((31 1, 30 1, 30 0, 31 0, 31 1))"),
    ])
    pts = _points(spark, [(1.5, 1.5), (0.5, 0.5), (1.0, 1.5), (10.2, 10.2), (10.5, 10.5),
                          (20.5, 20.5), (30.5, 0.5), (31.0, 0.5)])
    strict = spatial.points_in_polygons(pts, cells, "x", "y", {"fid": "fid"},
                                        spatial.STRICT, 2)
    assert sorted((r.x, r.y, r.fid) for r in strict.collect()) == [
        (0.5, 0.5, 3), (10.2, 10.2, 4), (20.5, 20.5, 4), (30.5, 0.5, 5)]
    half = spatial.points_in_polygons(pts, cells, "x", "y", {"fid": "fid"},
                                      spatial.HALF_OPEN, 2)
    # (1, 1.5) lies on the hole's left edge: moving right enters the hole.
    assert (1.0, 1.5, 3) not in [(r.x, r.y, r.fid) for r in half.collect()]
    # (10.5, 10.5) is on the hypotenuse x + y = 21: moving up-right leaves the triangle.
    assert (10.5, 10.5, 4) not in [(r.x, r.y, r.fid) for r in half.collect()]


def test_tiles_carry_only_the_edges_of_their_row(spark):
    """A made-up ring of 4,000 short edges over 32 rows of tiles, with points on and around it."""
    ring = [(8 + 7.9 * math.cos(a), 8 + 7.9 * math.sin(a)) for a in (2 * math.pi * i / 4000 for i in range(4000))]
    text = ", ".join(f"{x!r} {y!r}" for x, y in [*ring, ring[0]])
    polygons = spark.createDataFrame([(1, f"POLYGON (({text}))")], "fid long, wkt string")
    tiles = spatial.tile_table(G.with_geometry(polygons, "wkt"), {"fid": "fid"}, spatial.STRICT, 2)
    sizes = [len(r.edges) for r in tiles.where("edges is not null").collect()]
    assert sizes and sum(sizes) / len(sizes) < 4000 / 10
    angles = [0.001 + i / 50 for i in range(314)]
    points = [(8 + r * math.cos(a), 8 + r * math.sin(a), r < 7.9) for a in angles for r in (7.899, 7.901, 3.0)] + [(*ring[7], False)]
    found = spatial.points_in_polygons(spark.createDataFrame(points, "x double, y double, within boolean"), polygons, "x", "y",
                                       {"fid": "fid"}, tiles_per_degree=2).collect()
    assert len(found) == sum(p[2] for p in points) and all(r.within for r in found)


def test_points_outside_keeps_repeats_and_nulls(spark):
    cells = _cells(spark, [(1, SQUARE_A)])
    pts = spark.createDataFrame([(0.5, 0.5), (1.0, 0.5), (1.0, 0.5), (None, 0.5)],
                                "x double, y double")
    out = spatial.points_outside_polygons(pts, cells, "x", "y", spatial.STRICT, 1)
    assert sorted(out.collect(), key=str) == sorted(
        [(1.0, 0.5), (1.0, 0.5), (None, 0.5)], key=str)


def test_zonal_statistics_skip_nulls(spark):
    cells = _cells(spark, [(1, SQUARE_A)])
    px = spark.createDataFrame(
        [(0.25, 0.25, 2020, [1, 10]), (0.5, 0.5, 2020, [3, None]),
         (0.75, 0.75, 2020, [5, 30]), (0.9, 0.1, 2018, [None, None])],
        "x double, y double, vintage int, bands array<int>")
    stats = zonal.zonal_statistics(zonal.pixel_to_cell(px, cells, 1), n_bands=2)
    rows = {r.vintage: r for r in stats.collect()}
    assert rows[2020]["sum"] == [9, 40] and rows[2020]["min"] == [1, 10]
    assert rows[2020]["max"] == [5, 30] and rows[2020]["count"] == [3, 2]
    assert rows[2018]["sum"] == [None, None] and rows[2018]["count"] == [0, 0]


def test_centroid_of_square_with_hole(spark):
    cells = _cells(spark, [
        (1, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"),
        (2, "POLYGON ((0 0, 0 3, 3 0, 0 0))"),
        (3, "POLYGON ((0 0, 1 0, 2 0, 0 0))"),
    ])
    got = {r.fid: (r.centroid_x, r.centroid_y)
           for r in nearest.with_centroids(cells).collect()}
    assert got[1][0] == pytest.approx(30.5 / 15, abs=1e-12)
    assert got[1][1] == pytest.approx(30.5 / 15, abs=1e-12)
    assert got[2] == pytest.approx((1.0, 1.0))
    assert got[3] == (None, None)


def test_first_decimal_pair(spark):
    df = spark.createDataFrame([("POINT (-120.5 38.25)",), ("POINT (10 20)",),
                                ("POLYGON ((0 0, 1.5 0.5, 0 1, 0 0))",),
                                ("POLYGON ((-117 33.5, -116.99609375 33.5, -117 33.5))",)],
                               "wkt string")
    got = [tuple(r.p) for r in df.select(G.first_decimal_pair("wkt").alias("p")).collect()]
    assert got == [(-120.5, 38.25), (None, None), (1.5, 0.5), (-116.99609375, 33.5)]


WIND_CASES = [
    # wspd, wdir, bearing in degrees, compat, physical
    (10.0, 0.0, 180.0, 0.0, 10.0),
    (10.0, 0.0, 90.0, -10.0, 0.0),
    (10.0, 90.0, 0.0, -10.0, 0.0),
    (10.0, 225.0, 45.0, 10.0, 10.0),
    (10.0, 315.0, 135.0, -10.0, 10.0),
    (10.0, 270.0, 90.0, None, 10.0),
    (0.0, 90.0, 90.0, None, 0.0),
    (10.0, None, 90.0, None, None),
]


def test_wind_conventions(spark):
    df = spark.createDataFrame([(a, b, c) for a, b, c, _, _ in WIND_CASES],
                               "wspd double, wdir double, bdeg double")
    out = df.select(
        W.wind_component_compat("wspd", "wdir", F.radians("bdeg")).alias("c"),
        W.wind_component_physical("wspd", "wdir", F.radians("bdeg")).alias("p")).collect()
    for row, (_, _, _, compat, physical) in zip(out, WIND_CASES):
        for got, want in ((row.c, compat), (row.p, physical)):
            if want is None:
                assert got is None
            else:
                assert got == pytest.approx(want, abs=1e-9)


def test_bearing_is_clockwise_from_north(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 1.0, 0.0),
                                (0.0, 0.0, 0.0, -1.0)], "a double, b double, c double, d double")
    got = [r.b for r in df.select(W.bearing("a", "b", "c", "d").alias("b")).collect()]
    assert got == pytest.approx([0.0, math.pi / 2, math.pi])


def test_vintage_boundaries(spark):
    cases = [("2011-12-31", 2012), ("2013-12-31", 2012), ("2014-01-01", 2014),
             ("2016-01-01", 2016), ("2019-12-31", 2018), ("2020-01-01", 2020),
             ("2022-12-31", 2020), ("2023-01-01", None)]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, _ in cases], "d date")
    got = [r.v for r in df.select(D.vintage_of("d").alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_spread_tuples_hand_case(spark):
    """Cell 1 neighbours 2 and 3; cell 2 neighbours 1; cell 3 has no pixels."""
    day = dt.date(2020, 8, 17)
    nxt = dt.date(2020, 8, 18)
    tagged = spark.createDataFrame(
        [(1, day, 10.0), (1, day, 30.0), (3, day, 7.0), (2, nxt, 5.0)],
        "polygon_id long, acq_date date, frp double")
    daily = spread.daily_fire(tagged)
    nb_rows = [(1, 2, 3) + (None,) * 6, (2, 1) + (None,) * 7]
    neighbours = spark.createDataFrame(nb_rows, schemas.CELL_NEIGHBOURS)
    pixel_cells = spark.createDataFrame([(1,), (2,)], "polygon_id long")
    pairs = spread.spread_pairs(daily, neighbours, pixel_cells)
    got = sorted((r.polygon_id, r.acq_date, r.frp, r.Neighbour, r.Neighbour_frp)
                 for r in pairs.collect())
    assert got == [(1, day, 20.0, 2, 5.0), (1, day, 20.0, 3, 0.0), (2, nxt, 5.0, 1, 0.0)]


def test_repeated_adjacency_rows_and_slots_repeat_pairs(spark):
    day = dt.date(2021, 5, 1)
    daily = spread.daily_fire(spark.createDataFrame(
        [(1, day, 4.0)], "polygon_id long, acq_date date, frp double"))
    neighbours = spark.createDataFrame(
        [(1, 2, 2) + (None,) * 6, (1, 2, 2) + (None,) * 6], schemas.CELL_NEIGHBOURS)
    pixel_cells = spark.createDataFrame([(1,)], "polygon_id long")
    assert spread.spread_pairs(daily, neighbours, pixel_cells).count() == 4


def test_label_cutoff_last_day(spark):
    last = dt.date(2022, 12, 31)
    tagged = spark.createDataFrame([(1, last, 3.0), (2, dt.date(2023, 1, 1), 9.0)],
                                   "polygon_id long, acq_date date, frp double")
    daily = spread.daily_fire(tagged)
    assert daily.count() == 1
    neighbours = spark.createDataFrame([(1, 2) + (None,) * 7], schemas.CELL_NEIGHBOURS)
    pairs = spread.spread_pairs(daily, neighbours,
                                spark.createDataFrame([(1,)], "polygon_id long"))
    assert [r.Neighbour_frp for r in pairs.collect()] == [0.0]


def _stations(spark, rows):
    return spark.createDataFrame(rows, "id string, longitude double, latitude double")


def test_cell_days_meet_before_they_are_multiplied_by_neighbours(spark):
    daily = spark.createDataFrame([(1, dt.date(2020, 5, 1), 2.0), (2, dt.date(2020, 5, 2), 3.0)], "polygon_id long, acq_date date, frp double")
    slots = ", ".join(f"neighbour_{i} long" for i in range(1, 9))
    neighbours = spark.createDataFrame([(1, 2, 3) + (None,) * 6], f"fid long, {slots}")
    blocks = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "polygon_id long, block long")
    pairs = spread.spread_pairs(daily, neighbours, daily.select("polygon_id"), blocks)
    assert sorted((r.polygon_id, r.slot, r.Neighbour, r.Neighbour_frp) for r in pairs.collect()) == [(1, 1, 2, 3.0), (1, 2, 3, 0.0)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Join")


def test_nearest_station_radius_and_ties(spark):
    stations_df = _stations(spark, [("b", 1.0, 0.0), ("a", 1.0, 0.0), ("c", 10.0, 0.0)])
    # Squares centred on (0, 0), (8.6, 0) and (8.5, 0).
    cells = _cells(spark, [
        (1, "POLYGON ((-0.5 -0.5, 0.5 -0.5, 0.5 0.5, -0.5 0.5, -0.5 -0.5))"),
        (2, "POLYGON ((8.1 -0.5, 9.1 -0.5, 9.1 0.5, 8.1 0.5, 8.1 -0.5))"),
        (3, "POLYGON ((8 -0.5, 9 -0.5, 9 0.5, 8 0.5, 8 -0.5))"),
    ])
    radius = {r.fid: r.nearest_station_id
              for r in nearest.nearest_station(cells, stations_df).collect()}
    anywhere = {r.fid: r.nearest_station_id
                for r in nearest.nearest_station(cells, stations_df, radius=None).collect()}
    assert radius == {1: "a", 2: "c", 3: None}
    assert anywhere == {1: "a", 2: "c", 3: "c"}
    ties = sorted((r.fid, r.station_id, r.chosen)
                  for r in nearest.nearest_station_ties(cells, stations_df).collect())
    assert ties == [(1, "a", True), (1, "b", False)]


def test_dense_stations_are_searched_in_small_buckets(spark):
    points = [(f"s{i:03}", i % 20 / 20, i // 20 / 20) for i in range(400)]
    stations_df = spark.createDataFrame(points, "id string, longitude double, latitude double")
    assert nearest._first_side(nearest._station_points(stations_df), nearest.RADIUS_DEGREES) < 0.05
    cells = spark.createDataFrame([(1, "POLYGON ((0.51 0.52, 0.51 0.53, 0.52 0.53, 0.52 0.52, 0.51 0.52))"),
                                   (2, "POLYGON ((7 7, 7 8, 8 8, 8 7, 7 7))")], "fid long, wkt string")
    found = {r.fid: r.station_id for r in nearest.nearest_station_to_polygon(cells, stations_df).collect()}
    assert found == {1: "s210", 2: "s399"}


def test_nearest_to_polygon_inside_is_zero(spark):
    stations_df = _stations(spark, [("in", 0.5, 0.5), ("far", 5.0, 0.5)])
    cells = _cells(spark, [(1, SQUARE_A), (2, "POLYGON ((3 0, 4 0, 4 1, 3 1, 3 0))")])
    got = {r.fid: (r.station_id, r.distance)
           for r in nearest.nearest_station_to_polygon(cells, stations_df).collect()}
    assert got[1] == ("in", 0.0)
    assert got[2][0] == "far" and got[2][1] == pytest.approx(1.0)


def _catalog(spark, rows):
    data = []
    for sid, country, end in rows:
        daily = None if end == "none" else {"start": dt.date(2000, 1, 1),
                                             "end": None if end is None
                                             else dt.date.fromisoformat(end)}
        data.append((sid, {"en": sid}, country, "CA", "UTC", None,
                     {"latitude": 1.0, "longitude": 2.0, "elevation": None},
                     {"daily": daily}))
    return spark.createDataFrame(data, schemas.WEATHER_STATIONS)


def test_active_stations(spark):
    cat = _catalog(spark, [("k1", "US", "2012-01-01"), ("d1", "US", "2011-12-31"),
                           ("d2", "US", None), ("d3", "US", "none"),
                           ("d4", "CA", "2020-01-01")])
    kept = stations.active_station_catalog(cat)
    assert [r.id for r in kept.collect()] == ["k1"]
    assert kept.columns == stations.FLAT_STATION_COLUMNS


def test_parse_summary_flags(spark):
    cells = _cells(spark, [(1, SQUARE_A), (2, "POLYGON ((0 0, 1 0, 0 0))"),
                           (3, "LINESTRING (0 0, 1 1)"), (4, "POLYGON ((0 0, 1e0 0, 1 1, 0 0))"),
                           (5, "polygon ((0 0, 1 x, 1 1, 0 0))")])
    got = {r.fid: r for r in G.parse_summary(cells).collect()}
    assert got[1].valid and got[1].n_vertices == 5 and got[1].geometry_type == "POLYGON"
    assert not got[2].valid and got[2].n_vertices == 3
    assert got[3].geometry_type is None and got[3].n_parts is None and not got[3].valid
    assert got[4].valid and got[4].xmax == 1.0
    assert got[5].n_rings is None and not got[5].valid


def test_points_pass_by_many_tiles(spark, monkeypatch):
    """Beyond the bound for a broadcast, points are neither sorted nor lost, however many share a tile."""
    monkeypatch.setattr(spatial, "DEFAULT_BROADCAST", 0)
    cells = spark.createDataFrame([(1, "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"), (2, "POLYGON ((1 0, 2 0, 2 1, 1 1, 1 0))")], "fid long, wkt string")
    points = spark.createDataFrame([(0.5, 0.5)] * 50 + [(1.5, 0.25), (1.0, 0.5), (7.0, 7.0), (None, 1.0)], "x double, y double")
    inside = spatial.points_in_polygons(points, cells, "x", "y", {"fid": "id"}, tiles_per_degree=2)
    outside = spatial.points_outside_polygons(points, cells, "x", "y", tiles_per_degree=2)
    assert sorted(r.id for r in inside.collect()) == [1] * 50 + [2]
    assert {tuple(r) for r in outside.collect()} == {(1.0, 0.5), (7.0, 7.0), (None, 1.0)}
    for found in (inside, outside):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
