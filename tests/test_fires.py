"""Fires, dryness and canopy change against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firegrid.functions import geometry
from firegrid.operators import events, spread
from firegrid.operators.components import connected_components
from firegrid.plans import queries as q

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def daily(spark, folder):
    return {(r.polygon_id, r.acq_date): (r.frp, r.n_detections) for r in q.burning_cell_days(spark, folder).collect()}


def adjacent(rows):
    near = defaultdict(set)
    for row in rows:
        for slot in range(1, 9):
            if row[f"neighbour_{slot}"] is not None:
                near[row["fid"]].add(row[f"neighbour_{slot}"])
                near[row[f"neighbour_{slot}"]].add(row["fid"])
    return near


def grouped(days, near):
    """Sets of linked cell-days, found by walking from one to the next."""
    left, found = set(days), []
    while left:
        open_days = [left.pop()]
        fire = list(open_days)
        while open_days:
            cell, day = open_days.pop()
            linked = {(c, day + shift * DAY) for c in {cell} | near[cell] for shift in (-1, 0, 1)} & left
            left -= linked
            open_days += linked
            fire += linked
        found.append(fire)
    return found


@pytest.fixture(scope="module")
def expected_fires(folder, daily):
    fires_found = grouped(daily, adjacent(pq.read_table(f"{folder}/cell_neighbours.parquet").to_pylist()))
    return {min((day, cell) for cell, day in fire): fire for fire in fires_found}


def test_long_chain_and_hot_cell(spark):
    """One fire that creeps over 700 cells, in an order unlike that of their ids, and one cell that burns for years."""
    start, ids = dt.date(2015, 1, 1), random.Random(5).sample(range(10_000), 700)
    chain = [(cell, start + i * DAY, 1.0, 1) for i, cell in enumerate(ids)]
    hot = [(20_000, dt.date(2012, 1, 1) + i * DAY, None, 5) for i in range(4_000)]
    alone = [(30_000, start, 2.0, 1), (30_000, start + 2 * DAY, 2.0, 1), (30_001, start, 2.0, 1)]
    daily = spark.createDataFrame(chain + hot + alone, "polygon_id long, acq_date date, frp double, n_detections long")
    slots = ", ".join(f"neighbour_{i} long" for i in range(1, 9))
    pairs = [(a, b, a, b, None, None, None, None, None) for a, b in zip(ids, ids[1:])]
    days = events.event_cell_days(daily, spark.createDataFrame(pairs, f"fid long, {slots}"))
    found = {tuple(r)[:5] for r in events.fire_events(days).select(*events.EVENT, "n_cells", "n_cell_days", "peak_frp").collect()}
    assert found == {(start, ids[0], 700, 700, 1.0), (dt.date(2012, 1, 1), 20_000, 1, 4_000, None), (start, 30_000, 1, 1, 2.0),
                     (start + 2 * DAY, 30_000, 1, 1, 2.0), (start, 30_001, 1, 1, 2.0)}


def test_fires_across_blocks(spark):
    """Blocks of cells are put together apart from each other, and only what touches at their borders is linked after that."""
    rng, start = random.Random(11), dt.date(2020, 1, 1)
    cells = [(row * 100 + column, row, column) for row in range(9) for column in range(9)]
    near = {c: [o for o, r, k in cells if o > c and abs(r - row) < 2 and abs(k - column) < 2] for c, row, column in cells}
    days = {(c, start + rng.randrange(25) * DAY) for c, _, _ in cells for _ in range(3)}
    slots = ", ".join(f"neighbour_{i} long" for i in range(1, 9))
    neighbours = spark.createDataFrame([(c, *others, *[None] * (8 - len(others))) for c, others in near.items()], f"fid long, {slots}")
    daily = spark.createDataFrame([(*d, 1.0, 1) for d in days], "polygon_id long, acq_date date, frp double, n_detections long")
    blocks = events.cell_blocks(spark.createDataFrame([(c, k / 32, r / 32) for c, r, k in cells if c != 404], "fid long, centroid_x double, centroid_y double"))
    assert blocks.select("block").distinct().count() == 9
    both = defaultdict(set)
    for c, others in near.items():
        for other in others:
            both[c].add(other)
            both[other].add(c)
    want = {(c, d): min((day, cell) for cell, day in fire) for fire in grouped(days, both) for c, d in fire}
    rows = events.event_cell_days(daily, neighbours, blocks).collect()
    assert {(r.polygon_id, r.acq_date): (r.start_date, r.start_polygon_id) for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("few", [0, 300])
def test_components_in_rounds(spark, few):
    """Rounds over all tasks and the single task that ends them find the same groups."""
    rng = random.Random(8)
    links = spark.createDataFrame([(k * 1000 + rng.randrange(90), k * 1000 + rng.randrange(90)) for k in range(9) for _ in range(400)], "a long, b long")
    found = connected_components(links, few).collect()
    assert len({r.component for r in found}) == 9 == len({(r.node // 1000, r.component) for r in found})


def test_components_of_random_links(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1400)] + [(5000, 5000 + i) for i in range(300)]
    root = {n: n for pair in pairs for n in pair}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        root[top(a)] = top(b)
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect():
        found[r.component].add(r.node)
    want = defaultdict(set)
    for n in root:
        want[top(n)].add(n)
    assert sorted(map(sorted, found.values())) == sorted(sorted(nodes) for nodes in want.values() if len(nodes) > 1)
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []


def test_centroid_sums_each_ring_once(spark):
    """Its expression holds one sum over vertices and one over rings, so its cost doesn't multiply."""
    assert str(geometry.centroid(F.col("rings"))).count("aggregate(") == 2


def test_features_hold_further_columns_of_both_cells(spark):
    """Places come with the land statistics, so pairs needn't carry them."""
    tuples = spark.createDataFrame([(1, 2, 2020), (2, 9, 2020)], "polygon_id long, Neighbour long, vintage int")
    features = spark.createDataFrame([(1, 2020, 0.5), (2, 2020, 1.5)], "fid long, vintage int, centroid_x double")
    rows = spread.attach_features(tuples, features).select("polygon_id", "centroid_x", "Neighbour_centroid_x").collect()
    assert sorted(map(tuple, rows)) == [(1, 0.5, 1.5), (2, 1.5, None)]


def test_days_of_a_pair_share_one_row_of_features(spark):
    """Every day of a cell and neighbour gets the features, copies and missing neighbours included."""
    tuples = spark.createDataFrame([(1, 2, 2020, 5), (1, 2, 2020, 6), (1, 2, 2020, 6), (1, 9, 2020, 5), (2, None, 2020, 5)],
                                   "polygon_id long, Neighbour long, vintage int, day int")
    features = spark.createDataFrame([(1, 2020, "a"), (2, 2020, "b")], "fid long, vintage int, geometry string") \
        .selectExpr("*", *[f"fid as {c}" for c in spread.STAT_COLUMNS])
    joined = spread.attach_features(tuples, features)
    rows = joined.select("polygon_id", "Neighbour", "day", "geometry", "Neighbour_geometry", "Neighbour_sum").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        (1, 2, 5, "a", "b", 2), (1, 2, 6, "a", "b", 2), (1, 2, 6, "a", "b", 2), (1, 9, 5, "a", None, None), (2, None, 5, "b", None, None)]))
