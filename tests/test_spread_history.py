"""Directional spread history against a plain Python count."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from firegrid.plans import queries as q

NAMES = ["E", "NE", "N", "NW", "W", "SW", "S", "SE"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_matches_plain_count(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    fire = {(r.polygon_id, r.acq_date): r.frp for r in q.burning_cell_days(spark, folder).collect()}
    place = {r.fid: (r.centroid_x, r.centroid_y) for r in q.cell_centroids(spark, folder).collect()}
    slots = {r["fid"]: [r[f"neighbour_{i}"] for i in range(1, 9)]
             for r in pq.read_table(f"{folder}/cell_neighbours.parquet").to_pylist()}
    want = {}
    for (cell, day), frp in fire.items():
        for slot, other in enumerate(slots.get(cell, []), start=1):
            if frp is None or other is None:
                continue
            days, reached, _, _ = want.get((cell, day.year, slot), (0, 0, None, None))
            (x, y), (to_x, to_y) = place.get(cell, (None, None)), place.get(other, (None, None))
            way = None
            if None not in (x, to_x) and (x, y) != (to_x, to_y):
                way = NAMES[round(math.degrees(math.atan2(to_y - y, to_x - x)) / 45) % 8]
            hit = (fire.get((other, day + dt.timedelta(days=1))) or 0) > 0
            want[cell, day.year, slot] = (days + 1, reached + hit, other, way)
    rows = q.cell_spread_history(spark, folder).collect()
    got = {(r.polygon_id, r.season, r.slot): (r.n_fire_days, r.n_reached, r.Neighbour, r.direction) for r in rows}
    assert len(rows) == len(got) and got == want and want
    assert all(r.spread_share == r.n_reached / r.n_fire_days for r in rows)
