"""Burned vegetation, weather around fires, agreement of instruments and changes between releases, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from firegrid.operators import interpolation, releases
from firegrid.operators.agreement import in_reach, instrument_agreement


def minute(row):
    t = row["acq_time"]
    if not t or not (t.isascii() and t.isdigit() and len(t) <= 4) or int(t) // 100 > 23 or int(t) % 100 > 59 or row["acq_date"] is None:
        return None
    return (row["acq_date"] - dt.date(1970, 1, 1)).days * 1440 + int(t) // 100 * 60 + int(t) % 100


def agreeing(rows):
    """Each row with its agreeing rows, found by comparing it with all rows of the days around it."""
    by_day = defaultdict(set)
    for r in rows:
        if minute(r) is not None:
            by_day[minute(r) // 1440].add(r)
    for r in rows:
        at, gaps = minute(r), []
        for o in (o for day in (-1, 0, 1) for o in by_day[at // 1440 + day]) if at is not None else ():
            if None not in (r["instrument"], o["instrument"], r["longitude"], o["longitude"], r["latitude"], o["latitude"]) \
                    and o["instrument"] != r["instrument"] and abs(minute(o) - at) <= 360 \
                    and math.sqrt((r["longitude"] - o["longitude"]) ** 2 + (r["latitude"] - o["latitude"]) ** 2) <= 1 / 111:
                gaps.append(abs(minute(o) - at))
        yield (*r, len(gaps), min(gaps, default=None))


def test_agreement_around_midnight_and_of_odd_times(spark):
    # Made-up detections at one place, but for the last three.
    day = dt.date(2020, 1, 1)
    rows = [(0.0, 0.0, day, "2358", "A", 1), (0.0, 0.0, day, "2358", "A", 1), (0.0, 0.0, day, "2358", "A", 2), (0.0, 0.0, day + dt.timedelta(1), "5", "B", 1),
            (0.0, 0.0, day + dt.timedelta(1), "558", "B", 1), (0.0, 0.0, day + dt.timedelta(1), "559", "B", 1), (0.0, 0.0, day, "2360", "B", 1),
            (0.0, 0.0, day, "", "B", 1), (0.0, 0.0, day, None, "B", 1), (1 / 111, 0.0, day, "2358", "B", 1), (0.0091, 0.0, day, "2358", "B", 1),
            (None, 0.0, day, "2358", "B", 1)]
    df = spark.createDataFrame(rows, "longitude double, latitude double, acq_date date, acq_time string, instrument string, type int")
    found = instrument_agreement(df).collect()
    assert Counter(map(tuple, found)) == Counter(agreeing(df.collect()))
    assert {tuple(r)[-2:] for r in found if r["instrument"] == "A"} == {(3, 0)}


def test_agreement_of_several_instruments_shuffles_rows_once_for_the_result(spark):
    # Made-up detections close together, some without a place, an instrument or a time, and some twice.
    draw, day = random.Random(5), dt.date(2020, 1, 1)
    rows = [(draw.choice([0.0, -0.0, 0.004, 0.018, 0.03, None]), draw.choice([0.0, 0.01]), day, draw.choice(["0", "300", "0759", "2359", None]),
             draw.choice(["A", "A", "A", "B", "B", "C", None]), draw.randrange(3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "longitude double, latitude double, acq_date date, acq_time string, instrument string, type int")
    found = instrument_agreement(df)
    lines = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not any("Exchange" in above and "Exchange" in below for above, below in zip(lines, lines[1:]))
    assert Counter(map(tuple, found.collect())) == Counter(agreeing(df.collect()))


def test_only_rarer_instruments_are_copied(spark):
    places = spark.range(1000).selectExpr("id / 300 as longitude", "id / 700 as latitude", "id * 7 as _minute", "if(id < 10, 2, 1) as rank")
    assert 10 <= in_reach(places).count() <= 270


def test_swapped_releases_swap_the_changes(spark):
    rows = [(1, dt.date(2020, 1, 1), n, 1.0, f) for n, f in ((1, 0.0), (1, 0.0), (2, 3.0), (3, 1.0))]
    newer = [(1, dt.date(2020, 1, 1), n, 1.0, f) for n, f in ((2, 3.0 + 1e-12), (3, 2.0), (4, 0.0))]
    old, new = (spark.createDataFrame(r, "polygon_id long, acq_date date, Neighbour long, frp double, Neighbour_frp double") for r in (rows, newer))
    changes = lambda a, b: {(r.Neighbour, r.change) for r in releases.release_changes(a, b).collect()}
    assert changes(old, new) == {(1, "removed"), (3, "changed"), (4, "added")}
    assert changes(new, old) == {(1, "added"), (3, "changed"), (4, "removed")}


def test_pairs_with_an_incomplete_key_match_no_other(spark):
    day, schema = dt.date(2020, 1, 1), "polygon_id long, acq_date date, Neighbour long, frp double, Neighbour_frp double"
    old = [(1, day, 2, 1.0, None), (1, day, 2, 1.0, None), (1, day, 3, 1.0, 2.0), (1, day, None, 1.0, 0.0), (None, day, 2, 1.0, 0.0)]
    new = [(1, day, 2, 1.0, None), (1, day, 3, 1.0, None), (1, day, None, 1.0, 0.0), (4, None, 1, 1.0, 0.0)]
    found = releases.release_changes(*[spark.createDataFrame(r, schema) for r in (old, new)])
    assert Counter(tuple(r)[:4] for r in found.collect()) == Counter([
        (1, day, 3, "changed"), (1, day, None, "removed"), (1, day, None, "added"), (None, day, 2, "removed"), (4, None, 1, "added")])


def test_stations_at_the_place_count_alone(spark):
    # Made-up reports: two stations at the cell, one of them without a temperature, and one beside it.
    day = dt.date(2020, 1, 1)
    days = spark.createDataFrame([(1, day), (2, day)], "polygon_id long, acq_date date")
    around = spark.createDataFrame([(1, "a", 0.0), (1, "b", 0.0), (1, "c", 0.5)], "polygon_id long, station_id string, distance double")
    weather = spark.createDataFrame([("a", day, 1.0, None, None), ("b", day, None, None, 90.0), ("c", day, 9.0, 0.1, 10.0)],
                                    "station_id string, date date, tavg double, prcp double, wdir double")
    weather = weather.selectExpr("*", *[f"cast(null as double) {c}" for c in ("tmin", "tmax", "wspd", "pres")])
    found = {r.polygon_id: (r.n_stations, r.tavg, r.prcp, r.wdir, r.pres) for r in interpolation.interpolated_weather(days, around, weather).collect()}
    assert found == {1: (3, 1.0, 0.1, 90.0, None), 2: (0, None, None, None, None)}


def test_weather_meets_by_tile_and_day(spark, monkeypatch):
    """The same result as from all pairs of cell and station, also when distances come in small blocks."""
    monkeypatch.setattr(interpolation, "BLOCK", 40)
    # Made-up places and reports, some at the same place, equally far or without a value.
    rng, start = random.Random(3), dt.date(2020, 1, 1)
    value = lambda: rng.choice([None, rng.uniform(-9, 9), 5.0])
    cells = [(i, rng.randrange(12) / 4, rng.randrange(12) / 4) for i in range(60)] + [(60, 50.0, 50.0), (61, None, None)]
    places = [(f"s{i}", rng.randrange(12) / 4, rng.randrange(12) / 4) for i in range(25)] + [("lost", None, None)]
    days = [(i, start + dt.timedelta(rng.randrange(3))) for i, _, _ in cells]
    measures = ["wdir", *interpolation.AVERAGED]
    reports = [(name, x, y, start + dt.timedelta(d), *[value() for _ in measures]) for name, x, y in places for d in range(2)]
    cells = spark.createDataFrame(cells, "fid long, centroid_x double, centroid_y double")
    days = spark.createDataFrame(days, "polygon_id long, acq_date date")
    weather = spark.createDataFrame(reports, "station_id string, station_longitude double, station_latitude double, date date, " + ", ".join(f"{c} double" for c in measures))
    stations = spark.createDataFrame(places, "id string, longitude double, latitude double")
    pairs = interpolation.interpolated_weather(days, interpolation.stations_around(cells, stations), weather.drop("station_longitude", "station_latitude"))
    want = {r.polygon_id: r.asDict() for r in pairs.collect()}
    rows = interpolation.weather_around(days, cells, weather).collect()
    assert len(rows) == len(want) == 62 and sum(r.n_stations > 1 for r in rows) > 20
    for r in rows:
        assert r.asDict() == pytest.approx(want[r.polygon_id])
