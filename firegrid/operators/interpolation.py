"""Weather at a place, estimated from all stations around it."""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firegrid.functions.geometry import planar_distance
from firegrid.operators.broadcast import checked_broadcast
from firegrid.operators.nearest import RADIUS_DEGREES

# Functions of this module that run in Python workers are sent along with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Measures that are averaged. Wind direction isn't: the mean of 350 and 10 degrees would be south.
AVERAGED = ["tavg", "tmin", "tmax", "prcp", "wspd", "pres"]


#: Distances that are held at once while the reports of a day are averaged.
BLOCK = 1 << 19


def stations_around(cells: DataFrame, stations: DataFrame, radius: float = RADIUS_DEGREES) -> DataFrame:
    """``polygon_id``, ``station_id`` and their ``distance``, for all stations within ``radius`` of a cell's centroid.

    Both are put on a grid that is a little wider than the radius, so cells only meet the stations
    of their own and the eight adjacent tiles.
    """
    def tile(place: str) -> Column:
        return F.floor(F.col(place) / (radius * (1 + 1e-9)))

    placed = stations.select(F.col("id").alias("station_id"), "longitude", "latitude").dropna().distinct()
    for name, place in {"tx": "longitude", "ty": "latitude"}.items():
        placed = placed.withColumn(name, F.explode(F.array(*[tile(place) + step for step in (-1, 0, 1)])))
    cells = cells.select(F.col("fid").alias("polygon_id"), "centroid_x", "centroid_y", tile("centroid_x").alias("tx"), tile("centroid_y").alias("ty"))
    return cells.join(placed, ["tx", "ty"]).select(
        "polygon_id", "station_id", planar_distance("centroid_x", "centroid_y", "longitude", "latitude").alias("distance")) \
        .where(F.col("distance") <= radius).distinct()


def weighted_mean(measure: str) -> Column:
    """Mean of the known values by inverse squared distance; stations right at the place count alone."""
    value, square = F.col(measure), F.col("distance") * F.col("distance")
    here = square < 1e-300  # its inverse would be no number
    weight = F.when(value.isNotNull() & ~here, 1 / square)
    mean = F.coalesce(F.avg(F.when(here, value)), F.sum(value * weight) / F.sum(weight))
    # Rounding must not lead beyond the values reported.
    return F.when(mean.isNotNull(), F.least(F.greatest(mean, F.min(value)), F.max(value))).alias(measure)


def interpolated_weather(days: DataFrame, around: DataFrame, weather: DataFrame) -> DataFrame:
    """Each ``polygon_id`` and ``acq_date`` of ``days`` with the weather that the stations ``around`` report.

    The wind direction is that of the nearest station with one. Days without any report stay, with
    nulls. This takes distances of any kind, but makes a row for each day of a cell and station;
    ``weather_around`` measures planar distances itself and makes none.
    """
    reports = days.select("polygon_id", "acq_date").join(around, "polygon_id").join(
        weather.withColumnRenamed("date", "acq_date"), ["station_id", "acq_date"])
    nearest = F.min(F.when(F.col("wdir").isNotNull(), F.struct("distance", "station_id", "wdir")))["wdir"].alias("wdir")
    found = reports.groupBy("polygon_id", "acq_date").agg(F.count(F.lit(1)).alias("n_stations"), nearest, *map(weighted_mean, AVERAGED))
    return days.select("polygon_id", "acq_date").join(found, ["polygon_id", "acq_date"], "left").select(
        "polygon_id", "acq_date", F.coalesce("n_stations", F.lit(0)).alias("n_stations"), "tavg", "tmin", "tmax", "prcp", "wdir", "wspd", "pres")


def weather_around(days: DataFrame, cells: DataFrame, weather: DataFrame, radius: float = RADIUS_DEGREES) -> DataFrame:
    """Each ``polygon_id`` and ``acq_date`` of ``days`` with the weather that all stations within ``radius`` report.

    The result is that of ``interpolated_weather`` for ``stations_around``. Cells and reports meet by
    day and by tile, a little wider than the radius, where their distances are held as a table for
    a moment. So what is shuffled grows with the days and reports, not with their product.
    """
    side = radius * (1 + 1e-9)
    place = F.min(F.struct(F.col("centroid_x").alias("x"), F.col("centroid_y").alias("y"))).alias("place")
    placed = cells.groupBy(F.col("fid").alias("polygon_id")).agg(place).select(
        "polygon_id", "place.*", F.floor(F.col("place.x") / side).alias("tx"), F.floor(F.col("place.y") / side).alias("ty"))
    burning = days.select("polygon_id", "acq_date").join(placed, "polygon_id", "left")
    reports = weather.select("station_id", F.col("date").alias("acq_date"), "station_longitude", "station_latitude", "wdir", *AVERAGED)
    for name, at in {"tx": "station_longitude", "ty": "station_latitude"}.items():
        reports = reports.withColumn(name, F.explode(F.array(*[F.floor(F.col(at) / side) + step for step in (-1, 0, 1)])))
    reports = reports.join(checked_broadcast(placed.select("tx", "ty").distinct()), ["tx", "ty"], "left_semi")
    by = ["tx", "ty", "acq_date"]
    measures = ", ".join(f"{c} double" for c in ("tavg", "tmin", "tmax", "prcp", "wdir", "wspd", "pres"))
    return burning.groupBy(*by).cogroup(reports.groupBy(*by)).applyInArrow(
        partial(_averaged, radius=radius), f"polygon_id long, acq_date date, n_stations long, {measures}")


def _averaged(days: pa.Table, reports: pa.Table, radius: float) -> pa.Table:
    """The weather at the cells of one tile and day."""
    reports = reports.sort_by([("station_id", "ascending"), ("wdir", "ascending")])  # so the first of equally near ones counts
    column = lambda table, name: table[name].to_numpy().astype(float)
    x, y, sx, sy = column(days, "x"), column(days, "y"), column(reports, "station_longitude"), column(reports, "station_latitude")
    known = np.array([reports[c].is_valid().to_numpy() for c in AVERAGED]).reshape(len(AVERAGED), -1)
    values = np.where(known, [column(reports, c) for c in AVERAGED], 0.0)
    directed, wdir = np.flatnonzero(reports["wdir"].is_valid().to_numpy()), column(reports, "wdir")
    ranked = [np.flatnonzero(k)[np.argsort(v[k])] for k, v in zip(known, values)]
    n, found = np.zeros(len(x), int), {c: np.zeros(len(x)) for c in ("wdir", *AVERAGED)}
    missing = {c: np.ones(len(x), bool) for c in found}
    step = max(1, BLOCK // max(1, len(sx)))
    for start in range(0, len(x) if len(sx) else 0, step):
        part = slice(start, start + step)
        square = (sx - x[part, None]) ** 2 + (sy - y[part, None]) ** 2
        distance = np.sqrt(square)
        near = distance <= radius
        n[part] = near.sum(axis=1)
        square = distance * distance
        here = near & (square < 1e-300)  # its inverse would be no number
        weight = np.divide(1.0, square, out=np.zeros_like(square), where=near & ~here)
        for i, name in enumerate(AVERAGED):
            order = ranked[i]
            if not len(order):
                continue
            reach = near[:, order]  # by value, so the first and the last within reach are the extremes
            some = reach.any(axis=1)
            low, high = values[i][order[reach.argmax(axis=1)]], values[i][order[-1 - reach[:, ::-1].argmax(axis=1)]]
            with np.errstate(invalid="ignore", divide="ignore"):
                mean = _weighted(weight, values[i], known[i])
                if here.any():
                    mean = np.where((here & known[i]).any(axis=1), _weighted(here.astype(float), values[i], known[i]), mean)
            # Rounding must not lead beyond the values reported. Adding 0.0 turns -0.0 into 0.0.
            found[name][part], missing[name][part] = np.minimum(np.maximum(mean, low), high) + 0.0, ~some
        if len(directed):
            far = np.where(near, distance, np.inf)[:, directed]
            nearest = far.argmin(axis=1)
            found["wdir"][part] = wdir[directed[nearest]]
            missing["wdir"][part] = np.isinf(far[np.arange(len(far)), nearest])
    return pa.table({
        "polygon_id": days["polygon_id"], "acq_date": days["acq_date"], "n_stations": n,
        **{c: pa.array(found[c], mask=missing[c]) for c in ("tavg", "tmin", "tmax", "prcp", "wdir", "wspd", "pres")}})


def _weighted(weight: np.ndarray, values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Mean of the known values for each row of weights. Values that aren't finite count only where they have weight."""
    finite = np.isfinite(values)
    total = weight @ np.where(finite, values, 0.0)
    if not finite.all():
        total = total + np.where(weight[:, ~finite] > 0, values[~finite], 0.0).sum(axis=1)
    return total / (weight @ known.astype(float))
