"""Explicit schemas of the source tables and of the main intermediate tables.

Every reader passes one of these schemas, so no stage depends on type inference: cell
ids stay ``bigint`` and station ids and acquisition times stay text (``01001`` must not
become ``1001``).
"""

from pyspark.sql import types as T

GRID_CELLS = T.StructType([
    T.StructField("fid", T.LongType()),
    T.StructField("wkt", T.StringType()),
])

NEIGHBOUR_SLOTS = [f"neighbour_{i}" for i in range(1, 9)]

CELL_NEIGHBOURS = T.StructType(
    [T.StructField("fid", T.LongType())]
    + [T.StructField(name, T.LongType()) for name in NEIGHBOUR_SLOTS])

RASTER_PIXELS = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("vintage", T.IntegerType()),
    T.StructField("bands", T.ArrayType(T.IntegerType())),
])

DETECTION_COLUMNS = [
    "latitude", "longitude", "brightness", "scan", "track", "acq_date", "acq_time",
    "satellite", "instrument", "confidence", "version", "bright_t31", "frp", "daynight",
    "type",
]

FIRE_DETECTIONS = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("brightness", T.DoubleType()),
    T.StructField("scan", T.DoubleType()),
    T.StructField("track", T.DoubleType()),
    T.StructField("acq_date", T.DateType()),
    T.StructField("acq_time", T.StringType()),
    T.StructField("satellite", T.StringType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("confidence", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("bright_t31", T.DoubleType()),
    T.StructField("frp", T.DoubleType()),
    T.StructField("daynight", T.StringType()),
    T.StructField("type", T.IntegerType()),
])

DAILY_PERIOD = T.StructType([
    T.StructField("start", T.DateType()),
    T.StructField("end", T.DateType()),
])

WEATHER_STATIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.MapType(T.StringType(), T.StringType())),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("identifiers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("location", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
    ])),
    T.StructField("inventory", T.StructType([T.StructField("daily", DAILY_PERIOD)])),
])

OBSERVATION_MEASURES = [
    "tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun",
]

DAILY_OBSERVATIONS = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(name, T.DoubleType()) for name in OBSERVATION_MEASURES])

ADMIN_REGIONS = T.StructType([
    T.StructField("geoid", T.StringType()),
    T.StructField("stusps", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("wkt", T.StringType()),
])

SOURCE_SCHEMAS = {
    "grid_cells": GRID_CELLS,
    "cell_neighbours": CELL_NEIGHBOURS,
    "raster_pixels": RASTER_PIXELS,
    "fire_detections": FIRE_DETECTIONS,
    "weather_stations": WEATHER_STATIONS,
    "daily_observations": DAILY_OBSERVATIONS,
    "admin_regions": ADMIN_REGIONS,
}

# The seven weather measures carried into the training table.
WEATHER_MEASURES = ["tavg", "tmin", "tmax", "prcp", "wdir", "wspd", "pres"]

# Land raster layers in band order: canopy base height, canopy bulk density, canopy
# cover, canopy height, vegetation cover, vegetation height, vegetation type,
# elevation, slope.
BAND_NAMES = [
    "canopy_base_height", "canopy_bulk_density", "canopy_cover", "canopy_height",
    "vegetation_cover", "vegetation_height", "vegetation_type", "elevation", "slope",
]

VINTAGES = [2012, 2014, 2016, 2018, 2020]
