"""Named queries over a folder of source tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The folder
holds one Parquet file per source table (``grid_cells``, ``cell_neighbours``,
``raster_pixels``, ``fire_detections``, ``weather_stations``, ``daily_observations``,
``admin_regions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid import schemas
from firegrid.functions import dates as D
from firegrid.functions import geometry as G
from firegrid.operators import nearest, relational, spatial, spread, stations, zonal
from firegrid.operators.raster import clip_raster as _clip_raster
from firegrid.plans.dataset import FireSpreadDataset
from firegrid.session import scratch_path
from firegrid.sources.tables import Tables, table_path
from firegrid.streaming import weather as stream_weather

# The range-query box of the original point-by-region example:
# xmin, ymin, xmax, ymax in degrees (longitude, latitude).
QUERY_BOX = (-117.337182, 33.622048, -117.241395, 33.72865)

# Area of interest of the original raster request (xmin, ymin, xmax, ymax) and its
# eight layers in request order, as 1-based band positions: canopy base height, canopy
# bulk density, canopy cover, canopy height, vegetation cover, vegetation type,
# elevation, slope.
CLIP_AREA = (-123.7835, 41.7534, -123.6352, 41.8042)
CLIP_BANDS = [1, 2, 3, 4, 5, 7, 8, 9]

# Regions are large, so they are tiled at a quarter of a degree.
REGION_TILES_PER_DEGREE = 4


def _ds(spark: SparkSession, tables_dir: str, shared: bool = True) -> FireSpreadDataset:
    """The dataset's stages; ``shared=False`` for queries that read each intermediate
    once, so nothing is written to the checkpoint folder for them."""
    return FireSpreadDataset(spark, tables_dir, shared=shared)


# --- detections and cells -------------------------------------------------------

def detections_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection row with the id of each cell strictly containing it."""
    return _ds(spark, tables_dir, shared=False).tagged_detections


def detections_outside_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection rows no cell strictly contains (outside, in a hole or on an edge)."""
    t = Tables(spark, tables_dir)
    return spatial.points_outside_polygons(t.fire_detections, t.grid_cells,
                                           "longitude", "latitude", spatial.STRICT)


def burning_cell_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean FRP and detection count per cell and day, before the 2023 cut-off."""
    return _ds(spark, tables_dir, shared=False).burning_cell_days


def fire_spread_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burning cell-day x neighbour slot with the neighbour's next-day mean FRP."""
    return _ds(spark, tables_dir).spread_pairs.select(
        "polygon_id", "acq_date", "frp", "Neighbour", "Neighbour_frp")


# --- land statistics -----------------------------------------------------------

def pixel_to_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pixel row with the cell covering its centre."""
    return _ds(spark, tables_dir, shared=False).pixel_cells


def cell_zonal_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, min, max and count of the nine bands per cell and vintage."""
    return _ds(spark, tables_dir, shared=False).zonal_statistics


def zonal_statistics_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = _ds(spark, tables_dir, shared=False)
    return zonal.statistics_text(ds.zonal_statistics, ds.cells)


def zonal_statistics_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zonal.statistics_long(_ds(spark, tables_dir, shared=False).zonal_statistics)


def cell_features_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = _ds(spark, tables_dir, shared=False)
    return zonal.statistics_wide(ds.zonal_statistics, ds.cells)


def cell_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every cell with pixels joined to its neighbour list."""
    return _ds(spark, tables_dir, shared=False).cell_features


def cell_features_with_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = _ds(spark, tables_dir, shared=False)
    cents = nearest.with_centroids(ds.cells).select(
        F.col("fid").alias("polygon_id"), "centroid_x", "centroid_y")
    return ds.cell_features.join(cents, "polygon_id", "left").select(
        *ds.cell_features.columns, "centroid_x", "centroid_y")


def clip_raster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixels of the original area of interest, eight layers in request order."""
    return _clip_raster(Tables(spark, tables_dir).raster_pixels, CLIP_AREA, CLIP_BANDS)


# --- spread tuples ---------------------------------------------------------------

def spread_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ds(spark, tables_dir).spread_tuples


def spread_tuples_vintage_2020(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ds(spark, tables_dir).spread_tuples.filter(F.col("vintage") == 2020) \
        .drop("vintage")


def cell_spread_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell, year and neighbour: how often fire got there the next day, and which way."""
    ds = _ds(spark, tables_dir)
    return spread.spread_history(ds.burning_cell_days, ds.neighbours, ds.parsed_cells)


# --- stations and weather --------------------------------------------------------

# Reference SQL: US stations whose daily record ends on or after 2012-01-01, flattened.
ACTIVE_STATION_CATALOG_SQL = """
SELECT id, name['en'] AS name, country, region, timezone, inventory.daily AS daily,
       location.latitude AS latitude, location.longitude AS longitude,
       location.elevation AS elevation
FROM weather_stations
WHERE country = 'US' AND inventory.daily."end" >= DATE '2012-01-01'
"""

# Reference SQL: distinct station-days of the active stations in 2012-2022 with the
# station's catalogue location.
STATION_DAILY_WEATHER_SQL = """
WITH active AS (
  SELECT id, location.latitude AS lat, location.longitude AS lon FROM weather_stations
  WHERE country = 'US' AND inventory.daily."end" >= DATE '2012-01-01'),
days AS (
  SELECT DISTINCT station_id, date, tavg, tmin, tmax, prcp, wdir, wspd, pres
  FROM daily_observations
  WHERE date BETWEEN DATE '2012-01-01' AND DATE '2022-12-31')
SELECT a.lat AS station_latitude, a.lon AS station_longitude, d.tavg, d.tmin, d.tmax,
       d.prcp, d.wdir, d.wspd, d.pres, d.station_id, d.date
FROM days d JOIN active a ON d.station_id = a.id
"""

# Reference SQL: every 2012 observation row of the active stations, repeats kept.
WEATHER_FOR_ACTIVE_STATIONS_SQL = """
SELECT o.* FROM daily_observations o
WHERE o.date BETWEEN DATE '2012-01-01' AND DATE '2012-12-31'
  AND o.station_id IN (SELECT id FROM weather_stations
                       WHERE country = 'US'
                         AND inventory.daily."end" >= DATE '2012-01-01')
"""

# Reference SQL: one row per distinct station-day (repeats are exact copies).
COMBINED_WEATHER_HISTORY_SQL = """
SELECT DISTINCT * FROM daily_observations
"""

# Reference SQL: observed period, missing and repeated days per station.
STATION_OBSERVATION_GAPS_SQL = """
SELECT station_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_days,
       (max(date) - min(date) + 1) - count(DISTINCT date) AS n_missing,
       count(*) - count(DISTINCT date) AS n_repeated
FROM daily_observations
GROUP BY station_id
"""


def active_station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ds(spark, tables_dir).active_stations


def station_catalog_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.export_stations(_ds(spark, tables_dir).active_stations)


def station_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ds(spark, tables_dir).station_weather


def weather_for_active_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One year (2012) of observation rows of the active stations, unchanged."""
    ds = _ds(spark, tables_dir)
    return stations.observations_for_stations(ds.observations, ds.active_stations,
                                              "2012-01-01", "2012-12-31")


def combined_weather_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.distinct_station_days(Tables(spark, tables_dir).daily_observations)


# Reference SQL: each station's n-th distinct 2012 date is dated 2012-01-01 + (n - 1).
POSITIONAL_WEATHER_DATES_SQL = """
WITH pairs AS (
  SELECT DISTINCT station_id, date FROM daily_observations
  WHERE date BETWEEN DATE '2012-01-01' AND DATE '2012-12-31'),
ranked AS (
  SELECT station_id, date,
         CAST(DATE '2012-01-01' + CAST(row_number() OVER (PARTITION BY station_id
                                                           ORDER BY date) - 1 AS INTEGER)
              AS DATE) AS assigned_date
  FROM pairs)
SELECT station_id, date, assigned_date,
       CAST(date - assigned_date AS INTEGER) AS shift_days
FROM ranked
"""


def positional_weather_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.positional_dates(Tables(spark, tables_dir).daily_observations,
                                     "2012-01-01", "2012-12-31")


def station_observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.observation_gaps(Tables(spark, tables_dir).daily_observations)


def nearest_station_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ds(spark, tables_dir, shared=False).cell_station.select("fid", "wkt", "nearest_station_id")


def nearest_station_any_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = _ds(spark, tables_dir)
    return nearest.nearest_station(ds.cells, ds.active_stations, radius=None).select(
        "fid", "nearest_station_id", "distance")


def nearest_station_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = _ds(spark, tables_dir)
    return nearest.nearest_station_ties(ds.cells, ds.active_stations)


def nearest_station_to_cell_polygon(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = _ds(spark, tables_dir)
    return nearest.nearest_station_to_polygon(ds.cells, ds.active_stations).select(
        "fid", "station_id", "distance")


def cell_day_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ds(spark, tables_dir).cell_day_weather


# --- the training table ---------------------------------------------------------

def spread_tuples_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ds(spark, tables_dir).spread_tuples_with_weather


def fire_spread_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ds(spark, tables_dir).training_table("compat")


def fire_spread_training_table_physical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ds(spark, tables_dir).training_table("physical")


def tuple_wind_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ds(spark, tables_dir).wind_terms.select(
        "polygon_id", "acq_date", "Neighbour", "wdir", "wspd", "bearing_compat",
        "wcomp_compat", "bearing_physical", "wcomp_physical")


def training_table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the training table; the joins after the labelled pairs neither add nor drop any."""
    return relational.row_count(_ds(spark, tables_dir).spread_pairs)


def distinct_burning_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Burning cells of the training table, which are those of the labelled pairs."""
    return relational.distinct_cells(_ds(spark, tables_dir).spread_pairs)


def weather_coverage_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuples that find weather for their cell on the fire day."""
    return relational.weather_coverage(_ds(spark, tables_dir).pairs_with_weather)


# --- geometry ---------------------------------------------------------------------

def cell_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest.with_centroids(Tables(spark, tables_dir).grid_cells).select(
        "fid", "centroid_x", "centroid_y")


# Reference SQL: the leftmost "decimal whitespace decimal" pair of each cell's WKT.
CELL_FIRST_VERTEX_SQL = r"""
SELECT fid,
       CAST(NULLIF(regexp_extract(wkt, '(-?[0-9]+\.[0-9]+)\s(-?[0-9]+\.[0-9]+)', 1), '')
            AS DOUBLE) AS lon,
       CAST(NULLIF(regexp_extract(wkt, '(-?[0-9]+\.[0-9]+)\s(-?[0-9]+\.[0-9]+)', 2), '')
            AS DOUBLE) AS lat
FROM grid_cells
"""


def cell_first_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = G.first_decimal_pair("wkt")
    return Tables(spark, tables_dir).grid_cells.select(
        "fid", first["lon"].alias("lon"), first["lat"].alias("lat"))


def grid_geometry_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.parse_summary(Tables(spark, tables_dir).grid_cells).drop("wkt")


def derived_cell_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.derived_adjacency(Tables(spark, tables_dir).grid_cells)


# --- range queries and regions ---------------------------------------------------

# Reference SQL: detections inside the fixed box, bounds included.
DETECTIONS_IN_BOX_SQL = """
SELECT * FROM fire_detections
WHERE longitude BETWEEN -117.337182 AND -117.241395
  AND latitude BETWEEN 33.622048 AND 33.72865
"""


def detections_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.in_box(Tables(spark, tables_dir).fire_detections, "longitude",
                          "latitude", *QUERY_BOX)


def cells_intersecting_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.polygons_meeting_box(Tables(spark, tables_dir).grid_cells, *QUERY_BOX)


def regions_intersecting_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.polygons_meeting_box(Tables(spark, tables_dir).admin_regions,
                                        *QUERY_BOX).select("geoid", "name", "wkt")


def points_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections in the query box tagged with the containing region's name."""
    t = Tables(spark, tables_dir)
    pts = spatial.in_box(t.fire_detections, "longitude", "latitude", *QUERY_BOX)
    regions = spatial.polygons_meeting_box(t.admin_regions, *QUERY_BOX)
    tagged = spatial.points_in_polygons(pts, regions, "longitude", "latitude",
                                        {"name": "state"}, spatial.STRICT,
                                        REGION_TILES_PER_DEGREE)
    rest = [c for c in schemas.DETECTION_COLUMNS if c not in ("latitude", "longitude")]
    return tagged.select(F.col("longitude").alias("x"), F.col("latitude").alias("y"),
                         *rest, "state")


def detections_tagged_with_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return spatial.points_in_polygons(t.fire_detections, t.admin_regions, "longitude",
                                      "latitude", {"name": "state", "geoid": "geoid"},
                                      spatial.STRICT, REGION_TILES_PER_DEGREE)


# --- monitoring -------------------------------------------------------------------

# Reference SQL (DuckDB dialect, tables as views under their names): detection rows
# occurring more than once, grouped on all fifteen columns (GROUP BY treats nulls as
# equal), with their number of copies.
DUPLICATE_DETECTIONS_SQL = """
SELECT latitude, longitude, brightness, scan, track, acq_date, acq_time, satellite,
       instrument, confidence, version, bright_t31, frp, daynight, type,
       count(*) AS n_copies
FROM fire_detections
GROUP BY ALL
HAVING count(*) > 1
"""


# --- streaming -------------------------------------------------------------------
# Each call runs the stream over everything in the detection (or observation) table
# until it is caught up, in a fresh folder below the checkpoint root, then returns the
# resulting table. Running the same stream again against the same folders resumes from
# its checkpoint.


def observations_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-day weather history merged by key from a stream of daily rows."""
    run = scratch_path(spark, "observations_stream_upsert")
    stream_weather.observations_upsert_stream(
        spark, table_path(tables_dir, "daily_observations"), f"{run}/table",
        f"{run}/checkpoint")
    return stream_weather.read_history(spark, f"{run}/table")
