"""The fire-spread dataset as one lazy plan over a folder of source tables.

``FireSpreadDataset`` wires the stages together; every attribute is a lazy DataFrame,
so asking for the final table builds one plan that Catalyst optimises as a whole
(column pruning and filter pushdown reach the Parquet scans). Three aggregates that
several stages read are written once to the checkpoint folder when first needed: the
per cell-day fire (read by the pairs twice and the audits), the zonal statistics (read
for pixel membership and for both cells of every tuple) and the nearest station per
cell. Each is far smaller than its input, so the detection and pixel tables are scanned
and joined once per dataset, and the lineage of later stages starts at those tables.
Nothing is collected to the driver.

Stages:

1. detections -> cells (strict point-in-polygon) -> mean FRP per cell-day;
2. raster pixels -> cells (half-open membership) -> zonal statistics per vintage;
3. burning cell-days x delivered neighbour slots -> next-day labels;
4. per cell: first decimal vertex, centroid and nearest active station;
5. station catalogue -> active US stations -> daily weather 2012-2022;
6. labelled pairs + burning cell's station weather on the fire day + wind term;
7. both cells' WKT and land statistics of the fire's vintage, joined last.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid import schemas
from firegrid.functions import dates as D
from firegrid.functions import geometry as G
from firegrid.functions import wind as W
from firegrid.operators import events, nearest, relational, spatial, spread, stations, zonal
from firegrid.session import scratch_path
from firegrid.sources.folders import delete_folder
from firegrid.sources.tables import Tables

#: Blocks of 8 by 8 cells of the usual grid, whose land statistics take some 50 kB a vintage.
PAIR_BLOCKS_PER_DEGREE = 32
TRAINING_COLUMNS = (spread.SPREAD_TUPLE_COLUMNS + schemas.WEATHER_MEASURES + ["wcomp"])

WIND_TERMS = {"compat": W.wind_component_compat, "physical": W.wind_component_physical}


def bearing_to_neighbour(convention: str) -> Column:
    """From the burning cell to its neighbour, as the wind term of ``convention`` takes it."""
    if convention == "physical":
        return W.bearing("centroid_x", "centroid_y", "Neighbour_centroid_x", "Neighbour_centroid_y")
    return F.when(F.col("first_lon").isNotNull() & F.col("Neighbour_first_lon").isNotNull(),
                  W.bearing("first_lon", "first_lat", "Neighbour_first_lon", "Neighbour_first_lat"))


class FireSpreadDataset:
    """Lazy stages of the fire-spread dataset for one folder of source tables."""

    def __init__(self, spark: SparkSession, tables_dir: str,
                 tiles_per_degree: int = spatial.DEFAULT_TILES_PER_DEGREE,
                 cutoff: str = D.SPREAD_CUTOFF,
                 radius: float = nearest.RADIUS_DEGREES, shared: bool = True):
        self.spark = spark
        self.shared = shared
        self.tables = Tables(spark, tables_dir)
        self.tiles_per_degree = tiles_per_degree
        self.cutoff = cutoff
        self.radius = radius
        self._scratch: list[str] = []

    # --- sources -------------------------------------------------------------------
    @cached_property
    def cells(self) -> DataFrame:
        return self.tables.grid_cells

    @cached_property
    def detections(self) -> DataFrame:
        return self.tables.fire_detections

    @cached_property
    def neighbours(self) -> DataFrame:
        return self.tables.cell_neighbours

    @cached_property
    def pixels(self) -> DataFrame:
        return self.tables.raster_pixels

    @cached_property
    def station_catalog(self) -> DataFrame:
        return self.tables.weather_stations

    @cached_property
    def observations(self) -> DataFrame:
        return self.tables.daily_observations

    @cached_property
    def regions(self) -> DataFrame:
        return self.tables.admin_regions

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """Write a result that several stages read to the checkpoint folder as Parquet,
        once, and read it from there (left as part of the plan when ``shared`` is off)."""
        return self.written(df, name) if self.shared else df

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as Parquet below the checkpoint folder, until ``delete_scratch``."""
        path = scratch_path(self.spark, name)
        self._scratch.append(path)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def delete_scratch(self) -> None:
        """Delete the shared tables that this object wrote. Its DataFrames that read them
        can't be used after that."""
        while self._scratch:
            delete_folder(self.spark, self._scratch.pop())

    # --- grid geometry -------------------------------------------------------------
    @cached_property
    def parsed_cells(self) -> DataFrame:
        """Grid cells with parsed edges, bounds, validity and centroid, parsed once."""
        parsed = G.with_geometry(self.cells.select("fid", "wkt"), "wkt")
        kept = ["fid", "wkt", "edges", "xmin", "ymin", "xmax", "ymax", "is_rect", "geom_ok"]
        placed = parsed.select(*kept, F.when(F.col("geom_ok"), G.centroid("rings")).alias("c"))
        return self._shared(placed.select(
            *kept, F.col("c.x").alias("centroid_x"), F.col("c.y").alias("centroid_y")),
            "parsed_cells")

    @cached_property
    def strict_tiles(self) -> DataFrame:
        """Cell tiles for detections: a point on a cell edge belongs to no cell."""
        return self._shared(spatial.tile_table(self.parsed_cells, {"fid": "polygon_id"},
                                               spatial.STRICT, self.tiles_per_degree),
                            "strict_tiles")

    @cached_property
    def half_open_tiles(self) -> DataFrame:
        """Cell tiles for pixel centres: squares own their left and bottom edges."""
        return self._shared(spatial.tile_table(self.parsed_cells, {"fid": "fid"},
                                               spatial.HALF_OPEN, self.tiles_per_degree),
                            "half_open_tiles")

    @cached_property
    def tagged_detections(self) -> DataFrame:
        if not self.shared:
            return spread.tag_detections(self.detections, self.cells, self.tiles_per_degree)
        return spatial.points_in_tiles(self.detections, self.strict_tiles, "longitude",
                                       "latitude", ["polygon_id"], spatial.STRICT,
                                       self.tiles_per_degree)

    @cached_property
    def burning_cell_days(self) -> DataFrame:
        return self._shared(spread.daily_fire(self.tagged_detections, self.cutoff),
                            "burning_cell_days")

    @cached_property
    def event_cell_days(self) -> DataFrame:
        """Burning cell-days with the fire they belong to."""
        return self._shared(events.event_cell_days(
            self.burning_cell_days, self.neighbours, events.cell_blocks(self.parsed_cells)), "event_cell_days")

    # --- land -------------------------------------------------------------------------
    @cached_property
    def pixel_cells(self) -> DataFrame:
        if not self.shared:
            return zonal.pixel_to_cell(self.pixels, self.cells, self.tiles_per_degree)
        joined = spatial.points_in_tiles(self.pixels, self.half_open_tiles, "x", "y",
                                         ["fid"], spatial.HALF_OPEN, self.tiles_per_degree)
        return joined.select("fid", *self.pixels.columns)

    @cached_property
    def zonal_statistics(self) -> DataFrame:
        return self._shared(zonal.zonal_statistics(self.pixel_cells.drop("x", "y")),
                            "zonal_statistics")

    @cached_property
    def cells_with_pixels(self) -> DataFrame:
        return spread.cells_with_pixels(self.zonal_statistics)

    @cached_property
    def cell_features(self) -> DataFrame:
        """Statistics rows joined to every delivered adjacency row of the cell."""
        adj = self.neighbours.select("fid", *[F.col(slot).alias(f"Neighbour_{i}")
                                              for i, slot in enumerate(
                                                  schemas.NEIGHBOUR_SLOTS, start=1)])
        return (self.zonal_statistics
                .join(self.cells.select("fid", F.col("wkt").alias("geometry")), "fid", "left")
                .join(adj, "fid", "left")
                .select(F.col("fid").alias("polygon_id"), "vintage", "geometry",
                        *spread.STAT_COLUMNS,
                        *[f"Neighbour_{i}" for i in range(1, 9)]))

    # --- stations and weather ----------------------------------------------------
    @cached_property
    def active_stations(self) -> DataFrame:
        return stations.active_station_catalog(self.station_catalog)

    @cached_property
    def station_weather(self) -> DataFrame:
        return stations.station_daily_weather(self.observations, self.active_stations)

    @cached_property
    def cell_station(self) -> DataFrame:
        """Every cell with its centroid and nearest in-range active station."""
        cells = (self.parsed_cells.select("fid", "wkt", "centroid_x", "centroid_y")
                 if self.shared else self.cells)
        return self._shared(
            nearest.nearest_station(cells, self.active_stations, self.radius),
            "cell_station")

    @cached_property
    def cell_day_weather(self) -> DataFrame:
        cs = self.cell_station.filter(F.col("nearest_station_id").isNotNull()).select(
            F.col("fid").alias("polygon_id"), F.col("nearest_station_id").alias("station_id"))
        return cs.join(self.station_weather, "station_id", "inner").select(
            "polygon_id", "station_id", *schemas.WEATHER_MEASURES, "date")

    # --- tuples -------------------------------------------------------------------
    @cached_property
    def pair_blocks(self) -> DataFrame:
        return events.cell_blocks(self.parsed_cells, PAIR_BLOCKS_PER_DEGREE)

    @cached_property
    def cells_near_blocks(self) -> DataFrame:
        return spread.cells_near_blocks(spread.cells_around(self.neighbours, self.pair_blocks))

    def pairs_of(self, daily: DataFrame, beside: DataFrame | None = None) -> DataFrame:
        """Labelled pairs of the given burning cell-days (see ``spread.spread_pairs``)."""
        return spread.spread_pairs(daily, self.neighbours, self.cells_with_pixels, self.pair_blocks, beside)

    @cached_property
    def spread_pairs(self) -> DataFrame:
        return self.pairs_of(self.burning_cell_days)

    @cached_property
    def per_cell(self) -> DataFrame:
        first = G.first_decimal_pair("wkt")
        return self.cell_station.select(
            "fid", first["lon"].alias("first_lon"), first["lat"].alias("first_lat"),
            "centroid_x", "centroid_y", F.col("nearest_station_id").alias("station_id"))

    @cached_property
    def features(self) -> DataFrame:
        return spread.cell_vintage_features(self.cells, self.zonal_statistics)

    @cached_property
    def spread_tuples(self) -> DataFrame:
        return spread.spread_tuples(self.spread_pairs, self.features, self.cells_near_blocks).select(
            *spread.SPREAD_TUPLE_COLUMNS)

    @cached_property
    def days_with_weather(self) -> DataFrame:
        """Burning cell-days + the cell's station and its weather that day."""
        stations = self.per_cell.select(F.col("fid").alias("polygon_id"), "station_id")
        return relational.attach_weather(self.burning_cell_days.join(stations, "polygon_id", "left"),
                                         self.station_weather, schemas.WEATHER_MEASURES)

    @cached_property
    def pairs_with_weather(self) -> DataFrame:
        """Labelled pairs + the burning cell's station weather on the fire day.

        Rows are still narrow here, without places, outlines or land statistics.
        ``_has_weather`` marks pairs whose station has a row that
        day (all measures of that row may still be null). Weather belongs to the burning cell and
        day, so it is looked up before these are multiplied by their neighbours.
        """
        return self.pairs_of(self.days_with_weather)

    @cached_property
    def spread_tuples_with_weather(self) -> DataFrame:
        return spread.spread_tuples(self.pairs_with_weather, self.features, self.cells_near_blocks).select(
            *spread.SPREAD_TUPLE_COLUMNS, "station_id", *schemas.WEATHER_MEASURES)

    def bearings(self, *conventions: str) -> DataFrame:
        """The bearing from each cell to each cell that it lists as a neighbour."""
        places = self.per_cell.drop("station_id")
        other = relational.prefix_columns(places.withColumnRenamed("fid", "Neighbour"), "Neighbour_", keep=("Neighbour",))
        listed = spread.adjacency_rows(self.neighbours).select("polygon_id", F.explode("slots").alias("Neighbour")).distinct()
        return listed.join(places.withColumnRenamed("fid", "polygon_id"), "polygon_id", "left").join(other, "Neighbour", "left").select(
            "polygon_id", "Neighbour", *[bearing_to_neighbour(c).alias(f"bearing_{c}") for c in conventions])

    def pairs_with_wind(self, *conventions: str) -> DataFrame:
        """Labelled pairs with weather, bearings and wind terms, without land statistics."""
        pairs = self.pairs_of(self.days_with_weather, self.bearings(*conventions))
        return pairs.withColumns({f"wcomp_{c}": WIND_TERMS[c]("wspd", "wdir", f"bearing_{c}") for c in conventions})

    @cached_property
    def wind_terms(self) -> DataFrame:
        """Labelled pairs with the wind terms of both conventions."""
        return self.pairs_with_wind(*WIND_TERMS)

    def training_table(self, convention: str = "compat") -> DataFrame:
        """The final dataset; ``convention`` picks the wind term (see ``functions.wind``).

        Land statistics, the widest columns by far, are joined last, and with them the places of both
        cells, which the wind term needs.
        """
        if convention not in WIND_TERMS:
            raise ValueError(f"unknown wind convention {convention!r}")
        land = self.features.join(self.per_cell.drop("station_id"), "fid", "left")
        tuples = spread.spread_tuples(self.pairs_with_weather.drop("slot", "station_id", "_has_weather"), land, self.cells_near_blocks)
        return tuples.withColumn("wcomp", WIND_TERMS[convention]("wspd", "wdir", bearing_to_neighbour(convention))).select(*TRAINING_COLUMNS)
