"""Fire-spread tuples: burning cell-days, their neighbours and next-day labels.

Neighbours lie side by side, so rows are brought together by blocks of the map: what is known of
a cell goes to its own block and those next to it, not to every pair that the cell is part of. The
wide land statistics are joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid import schemas
from firegrid.functions import dates as D
from firegrid.operators import spatial
from firegrid.operators.relational import fill_unburned, prefix_columns

STAT_COLUMNS = ["sum", "min", "max", "count"]


def tag_detections(detections: DataFrame, cells: DataFrame,
                   tiles_per_degree: int = spatial.DEFAULT_TILES_PER_DEGREE) -> DataFrame:
    """Detections with ``polygon_id`` of every cell that strictly contains them.

    Boundary points belong to no cell; repeated rows stay repeated.
    """
    return spatial.points_in_polygons(detections, cells, "longitude", "latitude",
                                      {"fid": "polygon_id"}, spatial.STRICT,
                                      tiles_per_degree)


def daily_fire(tagged: DataFrame, cutoff: str = D.SPREAD_CUTOFF) -> DataFrame:
    """Mean FRP and detection count per (polygon_id, acq_date) before ``cutoff``.

    The mean skips null FRP; the count includes every assigned row. The aggregate is
    partial on the map side, so a hot cell (a persistent heat source) is reduced per
    task before anything is shuffled.
    """
    return (tagged.filter(F.col("acq_date") < F.lit(cutoff).cast("date"))
            .groupBy("polygon_id", "acq_date")
            .agg(F.avg("frp").alias("frp"), F.count(F.lit(1)).alias("n_detections")))


def adjacency_rows(neighbours: DataFrame) -> DataFrame:
    """``(polygon_id, slots)``, one row per delivered adjacency row (copies kept)."""
    return neighbours.select(F.col("fid").alias("polygon_id"),
                             F.array(*schemas.NEIGHBOUR_SLOTS).alias("slots"))


def cells_with_pixels(stats: DataFrame) -> DataFrame:
    """Distinct ids of cells with at least one pixel in any vintage."""
    return stats.select(F.col("fid").alias("polygon_id")).distinct()


def cells_around(neighbours: DataFrame, blocks: DataFrame | None = None, beside: DataFrame | None = None) -> DataFrame:
    """``polygon_id``, its ``block`` and ``around``, the filled slots of all its adjacency rows.

    ``blocks`` gives cells a block of the map (see ``events.cell_blocks``); others are blocks of their
    own. Slots also hold the columns that ``beside`` has for the cell and their ``Neighbour``.
    """
    listed = adjacency_rows(neighbours).select("polygon_id", F.posexplode("slots").alias("slot", "Neighbour")) \
        .filter(F.col("Neighbour").isNotNull()).withColumn("slot", (F.col("slot") + 1).cast("int"))
    if beside is not None:
        listed = listed.join(beside, ["polygon_id", "Neighbour"], "left")
    slots = F.collect_list(F.struct(*[c for c in listed.columns if c != "polygon_id"]))
    around = listed.groupBy("polygon_id").agg(slots.alias("around"))
    if blocks is None:
        return around.withColumn("block", F.col("polygon_id"))
    return around.join(blocks, "polygon_id", "left").withColumn("block", F.coalesce("block", "polygon_id"))


def cells_near_blocks(around: DataFrame) -> DataFrame:
    """``cell`` and ``block`` for each cell that lies in a block or next to one of its cells."""
    return around.select("block", F.explode(F.array_append("around.Neighbour", F.col("polygon_id"))).alias("cell")).distinct()


def spread_pairs(daily: DataFrame, neighbours: DataFrame, pixel_cells: DataFrame, blocks: DataFrame | None = None,
                 beside: DataFrame | None = None) -> DataFrame:
    """One row per burning cell-day, adjacency row and filled neighbour slot.

    Burning cell-days need a non-null mean FRP, a cell with pixels and an adjacency row.
    ``Neighbour_frp`` is the neighbour's mean FRP on exactly the next calendar day, 0
    when absent or null (fire on the same or an earlier day does not count). Columns:
    polygon_id, acq_date, frp, slot, Neighbour, Neighbour_frp, block, then further ones of
    ``daily`` and those of ``beside`` (see ``cells_around``).

    ``daily`` has one row per cell and day. A block of cells gets the next day's fire in and around
    it once, so cell-days are shuffled before they are multiplied by their neighbours.
    """
    around = cells_around(neighbours, blocks, beside)
    near = cells_near_blocks(cells_around(neighbours, blocks))
    burning = (daily.filter(F.col("frp").isNotNull()).drop("n_detections")
               .join(pixel_cells, "polygon_id", "left_semi").join(around, "polygon_id"))
    nxt = (daily.select(F.col("polygon_id").alias("cell"), F.date_sub("acq_date", 1).alias("acq_date"), "frp")
           .filter(F.col("frp").isNotNull()).join(near, "cell").groupBy("block", "acq_date")
           .agg(F.map_from_entries(F.collect_list(F.struct("cell", "frp"))).alias("_next")))
    pairs = burning.join(nxt.hint("shuffle_hash"), ["block", "acq_date"], "left").select("*", F.inline("around")) \
        .withColumn("Neighbour_frp", F.try_element_at("_next", F.col("Neighbour"))).drop("around", "_next")
    first = ["polygon_id", "acq_date", "frp", "slot", "Neighbour", "Neighbour_frp", "block"]
    return fill_unburned(pairs.select(*first, *[c for c in pairs.columns if c not in first]))


def cell_vintage_features(cells: DataFrame, stats: DataFrame,
                          vintages=tuple(schemas.VINTAGES)) -> DataFrame:
    """One row per grid cell and vintage: the cell's WKT as ``geometry`` and that
    vintage's statistic arrays (null without pixels)."""
    base = cells.select("fid", F.col("wkt").alias("geometry"),
                        F.explode(F.array(*[F.lit(v) for v in vintages])).alias("vintage"))
    return base.join(stats, ["fid", "vintage"], "left")


def attach_features(tuples: DataFrame, features: DataFrame, near: DataFrame | None = None) -> DataFrame:
    """Attach burning-cell and neighbour features for the tuple's vintage.

    Left joins on unique keys: no tuple is added or lost. Neighbour columns get a
    ``Neighbour_`` prefix. Features, the widest columns by far, are shuffled once for each block of
    cells that needs them, not for each tuple. Tuples have a ``block`` then, and ``near`` comes from
    ``cells_near_blocks``; without it, every burning cell is a block of its own.
    """
    if near is None:
        tuples = tuples.withColumn("block", F.col("polygon_id"))
        ends = F.explode(F.array("polygon_id", "Neighbour")).alias("cell")
        near = tuples.select("block", ends).filter(F.col("cell").isNotNull()).distinct()
    cols = [c for c in features.columns if c not in ("fid", "vintage")]
    land = (features.select(F.col("fid").alias("cell"), "vintage", F.struct(*cols).alias("land")).join(near, "cell")
            .groupBy("block", "vintage").agg(F.map_from_entries(F.collect_list(F.struct("cell", "land"))).alias("_land")))
    own, other = (F.try_element_at("_land", F.col(c)) for c in ("polygon_id", "Neighbour"))
    return tuples.join(land.hint("shuffle_hash"), ["block", "vintage"], "left").select(
        *tuples.drop("block").columns, *[own[c].alias(c) for c in cols], *[other[c].alias(f"Neighbour_{c}") for c in cols])


SPREAD_TUPLE_COLUMNS = [
    "polygon_id", "acq_date", "frp", "Neighbour", "Neighbour_frp", "vintage", "geometry",
    "sum", "min", "max", "count", "Neighbour_geometry", "Neighbour_sum", "Neighbour_min",
    "Neighbour_max", "Neighbour_count",
]


def spread_tuples(pairs: DataFrame, features: DataFrame, near: DataFrame | None = None) -> DataFrame:
    """Labelled pairs with the vintage of the fire date and both cells' features."""
    return attach_features(pairs.withColumn("vintage", D.vintage_of("acq_date")), features, near)


def select_vintage(tuples: DataFrame, vintage: int) -> DataFrame:
    """The slice of one vintage, without the vintage column."""
    return tuples.filter(F.col("vintage") == vintage).drop("vintage")


# Compass directions by eighths of a full turn, clockwise from north.
DIRECTIONS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def spread_history(daily: DataFrame, neighbours: DataFrame, centroids: DataFrame) -> DataFrame:
    """How often fire reached each neighbour the day after its cell burned, by year.

    One row per cell, calendar year in which it burned, and filled neighbour slot. Repeated
    adjacency rows count once. ``direction`` is the compass direction closest to the one
    from the cell's centroid to the neighbour's, null if one is missing or both coincide.
    """
    slots = neighbours.dropDuplicates(["fid"]).select(
        F.col("fid").alias("polygon_id"),
        F.posexplode(F.array(*schemas.NEIGHBOUR_SLOTS)).alias("pos", "Neighbour")) \
        .filter(F.col("Neighbour").isNotNull())
    reached = daily.filter(F.col("frp") > 0).select(
        F.col("polygon_id").alias("Neighbour"), F.date_sub("acq_date", 1).alias("acq_date"),
        F.lit(1).alias("reached"))
    counted = (daily.filter(F.col("frp").isNotNull()).select("polygon_id", "acq_date")
               .join(slots, "polygon_id").join(reached, ["Neighbour", "acq_date"], "left")
               .groupBy("polygon_id", F.year("acq_date").alias("season"),
                        (F.col("pos") + 1).cast("int").alias("slot"), "Neighbour")
               .agg(F.count(F.lit(1)).alias("n_fire_days"), F.count("reached").alias("n_reached")))
    own = centroids.select(F.col("fid").alias("polygon_id"), F.col("centroid_x").alias("x"),
                           F.col("centroid_y").alias("y"))
    other = centroids.select(F.col("fid").alias("Neighbour"), F.col("centroid_x").alias("to_x"),
                             F.col("centroid_y").alias("to_y"))
    east, north = F.col("to_x") - F.col("x"), F.col("to_y") - F.col("y")
    eighth = F.pmod(F.round(F.degrees(F.atan2(east, north)) / 45), F.lit(8)).cast("int")
    direction = F.when((east != 0) | (north != 0), F.get(F.array(*map(F.lit, DIRECTIONS)), eighth))
    return (counted.join(own, "polygon_id", "left").join(other, "Neighbour", "left")
            .select("polygon_id", "season", "slot", "Neighbour", direction.alias("direction"),
                    "n_fire_days", "n_reached",
                    (F.col("n_reached") / F.col("n_fire_days")).alias("spread_share")))
