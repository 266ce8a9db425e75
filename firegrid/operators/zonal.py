"""Raster-vector join and zonal statistics per cell and vintage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid import schemas
from firegrid.functions.text import pack_values
from firegrid.operators import spatial

N_BANDS = len(schemas.BAND_NAMES)


def pixel_to_cell(pixels: DataFrame, cells: DataFrame,
                  tiles_per_degree: int = spatial.DEFAULT_TILES_PER_DEGREE) -> DataFrame:
    """Pair each pixel row with the cell covering its centre (``fid`` first).

    A centre on a cell boundary belongs where a tiny move towards +x and +y lands, so
    squares own their left and bottom edges and no pixel is counted twice.
    """
    joined = spatial.points_in_polygons(pixels, cells, "x", "y", {"fid": "fid"},
                                        spatial.HALF_OPEN, tiles_per_degree)
    return joined.select("fid", *pixels.columns)


def zonal_statistics(pixel_cells: DataFrame, keys=("fid", "vintage"),
                     n_bands: int = N_BANDS) -> DataFrame:
    """Sum, min, max and count of every band over the pixels of each key.

    Null band values are skipped; a band without values has null sum, min and max and
    count 0. Each statistic is an array in band order. The aggregate is partial on the
    map side, so a cell's pixels are reduced to one row per task before the shuffle.
    """
    aggs = []
    for i in range(n_bands):
        v = F.get(F.col("bands"), i)
        aggs += [F.sum(v).alias(f"_s{i}"), F.min(v).alias(f"_n{i}"),
                 F.max(v).alias(f"_x{i}"), F.count(v).alias(f"_c{i}")]
    grouped = pixel_cells.groupBy(*keys).agg(*aggs)
    return grouped.select(
        *keys,
        F.array(*[F.col(f"_s{i}") for i in range(n_bands)]).alias("sum"),
        F.array(*[F.col(f"_n{i}") for i in range(n_bands)]).alias("min"),
        F.array(*[F.col(f"_x{i}") for i in range(n_bands)]).alias("max"),
        F.array(*[F.col(f"_c{i}") for i in range(n_bands)]).alias("count"),
    )


def cell_zonal_statistics(pixels: DataFrame, cells: DataFrame,
                          tiles_per_degree: int = spatial.DEFAULT_TILES_PER_DEGREE
                          ) -> DataFrame:
    """Zonal statistics per (fid, vintage) over the pixels each cell covers."""
    return zonal_statistics(pixel_to_cell(pixels.select("x", "y", "vintage", "bands"),
                                          cells, tiles_per_degree))


def statistics_long(stats: DataFrame, n_bands: int = N_BANDS) -> DataFrame:
    """One row per cell, vintage and band position (1-based), with the mean added."""
    exploded = stats.select("fid", "vintage", F.posexplode(F.arrays_zip(
        F.col("sum").alias("s"), F.col("min").alias("mn"), F.col("max").alias("mx"),
        F.col("count").alias("c"))).alias("pos", "v"))
    return exploded.select(
        "fid", "vintage", (F.col("pos") + 1).cast("int").alias("band"),
        F.col("v.s").alias("sum"), F.col("v.mn").alias("min"), F.col("v.mx").alias("max"),
        F.col("v.c").alias("count"),
        F.try_divide(F.col("v.s").cast("double"), F.col("v.c")).alias("mean"))


def statistics_text(stats: DataFrame, cells: DataFrame) -> DataFrame:
    """Statistics as text: cell WKT first, each array comma-joined."""
    return stats.join(cells.select("fid", F.col("wkt").alias("geometry")), "fid", "left") \
        .select("geometry", "fid", "vintage",
                *[pack_values(c).alias(c) for c in ("sum", "min", "max", "count")])


def statistics_wide(stats: DataFrame, cells: DataFrame,
                    vintages=tuple(schemas.VINTAGES)) -> DataFrame:
    """One row per cell with statistics, four year-named array columns per vintage.

    A pivot over a fixed vintage list: a single shuffle on ``fid``, no per-vintage join.
    """
    cols = []
    for year in vintages:
        for stat in ("sum", "min", "max", "count"):
            cols.append(F.first(F.when(F.col("vintage") == year, F.col(stat)),
                                ignorenulls=True).alias(f"{stat}{year}"))
    wide = stats.groupBy("fid").agg(*cols)
    return wide.join(cells.select("fid", F.col("wkt").alias("geometry")), "fid", "left") \
        .select(F.col("fid").alias("polygon_id"), "geometry",
                *[f"{stat}{year}" for year in vintages
                  for stat in ("sum", "min", "max", "count")])
