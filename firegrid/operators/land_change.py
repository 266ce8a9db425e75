"""How land changed from one raster vintage to the next, and which vegetation burned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firegrid import schemas
from firegrid.functions import dates as D

#: Changes to report, each with the position of its raster band.
CANOPY_BANDS = {"base_height_change": 0, "bulk_density_change": 1, "cover_change": 2, "height_change": 3}
#: Position of the raster band that holds the vegetation type.
VEGETATION_BAND = 6


def canopy_change(stats: DataFrame, daily: DataFrame, bands: dict[str, int] | None = None) -> DataFrame:
    """Change of the mean of each band per cell and pair of successive vintages.

    ``stats`` are zonal statistics per ``fid`` and ``vintage``, ``daily`` the burning cell-days.
    ``n_fire_days`` counts the days on which the cell burned in the period that the earlier
    vintage serves, 0 for cells that didn't. A cell needs a statistics row in both vintages; a
    change is null if a band has no values in one of them.
    """
    bands = bands or CANOPY_BANDS
    following = F.create_map(*[F.lit(v) for pair in zip(schemas.VINTAGES, schemas.VINTAGES[1:]) for v in pair])
    means = F.transform(F.arrays_zip("sum", "count"), lambda b: F.when(b["count"] > 0, b["sum"] / b["count"]))
    rows = stats.select(F.col("fid").alias("polygon_id"), "vintage", means.alias("means"))
    later = rows.select("polygon_id", F.col("vintage").alias("next_vintage"), F.col("means").alias("later"))
    burned = daily.groupBy("polygon_id", D.vintage_of("acq_date").alias("vintage")).agg(F.count(F.lit(1)).alias("n_fire_days"))
    return (rows.withColumn("next_vintage", F.try_element_at(following, F.col("vintage")))
            .join(later, ["polygon_id", "next_vintage"]).join(burned, ["polygon_id", "vintage"], "left")
            .select("polygon_id", "vintage", "next_vintage", F.coalesce("n_fire_days", F.lit(0)).alias("n_fire_days"),
                    *[(F.get("later", F.lit(at)) - F.get("means", F.lit(at))).alias(name) for name, at in bands.items()]))


def burned_vegetation(pixels: DataFrame, daily: DataFrame) -> DataFrame:
    """How much of each vegetation type burned per year, and whether fire preferred it.

    ``pixels`` are raster pixels with the ``fid`` of their cell, ``daily`` the burning cell-days. A
    pixel burned if its cell did on any day of the year. ``preference`` is the type's burned share
    over that of all land. Pixels are counted per cell first, so years join those counts only.
    """
    land = pixels.select("fid", "vintage", "x", "y", F.get("bands", F.lit(VEGETATION_BAND)).alias("vegetation_type")) \
        .where("vegetation_type is not null").distinct().groupBy("fid", "vintage", "vegetation_type").agg(F.count(F.lit(1)).alias("n"))
    burned = daily.select(F.col("polygon_id").alias("fid"), F.year("acq_date").alias("year"), D.vintage_of("acq_date").alias("vintage")).distinct()
    n_pixels = land.groupBy("vintage", "vegetation_type").agg(F.sum("n").alias("n_pixels")) \
        .join(burned.select("year", "vintage").distinct(), "vintage")
    n_burned = land.join(burned, ["fid", "vintage"]).groupBy("year", "vegetation_type").agg(F.sum("n").alias("n_burned"))
    both = n_pixels.join(n_burned, ["year", "vegetation_type"], "left").fillna(0, ["n_burned"])
    year = Window.partitionBy("year")  # a few hundred types at most
    share, overall = F.col("n_burned") / F.col("n_pixels"), F.sum("n_burned").over(year) / F.sum("n_pixels").over(year)
    return both.select("year", "vegetation_type", "n_pixels", "n_burned", share.alias("burned_share"),
                       F.when(overall > 0, share / overall).alias("preference"))
