"""Raster table operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clip_raster(pixels: DataFrame, area: tuple[float, float, float, float],
                bands: list[int]) -> DataFrame:
    """Pixels whose centre lies in the closed ``area`` (xmin, ymin, xmax, ymax), keeping
    the listed 1-based band positions in the given order (nulls kept).

    The coordinate filter is a plain range test, so it reaches the Parquet scan.
    """
    xmin, ymin, xmax, ymax = area
    kept = F.array(*[F.get(F.col("bands"), b - 1) for b in bands])
    return (pixels.filter(F.col("x").between(xmin, xmax) & F.col("y").between(ymin, ymax))
            .select("x", "y", "vintage", kept.alias("bands")))


def long_form(pixels: DataFrame) -> DataFrame:
    """One row per pixel and band position (1-based): x, y, vintage, band, value."""
    return pixels.select("x", "y", "vintage", F.posexplode("bands").alias("pos", "value")) \
        .select("x", "y", "vintage", (F.col("pos") + 1).cast("int").alias("band"), "value")
