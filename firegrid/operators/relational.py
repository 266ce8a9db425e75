"""Small relational steps the jobs share: conforming columns, periods, null handling,
counts and the weather joins. Each is one or two DataFrame calls; they are named so
that a job reads as the sequence of steps it performs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firegrid.functions import dates as D


def conform(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None
            ) -> DataFrame:
    """Keep ``columns`` in that order, then rename per ``renames``."""
    out = df.select(*columns)
    return out.withColumnsRenamed(renames) if renames else out


def prefix_columns(df: DataFrame, prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prefix every column except ``keep``, before joining a table with itself."""
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(f"{prefix}{c}")
                       for c in df.columns])


def filter_period(df: DataFrame, date: str, start: str, end: str) -> DataFrame:
    """Rows whose ``date`` lies in the inclusive period (pushed into the scan)."""
    return df.filter(D.in_period(date, start, end))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``subset`` (default: all columns)."""
    return df.na.drop(how="any", subset=subset)


def fill_unburned(df: DataFrame, column: str = "Neighbour_frp") -> DataFrame:
    """A missing next-day intensity means the neighbour did not burn: 0."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(0.0)))


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order`` the same rows on every run."""
    return (df.orderBy(*order) if order else df).limit(n)


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_cells(df: DataFrame, column: str = "polygon_id", name: str = "n_cells"
                   ) -> DataFrame:
    return df.agg(F.countDistinct(column).alias(name))


def join_cell_weather(tuples: DataFrame, cell_weather: DataFrame, how: str = "left"
                      ) -> DataFrame:
    """Tuples joined to weather keyed by cell and fire day (``how`` left or inner)."""
    weather = cell_weather.withColumnRenamed("date", "acq_date")
    return tuples.join(weather, ["acq_date", "polygon_id"], how)


def weather_coverage(tuples: DataFrame, has_weather: str = "_has_weather",
                     name: str = "n_matches") -> DataFrame:
    """How many tuples find weather for their cell on the fire day.

    ``has_weather`` marks the tuples whose station has a row that day, which is exactly
    when the inner cell-day weather join matches. Counting the flag avoids building the
    much larger cell-by-day table.
    """
    return tuples.agg(F.count(F.when(F.col(has_weather), F.lit(1))).alias(name))


def attach_station(tuples: DataFrame, cell_station: DataFrame) -> DataFrame:
    """Each tuple with its burning cell's nearest station (null when none in range)."""
    return tuples.join(cell_station.select(F.col("fid").alias("polygon_id"),
                                           F.col("nearest_station_id").alias("station_id")),
                       "polygon_id", "left")


def attach_weather(tuples: DataFrame, weather: DataFrame, measures: list[str]) -> DataFrame:
    """Each tuple with its station's weather on the fire day; ``_has_weather`` marks the
    tuples whose station has a row that day (its measures may still be null)."""
    w = weather.select("station_id", F.col("date").alias("acq_date"), *measures,
                       F.lit(True).alias("_has_weather"))
    return tuples.join(w, ["station_id", "acq_date"], "left")
