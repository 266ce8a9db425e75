"""Weather-station catalogue cleaning and daily weather assembly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firegrid import schemas
from firegrid.operators.broadcast import checked_broadcast
from firegrid.operators.relational import filter_period

ACTIVE_SINCE = "2012-01-01"
WEATHER_START = "2012-01-01"
WEATHER_END = "2022-12-31"

FLAT_STATION_COLUMNS = ["id", "name", "country", "region", "timezone", "daily",
                        "latitude", "longitude", "elevation"]


def active_stations(catalog: DataFrame, country: str = "US",
                    since: str = ACTIVE_SINCE) -> DataFrame:
    """Stations of ``country`` (exact match) whose daily record ends on or after
    ``since``; a null daily period or end drops the station."""
    return catalog.filter((F.col("country") == country)
                          & (F.col("inventory.daily.end") >= F.lit(since).cast("date")))


def flatten_stations(catalog: DataFrame) -> DataFrame:
    """Lift the English name, location fields and daily period to plain columns."""
    return catalog.select(
        "id", F.col("name").getItem("en").alias("name"), "country", "region", "timezone",
        F.col("inventory.daily").alias("daily"),
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        F.col("location.elevation").alias("elevation"))


def active_station_catalog(catalog: DataFrame, country: str = "US",
                           since: str = ACTIVE_SINCE) -> DataFrame:
    return flatten_stations(active_stations(catalog, country, since))


def export_stations(flat: DataFrame) -> DataFrame:
    """Flat catalogue with the daily period as JSON text (ISO dates, null kept)."""
    daily_json = F.when(F.col("daily").isNotNull(), F.to_json(F.struct(
        F.date_format("daily.start", "yyyy-MM-dd").alias("start"),
        F.date_format("daily.end", "yyyy-MM-dd").alias("end")),
        {"ignoreNullFields": "false"}))
    return flat.select("id", "name", "country", "region", "timezone",
                       daily_json.alias("daily_json"), "latitude", "longitude",
                       "elevation")


def observations_for_stations(observations: DataFrame, stations: DataFrame,
                              start: str, end: str) -> DataFrame:
    """Observation rows of the listed stations within an inclusive period, unchanged.

    The date filter reaches the Parquet scan; the station list is a left-semi join
    against a size-checked broadcast of its ids.
    """
    ids = checked_broadcast(stations.select(F.col("id").alias("station_id")).distinct())
    return filter_period(observations, "date", start, end).join(ids, "station_id", "left_semi")


def distinct_station_days(observations: DataFrame) -> DataFrame:
    """One row per (station_id, date); rows sharing a key are exact copies."""
    return observations.dropDuplicates(["station_id", "date"])


def combine_weather(frames: list[DataFrame]) -> DataFrame:
    """Stack yearly archives by column name, then keep one row per station and day."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return distinct_station_days(stacked)


def station_daily_weather(observations: DataFrame, stations_flat: DataFrame,
                          start: str = WEATHER_START, end: str = WEATHER_END) -> DataFrame:
    """Daily weather of the given stations with their location, one row per observed
    station-day; dates are never reassigned, so missing days stay missing."""
    obs = distinct_station_days(observations_for_stations(observations, stations_flat,
                                                          start, end))
    loc = checked_broadcast(stations_flat.select(
        F.col("id").alias("station_id"), F.col("latitude").alias("station_latitude"),
        F.col("longitude").alias("station_longitude")))
    return obs.join(loc, "station_id", "left").select(
        "station_latitude", "station_longitude", *schemas.WEATHER_MEASURES,
        "station_id", "date")


def assign_sequential_dates(df: DataFrame, key: str, order: str, start: str,
                            out: str = "assigned_date") -> DataFrame:
    """Date each key's n-th row (by the date column ``order``) as ``start + (n - 1)``
    days.

    This is how undated downloads were dated; a missing day shifts every later row.
    The position is found in two bounded steps, so that the rows of one key never have
    to meet in a single task: rows are counted per key and month and the counts are
    summed over the key's earlier months (one row per month), then rows are numbered
    within their month.
    """
    with_month = df.withColumn("_month", F.trunc(F.col(order), "month"))
    counts = with_month.groupBy(key, "_month").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(
        Window.unboundedPreceding, -1)
    before = counts.select(key, "_month",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, "_month").orderBy(order)
    numbered = with_month.withColumn("_pos", F.row_number().over(within))
    position = F.col("_before") + F.col("_pos") - 1
    return (numbered.join(before, [key, "_month"])
            .withColumn(out, F.date_add(F.lit(start).cast("date"), position.cast("int")))
            .drop("_month", "_pos", "_before"))


def positional_dates(observations: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct station-days of a period with their positional date and the shift."""
    pairs = filter_period(observations, "date", start, end).select(
        "station_id", "date").distinct()
    dated = assign_sequential_dates(pairs, "station_id", "date", start)
    return dated.select("station_id", "date", "assigned_date",
                        F.datediff("date", "assigned_date").cast("int").alias("shift_days"))


def observation_gaps(observations: DataFrame) -> DataFrame:
    """Per station: observed period, distinct days, missing days and repeated rows.

    Two aggregations chained on the same key: the first collapses repeated rows per
    (station, day) with a map-side partial count, the second folds days per station.
    """
    per_day = observations.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("n"))
    per_station = per_day.groupBy("station_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"), F.sum("n").alias("n_rows"))
    span = F.datediff("last_date", "first_date") + 1
    return per_station.select(
        "station_id", "first_date", "last_date", "n_days",
        (span - F.col("n_days")).cast("long").alias("n_missing"),
        (F.col("n_rows") - F.col("n_days")).cast("long").alias("n_repeated"))
