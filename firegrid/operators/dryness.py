"""How dry it was before a fire, from the rain recorded at the nearest station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rainfall is summed over this many days before the fire.
PERIOD = 30


def dryness_before(cell_days: DataFrame, weather: DataFrame, days: int = PERIOD) -> DataFrame:
    """Add days since the last rain and the rain of the ``days`` before to dated stations.

    ``cell_days`` has ``polygon_id``, ``acq_date`` and ``station_id``; ``weather`` has one row per
    ``station_id`` and ``date`` with ``prcp``. Only days before ``acq_date`` count. Days without a
    row or a value are unknown: they neither end nor make a dry spell. Each cell-day keeps its
    row; without a station or any rain on record, its values are null and ``n_observed`` 0.

    Time is cut into blocks of ``days`` days. A date looks up its own block and the one before,
    which hold all days of the period. Older rain is known by the last rainy day of each block, so
    no station's history meets in one task.
    """
    block = lambda date: F.floor(F.unix_date(date) / days).cast("int")
    asked = cell_days.where("station_id is not null").select("station_id", "acq_date").distinct().withColumn("block", block("acq_date"))
    rain = weather.where("prcp is not null").select("station_id", "date", "prcp", block("date").alias("own"))
    near = rain.select("station_id", "date", "prcp", F.explode(F.array("own", F.col("own") + 1)).alias("block"))
    counted = F.col("date") >= F.date_sub("acq_date", days)
    recent = asked.join(near, ["station_id", "block"]).where("date < acq_date").groupBy("station_id", "acq_date").agg(
        F.max(F.when(F.col("prcp") > 0, F.col("date"))).alias("recent_rain"),
        F.sum(F.when(counted, F.col("prcp"))).alias("prcp_30d"), F.count(F.when(counted, 1)).alias("n_observed"))
    older = Window.partitionBy("station_id").orderBy("block").rangeBetween(Window.unboundedPreceding, -2)
    wet = rain.where("prcp > 0").groupBy("station_id", F.col("own").alias("block")).agg(F.max("date").alias("wet"))
    earlier = wet.union(asked.select("station_id", "block", F.lit(None)).distinct()).groupBy("station_id", "block").agg(
        F.max("wet").alias("wet")).select("station_id", "block", F.max("wet").over(older).alias("earlier_rain"))
    found = asked.join(recent, ["station_id", "acq_date"], "left").join(earlier, ["station_id", "block"], "left")
    last = F.coalesce("recent_rain", "earlier_rain")
    return cell_days.join(found, ["station_id", "acq_date"], "left").select(
        "polygon_id", "acq_date", "station_id", F.datediff("acq_date", last).alias("days_since_rain"),
        "prcp_30d", F.coalesce("n_observed", F.lit(0)).alias("n_observed"))
