"""Which detections another instrument confirms close by at about the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: About one kilometre in degrees, and six hours in minutes.
DISTANCE, MINUTES = 1 / 111, 360
#: Tiles and slots are twice as wide as the limits, so what is in reach of a detection lies in two of them each way.
TILE, SLOT = 2 * DISTANCE, 2 * MINUTES
#: Looked up a little further than the distance, so that rounding never leaves out a match.
REACH = DISTANCE + 1e-9
#: Column, width and reach of each direction in which places are cut up.
TILES = {"tx": ("longitude", TILE, REACH), "ty": ("latitude", TILE, REACH), "slot": ("_minute", SLOT, MINUTES)}


def minute_of(date: str, time: str) -> Column:
    """Minutes since 1970 for a date and a time such as ``942`` for 09:42; null for any other text."""
    digits = F.when(F.col(time).rlike("\\A[0-9]{1,4}\\z"), F.col(time).cast("int"))
    hour, minute = F.floor(digits / 100), digits % 100
    return F.when((hour < 24) & (minute < 60), F.unix_date(date).cast("long") * 1440 + hour * 60 + minute)


def in_reach(places: DataFrame) -> DataFrame:
    """Places with every tile and slot in which a match can lie, but for those of the instrument ranked first."""
    near = places.where("rank > 1")
    for name, (value, width, reach) in TILES.items():
        near = near.withColumn(name, F.explode(F.sequence(F.floor((F.col(value) - reach) / width), F.floor((F.col(value) + reach) / width))))
    return near


def instrument_agreement(detections: DataFrame) -> DataFrame:
    """Every detection with ``n_agreeing``, the distinct detections of other instruments close to it,
    and ``minutes_apart``, the time to the nearest of them in time.

    Distinct detections of one instrument at the same place and minute are counted before they are
    joined, so a steady heat source costs one row for each overpass. Of two instruments, the one with
    fewer detections looks for the other's in all tiles and slots in reach, and each match counts for
    both. So the instrument with the most detections, often nearly all, is never copied. Rows without
    a place, an instrument or a valid time agree with none.
    """
    columns, key = detections.columns, ["longitude", "latitude", "_minute", "instrument"]
    timed = detections.withColumn("_minute", minute_of("acq_date", "acq_time"))
    by_rows = Window.orderBy(F.desc("rows"), "instrument")  # one row per instrument
    instruments = detections.groupBy("instrument").agg(F.count(F.lit(1)).alias("rows")).select(
        "instrument", F.row_number().over(by_rows).alias("rank"), F.lead("rows").over(by_rows).isNotNull().alias("has_rarer"))

    def places(kept: str) -> DataFrame:
        """Places of some instruments with their number of distinct detections ``n``; whole rows of no others are shuffled."""
        ranks = F.broadcast(instruments.where(kept).select("instrument", "rank"))
        rows = timed.dropna(subset=key).join(ranks, "instrument", "left_semi").repartition(*key).distinct()
        return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).join(ranks, "instrument")

    near, others = in_reach(places("rank > 1")), places("has_rarer")
    others = others.select(*[F.col(c).alias(f"other_{c}") for c in others.columns])
    for name, (value, width, _) in TILES.items():
        others = others.withColumn(name, F.floor(F.col(f"other_{value}") / width))
    apart = F.abs(F.col("_minute") - F.col("other__minute"))
    dx, dy = F.col("longitude") - F.col("other_longitude"), F.col("latitude") - F.col("other_latitude")
    # Spark's size estimate leaves out that rows in reach are copied for each tile, so it would broadcast too many.
    matches = near.join(others.hint("merge"), list(TILES)).where((F.col("other_rank") < F.col("rank")) & (apart <= MINUTES) & (F.sqrt(dx * dx + dy * dy) <= DISTANCE))
    sides = [F.struct(*[F.col(own + c).alias(c) for c in key], F.col(other + "n").alias("n"), apart.alias("apart"))
             for own, other in (("", "other_"), ("other_", ""))]
    found = matches.select(F.inline(F.array(*sides))).groupBy(*key).agg(
        F.sum("n").alias("n_agreeing"), F.min("apart").cast("int").alias("minutes_apart"))
    return timed.join(found, key, "left").select(*columns, F.coalesce("n_agreeing", F.lit(0)).alias("n_agreeing"), "minutes_apart")
