"""Individual fires, put together from the days on which cells burned."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from firegrid import schemas
from firegrid.operators.broadcast import checked_broadcast
from firegrid.operators.components import connected_components, smallest_linked, written

# Functions of this module that run in Python workers are sent along with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What names a fire: the day it started and the smallest cell that burned then.
EVENT = ["start_date", "start_polygon_id"]
#: Blocks of 32 by 32 cells of the usual grid: large enough to hold most fires, small enough for one task.
BLOCKS_PER_DEGREE = 8


def neighbour_pairs(neighbours: DataFrame) -> DataFrame:
    """Distinct ``(polygon_id, other)`` of adjacent cells, each pair in both directions."""
    listed = neighbours.select(F.col("fid").alias("polygon_id"), F.explode(F.array(*schemas.NEIGHBOUR_SLOTS)).alias("other")) \
        .where("other != polygon_id")
    return listed.union(listed.select("other", "polygon_id")).distinct()


def cell_blocks(cells: DataFrame, per_degree: int = BLOCKS_PER_DEGREE) -> DataFrame:
    """``polygon_id`` and the ``block`` of the map that holds the cell's centroid."""
    row, column = (F.floor(F.col(c) * per_degree) for c in ("centroid_y", "centroid_x"))
    return cells.groupBy(F.col("fid").alias("polygon_id")).agg(F.min(row * 360 * per_degree + column).alias("block")).dropna()


def event_cell_days(daily: DataFrame, neighbours: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """All cell-days with the fire they belong to, named by the columns in ``EVENT``.

    Two cell-days belong together if their dates differ by a day at most and their cells are the
    same or listed as neighbours, in either direction, or if others link them. Those of a block of
    cells are put together by one task. Then only cells with neighbours in another block look for
    these, and only the parts of fires that touch there are left to be joined. ``blocks`` comes from
    ``cell_blocks``; without it, every cell is a block of its own.
    """
    pairs = neighbour_pairs(neighbours).where("polygon_id < other")
    if blocks is None:
        blocks = daily.select("polygon_id", F.col("polygon_id").alias("block")).limit(0)
    blocks = checked_broadcast(blocks)
    own, other = F.coalesce("block", "polygon_id"), F.coalesce("next", "other")  # unplaced cells are blocks of their own
    pairs = pairs.join(blocks, "polygon_id", "left").join(blocks.select(F.col("polygon_id").alias("other"), F.col("block").alias("next")), "other", "left")
    pairs = written(pairs.select("polygon_id", "other", own.alias("block"), (own != other).alias("across")), "neighbour_pairs")[0]
    days = daily.join(blocks, "polygon_id", "left").withColumns({"part": F.monotonically_increasing_id(), "block": own})
    types = StructType([*days.drop("block").schema, StructField("start", days.schema["acq_date"].dataType), StructField("cell", LongType())])
    parts = written(days.groupBy("block").cogroup(pairs.where("not across").groupBy("block")).applyInArrow(_parts_of_fires, types), "parts_of_fires")[0]

    across = pairs.where("across").select("polygon_id", "other")
    near = parts.select("polygon_id", "acq_date", F.col("part").alias("linked")).join(checked_broadcast(across), "polygon_id")
    wanted = near.select(F.col("other").alias("polygon_id"), "linked", F.explode(F.array(*[F.date_add("acq_date", n) for n in (-1, 0, 1)])).alias("acq_date"))
    there = parts.select("polygon_id", "acq_date", "part").join(
        checked_broadcast(across.select(F.col("other").alias("polygon_id")).distinct()), "polygon_id", "left_semi")
    links = wanted.distinct().join(there, ["polygon_id", "acq_date"]).select("linked", "part")
    start = F.struct(F.col("start").alias("date"), "cell")
    joined = parts.select("part", start.alias("start")).distinct().join(connected_components(links).withColumnRenamed("node", "part"), "part")
    fires = joined.join(joined.groupBy("component").agg(F.min("start").alias("event")), "component").select("part", "event")
    event = F.coalesce("event", start)
    return parts.join(fires, "part", "left").select(*daily.columns, event["date"].alias(EVENT[0]), event["cell"].alias(EVENT[1]))


def _parts_of_fires(days: pa.Table, pairs: pa.Table) -> pa.Table:
    """The cell-days of a block with the number, date and cell of the first one that they are linked with."""
    days = days.drop(["block"]).sort_by([("acq_date", "ascending"), ("polygon_id", "ascending")])
    cells, cell = np.unique(days["polygon_id"].to_numpy(), return_inverse=True)
    date = days["acq_date"].cast(pa.int32()).to_numpy().astype(np.int64)
    if not len(date):
        return days.append_column("start", days["acq_date"]).append_column("cell", days["polygon_id"])
    span = date[-1] - date[0] + 3  # so that the day after a cell's last isn't the next cell's first
    by_cell = np.lexsort((date, cell))
    key = (cell * span + date - date[0])[by_cell]
    same = np.flatnonzero(np.diff(key) <= 1)
    found = [(same, same + 1)]
    ends = [pairs[c].to_numpy() for c in ("polygon_id", "other")]
    burning = np.isin(ends[0], cells) & np.isin(ends[1], cells)
    a, b = (np.searchsorted(cells, end[burning]) for end in ends)
    first = np.searchsorted(key, a * span)
    n = np.searchsorted(key, (a + 1) * span - 1) - first
    own = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())  # all days of the first cell of each pair
    for step in (-1, 0, 1):
        wanted = key[own] + np.repeat((b - a) * span, n) + step
        at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
        hit = key[at] == wanted
        found.append((own[hit], at[hit]))
    first = smallest_linked(len(date), *(by_cell[np.concatenate(side)] for side in zip(*found)))
    linked = days.take(first)
    return days.set_column(days.schema.get_field_index("part"), "part", linked["part"]) \
        .append_column("start", linked["acq_date"]).append_column("cell", linked["polygon_id"])


def fire_events(cell_days: DataFrame) -> DataFrame:
    """One row per fire from the result of ``event_cell_days``: its end, extent and peak intensity."""
    per_cell = cell_days.groupBy(*EVENT, "polygon_id").agg(
        F.max("acq_date").alias("end_date"), F.count(F.lit(1)).alias("days"), F.sum("n_detections").alias("n"), F.max("frp").alias("frp"))
    return per_cell.groupBy(*EVENT).agg(
        F.max("end_date").alias("end_date"), F.count(F.lit(1)).alias("n_cells"), F.sum("days").alias("n_cell_days"),
        F.sum("n").alias("n_detections"), F.max("frp").alias("peak_frp"))


def fire_growth(cell_days: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per fire and day: cells burning, newly taken and taken so far, and how far it reached.

    ``reach`` is the largest planar distance from the starting cell's centroid to that of any cell
    burned so far. Cells are first counted by day, so only one row per day is put in order.
    """
    place = centroids.select(F.col("fid").alias("polygon_id"), F.col("centroid_x").alias("x"), F.col("centroid_y").alias("y"))
    start = place.select(F.col("polygon_id").alias(EVENT[1]), F.col("x").alias("from_x"), F.col("y").alias("from_y"))
    taken = cell_days.groupBy(*EVENT, "polygon_id").agg(F.min("acq_date").alias("acq_date")) \
        .join(place, "polygon_id", "left").join(start, EVENT[1], "left") \
        .groupBy(*EVENT, "acq_date").agg(
            F.count(F.lit(1)).alias("n_new_cells"), F.max(F.hypot(F.col("x") - F.col("from_x"), F.col("y") - F.col("from_y"))).alias("far"))
    burning = cell_days.groupBy(*EVENT, "acq_date").agg(F.count(F.lit(1)).alias("n_burning_cells"))
    so_far = Window.partitionBy(*EVENT).orderBy("acq_date")
    return burning.join(taken, [*EVENT, "acq_date"], "left").fillna(0, ["n_new_cells"]).select(
        *EVENT, "acq_date", "n_burning_cells", "n_new_cells", F.sum("n_new_cells").over(so_far).alias("n_cells_so_far"),
        F.coalesce(F.max("far").over(so_far), F.lit(0.0)).alias("reach"))


#: Share of the training rows that each part gets, up to the given end.
SPLIT_ENDS = {"train": 0.8, "validation": 0.9, "test": 1.0}
#: Fires with more than this share of all rows are dealt out first, by size; the rest in as many groups.
LARGE_SHARE = 0.001


def split_by_fire(rows_per_cell_day: DataFrame, cell_days: DataFrame) -> DataFrame:
    """Add ``split`` to ``polygon_id``, ``acq_date`` and ``n_rows`` so that no fire falls into two parts.

    Fires are lined up, large ones first and all others by a hash, and each takes as much of the
    line as it has rows. Where its middle lies decides its part, so shares are met up to half of a
    small fire, and small fires of every year get into each part. The line is summed up by group
    first, so no task gets all fires.
    """
    days, _ = written(rows_per_cell_day.join(cell_days.select("polygon_id", "acq_date", *EVENT), ["polygon_id", "acq_date"]), "rows_by_fire")
    fires = days.groupBy(*EVENT).agg(F.sum("n_rows").alias("size"))
    total = fires.agg(F.sum("size")).first()[0] or 0
    small = F.col("size") <= total * LARGE_SHARE
    order = F.xxhash64(*EVENT)
    lined = fires.withColumn("group", F.when(small, 1 + F.pmod(order, F.lit(int(1 / LARGE_SHARE)))).otherwise(0)) \
        .withColumn("order", F.when(small, order).otherwise(-F.col("size")))
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = lined.groupBy("group").agg(F.sum("size").alias("all")).select(
        "group", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("group").orderBy("order", *EVENT).rowsBetween(Window.unboundedPreceding, 0)
    middle = (F.col("before") + F.sum("size").over(within) - F.col("size") / 2) / total
    split = F.coalesce(*[F.when(middle < end, F.lit(name)) for name, end in SPLIT_ENDS.items()])
    parts = lined.join(F.broadcast(groups), "group").select(*EVENT, split.alias("split"))
    return days.join(parts, EVENT).select("polygon_id", "acq_date", "n_rows", "split")
