"""What changed between two releases of the fire-spread pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["polygon_id", "acq_date", "Neighbour"]
#: Relative differences up to this come from adding numbers in another order.
ROUNDING = 1e-9


def differs(a: Column, b: Column) -> Column:
    """Whether two numbers differ by more than rounding; null only equals null."""
    return F.coalesce(F.abs(a - b) > ROUNDING * F.greatest(F.abs(a), F.abs(b)), a.isNull() != b.isNull())


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs that were ``added``, ``removed`` or ``changed``, with both releases' intensities.

    Repeated pairs count once. One shuffle by pair brings both releases together.
    """
    def release(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.groupBy(*PAIR).agg(F.min("frp").alias(f"{name}_frp"), F.min("Neighbour_frp").alias(f"{name}_neighbour_frp"),
                                        F.lit(True).alias(f"in_{name}"))

    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").when(
        differs(F.col("old_frp"), F.col("new_frp")) | differs(F.col("old_neighbour_frp"), F.col("new_neighbour_frp")), "changed")
    return release(old, "old").join(release(new, "new"), PAIR, "full").withColumn("change", change).where("change is not null") \
        .select(*PAIR, "change", "old_frp", "new_frp", "old_neighbour_frp", "new_neighbour_frp")
