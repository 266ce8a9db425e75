"""Date expressions: acquisition dates, raster vintages and periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fires on or after this date are left out of the spread dataset.
SPREAD_CUTOFF = "2023-01-01"

# Raster vintage of a fire date: each vintage serves the dates from its start up to the
# next vintage's start; the first has no lower bound and the last ends at the cut-off.
VINTAGE_STARTS = [(2012, None), (2014, "2014-01-01"), (2016, "2016-01-01"),
                  (2018, "2018-01-01"), (2020, "2020-01-01")]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def acquisition_date(col, pattern: str = "yyyy-MM-dd") -> Column:
    """Text -> date with the given pattern (null when it does not parse); dates and
    timestamps are converted directly."""
    return F.try_to_date(_c(col).cast("string"), F.lit(pattern))


def following_day(col, days: int = 1) -> Column:
    return F.date_add(_c(col), days)


def vintage_of(date_col, cutoff: str = SPREAD_CUTOFF) -> Column:
    """Raster vintage year serving a fire date; null on or after the cut-off."""
    d = _c(date_col)
    expr = F.when(d.isNull() | (d >= F.lit(cutoff).cast("date")), F.lit(None).cast("int"))
    for year, start in reversed(VINTAGE_STARTS):
        if start is None:
            expr = expr.otherwise(F.lit(year))
        else:
            expr = expr.when(d >= F.lit(start).cast("date"), F.lit(year))
    return expr.cast(T.IntegerType())


def in_period(date_col, start: str | dt.date, end: str | dt.date) -> Column:
    """Inclusive date range test."""
    return _c(date_col).between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
