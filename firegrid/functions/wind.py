"""Wind terms between a burning cell and its neighbour.

Two conventions are offered:

- ``compat`` reproduces the original dataset's term. The bearing runs clockwise from
  north between the cells' first decimal vertices, the wind angle is
  ``3*pi/2 - radians(wdir)`` (anticlockwise from east), and the term is
  ``wspd * cos(bearing - angle)``. It is null for null or zero speed, null direction,
  a direction of exactly 270 degrees (the angle is then zero) or a missing vertex.
  Because the two angles use different conventions the sign is reversed for north-west
  and south-east neighbours.
- ``physical`` is the component of the wind blowing from the burning cell towards the
  neighbour: ``-wspd * cos(bearing - radians(wdir))`` with the bearing between cell
  centroids and ``wdir`` the direction the wind comes from. It is null only for null
  input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bearing(lon1, lat1, lon2, lat2) -> Column:
    """``atan2(radians(dlon), radians(dlat))``: radians clockwise from north, in
    (-pi, pi], with no latitude correction."""
    return F.atan2(F.radians(_c(lon2) - _c(lon1)), F.radians(_c(lat2) - _c(lat1)))


def wind_angle(wdir) -> Column:
    """Original wind angle ``3*pi/2 - radians(wdir)``, not normalised."""
    return F.lit(3 * math.pi / 2) - F.radians(_c(wdir))


def wind_component_compat(wspd, wdir, bearing_col) -> Column:
    wspd, wdir, b = _c(wspd), _c(wdir), _c(bearing_col)
    ok = (wspd.isNotNull() & (wspd != 0) & wdir.isNotNull() & (wdir != 270)
          & b.isNotNull())
    return F.when(ok, wspd * F.cos(b - wind_angle(wdir)))


def wind_component_physical(wspd, wdir, bearing_col) -> Column:
    wspd, wdir, b = _c(wspd), _c(wdir), _c(bearing_col)
    return -wspd * F.cos(b - F.radians(wdir))
