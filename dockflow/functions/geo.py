"""Great-circle distance on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radii in metres: the WGS 84 equatorial radius used for ride distances,
# and the mean radius used when counting neighbouring stations.
RIDE_EARTH_RADIUS_M = 6378137.0
NEIGHBOUR_EARTH_RADIUS_M = 6371010.0


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lng1, lat2, lng2, radius: float = RIDE_EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    ``a`` is clamped at 1 with ``when`` rather than ``least`` so that a NULL
    coordinate stays NULL instead of turning into half the Earth.
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lng2) - _col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))
