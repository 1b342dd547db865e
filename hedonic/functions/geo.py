"""Great-circle distance as a built-in column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in km used for every distance.
EARTH_RADIUS_KM = 6371.0088


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lng1, lat2, lng2, decimals: int | None = 4) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a`` is clamped to [0, 1] so rounding noise never produces NaN; a null
    coordinate gives null. With ``decimals`` the result is rounded half to even
    (``rint``), which matches NumPy rounding.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    # Clamp without greatest/least, which would turn a null into a bound.
    a = F.when(a < 0.0, F.lit(0.0)).when(a > 1.0, F.lit(1.0)).otherwise(a)
    d = F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))
    return round_half_even(d, decimals) if decimals is not None else d


def round_half_even(c, decimals: int) -> Column:
    """Round to ``decimals`` places, halves to even."""
    scale = 10.0 ** decimals
    return F.rint(_col(c) * scale) / scale


def haversine_km_py(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    """The same distance in plain Python (unrounded), for tests and bounds."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    a = min(max(a, 0.0), 1.0)
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(a), math.sqrt(1 - a))
