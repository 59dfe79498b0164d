"""Geographic and numeric formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.config import EARTH_RADIUS_KM


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    la1, lo1, la2, lo2 = (F.radians(x) if not isinstance(x, (int, float)) else F.radians(F.lit(float(x)))
                          for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def round_half_even(c: Column, decimals: int) -> Column:
    """Round a double half-to-even at ``decimals`` places, as float arithmetic does."""
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def short_decimal_text(c: Column) -> Column:
    """Shortest text of a double with at least one decimal: 47.5, -122.0."""
    return c.cast("string")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the divisor is null or zero."""
    return F.when(denominator != 0, F.try_divide(numerator, denominator))


def clip_below_zero(c: Column) -> Column:
    """Negative values become 0; null stays null (``greatest`` would not keep it)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
