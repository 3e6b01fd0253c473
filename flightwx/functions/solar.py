"""Solar altitude as a column expression.

Uses the Astronomical Almanac's low-precision solar position (Michalsky 1988,
Solar Energy 40(3)), good to about 0.01 degree, which places civil-twilight
crossings within a minute. Everything is plain trigonometry on columns, so it
stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Civil twilight: the sun at least this many degrees above the horizon counts as light.
TWILIGHT_ALTITUDE = -6.0

# Days from the J2000.0 epoch (2000-01-01 12:00 UTC) to 2018-01-01 00:00 UTC.
J2000_TO_2018 = 6574.5


def days_since_j2000(ts: Column) -> Column:
    """Fractional days from J2000.0 to a UTC timestamp_ntz, independent of the session time zone."""
    seconds = F.timestamp_diff("SECOND", F.lit("2000-01-01 12:00:00").cast("timestamp_ntz"), ts)
    return seconds / F.lit(86400.0)


def altitude_deg(n: Column, lat: Column, lon: Column) -> Column:
    """Solar altitude in degrees for ``n`` days since J2000.0 at ``lat``, ``lon`` degrees."""
    g = F.radians(F.lit(357.528) + F.lit(0.9856003) * n)
    lam = (
        F.radians(F.lit(280.460) + F.lit(0.9856474) * n)
        + F.radians(F.lit(1.915)) * F.sin(g)
        + F.radians(F.lit(0.020)) * F.sin(g * 2)
    )
    eps = F.radians(F.lit(23.439) - F.lit(0.0000004) * n)
    alpha = F.atan2(F.cos(eps) * F.sin(lam), F.cos(lam))
    delta = F.asin(F.sin(eps) * F.sin(lam))
    sidereal = F.radians(F.pmod(F.lit(280.46061837) + F.lit(360.98564736629) * n + lon, F.lit(360.0)))
    hour_angle = sidereal - alpha
    phi = F.radians(lat)
    return F.degrees(F.asin(F.sin(phi) * F.sin(delta) + F.cos(phi) * F.cos(delta) * F.cos(hour_angle)))


def is_light(n: Column, lat: Column, lon: Column) -> Column:
    return altitude_deg(n, lat, lon) >= F.lit(TWILIGHT_ALTITUDE)
