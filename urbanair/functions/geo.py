"""Geodesy as column arithmetic: decimal commas, UTM to degrees, haversine."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanair.functions.text import to_type

# Mean Earth radius used for all great-circle distances, in km.
EARTH_RADIUS_KM = 6371.009

# WGS84 ellipsoid and the UTM projection parameters.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_ZONE = 30  # zone 30N: central meridian 3 degrees west


def decimal_comma(text: Column) -> Column:
    """``' 440123,45 '`` -> 440123.45; null when empty or not a number."""
    return to_type(F.translate(F.trim(text), ",", "."), "double")


def _inverse_series():
    """Coefficients of the Krüger n-series for the inverse transverse Mercator."""
    n = WGS84_F / (2 - WGS84_F)
    big_a = WGS84_A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    beta = (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96,
            n ** 2 / 48 + n ** 3 / 15,
            17 * n ** 3 / 480)
    delta = (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3,
             7 * n ** 2 / 3 - 8 * n ** 3 / 5,
             56 * n ** 3 / 15)
    return big_a, beta, delta


def with_wgs84(df: DataFrame, easting: str, northing: str, lat: str = "lat", lon: str = "lon",
               zone: int = UTM_ZONE, north: bool = True) -> DataFrame:
    """Add WGS84 ``lat``/``lon`` degrees of UTM metres; null in, null out.

    The inverse transverse Mercator Krüger series, evaluated in stages so each
    projection stays small enough for whole-stage code generation.
    """
    big_a, beta, delta = _inverse_series()
    k = UTM_K0 * big_a
    false_northing = 0.0 if north else 10000000.0
    lon0 = math.radians(zone * 6 - 183)
    xi_p = "_utm_xi" + "".join(f" - {b!r} * sin({2 * j} * _utm_xi) * cosh({2 * j} * _utm_eta)"
                               for j, b in enumerate(beta, start=1))
    eta_p = "_utm_eta" + "".join(f" - {b!r} * cos({2 * j} * _utm_xi) * sinh({2 * j} * _utm_eta)"
                                 for j, b in enumerate(beta, start=1))
    phi = "_utm_chi" + "".join(f" + {d!r} * sin({2 * j} * _utm_chi)" for j, d in enumerate(delta, start=1))
    return (df
            .withColumns({"_utm_xi": F.expr(f"(`{northing}` - {false_northing!r}) / {k!r}"),
                          "_utm_eta": F.expr(f"(`{easting}` - {UTM_FALSE_EASTING!r}) / {k!r}")})
            .withColumns({"_utm_xip": F.expr(xi_p), "_utm_etap": F.expr(eta_p)})
            .withColumn("_utm_chi", F.expr("asin(sin(_utm_xip) / cosh(_utm_etap))"))
            .withColumns({lat: F.expr(f"degrees({phi})"),
                          lon: F.expr(f"degrees({lon0!r} + atan2(sinh(_utm_etap), cos(_utm_xip)))")})
            .drop("_utm_xi", "_utm_eta", "_utm_xip", "_utm_etap", "_utm_chi"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere; (0, 0) to (1, 0) is 111.19508 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_km * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def unit_xyz(lat: Column, lon: Column, radius_km: float = EARTH_RADIUS_KM) -> list[Column]:
    """Earth-centred Cartesian position in km; chord length grows with arc length."""
    p, l = F.radians(lat), F.radians(lon)
    return [radius_km * F.cos(p) * F.cos(l), radius_km * F.cos(p) * F.sin(l),
            radius_km * F.sin(p)]
