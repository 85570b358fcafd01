"""WGS 84 degrees to and from UTM metres, as native column arithmetic.

Transverse Mercator by Krüger's series in the third flattening n (Karney, 2011), to order
n^4, which is accurate to well under a millimetre inside a zone. All points use the zone
given, whatever their longitude, so distances stay planar and comparable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 ellipsoid and the UTM scale, false easting and false northing.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0

_F = 1.0 / WGS84_INV_F
_N = _F / (2.0 - _F)
_E = math.sqrt(_F * (2.0 - _F))
# Rectifying radius times the scale factor.
_KA = UTM_K0 * WGS84_A / (1.0 + _N) * (1.0 + _N ** 2 / 4.0 + _N ** 4 / 64.0)

# Forward series coefficients alpha_1..alpha_4.
_ALPHA = [
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140,
    49561 * _N ** 4 / 161280,
]
# Inverse series coefficients beta_1..beta_4.
_BETA = [
    _N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96 - _N ** 4 / 360,
    _N ** 2 / 48 + _N ** 3 / 15 - 437 * _N ** 4 / 1440,
    17 * _N ** 3 / 480 - 37 * _N ** 4 / 840,
    4397 * _N ** 4 / 161280,
]
# Conformal to geodetic latitude coefficients delta_1..delta_4.
_DELTA = [
    2 * _N - 2 * _N ** 2 / 3 - 2 * _N ** 3 + 116 * _N ** 4 / 45,
    7 * _N ** 2 / 3 - 8 * _N ** 3 / 5 - 227 * _N ** 4 / 45,
    56 * _N ** 3 / 15 - 136 * _N ** 4 / 35,
    4279 * _N ** 4 / 630,
]


def central_meridian(zone: int) -> float:
    return zone * 6.0 - 183.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utm_x(lat, lon, zone: int = 44) -> Column:
    return _forward(lat, lon, zone)[0]


def utm_y(lat, lon, zone: int = 44) -> Column:
    return _forward(lat, lon, zone)[1]


def _forward(lat, lon, zone: int):
    phi = F.radians(_c(lat))
    dlam = F.radians(_c(lon)) - F.lit(math.radians(central_meridian(zone)))
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(_E) * F.atanh(F.lit(_E) * sin_phi))
    xi = F.atan2(t, F.cos(dlam))
    eta = F.atanh(F.sin(dlam) / F.sqrt(F.lit(1.0) + t * t))
    x_sum = eta
    y_sum = xi
    for j, a in enumerate(_ALPHA, start=1):
        x_sum = x_sum + F.lit(a) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        y_sum = y_sum + F.lit(a) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
    x = F.lit(UTM_FALSE_EASTING) + F.lit(_KA) * x_sum
    y = F.lit(UTM_FALSE_NORTHING) + F.lit(_KA) * y_sum
    return x, y


def to_utm(df, lat: str = "latitude", lon: str = "longitude", zone: int = 44,
           x: str = "x", y: str = "y"):
    """Add planar UTM metres ``x``, ``y`` for WGS 84 degrees; nulls stay null."""
    fx, fy = _forward(lat, lon, zone)
    return df.withColumns({x: fx, y: fy})


def from_utm_columns(x, y, zone: int = 44):
    """Latitude and longitude in degrees for UTM metres of the given zone (northern hemisphere)."""
    xi = (_c(y) - F.lit(UTM_FALSE_NORTHING)) / F.lit(_KA)
    eta = (_c(x) - F.lit(UTM_FALSE_EASTING)) / F.lit(_KA)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * chi)
    lam = F.lit(math.radians(central_meridian(zone))) + F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.degrees(phi), F.degrees(lam)


def from_utm(df, x: str = "x", y: str = "y", zone: int = 44,
             lat: str = "lat_back", lon: str = "lon_back"):
    """Add WGS 84 degrees for UTM metres."""
    flat, flon = from_utm_columns(x, y, zone)
    return df.withColumns({lat: flat, lon: flon})


def planar_distance(x1, y1, x2, y2) -> Column:
    return F.hypot(_c(x1) - _c(x2), _c(y1) - _c(y2))


def wkt_point(lon, lat) -> Column:
    """Well-known text ``POINT (lon lat)`` with full double precision."""
    return F.when(_c(lon).isNotNull() & _c(lat).isNotNull(),
                  F.concat(F.lit("POINT ("), _c(lon).cast("string"), F.lit(" "), _c(lat).cast("string"), F.lit(")")))
