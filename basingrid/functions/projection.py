"""Projected coordinates to longitude/latitude degrees and back, as column expressions.

Supported codes: EPSG:4326 (degrees, unchanged), EPSG:3857 (spherical web
mercator) and EPSG:326zz (WGS84 UTM, northern zones). The UTM inverse uses
Krueger's series to sixth order in the third flattening n (Karney, "Transverse
Mercator with an accuracy of a few nanometers", J. Geodesy 85, 2011), which is
accurate to well below a millimetre inside a zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.cells import as_col

WEB_MERCATOR_RADIUS = 6378137.0
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_SOUTH_FALSE_NORTHING = 10000000.0

_N = WGS84_F / (2.0 - WGS84_F)
_N2, _N3, _N4, _N5, _N6 = (_N ** k for k in range(2, 7))
# Rectifying radius A = a / (1 + n) * (1 + n^2/4 + n^4/64 + n^6/256).
_A = WGS84_A / (1.0 + _N) * (1.0 + _N2 / 4.0 + _N4 / 64.0 + _N6 / 256.0)

# Karney (2011) eq. 36: beta_j, for the inverse of the conformal mapping.
_BETA = (
    _N / 2 - 2 * _N2 / 3 + 37 * _N3 / 96 - _N4 / 360 - 81 * _N5 / 512 + 96199 * _N6 / 604800,
    _N2 / 48 + _N3 / 15 - 437 * _N4 / 1440 + 46 * _N5 / 105 - 1118711 * _N6 / 3870720,
    17 * _N3 / 480 - 37 * _N4 / 840 - 209 * _N5 / 4480 + 5569 * _N6 / 90720,
    4397 * _N4 / 161280 - 11 * _N5 / 504 - 830251 * _N6 / 7257600,
    4583 * _N5 / 161280 - 108847 * _N6 / 3991680,
    20648693 * _N6 / 638668800,
)
# Conformal latitude chi to geodetic latitude phi: phi = chi + sum delta_j sin(2 j chi).
_DELTA = (
    2 * _N - 2 * _N2 / 3 - 2 * _N3 + 116 * _N4 / 45 + 26 * _N5 / 45 - 2854 * _N6 / 675,
    7 * _N2 / 3 - 8 * _N3 / 5 - 227 * _N4 / 45 + 2704 * _N5 / 315 + 2323 * _N6 / 945,
    56 * _N3 / 15 - 136 * _N4 / 35 - 1262 * _N5 / 105 + 73814 * _N6 / 2835,
    4279 * _N4 / 630 - 332 * _N5 / 35 - 399572 * _N6 / 14175,
    4174 * _N5 / 315 - 144838 * _N6 / 6237,
    601676 * _N6 / 22275,
)
# Karney (2011) eq. 35: alpha_j, for the forward mapping.
_ALPHA = (
    _N / 2 - 2 * _N2 / 3 + 5 * _N3 / 16 + 41 * _N4 / 180 - 127 * _N5 / 288 + 7891 * _N6 / 37800,
    13 * _N2 / 48 - 3 * _N3 / 5 + 557 * _N4 / 1440 + 281 * _N5 / 630 - 1983433 * _N6 / 1935360,
    61 * _N3 / 240 - 103 * _N4 / 140 + 15061 * _N5 / 26880 + 167603 * _N6 / 181440,
    49561 * _N4 / 161280 - 179 * _N5 / 168 + 6601661 * _N6 / 7257600,
    34729 * _N5 / 80640 - 3418889 * _N6 / 1995840,
    212378941 * _N6 / 319334400,
)
_E = math.sqrt(WGS84_F * (2.0 - WGS84_F))


def is_utm_north(epsg: str | Column) -> Column:
    code = as_col(epsg)
    return (code >= 32601) & (code <= 32660)


def is_supported(epsg: str | Column) -> Column:
    code = as_col(epsg)
    return (code == 4326) | (code == 3857) | is_utm_north(code)


def web_mercator_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    lon = F.degrees(x / WEB_MERCATOR_RADIUS)
    lat = F.degrees(2.0 * F.atan(F.exp(y / WEB_MERCATOR_RADIUS)) - math.pi / 2.0)
    return lon, lat


def utm_north_to_lonlat(x: Column, y: Column, zone: Column) -> tuple[Column, Column]:
    """Inverse transverse mercator for WGS84 UTM zone ``zone`` (north)."""
    xi = y / (UTM_K0 * _A)
    eta = (x - UTM_FALSE_EASTING) / (UTM_K0 * _A)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + d * F.sin(2 * j * chi)
    lon0 = zone.cast("double") * 6.0 - 183.0
    lon = lon0 + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    return lon, F.degrees(phi)


def _sphere_from_lonlat(lon: Column, lat: Column, zone: Column) -> tuple[Column, Column]:
    """Transverse mercator coordinates of a point on the conformal sphere."""
    phi = F.radians(lat)
    dlam = F.radians(lon - (zone.cast("double") * 6.0 - 183.0))
    tau = F.tan(phi)
    sigma = F.sinh(_E * F.atanh(_E * tau / F.sqrt(1.0 + tau * tau)))
    tau_p = tau * F.sqrt(1.0 + sigma * sigma) - sigma * F.sqrt(1.0 + tau * tau)
    xi_p = F.atan2(tau_p, F.cos(dlam))
    eta_p = F.asinh(F.sin(dlam) / F.sqrt(tau_p * tau_p + F.cos(dlam) * F.cos(dlam)))
    return xi_p, eta_p


def lonlat_to_utm_north(lon: Column, lat: Column, zone: Column) -> tuple[Column, Column]:
    """Forward WGS84 UTM (north), for points within 80 degrees of the zone's central meridian."""
    return _utm_from_sphere(*_sphere_from_lonlat(lon, lat, zone))


def _utm_from_sphere(xi_p: Column, eta_p: Column) -> tuple[Column, Column]:
    """Easting and northing from transverse mercator coordinates on the conformal sphere."""
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + a * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + a * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    return UTM_FALSE_EASTING + UTM_K0 * _A * eta, UTM_K0 * _A * xi


def from_lonlat(lon: Column, lat: Column, epsg: str | Column) -> tuple[Column, Column]:
    """(x, y) in ``epsg`` for a point in degrees; UTM may be north or south (EPSG:327zz).

    NULL for other codes and for points that the projection cannot place: the poles in web mercator, and
    points over 80 degrees from the central meridian in UTM.
    """
    return _from_lonlat(lon, lat, as_col(epsg), *lonlat_to_utm_north(lon, lat, as_col(epsg) % 100))


def project_from_lonlat(df: DataFrame, lon: str = "lon", lat: str = "lat", epsg: str = "epsg") -> DataFrame:
    """Add ``x`` and ``y`` as :func:`from_lonlat` gives them, in stages, so that the plan holds each series once."""
    xi, eta = _sphere_from_lonlat(F.col(lon), F.col(lat), F.col(epsg) % 100)
    x, y = _from_lonlat(F.col(lon), F.col(lat), F.col(epsg), *_utm_from_sphere(F.col("_xi"), F.col("_eta")))
    return df.withColumns({"_xi": xi, "_eta": eta}).withColumns({"x": x, "y": y}).drop("_xi", "_eta")


def _from_lonlat(lon: Column, lat: Column, code: Column, east: Column, north: Column) -> tuple[Column, Column]:
    south = (code >= 32701) & (code <= 32760)
    placed = (is_utm_north(code) | south) & (F.cos(F.radians(lon - (code % 100 * 6.0 - 183.0))) > math.cos(math.radians(80)))
    mercator = (code == 3857) & (F.abs(lat) < 90)
    x = F.when(code == 4326, lon).when(mercator, WEB_MERCATOR_RADIUS * F.radians(lon)).when(placed, east)
    y = (F.when(code == 4326, lat)
          .when(mercator, WEB_MERCATOR_RADIUS * F.asinh(F.tan(F.radians(lat))))
          .when(placed, north + F.when(south, UTM_SOUTH_FALSE_NORTHING).otherwise(0.0)))
    return x, y


def has_forward(epsg: str | Column) -> Column:
    """Whether :func:`from_lonlat` knows ``epsg``."""
    code = as_col(epsg)
    return F.coalesce(is_supported(code) | ((code >= 32701) & (code <= 32760)), F.lit(False))


def to_lonlat(x: str | Column, y: str | Column, epsg: str | Column) -> tuple[Column, Column]:
    """(lon, lat) in degrees for a vertex in ``epsg``; NULL for other codes."""
    xc, yc, code = as_col(x).cast("double"), as_col(y).cast("double"), as_col(epsg)
    wm_lon, wm_lat = web_mercator_to_lonlat(xc, yc)
    utm_lon, utm_lat = utm_north_to_lonlat(xc, yc, code - 32600)
    lon = (F.when(code == 4326, xc).when(code == 3857, wm_lon)
             .when(is_utm_north(code), utm_lon))
    lat = (F.when(code == 4326, yc).when(code == 3857, wm_lat)
             .when(is_utm_north(code), utm_lat))
    return lon, lat


def project_to_lonlat(df: DataFrame, x: str = "x", y: str = "y", epsg: str = "epsg") -> DataFrame:
    """Add ``lon`` and ``lat`` (degrees) for vertices in column ``epsg``.

    The transverse mercator inverse is computed in stages (auxiliary
    coordinates, conformal coordinates, latitude), each its own projection, so
    the plan never repeats the series inside later expressions.
    """
    code = F.col(epsg)
    utm = is_utm_north(code)
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    staged = df.withColumns({
        "_xi": F.when(utm, yc / (UTM_K0 * _A)),
        "_eta": F.when(utm, (xc - UTM_FALSE_EASTING) / (UTM_K0 * _A)),
    })
    xi, eta = F.col("_xi"), F.col("_eta")
    xi_p, eta_p = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    staged = staged.withColumns({"_xi_p": xi_p, "_eta_p": eta_p})
    staged = staged.withColumn("_chi", F.asin(F.sin(F.col("_xi_p")) / F.cosh(F.col("_eta_p"))))
    chi = F.col("_chi")
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + d * F.sin(2 * j * chi)
    lon0 = (code - 32600).cast("double") * 6.0 - 183.0
    utm_lon = lon0 + F.degrees(F.atan2(F.sinh(F.col("_eta_p")), F.cos(F.col("_xi_p"))))
    wm_lon, wm_lat = web_mercator_to_lonlat(xc, yc)
    lon = F.when(code == 4326, xc).when(code == 3857, wm_lon).when(utm, utm_lon)
    lat = F.when(code == 4326, yc).when(code == 3857, wm_lat).when(utm, F.degrees(phi))
    return staged.withColumns({"lon": lon, "lat": lat}).drop("_xi", "_eta", "_xi_p", "_eta_p", "_chi")
