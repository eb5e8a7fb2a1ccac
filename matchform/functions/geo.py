"""Distances on the WGS-84 ellipsoid.

Vincenty's inverse method (1975), vectorised with numpy inside an Arrow-batched
pandas UDF. It does not converge for points that lie almost opposite each other;
those pairs are solved by bisection on the starting azimuth instead. It is
applied to the city-pair table, which the coordinate table bounds, never to
fact rows; fact rows look distances up by a join.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's code with the task, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS-84 semi-major axis (m) and flattening; statute mile in metres.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
METERS_PER_MILE = 1609.344


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(32)


def _meters_by_azimuth(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Metres between two points in degrees that are almost opposite each other.

    With the first point the one farther from the equator, and south of it, the difference in
    longitude grows with the azimuth at which the geodesic leaves. The azimuth is halved in until it
    cannot get closer; both integrals along the geodesic use Gauss-Legendre quadrature (Karney 2013).
    """
    if abs(lat1) < abs(lat2):
        lat1, lat2 = lat2, lat1
    if lat1 > 0:
        lat1, lat2 = -lat1, -lat2
    apart = abs((np.radians(lon2 - lon1) + np.pi) % (2 * np.pi) - np.pi)
    if lat1 == 0 and apart <= (1 - WGS84_F) * np.pi:
        return WGS84_A * apart  # along the equator
    b1, b2 = (np.arctan((1 - WGS84_F) * np.tan(np.radians(min(x, -1e-9) if x is lat1 else x))) for x in (lat1, lat2))
    second = (WGS84_A**2 - WGS84_B**2) / WGS84_B**2

    def travel(azimuth: float) -> tuple[float, float]:
        sin0 = np.sin(azimuth) * np.cos(b1)
        along1 = np.cos(azimuth) * np.cos(b1)
        along2 = np.sqrt(max(0.0, along1**2 + np.cos(b2) ** 2 - np.cos(b1) ** 2))
        s1, s2 = np.arctan2(np.sin(b1), along1), np.arctan2(np.sin(b2), along2)
        w1, w2 = np.arctan2(sin0 * np.sin(s1), np.cos(s1)), np.arctan2(sin0 * np.sin(s2), np.cos(s2))
        half = (s2 - s1) / 2
        root = np.sqrt(1 + second * (1 - sin0**2) * np.sin((s1 + s2) / 2 + half * _NODES) ** 2)
        lag = half * (_WEIGHTS * (2 - WGS84_F) / (1 + (1 - WGS84_F) * root)).sum()
        return w2 - w1 - WGS84_F * sin0 * lag, WGS84_B * half * (_WEIGHTS * root).sum()

    low, high = 0.0, np.pi
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if travel(middle)[0] < apart else (low, middle)
    return travel(low)[1]


def vincenty_miles(lat1, lon1, lat2, lon2, tol: float = 1e-12, rounds: int = 50) -> np.ndarray:
    """Ellipsoidal distance in statute miles for arrays of points in degrees (NaN stays NaN)."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype="float64") for x in (lat1, lon1, lat2, lon2))
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(rounds):
            sin_lam, cos_lam = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sin_lam) ** 2 + (cu1 * su2 - su1 * cu2 * cos_lam) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cos_lam
            sig = np.arctan2(ss, cs)
            sa = np.where(ss != 0, cu1 * cu2 * sin_lam / np.where(ss != 0, ss, 1.0), 0.0)
            c2a = 1 - sa**2
            c2sm = np.where(c2a != 0, cs - 2 * su1 * su2 / np.where(c2a != 0, c2a, 1.0), 0.0)
            c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            prev = lam
            lam = big_l + (1 - c) * f * sa * (sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm**2)))
            open_ = np.abs(lam - prev) > tol
            if not open_.any():
                break
        usq = c2a * (a**2 - b**2) / b**2
        big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        dsig = big_b * ss * (
            c2sm + big_b / 4 * (cs * (-1 + 2 * c2sm**2) - big_b / 6 * c2sm * (-3 + 4 * ss**2) * (-3 + 4 * c2sm**2))
        )
        meters = np.atleast_1d(b * big_a * (sig - dsig))
    points = np.broadcast_arrays(*(np.atleast_1d(x) for x in (lat1, lon1, lat2, lon2)))
    for i in np.flatnonzero(open_ | (np.abs(lam) > np.pi)):
        meters[i] = _meters_by_azimuth(*(float(p[i]) for p in points))
    same = (lat1 == lat2) & (lon1 == lon2)
    return np.where(same, 0.0, meters / METERS_PER_MILE)


@pandas_udf(T.DoubleType())
def _geodesic_miles_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    # trips between the same two places repeat; each is solved once
    trips, first = np.unique(np.array([lat1, lon1, lat2, lon2], float).T, axis=0, return_inverse=True)
    return pd.Series(vincenty_miles(*trips.T)[first.ravel()] if len(trips) else [], dtype=float)


def geodesic_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Ellipsoidal miles between two points given in degrees; NULL when a coordinate is NULL."""
    return _geodesic_miles_udf(lat1, lon1, lat2, lon2)


def add_geodesic_miles(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str) -> DataFrame:
    """Add column ``out`` with the ellipsoidal miles between (lat1, lon1) and (lat2, lon2)."""
    return df.withColumn(out, geodesic_miles(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2)))
