"""Geodesy on the WGS84 ellipsoid as Spark column expressions.

Distances, initial bearings and destination points use Vincenty's formulae
(T. Vincenty, "Direct and inverse solutions of geodesics on the ellipsoid
with application of nested equations", Survey Review 23(176), 1975). Points nearly
opposite each other, for which these do not settle, are joined by a search for the
azimuth (after C. Karney, "Algorithms for geodesics", Journal of Geodesy 87, 2013).
Great-circle path vertices use spherical interpolation on unit vectors.

The inverse problem (distance and bearing) iterates to convergence, which
column expressions cannot do cheaply, so it runs vectorised with NumPy over
Arrow batches. Flights share it per distinct airport pair; recorded tracks need it
for every fix. The direct problem (destination points) needs a fixed, small number of iterations and
runs as one ``aggregate`` expression on the JVM. Inputs and outputs are in
degrees; coordinates are separate latitude and longitude columns.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The vectorised inverse below runs in Python workers. Its module is shipped
# with each job by value, so executors need numpy and pandas but not this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS84 semi-major axis (metres) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

# Mean Earth radius (metres), for distances that only need to tell places apart.
MEAN_RADIUS_M = 6371008.8


def _ab_coefficients(u2: Column) -> tuple[Column, Column]:
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    return a, b


def _delta_sigma(b: Column, sin_s: Column, cos_s: Column, c2sm: Column) -> Column:
    return b * sin_s * (c2sm + b / 4 * (cos_s * (-1 + 2 * c2sm * c2sm)
                                        - b / 6 * c2sm * (-3 + 4 * sin_s * sin_s)
                                        * (-3 + 4 * c2sm * c2sm)))


GEODESIC_TYPE = T.StructType([
    T.StructField("distance_m", T.DoubleType()),
    T.StructField("azimuth_deg", T.DoubleType()),
])


# Points and weights for integrals between -1 and 1.
NODES, WEIGHTS = np.polynomial.legendre.leggauss(20)


def opposite_inverse(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray,
                     lon2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Metres and initial azimuth (degrees) between points nearly opposite each other.

    The longitude that a geodesic reaches at the second latitude grows with the azimuth
    at which it starts from the point farther from the equator. The azimuth that reaches
    the given longitude is found by halving; distance and longitude are integrals.
    """
    f, b = WGS84_F, WGS84_B
    beta = np.arctan((1 - f) * np.tan(np.radians([lat1, lat2])))
    far = (np.arange(2)[:, None] == (np.abs(beta[1]) > np.abs(beta[0]))).argmax(axis=0)
    swapped = far == 1
    beta = np.where(swapped, beta[::-1], beta)
    # Turned so that the first point lies south of the equator and the second one east of it.
    north = np.where(beta[0] > 0, -1.0, 1.0)
    sin1, sin2 = np.minimum(np.sin(beta[0]) * north, -1e-200), np.sin(beta[1]) * north
    cos1, cos2 = np.cos(beta)
    turn = np.radians(180 - (lon1 - lon2 + 180) % 360)

    def reach(azimuth: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longitude difference, metres and the azimuth's sine and cosine at the second point."""
        sine, cosine = np.sin(azimuth), np.cos(azimuth)
        node = sine * cos1
        sine_end = np.minimum(1, node / cos2)
        cosine_end = np.sqrt(np.maximum(0, (cosine * cos1) ** 2 + (cos2 - cos1) * (cos2 + cos1))) / cos2
        start, end = np.arctan2(sin1, cosine * cos1), np.arctan2(sin2, cosine_end * cos2)
        half = (end - start) / 2
        arcs = np.sin(start + half + half * NODES[:, None])
        stretch = np.sqrt(1 + (1 - node ** 2) * f * (2 - f) / (1 - f) ** 2 * arcs ** 2)
        lag = half * (WEIGHTS @ ((2 - f) / (1 + (1 - f) * stretch)))
        around = np.arctan2(node * np.sin(end), np.cos(end)) - np.arctan2(node * np.sin(start), np.cos(start))
        return around - f * node * lag, b * half * (WEIGHTS @ stretch), sine_end, cosine_end

    low, high = np.zeros_like(turn), np.full_like(turn, np.pi)
    for _ in range(60):
        middle = (low + high) / 2
        short = reach(middle)[0] < np.abs(turn)
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    _, metres, sine_end, cosine_end = reach(high)
    east = np.where(swapped, sine_end, np.sin(high)) * np.where(turn < 0, -1, 1)
    ahead = np.where(swapped, -cosine_end, np.cos(high)) * north
    return metres, np.degrees(np.arctan2(east, ahead))


def inverse(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray,
            rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Vectorised inverse problem: metres and initial azimuth (degrees).

    Coincident points give 0 m and a NaN azimuth; NaN inputs give NaN outputs.
    """
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    big_l = np.radians(180 - (lon1 - lon2 + 180) % 360)
    u1, u2 = np.arctan((1 - f) * np.tan(np.radians(lat1))), np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(rounds):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
            cs = su1 * su2 + cu1 * cu2 * cl
            sg = np.arctan2(ss, cs)
            sa = np.where(ss != 0, cu1 * cu2 * sl / ss, 0.0)
            ca = 1 - sa * sa
            c2 = np.where(ca != 0, cs - 2 * su1 * su2 / ca, 0.0)
            c = f / 16 * ca * (4 + f * (4 - 3 * ca))
            new = big_l + (1 - c) * f * sa * (sg + c * ss * (c2 + c * cs * (-1 + 2 * c2 * c2)))
            # A missing value never settles and must not keep the others waiting.
            unsettled, lam = np.abs(new - lam) >= 1e-12, new
            if not unsettled.any():
                break
        u_sq = ca * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        dsg = big_b * ss * (c2 + big_b / 4 * (cs * (-1 + 2 * c2 * c2) - big_b / 6 * c2
                                               * (-3 + 4 * ss * ss) * (-3 + 4 * c2 * c2)))
        metres = b * big_a * (sg - dsg)
        azimuth = np.degrees(np.arctan2(cu2 * sl, cu1 * su2 - su1 * cu2 * cl))
    # Near the opposite point the iteration may also settle on a way round the other side.
    hard = np.flatnonzero(unsettled | (np.abs(lam) > np.pi) | (sg > np.radians(179)))
    if len(hard):
        metres[hard], azimuth[hard] = opposite_inverse(lat1[hard], lon1[hard], lat2[hard], lon2[hard])
    same = (lat1 == lat2) & (np.mod(lon1 - lon2, 360.0) == 0)
    return np.where(same, 0.0, metres), np.where(same, np.nan, azimuth)


@F.pandas_udf(GEODESIC_TYPE)
def _inverse_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series,
                 lon2: pd.Series) -> pd.DataFrame:
    metres, azimuth = inverse(*(s.to_numpy(dtype="float64", na_value=np.nan)
                                for s in (lat1, lon1, lat2, lon2)))
    out = pd.DataFrame({"distance_m": metres, "azimuth_deg": azimuth})
    return out.astype(object).where(out.notna(), None)


def inverse_geodesic(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Ellipsoidal distance and initial azimuth between two points.

    Returns ``struct(distance_m, azimuth_deg)``. The azimuth lies in
    (-180, 180], clockwise from north. Coincident points give distance 0 and
    a null azimuth; a null coordinate gives null results.

    The iteration runs vectorised over Arrow batches. For flights, callers apply it
    to the distinct airport pairs, whose number the airport dimension bounds, and join
    the result back.
    """
    return _inverse_udf(lat1.cast("double"), lon1.cast("double"), lat2.cast("double"),
                        lon2.cast("double"))


def destination_point(lat1: Column, lon1: Column, azimuth_deg: Column, distance_m: Column,
                      iterations: int = 10) -> Column:
    """Point reached along a WGS84 geodesic: ``struct(lat, lon)`` in degrees.

    The geodesic leaves (lat1, lon1) with the given azimuth (degrees
    clockwise from north) and runs ``distance_m`` metres. The longitude is
    normalised to [-180, 180). The sigma iteration of Vincenty's direct
    formula runs ``iterations`` times inside one ``aggregate`` expression,
    whose start value carries every per-row constant and whose finishing
    step computes the point, so the fold appears once in the plan.
    """
    rad = math.pi / 180
    f = WGS84_F
    a1 = azimuth_deg * rad
    sa1, ca1 = F.sin(a1), F.cos(a1)
    tu1 = (1 - f) * F.tan(lat1 * rad)
    cu1 = 1 / F.sqrt(1 + tu1 * tu1)
    sa = cu1 * sa1
    ca2 = 1 - sa * sa
    a_coef, b_coef = _ab_coefficients(ca2 * ((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2))
    base = distance_m / (WGS84_B * a_coef)
    init = F.struct(sa1.alias("sa1"), ca1.alias("ca1"), cu1.alias("cu1"),
                    (tu1 * cu1).alias("su1"), F.atan2(tu1, ca1).alias("s1"), sa.alias("sa"),
                    ca2.alias("ca2"), b_coef.alias("B"), base.alias("base"),
                    lon1.alias("lon1"), base.alias("sigma"))

    def step(acc: Column, _i: Column) -> Column:
        sg = acc["sigma"]
        c2 = F.cos(2 * acc["s1"] + sg)
        return acc.withField("sigma", acc["base"] + _delta_sigma(acc["B"], F.sin(sg),
                                                                 F.cos(sg), c2))

    def finish(acc: Column) -> Column:
        sigma, sa, ca2 = acc["sigma"], acc["sa"], acc["ca2"]
        su1, cu1, sa1, ca1 = acc["su1"], acc["cu1"], acc["sa1"], acc["ca1"]
        ss, cs = F.sin(sigma), F.cos(sigma)
        c2 = F.cos(2 * acc["s1"] + sigma)
        tmp = su1 * ss - cu1 * cs * ca1
        phi2 = F.atan2(su1 * cs + cu1 * ss * ca1, (1 - f) * F.sqrt(sa * sa + tmp * tmp))
        lam = F.atan2(ss * sa1, cu1 * cs - su1 * ss * ca1)
        c = f / 16 * ca2 * (4 + f * (4 - 3 * ca2))
        big_l = lam - (1 - c) * f * sa * (sigma + c * ss * (c2 + c * cs * (-1 + 2 * c2 * c2)))
        lon2 = acc["lon1"] + F.degrees(big_l)
        return F.struct(F.degrees(phi2).alias("lat"),
                        (F.pmod(lon2 + 180, F.lit(360.0)) - 180).alias("lon"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), init, step, finish)


def spherical_central_angle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Central angle in radians between two points on the unit sphere."""
    rad = math.pi / 180
    p1, p2 = lat1 * rad, lat2 * rad
    hav = (F.pow(F.sin((p2 - p1) / 2), 2)
           + F.cos(p1) * F.cos(p2) * F.pow(F.sin((lon2 - lon1) * rad / 2), 2))
    return 2 * F.asin(F.sqrt(F.least(F.lit(1.0), hav)))


def interpolate_great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                             angle: Column, t: Column) -> tuple[Column, Column]:
    """Latitude and longitude (degrees) at fraction ``t`` of the great-circle arc.

    ``angle`` is the central angle of the arc in radians and must not be 0 or
    pi; callers copy the endpoints themselves.
    """
    rad = math.pi / 180
    p1, l1, p2, l2 = lat1 * rad, lon1 * rad, lat2 * rad, lon2 * rad
    a = F.sin((1 - t) * angle) / F.sin(angle)
    b = F.sin(t * angle) / F.sin(angle)
    x = a * F.cos(p1) * F.cos(l1) + b * F.cos(p2) * F.cos(l2)
    y = a * F.cos(p1) * F.sin(l1) + b * F.cos(p2) * F.sin(l2)
    z = a * F.sin(p1) + b * F.sin(p2)
    return (F.degrees(F.atan2(z, F.sqrt(x * x + y * y))), F.degrees(F.atan2(y, x)))
