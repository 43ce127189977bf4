"""Ellipsoidal distance, bearing and destination points against known WGS84 values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolog.functions import geodesy
from aerolog.operators import rings

# Known WGS84 geodesic lengths (metres) and initial azimuths, as
# (lat1, lon1, lat2, lon2, metres, azimuth).
ANCHORS = [
    (0.0, 0.0, 0.0, 1.0, 111319.491, 90.0),
    (0.0, 0.0, 1.0, 0.0, 110574.389, 0.0),
    (0.0, 0.0, 90.0, 0.0, 10001965.729, 0.0),
    # Flinders Peak to Buninyong, the usual example of survey offices.
    (-37.951033417, 144.424867889, -37.652821139, 143.926495528, 54972.271, -53.131841),
    # Examples of C. Karney, "Algorithms for geodesics" (2013); the second is nearly antipodal.
    (40.0, 0.0, 41.79331020506, 137.84490004377, 10_000_000.0, 30.0),
    (-30.0, 0.0, 29.9, 179.8, 19_989_832.828, 161.890524736),
    # Opposite points lie half a meridian apart.
    (10.0, 20.0, -10.0, -160.0, 20003931.459, 0.0),
]


def _inverse(spark, rows):
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    g = geodesy.inverse_geodesic(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    return [r.asDict() for r in df.select(g.alias("g")).select("g.*").collect()]


def test_anchor_lengths_and_azimuths(spark):
    out = _inverse(spark, [a[:4] for a in ANCHORS])
    for got, anchor in zip(out, ANCHORS):
        assert got["distance_m"] == pytest.approx(anchor[4], abs=1e-3)
        assert got["azimuth_deg"] == pytest.approx(anchor[5], abs=1e-9 if anchor[5] % 90 == 0 else 1e-6)


def test_coincident_missing_and_symmetric(spark):
    out = _inverse(spark, [(10.0, 20.0, 10.0, 20.0), (None, 1.0, 2.0, 3.0),
                           (48.1, 16.6, -36.9, 174.8), (-36.9, 174.8, 48.1, 16.6)])
    assert out[0]["distance_m"] == 0.0 and out[0]["azimuth_deg"] is None
    assert out[1]["distance_m"] is None and out[1]["azimuth_deg"] is None
    assert out[2]["distance_m"] == pytest.approx(out[3]["distance_m"], abs=1e-6)


def test_the_search_agrees_with_the_iteration_and_both_directions():
    rng = np.random.default_rng(5)
    n = 5000
    lat = rng.uniform(-89, 89, n)
    there = [lat, rng.uniform(-180, 180, n), np.clip(-lat + rng.uniform(-4, 4, n), -90, 90)]
    there.append(there[1] + rng.uniform(165, 180, n) * rng.choice((-1, 1), n))
    back = [there[2], there[3], there[0], there[1]]
    metres, azimuth = geodesy.inverse(*there)
    assert np.abs(metres - geodesy.inverse(*back)[0]).max() < 1e-3
    searched, also = geodesy.opposite_inverse(*there)
    assert np.abs(metres - searched).max() < 1e-3
    plain, plain_azimuth, settled = _numpy_vincenty(*there[:3], there[1] + (there[3] - there[1] + 180) % 360 - 180)
    usual = settled & (metres < 19_500_000)
    assert usual.sum() > 1000 and np.abs(searched - plain)[usual].max() < 1e-3
    assert np.abs((also - plain_azimuth + 180) % 360 - 180)[usual].max() < 1e-5


def test_direct_inverts_inverse(spark):
    df = spark.createDataFrame([(48.11, 16.57, -36.85, 174.78), (10.0, -170.0, -5.0, 175.0)],
                               "lat1 double, lon1 double, lat2 double, lon2 double")
    g = geodesy.inverse_geodesic(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    back = (df.withColumn("g", g)
            .withColumn("p", geodesy.destination_point(F.col("lat1"), F.col("lon1"),
                                                       F.col("g.azimuth_deg"),
                                                       F.col("g.distance_m")))
            .select("lat2", "lon2", "p.*").collect())
    for r in back:
        assert r["lat"] == pytest.approx(r["lat2"], abs=1e-7)
        assert r["lon"] == pytest.approx(r["lon2"], abs=1e-7)


def test_range_ring_points_lie_on_radius(spark):
    centre = spark.createDataFrame([("HOM", 48.11, 16.57)], "home string, lat double, lon double")
    ring = rings.range_rings(centre, radius_km=2500, step_deg=5)
    assert ring.count() == 72
    check = ring.withColumn("g", geodesy.inverse_geodesic(F.col("lat"), F.col("lon"),
                                                          F.col("ring_lat"), F.col("ring_lon")))
    rows = check.select("bearing_deg", "ring_lon", "g.*").collect()
    assert sorted(r["bearing_deg"] for r in rows) == list(range(0, 360, 5))
    for r in rows:
        assert r["distance_m"] == pytest.approx(2_500_000, abs=1.0)
        assert -180 <= r["ring_lon"] < 180
        assert (r["azimuth_deg"] - r["bearing_deg"] + 540) % 360 - 180 == pytest.approx(0, abs=1e-6)


def _numpy_vincenty(lat1, lon1, lat2, lon2, iterations=60):
    """Plain NumPy Vincenty inverse, iterated until every pair settles (test oracle)."""
    f, a, b = geodesy.WGS84_F, geodesy.WGS84_A, geodesy.WGS84_B
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam, settled = big_l.copy(), np.zeros(big_l.shape, dtype=bool)
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(iterations):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
            cs = su1 * su2 + cu1 * cu2 * cl
            sg = np.arctan2(ss, cs)
            sa = np.where(ss != 0, cu1 * cu2 * sl / ss, 0.0)
            ca = 1 - sa * sa
            c2 = np.where(ca != 0, cs - 2 * su1 * su2 / ca, 0.0)
            c = f / 16 * ca * (4 + f * (4 - 3 * ca))
            new = big_l + (1 - c) * f * sa * (sg + c * ss * (c2 + c * cs * (-1 + 2 * c2 * c2)))
            settled, lam = np.abs(new - lam) < 1e-12, new
        u_sq = ca * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        dsg = big_b * ss * (c2 + big_b / 4 * (cs * (-1 + 2 * c2 * c2) - big_b / 6 * c2
                                               * (-3 + 4 * ss * ss) * (-3 + 4 * c2 * c2)))
        dist = b * big_a * (sg - dsg)
        azi = np.degrees(np.arctan2(cu2 * sl, cu1 * su2 - su1 * cu2 * cl))
    return dist, azi, settled


def test_fold_matches_numpy_iteration_on_random_pairs(spark):
    rng = np.random.default_rng(7)
    n = 2000
    lat1, lat2 = rng.uniform(-89, 89, n), rng.uniform(-89, 89, n)
    lon1, lon2 = rng.uniform(-180, 180, n), rng.uniform(-180, 180, n)
    # A few pairs close to antipodal and a few across the antimeridian.
    lat2[:20], lon2[:20] = -lat1[:20] + 0.3, lon1[:20] + 179.0
    lon1[20:40], lon2[20:40] = 179.5, -179.5
    rows = [tuple(float(v) for v in r) for r in zip(lat1, lon1, lat2, lon2)]
    got = _inverse(spark, rows)
    dist, azi, settled = _numpy_vincenty(lat1, lon1, lat2, lon2)
    for i, g in enumerate(got):
        if settled[i]:
            assert g["distance_m"] == pytest.approx(dist[i], abs=1e-4)
            assert g["azimuth_deg"] == pytest.approx(azi[i], abs=1e-7)
        else:
            assert 19_000_000 < g["distance_m"] < 20_100_000
