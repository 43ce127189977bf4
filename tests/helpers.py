"""Builders of small, invented input tables for unit tests.

All airports, travellers and flights here are made up for the tests; the
codes are real-looking but the coordinates and logs are not real data.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from aerolog import schemas

# Made-up airports: (iata, icao, name, continent, country, lat, lon, elevation_ft).
AIRPORTS = [
    ("HOM", "XHOM", "Home Intl", "EU", "AA", 48.0, 16.0, 600),
    ("NEA", "XNEA", "Near Field", "EU", "AA", 47.0, 15.0, 100),
    ("FAR", "XFAR", "Far Apt", "AS", "BB", 25.0, 55.0, 20),
    ("SUN", "XSUN", "Sunny Regional", "OC", "CC", -34.0, 151.0, 10),
    ("KIW", "XKIW", "Kiwi Intl", "OC", "DD", -37.0, 174.8, 20),
    ("ISL", "XISL", "Island Apt", "OC", "EE", -17.5, -149.6, 5),
    ("WES", None, "West Field", "NA", "FF", 40.6, -73.8, 13),
]


def airports(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(AIRPORTS, schemas.AIRPORTS)


def log_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Flight-log rows (file_name, line_no, trip, leg, date, flight, dep, arr, carrier,
    dur_h, dur_min, registration, aircraft_type); dates may be given as strings."""
    fixed = []
    for r in rows:
        r = list(r)
        if isinstance(r[4], str):
            r[4] = dt.date.fromisoformat(r[4])
        fixed.append(tuple(r))
    return spark.createDataFrame(fixed, schemas.FLIGHT_LOG)


def write_tables(spark: SparkSession, folder: str, **frames: DataFrame) -> str:
    """Write frames as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in frames.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def close(a: float, b: float, tol: float = 1e-6) -> bool:
    return a is not None and b is not None and math.isclose(a, b, abs_tol=tol)
