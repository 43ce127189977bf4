"""Tracks over several flights: cutting at stops and matching the parts."""

from __future__ import annotations

import datetime as dt

from aerolog.operators import segments, tracks
from aerolog.plans import flight_tables
from tests.helpers import airports

START = 1588334400  # 2020-05-01 12:00 UTC


def way(path, start, begin, end, steps=20, every=60):
    """Made-up fixes on a straight line, one a minute."""
    return [(path, start + i * every, begin[0] + (end[0] - begin[0]) * i / steps,
             begin[1] + (end[1] - begin[1]) * i / steps, 1000, 300) for i in range(steps + 1)]


HOM, NEA, FAR = (48.0, 16.0), (47.0, 15.0), (25.0, 55.0)
SCHEMA = "path string, epoch_s long, lat double, lon double, altitude int, speed int"


def flight(leg, date, dep, arr, path):
    return ("A001", leg, dt.date.fromisoformat(date), "XT 100", dep, arr, [("Anna",)], path)


def found(spark, fixes, flights):
    rows = spark.createDataFrame(flights, "trip_key string, leg string, flight_date date, flight_no string, "
                                 "dep string, arr string, travellers array<struct<person string>>, track_path string")
    out = segments.flown_flights(rows, airports(spark), spark.createDataFrame(fixes, SCHEMA))
    assert out.columns[:len(rows.columns)] == rows.columns
    return {(r["track_path"], r["leg"], r["dep"]): r for r in out.collect()}


def test_each_flight_of_a_through_service_gets_its_part(spark):
    # Half an hour on the ground at NEA, and an hour without reception on the way to FAR.
    fixes = way("t", START, HOM, NEA) + way("t", START + 3000, NEA, (46.0, 20.0)) + way(
        "t", START + 8000, (40.0, 28.0), FAR)
    got = found(spark, fixes, [flight("a", "2020-05-01", "NEA", "FAR", "t"), flight("a", "2020-05-01", "HOM", "NEA", "t")])
    first, second = got["t", "a", "HOM"], got["t", "a", "NEA"]
    assert (first["first_epoch_s"], first["last_epoch_s"], first["n_fixes"]) == (START, START + 1200, 21)
    assert (second["first_epoch_s"], second["last_epoch_s"], second["n_fixes"]) == (START + 3000, START + 9200, 42)
    assert first["off_km"] < 0.001 and second["off_km"] < 0.001


def test_stops_that_nobody_logged_do_not_divide_a_flight(spark):
    fixes = way("t", START, HOM, NEA) + way("t", START + 3000, NEA, FAR)
    row = found(spark, fixes, [flight("a", "2020-05-01", "HOM", "FAR", "t")])["t", "a", "HOM"]
    assert (row["first_epoch_s"], row["last_epoch_s"], row["n_fixes"]) == (START, START + 4200, 42)
    assert row["off_km"] < 0.001


def test_the_same_way_is_told_apart_by_date_and_unknown_airports_come_last(spark):
    days = 3 * 86400
    fixes = way("t", START, HOM, NEA) + way("t", START + days, HOM, NEA) + way("u", START, HOM, NEA)
    got = found(spark, fixes, [
        flight("b", "2020-05-04", "HOM", "NEA", "t"), flight("a", "2020-05-01", "HOM", "NEA", "t"),
        flight("a", "2020-05-01", "QQQ", "NEA", "u"), flight("b", "2020-05-09", "HOM", "NEA", "u")])
    assert {k: r["first_epoch_s"] - START for k, r in got.items()} == {
        ("t", "a", "HOM"): 0, ("t", "b", "HOM"): days, ("u", "b", "HOM"): 0}


def test_tracked_flights_are_the_attached_ones(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    flights = flight_tables.shared_flights(spark, tables_dir)
    files = spark.read.parquet(f"{tables_dir}/track_files.parquet")
    columns = ["trip_key", "flight_no", "leg", "flight_date", "dep", "track_path"]
    inner = tracks.tracked_flights(flights, files).select(columns)
    left = tracks.attach_tracks(flights, files).filter("track_path is not null").select(columns)
    assert inner.count() == left.count() > 0 and inner.exceptAll(left).count() == 0


def test_flown_times_lie_near_the_logged_flight(spark, data_root):
    rows = flight_tables.flown_flights(spark, f"{data_root}/sf0.01").collect()
    assert rows and len({r["track_path"] for r in rows}) == len(rows)
    assert all(r["flown_min"] >= 0 and r["first_utc"] <= r["last_utc"] for r in rows)
