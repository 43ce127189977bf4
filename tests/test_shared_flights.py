"""Merging of shared flights, attachment of tracks and joins of large pair tables.

All travellers, flights and tracks are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolog import schemas
from aerolog.functions import text
from aerolog.operators import flights, trips
from aerolog.operators import tracks as tr
from aerolog.operators.joins import left_join_stored
from aerolog.streaming import track_stream
from tests.helpers import log_rows


def _entry(file, line, trip, date, registration, flight="QQ1"):
    return (file, line, trip, "a", date, flight, "HOM", "FAR", "QQQ", 1, 0, registration, None)


def _merged(spark, rows):
    entries = flights.dedupe_entries(log_rows(spark, rows).select(
        "*", text.person_from_file_name(F.col("file_name")).alias("person"),
        (F.col("dur_h") * 60 + F.col("dur_min")).alias("sched_min")))
    return flights.joint_trip_key(flights.merge_shared_flights(entries))


def test_missing_registration_does_not_split_a_flight(spark):
    rows = _merged(spark, [
        _entry("log_anna_2.dat", 2, 1, "2019-01-01", None),
        _entry("log_bert_2.dat", 2, 4, "2019-01-01", "X-AA"),
        _entry("log_anna_2.dat", 3, 2, "2019-01-02", "X-AA"),
        _entry("log_bert_2.dat", 3, 5, "2019-01-02", "X-BB"),
        _entry("log_carl_2.dat", 3, 6, "2019-01-02", None),
        _entry("log_anna_2.dat", 4, 3, None, "X-AA"),
        _entry("log_bert_2.dat", 4, 7, None, "X-AA")]).collect()
    found = sorted((r["trip_key"], r["registration"]) for r in rows if r["trip_key"] != "C006")
    assert found == [("A002", "X-AA"), ("A003", "X-AA"), ("B004A001", "X-AA"), ("B005", "X-BB"),
                     ("B007", "X-AA")]
    assert [r["registration"] for r in rows if r["trip_key"] == "C006"] == [None]


def test_tracks_attach_to_their_own_travellers_only(spark):
    merged = _merged(spark, [_entry("log_anna_2.dat", 2, 1, "2019-01-01", None),
                             _entry("log_abel_2.dat", 2, 1, "2020-01-01", None),
                             _entry("log_carl_2.dat", 2, 1, "2020-01-01", None, "QQ2")])
    files = spark.createDataFrame(
        [(f"anna/tripA001/{name}", 1, dt.datetime(2020, 1, 1)) for name in
         ("Flight_QQ1.csv", "notes.txt")], schemas.TRACK_FILES)
    merged = merged.withColumn("flight_no", text.normalize_flight_number(F.col("flight_no")))
    found = {r["travellers"][0]["person"]: r["track_path"]
             for r in tr.attach_tracks(merged, files).collect()}
    assert found == {"Anna": "anna/tripA001/Flight_QQ1.csv", "Abel": None, "Carl": None}


def test_large_tables_join_like_small_ones(spark):
    rows = spark.createDataFrame([(i, "A" if i % 3 else "B", None) for i in range(40)] + [(99, None, 1)],
                                 "n long, dep string, x int")
    stored = spark.createDataFrame([("A", 1.5), ("C", 2.5)], "dep string, km double")
    small, large = (left_join_stored(rows, stored, ["dep"], most) for most in (10, 0))
    assert small.count() == 41
    assert small.exceptAll(large.select(small.columns)).count() == 0


def test_names_positions_and_labels(spark):
    names = spark.createDataFrame([(" \tA B\n",), ("C \",\t",)], "x string")
    assert [r[0] for r in names.select(text.clean_airport_name(F.col("x"))).collect()] == ["A B", "C"]
    fixes = spark.createDataFrame([("48.1f,16.2d",), ("0x1p3,1",), ("-.5, +16.",), ("1e1,2",), (None,)],
                                  "position string")
    assert [(r["lat"], r["lon"]) for r in tr.split_position(fixes).collect()] == [
        (None, None), (None, None), (-0.5, 16.0), (10.0, 2.0), (None, None)]
    rows = spark.createDataFrame([(3, None, "A-B"), (4, 1234.4, "A-C")],
                                 "trip int, distance_km double, route string")
    assert [(r["label"], r["title"]) for r in trips.trip_labels(rows).collect()] == [
        ("Trip 3\nA-B", "Trip #3"), ("Trip 4 (1,234 km)\nA-C", "Trip #4: 1,234km")]


def test_flown_distance_against_the_direct_way(spark):
    fixes = spark.createDataFrame(
        [("a", 2, 0.0, 179.0, 5), ("a", 1, 0.0, 178.0, 7), ("a", 3, 0.0, -179.0, 1), ("b", 1, 1.0, 1.0, 3),
         ("c", 1, 0.0, 0.0, 1), ("c", 2, 0.0, 1.0, 1), ("c", 3, 0.0, 0.0, 1)],
        "path string, epoch_s long, lat double, lon double, altitude int")
    found = {r["path"]: r for r in tr.flown_distance(fixes).collect()}
    degree = 6378.137 * 3.141592653589793 / 180  # on the equator
    assert found["a"]["flown_km"] == pytest.approx(3 * degree, abs=1e-6)
    assert found["a"]["detour"] == pytest.approx(1) and found["a"]["max_altitude"] == 7
    assert (found["b"]["flown_km"], found["b"]["direct_km"], found["b"]["detour"]) == (0, 0, None)
    assert found["c"]["flown_km"] == pytest.approx(2 * degree) and found["c"]["detour"] is None


def test_stream_waits_for_the_listing_and_ignores_the_time_zone(spark, scratch):
    last = dt.datetime(2020, 5, 31, 23, 30)
    fixes = spark.createDataFrame([("u/tripA001/Flight_AB1.csv", 1590967800, last, "T", "1.5,2.5", 1, 99, 0)],
                                  schemas.TRACK_FIXES)
    listing = spark.createDataFrame([("u/tripA001/Flight_AB1.csv", 1, last)], schemas.TRACK_FILES)
    paths = track_stream.StreamPaths(f"{scratch}/table", f"{scratch}/progress")
    track_stream.process_batch(spark, fixes, listing.limit(0), paths)
    assert track_stream.read_fix_table(spark, paths.fixes).count() == 0
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            track_stream.retry_unlisted(spark, listing, paths)
            track_stream.process_batch(spark, fixes, listing, paths)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert track_stream.read_fix_table(spark, paths.fixes).count() == 1


class StoppedPaths(track_stream.StreamPaths):
    """A stream that stops before it notes which files it has taken over."""

    @property
    def taken_files(self):
        return f"{self.table}_never_noted"


def test_waiting_fixes_are_taken_over_once(spark, scratch):
    now = dt.datetime(2020, 5, 31, 12)
    files = [f"u/tripA001/Flight_AB{i}.csv" for i in range(3)]
    fixes = spark.createDataFrame([(f, 1590926400 + i, now, "T", "1.5,2.5" if i else "?", 1, 99, 0)
                                   for f in files for i in range(2)], schemas.TRACK_FIXES)
    listing = spark.createDataFrame([(f, 1, now) for f in files], schemas.TRACK_FILES)
    place = (f"{scratch}/table", f"{scratch}/progress")
    paths, stopped = track_stream.StreamPaths(*place), StoppedPaths(*place)

    def waiting():
        return sorted(r["path"] for r in track_stream.waiting_files(spark, paths).collect())

    def stored():
        return (track_stream.read_fix_table(spark, paths.fixes).count(),
                track_stream.read_quarantine_table(spark, paths.quarantine).count())

    track_stream.process_batch(spark, fixes, listing.limit(0), paths)
    assert waiting() == files and stored() == (0, 0)
    some = listing.where(F.col("path") != files[2])
    track_stream.retry_unlisted(spark, some, stopped)
    assert waiting() == files and stored() == (2, 2)
    track_stream.retry_unlisted(spark, some, paths)
    assert waiting() == files[2:] and stored() == (2, 2)
    # A file that leaves the listing waits again with its next fixes.
    later = fixes.where(F.col("path") == files[0]).withColumn("epoch_s", F.col("epoch_s") + 60)
    track_stream.process_batch(spark, later, listing.where(F.col("path") == files[1]), paths)
    assert waiting() == [files[0], files[2]] and stored() == (2, 2)
    track_stream.retry_unlisted(spark, listing, paths)
    assert waiting() == [] and stored() == (4, 4)
