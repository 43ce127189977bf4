"""Cleaning of flight numbers, names, file names and track paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolog.functions import text


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_flight_numbers_pad_to_four_and_never_truncate(spark):
    got = _one(spark, text.normalize_flight_number,
               ["OS76", "TK3886", "W62816", "A30861", "AB12345", "QV0417", None, ""])
    assert got == ["OS  76", "TK3886", "W62816", "A30861", "AB12345", "QV0417", None, None]


def test_flight_numbers_strip_zeros_on_request(spark):
    got = _one(spark, lambda c: text.normalize_flight_number(c, strip_zeros=True),
               ["QV0417", "XR232", "AB0000"])
    assert got == ["QV 417", "XR 232", "AB   0"]


def test_airport_names_lose_stray_quote_comma_and_spaces(spark):
    got = _one(spark, text.clean_airport_name,
               ['  Senka Field  ', 'Feulgan Int\'l Apt",', 'Bafe Air Base  ",', 'Zürich "Kloten"'])
    assert got == ["Senka Field", "Feulgan Int'l Apt", "Bafe Air Base", 'Zürich "Kloten"']


def test_person_from_log_file_name(spark):
    got = _one(spark, text.person_from_file_name,
               ["log_anna_2.dat", "log_WEMUAAAAT_2.dat", "logs/log_bo_2.dat"])
    assert got == ["Anna", "Wemuaaaat", "Bo"]


def test_track_keys_from_paths(spark):
    paths = ["u/tripK014R007/Flight_XQ101.csv", "u/tripR001/XQ101-204cb385.csv",
             "u/trip057/Flight_4U2033.csv", "u/tripB012A003/Flight_CD3304.csv",
             "u/misc0001/track.kml", "u/tripA001/Flight_AB12345.csv"]
    keys = _one(spark, text.track_trip_key, paths)
    flights = _one(spark, lambda c: text.normalize_flight_number(text.track_flight_number(c)),
                   paths)
    assert keys == ["K014R007", "R001", None, "B012A003", None, "A001"]
    assert flights == ["XQ 101", "XQ 101", "4U2033", "CD3304", None, "AB12345"]


def test_log_file_pattern_keeps_only_current_set(spark):
    df = spark.createDataFrame([("log_a_2.dat",), ("log_a_1.dat",),
                                ("log_b_2.dat.bak",)], "f string")
    kept = [r[0] for r in df.filter(F.col("f").rlike(text.CURRENT_LOG_PATTERN)).collect()]
    assert kept == ["log_a_2.dat"]
