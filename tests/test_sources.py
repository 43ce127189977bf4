"""Raw-file readers on small invented files, and the report writer."""

from __future__ import annotations

import os

from aerolog import schemas
from aerolog.operators.airports import clean_airports
from aerolog.sources import files, sinks


def _write(path: str, text: str, newline: str = "\n") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))


# Invented airport file: a quoted name with a stray comma, the continent code
# NA, a negative elevation and a trailing blank line.
AIRPORT_FILE = """IATA ICAO Name Continent Country Lat Long Elevation_ft
HOM XHOM "Home Int'l Apt" EU AA 48.1 16.5 600
WES XWES "West, Field" NA FF 40.6 -73.8 13
LOW XLOW "Low Apt", EU GG 52.3 4.7 -11

"""

# Invented log files with CRLF line ends, NA values and a blank line.
LOG_ANNA = """Trip Leg Date Flight Dep Arr Carrier Dur.h Dur.min Reg Type
1 a 2020-01-01 AB100 HOM WES AAA 9 5 X-ONE B788
1 b 2020-01-09 NA WES HOM AAA NA NA NA NA

2 a 2021-03-03 OS76 HOM LOW OSA 1 50 NA A320
"""


def test_read_airports_keeps_na_and_cleans_names(spark, scratch):
    _write(f"{scratch}/airports.dat", AIRPORT_FILE, "\r\n")
    got = {r["iata"]: r for r in clean_airports(
        files.read_airports(spark, f"{scratch}/airports.dat")).collect()}
    assert set(got) == {"HOM", "WES", "LOW"}
    assert got["WES"]["continent"] == "NA" and got["WES"]["name"] == "West, Field"
    assert got["LOW"]["name"] == "Low Apt" and got["LOW"]["lat"] == 52.3
    assert got["LOW"]["elevation_m"] == -11 * 0.3048


def test_read_flight_logs_numbers_lines(spark, scratch):
    _write(f"{scratch}/logs/log_anna_2.dat", LOG_ANNA, "\r\n")
    _write(f"{scratch}/logs/log_anna_1.dat", LOG_ANNA)
    _write(f"{scratch}/logs/notes.txt", "not a log\n")
    rows = files.read_flight_logs(spark, f"{scratch}/logs").orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [2, 3, 4, 5]
    assert {r["file_name"] for r in rows} == {"log_anna_2.dat"}
    assert rows[0]["flight_no"] == "AB100" and rows[0]["dur_min"] == 5
    assert str(rows[0]["flight_date"]) == "2020-01-01"
    assert rows[1]["flight_no"] is None and rows[1]["dur_h"] is None
    assert rows[2]["dep"] is None and rows[2]["trip"] is None
    assert rows[3]["aircraft_type"] == "A320"
    assert files.read_flight_logs(spark, f"{scratch}/logs").columns == \
        schemas.FLIGHT_LOG.fieldNames()


def test_long_log_split_over_tasks_keeps_line_numbers(spark, scratch):
    # An invented log long enough to be cut into many file splits; each
    # line's trip number is its data-line index, so line_no = trip + 1.
    body = "".join(f"{i} a 2020-01-01 AB{i % 900 + 100} HOM WES AAA 1 5 NA NA\n"
                   for i in range(1, 3001))
    header = LOG_ANNA.splitlines()[0] + "\n"
    _write(f"{scratch}/logs/log_long_2.dat", header + body)
    _write(f"{scratch}/logs/log_anna_2.dat", LOG_ANNA)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        text = spark.read.text(f"{scratch}/logs/log_long_2.dat")
        assert text.rdd.getNumPartitions() > 10
        rows = files.read_flight_logs(spark, f"{scratch}/logs").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    long_rows = [r for r in rows if r["file_name"] == "log_long_2.dat"]
    assert len(long_rows) == 3000
    assert all(r["line_no"] == r["trip"] + 1 for r in long_rows)
    anna = sorted(r["line_no"] for r in rows if r["file_name"] == "log_anna_2.dat")
    assert anna == [2, 3, 4, 5]


def test_list_and_read_track_folders(spark, scratch):
    root = f"{scratch}/tracks"
    header = "Timestamp,UTC,Callsign,Position,Altitude,Speed,Direction\n"
    _write(f"{root}/up/tripA001/Flight_AB100.csv",
           header + '1588334400,2020-05-01T12:00:00Z,AAA100,"48.1,16.5",0,29,90\n'
                    '1588334410,2020-05-01T12:00:10Z,AAA100,"48.2,16.6",500,30,91\n')
    _write(f"{root}/up/tripA001/notes.kml", "<kml/>\n")
    _write(f"{root}/up/trip057/Flight_AB9.csv", header)
    listing = {r["path"]: r for r in files.list_track_files(spark, root).collect()}
    assert set(listing) == {"up/tripA001/Flight_AB100.csv", "up/tripA001/notes.kml",
                            "up/trip057/Flight_AB9.csv"}
    assert listing["up/tripA001/notes.kml"]["size_bytes"] == 7
    fixes = files.read_tracks(spark, root).orderBy("epoch_s").collect()
    assert [(r["path"], r["speed"]) for r in fixes] == [
        ("up/tripA001/Flight_AB100.csv", 29), ("up/tripA001/Flight_AB100.csv", 30)]
    assert fixes[0]["position"] == "48.1,16.5"
    assert fixes[1]["utc"].isoformat().startswith("2020-05-01T12:00:10")


def test_write_reports_round_trip(spark, scratch):
    df = spark.createDataFrame([("Anna", 1, 10.0), ("Bert", 2, 20.0)],
                               "person string, trip int, km double")
    written = sinks.write_reports({"trips": df}, f"{scratch}/reports", by_person=True)
    back = spark.read.parquet(written["trips"])
    assert sorted((r["person"], r["trip"]) for r in back.collect()) == [("Anna", 1), ("Bert", 2)]
    assert os.path.isdir(f"{scratch}/reports/trips/person=Anna")
