"""Flight, airport, route and trip tables on small invented logs."""

from __future__ import annotations

import math

import pytest

from aerolog.operators import airports as ap
from aerolog.operators import distributions, paths, trips
from aerolog.plans import flight_tables as ft
from tests.helpers import airports, log_rows, write_tables

A = "log_anna_2.dat"
B = "log_bert_2.dat"
NONE = (None,) * 11

# Invented logs. Anna: a leg over several days, an overland gap, a repeated
# entry, a return dated before its outbound, an unknown code and dep = arr.
# Bert shares Anna's first flight.
LOGS = [
    (A, 2, 1, "a", "2020-01-01", "AB100", "HOM", "FAR", "AAA", 6, 0, "X-ONE", "B788"),
    (A, 3, 1, "a", "2020-01-01", "AB101", "FAR", "SUN", "AAA", 13, 0, "X-TWO", "B788"),
    (A, 4, 1, "a", "2020-01-03", "AB102", "SUN", "KIW", "AAA", 3, 0, None, None),
    (A, 5, 1, "b", "2020-01-10", "AB103", "SUN", "FAR", "AAA", 14, 0, None, None),
    (A, 6, 1, "b", "2020-01-10", "AB104", "FAR", "HOM", "AAA", 6, 30, None, None),
    (A, 7, 2, "a", "2021-05-05", "OS76", "HOM", "NEA", "OSA", 0, 50, None, None),
    (A, 8, 2, "a", "2021-05-05", "OS76", "HOM", "NEA", "OSA", 0, 50, None, None),
    (A, 9, 2, "b", "2020-05-06", "OS77", "NEA", "HOM", "OSA", None, 50, None, None),
    (A, 10, *NONE),
    (A, 11, 3, "a", "2022-01-01", "ZZ1", "HOM", "XXX", "ZZZ", 1, 0, None, None),
    (A, 12, 3, "b", "2022-01-02", "ZZ2", " hom", "hom", "ZZZ", 1, 0, None, None),
    (B, 2, 8, "a", "2020-01-01", "AB100", "HOM", "FAR", "AAA", 6, 0, "X-ONE", "B788"),
    (B, 3, 8, "a", "2020-01-01", "AB101", "FAR", "SUN", "AAA", 13, 0, "X-TEN", "B788"),
    ("log_anna_1.dat", 2, 1, "a", "2019-01-01", "QQ1", "HOM", "FAR", "QQQ", 1, 0, None,
     None),
]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("flights"))
    return write_tables(spark, folder, airports=airports(spark),
                        flight_log=log_rows(spark, LOGS))


@pytest.fixture(scope="module")
def anna(spark, tables_dir):
    pf = ft.person_flights(spark, tables_dir)
    return {r["line_no"]: r for r in pf.filter("person = 'Anna'").collect()}


def test_person_flights_order_and_connections(anna):
    assert sorted(anna) == [2, 3, 4, 5, 6, 7, 9, 11, 12]
    seq = {ln: r["flight_seq"] for ln, r in anna.items()}
    assert seq == {2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 9: 6, 7: 7, 11: 8, 12: 9}
    conn = {ln for ln, r in anna.items() if r["is_connection"]}
    assert conn == {3, 4, 6}


def test_relation_geometry_and_codes(anna):
    assert anna[7]["relation"] == "Domestic"
    assert anna[11]["relation"] == "International" and anna[11]["distance_km"] is None
    assert (anna[12]["dep"], anna[12]["arr"]) == ("HOM", "HOM")
    assert anna[12]["distance_km"] == 0.0 and anna[12]["bearing_deg"] is None
    assert anna[9]["sched_min"] is None and anna[6]["sched_min"] == 390
    assert anna[7]["flight_no"] == "OS  76"


def test_merge_shares_one_flight_and_builds_joint_key(spark, tables_dir):
    merged = ft.merged_flights_flat(spark, tables_dir).collect()
    assert len(merged) == 10
    shared = [r for r in merged if r["n_travellers"] == 2]
    assert len(shared) == 1
    assert shared[0]["trip_key"] == "B008A001" and shared[0]["people"] == "Anna,Bert"
    solo = {r["trip_key"] for r in merged if r["n_travellers"] == 1}
    assert {"A001", "A002", "A003", "B008"} <= solo


def test_merge_then_expand_returns_the_entries(spark, tables_dir):
    from aerolog.operators import flights
    entries = ft.log_entries(spark, tables_dir)
    back = flights.person_flights_from_merged(flights.merge_shared_flights(entries))
    cols = entries.columns
    assert back.select(cols).exceptAll(entries).count() == 0
    assert entries.exceptAll(back.select(cols)).count() == 0


def test_leg_and_trip_routes(spark, tables_dir):
    legs = {(r["trip"], r["leg"]): r for r in
            ft.leg_summary(spark, tables_dir).filter("person = 'Anna'").collect()}
    assert legs[(1, "a")]["route"] == "HOM-FAR-SUN-KIW"
    assert legs[(1, "b")]["route"] == "SUN-FAR-HOM"
    t = {r["trip"]: r for r in ft.trip_summary(spark, tables_dir)
         .filter("person = 'Anna'").collect()}
    assert t[1]["route"] == "HOM-FAR-SUN-KIW, SUN-FAR-HOM"
    assert t[1]["airports"] == "HOM,FAR,SUN,KIW"
    assert t[2]["route"] == "HOM-NEA, NEA-HOM"
    assert t[3]["distance_km"] is None
    km = sum(r["distance_km"] for ln, r in
             {r["line_no"]: r for r in ft.person_flights(spark, tables_dir)
              .filter("person = 'Anna' AND trip = 1").collect()}.items())
    assert t[1]["distance_km"] == pytest.approx(km, abs=1e-3)


def test_routes_count_each_direction(spark, tables_dir):
    r = {x["route"]: x for x in ft.route_summary(spark, tables_dir)
         .filter("person = 'Anna'").collect()}
    assert (r["HOM-NEA"]["a2z"], r["HOM-NEA"]["z2a"]) == (1, 1)
    assert (r["FAR-HOM"]["a2z"], r["FAR-HOM"]["z2a"]) == (1, 1)
    assert sum(x["n_flights"] for x in r.values()) == 9


def test_airport_ranking_counts_and_score(spark, tables_dir):
    ranked = {x["iata"]: x for x in ft.airport_ranking(spark, tables_dir, home="HOM")
              .filter("person = 'Anna'").collect()}
    hom = ranked["HOM"]
    assert (hom["int_dep"], hom["dom_dep"], hom["int_arr"], hom["dom_arr"]) == (2, 2, 1, 2)
    assert ranked["FAR"]["connect"] == 2 and ranked["SUN"]["connect"] == 1
    assert hom["score"] == round(math.log(6.3, 5), 3)
    assert hom["dist_home_km"] == 0.0
    assert sorted(x["rank"] for x in ranked.values()) == list(range(1, len(ranked) + 1))
    assert ranked["XXX"]["lat"] is None


def test_score_formula_all_terms(spark):
    traffic = spark.createDataFrame([("P", "FRA", 1, 2, 2, 1, 3)],
                                    "person string, iata string, int_dep long, dom_dep long, "
                                    "int_arr long, dom_arr long, connect long")
    assert ap.airport_score(traffic).first()["score"] == 1.0


def test_rank_ties_go_to_farther_airport(spark):
    scored = spark.createDataFrame([("P", "SKG", 0.617, 1100.0), ("P", "ADB", 0.617, 1300.0),
                                    ("P", "HOM", 2.0, 0.0)],
                                   "person string, iata string, score double, "
                                   "dist_home_km double")
    order = [r["iata"] for r in ap.rank_airports(scored).orderBy("rank").collect()]
    assert order == ["HOM", "ADB", "SKG"]


def test_histogram_bins_close_on_the_right(spark):
    pf = spark.createDataFrame([("P", "International", km) for km in
                                (0.0, 625.0, 625.0001, 1250.0, None)],
                               "person string, relation string, distance_km double")
    bins = {r["bin"]: r["flights"] for r in distributions.distance_histogram(pf).collect()}
    assert bins == {0: 2, 1: 2}


def test_heading_sectors(spark):
    pf = spark.createDataFrame([("P", b, 100.0) for b in
                                (22.5, -22.5, 22.5001, 180.0, -180.0, 0.0)],
                               "person string, bearing_deg double, distance_km double")
    got = {r["sector"]: r["flights"] for r in distributions.heading_rose(pf).collect()}
    assert got == {"N": 2, "NW": 1, "NE": 1, "S": 2}


def test_top_trips_break_ties_by_trip_number(spark):
    t = spark.createDataFrame([("P", 3, 100.0, "X"), ("P", 1, 100.0004, "Y"),
                               ("P", 2, 50.0, "Z"), ("Q", 9, 10.0, "W")],
                              "person string, trip int, distance_km double, route string")
    top = trips.trip_labels(trips.top_trips(t, 2)).orderBy("person", "rank").collect()
    assert [(r["person"], r["trip"]) for r in top] == [("P", 1), ("P", 3), ("Q", 9)]
    assert top[0]["title"] == "Trip #1: 100km"
    assert top[0]["label"] == "Trip 1 (100 km)\nY"


def test_paths_split_at_the_date_line_and_keep_ends(spark):
    pairs = spark.createDataFrame(
        [("KIW", "ISL", -37.0, 174.8, -17.5, -149.6), ("HOM", "HOM", 48.0, 16.0, 48.0, 16.0)],
        "dep string, arr string, dep_lat double, dep_lon double, arr_lat double, "
        "arr_lon double")
    pts = paths.great_circle_paths(pairs).collect()
    kiw = sorted((r for r in pts if r["dep"] == "KIW"), key=lambda r: r["point_no"])
    assert (kiw[0]["lat"], kiw[0]["lon"]) == (-37.0, 174.8)
    assert (kiw[-1]["lat"], kiw[-1]["lon"]) == (-17.5, -149.6)
    assert {r["segment"] for r in kiw} == {0, 1}
    segs = [r["segment"] for r in kiw]
    assert segs == sorted(segs)
    hom = [r for r in pts if r["dep"] == "HOM"]
    assert len(hom) == 2


def test_trip_bbox_is_padded_and_clamped(spark, tables_dir):
    box = {r["trip"]: r for r in ft.trip_bbox(spark, tables_dir)
           .filter("person = 'Anna'").collect()}
    assert box[2]["min_lat"] == pytest.approx(42.0) and box[2]["max_lat"] == pytest.approx(53.0)
    assert box[1]["max_lon"] <= 180.0 and box[1]["min_lat"] >= -90.0


def test_range_ring_rejects_unknown_home(spark, tables_dir):
    with pytest.raises(ValueError):
        ft.range_ring(spark, tables_dir, home="NOPE")
    ring = ft.range_ring(spark, tables_dir)
    assert ring.count() == 72 and ring.columns == ["bearing_deg", "lat", "lon"]


def test_person_flights_plan_broadcasts_airports_without_python(spark, tables_dir):
    pf = ft.person_flights(spark, tables_dir)
    plan = pf._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_report_job_writes_every_table(spark, tables_dir, scratch):
    from aerolog.plans import reports
    written = reports.write_report_tables(spark, tables_dir, scratch + "/reports", home="HOM")
    assert set(written) == {"airports", "range_ring", "route_paths", "distance_histogram",
                            "heading_rose", "top_trips", "top_trip_airports", "top_trip_paths"}
    top = spark.read.parquet(written["top_trips"])
    assert top.filter("person = 'Anna'").count() == 3
    assert spark.read.parquet(written["range_ring"]).count() == 72
