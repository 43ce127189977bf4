"""Conservation laws of the flight tables, on the whole sf0.01 and odd tables.

Every table is a regrouping of the same person flights, so its counts must
add back up to them, whatever skew or dirt the logs carry.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolog.plans import flight_tables as ft


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def pf(spark, tables_dir):
    return ft.person_flights_flat(spark, tables_dir).cache()


def _per_person(df, value):
    return {r["person"]: r["v"] for r in df.groupBy("person").agg(value.alias("v")).collect()}


def test_flight_order_is_dense_and_first_flight_never_connects(pf):
    stats = pf.groupBy("person").agg(F.count(F.lit(1)).alias("n"),
                                     F.countDistinct("flight_seq").alias("d"),
                                     F.min("flight_seq").alias("lo"),
                                     F.max("flight_seq").alias("hi")).collect()
    assert stats and all(r["n"] == r["d"] == r["hi"] and r["lo"] == 1 for r in stats)
    assert pf.filter((F.col("flight_seq") == 1) & F.col("is_connection")).count() == 0


def test_routes_add_up_to_flights(spark, tables_dir, pf):
    routes = ft.route_summary(spark, tables_dir)
    assert routes.filter(F.col("a2z") + F.col("z2a") != F.col("n_flights")).count() == 0
    assert _per_person(routes, F.sum("n_flights")) == _per_person(pf, F.count(F.lit(1)))


def test_histogram_and_rose_add_up_to_flights(spark, tables_dir, pf):
    hist = ft.distance_histogram(spark, tables_dir)
    rose = ft.heading_rose(spark, tables_dir)
    assert _per_person(hist, F.sum("flights")) == _per_person(
        pf.filter(F.col("distance_km").isNotNull()), F.count(F.lit(1)))
    assert _per_person(rose, F.sum("flights")) == _per_person(
        pf.filter(F.col("bearing_deg").isNotNull()), F.count(F.lit(1)))


def test_airport_traffic_adds_up_to_flights(spark, tables_dir, pf):
    ranking = ft.airport_ranking(spark, tables_dir)
    assert _per_person(ranking, F.sum(F.col("int_dep") + F.col("dom_dep"))) == _per_person(
        pf.filter(F.col("dep").isNotNull()), F.count(F.lit(1)))
    assert _per_person(ranking, F.sum(F.col("int_arr") + F.col("dom_arr"))) == _per_person(
        pf.filter(F.col("arr").isNotNull()), F.count(F.lit(1)))
    # Connections count at the onward flight's departure airport, when known.
    connects = _per_person(pf.filter(F.col("is_connection") & F.col("dep").isNotNull()),
                           F.count(F.lit(1)))
    assert {p: v for p, v in _per_person(ranking, F.sum("connect")).items() if v} == connects


def test_trip_distance_is_the_sum_of_its_flights(spark, tables_dir, pf):
    flights = (pf.groupBy("person", "trip")
               .agg(F.sum("distance_km").alias("km"),
                    F.count_if(F.col("distance_km").isNull()).alias("unknown")))
    trips = ft.trip_summary(spark, tables_dir).select(
        F.col("person").alias("t_person"), F.col("trip").alias("t_trip"), "distance_km")
    # Trip numbers may be missing; a missing number matches a missing number.
    joined = flights.join(trips, (F.col("person") == F.col("t_person"))
                          & F.col("trip").eqNullSafe(F.col("t_trip")), "full")
    assert joined.filter(F.col("unknown").isNull()).count() == 0
    # A trip with a flight of unknown length has no distance; any other has one.
    assert joined.filter((F.col("unknown") > 0) & F.col("distance_km").isNotNull()).count() == 0
    assert joined.filter((F.col("unknown") == 0) & F.col("distance_km").isNull()).count() == 0
    worst = (joined.filter(F.col("unknown") == 0)
             .agg(F.max(F.abs(F.col("km") - F.col("distance_km")))).first()[0])
    assert worst < 0.01


def test_merged_flights_expand_to_person_flights(spark, tables_dir, pf):
    merged = ft.merged_flights_flat(spark, tables_dir)
    assert merged.agg(F.sum("n_travellers")).first()[0] == pf.count()
