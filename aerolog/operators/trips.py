"""Legs and trips per traveller: routes, distances, rankings and labels.

A leg holds one or more consecutive flights and a trip one or more legs, so
the lists collected per leg and per trip are as long as the route they
describe; they never span a traveller's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.operators.joins import broadcast_if_small


def _sum_or_null(col: str) -> F.Column:
    """Sum that is null as soon as one input is null (an unknown distance)."""
    return F.when(F.count_if(F.col(col).isNull()) == 0, F.sum(col))


def leg_summary(person_flights: DataFrame) -> DataFrame:
    """One row per traveller, trip and leg.

    ``route`` is the first departure followed by every arrival, in flight
    order, joined by "-"; ``stops`` holds the same codes as an array.
    ``distance_km`` sums the leg's flights.
    """
    flights = F.array_sort(F.collect_list(F.struct("flight_seq", "dep", "arr")))
    legs = (person_flights.groupBy("person", "trip", "leg")
            .agg(flights.alias("_fl"),
                 _sum_or_null("distance_km").alias("distance_km"),
                 F.count(F.lit(1)).alias("n_flights"),
                 F.min("flight_date").alias("first_date"),
                 F.min("flight_seq").alias("first_seq")))
    stops = F.concat(F.array(F.col("_fl")[0]["dep"]), F.transform("_fl", lambda x: x["arr"]))
    return (legs.withColumn("stops", stops)
            .withColumn("route", F.concat_ws("-", "stops"))
            .drop("_fl"))


def trip_summary(legs: DataFrame) -> DataFrame:
    """One row per traveller and trip.

    Leg routes are joined by ", " in leg-letter order; ``airports`` lists the
    trip's distinct airports in order of first appearance; ``distance_km``
    sums the legs (null if any flight distance is unknown).
    """
    parts = F.array_sort(F.collect_list(F.struct("leg", "route", "stops")))
    trips = (legs.groupBy("person", "trip")
             .agg(parts.alias("_legs"),
                  _sum_or_null("distance_km").alias("distance_km"),
                  F.count(F.lit(1)).alias("n_legs"),
                  F.sum("n_flights").alias("n_flights"),
                  F.min("first_date").alias("first_date")))
    return (trips
            .withColumn("route", F.array_join(F.transform("_legs", lambda x: x["route"]), ", "))
            .withColumn("airports", F.array_distinct(
                F.flatten(F.transform("_legs", lambda x: x["stops"]))))
            .drop("_legs"))


def rank_trips(trips: DataFrame) -> DataFrame:
    """Add ``rank``: 1 for each traveller's longest trip; ties go to the lower trip number.

    Distances are compared at 3 decimals so summation noise cannot break ties.
    """
    w = Window.partitionBy("person").orderBy(
        F.desc_nulls_last(F.bround("distance_km", 3)), F.asc("trip"))
    return trips.withColumn("rank", F.row_number().over(w))


def top_trips(trips: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` longest trips of each traveller, without extra rows for ties.

    The rank filter directly follows the window, so Spark limits each
    traveller's rows per task before the shuffle (a window group limit) and
    a traveller with many trips sends only ``n`` rows per task.
    """
    return rank_trips(trips).filter(F.col("rank") <= n)


def trip_labels(trips: DataFrame) -> DataFrame:
    """Add ``label`` ("Trip 7 (12,345 km)" newline route) and ``title`` ("Trip #7: 12,345km").

    An unknown distance is left out.
    """
    km = F.format_number(F.bround("distance_km", 0), 0)
    return trips.withColumns({
        "label": F.concat(F.format_string("Trip %d", "trip"),
                          F.coalesce(F.concat(F.lit(" ("), km, F.lit(" km)")), F.lit("")),
                          F.lit("\n"), F.col("route")),
        "title": F.concat(F.format_string("Trip #%d", "trip"),
                          F.coalesce(F.concat(F.lit(": "), km, F.lit("km")), F.lit(""))),
    })


def trip_lookup(trips: DataFrame, trip: int) -> DataFrame:
    """The rows of one trip number (one per traveller who has it)."""
    return trips.filter(F.col("trip") == trip)


def trip_airport_rows(trips: DataFrame) -> DataFrame:
    """One row per trip and airport, with the airport's position in the trip."""
    return trips.select("person", "trip",
                        F.posexplode("airports").alias("position", "iata"))


def trip_airports(trips: DataFrame, ranked_airports: DataFrame) -> DataFrame:
    """Each trip's airports with the traveller's statistics for them."""
    rows = trip_airport_rows(trips)
    return rows.join(ranked_airports, ["person", "iata"], "left")


def top_trip_airports(top: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct airports over each traveller's top trips, with coordinates."""
    codes = trip_airport_rows(top).select("person", "iata").distinct()
    coords = airports.select("iata", "lat", "lon")
    return codes.join(broadcast_if_small(coords), "iata", "left")
