"""Undirected routes: airport pairs flown by each traveller, with a count per direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def canonical_routes(flights: DataFrame) -> DataFrame:
    """Add ``a`` (smaller code), ``z`` (larger code), ``route`` "a-z" and ``a2z``.

    ``a2z`` is true when the flight departs from ``a``. A flight from an
    airport to itself has ``a = z = dep`` and counts as a-to-z.
    """
    dep, arr = F.col("dep"), F.col("arr")
    a = F.when(dep <= arr, dep).otherwise(arr)
    z = F.when(dep <= arr, arr).otherwise(dep)
    return (flights.withColumns({"a": a, "z": z})
            .withColumn("route", F.concat_ws("-", "a", "z"))
            .withColumn("a2z", F.col("a") == dep))


def route_summary(person_flights: DataFrame) -> DataFrame:
    """One row per traveller and undirected airport pair.

    Counts flights each way (``a2z``, ``z2a``) and takes the distance of the
    traveller's first flight on the route (distance is symmetric, so every
    flight gives the same value). One partial aggregation; a hub route that
    carries a large share of all flights is reduced per task before the
    shuffle.
    """
    routes = canonical_routes(person_flights)
    return (routes.groupBy("person", "a", "z")
            .agg(F.min_by("distance_km", "flight_seq").alias("distance_km"),
                 F.count_if("a2z").alias("a2z"),
                 F.count(F.lit(1)).alias("n_flights"))
            .withColumn("z2a", F.col("n_flights") - F.col("a2z"))
            .withColumn("route", F.concat_ws("-", "a", "z"))
            .select("person", "a", "z", "route", "distance_km", "a2z", "z2a", "n_flights"))
