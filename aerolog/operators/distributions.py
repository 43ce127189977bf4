"""Distance histograms and heading roses per traveller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Compass sectors of 45 degrees, clockwise from north.
COMPASS_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def distance_histogram(person_flights: DataFrame, bin_km: float = 625.0) -> DataFrame:
    """Flights per traveller, relation and distance bin.

    Bins are ``bin_km`` wide from 0 and closed on the right: (0, 625] is bin
    0 and so is a distance of exactly 0. Flights without a distance are left
    out; empty bins have no row.
    """
    km = F.col("distance_km")
    b = F.greatest(F.ceil(km / float(bin_km)) - 1, F.lit(0)).cast("int")
    return (person_flights.filter(km.isNotNull())
            .groupBy("person", "relation", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("flights"))
            .withColumns({"bin_start_km": F.col("bin") * float(bin_km),
                          "bin_end_km": (F.col("bin") + 1) * float(bin_km)})
            .select("person", "relation", "bin", "bin_start_km", "bin_end_km", "flights"))


def compass_sector(bearing_deg) -> F.Column:
    """Sector index 0..7 of a bearing; sectors are centred on N, NE, ... and closed clockwise.

    A bearing of 22.5 is still N, -22.5 (337.5) is NW.
    """
    shifted = F.pmod(F.col(bearing_deg) + 22.5, F.lit(360.0))
    return F.pmod(F.ceil(shifted / 45.0) - 1, F.lit(8)).cast("int")


def heading_rose(person_flights: DataFrame) -> DataFrame:
    """Flights and mean distance per traveller and initial-heading sector.

    Flights without a bearing (unknown airports, or departure equal to
    arrival) are left out; empty sectors have no row.
    """
    labels = F.array(*[F.lit(s) for s in COMPASS_SECTORS])
    return (person_flights.filter(F.col("bearing_deg").isNotNull())
            .withColumn("sector_no", compass_sector("bearing_deg"))
            .groupBy("person", "sector_no")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("distance_km").alias("avg_distance_km"))
            .withColumn("sector", F.get(labels, F.col("sector_no")))
            .select("person", "sector_no", "sector", "flights", "avg_distance_km"))
