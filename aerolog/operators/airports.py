"""The airport dimension and the per-traveller airport statistics.

Airports are a fixed-size dimension, so every join against it broadcasts
behind a row-count check. Per-traveller statistics are built from one pass
over flight endpoints with partial aggregation, so a hub that takes a large
share of all flights never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions import geodesy, text

# Score weights for international and domestic departures and arrivals and for
# connections, plus the logarithm base; the score is rounded to 3 places.
SCORE_WEIGHTS = {"int_dep": 0.7, "dom_dep": 0.6, "int_arr": 1.0, "dom_arr": 0.85,
                 "connect": -0.25}
SCORE_BASE = 5.0

AIRPORT_COLUMNS = ["iata", "icao", "name", "continent", "country", "lat", "lon",
                   "elevation_m"]


def clean_airports(airports: DataFrame) -> DataFrame:
    """Cleaned dimension: tidy names and elevation in metres.

    Names lose surrounding spaces and a stray trailing '",'. Elevation in feet
    becomes ``elevation_m`` (feet x 0.3048). The literal continent code "NA"
    (North America) is kept as a value; other columns are copied unchanged.
    """
    return airports.select(
        "iata", "icao",
        text.clean_airport_name(F.col("name")).alias("name"),
        "continent", "country", "lat", "lon",
        (F.col("elevation_ft") * 0.3048).alias("elevation_m"))


def airport_details(airports: DataFrame) -> DataFrame:
    """``(iata, details)`` with the airport's other attributes nested in a struct."""
    return airports.select(
        "iata",
        F.struct(*[c for c in AIRPORT_COLUMNS if c != "iata"]).alias("details"))


def home_airport(airports: DataFrame, home: str) -> DataFrame:
    """One-row frame ``(home, home_lat, home_lon)`` for the given code.

    The code is looked up in the whole dimension; an unknown code raises.
    """
    row = (airports.filter(F.col("iata") == home)
           .select(F.col("iata").alias("home"), F.col("lat").alias("home_lat"),
                   F.col("lon").alias("home_lon")))
    if row.limit(1).count() == 0:
        raise ValueError(f"home airport {home!r} is not in the airport table")
    return row


def busiest_departure_airport(flight_rows: DataFrame) -> str:
    """Code with the most departures in the log rows; ties go to the smallest code.

    The count is a partial aggregate per airport; only the single winning
    code reaches the driver.
    """
    best = (flight_rows.filter(F.col("dep").isNotNull())
            .groupBy("dep").count()
            .orderBy(F.desc("count"), F.asc("dep"))
            .limit(1).collect())
    if not best:
        raise ValueError("no departures in the flight log; give the home airport")
    return best[0]["dep"]


def airport_traffic(person_flights: DataFrame) -> DataFrame:
    """Per traveller and visited airport: departures, arrivals and connections.

    Each flight contributes its two endpoints; one grouping counts
    international and domestic departures and arrivals, and connections by
    the departure airport of the onward flight. Every visited airport gets a
    row, with zero counts where nothing applies.
    """
    ends = person_flights.select(
        "person", "relation", "is_connection",
        F.inline(F.array(
            F.struct(F.col("dep").alias("iata"), F.lit(True).alias("is_dep")),
            F.struct(F.col("arr").alias("iata"), F.lit(False).alias("is_dep")))))
    intl = F.col("relation") == "International"
    dom = F.col("relation") == "Domestic"
    dep, arr = F.col("is_dep"), ~F.col("is_dep")
    return (ends.filter(F.col("iata").isNotNull())
            .groupBy("person", "iata")
            .agg(F.count_if(dep & intl).alias("int_dep"),
                 F.count_if(dep & dom).alias("dom_dep"),
                 F.count_if(arr & intl).alias("int_arr"),
                 F.count_if(arr & dom).alias("dom_arr"),
                 F.count_if(dep & F.coalesce("is_connection", F.lit(False))).alias("connect")))


def airport_score(traffic: DataFrame, weights: dict[str, float] | None = None,
                  base: float = SCORE_BASE) -> DataFrame:
    """Add ``score``: log to ``base`` of the weighted counts plus one, rounded half-even to 3."""
    w = {**SCORE_WEIGHTS, **(weights or {})}
    weighted = sum((F.col(k) * float(v) for k, v in w.items()), F.lit(0.0)) + 1.0
    return traffic.withColumn("score", F.bround(F.log(float(base), weighted), 3))


def home_coordinates(airports: DataFrame, home: str) -> tuple[float, float]:
    """Latitude and longitude of the home airport; an unknown code raises.

    Only the one matching row reaches the driver.
    """
    rows = airports.filter(F.col("iata") == home).select("lat", "lon").limit(1).collect()
    if not rows:
        raise ValueError(f"home airport {home!r} is not in the airport table")
    return float(rows[0]["lat"]), float(rows[0]["lon"])


def distance_to_home(df: DataFrame, home_lat: float, home_lon: float) -> DataFrame:
    """Add ``dist_home_km``: ellipsoidal km from each row's lat/lon to the home point.

    The home point enters as two literals, so no join is needed.
    """
    g = geodesy.inverse_geodesic(F.col("lat"), F.col("lon"), F.lit(float(home_lat)),
                                 F.lit(float(home_lon)))
    return df.select("*", F.inline(F.array(F.struct(
        (g["distance_m"] / 1000.0).alias("dist_home_km")))))


def rank_airports(scored: DataFrame) -> DataFrame:
    """Number each traveller's airports by score, then by distance from home, both descending.

    A traveller visits at most every airport of the fixed-size dimension, so
    one window partition never holds more rows than the dimension.
    """
    w = (Window.partitionBy("person")
         .orderBy(F.desc("score"), F.desc_nulls_last("dist_home_km"), F.asc("iata")))
    return scored.withColumn("rank", F.row_number().over(w))
