"""Dividing tracks of through services among the flights they cover.

A through service keeps its number over several flights, so travellers log several
entries for one recorded track. The track is cut where the aircraft stood, and each
part goes to the flight whose airports it connects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions import geodesy

# A stop: at least this long without a moving fix, and no farther than a taxiing
# aircraft gets in that time. Gaps in reception are longer ways.
STOP_SECONDS = 900
TAXI_KNOTS = 30
KNOT_KM_PER_SECOND = 1.852 / 3600


def _km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Distance on a sphere, near enough for telling places apart."""
    return geodesy.spherical_central_angle(lat, lon, to_lat, to_lon) * (geodesy.MEAN_RADIUS_M / 1000)


def cut_at_stops(fixes: DataFrame, stop_seconds: int = STOP_SECONDS) -> DataFrame:
    """Add ``part`` to distinct moving fixes: 1, 2, ... between the stops of each track."""
    order = Window.partitionBy("path").orderBy("epoch_s")
    waited = F.col("epoch_s") - F.lag("epoch_s").over(order)
    went = _km(F.lag("lat").over(order), F.lag("lon").over(order), F.col("lat"), F.col("lon"))
    stopped = (waited >= stop_seconds) & (went <= waited * (TAXI_KNOTS * KNOT_KM_PER_SECOND))
    return (fixes.withColumn("_stopped", F.coalesce(stopped, F.lit(False)).cast("int"))
            .withColumn("part", (F.sum("_stopped").over(order) + 1).cast("int")).drop("_stopped"))


def track_parts(fixes: DataFrame) -> DataFrame:
    """path, part, n_fixes, and the ``first`` and ``last`` fix (epoch_s, lat, lon) of every part."""
    fix = F.struct("epoch_s", "lat", "lon")
    return cut_at_stops(fixes).groupBy("path", "part").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.min(fix).alias("first"), F.max(fix).alias("last"))


def flown_flights(tracked: DataFrame, airports: DataFrame, fixes: DataFrame) -> DataFrame:
    """Each tracked flight with the part of the track that is its own.

    ``tracked`` comes from :func:`aerolog.operators.tracks.tracked_flights`, ``airports``
    has iata, lat and lon. A part belongs to the flight from whose departure to whose
    arrival airport it leads most closely; between flights of the same way, to the one
    nearest in date. Several parts of one flight, as after a stop that nobody logged,
    count together. Adds ``first_epoch_s``, ``last_epoch_s``, ``n_fixes`` and ``off_km``,
    how far the part's ends lie from the airports in all (null if one is unknown).
    Flights without a part of their own drop out.
    """
    def place(end: str) -> DataFrame:
        return airports.select(F.col("iata").alias(end), F.struct("lat", "lon").alias(f"_{end}"))

    def off() -> Column:
        return (_km(F.col("first.lat"), F.col("first.lon"), F.col("_dep.lat"), F.col("_dep.lon"))
                + _km(F.col("last.lat"), F.col("last.lon"), F.col("_arr.lat"), F.col("_arr.lon")))

    flights = tracked.join(place("dep"), "dep", "left").join(place("arr"), "arr", "left")
    days = F.abs(F.datediff(F.timestamp_seconds("first.epoch_s").cast("date"), "flight_date"))
    # Nulls would come first.
    closeness = F.struct(off().isNull(), off(), days.isNull(), days, "leg", "dep", "arr")
    own = (track_parts(fixes).withColumnRenamed("path", "track_path").join(flights, "track_path")
           .groupBy("track_path", "part", "first", "last", "n_fixes")
           .agg(F.min_by(F.struct(*(c for c in flights.columns if c != "track_path")), closeness).alias("flight")))
    return (own.groupBy("track_path", "flight")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_fixes").alias("n_fixes"))
            .select("flight.*", "track_path", "first", "last", "n_fixes").withColumn("off_km", off())
            .select(*tracked.columns, F.col("first.epoch_s").alias("first_epoch_s"),
                    F.col("last.epoch_s").alias("last_epoch_s"), "n_fixes", "off_km"))
