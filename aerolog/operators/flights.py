"""Flights: merging shared journeys, enrichment, geometry, order and connections.

Two shapes exist. *Merged flights* hold one row per physical flight with the
list of travellers on it; they carry the joint trip key that names track
folders. *Person flights* hold one row per traveller and flight and feed all
per-traveller tables. Merging and expanding again returns the person rows,
so per-traveller tables are built from the logs directly and skip the merge.

Nothing here uses a window over a whole traveller: a heavy traveller would
put all of their rows into one task. Order is computed per traveller and
calendar day, and only the per-day summary (at most one row per day) is
windowed per traveller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions import geodesy
from aerolog.operators.airports import airport_details
from aerolog.operators.joins import (DEFAULT_BROADCAST_ROWS, broadcast_if_small,
                                     left_join_stored)
from aerolog.operators.paths import airport_pairs
from aerolog.session import fresh_table_path

# The fields that identify one physical flight across travellers' logs.
MERGE_KEYS = ["leg", "flight_date", "flight_no", "dep", "arr", "carrier", "registration",
              "aircraft_type", "sched_min"]


def dedupe_entries(logs: DataFrame) -> DataFrame:
    """One row per flight in a traveller's log.

    A flight entered twice (same trip and same nine flight fields) keeps its
    first line. The grouping aggregates partially before the shuffle.
    """
    keys = ["file_name", "person", "trip", *MERGE_KEYS]
    return logs.groupBy(*keys).agg(F.min("line_no").alias("line_no"))


def enrich_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Attach ``dep_det`` and ``arr_det``: the airport attributes of each end.

    The dimension is joined twice with a left join, broadcast when its row
    count allows; unknown codes give null details.
    """
    det = broadcast_if_small(airport_details(airports))
    dep = det.select(F.col("iata").alias("_dep_iata"), F.col("details").alias("dep_det"))
    arr = det.select(F.col("iata").alias("_arr_iata"), F.col("details").alias("arr_det"))
    return (flights.join(dep, flights["dep"] == dep["_dep_iata"], "left")
            .join(arr, F.col("arr") == arr["_arr_iata"], "left")
            .drop("_dep_iata", "_arr_iata"))


def classify_relation(flights: DataFrame) -> DataFrame:
    """``relation``: Domestic when both ends share a country, else International.

    An unknown airport or country counts as International.
    """
    same = F.coalesce(F.col("dep_det.country") == F.col("arr_det.country"), F.lit(False))
    return flights.withColumn("relation", F.when(same, "Domestic").otherwise("International"))


def pair_geometry(pairs: DataFrame) -> DataFrame:
    """Distance and bearing per (dep, arr) pair with coordinates.

    ``pairs`` holds dep, arr, dep_lat, dep_lon, arr_lat, arr_lon. The
    geodesic is evaluated once per row: the result struct is expanded with a
    generator, which the optimizer never inlines into its consumers.
    """
    g = geodesy.inverse_geodesic(F.col("dep_lat"), F.col("dep_lon"),
                                 F.col("arr_lat"), F.col("arr_lon"))
    return (pairs.select("dep", "arr", F.inline(F.array(g)))
            .select("dep", "arr", (F.col("distance_m") / 1000.0).alias("distance_km"),
                    F.col("azimuth_deg").alias("bearing_deg")))


def flight_geometry(flights: DataFrame, airports: DataFrame, pairs_from: DataFrame | None = None,
                    max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``distance_km`` and ``bearing_deg`` on the WGS84 ellipsoid.

    The geodesic is computed once per distinct airport pair, whose number is
    bounded by the square of the airport dimension however many flights there
    are. The pairs are written to a table first, so they are computed once and
    their count is known before they are joined back. ``pairs_from`` may name
    rows with the same pairs that are cheaper to compute, such as the log lines.
    Unknown airports give nulls.
    """
    spark = flights.sparkSession
    geo = pair_geometry(airport_pairs(flights if pairs_from is None else pairs_from, airports))
    path = fresh_table_path(spark, "pair-geometry")
    geo.write.mode("errorifexists").parquet(path)
    return left_join_stored(flights, spark.read.schema(geo.schema).parquet(path), ["dep", "arr"],
                            max_rows)


def with_flight_facts(flights: DataFrame, airports: DataFrame,
                      pairs_from: DataFrame | None = None) -> DataFrame:
    """Enrichment, relation and geometry in one step (see :func:`flight_geometry`)."""
    return flight_geometry(classify_relation(enrich_airports(flights, airports)), airports,
                           pairs_from)


def merge_shared_flights(entries: DataFrame) -> DataFrame:
    """One row per physical flight, with the travellers who logged it.

    Entries of one date that agree in all other flight fields (a missing value
    equals a missing value) are one flight. So are entries that differ only in
    that some lack the registration, unless the others know different ones.
    Entries without a date are never merged with another log line.
    ``travellers`` lists (file_name, person, trip, line_no) sorted by log file
    name. A merged group is one aircraft's load, so the collected list stays
    small however large the logs grow.
    """
    keys = [k for k in MERGE_KEYS if k != "registration"]
    undated = F.when(F.col("flight_date").isNull(), F.struct("file_name", "line_no", "trip"))
    traveller = F.struct("file_name", "person", "trip", "line_no", "registration")
    groups = entries.groupBy(*keys, undated.alias("_line")).agg(
        F.array_sort(F.collect_list(traveller)).alias("_all"),
        F.collect_set("registration").alias("_known"))
    one = F.size("_known") <= 1
    split = groups.select("*", F.explode(
        F.when(one, F.array(F.try_element_at("_known", F.lit(1))))
        .otherwise(F.concat("_known", F.array(F.lit(None).cast("string"))))).alias("registration"))
    own = F.filter("_all", lambda t: one | t["registration"].eqNullSafe(F.col("registration")))
    return (split.withColumn("travellers", F.transform(own, lambda t: F.struct(
                *(t[c].alias(c) for c in ("file_name", "person", "trip", "line_no")))))
            .where(F.size("travellers") > 0).select(*MERGE_KEYS, "travellers"))


def joint_trip_key(merged: DataFrame) -> DataFrame:
    """Add ``trip_key``: each traveller's initial and three-digit trip number.

    Travellers appear in reverse log-file order, e.g. "B012A003" for a flight
    that the A... log lists as trip 3 and the B... log as trip 12. The key is
    null when a traveller's trip number is missing, since it cannot name a
    track folder then.
    """
    def part(t):
        return F.format_string("%s%03d", F.upper(F.substring(t["person"], 1, 1)), t["trip"])

    missing = F.exists("travellers", lambda t: t["trip"].isNull())
    key = F.array_join(F.transform(F.reverse("travellers"), part), "")
    return merged.withColumn("trip_key", F.when(~missing, key))


def person_flights_from_merged(merged: DataFrame, person: str | None = None) -> DataFrame:
    """Expand merged flights to one row per traveller, optionally for one person."""
    out = merged.select("*", F.inline("travellers")).drop("travellers")
    if person is not None:
        out = out.filter(F.col("person") == person)
    return out


def sequence_and_connect(pf: DataFrame) -> DataFrame:
    """Add ``flight_seq`` and ``is_connection`` to person flights.

    ``flight_seq`` numbers a traveller's flights by date, then by position in
    their log. ``is_connection`` is true when the traveller's previous flight
    belongs to the same trip and leg (whatever the airports or layover).

    The work is split by (person, day): rows are ordered inside each day, and
    a per-day summary (count and last trip/leg) is windowed per traveller to
    give the offset and the previous flight of each day's first row. A
    traveller's summary has at most one row per calendar day, so no window
    partition grows with the number of flights.
    """
    # Day key without nulls (a missing date sorts after every real one), so the
    # per-day window's partitioning also serves the join back below.
    pf = pf.withColumn("_day", F.coalesce("flight_date", F.lit("9999-12-31").cast("date")))
    order = [F.asc("file_name"), F.asc("line_no")]
    w_day = Window.partitionBy("person", "_day").orderBy(*order)
    tl = F.struct("trip", "leg")
    rows = (pf.withColumn("_rn", F.row_number().over(w_day))
            .withColumn("_prev", F.lag(tl).over(w_day)))
    days = (pf.groupBy("person", "_day")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.max_by(tl, F.struct("file_name", "line_no")).alias("_last")))
    w_person = Window.partitionBy("person").orderBy("_day")
    days = (days.withColumn("_before", F.coalesce(
                F.sum("_n").over(w_person.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0)))
            .withColumn("_prev_day", F.lag("_last").over(w_person))
            .drop("_n", "_last"))
    joined = rows.join(days, ["person", "_day"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_day")).otherwise(F.col("_prev"))
    same = (prev["trip"].eqNullSafe(F.col("trip")) & prev["leg"].eqNullSafe(F.col("leg")))
    return (joined
            .withColumn("flight_seq", (F.col("_before") + F.col("_rn")).cast("long"))
            .withColumn("is_connection", prev.isNotNull() & same)
            .drop("_day", "_rn", "_prev", "_before", "_prev_day"))
