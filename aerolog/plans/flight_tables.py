"""Jobs that turn the raw tables into the per-traveller flight tables.

Every function takes the session and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver except the single
home-airport code when it is not given. All travellers are evaluated at once:
``person`` is part of every grouping and window key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.operators import airports as ap
from aerolog.operators import distributions, flights, logs, paths, rings, routes, segments, trips
from aerolog.operators import tracks as tr
from aerolog.operators.joins import broadcast_if_fits
from aerolog.plans import ingest
from aerolog.session import fresh_table_path
from aerolog.sources import sinks, tables


def airport_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned airport dimension."""
    return ap.clean_airports(tables.airports_table(spark, tables_dir))


def log_entries(spark: SparkSession, tables_dir: str, strip_zeros: bool = False) -> DataFrame:
    """Current, cleaned log lines, one per flight and traveller (repeats removed)."""
    rows = logs.clean_logs(tables.flight_log_table(spark, tables_dir), strip_zeros=strip_zeros)
    return flights.dedupe_entries(rows)


def flight_facts(spark: SparkSession, tables_dir: str, strip_zeros: bool = False) -> DataFrame:
    """One row per traveller and flight with airports, relation and geometry.

    The rows of :func:`person_flights` without their order and connection
    flag, for tables that need neither: computing the order costs two
    shuffles and a join per traveller day.
    """
    entries = log_entries(spark, tables_dir, strip_zeros)
    return flights.with_flight_facts(entries, airport_dimension(spark, tables_dir),
                                     logs.clean_logs(tables.flight_log_table(spark, tables_dir)))


def person_flights(spark: SparkSession, tables_dir: str, strip_zeros: bool = False) -> DataFrame:
    """One row per traveller and flight with airports, relation, geometry, order and connections."""
    return flights.sequence_and_connect(flight_facts(spark, tables_dir, strip_zeros))


def person_flights_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person flights with flat columns, distances rounded to 3 and bearings to 6 decimals."""
    pf = person_flights(spark, tables_dir)
    return pf.select(
        "person", "trip", "leg", "flight_seq", "flight_date", "line_no", "flight_no", "dep",
        "arr", "carrier", "registration", "aircraft_type", "sched_min", "relation",
        F.col("dep_det.country").alias("dep_country"),
        F.col("arr_det.country").alias("arr_country"),
        F.bround("distance_km", 3).alias("distance_km"),
        F.bround("bearing_deg", 6).alias("bearing_deg"), "is_connection")


def shared_flights(spark: SparkSession, tables_dir: str, strip_zeros: bool = False) -> DataFrame:
    """One row per physical flight with its travellers and joint trip key (no geometry)."""
    entries = log_entries(spark, tables_dir, strip_zeros)
    return flights.joint_trip_key(flights.merge_shared_flights(entries))


def merged_flights(spark: SparkSession, tables_dir: str, strip_zeros: bool = False) -> DataFrame:
    """One row per physical flight with its travellers, joint trip key and geometry."""
    return flights.with_flight_facts(shared_flights(spark, tables_dir, strip_zeros),
                                     airport_dimension(spark, tables_dir),
                                     logs.clean_logs(tables.flight_log_table(spark, tables_dir)))


def merged_flights_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged flights with flat columns and the number of travellers on board."""
    m = merged_flights(spark, tables_dir)
    return m.select(
        "trip_key", "leg", "flight_date", "flight_no", "dep", "arr", "carrier", "registration",
        "aircraft_type", "sched_min", "relation",
        F.size("travellers").alias("n_travellers"),
        F.array_join(F.transform("travellers", lambda t: t["person"]), ",").alias("people"))


def default_home(spark: SparkSession, tables_dir: str) -> str:
    """The airport with the most departures in the current logs (ties: smallest code)."""
    rows = logs.clean_logs(tables.flight_log_table(spark, tables_dir))
    return ap.busiest_departure_airport(rows)


def range_ring(spark: SparkSession, tables_dir: str, home: str | None = None,
               radius_km: float = 2500.0, step_deg: int = 5) -> DataFrame:
    """Points ``radius_km`` from the home airport at every ``step_deg`` of initial bearing."""
    code = default_home(spark, tables_dir) if home is None else home
    centre = ap.home_airport(airport_dimension(spark, tables_dir), code)
    ring = rings.range_rings(centre, radius_km, step_deg, "home_lat", "home_lon")
    return ring.select(F.col("bearing_deg").cast("int").alias("bearing_deg"),
                       F.col("ring_lat").alias("lat"), F.col("ring_lon").alias("lon"))


def airport_ranking(spark: SparkSession, tables_dir: str, home: str | None = None,
                    pf: DataFrame | None = None) -> DataFrame:
    """Each traveller's visited airports with traffic counts, score, distance from home and rank."""
    dim = airport_dimension(spark, tables_dir)
    code = default_home(spark, tables_dir) if home is None else home
    pf = pf if pf is not None else person_flights(spark, tables_dir)
    traffic = ap.airport_traffic(pf)
    # Distance to home is computed once per airport of the dimension, not per
    # traveller; the result has the dimension's row count, which is checked.
    dim_home = ap.distance_to_home(dim, *ap.home_coordinates(dim, code))
    scored = ap.airport_score(traffic).join(broadcast_if_fits(dim_home, dim), "iata", "left")
    ranked = ap.rank_airports(scored)
    return ranked.select(
        "person", "rank", "iata", "icao", "name", "continent", "country", "lat", "lon",
        "elevation_m", "int_dep", "dom_dep", "int_arr", "dom_arr", "connect", "score",
        F.bround("dist_home_km", 3).alias("dist_home_km"))


def route_summary(spark: SparkSession, tables_dir: str, pf: DataFrame | None = None) -> DataFrame:
    """Each traveller's undirected routes with flights per direction and distance."""
    pf = pf if pf is not None else person_flights(spark, tables_dir)
    return (routes.route_summary(pf)
            .withColumn("distance_km", F.bround("distance_km", 3)))


def leg_summary(spark: SparkSession, tables_dir: str, pf: DataFrame | None = None) -> DataFrame:
    """Each traveller's legs with route and distance."""
    pf = pf if pf is not None else person_flights(spark, tables_dir)
    return (trips.leg_summary(pf)
            .select("person", "trip", "leg", "route", "n_flights", "first_date",
                    F.bround("distance_km", 3).alias("distance_km")))


def trip_table(spark: SparkSession, tables_dir: str, pf: DataFrame | None = None) -> DataFrame:
    """Each traveller's trips (unrounded), the input of rankings and reports."""
    pf = pf if pf is not None else person_flights(spark, tables_dir)
    # One shuffle by (person, trip) serves both the leg and the trip grouping.
    return trips.trip_summary(trips.leg_summary(pf.repartition("person", "trip")))


def trip_summary(spark: SparkSession, tables_dir: str, pf: DataFrame | None = None) -> DataFrame:
    """Each traveller's trips: route in leg order, distance, airports."""
    t = trip_table(spark, tables_dir, pf)
    return t.select("person", "trip", "route", "n_legs", "n_flights", "first_date",
                    F.bround("distance_km", 3).alias("distance_km"),
                    F.array_join("airports", ",").alias("airports"))


def top_trips(spark: SparkSession, tables_dir: str, n: int = 5,
              pf: DataFrame | None = None) -> DataFrame:
    """Each traveller's ``n`` longest trips with rank and display labels."""
    t = trips.trip_labels(trips.top_trips(trip_table(spark, tables_dir, pf), n))
    return t.select("person", "rank", "trip", "route",
                    F.bround("distance_km", 3).alias("distance_km"), "label", "title")


def top_trip_airports(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Distinct airports over each traveller's ``n`` longest trips, with coordinates."""
    top = trips.top_trips(trip_table(spark, tables_dir), n)
    return trips.top_trip_airports(top, airport_dimension(spark, tables_dir))


def trip_airports(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """One row per trip airport with the traveller's statistics for that airport."""
    pf = person_flights(spark, tables_dir)
    ranked = airport_ranking(spark, tables_dir, home, pf)
    t = trip_table(spark, tables_dir, pf)
    return trips.trip_airports(t, ranked).select(
        "person", "trip", "position", "iata", "rank", "lat", "lon", "score",
        "dist_home_km")


def trip_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a page of data for every trip, clustered for looking up single trips.

    A page has the trip's title, its airports with coordinates in order of appearance and
    its map box. :func:`trip_page` reads one.
    """
    t = trips.trip_labels(trip_table(spark, tables_dir))
    dim = airport_dimension(spark, tables_dir).select("iata", "name", "lat", "lon")
    stops = (trips.trip_airport_rows(t).join(broadcast_if_fits(dim, dim), "iata", "left")
             .groupBy("person", "trip")
             .agg(F.sort_array(F.collect_list(F.struct("position", "iata", "name", "lat", "lon"))).alias("stops")))
    box = trip_map_box(spark, tables_dir)
    path = f"{out_dir.rstrip('/')}/trip_pages" if out_dir else fresh_table_path(spark, "trip-pages")
    pages = (t.select("person", "trip", "title", "route", "first_date", F.bround("distance_km", 3).alias("distance_km"))
             .join(stops, ["person", "trip"], "left").join(box, ["person", "trip"], "left"))
    sinks.write_clustered(pages, path, ["person", "trip"])
    return sinks.read_back(spark, path)


def trip_page(pages: DataFrame, trip: int, person: str | None = None) -> DataFrame:
    """The page of a traveller's trip, or of every traveller's trip with this number."""
    found = trips.trip_lookup(pages, trip)
    return found if person is None else found.filter(F.col("person") == person)


def distance_histogram(spark: SparkSession, tables_dir: str, bin_km: float = 625.0) -> DataFrame:
    """Flights per traveller, relation and 625 km distance bin."""
    return distributions.distance_histogram(flight_facts(spark, tables_dir), bin_km)


def heading_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and mean distance per traveller and initial-heading sector."""
    out = distributions.heading_rose(flight_facts(spark, tables_dir))
    return out.withColumn("avg_distance_km", F.bround("avg_distance_km", 3))


def route_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of every traveller's routes, from ``a`` to ``z``."""
    pf = person_flights(spark, tables_dir)
    out = paths.route_paths(routes.route_summary(pf), airport_dimension(spark, tables_dir))
    return out.withColumns({"lat": F.bround("lat", 6), "lon": F.bround("lon", 6)})


def trip_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of every trip in flight and vertex order."""
    pf = person_flights(spark, tables_dir)
    out = paths.trip_paths(pf, airport_dimension(spark, tables_dir))
    return out.withColumns({"lat": F.bround("lat", 6), "lon": F.bround("lon", 6)})


def pair_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle vertices of every airport pair that was flown."""
    entries = log_entries(spark, tables_dir)
    out = paths.great_circle_paths(paths.airport_pairs(entries,
                                                       airport_dimension(spark, tables_dir)))
    return out.withColumns({"lat": F.bround("lat", 6), "lon": F.bround("lon", 6)})


def trip_bbox(spark: SparkSession, tables_dir: str, pad_deg: float = 5.0) -> DataFrame:
    """Padded map box of every trip."""
    entries = log_entries(spark, tables_dir)
    out = paths.trip_bbox(entries, airport_dimension(spark, tables_dir), pad_deg)
    return out.select("person", "trip", *[F.bround(c, 6).alias(c) for c in
                                          ("min_lon", "min_lat", "max_lon", "max_lat")])


def trip_map_box(spark: SparkSession, tables_dir: str, pad_deg: float = 5.0) -> DataFrame:
    """The smallest map box of every trip; ``west`` is above ``east`` across the date line."""
    out = paths.trip_map_box(log_entries(spark, tables_dir), airport_dimension(spark, tables_dir), pad_deg)
    return out.select("person", "trip", *[F.bround(c, 6).alias(c) for c in ("west", "south", "east", "north")])


def regional_routes(spark: SparkSession, tables_dir: str,
                    box: tuple[float, float, float, float] = paths.DEFAULT_BOX) -> DataFrame:
    """The pieces of every traveller's routes that run through the regional map box.

    Paths are clipped once per airport pair, before they are joined to the routes.
    """
    ways = (log_entries(spark, tables_dir)
            .select("person", F.least("dep", "arr").alias("dep"), F.greatest("dep", "arr").alias("arr")).distinct())
    pairs = paths.airport_pairs(ways, airport_dimension(spark, tables_dir))
    pieces = paths.clip_paths(paths.great_circle_paths(pairs), box=box)
    return ways.join(pieces.hint("merge"), ["dep", "arr"]).select(
        "person", F.concat_ws("-", "dep", "arr").alias("route"), "point_no",
        *[F.bround(c, 6).alias(c) for c in ("lat", "lon", "to_lat", "to_lon")])


def top_trip_paths(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Vertices of each traveller's ``n`` longest trips, with the trip's rank."""
    pf = person_flights(spark, tables_dir)
    top = trips.top_trips(trip_table(spark, tables_dir, pf), n).select("person", "trip", "rank")
    out = paths.trip_paths(pf.join(top, ["person", "trip"], "left_semi"), airport_dimension(spark, tables_dir))
    return out.join(top, ["person", "trip"]).withColumns(
        {"lat": F.bround("lat", 6), "lon": F.bround("lon", 6)})


def regional_view(spark: SparkSession, tables_dir: str,
                  box: tuple[float, float, float, float] = paths.DEFAULT_BOX,
                  home: str | None = None) -> DataFrame:
    """Route vertices and visited airports inside the regional map box."""
    pf = person_flights(spark, tables_dir)
    dim = airport_dimension(spark, tables_dir)
    vertices = paths.viewport(paths.route_paths(routes.route_summary(pf), dim), box)
    ranked = airport_ranking(spark, tables_dir, home, pf)
    apts = paths.viewport(ranked, box)
    v = vertices.select("person", F.lit("vertex").alias("kind"), F.col("route").alias("name"),
                        "point_no", "lat", "lon", F.lit(None).cast("double").alias("score"))
    a = apts.select("person", F.lit("airport").alias("kind"), F.col("iata").alias("name"),
                    F.lit(None).cast("int").alias("point_no"), "lat", "lon", "score")
    return v.unionByName(a).withColumns({"lat": F.bround("lat", 6), "lon": F.bround("lon", 6)})


def track_file_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed track file with its trip key and cleaned flight number (null when absent)."""
    return tr.track_keys(tables.track_files_table(spark, tables_dir)).select(
        "path", "trip_key", "flight_no", "is_csv")


def flight_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged flights with the path of their recorded track, if any."""
    m = shared_flights(spark, tables_dir)
    att = tr.attach_tracks(m, tables.track_files_table(spark, tables_dir))
    return att.select("trip_key", "leg", "flight_date", "flight_no", "dep", "arr",
                      F.size("travellers").alias("n_travellers"), "track_path")


def moving_fix_table(spark: SparkSession, tables_dir: str, min_speed: int = 30) -> DataFrame:
    """Distinct moving fixes with readable positions of catalogued track files (not written)."""
    raw = tables.track_fixes_table(spark, tables_dir)
    catalog = tr.csv_catalog(tables.track_files_table(spark, tables_dir))
    return ingest.readable_moving_fixes(raw, catalog, min_speed)[0]


def nested_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every track's moving fixes as ordered arrays of bounded size."""
    return tr.nest_fixes(moving_fix_table(spark, tables_dir))


def track_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed track file with its keys and the count and span of its moving fixes."""
    out = tr.track_summary(moving_fix_table(spark, tables_dir),
                           tables.track_files_table(spark, tables_dir))
    return out.select("path", "trip_key", "flight_no", "is_csv", "n_fixes", "first_utc",
                      "last_utc", "max_altitude", "max_speed")


def track_flown_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each track file's moving fixes went, against the direct distance."""
    return tr.flown_distance(moving_fix_table(spark, tables_dir))


def flown_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and how long each tracked flight was really in the air, against its schedule.

    A track over several flights of a through service is divided among them. ``off_km`` tells
    how far the track's ends lie from the logged airports: a large value means a diversion
    or a wrong entry.
    """
    tracked = tr.tracked_flights(shared_flights(spark, tables_dir),
                                 tables.track_files_table(spark, tables_dir))
    flown = segments.flown_flights(tracked, airport_dimension(spark, tables_dir),
                                   moving_fix_table(spark, tables_dir))
    return flown.select(
        "trip_key", "leg", "flight_date", "flight_no", "dep", "arr", "track_path", "n_fixes",
        F.timestamp_seconds("first_epoch_s").alias("first_utc"), F.timestamp_seconds("last_epoch_s").alias("last_utc"),
        F.bround((F.col("last_epoch_s") - F.col("first_epoch_s")) / 60, 1).alias("flown_min"), "sched_min",
        F.bround("off_km", 3).alias("off_km"))


def trip_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded fixes of every traveller's trips, keyed for ordering by flight and time.

    Tracks attach to merged flights by joint trip key and flight number, the
    flights expand to their travellers, and the moving fixes join by track
    path. Order a trip's track by (flight_date, line_no, epoch_s).
    """
    m = shared_flights(spark, tables_dir)
    att = (tr.tracked_flights(m, tables.track_files_table(spark, tables_dir))
           .select("leg", "flight_date", "flight_no", "track_path", F.inline("travellers")))
    # One row per attached track file, listing the traveller flights it
    # belongs to (a flight's load of travellers, at most a few). Its row
    # count is bounded by the catalogued CSV files, which is what is checked
    # before it is broadcast to the fixes; the fixes are never moved for it.
    owners = (att.groupBy("track_path")
              .agg(F.collect_list(F.struct("person", "trip", "leg", "flight_date", "line_no",
                                           "flight_no")).alias("owners"))
              .withColumnRenamed("track_path", "path"))
    track_files = tables.track_files_table(spark, tables_dir)
    fixes = moving_fix_table(spark, tables_dir)
    return (fixes.join(broadcast_if_fits(owners, tr.csv_catalog(track_files)), "path")
            .select("path", "epoch_s", "utc", "lat", "lon", "altitude", "speed", "direction",
                    F.inline("owners"))
            .select("person", "trip", "leg", "flight_date", "line_no", "flight_no", "path",
                    "epoch_s", "utc", "lat", "lon", "altitude", "speed", "direction"))


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the results that need no geodesy; the tests compare the jobs with them.

TRACK_FILE_KEYS_SQL = r"""
WITH raw AS (
    SELECT path,
           nullif(regexp_extract(path, '(?:^|/)trip((?:[A-Z0-9]{4})+)/', 1), '') AS trip_key,
           nullif(regexp_extract(path, '/trip[^/]*/[^/]*?([0-9A-Z]{3,})[^/]*\.csv$', 1), '')
               AS raw_flight
    FROM track_files
)
SELECT path, trip_key,
       CASE WHEN raw_flight IS NULL THEN NULL
            ELSE substr(raw_flight, 1, 2)
                 || lpad(substr(raw_flight, 3),
                         CAST(greatest(4, length(substr(raw_flight, 3))) AS INTEGER), ' ')
       END AS flight_no,
       ends_with(path, '.csv') AS is_csv
FROM raw
"""

_LOG_ENTRIES_SQL = r"""
clean AS (
    SELECT file_name, line_no, trip, leg, flight_date,
           CASE WHEN trim(flight_no) IS NULL OR trim(flight_no) = '' THEN NULL
                ELSE substr(trim(flight_no), 1, 2)
                     || lpad(substr(trim(flight_no), 3),
                             CAST(greatest(4, length(substr(trim(flight_no), 3))) AS INTEGER), ' ')
           END AS flight_no,
           nullif(upper(trim(dep)), '') AS dep,
           nullif(upper(trim(arr)), '') AS arr,
           carrier, registration, aircraft_type,
           dur_h * 60 + dur_min AS sched_min,
           upper(substr(split_part(file_name, '_', 2), 1, 1))
               || lower(substr(split_part(file_name, '_', 2), 2)) AS person
    FROM flight_log
    WHERE regexp_matches(file_name, '^[^_/]+_[^_/]+_2\.dat$')
      AND (trip IS NOT NULL OR leg IS NOT NULL OR flight_date IS NOT NULL
           OR flight_no IS NOT NULL OR dep IS NOT NULL OR arr IS NOT NULL
           OR carrier IS NOT NULL OR dur_h IS NOT NULL OR dur_min IS NOT NULL
           OR registration IS NOT NULL OR aircraft_type IS NOT NULL)
), entries AS (
    SELECT file_name, person, trip, leg, flight_date, flight_no, dep, arr, carrier,
           registration, aircraft_type, sched_min, min(line_no) AS line_no
    FROM clean
    GROUP BY ALL
), registered AS (
    SELECT * EXCLUDE (registration),
           CASE WHEN min(registration) OVER same = max(registration) OVER same
                THEN max(registration) OVER same ELSE registration END AS registration
    FROM (SELECT *, CASE WHEN flight_date IS NULL
                         THEN concat(file_name, ':', line_no, ':', trip) END AS undated_line
          FROM entries)
    WINDOW same AS (PARTITION BY leg, flight_date, flight_no, dep, arr, carrier, aircraft_type,
                                 sched_min, undated_line)
), merged AS (
    SELECT leg, flight_date, flight_no, dep, arr, carrier, registration, aircraft_type,
           sched_min,
           CASE WHEN count(*) FILTER (WHERE trip IS NULL) = 0 THEN
           string_agg(upper(substr(person, 1, 1))
                      || CASE WHEN trip < 1000 THEN lpad(CAST(trip AS VARCHAR), 3, '0')
                              ELSE CAST(trip AS VARCHAR) END, ''
                      ORDER BY file_name DESC, person DESC, trip DESC, line_no DESC)
           END AS trip_key,
           CAST(count(*) AS INTEGER) AS n_travellers,
           string_agg(person, ',' ORDER BY file_name, person, trip, line_no) AS people
    FROM registered
    GROUP BY leg, flight_date, flight_no, dep, arr, carrier, registration, aircraft_type,
             sched_min, undated_line
)
"""

MERGED_FLIGHTS_SQL = "WITH" + _LOG_ENTRIES_SQL + r"""
SELECT m.trip_key, m.leg, m.flight_date, m.flight_no, m.dep, m.arr, m.carrier,
       m.registration, m.aircraft_type, m.sched_min,
       CASE WHEN d.country = a.country THEN 'Domestic' ELSE 'International' END AS relation,
       m.n_travellers, m.people
FROM merged m
LEFT JOIN airports d ON m.dep = d.iata
LEFT JOIN airports a ON m.arr = a.iata
"""

FLIGHT_TRACKS_SQL = "WITH" + _LOG_ENTRIES_SQL + ", keys AS (" + TRACK_FILE_KEYS_SQL + r""")
SELECT m.trip_key, m.leg, m.flight_date, m.flight_no, m.dep, m.arr, m.n_travellers,
       k.path AS track_path
FROM merged m
LEFT JOIN (SELECT * FROM keys
           WHERE is_csv AND trip_key IS NOT NULL AND flight_no IS NOT NULL) k
       ON m.trip_key = k.trip_key AND m.flight_no = k.flight_no
          AND list_contains(string_split(lower(m.people), ','), lower(split_part(k.path, '/', 1)))
"""
