"""Recorded position tracks: file keys, position parsing, filtering and attachment.

A track is one CSV file of position fixes for one flight. Fixes are kept as a
long table ordered by ``epoch_s`` within a file; nothing here collects a
track into one array, so a file of any length stays spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions import geodesy, text
from aerolog.operators.joins import broadcast_if_small

DECIMAL_NUMBER = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
POSITION = f"{DECIMAL_NUMBER},{DECIMAL_NUMBER}"

# Fixes of one nested row: about an hour of flight at a fix every few seconds.
BLOCK_FIXES = 1000

FIX_COLUMNS = ["path", "epoch_s", "utc", "callsign", "lat", "lon", "altitude", "speed",
               "direction"]


def csv_catalog(track_files: DataFrame) -> DataFrame:
    """The listed files that hold fixes: paths ending in ``.csv``."""
    return track_files.filter(F.col("path").endswith(".csv")).select("path")


def listing_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What happened to each track file between two listings.

    ``change`` is new, vanished, changed (another size or modification time) or unchanged.
    Size and time are the latest known ones.
    """
    both = before.select("path", F.struct("size_bytes", "modified_at").alias("_before")).join(
        now.select("path", F.struct("size_bytes", "modified_at").alias("_now")), "path", "full")
    change = (F.when(F.col("_before").isNull(), "new").when(F.col("_now").isNull(), "vanished")
              .when(F.col("_before").eqNullSafe(F.col("_now")), "unchanged").otherwise("changed"))
    return both.select("path", change.alias("change"), F.coalesce("_now", "_before").alias("f")).select(
        "path", "change", "f.*")


def track_keys(track_files: DataFrame, strip_zeros: bool = False) -> DataFrame:
    """Add the joint trip key and the cleaned flight number of each track file.

    The trip key comes from the ``trip<key>`` folder and is null when the
    folder does not hold whole groups of four characters (``trip057``); such
    files stay listed but never attach to a flight. ``is_csv`` marks files
    that can hold fixes.
    """
    return (track_files
            .withColumn("trip_key", text.track_trip_key(F.col("path")))
            .withColumn("flight_no",
                        text.normalize_flight_number(text.track_flight_number(F.col("path")),
                                                     strip_zeros))
            .withColumn("is_csv", F.col("path").endswith(".csv")))


def split_position(fixes: DataFrame) -> DataFrame:
    """Parse ``position`` ("lat,lon", latitude first) into double ``lat`` and ``lon``.

    A position parses only when it holds exactly one comma and both parts
    read as finite decimal numbers; otherwise ``lat`` and ``lon`` are null and
    ``position_ok`` is false. The parse runs once per row: its result passes
    through a generator, so filters on it are not rewritten into repeated
    copies of the parsing expression.
    """
    position = F.when(F.col("position").rlike(rf"\A{POSITION}\z"), F.col("position"))
    parsed = F.struct(F.trim(F.substring_index(position, ",", 1)).try_cast("double").alias("lat"),
                      F.trim(F.substring_index(position, ",", -1)).try_cast("double").alias("lon"))
    out = fixes.select("*", F.inline(F.array(parsed)))
    ok = (F.col("lat").isNotNull() & F.col("lon").isNotNull()
          & ~F.isnan("lat") & ~F.isnan("lon")
          & (F.abs("lat") != float("inf")) & (F.abs("lon") != float("inf")))
    return (out.withColumn("position_ok", ok)
            .withColumns({"lat": F.when(F.col("position_ok"), F.col("lat")),
                          "lon": F.when(F.col("position_ok"), F.col("lon"))}))


def moving_fixes(fixes: DataFrame, min_speed: int = 30) -> DataFrame:
    """Keep fixes at or above ``min_speed`` (inclusive); a null speed is dropped."""
    return fixes.filter(F.col("speed") >= min_speed)


def in_catalog(fixes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep fixes whose file is listed in the catalog (a semi-join on path)."""
    return fixes.join(catalog, "path", "left_semi")


def distinct_fixes(fixes: DataFrame) -> DataFrame:
    """One row per fix, hash-partitioned by track file.

    Repeated rows are exact copies (rows equal in path and epoch_s are equal
    everywhere), so deduplicating on all columns keeps the same rows. The
    rows are shuffled once, by ``path``: that partitioning satisfies the
    deduplication and every later grouping or join by track, and a written
    table then holds each track in one file. One file is one flight's
    track, so no key grows with the data; copies are rare, so a map-side
    pre-aggregation would save little.
    """
    return fixes.repartition("path").dropDuplicates()


def track_summary(fixes: DataFrame, track_files: DataFrame) -> DataFrame:
    """One row per listed track file with the size and span of its moving fixes.

    Files with no moving fix keep a row with ``n_fixes`` 0, so emptied or
    non-CSV files stay visible. The aggregate is partial per task before the
    shuffle, so long tracks never gather in one place.
    """
    # ``fixes`` from :func:`distinct_fixes` is already partitioned by path,
    # so this grouping adds no shuffle of the fixes.
    stats = (fixes.groupBy("path")
             .agg(F.count(F.lit(1)).alias("n_fixes"),
                  F.min("utc").alias("first_utc"),
                  F.max("utc").alias("last_utc"),
                  F.max("altitude").alias("max_altitude"),
                  F.max("speed").alias("max_speed")))
    keyed = track_keys(track_files).select("path", "trip_key", "flight_no", "is_csv")
    return (keyed.join(stats, "path", "left")
            .withColumn("n_fixes", F.coalesce("n_fixes", F.lit(0)).cast("long")))


def nest_fixes(fixes: DataFrame, block_fixes: int = BLOCK_FIXES) -> DataFrame:
    """Tracks as rows of at most ``block_fixes`` fixes each, in order of time.

    ``fixes`` come from :func:`distinct_fixes`. Columns: path, block_no (from 0), and the
    array ``fixes`` with all other columns. However long a track is, no row outgrows the
    block; read by (path, block_no), the arrays give back the whole track in order.
    """
    order = Window.partitionBy("path").orderBy("epoch_s")
    fix = F.struct("epoch_s", *(c for c in fixes.columns if c not in ("path", "epoch_s")))
    number = F.floor((F.row_number().over(order) - 1) / block_fixes).cast("int")
    return (fixes.withColumn("block_no", number).groupBy("path", "block_no")
            .agg(F.sort_array(F.collect_list(fix)).alias("fixes")))


def flown_distance(fixes: DataFrame) -> DataFrame:
    """How far each track went, against the direct way from its first to its last fix.

    ``fixes`` are distinct and readable (path, epoch_s, lat, lon, altitude).
    Neighbours in time are joined by WGS84 geodesics, also across gaps. One
    fix gives 0 km twice and no ``detour``. A window holds one track file.
    """
    order = Window.partitionBy("path").orderBy("epoch_s", "lat", "lon")

    def way(lat: str, lon: str, to_lat: str, to_lon: str) -> F.Column:
        return geodesy.inverse_geodesic(F.col(lat), F.col(lon), F.col(to_lat), F.col(to_lon))

    steps = fixes.select("path", "epoch_s", "lat", "lon", "altitude",
                         F.lag("lat").over(order).alias("_lat"),
                         F.lag("lon").over(order).alias("_lon"))
    fix = F.struct("epoch_s", "lat", "lon")
    tracks = (steps.withColumn("_m", way("_lat", "_lon", "lat", "lon")["distance_m"])
              .groupBy("path").agg(F.coalesce(F.sum("_m") / 1000, F.lit(0.0)).alias("flown_km"),
                                   F.max("altitude").alias("max_altitude"),
                                   F.min(fix).alias("_first"), F.max(fix).alias("_last")))
    direct = way("_first.lat", "_first.lon", "_last.lat", "_last.lon")["distance_m"] / 1000
    return tracks.withColumn("direct_km", direct).select(
        "path", "flown_km", "direct_km",
        F.when(F.col("direct_km") > 0, F.col("flown_km") / F.col("direct_km")).alias("detour"),
        "max_altitude")


def _track_owners(track_files: DataFrame) -> DataFrame:
    """track_path of every attachable track with its joint trip key, flight number and uploader."""
    return (track_keys(track_files).filter("is_csv")
            .select("trip_key", "flight_no", F.col("path").alias("track_path"),
                    F.lower(F.split_part("path", F.lit("/"), F.lit(1))).alias("_who"))
            .filter("trip_key IS NOT NULL AND flight_no IS NOT NULL"))


def _aboard() -> F.Column:
    return F.array_distinct(F.transform("travellers", lambda t: F.lower(t["person"])))


def tracked_flights(flights: DataFrame, track_files: DataFrame) -> DataFrame:
    """The merged flights that have a track, one row per flight and ``track_path``.

    A track belongs to a flight with its joint trip key and flight number, if
    the traveller whose folder holds it is on board: other travellers may share
    the initial, trip number and flight. A track of a through service belongs to all
    its flights; :func:`aerolog.operators.segments.flown_flights` divides it.
    """
    return (flights.withColumn("_who", F.explode(_aboard()))
            .join(_track_owners(track_files), ["trip_key", "flight_no", "_who"])
            # Through a generator, so that conditions on the parsed path are not
            # repeated on every fix that is joined by it.
            .select(*flights.columns, F.explode(F.array("track_path")).alias("track_path")))


def attach_tracks(flights: DataFrame, track_files: DataFrame) -> DataFrame:
    """All merged flights with their tracks, as :func:`tracked_flights` finds them.

    Flights without a track keep one row with a null ``track_path``; tracks without a
    flight drop out.
    """
    found = (flights.withColumn("_who", F.explode_outer(_aboard()))
             .join(_track_owners(track_files), ["trip_key", "flight_no", "_who"], "left")
             .groupBy(*flights.columns).agg(F.collect_set("track_path").alias("_tracks")))
    return found.withColumn("track_path", F.explode_outer("_tracks")).drop("_tracks")


# The fix ingest writes one table partitioned by destination: moving fixes
# with a readable position, and the quarantine of unreadable positions.
DESTINATION_COLUMN = "table"
FIX_TABLE = "fixes"
QUARANTINE_TABLE = "quarantine"

QUARANTINE_COLUMNS = ["path", "epoch_s", "utc", "callsign", "position", "altitude", "speed",
                      "direction", "reason"]


def tagged_fixes(raw_fixes: DataFrame, catalog: DataFrame, min_speed: int = 30) -> DataFrame:
    """Catalogued fixes bound for either table, tagged with their destination, repeats included.

    Moving fixes (speed at least ``min_speed``) with a readable position go
    to ``fixes`` with their parsed lat and lon; rows whose position cannot
    be read go to ``quarantine`` with the raw position and a reason,
    whatever their speed. Nothing is shuffled, unless the listing is too
    large for the catalog semi-join to broadcast it.
    """
    listed = in_catalog(raw_fixes, broadcast_if_small(catalog))
    parsed = split_position(listed)
    ok = F.col("position_ok")
    kept = parsed.filter(~ok | (F.col("speed") >= min_speed))
    reason = (F.when(F.col("position").isNull(), "missing position")
              .otherwise("unreadable position"))
    return kept.select(
        *FIX_COLUMNS,
        F.when(~ok, F.col("position")).alias("position"),
        F.when(~ok, reason).alias("reason"),
        F.when(ok, F.lit(FIX_TABLE)).otherwise(F.lit(QUARANTINE_TABLE))
        .alias(DESTINATION_COLUMN))


def routed_fixes(raw_fixes: DataFrame, catalog: DataFrame, min_speed: int = 30) -> DataFrame:
    """The rows of :func:`tagged_fixes`, each once.

    Everything else is dropped before the shuffle that removes repeats, so the
    shuffle carries only rows that are kept.
    """
    return distinct_fixes(tagged_fixes(raw_fixes, catalog, min_speed))
