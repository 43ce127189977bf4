"""Great-circle paths as long vertex tables, and the tables built from them.

A path belongs to an airport pair, not to a flight: it is computed once per
distinct (dep, arr) pair and joined to routes or trips when they need it.
Each vertex row carries ``point_no`` (order along the path) and ``segment``
(incremented where the path crosses the antimeridian), so drawing code can
break the line there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions import geodesy
from aerolog.operators.joins import broadcast_if_small

# Vertex density: intermediate points per tenfold increase in distance (km).
DEFAULT_DENSITY = 25

# Box of the regional map: longitude -12..54, latitude 29..71.
DEFAULT_BOX = (-12.0, 54.0, 29.0, 71.0)


def airport_pairs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct (dep, arr) pairs of the flights, with both ends' coordinates.

    The distinct runs as a partial aggregation, so a hub pair is reduced in
    every task before the shuffle. Pairs with an unknown airport drop out.
    """
    pairs = flights.select("dep", "arr").filter("dep IS NOT NULL AND arr IS NOT NULL").distinct()
    coords = broadcast_if_small(airports.select("iata", "lat", "lon"))
    d = coords.select(F.col("iata").alias("dep"), F.col("lat").alias("dep_lat"),
                      F.col("lon").alias("dep_lon"))
    a = coords.select(F.col("iata").alias("arr"), F.col("lat").alias("arr_lat"),
                      F.col("lon").alias("arr_lon"))
    return pairs.join(d, "dep").join(a, "arr")


def great_circle_paths(pairs: DataFrame, density: int = DEFAULT_DENSITY) -> DataFrame:
    """Vertices of the spherical great circle from dep to arr for each pair.

    A path of ``km`` kilometres gets ``n = round(density * log10(km))``
    (at least 1) evenly spaced intermediate vertices plus both ends, which
    are copied exactly. Coincident ends give two vertices; exactly
    antipodal ends, where the great circle is undefined, give none.
    Columns: dep, arr, rel ("DEP-ARR"), point_no, lat, lon, segment.
    """
    ang = geodesy.spherical_central_angle(F.col("dep_lat"), F.col("dep_lon"),
                                          F.col("arr_lat"), F.col("arr_lon"))
    g = geodesy.inverse_geodesic(F.col("dep_lat"), F.col("dep_lon"),
                                 F.col("arr_lat"), F.col("arr_lon"))
    base = (pairs.withColumn("_ang", ang)
            .withColumn("_km", g["distance_m"] / 1000.0)
            .filter((F.col("_ang") == 0) | (F.sin("_ang") > 1e-12))
            .withColumn("_n", F.when(F.col("_ang") == 0, F.lit(0)).otherwise(
                F.greatest(F.lit(1), F.bround(float(density) * F.log10(
                    F.greatest(F.col("_km"), F.lit(1e-9))), 0).cast("int")))))
    # Pairs are shuffled before they become about a hundred vertices each, not after. The fixed
    # number keeps these few small rows from being put into one task, which vertices would outgrow.
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = base.repartition(parts, "dep", "arr")
    pts = base.select("*", F.explode(F.sequence(F.lit(0), F.col("_n") + 1)).alias("point_no"))
    t = F.col("point_no") / (F.col("_n") + 1)
    ilat, ilon = geodesy.interpolate_great_circle(F.col("dep_lat"), F.col("dep_lon"),
                                                  F.col("arr_lat"), F.col("arr_lon"),
                                                  F.col("_ang"), t)
    first, last = F.col("point_no") == 0, F.col("point_no") == F.col("_n") + 1
    pts = pts.withColumns({
        "lat": F.when(first, F.col("dep_lat")).when(last, F.col("arr_lat")).otherwise(ilat),
        "lon": F.when(first, F.col("dep_lon")).when(last, F.col("arr_lon")).otherwise(ilon),
    })
    return split_antimeridian(
        pts.select("dep", "arr", F.concat_ws("-", "dep", "arr").alias("rel"), "point_no",
                   "lat", "lon"))


def split_antimeridian(paths: DataFrame, keys: tuple[str, ...] = ("dep", "arr")) -> DataFrame:
    """Add ``segment``: 0 at the start, plus one after each jump of more than 180 degrees.

    The window holds one path (about a hundred vertices), never more.
    """
    w = Window.partitionBy(*keys).orderBy("point_no")
    jump = (F.abs(F.col("lon") - F.lag("lon").over(w)) > 180).cast("int")
    return (paths.withColumn("_jump", F.coalesce(jump, F.lit(0)))
            .withColumn("segment", F.sum("_jump").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
            .drop("_jump"))


def route_paths(routes: DataFrame, airports: DataFrame,
                density: int = DEFAULT_DENSITY) -> DataFrame:
    """Vertices of every traveller's routes, each running from ``a`` to ``z``.

    Paths are computed once per distinct pair (the spherical path from a to
    z is the reverse of the one from z to a) and joined to the routes. The
    vertices lie sorted by pair, so a merge join moves the routes only. They
    are never broadcast: Spark would judge their size by the number of pairs.
    """
    pairs = airport_pairs(routes.select(F.col("a").alias("dep"), F.col("z").alias("arr")),
                          airports)
    paths = great_circle_paths(pairs, density).withColumnsRenamed({"dep": "a", "arr": "z"})
    return (routes.select("person", "a", "z", "route")
            .join(paths.hint("merge"), ["a", "z"])
            .select("person", "route", "a", "z", "point_no", "segment", "lat", "lon"))


def trip_paths(person_flights: DataFrame, airports: DataFrame,
               density: int = DEFAULT_DENSITY) -> DataFrame:
    """Vertices of every trip: its flights' paths in leg, flight and vertex order.

    Vertices carry ``flight_seq`` and ``segment``, so an overland gap
    between two flights or a date-line crossing breaks the drawn line.
    """
    paths = great_circle_paths(airport_pairs(person_flights, airports), density)
    return (person_flights.select("person", "trip", "leg", "flight_seq", "dep", "arr")
            .join(paths.hint("merge"), ["dep", "arr"])
            .select("person", "trip", "leg", "flight_seq", "rel", "point_no", "segment",
                    "lat", "lon"))


def pair_bounds(person_flights: DataFrame, airports: DataFrame,
                density: int = DEFAULT_DENSITY) -> DataFrame:
    """Per airport pair, the extent of its path vertices."""
    paths = great_circle_paths(airport_pairs(person_flights, airports), density)
    return (paths.groupBy("dep", "arr")
            .agg(F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
                 F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat")))


def trip_bbox(person_flights: DataFrame, airports: DataFrame, pad_deg: float = 5.0,
              density: int = DEFAULT_DENSITY) -> DataFrame:
    """Map box of each trip: extent of its path vertices padded by ``pad_deg``.

    The box is clamped to longitude -180..180 and latitude -90..90. Extents
    are first reduced per airport pair and then per trip, so no vertex
    table is joined to the flights. A trip crossing the date line gets a
    box spanning the world.
    """
    bounds = pair_bounds(person_flights, airports, density)
    joined = (person_flights.select("person", "trip", "dep", "arr")
              .join(bounds, ["dep", "arr"]))
    pad = float(pad_deg)
    return (joined.groupBy("person", "trip")
            .agg(F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
                 F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"))
            .select("person", "trip",
                    F.greatest(F.col("min_lon") - pad, F.lit(-180.0)).alias("min_lon"),
                    F.greatest(F.col("min_lat") - pad, F.lit(-90.0)).alias("min_lat"),
                    F.least(F.col("max_lon") + pad, F.lit(180.0)).alias("max_lon"),
                    F.least(F.col("max_lat") + pad, F.lit(90.0)).alias("max_lat")))


def viewport(points: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX,
             lat_col: str = "lat", lon_col: str = "lon") -> DataFrame:
    """Rows whose point lies inside the box (lon_min, lon_max, lat_min, lat_max), edges included."""
    lon_min, lon_max, lat_min, lat_max = (float(v) for v in box)
    return points.filter(F.col(lon_col).between(lon_min, lon_max)
                         & F.col(lat_col).between(lat_min, lat_max))


def clip_paths(paths: DataFrame, keys: tuple[str, ...] = ("dep", "arr"),
               box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """The pieces of paths inside the box (lon_min, lon_max, lat_min, lat_max).

    One row per line between neighbouring vertices that runs through the box, even if
    neither lies inside: ``keys``, point_no of the first, and the piece from (lat, lon) to
    (to_lat, to_lon). Lines across the antimeridian are looked at on both sides of it.
    A line that only touches the box gives a piece without length.
    """
    lon_min, lon_max, lat_min, lat_max = (float(v) for v in box)
    along = Window.partitionBy(*keys).orderBy("point_no")
    lines = paths.select(*keys, "point_no", "lat", "lon", F.lead("lat").over(along).alias("_lat"),
                         F.lead("lon").over(along).alias("_lon")).filter("_lat IS NOT NULL")
    turn = F.when(F.col("_lon") - F.col("lon") > 180, -360.0).when(
        F.col("_lon") - F.col("lon") < -180, 360.0).otherwise(0.0)
    # A line that leaves the map on one side comes in on the other.
    lines = (lines.withColumn("_turn", turn).withColumn("_lon", F.col("_lon") + F.col("_turn"))
             .withColumn("_side", F.explode(F.when(F.col("_turn") == 0, F.array(F.lit(0.0)))
                                          .otherwise(F.array(F.lit(0.0), -F.col("_turn")))))
             .withColumns({"lon": F.col("lon") + F.col("_side"), "_lon": F.col("_lon") + F.col("_side")}))

    def shares(start: str, end: str, low: float, high: float) -> tuple[F.Column, F.Column]:
        """Between which shares of the line it lies between two parallel edges."""
        way = F.col(end) - F.col(start)
        first, second = (F.try_divide(edge - F.col(start), way) for edge in (low, high))
        beside = F.when(F.col(start).between(low, high), 0.0).otherwise(2.0)
        return (F.when(way == 0, beside).otherwise(F.least(first, second)),
                F.when(way == 0, 1.0).otherwise(F.greatest(first, second)))

    across, up = shares("lon", "_lon", lon_min, lon_max), shares("lat", "_lat", lat_min, lat_max)
    inside = (lines.withColumn("_in", F.greatest(F.lit(0.0), across[0], up[0]))
              .withColumn("_out", F.least(F.lit(1.0), across[1], up[1])).filter("_in <= _out"))

    def at(start: str, end: str, share: str) -> F.Column:
        return F.col(start) + (F.col(end) - F.col(start)) * F.col(share)

    return inside.select(*keys, "point_no", at("lat", "_lat", "_in").alias("lat"),
                         at("lon", "_lon", "_in").alias("lon"), at("lat", "_lat", "_out").alias("to_lat"),
                         at("lon", "_lon", "_out").alias("to_lon"))


def trip_map_box(person_flights: DataFrame, airports: DataFrame, pad_deg: float = 5.0,
                 density: int = DEFAULT_DENSITY) -> DataFrame:
    """The smallest map box of each trip, also across the date line.

    Longitudes lie on a circle: the box leaves out the widest gap between the trip's ways.
    ``west`` and ``east`` are in [-180, 180]; a box across the date line has ``west`` above
    ``east``. A trip that leaves no gap wider than the padding gets the whole circle.
    """
    bounds = pair_bounds(person_flights, airports, density).select("dep", "arr", "min_lat", "max_lat")
    ends = airport_pairs(person_flights, airports)
    turn = 180 - F.pmod(180 - (F.col("arr_lon") - F.col("dep_lon")), F.lit(360.0))
    start = F.pmod(F.when(turn >= 0, F.col("dep_lon")).otherwise(F.col("arr_lon")), F.lit(360.0))
    arcs = ends.select("dep", "arr", start.alias("_from"), (start + F.abs(turn)).alias("_to")).join(
        bounds, ["dep", "arr"])
    trip = Window.partitionBy("person", "trip")
    before = trip.orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    # Ways that go on beyond 360 degrees cover the first ones of the circle.
    covered = F.greatest(F.max("_to").over(before), F.max("_to").over(trip) - 360)
    gaps = (person_flights.select("person", "trip", "dep", "arr").distinct().join(arcs, ["dep", "arr"])
            .withColumn("_gap", F.col("_from") - covered))
    pad = float(pad_deg)
    boxes = gaps.groupBy("person", "trip").agg(
        F.max("_gap").alias("_gap"), F.max_by("_from", "_gap").alias("_from"),
        F.min("min_lat").alias("_south"), F.max("max_lat").alias("_north"))
    whole = F.col("_gap") <= 2 * pad

    def degrees(lon: F.Column) -> F.Column:
        return F.pmod(lon + 180, F.lit(360.0)) - 180

    return boxes.select(
        "person", "trip", F.when(whole, -180.0).otherwise(degrees(F.col("_from") - pad)).alias("west"),
        F.greatest(F.col("_south") - pad, F.lit(-90.0)).alias("south"),
        F.when(whole, 180.0).otherwise(degrees(F.col("_from") - F.col("_gap") + pad)).alias("east"),
        F.least(F.col("_north") + pad, F.lit(90.0)).alias("north"))
