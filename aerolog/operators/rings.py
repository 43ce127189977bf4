"""Range rings: points at a fixed geodesic distance around centre airports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.functions import geodesy


def range_rings(centres: DataFrame, radius_km: float = 2500.0, step_deg: int = 5,
                lat_col: str = "lat", lon_col: str = "lon") -> DataFrame:
    """One row per centre and bearing 0, step, ..., below 360.

    Each point lies ``radius_km`` from its centre along the WGS84 geodesic
    that leaves the centre with that initial bearing. Output keeps the
    centre's other columns and adds ``bearing_deg``, ``ring_lat`` and
    ``ring_lon`` (longitude in [-180, 180)).
    """
    bearings = F.explode(F.sequence(F.lit(0), F.lit(359), F.lit(int(step_deg))))
    with_b = centres.select("*", bearings.alias("bearing_deg"))
    p = geodesy.destination_point(F.col(lat_col), F.col(lon_col),
                                  F.col("bearing_deg").cast("double"),
                                  F.lit(float(radius_km) * 1000.0))
    # The generator evaluates the destination once per row for both fields.
    out = with_b.select("*", F.inline(F.array(p)))
    return out.toDF(*with_b.columns, "ring_lat", "ring_lon")
